"""The seven exports of the retailer and how to read them from a folder.

A source folder holds one ``<name>.parquet`` per export. Parquet keeps column pruning
and filter pushdown, so reports that need two columns of ``ordenes`` read two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Export names, in the order the nightly chain stages them.
ORDER_LINES = "ordenes"
CUSTOMERS = "detalle_cliente"
BRANCHES = "detalle_sucursal"
PRICE_TIERS = "productos"
PRODUCT_DETAIL = "detalle_productos"
CATEGORIES = "detalle_categoria"
FACTS = "hechos"

# Exports that arrive as successive changes, each row numbered and dated by the shop.
CUSTOMER_VERSIONS = "cliente_versiones"
ORDER_CHANGES = "ordenes_cambios"
# Facts in daily loads, apart from those in FACTS.
FACT_LOADS = "hechos_lotes"

EXPORTS = (ORDER_LINES, CUSTOMERS, BRANCHES, PRICE_TIERS, PRODUCT_DETAIL, CATEGORIES, FACTS)

ORDER_LINE_COLUMNS = (
    "orden_id", "sucursal_id", "cliente_id", "sku", "cantidad", "precio",
    "fecha_orden", "fecha_envio", "fecha_entrega",
)
CUSTOMER_COLUMNS = (
    "cliente_id", "cliente", "email", "telefono", "metodo_pago", "numero_tarjeta", "direccion",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one export from ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))
