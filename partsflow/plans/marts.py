"""The five business tables built from curated exports.

* ``customer_addresses`` -> detalle_cliente_direccion
* ``branch_states``      -> detalle_sucursal_estado
* ``products_expanded``  -> productos_expandida
* ``orders_expanded``    -> ordenes_expandida (and a tier-matched variant)
* ``order_summary``      -> ordenes_resumen

The transforms take curated DataFrames (every column text). The ``run_*`` entry points
read the exports, curate them on the fly, build the table, write it under the job's
output folder and return the written table.

Joins carry no broadcast hints: adaptive execution broadcasts a dimension only when its
measured runtime size is under the threshold, and otherwise keeps a sort-merge join
whose skewed partitions it splits. In the wide order table the
detail and tier joins on ``sku`` have the customer join between them: each then brings a
shuffle of its own, whose partitions Spark can split when one SKU holds much of the lines.
Every dimension is joined straight from its scan, whose file size lets Spark broadcast
it at planning time; the category table is tiny, so joining it last never moves the
fanned-out rows. (Pre-joining dimensions to each other would hide those sizes behind a
join estimate and force a shuffle of the lines.)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.functions.fields import prefix_before, range_bounds, split_address
from partsflow.functions.parsing import float32, lenient_int
from partsflow.operators.joins import join_chain
from partsflow.operators.partitioning import spread
from partsflow.plans.curation import read_curated
from partsflow.session import output_root
from partsflow.sources import exports, storage

CUSTOMER_ADDRESS_COLUMNS = [
    "cliente_id", "cliente", "email", "telefono", "metodo_pago", "numero_tarjeta",
    "codigo_postal", "estado", "direccion",
]
BRANCH_STATE_COLUMNS = ["sucursal_id", "sucursal", "direccion", "telefono", "estado"]
PRODUCTS_EXPANDED_COLUMNS = [
    "sku", "marca", "modelo", "year", "escala", "escala_min", "escala_max",
    "categoria_id", "categoria", "stock",
]
ORDERS_EXPANDED_COLUMNS = [
    "orden_id", "sucursal_id", "cliente_id", "sku", "cantidad", "precio", "fecha_orden",
    "fecha_envio", "fecha_entrega", "sucursal", "sucursal_direccion", "sucursal_estado",
    "sucursal_telefono", "cliente", "cliente_direccion", "cliente_estado", "cliente_cp",
    "email", "cliente_telefono", "metodo_pago", "numero_tarjeta", "nombre", "escala",
    "escala_min", "escala_max", "precio_escala", "categoria_id", "stock", "marca", "modelo",
    "year", "categoria",
]
ORDER_SUMMARY_COLUMNS = ["orden_id", "numero_productos", "total_venta", "fecha_orden"]

TIER_COLUMNS = ["nombre", "escala", "escala_min", "escala_max", "precio_escala", "categoria_id", "stock"]


# ------------------------------------------------------------------ customers, branches

def customer_addresses(customers: DataFrame) -> DataFrame:
    """Each customer row with its address split into postal code, state and the rest."""
    postal, state, rest = split_address(F.col("direccion"))
    return customers.select(
        "cliente_id", "cliente", "email", "telefono", "metodo_pago", "numero_tarjeta",
        postal.alias("codigo_postal"), state.alias("estado"), rest.alias("direccion"),
    )


def branch_states(branches: DataFrame) -> DataFrame:
    """Each branch with the text of its name before the first hyphen as ``estado``."""
    return branches.select(
        "sucursal_id", "sucursal", "direccion", "telefono",
        prefix_before(F.col("sucursal"), "-").alias("estado"),
    )


# ------------------------------------------------------------------ products

def price_tiers(tiers: DataFrame) -> DataFrame:
    """Tier rows with parsed bounds, stock and unit price (``precio_escala``)."""
    low, high = range_bounds(F.col("escala"))
    return tiers.select(
        "sku", "nombre", "escala", low.alias("escala_min"), high.alias("escala_max"),
        float32(F.col("precio")).alias("precio_escala"), "categoria_id",
        lenient_int(F.col("stock")).alias("stock"),
    )


def product_detail(detail: DataFrame) -> DataFrame:
    return detail.select("sku", "marca", "modelo", lenient_int(F.col("year")).alias("year"))


def products_expanded(tiers: DataFrame, detail: DataFrame, categories: DataFrame) -> DataFrame:
    """Tiers, detail and categories in one table, keeping orphans of every side.

    Keys of both sides are coalesced, NULL keys never match, and repeated keys multiply
    rows. Categories come by a left join, which can be broadcast or split, and those that no
    row uses are added behind.
    """
    t = price_tiers(tiers).select("sku", "escala", "escala_min", "escala_max", "categoria_id", "stock")
    products = join_chain(t, [(product_detail(detail), "sku")], "full")
    labels = categories.select("categoria_id", "categoria")
    unused = labels.join(t.select("categoria_id").distinct(), "categoria_id", "left_anti")
    joined = products.join(labels, ["categoria_id"], "left").unionByName(unused, allowMissingColumns=True)
    return joined.select(*PRODUCTS_EXPANDED_COLUMNS)


# ------------------------------------------------------------------ orders

def _order_line_values(lines: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    return lines.select(
        *carried,
        "orden_id", "sucursal_id", "cliente_id", "sku",
        lenient_int(F.col("cantidad")).alias("cantidad"),
        float32(F.col("precio")).alias("precio"),
        "fecha_orden", "fecha_envio", "fecha_entrega",
    )


def _branch_lookup(branches: DataFrame) -> DataFrame:
    return branch_states(branches).withColumnsRenamed(
        {"direccion": "sucursal_direccion", "estado": "sucursal_estado", "telefono": "sucursal_telefono"}
    )


def _customer_lookup(customers: DataFrame) -> DataFrame:
    return customer_addresses(customers).withColumnsRenamed(
        {
            "direccion": "cliente_direccion", "estado": "cliente_estado",
            "codigo_postal": "cliente_cp", "telefono": "cliente_telefono",
        }
    )


def orders_expanded(
    lines: DataFrame,
    branches: DataFrame,
    customers: DataFrame,
    tiers: DataFrame,
    detail: DataFrame,
    categories: DataFrame,
    tier_matched: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Every order line with its branch, customer, tiers, product detail and category.

    Left joins on equal non-NULL keys; a miss gives NULLs and each match adds a row. By
    default a line joins *every* tier of its SKU. With ``tier_matched`` it joins only the
    tier rows whose bounds hold its quantity (``escala_min <= cantidad`` and
    ``escala_max`` NULL or ``>= cantidad``), and a line with no such tier appears once.
    ``carried`` names further columns of ``lines`` to keep, after the table's own.
    """
    base = join_chain(
        spread(_order_line_values(lines, carried)),
        [
            (_branch_lookup(branches), "sucursal_id"), (product_detail(detail), "sku"),
            (_customer_lookup(customers), "cliente_id"),
        ],
        "left",
    )
    tier_rows = price_tiers(tiers)
    if tier_matched:
        t = tier_rows.withColumnRenamed("sku", "tier_sku")
        cond = (
            (F.col("sku") == F.col("tier_sku"))
            & F.col("cantidad").isNotNull()
            & F.col("escala_min").isNotNull()
            & (F.col("escala_min") <= F.col("cantidad"))
            & (F.col("escala_max").isNull() | (F.col("cantidad") <= F.col("escala_max")))
        )
        with_tiers = base.join(t, cond, "left").drop("tier_sku")
    else:
        with_tiers = base.join(tier_rows, ["sku"], "left")
    joined = with_tiers.join(categories.select("categoria_id", "categoria"), ["categoria_id"], "left")
    return joined.select(*ORDERS_EXPANDED_COLUMNS, *carried)


def order_summary(lines: DataFrame) -> DataFrame:
    """One row per (orden_id, fecha_orden): lines with a SKU and the sum of unit prices.

    ``numero_productos`` counts non-NULL ``sku`` (repeats included) as an int;
    ``total_venta`` sums ``precio`` read as a 32-bit float over all lines, as a double,
    and ignores quantities. An all-NULL price group gives NULL. Partial aggregation
    runs before the single shuffle on the two keys.
    """
    return (
        lines.groupBy("orden_id", "fecha_orden")
        .agg(
            F.count("sku").cast("int").alias("numero_productos"),
            F.sum(float32(F.col("precio"))).alias("total_venta"),
        )
        .select(*ORDER_SUMMARY_COLUMNS)
    )


# ------------------------------------------------------------------ entry points

def _curated(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_curated(spark, source_dir, n) for n in names]


def _publish(spark: SparkSession, df: DataFrame, source_dir: str, table: str) -> DataFrame:
    return storage.write_and_read(spark, df, f"{output_root(spark, source_dir, 'curated')}/{table}")


def build_customer_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    (customers,) = _curated(spark, source_dir, exports.CUSTOMERS)
    return customer_addresses(customers)


def build_branch_states(spark: SparkSession, source_dir: str) -> DataFrame:
    (branches,) = _curated(spark, source_dir, exports.BRANCHES)
    return branch_states(branches)


def build_products_expanded(spark: SparkSession, source_dir: str) -> DataFrame:
    tiers, detail, cats = _curated(
        spark, source_dir, exports.PRICE_TIERS, exports.PRODUCT_DETAIL, exports.CATEGORIES
    )
    return products_expanded(tiers, detail, cats)


def build_orders_expanded(spark: SparkSession, source_dir: str, tier_matched: bool = False) -> DataFrame:
    tables = _curated(
        spark, source_dir, exports.ORDER_LINES, exports.BRANCHES, exports.CUSTOMERS,
        exports.PRICE_TIERS, exports.PRODUCT_DETAIL, exports.CATEGORIES,
    )
    return orders_expanded(*tables, tier_matched=tier_matched)


def build_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    (lines,) = _curated(spark, source_dir, exports.ORDER_LINES)
    return order_summary(lines)


def run_customer_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write detalle_cliente_direccion and return it."""
    return _publish(spark, build_customer_addresses(spark, source_dir), source_dir, "detalle_cliente_direccion")


def run_branch_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write detalle_sucursal_estado and return it."""
    return _publish(spark, build_branch_states(spark, source_dir), source_dir, "detalle_sucursal_estado")


def run_products_expanded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write productos_expandida and return it."""
    return _publish(spark, build_products_expanded(spark, source_dir), source_dir, "productos_expandida")


def run_orders_expanded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ordenes_expandida (every tier of each line's SKU) and return it."""
    return _publish(spark, build_orders_expanded(spark, source_dir), source_dir, "ordenes_expandida")


def run_orders_expanded_tier_matched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the wide order table joined only to the tier holding each line's quantity."""
    df = build_orders_expanded(spark, source_dir, tier_matched=True)
    return _publish(spark, df, source_dir, "ordenes_expandida_escala")


def run_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ordenes_resumen and return it."""
    return _publish(spark, build_order_summary(spark, source_dir), source_dir, "ordenes_resumen")
