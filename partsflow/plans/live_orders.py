"""The wide order table kept current from exports of changed order lines and customers.

The table is a series of loads. Each load writes, in a folder of its own, the rows of the order lines it
affects (``rows``), whose earlier rows they replace (``replaced``), and the customers and order lines it
brought, as they are from then on (``customers``, ``lines``). Readers leave out rows that a later load
replaced. So a load writes as much as changed, not the whole table, and one that stops before its
end counts for nothing. Only the newest version of a customer or order line matters, so exports may
come in any order, several at a time, or again.

Rows are replaced by owner: a line from the change exports owns its rows; those of the order export,
which has no key, belong to their customer.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.functions.text import curate_text
from partsflow.operators.latest import latest_per_key
from partsflow.plans import marts
from partsflow.plans.curation import curate_table
from partsflow.plans.loads import (
    CANCELLED, CHANGE_ORDER, MOST_LOADS, ORDER_LINE_KEY, finish_load, finished_loads, load_folder, next_load,
)
from partsflow.plans.sql import load
from partsflow.session import output_root
from partsflow.sources import exports, storage

VERSION_ORDER = ["actualizado", "version_id"]
LINE_COLUMNS = [*ORDER_LINE_KEY, *CHANGE_ORDER, "tipo", "sucursal_id", "cliente_id", "sku", "cantidad", "precio", "fecha_orden"]
FIXED = (exports.ORDER_LINES, exports.BRANCHES, exports.PRICE_TIERS, exports.PRODUCT_DETAIL, exports.CATEGORIES)

#: What the table holds after all exports, in DuckDB's dialect.
CURRENT_ORDERS_SQL = f"""
WITH ordenes AS (
  SELECT * FROM main.ordenes
  UNION ALL BY NAME SELECT orden_id, sucursal_id, cliente_id, sku, cantidad, precio, fecha_orden FROM ({load("merge_order_changes")})
), detalle_cliente AS ({load("merge_customer_versions")})
SELECT * FROM ({load("orders_expanded")})
"""


def _part(spark: SparkSession, folders: list[str], part: str) -> DataFrame:
    return spark.read.parquet(*[f"{folder}/{part}" for folder in folders])


def _news(rows: DataFrame, held: DataFrame | None, keys: list[str], newest_by: list[str]) -> DataFrame:
    """The newest row of each key in ``rows``, where ``held`` has none as new."""
    newest = latest_per_key(rows, keys, newest_by)
    if held is None:
        return newest
    known = held.groupBy(*keys).agg(F.max(F.struct(*newest_by)).alias("_known"))
    return newest.join(known, keys, "left").where(F.col("_known").isNull() | (F.struct(*newest_by) > F.col("_known"))).select(*rows.columns)


def _customer_owner():
    return F.concat(F.lit("customer "), curate_text(F.col("cliente_id"))).alias("owner")


def _line_owner():
    """Exact whatever the order id holds, and the same after curation."""
    return F.concat(F.lit("line "), F.hex("orden_id"), F.lit(" "), F.col("linea")).alias("owner")


def _current_rows(spark: SparkSession, folders: list[str]) -> DataFrame:
    rows = _part(spark, folders, "rows")
    if len(folders) > 1:
        replaced = _part(spark, folders[1:], "replaced").groupBy("owner").agg(F.max("load").alias("_replaced"))
        rows = rows.join(replaced, "owner", "left").where("_replaced IS NULL OR load >= _replaced")
    return rows.select("owner", *marts.ORDERS_EXPANDED_COLUMNS)


def current_orders(spark: SparkSession, target: str) -> DataFrame:
    """The wide order table as the loads so far leave it."""
    folders = finished_loads(spark, target)
    if not folders:
        raise LookupError(f"nothing loaded under {target}")
    return _current_rows(spark, folders).select(*marts.ORDERS_EXPANDED_COLUMNS)


def _finish(spark: SparkSession, rows: DataFrame, folder: str, number: int, whole: bool) -> None:
    storage.write_table(rows.withColumn("load", F.lit(number)), f"{folder}/rows")
    finish_load(spark, folder, whole)


def write_whole(spark: SparkSession, target: str) -> None:
    """Write the table out as a single load, so that readers have fewer files to put together."""
    folders = finished_loads(spark, target)
    number = next_load(spark, target)
    out = load_folder(target, number)
    storage.write_table(latest_per_key(_part(spark, folders, "customers"), ["cliente_id"], VERSION_ORDER), f"{out}/customers")
    storage.write_table(latest_per_key(_part(spark, folders, "lines"), ORDER_LINE_KEY, CHANGE_ORDER), f"{out}/lines")
    _finish(spark, _current_rows(spark, folders), out, number, whole=True)


def load_exports(spark: SparkSession, fixed: Mapping[str, DataFrame], versions: DataFrame, changes: DataFrame, target: str) -> DataFrame:
    """Apply customer versions and order changes to the table ``target`` and return the table.

    ``fixed`` are the exports that stay the same, by name: order lines, branches, price tiers, product
    detail and categories. The first load takes all their order lines; later ones only those of customers
    whose data changed. Where nothing is new, nothing is written to the table. One load runs at a time.
    """
    if len(finished_loads(spark, target)) >= MOST_LOADS:
        write_whole(spark, target)
    held = finished_loads(spark, target)
    number = next_load(spark, target)
    out = load_folder(target, number)

    def landed(rows: DataFrame, part: str, keys: list[str], newest_by: list[str]) -> DataFrame:
        return storage.write_and_read(spark, _news(rows, _part(spark, held, part) if held else None, keys, newest_by), f"{out}/{part}")

    new_customers = landed(versions.select("version_id", *exports.CUSTOMER_COLUMNS, "actualizado"), "customers", ["cliente_id"], VERSION_ORDER)
    new_lines = landed(changes.select(*LINE_COLUMNS), "lines", ORDER_LINE_KEY, CHANGE_ORDER)
    if held and new_customers.isEmpty() and new_lines.isEmpty():
        return current_orders(spark, target)

    customers = latest_per_key(_part(spark, [*held, out], "customers"), ["cliente_id"], VERSION_ORDER)
    first = fixed[exports.ORDER_LINES].select(*exports.ORDER_LINE_COLUMNS, _customer_owner())
    changed = _part(spark, [*held, out], "lines").withColumn("owner", _line_owner())
    if held:
        moved = new_customers.select(_customer_owner()).distinct()
        of_moved = changed.select(_customer_owner(), F.col("owner").alias("line")).join(moved, "owner", "left_semi").select(F.col("line").alias("owner"))
        replaced = moved.unionByName(of_moved).unionByName(new_lines.select(_line_owner())).distinct()
        replaced = storage.write_and_read(spark, replaced.withColumn("load", F.lit(number)), f"{out}/replaced")
        first, changed = (rows.join(replaced.select("owner"), "owner", "left_semi") for rows in (first, changed))
    current = latest_per_key(changed, ORDER_LINE_KEY, CHANGE_ORDER).where(F.col("tipo") != CANCELLED)
    lines = first.unionByName(current.drop("linea", "tipo", *CHANGE_ORDER), allowMissingColumns=True)
    rest = [curate_table(fixed[name]) for name in (exports.PRICE_TIERS, exports.PRODUCT_DETAIL, exports.CATEGORIES)]
    rows = marts.orders_expanded(
        curate_table(lines), curate_table(fixed[exports.BRANCHES]), curate_table(customers.select(*exports.CUSTOMER_COLUMNS)), *rest, carried=["owner"]
    )
    _finish(spark, rows, out, number, whole=not held)
    return current_orders(spark, target)


def run_incremental_orders_expanded(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load the exports in ``source_dir``, the newest of each kind after all others, and return the table."""
    target = target or f"{output_root(spark, source_dir, 'loads')}/ordenes_expandida"
    fixed = {name: exports.read_export(spark, source_dir, name) for name in FIXED}
    versions, changes = (exports.read_export(spark, source_dir, name) for name in (exports.CUSTOMER_VERSIONS, exports.ORDER_CHANGES))
    newest = [df.agg(F.max("lote")).first()[0] for df in (versions, changes)]
    for test in ("lote < {}", "lote = {}"):
        parts = [df.where(test.format(n)) if n is not None else df for df, n in zip((versions, changes), newest)]
        table = load_exports(spark, fixed, *parts, target)
    return table
