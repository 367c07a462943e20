"""Incremental loads and merges into managed tables.

* ``load_order_months``: order lines into a table partitioned by order month; a load
  replaces exactly the months it carries (dynamic partition overwrite), so reruns and
  restarts never duplicate lines.
* ``merge_facts``: insert-only merge of clean facts keyed by ``hecho_id``.
* ``merge_customer_versions`` and ``merge_order_changes``: keep the newest version of each
  customer and order line.

Each ``run_*`` function takes a ``target``, so that exports from many folders go into one
table; without it, every source folder has a table of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.functions.parsing import iso_date, month_start
from partsflow.operators.latest import latest_per_key
from partsflow.plans.facts import FACT_COLUMNS, facts_cleaned
from partsflow.session import output_root
from partsflow.sources import storage
from partsflow.sources.exports import (
    CUSTOMER_COLUMNS, CUSTOMER_VERSIONS, FACTS, ORDER_CHANGES, ORDER_LINE_COLUMNS, ORDER_LINES, read_export,
)

MONTH_COLUMN = "order_month"


# ----------------------------------------------------------------- order months

def with_order_month(lines: DataFrame) -> DataFrame:
    """The nine raw columns plus ``order_month`` (NULL when the date is unreadable)."""
    return lines.select(*ORDER_LINE_COLUMNS, month_start(iso_date(F.col("fecha_orden"))).alias(MONTH_COLUMN))


def load_order_months(lines: DataFrame, target: str) -> None:
    """Replace, in ``target``, every month present in ``lines`` and leave others alone.

    Rows are range-partitioned by (month, row id) before writing: each task writes one
    or a few months, a month too big for one task is split over several, and small
    months share a task. The row id follows the input's own order, so a retried task
    gets the same rows. Unreadable dates land in the NULL-month partition.
    """
    (
        with_order_month(lines)
        .repartitionByRange(F.col(MONTH_COLUMN), F.monotonically_increasing_id())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH_COLUMN)
        .parquet(target)
    )


def read_order_months(spark: SparkSession, target: str) -> DataFrame:
    df = spark.read.parquet(target)
    return df.select(*ORDER_LINE_COLUMNS, F.col(MONTH_COLUMN).cast("date").alias(MONTH_COLUMN))


def run_incremental_order_load(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load all order lines into the month-partitioned table and return it."""
    target = target or f"{output_root(spark, source_dir, 'loads')}/ordenes_por_mes"
    load_order_months(read_export(spark, source_dir, ORDER_LINES), target)
    return read_order_months(spark, target)


# ----------------------------------------------------------------- facts upsert

FACT_MONTH = "fecha_mes"


def merge_facts(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Insert the batch's fact ids that ``target`` lacks; existing ids stay unchanged.

    Facts sharing an id are copies, so the merge only appends new ids: an anti join on
    (month of the fact, id) that reads just those two columns of the target. The target
    is partitioned by that month and read only for the months the batch holds, so the
    cost of a batch follows the batch, not the whole history. The append
    commits as one job: a stopped merge leaves nothing behind, and a rerun of a batch,
    or a restart after it committed, finds its ids already present and adds nothing.
    """
    cleaned = (
        facts_cleaned(batch)
        .select(*FACT_COLUMNS)
        .withColumn(FACT_MONTH, F.trunc(F.to_date("fecha_hecho"), "month"))
    )
    if storage.has_partitions(spark, target, FACT_MONTH):
        # The batch's months: one value per month, so a short list. Filtering the target's
        # partition column on it lets Spark skip every other month's files.
        # They come from the raw batch, which needs no de-duplication for that.
        months = [r[0] for r in batch.select(F.trunc(F.to_date("fecha_hecho"), "month")).distinct().collect()]
        existing = (
            spark.read.parquet(target)
            .where(F.col(FACT_MONTH).isin(months))
            .select(F.col(FACT_MONTH).cast("date").alias(FACT_MONTH), "hecho_id")
        )
        cleaned = cleaned.join(existing, [FACT_MONTH, "hecho_id"], "left_anti")
    cleaned.write.mode("append").partitionBy(FACT_MONTH).parquet(target)


def run_merge_facts_upsert(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Merge the facts export into the clean facts table and return the table."""
    target = target or f"{output_root(spark, source_dir, 'loads')}/hechos_merge"
    merge_facts(spark, read_export(spark, source_dir, FACTS), target)
    return spark.read.parquet(target).select(*FACT_COLUMNS)


# ----------------------------------------------------------------- newest change per key

#: Marks a finished load, whether or not Spark writes markers of its own.
LOADED = "_loaded"
#: Marks a load that holds the whole table, so that earlier ones are no longer read.
WHOLE = "_whole"
#: Loads that readers put together before the table is written out whole again.
MOST_LOADS = 50


def load_folder(target: str, number: int) -> str:
    return f"{target.rstrip('/')}/v{number:012d}"


def next_load(spark: SparkSession, target: str) -> int:
    """Number for a new load; one that stopped before its end keeps its own."""
    return max(storage.numbered_folders(spark, target, "v"), default=0) + 1


def finished_loads(spark: SparkSession, target: str) -> list[str]:
    """Folders of the finished loads that make up the table ``target``, oldest first."""
    found = []
    for number in reversed(storage.numbered_folders(spark, target, "v")):
        folder = load_folder(target, number)
        if storage.path_exists(spark, f"{folder}/{LOADED}"):
            found.append(folder)
            if storage.path_exists(spark, f"{folder}/{WHOLE}"):
                break
    return found[::-1]


def finish_load(spark: SparkSession, folder: str, whole: bool = False) -> None:
    """Let readers see the load in ``folder``."""
    if whole:
        storage.make_marker(spark, f"{folder}/{WHOLE}")
    storage.make_marker(spark, f"{folder}/{LOADED}")


def merge_newest(
    spark: SparkSession, changes: DataFrame, target: str, keys: list[str], newest_by: list[str], most_loads: int = MOST_LOADS
) -> DataFrame:
    """Merge ``changes`` into ``target``, which keeps the newest row of each key, and return the table.

    Only ``newest_by`` decides, so exports may come in any order, several at a time, or
    again: a row older than the one held changes nothing. A merge writes the rows it brings and
    nothing else; readers take the newest row of each key over all loads. Every ``most_loads``
    merges the table is written out whole, so that there is never more to put together. A
    load is marked when done, and a stopped one leaves the table as it was. Files that
    are no longer read stay for the storage's own clean-up.
    """
    held = finished_loads(spark, target)
    whole = len(held) >= most_loads
    rows = changes.unionByName(spark.read.parquet(*held)) if whole else changes
    out = load_folder(target, next_load(spark, target))
    storage.write_table(latest_per_key(rows, keys, newest_by), out)
    finish_load(spark, out, whole)
    return latest_per_key(spark.read.parquet(*finished_loads(spark, target)), keys, newest_by)


CUSTOMER_VERSION_COLUMNS = ["cliente_id", "version_id", *CUSTOMER_COLUMNS[1:], "actualizado"]


def merge_customer_versions(spark: SparkSession, versions: DataFrame, target: str) -> DataFrame:
    """Merge customer versions into the customer table: the latest version per customer id,
    with its NULLs. Customers that an export leaves out stay."""
    return merge_newest(spark, versions.select(*CUSTOMER_VERSION_COLUMNS), target, ["cliente_id"], ["actualizado", "version_id"])


def run_merge_customer_versions(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Merge the customer versions in ``source_dir`` and return the customer table."""
    target = target or f"{output_root(spark, source_dir, 'loads')}/clientes_vigentes"
    return merge_customer_versions(spark, read_export(spark, source_dir, CUSTOMER_VERSIONS), target)


ORDER_LINE_KEY = ["orden_id", "linea"]
CHANGE_ORDER = ["cambiado", "cambio_id"]
#: ``tipo`` of a change that cancels its order line.
CANCELLED = "baja"
CURRENT_LINE_COLUMNS = [
    "orden_id", "linea", "cambio_id", "sucursal_id", "cliente_id", "sku", "cantidad", "precio", "fecha_orden", "cambiado",
]


def merge_order_changes(spark: SparkSession, changes: DataFrame, target: str) -> DataFrame:
    """Merge new, changed and cancelled order lines and return the current lines.

    The table remembers cancelled lines too, so that a change older than the cancellation
    cannot bring its line back.
    """
    merged = merge_newest(spark, changes.select(*CURRENT_LINE_COLUMNS, "tipo"), target, ORDER_LINE_KEY, CHANGE_ORDER)
    return merged.where(F.col("tipo") != CANCELLED).select(*CURRENT_LINE_COLUMNS)


def run_merge_order_changes(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Merge the order changes in ``source_dir`` and return the current order lines."""
    target = target or f"{output_root(spark, source_dir, 'loads')}/ordenes_vigentes"
    return merge_order_changes(spark, read_export(spark, source_dir, ORDER_CHANGES), target)
