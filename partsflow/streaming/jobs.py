"""Streaming jobs over order-line and facts exports landing in a folder.

``start_*`` functions start a query and return the ``StreamingQuery``; ``read_*``
functions read the table it maintains. ``run_*`` functions run a query over every
file already in the folder (``availableNow``), then return the table: the same code a
scheduled job runs, and what the tests use to stop and resume a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from partsflow.plans.facts import FACT_COLUMNS, clean_facts
from partsflow.plans.lines import line_values, money_sum
from partsflow.operators.latest import latest_per_key
from partsflow.plans.loads import CANCELLED, CHANGE_ORDER, ORDER_LINE_KEY, merge_facts
from partsflow.plans.marts import ORDER_SUMMARY_COLUMNS
from partsflow.session import output_root
from partsflow.sources.exports import FACTS, ORDER_CHANGES, ORDER_LINES, PRICE_TIERS, read_export, table_path
from partsflow.streaming import partial_log
from partsflow.functions.parsing import float32, lenient_int
from partsflow.functions.text import curate_text


def export_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files landing in ``landing_dir`` whose names match ``file_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _start(df: DataFrame, checkpoint: str, available_now: bool, path: str) -> StreamingQuery:
    """Append the rows of ``df`` to Parquet files in ``path``, each exactly once."""
    return _triggered(df, checkpoint, available_now).format("parquet").option("path", path).start()


def start_log(df: DataFrame, checkpoint: str, available_now: bool, path: str, merge: partial_log.Merge) -> StreamingQuery:
    """Keep the merged rows of each micro-batch of ``df`` in a log at ``path``."""
    return _triggered(df, checkpoint, available_now).foreachBatch(partial_log.batch_writer(path, merge)).start()


def _triggered(df: DataFrame, checkpoint: str, available_now: bool) -> DataStreamWriter:
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


# ----------------------------------------------------------------- order summary

def order_summary_parts(lines: DataFrame) -> DataFrame:
    """What each order line adds to the order summary (same measures as the batch job)."""
    cur = lines.select(*[curate_text(F.col(c)).alias(c) for c in ("orden_id", "sku", "precio", "fecha_orden")])
    return cur.select(
        "orden_id",
        F.col("sku").isNotNull().cast("int").alias("numero_productos"),
        float32(F.col("precio")).cast("double").alias("total_venta"),
        "fecha_orden",
    )


def merged_order_summary(parts: DataFrame) -> DataFrame:
    return (
        parts.groupBy("orden_id", "fecha_orden")
        .agg(F.sum("numero_productos").cast("int").alias("numero_productos"), F.sum("total_venta").alias("total_venta"))
        .select(*ORDER_SUMMARY_COLUMNS)
    )


def start_order_summary(lines: DataFrame, target: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    return start_log(order_summary_parts(lines), checkpoint, available_now, target, merged_order_summary)


def read_order_summary(spark: SparkSession, target: str) -> DataFrame:
    return partial_log.current_rows(spark, target, merged_order_summary)


# ----------------------------------------------------------------- branch daily sales

def branch_daily_sales_parts(lines: DataFrame) -> DataFrame:
    """What each order line adds to its branch's day."""
    return line_values(lines).select(
        "sucursal_id", "order_date", F.lit(1).cast("bigint").alias("lines"), "units", F.col("amount").alias("revenue")
    )


def merged_branch_daily_sales(parts: DataFrame) -> DataFrame:
    return parts.groupBy("sucursal_id", "order_date").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"), money_sum("revenue").alias("revenue")
    )


def start_branch_daily_sales(lines: DataFrame, target: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    return start_log(branch_daily_sales_parts(lines), checkpoint, available_now, target, merged_branch_daily_sales)


def read_branch_daily_sales(spark: SparkSession, target: str) -> DataFrame:
    return partial_log.current_rows(spark, target, merged_branch_daily_sales)


# ----------------------------------------------------------------- stock left by open orders

def reserved_line_parts(changes: DataFrame) -> DataFrame:
    """The SKU and units that each change leaves its order line with (none once cancelled)."""
    held = F.col("tipo") != CANCELLED
    return changes.select(
        *ORDER_LINE_KEY, *CHANGE_ORDER,
        F.when(held, F.col("sku")).alias("sku"), F.when(held, lenient_int(F.col("cantidad"))).alias("units"),
    )


def merged_reserved_lines(parts: DataFrame) -> DataFrame:
    return latest_per_key(parts, ORDER_LINE_KEY, CHANGE_ORDER)


def start_reserved_lines(changes: DataFrame, target: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Follow order changes; the newest change of a line counts, whenever it arrives."""
    return start_log(reserved_line_parts(changes), checkpoint, available_now, target, merged_reserved_lines)


def read_stock_available(spark: SparkSession, target: str, tiers: DataFrame) -> DataFrame:
    """Per SKU of ``tiers``: its stock, the units on current order lines and what is left.

    ``available`` may be negative, and is NULL where no stock can be read.
    """
    lines = partial_log.current_rows(spark, target, merged_reserved_lines)
    reserved = lines.where(F.col("sku").isNotNull()).groupBy("sku").agg(F.sum("units").alias("reserved"))
    stock = tiers.groupBy("sku").agg(F.max(lenient_int(F.col("stock"))).cast("bigint").alias("stock"))
    return (
        stock.join(reserved, "sku", "left")
        .select("sku", "stock", F.coalesce("reserved", F.lit(0).cast("bigint")).alias("reserved"))
        .withColumn("available", F.col("stock") - F.col("reserved"))
    )


# ----------------------------------------------------------------- facts

def deduplicated_facts(facts: DataFrame) -> DataFrame:
    """Clean facts, each ``hecho_id`` once however late its repeat arrives.

    The ids seen so far live in the state store (use the RocksDB provider for large
    histories); no watermark bounds them, because a repeat may come weeks later.
    """
    return clean_facts(facts).dropDuplicates(["hecho_id"])


def start_facts_dedup(facts: DataFrame, target: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append each new fact id once to a Parquet table (exactly-once file sink)."""
    return _start(deduplicated_facts(facts), checkpoint, available_now, target)


def start_facts_dedup_against_table(
    facts: DataFrame, target: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Like ``start_facts_dedup`` but keeps no state: each micro-batch drops the ids
    already in ``target`` (an anti join reading only the id column) and appends the rest.

    Memory stays flat however long the history; each batch pays a scan of the target's
    ids instead. A replayed batch finds its ids already written and adds nothing, since
    each append commits as one job.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_facts(batch.sparkSession, batch, target)

    writer = facts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_facts_dedup(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*FACT_COLUMNS)


def hour_start(ts: str) -> F.Column:
    """Start of the hour holding a wall-clock timestamp, with no time-zone shift."""
    c = F.col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def hourly_fact_parts(facts: DataFrame) -> DataFrame:
    """What each new fact, however late, adds to its category's hour."""
    return deduplicated_facts(facts).select(
        "categoria", hour_start("fecha_hecho").alias("hour"),
        F.lit(1).cast("bigint").alias("facts"), F.col("valor").cast("double").alias("valor_sum"),
    )


def merged_hourly_facts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("categoria", "hour").agg(F.sum("facts").alias("facts"), F.sum("valor_sum").alias("valor_sum"))


def start_facts_hourly_counts(facts: DataFrame, target: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    return start_log(hourly_fact_parts(facts), checkpoint, available_now, target, merged_hourly_facts)


def read_facts_hourly_counts(spark: SparkSession, target: str) -> DataFrame:
    return partial_log.current_rows(spark, target, merged_hourly_facts)


def watermarked_hourly_windows(facts: DataFrame, lateness: str = "6 hours") -> DataFrame:
    """Hourly fact counts per category, final once the watermark passes the hour.

    The watermark trails the latest fact time seen by ``lateness``. Repeats are dropped
    within the watermark, so the dedup state is bounded too; a fact older than the
    watermark when it arrives is dropped (with two stateful steps Spark judges lateness
    against the previous micro-batch's watermark), and each hour is written once, when
    it closes.
    """
    cleaned = clean_facts(facts).withColumn("event_time", F.col("fecha_hecho").cast("timestamp"))
    return (
        cleaned.withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["hecho_id"])
        .groupBy("categoria", F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("facts"), F.sum("valor").cast("double").alias("valor_sum"))
        .select(
            "categoria",
            F.col("window.start").alias("hour_start"),
            F.col("window.end").alias("hour_end"),
            "facts",
            "valor_sum",
        )
    )


def start_facts_watermarked_windows(
    facts: DataFrame, target: str, checkpoint: str, lateness: str = "6 hours", available_now: bool = False
) -> StreamingQuery:
    return _start(watermarked_hourly_windows(facts, lateness), checkpoint, available_now, target)


# ----------------------------------------------------------------- runs over the files already landed

def export_landing(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    """(folder, file glob) to stream an export from: a folder of part files is read
    whole; a single ``<name>.parquet`` file is picked out of ``source_dir``."""
    path = table_path(source_dir, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path, "*.parquet"
    return source_dir, f"{name}.parquet"


def run_available(
    spark: SparkSession, source_dir: str, job: str, name: str, start, merge: partial_log.Merge | None = None
) -> str:
    """Stream the files not read yet, fold a log into a snapshot, and return the table's path."""
    root = output_root(spark, source_dir, f"streams/{job}")
    schema = read_export(spark, source_dir, name).schema
    landing, glob = export_landing(spark, source_dir, name)
    stream = export_stream(spark, landing, schema, file_glob=glob)
    query = start(stream, f"{root}/table", f"{root}/checkpoint", available_now=True)
    query.awaitTermination()
    if merge:
        partial_log.compact(spark, f"{root}/table", merge)
    return f"{root}/table"


def run_stream_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    target = run_available(spark, source_dir, "order_summary", ORDER_LINES, start_order_summary, merged_order_summary)
    return read_order_summary(spark, target)


def run_stream_branch_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    target = run_available(spark, source_dir, "branch_daily_sales", ORDER_LINES, start_branch_daily_sales, merged_branch_daily_sales)
    return read_branch_daily_sales(spark, target)


def run_stream_stock_available(spark: SparkSession, source_dir: str) -> DataFrame:
    target = run_available(spark, source_dir, "stock", ORDER_CHANGES, start_reserved_lines, merged_reserved_lines)
    return read_stock_available(spark, target, read_export(spark, source_dir, PRICE_TIERS))


def run_stream_facts_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    target = run_available(spark, source_dir, "facts_dedup", FACTS, start_facts_dedup)
    return read_facts_dedup(spark, target)


def run_stream_facts_hourly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    target = run_available(spark, source_dir, "facts_hourly", FACTS, start_facts_hourly_counts, merged_hourly_facts)
    return read_facts_hourly_counts(spark, target)


def run_stream_facts_watermarked_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    target = run_available(spark, source_dir, "facts_windows", FACTS, start_facts_watermarked_windows)
    return spark.read.parquet(target)
