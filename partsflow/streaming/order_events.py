"""What happens to orders, followed over two streams at once: order changes and business facts.

Each stream writes the few columns it adds to a log of its own, copies once, and readers match the two
logs. So a row that arrives late on either side still finds its partner, a report that it
contradicts is gone at the next reading, and no running state has to hold weeks of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from partsflow.functions.text import normalise_label
from partsflow.operators.latest import latest_per_key
from partsflow.plans.facts import RETURN
from partsflow.plans.loads import CANCELLED, CHANGE_ORDER, ORDER_LINE_KEY
from partsflow.sources.exports import FACT_LOADS, ORDER_CHANGES
from partsflow.streaming import partial_log
from partsflow.streaming.jobs import run_available, start_log

NEW, CHANGED = "alta", "cambio"
SHIPMENT = "envío"


# ----------------------------------------------------------------- changes of order lines

def change_parts(changes: DataFrame) -> DataFrame:
    return changes.select(*ORDER_LINE_KEY, *CHANGE_ORDER, "tipo")


def merged_changes(parts: DataFrame) -> DataFrame:
    return parts.dropDuplicates(["cambio_id"])


def start_changes(changes: DataFrame, target: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    return start_log(change_parts(changes), checkpoint, available_now, target, merged_changes)


# ----------------------------------------------------------------- returns after a change

def return_parts(facts: DataFrame) -> DataFrame:
    returned = (normalise_label(F.col("categoria")) == RETURN) & F.col("orden_id").isNotNull()
    return facts.where(returned).select("hecho_id", "orden_id", "fecha_hecho", "valor")


def merged_returns(parts: DataFrame) -> DataFrame:
    return parts.dropDuplicates(["hecho_id"])


def start_returns(facts: DataFrame, target: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    return start_log(return_parts(facts), checkpoint, available_now, target, merged_returns)


def read_returns_after_change(spark: SparkSession, returns: str, changes: str, days: int = 30) -> DataFrame:
    """Each return with each change or cancellation of its order up to ``days`` times 24 hours before it."""
    changed = partial_log.current_rows(spark, changes, merged_changes).where(F.col("tipo").isin(CHANGED, CANCELLED))
    since = F.col("fecha_hecho") - F.expr(f"INTERVAL '{days}' DAY")
    return partial_log.current_rows(spark, returns, merged_returns).join(changed, "orden_id").where(
        F.col("cambiado").between(since, F.col("fecha_hecho"))
    ).select("hecho_id", "cambio_id", "orden_id", "linea", "tipo", "cambiado", "fecha_hecho", "valor")


# ----------------------------------------------------------------- orders that aren't shipped

def shipment_parts(facts: DataFrame) -> DataFrame:
    """When each fact shipped an order, if it did, and that time had come so far."""
    shipped = normalise_label(F.col("categoria")) == SHIPMENT
    return facts.select(F.when(shipped, F.col("orden_id")).alias("orden_id"), F.col("fecha_hecho").alias("shipped"), F.col("fecha_hecho").alias("reached"))


def merged_shipments(parts: DataFrame) -> DataFrame:
    return parts.groupBy("orden_id").agg(F.min("shipped").alias("shipped"), F.max("reached").alias("reached"))


def start_shipments(facts: DataFrame, target: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    return start_log(shipment_parts(facts), checkpoint, available_now, target, merged_shipments)


def read_stalled_orders(spark: SparkSession, shipments: str, changes: str, days: int = 5) -> DataFrame:
    """Orders with lines still open ``days`` after they were placed, and no shipment by then.

    An order is reported once the facts have reached its deadline. An order is placed with its
    first new line; a line is open unless its latest change up to the deadline cancels it.
    """
    sent = partial_log.current_rows(spark, shipments, merged_shipments)
    made = partial_log.current_rows(spark, changes, merged_changes)
    placed = made.where(F.col("tipo") == NEW).groupBy("orden_id").agg(F.min("cambiado").alias("placed"))
    placed = placed.withColumn("deadline", F.col("placed") + F.expr(f"INTERVAL '{days}' DAY"))
    due = placed.join(sent.agg(F.max("reached").alias("now")), F.col("deadline") <= F.col("now")).drop("now")  # one row on the right
    late = due.join(sent.select("orden_id", "shipped"), "orden_id", "left").where("shipped IS NULL OR shipped > deadline").drop("shipped")
    in_time = made.join(late, "orden_id").where("cambiado <= deadline")
    lines = latest_per_key(in_time, ORDER_LINE_KEY, CHANGE_ORDER).where(F.col("tipo") != CANCELLED)
    return lines.groupBy("orden_id", "placed", "deadline").agg(F.count("*").alias("open_lines"))


# ----------------------------------------------------------------- runs over the files already landed

def run_stream_returns_after_change(spark: SparkSession, source_dir: str) -> DataFrame:
    changes = run_available(spark, source_dir, "order_changes", ORDER_CHANGES, start_changes, merged_changes)
    return read_returns_after_change(spark, run_available(spark, source_dir, "returns", FACT_LOADS, start_returns, merged_returns), changes)


def run_stream_stalled_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    changes = run_available(spark, source_dir, "order_changes", ORDER_CHANGES, start_changes, merged_changes)
    return read_stalled_orders(spark, run_available(spark, source_dir, "shipments", FACT_LOADS, start_shipments, merged_shipments), changes)
