"""Parts that many customers buy one after another, on successive purchase days.

Patterns grow by one part at a time. For every pattern and customer only the earliest day on
which the customer can have completed it is kept: any later purchase that extends some way of
completing the pattern extends that one too. A longer pattern is tried only if both the pattern
without its first part and the one without its last part are common.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.operators.pairs import pairs_within_groups
from partsflow.plans.customers import WALK_IN_CUSTOMER
from partsflow.plans.lines import line_values
from partsflow.session import checkpoint_dir
from partsflow.sources.exports import ORDER_LINES, read_export


def _common(shown: DataFrame, min_customers: int) -> DataFrame:
    """Patterns, as ``head`` and the ``part`` added to it, that enough customers show, each with a number as ``id``."""
    counted = shown.groupBy("head", "part").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= min_customers)
    return counted.withColumn("id", F.monotonically_increasing_id()).checkpoint()


def _common_pairs(bought: DataFrame, min_customers: int) -> DataFrame:
    """Patterns of two parts. A customer with very many parts is paired in blocks by many tasks."""
    spans = bought.select("cliente_id", "part", F.array_min("days").alias("first"), F.array_max("days").alias("last"))
    pairs = pairs_within_groups(spans, "cliente_id", ["part", "first", "last"])

    def follows(a: str, b: str) -> Column:
        return F.when(F.col(f"{a}_first") < F.col(f"{b}_last"), F.struct(F.col(f"{a}_part").alias("head"), F.col(f"{b}_part").alias("part")))

    two_parts = pairs.select(F.inline(F.array_compact(F.array(follows("a", "b"), follows("b", "a")))))
    same_part = spans.where("first < last").select(F.col("part").alias("head"), "part")
    return _common(two_parts.unionByName(same_part), min_customers)


def _extended(reached: DataFrame, bought: DataFrame, tried: DataFrame) -> DataFrame:
    """The patterns in ``tried`` that customers show, with the earliest day on which each can be complete.

    Customers' own later purchases are looked up first: they are far fewer than all parts that may follow.
    """
    later = reached.join(bought, "cliente_id").where(F.array_max("days") > F.col("day"))
    later = later.select("cliente_id", F.col("id").alias("head"), "part", F.array_min(F.filter("days", lambda d: d > F.col("day"))).alias("day"))
    return later.join(tried, ["head", "part"])


def part_patterns(lines: DataFrame, min_customers: int = 50, exclude: tuple[str, ...] = (WALK_IN_CUSTOMER,)) -> DataFrame:
    """Every list of two or more parts that at least ``min_customers`` customers bought in that order.

    Each part is bought on a later day than the one before it, with any other purchases between; a
    part may occur again. Lines without customer, part or readable date, and customers in ``exclude``,
    don't count. Returns ``pattern`` and ``customers``. Patterns have no greatest length: the search
    ends when none of the last length can be extended.
    """
    checkpoint_dir(lines.sparkSession)
    dated = line_values(lines).where(F.col("sku").isNotNull() & F.col("order_date").isNotNull() & ~F.col("cliente_id").isin(list(exclude)))
    bought = dated.groupBy("cliente_id", "sku").agg(F.array_sort(F.collect_set("order_date")).alias("days"))
    frequent = bought.groupBy("sku").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_customers)
    parts = frequent.select("sku", F.monotonically_increasing_id().alias("part")).checkpoint()
    bought = bought.join(parts, "sku").select("cliente_id", "part", "days").checkpoint()

    # ``head`` and ``tail`` are the numbers of a pattern without its last and without its first part.
    latest = _common_pairs(bought, min_customers).withColumn("tail", F.col("part"))
    texts = parts.select(F.col("part").alias("head"), F.array("sku").alias("pattern"))
    reached = bought.select("cliente_id", F.col("part").alias("id"), F.array_min("days").alias("day"))
    shown, found = None, []
    while not latest.isEmpty():
        texts = latest.join(texts, "head").join(parts, "part").select(F.col("id").alias("head"), F.concat("pattern", F.array("sku")).alias("pattern"), "customers").checkpoint()
        found.append(texts.select("pattern", "customers"))
        texts = texts.drop("customers")
        ends = latest.select(F.col("head").alias("tail"), "part", F.col("id").alias("longer_tail"))
        tried = latest.select(F.col("id").alias("head"), "tail").join(ends, "tail").select("head", "part", F.col("longer_tail").alias("tail")).checkpoint()
        if tried.isEmpty():
            break
        # Only parts that end a common pattern can end a longer one.
        bought = bought.join(latest.select("part").distinct(), "part", "left_semi").checkpoint()
        if shown is None:
            reached = reached.join(latest.select(F.col("head").alias("id")).distinct(), "id", "left_semi")
            shown = _extended(reached, bought, latest.select("head", "part"))
        reached = shown.join(latest.select("head", "part", "id"), ["head", "part"]).select("cliente_id", "id", "day")
        shown = _extended(reached, bought, tried.select("head", "part")).checkpoint()
        latest = _common(shown, min_customers).join(tried, ["head", "part"]).checkpoint()
    return reduce(DataFrame.unionByName, found) if found else lines.sparkSession.createDataFrame([], "pattern array<string>, customers bigint")


def run_next_part_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    return part_patterns(read_export(spark, source_dir, ORDER_LINES))
