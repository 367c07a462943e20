"""Keeping enough tasks busy when an input arrives in few splits.

An export written as one file with one row group is read by one task, and every
narrow step after the scan (curation, broadcast joins, fan-out, the write) stays in
that task. ``spread`` spreads such input round-robin over the cluster's default
parallelism. Input that already has that many splits (the normal case for large
exports, which land as many files) is returned untouched, so no shuffle is added.
Round-robin placement cannot skew, and Spark sorts rows before a round-robin
repartition so that a retried task reproduces the same placement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` over ``min_partitions`` (default: default parallelism) splits when it has
    fewer than half that many; otherwise ``df`` unchanged, with no shuffle.

    Use it for inputs that grow with the business (order lines, facts) ahead of heavy
    per-row work; small dimension tables are better left in their few files.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 >= target:
        return df
    return df.repartition(target)
