"""A table kept current by a stream that holds no state.

Every micro-batch reduces its own rows with ``merge`` (sums per key, or the newest row per
key) and writes them into its own ``batch_id=<n>`` partition with dynamic partition
overwrite. A micro-batch replayed after a failure has the same id and the same rows, so it
replaces its partition instead of adding to it. ``merge`` takes its own results as input
and gives the same whatever the grouping, so applying it to the whole log gives the
current table.

``compact`` folds the log up to a batch into a snapshot kept beside it
(``<log>_snapshots/upto=<n>``), one row per key, which any Parquet reader can use. Readers
here take the newest complete snapshot plus only the log partitions after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.sources import storage

BATCH_COLUMN = "batch_id"
Merge = Callable[[DataFrame], DataFrame]


def batch_writer(path: str, merge: Merge) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing a micro-batch's merged rows to the log."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            merge(batch)
            .withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(path)
        )

    return write


def _snapshot_root(path: str) -> str:
    return path.rstrip("/") + "_snapshots"


def latest_snapshot(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """(last batch, folder) of the newest complete snapshot, if any."""
    root = _snapshot_root(path)
    for upto in reversed(storage.numbered_folders(spark, root, "upto=")):
        if storage.is_complete(spark, f"{root}/upto={upto}"):
            return upto, f"{root}/upto={upto}"
    return None


def _rows(spark: SparkSession, path: str, last_batch: int | None = None) -> DataFrame:
    log = spark.read.parquet(path)
    if last_batch is not None:
        log = log.where(F.col(BATCH_COLUMN) <= last_batch)
    snapshot = latest_snapshot(spark, path)
    if snapshot is None:
        return log.drop(BATCH_COLUMN)
    upto, folder = snapshot
    return spark.read.parquet(folder).unionByName(log.where(F.col(BATCH_COLUMN) > upto).drop(BATCH_COLUMN))


def current_rows(spark: SparkSession, path: str, merge: Merge) -> DataFrame:
    """The current table: the newest snapshot and the batches after it, merged."""
    return merge(_rows(spark, path))


def compact(spark: SparkSession, path: str, merge: Merge) -> int | None:
    """Write the current rows up to the newest committed batch as a snapshot.

    Safe while the stream runs: the snapshot covers batches up to ``n`` only, and later
    batches keep landing in the log. Returns ``n`` (None when the log is empty).
    """
    batches = storage.numbered_folders(spark, path, f"{BATCH_COLUMN}=")
    if not batches:
        return None
    upto = batches[-1]
    snapshot = latest_snapshot(spark, path)
    if snapshot is None or snapshot[0] < upto:
        storage.write_table(merge(_rows(spark, path, upto)), f"{_snapshot_root(path)}/upto={upto}")
    return upto
