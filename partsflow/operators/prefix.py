"""Running totals that stay balanced when one key holds a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task.
Here each key is first cut into sub-groups by a bucket column that follows the
ordering. Running values are computed inside each (key, bucket) sub-group, the totals of
earlier buckets are added as an offset, and the offsets come from a window over one row
per (key, bucket) -- a table as small as the number of buckets per key.

``range_buckets`` makes such a column for any ordering: rows are range-partitioned on
(key, ordering) and the partition index becomes the bucket, so no sub-group is larger
than one range partition, however many rows one key holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partsflow.session import checkpoint_dir


BUCKET_COLUMN = "_bucket"


def range_buckets(df: DataFrame, key: str, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Add ``_bucket``: the index of the range partition of (key, order) holding the row.

    Range partitioning sorts partitions by the key and ordering, so within a key the
    bucket never decreases along the ordering. The result is written as a reliable
    checkpoint (under ``spark.checkpoint.dir``): range bounds come from a sample, so
    every later use must read the same materialised buckets rather than recompute them.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucketed = df.repartitionByRange(n, F.col(key).asc(), *order).withColumn(
        BUCKET_COLUMN, F.spark_partition_id()
    )
    return bucketed.checkpoint()


def bucketed_running_total(
    df: DataFrame,
    key: str,
    bucket: str,
    order: Sequence[Column],
    value: str,
    seq_name: str = "seq",
    total_name: str = "running_total",
) -> DataFrame:
    """Add a 1-based rank and a running sum of ``value`` within ``key``.

    Rows are ranked by ``order``; ``bucket`` must never decrease along that ordering
    within a key (NULL buckets come last). The running sum skips NULL values and is 0
    before any non-NULL value, in the type of ``value``.
    """
    inner = Window.partitionBy(key, bucket).orderBy(*order)
    running = Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = df.withColumns(
        {
            "_local_seq": F.row_number().over(inner),
            "_local_sum": F.sum(value).over(running),
        }
    )
    per_bucket = df.groupBy(key, bucket).agg(
        F.count(F.lit(1)).alias("_bucket_rows"), F.sum(value).alias("_bucket_sum")
    )
    earlier = Window.partitionBy(key).orderBy(F.col(bucket).asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_bucket.select(
        F.col(key).alias("_k"),
        F.col(bucket).alias("_b"),
        F.coalesce(F.sum("_bucket_rows").over(earlier), F.lit(0)).alias("_seq_offset"),
        F.sum("_bucket_sum").over(earlier).alias("_sum_offset"),
    )
    joined = local.join(
        offsets, (F.col(key) == F.col("_k")) & F.col(bucket).eqNullSafe(F.col("_b")), "inner"
    )
    zero = F.lit(0).cast(df.schema[value].dataType)
    total = F.coalesce(F.col("_sum_offset"), zero) + F.coalesce(F.col("_local_sum"), zero)
    return joined.withColumns(
        {
            seq_name: (F.col("_seq_offset") + F.col("_local_seq")).cast("int"),
            total_name: total.cast(df.schema[value].dataType),
        }
    ).drop("_k", "_b", "_local_seq", "_local_sum", "_seq_offset", "_sum_offset")
