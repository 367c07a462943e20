"""Every unordered pair of rows within a group, with bounded work per task.

A self-join on the group key puts a whole group in one task, so a group holding a large
share of the rows would be paired by a single task. Here each group is cut into hash
blocks of about ``block_size`` rows (one block for ordinary groups) and each row is
copied once per block of its group; the join key is (group, lower block, higher
block), so a key holds at most two blocks of rows. A group of ``k`` rows thus becomes
about ``(k / block_size)**2 / 2`` keys spread over many tasks. Each unordered pair of
rows is emitted exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 512


def pairs_within_groups(
    df: DataFrame, group: str, items: Sequence[str], block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Pairs of distinct rows sharing ``group``: columns ``group``, ``a_<item>``, ``b_<item>``.

    Rows must be distinct within a group over ``items``. In each output row the ``a``
    side is the smaller of the two rows in ``items`` order.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    blocks = F.greatest(F.ceil(F.col("_n") / F.lit(block_size)), F.lit(1)).cast("int")
    placed = (
        df.join(sizes, group)
        .withColumn("_nb", blocks)
        .withColumn("_blk", F.pmod(F.xxhash64(*items), F.col("_nb")).cast("int"))
    )
    spread = placed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))).select(
        group,
        F.least("_blk", "_other").alias("_lo"),
        F.greatest("_blk", "_other").alias("_hi"),
        "_blk",
        *items,
    )
    left = spread.select(group, "_lo", "_hi", F.col("_blk").alias("_a_blk"), *[F.col(c).alias(f"a_{c}") for c in items])
    right = spread.select(
        F.col(group).alias("_g"), F.col("_lo").alias("_lo2"), F.col("_hi").alias("_hi2"),
        F.col("_blk").alias("_b_blk"), *[F.col(c).alias(f"b_{c}") for c in items],
    )
    a_item = F.struct(*[F.col(f"a_{c}") for c in items])
    b_item = F.struct(*[F.col(f"b_{c}") for c in items])
    same_block = (F.col("_lo") == F.col("_hi")) & (F.col("_a_blk") == F.col("_lo")) & (F.col("_b_blk") == F.col("_lo")) & (a_item < b_item)
    across = (F.col("_lo") < F.col("_hi")) & (F.col("_a_blk") == F.col("_lo")) & (F.col("_b_blk") == F.col("_hi"))
    joined = left.join(
        right,
        (F.col(group) == F.col("_g")) & (F.col("_lo") == F.col("_lo2")) & (F.col("_hi") == F.col("_hi2")) & (same_block | across),
    )
    swap = a_item > b_item
    out = [F.col(group)]
    for c in items:
        out.append(F.when(swap, F.col(f"b_{c}")).otherwise(F.col(f"a_{c}")).alias(f"a_{c}"))
    for c in items:
        out.append(F.when(swap, F.col(f"a_{c}")).otherwise(F.col(f"b_{c}")).alias(f"b_{c}"))
    return joined.select(*out)
