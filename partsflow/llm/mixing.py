"""Mixing sources to target sizes by fitting subset sums.

Each source gets a share of the mix by weight, at most so many times its own size. Whole
passes over a source come first. For the rest, documents are counted by exact length and
as many of each length are taken as add up to the remaining budget: a proportional share
of every length, then long documents, then a bounded-knapsack table for the last words.
Which documents of a length are taken is decided by a seeded hash of their id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partsflow.llm.batches import importable
from partsflow.llm.scratch import written

WORDS = r"[^\x20\x09-\x0D]+"
#: Words that the knapsack table covers; what lies above is filled greedily.
TABLE_WORDS = 1 << 16
#: Hash cells that the documents of one source and length are ranked in.
CELLS = 256


def n_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target of each source in ``sources`` (``source``, ``source_size``, one row each).

    Sources in code-point order, null last, get ``weights`` in turn. They share ``share``
    times the total size by weight, but none gets over ``most`` times its own size; the
    excess goes to the others by weight. Adds ``rank`` and ``target``.

    A source at its cap needs at least ``cap / weight`` per unit of weight. With sources
    ordered by that need, the level at which the rest is shared out is a running sum.
    """
    ordered = sources.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    turn = F.array(*map(F.lit, map(float, weights)))
    ordered = ordered.withColumn("weight", F.element_at(turn, ((F.col("rank") - 1) % len(weights) + 1).cast("int")))
    everything = Window.partitionBy()
    ordered = ordered.withColumn("cap", most * F.col("source_size")).withColumn("need", F.col("cap") / F.col("weight"))
    before = Window.orderBy("need", "rank").rowsBetween(Window.unboundedPreceding, -1)
    since = Window.orderBy("need", "rank").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ordered = ordered.withColumn("level", left / F.sum("weight").over(since))
    level = F.max(F.when(F.col("level") <= F.col("need"), F.col("level"))).over(everything)
    return ordered.withColumn("target", F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap")))).select(
        "source", "source_size", "rank", "target"
    )


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many items of each length to take so that the lengths add up to ``budget``, or
    to the nearest reachable sum below it. ``lengths`` are distinct and positive."""
    order = np.argsort(lengths)[::-1]
    lengths, counts = lengths[order].astype(np.int64), counts[order].astype(np.int64)
    total = int((lengths * counts).sum())
    if budget >= total:
        taken = counts.copy()
    else:
        taken = np.floor(counts * (budget / total)).astype(np.int64)
        rest = budget - int((taken * lengths).sum())
        for k, length in enumerate(lengths.tolist()):
            more = min(int(counts[k] - taken[k]), max(0, rest - TABLE_WORDS) // length)
            taken[k] += more
            rest -= more * length
        # Bit s of `sums` tells that s words can be made of the items so far.
        sums, mask, steps = 1, (1 << (rest + 1)) - 1, []
        for k in range(len(lengths) - 1, -1, -1):
            free, part = int(counts[k] - taken[k]), 1
            while free > 0 and part * int(lengths[k]) <= rest and not sums >> rest & 1:
                part = min(part, free)
                steps.append((sums, k, part))
                sums |= sums << part * int(lengths[k]) & mask
                free, part = free - part, part * 2
        at = sums.bit_length() - 1
        for earlier, k, part in reversed(steps):
            if not earlier >> at & 1:
                taken[k] += part
                at -= part * int(lengths[k])
    out = np.empty_like(taken)
    out[order] = taken
    return out


def _quotas(pdf: pd.DataFrame) -> pd.DataFrame:
    """Passes over one source, and how many documents of each length come once more."""
    target, size = float(pdf["target"].iloc[0]), int(pdf["source_size"].iloc[0])
    passes = int(target // size) if size else 0
    some = pdf["size"].to_numpy() > 0
    more = np.zeros(len(pdf), np.int64)
    if some.any():
        more[some] = fit_budget(pdf["size"].to_numpy()[some], pdf["docs"].to_numpy()[some], int(round(target - passes * size)))
    return pd.DataFrame({"rank": pdf["rank"], "size": pdf["size"], "passes": passes, "more": more})


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each of ``docs`` (``doc_id``, ``source``, ``text``).

    Returns ``doc_id``, ``size`` in words, ``source_size`` and ``target`` of its source,
    ``copies`` and ``taken`` (words, repeats counted). Null is a source of its own. Null and
    empty texts have no words and are taken as often as their source is passed over in
    full. The same table and seed give the same mix.
    """
    importable(docs.sparkSession)
    sized = written(docs.select("doc_id", "source", n_words(F.col("text")).alias("size")), "sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    counts = sized.groupBy("source", "size").agg(F.count("*").alias("docs"))
    quotas = (
        counts.join(sources, counts["source"].eqNullSafe(sources["source"]))
        .select("rank", "size", "docs", "source_size", "target")
        .groupBy("rank")
        .applyInPandas(_quotas, "rank int, size long, passes long, more long")
    )
    order = F.xxhash64("doc_id", F.lit(seed))
    ranked = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).select(
        "doc_id", "size", "source_size", "target", "rank", order.alias("order"), F.pmod(order, F.lit(CELLS)).alias("cell")
    )
    earlier = Window.partitionBy("rank", "size").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        ranked.groupBy("rank", "size", "cell").agg(F.count("*").alias("docs"))
        .withColumn("before", F.coalesce(F.sum("docs").over(earlier), F.lit(0)))
        .join(quotas, ["rank", "size"])
        .drop("docs")
    )
    place = F.row_number().over(Window.partitionBy("rank", "size", "cell").orderBy("order", "doc_id"))
    copies = F.col("passes") + F.when(F.col("place") + F.col("before") <= F.col("more"), 1).otherwise(0)
    return (
        ranked.withColumn("place", place).join(cells, ["rank", "size", "cell"])
        .select("doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
    )
