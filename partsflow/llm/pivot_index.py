"""Near-duplicate embeddings through a pivot-permutation index.

A vector is described by its nearest reference points (pivots), nearest first. Vectors that
are close have pivots in common, so each pivot keeps a list of the vectors near it, and
vectors that meet in a list and share enough pivots are compared. A long list is worked on in
blocks, each pair of blocks by itself, and gives counts and one edge per vector, never
its pairs. The number of pivots grows with the square root of the table, which keeps the
lists short. No two pivots are closer than twice the angle of a link: else a large group of
near copies would have so many of its own that its members have none in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.llm.batches import hashed_sample, importable, map_batches
from partsflow.llm.scratch import written
from partsflow.llm.vectors import matrix, of_common_length, unit_vectors
from partsflow.operators.graph import connected_components

BLOCK = 1024
MOST_PIVOTS = 8192


def spread_out(points: np.ndarray, closest: float, most: int) -> np.ndarray:
    """Up to ``most`` of ``points``, the first ones of which no two have a cosine over ``closest``."""
    free, chosen = np.ones(len(points), bool), []
    for k, point in enumerate(points):
        if free[k] and len(chosen) < most:
            chosen.append(k)
            free[k + 1 :] &= points[k + 1 :] @ point <= closest
    return points[chosen]


def _describe(batches: Iterator[pa.RecordBatch], pivots: bytes, n_pivots: int, near: int) -> Iterator[pa.RecordBatch]:
    points = np.frombuffer(pivots, np.float64).reshape(n_pivots, -1)
    for batch in batches:
        for k in range(0, batch.num_rows, BLOCK):
            part = batch.slice(k, BLOCK)
            closeness = matrix(part.column("unit").to_pylist()) @ points.T
            top = np.argpartition(-closeness, min(near, n_pivots) - 1, axis=1)[:, :near]
            order = np.take_along_axis(top, np.argsort(-np.take_along_axis(closeness, top, 1), axis=1, kind="stable"), 1)
            yield part.append_column("pivots", pa.array(list(order.astype(np.int32)), pa.list_(pa.int32())))


def _compare(pdf: pd.DataFrame, least: float, shared: int) -> pd.DataFrame:
    """Links between the two blocks of a list: for each vector the others' total number, and
    the smallest vector that the links in here lead to."""
    pivot, first, second = (int(pdf[c].iloc[0]) for c in ("pivot", "first", "second"))
    pdf = pdf.sort_values("vec_id", ignore_index=True)
    units, described = matrix(pdf["unit"]), np.array(pdf["pivots"].tolist())
    linked = units @ units.T >= least
    np.fill_diagonal(linked, False)
    if first != second:
        block = pdf["block"].to_numpy()
        linked &= block[:, None] != block
    known, place = np.unique(described, return_inverse=True)
    has = np.zeros((len(pdf), len(known)), np.float32)
    has[np.arange(len(pdf))[:, None], place.reshape(described.shape)] = 1
    if shared > 1:
        linked &= has @ has.T >= shared
    before = has[:, known < pivot]
    linked &= before @ before.T == 0  # a pair meets in each list it shares and counts in the first
    a, b = np.nonzero(linked)
    n = np.bincount(a, pdf["n"].to_numpy()[b], len(pdf)).astype(np.int64)
    label = np.arange(len(pdf))
    while len(a):
        new = label.copy()
        np.minimum.at(new, a, label[b])
        if (new == label).all():
            break
        label = new
    out = pd.DataFrame({"vec_id": pdf["vec_id"], "links": n, "root": pdf["vec_id"].to_numpy()[label]})
    return out[(out["links"] > 0) | (out["root"] != out["vec_id"])]


def near_vectors(vectors: DataFrame, least: float = 0.95, near: int = 10, shared: int = 1) -> DataFrame:
    """Groups of ``vectors`` (``vec_id``, ``embedding``) linked by a cosine of ``least`` or more.

    Each vector is listed under its ``near`` nearest pivots; two are compared if they have
    ``shared`` of them in common, so a link can be missed but never made up. Equal vectors are one
    entry of the index and link with each other. Returns ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest ``vec_id`` reached by links) and
    ``kept`` (whether that is itself). Vectors without a direction, or of another length than most, have no links. Up to
    ``MOST_PIVOTS`` vectors, chosen by a hash and spread out, serve as pivots.
    """
    spark = vectors.sparkSession
    importable(spark)
    units, _ = of_common_length(written(unit_vectors(vectors), "unit-vectors"))
    kinds = units.groupBy("kind").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n"))
    entries = written(kinds.join(units.select("vec_id", "unit"), "vec_id"), "entries")
    size = entries.count()
    n_pivots = min(MOST_PIVOTS, max(16, int(2 * size**0.5)))
    sample = matrix(r["unit"] for r in hashed_sample(entries, "kind", size, 2 * n_pivots).select("unit").collect()) if size else []
    if not size:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    pivots = spread_out(sample, 2 * least**2 - 1, n_pivots)  # the cosine of twice the angle
    describe = partial(_describe, pivots=pivots.tobytes(), n_pivots=len(pivots), near=near)
    described = written(
        map_batches(entries.select("vec_id", "n", "unit"), describe, "vec_id long, n long, unit binary, pivots array<int>"), "pivot-lists"
    )
    listed = described.select("*", F.explode("pivots").alias("pivot"))
    blocks = listed.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    pairs = (
        listed.join(F.broadcast(blocks), "pivot").withColumn("block", own)  # a row per pivot, which are few
        .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("vec_id", "n", "unit", "pivots", "pivot", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    )
    met = written(
        pairs.groupBy("pivot", "first", "second").applyInPandas(partial(_compare, least=least, shared=shared), "vec_id long, links long, root long"),
        "vector-links",
    )
    edges = met.where("root != vec_id").select(F.explode(F.array("vec_id", "root")).alias("id"), F.col("root").alias("ident"))
    labels = connected_components(edges.select("id").distinct(), edges)
    groups = (
        kinds.join(met.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
        .join(labels.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("kind", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("label", "vec_id").alias("label"))
    )
    found = units.select("vec_id", "kind").join(groups, "kind").select("vec_id", "n_links", "label")
    component = F.coalesce("label", "vec_id")
    return vectors.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )
