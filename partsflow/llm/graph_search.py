"""Nearest neighbours by beam search in robust-pruned directed graphs.

Vectors are dealt into shards of bounded size and each shard gets a graph. Greedy searches
propose neighbours for every vector; pruning keeps a near one and drops those that lie
``SLACK`` times closer to it than to the vector itself, so that the edges left point in different
directions. A search starts from several vectors that lie far apart, keeps a beam of the best seen
and follows their edges until none is new. Many searches advance together, as rows of a matrix.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partsflow.llm.batches import importable
from partsflow.llm.scratch import written
from partsflow.llm.vectors import matrix, of_common_length, unit_vectors

SHARD = 4096
DEGREE, BEAM, SLACK = 24, 48, 1.2
TOGETHER = 512  # searches that advance at once
ENTRIES, STARTS = 128, 12  # points of a shard that searches can start from, and those that one does
AWAY = 4  # further edges of each point, to any others


def entry_points(points: np.ndarray) -> np.ndarray:
    """Up to ``ENTRIES`` of ``points``, each as far as can be from those before it."""
    chosen, near = [0], points @ points[0]
    while len(chosen) < min(ENTRIES, len(points)):
        chosen.append(int(near.argmin()))
        near = np.maximum(near, points @ points[chosen[-1]])
    return np.unique(chosen)


def beam_search(points: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """For each query the ``beam`` best points found, nearest first; -1 where there are fewer.

    ``edges`` has the neighbours of each point, -1 where it has fewer. A search starts from the
    nearest of ``entries``.
    """
    n = len(queries)
    rows = np.arange(n)
    ids = np.full((n, beam), -1)
    near = np.full((n, beam), -np.inf)
    close = queries @ points[entries].T
    first = np.argsort(-close, axis=1, kind="stable")[:, : min(STARTS, beam)]
    starts = first.shape[1]
    ids[:, :starts], near[:, :starts] = entries[first], np.take_along_axis(close, first, 1)
    done = np.ones((n, beam), bool)
    done[:, :starts] = False
    while not done.all():
        step = np.argmin(done, axis=1)
        open_rows = rows[~done[rows, step]]
        step = step[open_rows]
        done[open_rows, step] = True
        found = edges[ids[open_rows, step]]
        found[:, DEGREE:][(found[:, DEGREE:, None] == found[:, None, :DEGREE]).any(2)] = -1
        known = (found[:, :, None] == ids[open_rows][:, None, :]).any(2) | (found < 0)
        close = np.einsum("qed,qd->qe", points[found], queries[open_rows])
        close[known] = -np.inf
        all_ids, all_near = np.hstack([ids[open_rows], found]), np.hstack([near[open_rows], close])
        all_done = np.hstack([done[open_rows], known])
        best = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
        ids[open_rows] = np.where(np.isinf(np.take_along_axis(all_near, best, 1)), -1, np.take_along_axis(all_ids, best, 1))
        near[open_rows] = np.take_along_axis(all_near, best, 1)
        done[open_rows] = np.take_along_axis(all_done, best, 1) | (ids[open_rows] < 0)
    return ids


def robust_prune(points: np.ndarray, own: np.ndarray, proposed: np.ndarray, slack: float) -> np.ndarray:
    """Up to ``DEGREE`` diverse neighbours for the points ``own`` among those ``proposed``."""
    proposed = distinct_edges(proposed)
    far = 2 - 2 * np.einsum("qed,qd->qe", points[proposed], points[own])
    far[(proposed < 0) | (proposed == own[:, None])] = np.inf
    kept = np.full((len(own), DEGREE), -1)
    rows = np.arange(len(own))
    for k in range(DEGREE):
        best = far.argmin(1)
        some = np.isfinite(far[rows, best])
        if not some.any():
            break
        chosen = proposed[rows, best]
        kept[some, k] = chosen[some]
        between = 2 - 2 * np.einsum("qed,qd->qe", points[proposed], points[chosen])
        far[slack**2 * between <= far] = np.inf
        far[rows, best] = np.inf
    return kept


def distinct_edges(edges: np.ndarray) -> np.ndarray:
    """``edges`` with -1 in place of all but one of each point's equal ones."""
    edges = np.sort(edges, axis=1)
    edges[:, 1:][edges[:, 1:] == edges[:, :-1]] = -1
    return edges


def build_graph(points: np.ndarray) -> np.ndarray:
    """Edges of a graph over ``points`` (unit vectors), starting from random ones.

    The last ``AWAY`` of each point stay random: those of near copies would else all end among them.
    """
    n = len(points)
    rng = np.random.default_rng(0)
    edges, away = rng.integers(0, n, (n, DEGREE)), distinct_edges(rng.integers(0, n, (n, AWAY)))
    entries = entry_points(points)
    for slack in (1.0, SLACK):
        for k in range(0, n, TOGETHER):
            own = np.arange(k, min(n, k + TOGETHER))
            edges[own] = robust_prune(points, own, np.hstack([beam_search(points, np.hstack([edges, away]), entries, points[own], BEAM), edges[own]]), slack)
        # Edges also lead back: each point considers those that chose it, the nearest first.
        start, end = np.repeat(np.arange(n), DEGREE), edges.ravel()
        start, end = start[end >= 0], end[end >= 0]
        order = np.lexsort((-np.einsum("ed,ed->e", points[start], points[end]), end))
        start, end = start[order], end[order]
        place = np.arange(len(end)) - np.searchsorted(end, end)
        back = np.full((n, 2 * DEGREE), -1)
        back[end[place < 2 * DEGREE], place[place < 2 * DEGREE]] = start[place < 2 * DEGREE]
        for k in range(0, n, TOGETHER):
            own = np.arange(k, min(n, k + TOGETHER))
            edges[own] = robust_prune(points, own, np.hstack([edges[own], back[own]]), slack)
    return np.hstack([edges, away])


def _index(pdf: pd.DataFrame) -> pd.DataFrame:
    edges = build_graph(matrix(pdf["unit"])).astype(np.int32)
    return pd.DataFrame({"shard": pdf["shard"].iloc[:1], "kinds": [pdf["kind"].to_numpy().tobytes()],
                         "points": [b"".join(pdf["unit"])], "edges": [edges.tobytes()]})


def _search(index: pd.DataFrame, queries: pd.DataFrame, wanted: int) -> pd.DataFrame:
    out = []
    if len(index) and len(queries):
        kinds = np.frombuffer(index["kinds"].iloc[0], np.int64)
        points = np.frombuffer(index["points"].iloc[0], np.float64).reshape(len(kinds), -1)
        edges = np.frombuffer(index["edges"].iloc[0], np.int32).reshape(len(kinds), -1)
        entries = entry_points(points)
        for k in range(0, len(queries), TOGETHER):
            part = queries.iloc[k : k + TOGETHER]
            units = matrix(part["unit"])
            found = beam_search(points, edges, entries, units, max(BEAM, 2 * wanted))[:, :wanted]
            q, _ = np.nonzero(found >= 0)
            hit = found[found >= 0]
            out.append(pd.DataFrame({"query_id": part["vec_id"].to_numpy()[q], "kind": kinds[hit], "score": np.einsum("ed,ed->e", points[hit], units[q])}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "kind": [], "score": []})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries`` (``vec_id``, ``embedding``).

    Nearest means the largest cosine; a query's own row is left out and equal scores go to the
    smaller ``vec_id``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; fewer
    rows where there are fewer vectors. Vectors without a direction, or of another length than most,
    are neither found nor searched for. Equal vectors are one point of the graphs, which lists its ``k`` + 1
    smallest ids.
    """
    importable(vectors.sparkSession)
    units, length = of_common_length(written(unit_vectors(vectors), "unit-vectors"))
    # The smallest ids of each kind, first within slices of it, so that no task gets a whole one.
    part = F.pmod(F.xxhash64("vec_id"), F.lit(64))
    place = F.row_number().over(Window.partitionBy("kind", part).orderBy("vec_id"))
    again = F.row_number().over(Window.partitionBy("kind").orderBy("vec_id"))
    members = units.select("kind", "vec_id").withColumn("place", place).where(F.col("place") <= k + 1).withColumn("place", again).where(F.col("place") <= k + 1)
    members = written(members, "smallest-ids")
    entries = members.where("place = 1").join(units, ["kind", "vec_id"])
    shards = max(1, -(-members.where("place = 1").count() // SHARD))
    shard = F.pmod(F.xxhash64("kind", F.lit(1)), F.lit(shards)).cast("int")
    index = written(
        entries.select(shard.alias("shard"), "kind", "unit").groupBy("shard").applyInPandas(_index, "shard int, kinds binary, points binary, edges binary"),
        "search-graphs",
    )
    asked, _ = of_common_length(unit_vectors(queries), length)
    blocks = max(1, -(-queries.count() // SHARD))
    asked = asked.select("vec_id", "unit", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    spread = index.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    found = spread.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
        partial(_search, wanted=k + 1), "query_id long, kind long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (
        found.join(members.select("kind", "vec_id"), "kind").where("vec_id != query_id")
        .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
