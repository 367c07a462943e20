"""Near-duplicate documents: a Jaccard join of their word shingles.

Shingles are put in one order for the whole corpus, rare ones first. Two similar sets then
share a shingle among the first few of each (the prefix), so only prefixes are joined.
Length, position and suffix filters drop pairs that cannot be similar enough; the rest are
compared once, shingle by shingle.

Exact copies are one set from the start. In a group of near copies every pair would meet, so
the sets that share a shingle are first compared with one of them only: the one with the fewest
rarer shingles before it. A text that others were made from has none of their changes, so it comes
first and is similar to most of them. Sets linked in that way are in one component already, and
what is left to join are sets of different components.

The frequencies behind the order are counts in a fixed number of cells: any order gives the same
links, and common shingles stand out at every size of corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.llm.batches import WHITE, byte_strings, map_batches, slices, text_bytes, word_spans
from partsflow.llm.line_dedup import LOOKUP_ROWS, scramble
from partsflow.llm.scratch import written
from partsflow.operators.graph import connected_components

CELL_BITS = 22
CELL_ROWS = 64  # rows that a task's cells are handed over in
BINS = 64
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def shingle_hashes(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all shingles of all texts, and where each text's begin.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text
    with fewer than ``words`` words is one shingle, a text without any has none.
    """
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    size = ends - starts
    solid = LOWER[data[~WHITE[data]]]
    coded = byte_strings(solid, np.cumsum(size) - size, len(solid)).dictionary_encode()
    known = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    word = known[coded.indices.to_numpy()]
    n_words = np.diff(first)
    n = np.where(n_words >= words, n_words - words + 1, np.minimum(n_words, 1))
    bounds = np.concatenate([[0], np.cumsum(n)])
    at = np.repeat(first[:-1] - bounds[:-1], n) + np.arange(bounds[-1])
    length = np.repeat(np.minimum(n_words, words), n)
    total = length.astype(np.uint64)
    for k in range(words):
        part = word[np.minimum(at + k, len(word) - 1)] * (scramble(np.array([k + 1], np.uint64))[0] | np.uint64(1))
        total += np.where(k < length, part, np.uint64(0)) if (length < words).any() else part
    return scramble(total), bounds


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
    """For each slice: the batch, each document's sorted distinct shingles, and the sets' ids."""
    for batch in slices(batches, "text"):
        hashes, bounds = shingle_hashes(batch.column("text"), words)
        sets = [np.unique(hashes[a:b]) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
        yield batch, sets, np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)


DESCRIBED = "doc_id long, n long, set long, bins binary, cell int, counts binary"


def _describe(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """A row for each document, then the task's shingle counts by cell."""
    cells = np.zeros(1 << CELL_BITS, np.uint32)

    def rows(doc_id: pa.Array, n: list, ids: np.ndarray, bins: list, cell: list, counts: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [doc_id, pa.array(n, pa.int64()), pa.array(ids, pa.int64()), pa.array(bins, pa.binary()), pa.array(cell, pa.int32()), pa.array(counts, pa.binary())],
            [f.split()[0] for f in DESCRIBED.split(", ")],
        )

    for batch, sets, ids in _sets(batches, words):
        every = np.concatenate(sets)
        cells += np.bincount((every >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(cells)).astype(np.uint32)
        bins = [np.bincount((s & np.uint64(BINS - 1)).astype(np.int64), minlength=BINS).astype("<u4").tobytes() for s in sets]
        none = [None] * len(sets)
        yield rows(batch.column("doc_id"), list(map(len, sets)), ids, bins, none, none)
    none = [None] * CELL_ROWS
    yield rows(pa.nulls(CELL_ROWS, pa.int64()), none, none, none, list(range(CELL_ROWS)), [zlib.compress(c.tobytes(), 1) for c in np.split(cells, CELL_ROWS)])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for cell, counts in zip(batch.column("cell").to_pylist(), batch.column("counts").to_pylist()):
            total[cell] = total.get(cell, 0) + np.frombuffer(zlib.decompress(counts), "<u4").astype(np.int64)
    ranks = [np.minimum(4 * np.log2(t + 1), 255).astype(np.uint8).tobytes() for t in total.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(ranks, pa.binary())], ["cell", "ranks"])


def _frequency_ranks(described: DataFrame) -> bytes:
    """For each cell, how common its shingles are on a logarithmic scale, as one byte."""
    counts = described.where("cell IS NOT NULL").select("cell", "counts").repartition(CELL_ROWS, "cell")
    rows = {r["cell"]: bytes(r["ranks"]) for r in map_batches(counts, _add_up, "cell int, ranks binary").collect()}
    return b"".join(rows.get(k, bytes((1 << CELL_BITS) // CELL_ROWS)) for k in range(CELL_ROWS))


def _prefixes(batches: Iterator[pa.RecordBatch], words: int, percent: int, ranks: bytes) -> Iterator[pa.RecordBatch]:
    rank = np.frombuffer(ranks, np.uint8)
    for _, sets, ids in _sets(batches, words):
        tokens, n, places, owners = [], [], [], []
        for owner, s in dict(zip(ids.tolist(), sets)).items():
            if len(s):
                prefix = len(s) - -(-percent * len(s) // 100) + 1
                order = np.argsort(rank[(s >> np.uint64(64 - CELL_BITS)).astype(np.int64)], kind="stable")[:prefix]
                tokens.append(s[order])
                n.append(len(s)), places.append(np.arange(prefix, dtype=np.int32)), owners.append(owner)
        if tokens:
            each = list(map(len, tokens))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.repeat(np.array(owners, np.int64), each)),
                 pa.array(np.repeat(np.array(n, np.int32), each)), pa.array(np.concatenate(places))],
                ["token", "set", "n", "place"],
            )


def _could_overlap(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Suffix filter: two sets share at most the smaller count of each range of hashes."""
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u4").reshape(-1, BINS) for c in ("a_bins", "b_bins"))
            shared = np.minimum(a, b).sum(1, dtype=np.int64)
            enough = 100 * shared >= percent * (a.sum(1, dtype=np.int64) + b.sum(1, dtype=np.int64) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(enough))


def _set_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for _, sets, ids in _sets(batches, words):
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array([s.tobytes() for s in sets], pa.binary())], ["set", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for a, b in zip(batch.column("a_shingles"), batch.column("b_shingles")):
            x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * shared >= percent * (len(x) + len(y) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))


def _links(docs: DataFrame, sets: DataFrame, pairs: DataFrame, words: int, percent: int, name: str) -> DataFrame:
    """The pairs (``a``, ``b``) of sets that are similar enough."""
    side = lambda c: sets.select(F.col("set").alias(c), F.col("n").alias(f"{c}_n"), F.col("bins").alias(f"{c}_bins"))
    sized = pairs.join(side("a"), "a").join(side("b"), "b").where(
        (100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n"))
    )
    near = written(map_batches(sized.select("a", "b", "a_bins", "b_bins"), partial(_could_overlap, percent=percent), "a long, b long"), f"{name}-pairs")
    wanted = sets.join(near.select(F.explode(F.array("a", "b")).alias("set")).distinct(), "set").select("doc_id")
    if wanted.count() <= LOOKUP_ROWS:
        wanted = F.broadcast(wanted)
    shingles = written(map_batches(docs.join(wanted, "doc_id").select("text"), partial(_set_rows, words=words), "set long, shingles binary"), f"{name}-sets")
    of = lambda c: shingles.select(F.col("set").alias(c), F.col("shingles").alias(f"{c}_shingles"))
    return written(map_batches(near.join(of("b"), "b").join(of("a"), "a"), partial(_similar, percent=percent), "a long, b long"), f"{name}-links")


def _components(links: DataFrame) -> DataFrame:
    """``set`` and ``label`` of every set that has a link."""
    edges = links.select(F.explode(F.array("a", "b")).alias("id"), F.col("a").alias("ident"))
    return connected_components(edges.select("id").distinct(), edges).select(F.col("id").alias("set"), "label")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of ``docs`` (``doc_id``, ``text``) linked by similar sets of ``words``-word shingles.

    Two documents link when their sets have a Jaccard similarity of ``percent`` / 100 or more.
    Returns ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``, the smallest
    ``doc_id`` that it reaches by links. Null and blank texts have no shingles and no links.
    Sets and shingles are told apart by 64-bit hashes.
    """
    texts = docs.select("doc_id", "text")
    described = written(map_batches(texts, partial(_describe, words=words), DESCRIBED), "described")
    ranks = _frequency_ranks(described)
    of_docs = described.where("doc_id IS NOT NULL")
    sets = written(
        of_docs.where("n > 0").groupBy("set").agg(F.min("doc_id").alias("doc_id"))
        .join(of_docs.select("doc_id", "n", "bins"), "doc_id"), "sets",
    )
    prefixes = written(map_batches(texts, partial(_prefixes, words=words, percent=percent, ranks=ranks), "token long, set long, n int, place int"), "prefixes")
    met = prefixes.groupBy("token").agg(F.min("set").alias("a"), F.max("set").alias("z")).where("a < z").select("token")
    open_tokens = written(prefixes.join(met, "token"), "shared-tokens")

    first = F.min(F.struct("place", "set"))
    centre = open_tokens.groupBy("token").agg(first["set"].alias("centre"))
    stars = open_tokens.join(centre, "token").where("set != centre").select(F.least("set", "centre").alias("a"), F.greatest("set", "centre").alias("b"))
    stars = written(stars.distinct(), "stars")
    links = _links(texts, sets, stars, words, percent, "star")
    label = lambda found: F.coalesce(found, F.col("set"))
    labelled = open_tokens.join(_components(links), "set", "left").select("token", "set", "n", "place", label(F.col("label")).alias("label"))
    apart = labelled.groupBy("token").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x < y").select("token")
    open_tokens = written(labelled.join(apart, "token"), "open-tokens")
    side = lambda c, s: open_tokens.select("token", F.col("set").alias(s), *(F.col(x).alias(f"{c}_{x}") for x in ("n", "place", "label")))
    most = F.least(F.col("a_n") - F.col("a_place"), F.col("b_n") - F.col("b_place"))
    rest = (
        side("a", "a").join(side("b", "b"), "token")
        .where((F.col("a") < F.col("b")) & (F.col("a_label") != F.col("b_label")))
        .where(100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n"))
        .where((100 + percent) * most >= percent * (F.col("a_n") + F.col("b_n")))
        .select("a", "b").distinct()
    )
    more = _links(texts, sets, rest.join(stars, ["a", "b"], "left_anti"), words, percent, "rest")
    found = _components(links.unionByName(more))
    named = of_docs.select("doc_id", "n", F.when(F.col("n") > 0, F.col("set")).alias("set")).join(found, "set", "left")
    named = named.withColumn("label", F.coalesce("label", "set"))
    first = sets.join(found, "set", "left").groupBy(label(F.col("label")).alias("label")).agg(F.min("doc_id").alias("first"))
    return named.join(first, "label", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id")
    )
