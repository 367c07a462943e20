"""Removing lines that repeat, exactly or within a few edits, anywhere in a corpus.

A line is cut into one segment more than the edits allowed, so two lines that close share
a segment unchanged. Segments of every line are indexed under the line's length; a line
probes the index for each length it could match with the substrings that can line up with a
segment there. Pairs that meet are compared by an edit distance that follows a band of
diagonals with bit operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.llm.batches import map_batches, slices, unused
from partsflow.llm.scratch import written

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse among 64-bit integers
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: Rows up to which lines to look up are sent to every executor (16 bytes or so each).
LOOKUP_ROWS = 1_000_000
STRETCH = 256  # characters whose places are looked up together


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finishing steps of a common hash)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def segment(length: np.ndarray, number: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of a segment of lines cut into ``parts`` as even as can be."""
    size, longer = length // parts, length % parts
    return number * size + np.maximum(0, number - (parts - longer)), size + (number >= parts - longer)


def probes(edits: int) -> list[tuple[int, int, int]]:
    """(shorter by, segment, shift) of the substrings that a line looks up: a segment can
    have moved by as many edits as lie before it, and by as many as lie behind it."""
    return [
        (less, k, shift)
        for less in range(edits + 1)
        for k in range(edits + 1)
        for shift in range(max(-k, less - (edits - k)), min(k, less + (edits - k)) + 1)
    ]


def edits_within(a: str, b: str, most: int) -> bool:
    """Whether ``a`` becomes ``b`` by at most ``most`` replaced, added or removed characters.

    Bit d of ``reach[e]`` tells that the first characters of ``a`` and as many of ``b``, plus
    d - ``most``, agree but for e edits.
    """
    if abs(len(a) - len(b)) > most:
        return False
    band = (1 << (2 * most + 1)) - 1
    reach = [((1 << (e + 1)) - 1) << most & band for e in range(most + 1)]
    for start in range(0, len(a), STRETCH):
        places: dict[str, int] = {}
        for k, c in enumerate(b[max(0, start - most) : start + STRETCH + most], max(0, start - most) - start + most):
            places[c] = places.get(c, 0) | 1 << k
        for k, c in enumerate(a[start : start + STRETCH]):
            same = places.get(c, 0) >> k & band
            new = []
            for e, r in enumerate(reach):
                step = r & same
                if e:
                    step |= reach[e - 1] | reach[e - 1] >> 1 | new[e - 1] << 1 & band
                new.append(step)
            if not new[-1]:
                return False
            reach = new
    return bool(reach[-1] >> (len(b) - len(a) + most) & 1)


def _lines(batches: Iterator[pa.RecordBatch], edits: int, min_chars: int) -> Iterator[pa.RecordBatch]:
    """Long enough lines with what finds their like: length, letter parities, segment keys."""
    wanted = probes(edits)
    for batch in slices(batches, "text"):
        lines = pc.split_pattern(pc.fill_null(batch.column("text"), ""), "\n")
        doc = pc.list_parent_indices(lines).to_numpy()
        flat = lines.flatten()
        sizes = pc.utf8_length(flat).to_numpy().astype(np.int64)
        number = np.arange(len(flat)) - np.searchsorted(doc, doc)
        doc_chars = np.bincount(doc, sizes + 1, batch.num_rows).astype(np.int64)
        kept = np.flatnonzero(sizes >= min_chars)
        texts = flat.take(pa.array(kept)).to_pylist()
        length, doc, number = sizes[kept], doc[kept], number[kept]
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
        starts = np.cumsum(length) - length
        power = np.cumprod(np.full(len(codes) + 1, BASE)) * BASE_INVERSE
        back = np.cumprod(np.full(len(codes) + 1, BASE_INVERSE)) * BASE
        mixed = scramble(codes + np.uint64(1))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * power[:-1])])
        parity = np.bitwise_xor.reduceat(np.uint64(1) << (mixed & np.uint64(63)), starts) if len(starts) else np.zeros(0, np.uint64)

        def key(first: np.ndarray, size: np.ndarray, of_length: np.ndarray, k: int) -> pa.Array:
            part = (total[first + size] - total[first]) * back[first]
            return pa.array(scramble(part ^ scramble(of_length.astype(np.uint64) * np.uint64(64) + np.uint64(k))).view(np.int64))

        keys = []
        for k in range(edits + 1):
            at, size = segment(length, k, edits + 1)
            keys.append(key(starts + at, size, length, k))
        for less, k, shift in wanted:
            at, size = segment(length - less, k, edits + 1)
            first = np.clip(at + shift, 0, length - size)  # a clipped one only meets lines that fail later
            keys.append(key(starts + first, size, length - less, k))
        ids = [xxhash.xxh3_64_intdigest(t) for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(doc)), pa.array(number, pa.int32()), pa.array(np.array(ids, np.uint64).view(np.int64)),
             pa.array(length, pa.int32()), pa.array(doc_chars[doc]), pa.array(parity.view(np.int64)), *keys],
            ["doc_id", "number", "line", "chars", "doc_chars", "parity", *(f"k{k}" for k in range(len(keys)))],
        )


def _verified(batches: Iterator[pa.RecordBatch], edits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = [edits_within(a, b, edits) for a, b in zip(batch.column("text").to_pylist(), batch.column("other_text").to_pylist())]
        yield batch.filter(pa.array(near, pa.bool_())).select(["later"])


def _near_earlier(docs: DataFrame, distinct: DataFrame, edits: int, n_keys: int) -> DataFrame:
    """Ids of lines that come within ``edits`` of a line whose first place is earlier."""
    carried = ["line", "parity", "doc_id", "number"]
    rows = lambda keys, names: distinct.select(F.explode(F.array(*keys)).alias("key"), *(F.col(c).alias(n) for c, n in zip(carried, names)))
    index = rows([f"k{k}" for k in range(edits + 1)], carried)
    other = [f"other_{c}" for c in carried]
    probe = rows([f"k{k}" for k in range(edits + 1, n_keys)], other)
    close = (F.col("line") != F.col("other_line")) & (F.bit_count(F.col("parity").bitwiseXOR(F.col("other_parity"))) <= 2 * edits)
    place, other_place = F.struct("doc_id", "number", "line"), F.struct(*(F.col(o).alias(c) for o, c in zip(("other_doc_id", "other_number", "other_line"), ("doc_id", "number", "line"))))
    pairs = written(
        index.join(probe, "key").where(close)
        .select(F.least(place, other_place).alias("first"), F.greatest(place, other_place).alias("second"))
        .distinct(),
        "line-pairs",
    )
    places = pairs.select(F.explode(F.array("first", "second")).alias("p")).select("p.*").distinct()
    if places.count() <= LOOKUP_ROWS:
        places = F.broadcast(places)
    texts = docs.select("doc_id", "text").join(places, "doc_id").select(
        "line", F.element_at(F.split("text", "\n"), F.col("number") + 1).alias("text")
    )
    texts = written(texts, "line-texts")
    both = (
        pairs.select(F.col("first.line").alias("line"), F.col("second.line").alias("later"))
        .join(texts, "line")
        .join(texts.select(F.col("line").alias("later"), F.col("text").alias("other_text")), "later")
        .select("later", "text", "other_text")
    )
    return map_batches(both, partial(_verified, edits=edits), "later long").distinct()


def line_table(docs: DataFrame, edits: int = 1, min_chars: int = 24) -> DataFrame:
    """Lines of ``docs`` (``doc_id``, ``text``) from ``min_chars`` characters on, with the keys that find their like."""
    schema = "doc_id long, number int, line long, chars int, doc_chars long, parity long, " + ", ".join(f"k{k} long" for k in range(edits + 1 + len(probes(edits))))
    return written(map_batches(docs.select("doc_id", "text"), partial(_lines, edits=edits, min_chars=min_chars), schema), "lines")


def possible_copies(lines: DataFrame, share: float = 0.2) -> DataFrame:
    """``doc_id`` of documents of which another one, at most twice as long or short, has this ``share`` of
    the text first, in whole lines; and of those others."""
    own = lines.select("line", "doc_id", "chars", "doc_chars")
    first = own.groupBy("line").agg(F.min(F.struct("doc_id", "doc_chars")).alias("first"), F.max("doc_id").alias("last")).where("last > first.doc_id")
    met = own.join(first, "line").where("doc_id > first.doc_id AND doc_chars <= 2 * first.doc_chars AND first.doc_chars <= 2 * doc_chars")
    common = met.groupBy("doc_id", F.col("first.doc_id").alias("other")).agg(F.sum("chars").alias("common"), F.max("doc_chars").alias("doc_chars"))
    return common.where(F.col("common") >= share * F.col("doc_chars")).select(F.explode(F.array("doc_id", "other")).alias("doc_id")).distinct()


def repeated_lines(docs: DataFrame, edits: int = 1, min_chars: int = 24, lines: DataFrame | None = None, copies: DataFrame | None = None) -> DataFrame:
    """Lines of ``docs`` (``doc_id``, ``text``) that repeat an earlier line of the corpus.

    Earlier means a smaller ``doc_id``, or further up in the same document. Lines that differ
    by at most ``edits`` characters count as the same; lines under ``min_chars`` characters
    are never removed. ``lines`` is their :func:`line_table`, if there is one already.

    ``copies`` (``doc_id``, ``component_id``) are documents that will be dropped as copies of
    another. No line is removed because such a copy has it, as it would be lost with the copy. A copy
    keeps what its original has first, and so is still found to be one, but no line that any other kept document has.

    Returns, for documents that lose any line, ``doc_id`` and ``removed``, the numbers of these lines
    from 0. Null and empty texts lose none. Ids of lines are 64-bit hashes.
    """
    n_keys = edits + 1 + len(probes(edits))
    keys = [f"k{k}" for k in range(n_keys)]
    lines = line_table(docs, edits, min_chars) if lines is None else lines
    place = F.struct("doc_id", "number")
    own = lines.select("line", "doc_id", "number")  # the keys stay out of what is joined by document
    if copies is None:
        own = own.withColumn("original", F.col("doc_id"))
    else:
        own = own.join(copies.select("doc_id", F.col("component_id").alias("original")), "doc_id", "left").withColumn("original", F.coalesce("original", "doc_id"))
    found = lines.groupBy("line").agg(F.min(place).alias("place"), F.count("*").alias("n"), F.max("parity").alias("parity"), *(F.max(k).alias(k) for k in keys))
    if copies is not None:
        first = own.where("original = doc_id").groupBy("line").agg(F.min(place).alias("place"))
        found = found.drop("place").join(first, "line")
    distinct = written(found.select("line", "place.*", "n", "parity", *keys), "distinct-lines")
    near = _near_earlier(docs, distinct, edits, n_keys).select(F.col("later").alias("line"), F.lit(True).alias("near"))
    kept = distinct.select("line", "n", F.struct("doc_id", "number").alias("place")).join(near, "line", "left").where("n > 1 OR near")
    other = (F.col("place.doc_id") != F.col("original")) | ((F.col("place.doc_id") == F.col("doc_id")) & (F.col("place.number") != F.col("number")))
    again = own.join(kept, "line").where(F.col("near").isNotNull() | other)
    return again.groupBy("doc_id").agg(F.sort_array(F.collect_list("number")).alias("removed"))


def without_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` with the lines that :func:`repeated_lines` lists taken out of ``text``; other columns stay."""
    doc, gone = unused(docs, "doc"), unused(docs, "gone")
    lost = repeated.select(F.col("doc_id").alias(doc), F.col("removed").alias(gone))
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda _, k: ~F.array_contains(gone, k)), "\n")
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(rest)
    return docs.join(lost, F.col("doc_id") == F.col(doc), "left").withColumn("text", text).select(*docs.columns)
