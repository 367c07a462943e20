"""Arrow-batch helpers shared by the corpus operators.

Text is handled as one byte buffer per slice of a batch: words and chunks are pairs of
offsets into it, so splitting, hashing and counting run in numpy and Arrow kernels and
never loop over words in Python. Slices bound the memory a task needs, whatever the
length of the documents or the size of Spark's batches.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

#: Bytes of text that one slice holds at most, unless a single document is longer. Arrays made from
#: a slice take up to some fifty times as much, and small ones stay in the processor's cache.
SLICE_BYTES = 1 << 20

#: Setting for the bytes that Spark hands a worker at once, and their number here: whole documents
#: are held on both sides, so a batch of many long ones takes much of an executor's memory.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20

#: ASCII white space: the space and the characters 0x09 to 0x0D.
WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def importable(spark: SparkSession) -> None:
    """Let Python workers import this package where the application found it."""
    env = spark.sparkContext.environment
    paths = env.get("PYTHONPATH", "")
    if PACKAGE_ROOT not in paths.split(os.pathsep):
        env["PYTHONPATH"] = os.pathsep.join(p for p in (PACKAGE_ROOT, paths) if p)


def _releasing(batches: Iterator[pa.RecordBatch], fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """Run ``fn``, then give back memory that Arrow and the allocator keep: workers wait for later tasks."""
    try:
        yield from fn(batches)
    finally:
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc has it
            trim(0)


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package importable on the workers, in batches of bounded size."""
    importable(df.sparkSession)
    if df.sparkSession.conf.get(BATCH_SETTING) != str(BATCH_BYTES):
        df.sparkSession.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    return df.mapInArrow(partial(_releasing, fn=fn), schema)


def unused(df: DataFrame, name: str) -> str:
    """``name``, longer if ``df`` has a column called that."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def hashed_sample(df: DataFrame, key: str, size: int, most: int) -> DataFrame:
    """At most ``most`` of the ``size`` rows of ``df``, the same ones each time, picked by a hash
    of ``key``. About twice as many pass a threshold first, so tasks hand over few rows."""
    order = F.shiftrightunsigned(F.xxhash64(key), 24)  # 40 bits
    passing = df.where(order < min(1 << 40, -(-2 * most * (1 << 40) // max(1, size))))
    return passing.orderBy(order, key).limit(most)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each part."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(edges, edges[1:]):
            yield batch.slice(lo, hi - lo)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end and the offsets where each starts (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def byte_strings(data: np.ndarray, starts: np.ndarray, end: int) -> pa.Array:
    """Binary values that tile ``data`` from each start to the next, without copying it."""
    offsets = np.append(starts, end).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of bytes other than ASCII white space, and for each
    text the index of its first word (one more entry closes the last text)."""
    solid = ~WHITE[data]
    begins, stops = solid.copy(), np.zeros(len(data) + 1, bool)
    begins[1:] &= ~solid[:-1]
    stops[1:-1] = solid[:-1] & ~solid[1:]
    if len(data):
        stops[-1] = solid[-1]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins[inner] |= solid[inner]
    stops[inner] |= solid[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return starts, ends, np.searchsorted(starts, offsets)


def gather_ragged(flat: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Values ``flat[first[i] : first[i] + count[i]]`` for every i, end to end."""
    ends = np.cumsum(count)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(first - (ends - count), count) + np.arange(total)]
