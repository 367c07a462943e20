"""Embeddings as unit vectors, equal ones once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.llm.batches import map_batches


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("embedding").cast(pa.large_list(pa.float64()))
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy().astype(np.int64)
        flat = pc.fill_null(lists.flatten(), np.nan).to_numpy(zero_copy_only=False)
        ids, units, kinds, place = [], [], [], 0
        for vec_id, size in zip(batch.column("vec_id").to_pylist(), sizes.tolist()):
            vector = flat[place : place + size]
            place += size
            length = np.sqrt(vector @ vector) if size else 0.0
            if 0 < length < np.inf:
                ids.append(vec_id)
                units.append((vector / length).tobytes())
                kinds.append(xxhash.xxh3_64_intdigest(vector.tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(np.array(kinds, np.uint64).view(np.int64)), pa.array(units, pa.binary())], ["vec_id", "kind", "unit"]
        )


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``unit`` (the vector at length 1 as 64-bit floats) and ``kind``, which equal
    vectors share, for each of ``vectors`` (``vec_id``, ``embedding``) that has a direction:
    null, empty and zero vectors and those with null or non-finite parts are left out."""
    return map_batches(vectors.select("vec_id", "embedding"), _unit, "vec_id long, kind long, unit binary")


def of_common_length(units: DataFrame, length: int | None = None) -> tuple[DataFrame, int]:
    """Those of :func:`unit_vectors` that are as long as most (of equally common lengths, the shorter),
    or as ``length``, and that length in bytes. Others can't be compared with them."""
    if length is None:
        most = units.groupBy(F.octet_length("unit").alias("length")).count().orderBy(F.desc("count"), "length").first()
        length = most["length"] if most else 0
    return units.where(F.octet_length("unit") == length), length


def matrix(units) -> np.ndarray:
    """Unit vectors of one length, one a row."""
    units = list(units)
    return np.frombuffer(b"".join(units), np.float64).reshape(len(units), -1)
