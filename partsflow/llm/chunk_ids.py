"""Token ids of texts from the ids of their distinct chunks.

A vocabulary whose tokens never reach from a word into the white space after it encodes
each chunk (white space and the word behind it) alone. Texts repeat most of their chunks,
so each distinct chunk of a slice is encoded once and ids are gathered by numpy.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from partsflow.llm.batches import byte_strings, gather_ragged

#: White space beyond ASCII, which a chunk must not be cut behind.
WIDE_SPACES = ["\x85", "\xa0", " ", *map(chr, range(0x2000, 0x200B)), " ", " ", " ", " ", "　"]


def chunk_starts(data: np.ndarray, offsets: np.ndarray, spaces: bytes, wide: list[str]) -> np.ndarray:
    """Offsets where a run of ``spaces`` follows a visible character, and text starts.

    A character of ``wide`` counts as white space: no chunk starts right behind it.
    """
    cut = np.isin(data, np.frombuffer(spaces, np.uint8))
    before = np.empty_like(data)
    before[:1], before[1:] = 0, data[:-1]
    cut &= (before > 0x20) & (before != 0x7F)
    at = np.flatnonzero(cut)
    high = at[data[at - 1] >= 0x80]
    if len(high):
        code = np.zeros(len(high), np.uint32)
        drop = np.zeros(len(high), bool)
        for size in (1, 2, 3):
            code |= data[np.maximum(high - size, 0)].astype(np.uint32) << (8 * (size - 1))
            known = [int.from_bytes(w.encode(), "big") for w in wide if len(w.encode()) == size]
            if known:
                drop |= np.isin(code, np.array(known, np.uint32))
        cut[high[drop]] = False
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    cut[first] = True
    return np.flatnonzero(cut)


class ChunkEncoder:
    """Ids of chunks, remembering the ``limit`` most recently used short ones or so."""

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], limit: int = 100_000):
        self.encode, self.limit = encode, limit
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _blobs(self, chunks: list[bytes]) -> list[bytes]:
        recent, older = self.recent, self.older
        found = [recent.get(c) or older.get(c) for c in chunks]
        missing = [k for k, f in enumerate(found) if f is None]
        for k, blob in zip(missing, self.encode([chunks[k] for k in missing])):
            found[k] = blob
        if len(recent) > self.limit:
            self.older, self.recent = recent, {}
        self.recent.update((c, f) for c, f in zip(chunks, found) if len(c) <= 48)
        return found

    def __call__(self, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end as unsigned 32-bit integers, and where each text's begin."""
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        coded = byte_strings(data, starts, len(data)).dictionary_encode()
        index = coded.indices.to_numpy(zero_copy_only=False)
        blobs = self._blobs(coded.dictionary.to_pylist())
        count = np.fromiter(map(len, blobs), np.int64, len(blobs)) // 4
        first = np.cumsum(count) - count
        each = count[index]
        ids = gather_ragged(np.frombuffer(b"".join(blobs), "<u4"), first[index], each)
        before = np.concatenate([[0], np.cumsum(each)])
        return ids, before[np.searchsorted(starts, offsets)]


def ids_column(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A list column with one list of ids per text."""
    return pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), pa.array(ids))
