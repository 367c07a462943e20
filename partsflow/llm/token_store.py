"""Token-id files with random access to every token.

Ids are stored as directly addressable codes: each id is cut into chunks of bits, the
lowest chunk of every id forms level one, the next chunk of those ids that need more
forms level two, and so on. A bitmap per level tells which ids continue and a directory
of running counts finds their place on the next level, so token ``i`` is read with a few
lookups and nothing before it is decoded. The chunk widths are those that take the fewest
bits for the ids of the file.

File layout: ``MAGIC``, the length of the header as 8 little-endian bytes, the header in
JSON (widths, counts, and offset and length of each part), then the parts: document ids,
document bounds, and for each level its packed chunks, its bitmap and its directory.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from partsflow.llm.batches import map_batches, slices, text_bytes
from partsflow.llm.chunk_ids import WIDE_SPACES, ChunkEncoder, chunk_starts
from partsflow.llm.scratch import new_folder, read_file, write_file, written

MAGIC = b"DACIDS01"
BLOCK = 512  # ids per entry of a rank directory
STEP = 1 << 16  # ids packed or unpacked at a time: few enough to stay in the processor's cache
SHARD_TOKENS = 8 << 20


# ------------------------------------------------------------------ the code

def level_widths(ids: np.ndarray) -> list[int]:
    """Chunk widths, lowest bits first, that store ``ids`` in the fewest bits."""
    bits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
    lengths = sum((np.bincount(np.frexp(ids[k : k + STEP])[1], minlength=33) for k in range(0, len(ids), STEP)), np.zeros(33, np.int64))
    over = [len(ids), *(len(ids) - np.cumsum(lengths)[1:bits]).tolist()]
    best: list[tuple[int, int]] = [(0, 0)] * (bits + 1)
    for s in range(bits - 1, -1, -1):
        best[s] = min((over[s] * (e - s + (e < bits)) + best[e][0], e) for e in range(s + 1, bits + 1))
    widths, s = [], 0
    while s < bits:
        widths.append(best[s][1] - s)
        s = best[s][1]
    return widths


def _places(width: int) -> list[tuple[int, int, np.uint64, np.uint64]]:
    """Where each of 64 values lies in ``width`` 64-bit words: value, word, and shifts in this word and the next."""
    return [(k, k * width // 64, np.uint64(k * width % 64), np.uint64(64 - k * width % 64)) for k in range(64)]


def pack(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bits of each value, end to end."""
    out = []
    for k in range(0, len(values), STEP):
        part = values[k : k + STEP]
        columns = np.zeros((-(-len(part) // 64), 64), np.uint64)
        columns.ravel()[: len(part)] = part & np.uint32((1 << width) - 1)
        columns = np.ascontiguousarray(columns.T)
        words = np.zeros((width, columns.shape[1]), np.uint64)
        for v, word, shift, rest in _places(width):
            words[word] |= columns[v] << shift
            if rest < width:
                words[word + 1] |= columns[v] >> rest
        out.append(words.T.tobytes()[: (len(part) * width + 7) // 8])
    return b"".join(out)


def unpack(data: bytes, width: int, count: int) -> np.ndarray:
    out = np.empty(count, np.uint32)
    for k in range(0, count, STEP):
        n = min(STEP, count - k)
        rows = -(-n // 64)
        words = np.zeros((rows, width), np.uint64)
        part = np.frombuffer(data, np.uint8, (n * width + 7) // 8, k * width // 8)
        words.view(np.uint8).ravel()[: len(part)] = part
        words = np.ascontiguousarray(words.T)
        columns = np.empty((64, rows), np.uint32)
        for v, word, shift, rest in _places(width):
            value = words[word] >> shift
            if rest < width:
                value |= words[word + 1] << rest
            columns[v] = value & np.uint64((1 << width) - 1)
        out[k : k + n] = columns.T.ravel()[:n]
    return out


def encode_shard(doc_ids: np.ndarray, bounds: np.ndarray, ids: np.ndarray) -> list[bytes]:
    """The parts of one file: ``bounds`` has where each document's ids start, and their end."""
    widths = level_widths(ids)
    parts = [doc_ids.astype("<i8").tobytes(), bounds.astype("<i8").tobytes()]
    rest = ids.astype(np.uint32)
    counts = []
    for k, width in enumerate(widths):
        counts.append(len(rest))
        parts.append(pack(rest, width))
        if k + 1 < len(widths):
            more = (rest >> width) != 0
            ones = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.int64) if len(more) else np.zeros(0, np.int64)
            parts += [np.packbits(more, bitorder="little").tobytes(), (np.cumsum(ones) - ones).astype("<i8").tobytes()]
            rest = rest[more] >> width
    sizes = np.array([len(p) for p in parts])
    head = {"docs": len(doc_ids), "tokens": len(ids), "widths": widths, "counts": counts,
            "parts": np.stack([np.cumsum(sizes) - sizes, sizes], 1).tolist()}
    header = json.dumps(head).encode()
    return [MAGIC, len(header).to_bytes(8, "little"), header, *parts]


class Shard:
    """One file of token ids: ``token(i)``, ``document(k)`` or ``ids()``, all at once."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token-id file")
        size = int.from_bytes(data[8:16], "little")
        self.head = json.loads(data[16 : 16 + size])
        body = memoryview(data)[16 + size :]
        parts = [body[at : at + n] for at, n in self.head["parts"]]
        self.doc_ids, self.bounds = np.frombuffer(parts[0], "<i8"), np.frombuffer(parts[1], "<i8")
        self.widths = self.head["widths"]
        self.chunks = parts[2::3]
        self.bitmaps = parts[3::3]
        self.ranks = [np.frombuffer(p, "<i8") for p in parts[4::3]]

    def token(self, i: int) -> int:
        """Id number ``i`` of the file."""
        if not 0 <= i < self.head["tokens"]:
            raise IndexError(i)
        value = shift = 0
        for k, width in enumerate(self.widths):
            at = i * width
            window = int.from_bytes(self.chunks[k][at >> 3 : (at >> 3) + 5], "little")
            value |= (window >> (at & 7) & ((1 << width) - 1)) << shift
            shift += width
            if k + 1 == len(self.widths) or not self.bitmaps[k][i >> 3] >> (i & 7) & 1:
                break
            block = i // BLOCK
            inside = int.from_bytes(self.bitmaps[k][block * BLOCK // 8 : (i >> 3) + 1], "little")
            i = int(self.ranks[k][block]) + (inside & ((1 << (i - block * BLOCK)) - 1)).bit_count()
        return value

    def document(self, k: int) -> list[int]:
        """The ids of document number ``k`` of the file."""
        return [self.token(i) for i in range(int(self.bounds[k]), int(self.bounds[k + 1]))]

    def ids(self) -> np.ndarray:
        """All ids of the file."""
        deepest = None
        for k in range(len(self.widths) - 1, -1, -1):
            values = unpack(self.chunks[k], self.widths[k], self.head["counts"][k])
            if deepest is not None:
                more = np.unpackbits(np.frombuffer(self.bitmaps[k], np.uint8), count=len(values), bitorder="little").astype(bool)
                values[more] |= deepest << np.uint32(self.widths[k])
            deepest = values
        return deepest


# ------------------------------------------------------------------ writing and reading

#: Bytes of text encoded at once, and chunks whose ids a worker remembers: more of either
#: encodes fewer chunks again and takes more memory.
SLICE_BYTES = 8 << 20
REMEMBERED_CHUNKS = 300_000
TOGETHER = 64  # chunks that go into the library as one text


class TokenizerCalls:
    """Ids of chunks from few calls of the library: chunks go in end to end, and as each id stands for
    a known number of bytes, its chunk is found again by counting."""

    def __init__(self, tokenizer_json: str, spell_out: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.encode_special_tokens = spell_out
        special = {k: len(t.content.encode()) for k, t in self.library.get_added_tokens_decoder().items()}
        self.bytes_of = np.zeros(self.library.get_vocab_size(), np.int64)
        for token, k in self.library.get_vocab().items():
            self.bytes_of[k] = special.get(k, len(token))  # a character of a token stands for a byte

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, chunks: list[bytes]) -> list[bytes]:
        """Ids of each chunk as little-endian 32-bit integers."""
        found: list[bytes | None] = [None] * len(chunks)
        # Only a chunk that starts with white space and ends without can have others beside it.
        joined = [k for k, c in enumerate(chunks) if c[0] in b" \n" and 0x20 < c[-1] < 0x7F]
        groups = [joined[k : k + TOGETHER] for k in range(0, len(joined), TOGETHER)]
        for group, ids in zip(groups, self._ids([b"".join(map(chunks.__getitem__, g)).decode() for g in groups])):
            edges = np.cumsum([len(chunks[k]) for k in group])
            at = np.cumsum(self.bytes_of[ids])
            cuts = np.searchsorted(at, edges)
            if cuts[-1] == len(ids) - 1 and (at[cuts] == edges).all():
                raw, cuts = ids.tobytes(), (4 * (cuts + 1)).tolist()
                for k, a, b in zip(group, [0, *cuts], cuts):
                    found[k] = raw[a:b]
        alone = [k for k, f in enumerate(found) if f is None]
        for k, ids in zip(alone, self._ids([chunks[k].decode() for k in alone])):
            found[k] = ids.tobytes()
        return found


@lru_cache(maxsize=1)
def _chunk_encoder(tokenizer_json: str, spell_out: bool) -> ChunkEncoder:
    return ChunkEncoder(TokenizerCalls(tokenizer_json, spell_out), limit=REMEMBERED_CHUNKS)


def _write_shards(batches: Iterator[pa.RecordBatch], folder: str, tokenizer_json: str, end_id: int, spell_out: bool) -> Iterator[pa.RecordBatch]:
    encoder = _chunk_encoder(tokenizer_json, spell_out)
    docs, ids, lengths, made = [], [], [], []

    def close() -> None:
        if docs:
            doc_ids, bounds = np.concatenate(docs), np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
            name = f"part-{TaskContext.get().partitionId():05d}-{len(made):04d}"
            path = write_file(folder, name, encode_shard(doc_ids, bounds, np.concatenate(ids)))
            made.append((path, int(doc_ids[0]), len(doc_ids), int(bounds[-1])))
            docs.clear(), ids.clear(), lengths.clear()

    held = 0
    for batch in slices(batches, "text", SLICE_BYTES):
        data, offsets = text_bytes(batch.column("text"))
        flat, bounds = encoder(data, offsets, chunk_starts(data, offsets, b" \n", WIDE_SPACES))
        docs.append(batch.column("doc_id").to_numpy(zero_copy_only=False))
        ids.append(np.insert(flat, bounds[1:], np.uint32(end_id)))
        lengths.append(np.diff(bounds) + 1)
        held += len(ids[-1])
        if held >= SHARD_TOKENS:
            close()
            held = 0
    close()
    columns = list(zip(*made)) or [[]] * 4
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.int64()))],
                                     ["path", "first_doc", "docs", "tokens"])


def write_tokens(docs: DataFrame, tokenizer_json: str, end_id: int, folder: str | None = None, spell_out: bool = False) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and write their ids, in ascending ``doc_id`` order.

    ``tokenizer_json`` is the content of a byte-level tokenizer file. Special tokens that a text
    spells out become their ids, as the library does it, or with ``spell_out`` stay ordinary text. A null or empty text gets its end id alone; an empty
    table gives no files. Returns one row per file in order: ``path``, ``first_doc``,
    ``docs``, ``tokens`` and ``start``, the number of ids in the files before it.
    """
    folder = folder or new_folder(docs.sparkSession, "tokens")
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write = partial(_write_shards, folder=folder, tokenizer_json=tokenizer_json, end_id=end_id, spell_out=spell_out)
    files = written(map_batches(ordered, write, "path string, first_doc long, docs long, tokens long"), "token-files")
    before = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
            shard = Shard(read_file(path))
            ids, bounds = shard.ids().astype("<u4"), shard.bounds
            raw = memoryview(ids.tobytes())
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard.doc_ids), pa.array(bounds[:-1] + start), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_documents(files: DataFrame) -> DataFrame:
    """Read the files that :func:`write_tokens` lists; one row per document.

    ``start`` is the number of ids in all documents before it, ``n_tokens`` its own ids with
    the end id, ``ids_crc32`` the checksum of its ids as little-endian 32-bit integers.
    """
    spread = files.select("path", "start").repartition(files.sparkSession.sparkContext.defaultParallelism * 4)
    return map_batches(spread, _read_shards, "doc_id long, start long, n_tokens long, ids_crc32 long")
