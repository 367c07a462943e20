"""Encoding with merge-type SentencePiece vocabularies, and decoding.

A chunk of text starts as single characters. Every adjacent pair that the vocabulary knows
waits in an agenda ordered by score, then position; the best pair is merged, which
brings up to two new pairs, until no known pair is left. Characters without a piece fall
back to their bytes. Each batch's newly seen chunks are checked against the sentencepiece
library, so a difference stops the job instead of reaching its output.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from partsflow.llm.batches import map_batches, slices, text_bytes
from partsflow.llm.chunk_ids import ChunkEncoder, chunk_starts, ids_column

SPACE = "▁"  # stands for a space in pieces
SLICE_BYTES = 2 << 20  # more text at once repeats more of its chunks


class PieceVocabulary:
    """Pieces, scores and ids of a merge-type model, and its agenda encoder."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self.library
        self.ids: dict[str, int] = {}
        self.ranks: dict[str, float] = {}
        self.bytes: list[int] = [pieces.unk_id()] * 256
        for k in range(pieces.get_piece_size()):
            if pieces.is_byte(k):
                self.bytes[int(pieces.id_to_piece(k)[1:-1], 16)] = k
            elif not (pieces.is_control(k) or pieces.is_unknown(k) or pieces.is_unused(k)):
                piece = pieces.id_to_piece(k)
                self.ids[piece], self.ranks[piece] = k, -pieces.get_score(k)
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("pieces that reach over a space can't be encoded chunk by chunk")

    def merge(self, text: str) -> list[int]:
        """Ids of ``text``, in which ``SPACE`` stands for spaces."""
        ids, ranks = self.ids, self.ranks
        if text in ids and len(text) == 1:
            return [ids[text]]
        parts = list(text)
        size = len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = []
        for k in range(size - 1):
            pair = parts[k] + parts[k + 1]
            if pair in ranks:
                agenda.append((ranks[pair], k, pair))
        heapq.heapify(agenda)
        while agenda:
            _, k, pair = heapq.heappop(agenda)
            right = after[k]
            if not parts[k] or right >= size or len(parts[k]) + len(parts[right]) != len(pair) or parts[k] + parts[right] != pair:
                continue  # one of the two has been merged since
            parts[k], parts[right] = pair, ""
            after[k] = nxt = after[right]
            if nxt < size:
                before[nxt] = k
                new = pair + parts[nxt]
                if new in ranks:
                    heapq.heappush(agenda, (ranks[new], k, new))
            prev = before[k]
            if prev >= 0:
                new = parts[prev] + pair
                if new in ranks:
                    heapq.heappush(agenda, (ranks[new], prev, new))
        out = []
        for part in parts:
            if part:
                found = ids.get(part)
                out += [found] if found is not None else [self.bytes[b] for b in part.encode()]
        return out

    def encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """Ids of chunks that each start with a space, as little-endian 32-bit integers."""
        texts = [c.decode() for c in chunks]
        found = [self.merge(t.replace(" ", SPACE)) for t in texts]
        # The library adds the first space itself, and gives nothing for an empty text.
        longer = [k for k, t in enumerate(texts) if len(t) > 1]
        for k, ids in zip(longer, self.library.encode([texts[k][1:] for k in longer], num_threads=1)):
            if found[k] != ids:
                raise AssertionError(f"ids of {texts[k]!r} differ from the sentencepiece library")
        return [np.array(f, "<u4").tobytes() for f in found]


@lru_cache(maxsize=4)
def _vocabulary(model: bytes) -> tuple[PieceVocabulary, ChunkEncoder]:
    vocabulary = PieceVocabulary(model)
    return vocabulary, ChunkEncoder(vocabulary.encode_chunks)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


#: What can be returned for each document: the column's type and how it is made from the
#: ids as a list, the vocabulary and the ids' decimal forms.
OUTPUTS = {
    "ids": "array<int>",
    "decoded": "string",
    "n_tokens": "long",
    "ids_sha256": "string",
    "decoded_sha256": "string",
}


def _encode(batches: Iterator[pa.RecordBatch], model: bytes, end_id: int | None, outputs: list[str]) -> Iterator[pa.RecordBatch]:
    vocabulary, encoder = _vocabulary(model)
    decimals = [str(k) for k in range(vocabulary.library.get_piece_size())]
    decode = vocabulary.library.decode
    for batch in slices(batches, "text", SLICE_BYTES):
        texts = pc.fill_null(batch.column("text"), "")
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        data, offsets = text_bytes(spaced)
        flat, bounds = encoder(data, offsets, chunk_starts(data, offsets, b" ", [SPACE]))
        if end_id is not None:
            flat = np.insert(flat, bounds[1:], np.uint32(end_id))
            bounds = bounds + np.arange(len(bounds))
        columns = [batch.column("doc_id")]
        made: dict[str, list] = {name: [] for name in outputs}
        if outputs != ["ids"]:
            for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
                ids = flat[a:b].tolist()
                text = decode(ids) if ids and ("decoded" in made or "decoded_sha256" in made) else ""
                if "n_tokens" in made:
                    made["n_tokens"].append(b - a)
                if "ids_sha256" in made:
                    made["ids_sha256"].append(_digest(" ".join(map(decimals.__getitem__, ids))))
                if "decoded" in made:
                    made["decoded"].append(text)
                if "decoded_sha256" in made:
                    made["decoded_sha256"].append(_digest(text))
        for name in outputs:
            columns.append(ids_column(flat.view(np.int32), bounds).cast(pa.list_(pa.int32())) if name == "ids" else pa.array(made[name]))
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", *outputs])


def encode_documents(docs: DataFrame, model: bytes, end_id: int | None = None, outputs: tuple[str, ...] = ("ids",)) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) with the SentencePiece model whose file content is ``model``.

    Returns ``doc_id`` and the chosen ``outputs``: ``ids``, ``n_tokens``, ``decoded`` (the
    library's text for the ids), or digests of the ids (decimal, joined by spaces) and of
    the decoded text. ``end_id`` is appended to every document. A null text is an empty one
    and has no ids but the end id.
    """
    schema = ", ".join(["doc_id long", *(f"{name} {OUTPUTS[name]}" for name in outputs)])
    encode = partial(_encode, model=model, end_id=end_id, outputs=list(outputs))
    return map_batches(docs.select("doc_id", "text"), encode, schema)


def _decode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    library = _vocabulary(model)[0].library
    for batch in batches:
        texts = [library.decode(ids) if ids else "" for ids in batch.column("ids").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Texts of ``encoded`` (``doc_id``, ``ids``); null or no ids give an empty text."""
    return map_batches(encoded.select("doc_id", "ids"), partial(_decode, model=model), "doc_id long, text string")
