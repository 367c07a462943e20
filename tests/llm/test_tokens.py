"""Token files and SentencePiece ids equal what the tokenizer libraries give."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from partsflow.llm import sentence_pieces, token_store


@pytest.mark.parametrize("source,spell_out", [("built", False), ("built", True), ("odd", False)])
def test_stored_ids_match_the_tokenizer(documents, odd_documents, byte_tokenizer, odd_texts, source, spell_out):
    docs = documents([*enumerate(odd_texts), (99, None)]) if source == "built" else odd_documents
    plain = Tokenizer.from_str(byte_tokenizer)
    if spell_out:
        plain.encode_special_tokens = True
    found = token_store.read_documents(token_store.write_tokens(docs, byte_tokenizer, end_id=2, spell_out=spell_out)).orderBy("doc_id").collect()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}
    assert [r["doc_id"] for r in found] == sorted(texts)
    start = 0
    for row in found:
        ids = [*plain.encode(texts[row["doc_id"]], add_special_tokens=False).ids, 2]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_single_tokens_are_read_without_the_rest():
    rng = np.random.default_rng(1)
    ids = (2 ** rng.uniform(0, 31, 5000)).astype(np.uint32)
    ids[::7] = 0
    shard = token_store.Shard(b"".join(token_store.encode_shard(np.array([4, 9]), np.array([0, 10, 5000]), ids)))
    assert [shard.token(i) for i in range(len(ids))] == ids.tolist() == shard.ids().tolist()
    assert shard.document(0) == ids[:10].tolist()
    with pytest.raises(IndexError):
        shard.token(5000)


@pytest.mark.parametrize("width", [1, 7, 8, 13, 31, 32])
def test_packed_bits(width):
    values = np.random.default_rng(width).integers(0, 1 << 32, token_store.STEP + 77, np.uint32)
    bits = np.unpackbits(values.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    packed = token_store.pack(values, width)
    assert packed == np.packbits(bits, bitorder="little").tobytes()
    assert (token_store.unpack(packed, width, len(values)) == values & np.uint32((1 << width) - 1)).all()


def test_no_documents_give_no_files(documents, byte_tokenizer):
    assert token_store.write_tokens(documents([]), byte_tokenizer, end_id=2).count() == 0


@pytest.mark.parametrize("source", ["built", "odd"])
def test_pieces_match_the_library(documents, odd_documents, piece_model, odd_texts, source):
    docs = documents([*enumerate(odd_texts), (99, None)]) if source == "built" else odd_documents
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}
    encoded = sentence_pieces.encode_documents(docs, piece_model, end_id=2, outputs=("ids", "decoded"))
    for row in encoded.collect():
        ids = [*library.encode(texts[row["doc_id"]]), 2]
        assert (row["ids"], row["decoded"]) == (ids, library.decode(ids))
    decoded = sentence_pieces.decode_documents(encoded, piece_model).collect()
    assert {r["doc_id"]: r["text"] for r in decoded} == {r["doc_id"]: r["decoded"] for r in encoded.collect()}
