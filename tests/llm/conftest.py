"""Shared helpers of the corpus operators' tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame


@pytest.fixture
def documents(spark):
    """Build a table of documents from (doc_id, text) rows."""
    return lambda rows: spark.createDataFrame(rows, "doc_id long, text string")


@pytest.fixture(scope="session")
def odd_documents(spark) -> DataFrame:
    """A thousand documents with nulls and repeated rows."""
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet"))


def tokenizer_bytes(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return tokenizer_bytes("byte_bpe_50k.json").decode()


@pytest.fixture(scope="session")
def piece_model() -> bytes:
    return tokenizer_bytes("piece_bpe_32k.model")


@pytest.fixture
def odd_texts() -> list[str]:
    """White space, other scripts and markers that tokenizers treat in their own way."""
    return ["", "  a  b ", "x  y   z \n\n\n a\t\n b", "<|endoftext|> it's 12'll ", "▁ ▁a  ▁", "\n\n", "a\r\n b\r\n  c",
            "日本語 テスト　 x", "😀 😀‍👩 \x1c a\x85 b", "<s> </s> <0x41>", " ", "don't  stop   x", "word " * 3000, "a<|endoftext|>b <|endoftext|>\n<|endoftext|>", "end \n start"]
