"""The stages of the corpus pipeline, alone and in a row, over made-up documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from partsflow.llm import line_dedup, sentence_pieces

#: Names that a step could use for a column of its own.
CLASHING = ("doc", "gone", "copies", "copy", "line", "original", "number", "size", "label", "ids", "place", "component_id", "language", "_copy", "_doc")


def test_lines_are_only_removed_where_another_document_keeps_them(spark, documents):
    random.seed(8)
    line = lambda: " ".join("".join(random.choice("abcdefghijkl") for _ in range(6)) for _ in range(12))
    a, b, c = ([line() for _ in range(6)] for _ in range(3))
    own = [line() for _ in range(3)]
    rows = {1: a, 2: b, 3: a[:3] + own[:1] + b[:3], 4: [c[0], own[1], c[0], c[0], c[0]], 5: a[:5] + [a[5] + " more"], 6: a[:3] + own[:1] + b[:3],
            7: a + own[2:], 8: own[2:] + c[3:4]}
    docs = documents([(d, "\n".join(lines)) for d, lines in rows.items()]).withColumn("n_chars", F.length("text"))
    removed = {r["doc_id"]: r["removed"] for r in line_dedup.repeated_lines(docs).collect()}
    assert removed == {3: [0, 1, 2, 4, 5, 6], 4: [2, 3, 4], 5: [0, 1, 2, 3, 4], 6: list(range(7)), 7: list(range(6)), 8: [0]}
    shorter = corpus_pipeline.without_repeated_lines(spark, docs, "")
    left = {r["doc_id"]: r["text"].split("\n") for r in shorter.collect()}
    # 5 and 7 are copies of 1, and 6 of 3. The line that only 7 has before 8 stays in 8, as 7 will be dropped.
    assert left == {1: a, 2: b, 3: own[:1], 4: [c[0], own[1]], 5: rows[5], 6: own[:1], 7: a, 8: rows[8]}
    kept = {r["doc_id"] for r in corpus_pipeline.one_of_each_group(spark, shorter, "").collect()}
    assert kept == {1, 2, 3, 4, 8}


def test_whole_chain(spark, odd_documents, piece_model, tmp_path):
    docs = odd_documents.dropDuplicates(["doc_id"]).where("doc_id < 300").unionByName(
        spark.createDataFrame([(1001, None, None, None, None), (1002, "", "en", "s", 0), (1003, "The words of one long text. " * 40_000, "en", None, 7)], odd_documents.schema))
    docs = docs.withColumns({c: F.lit("x") for c in CLASHING})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    before = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, str(tmp_path))
        assert after.columns == docs.columns and 0 < after.count()
        before = after
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    texts = {r["doc_id"]: r["text"] for r in sentence_pieces.decode_documents(encoded, piece_model).collect()}
    assert 100 < len(texts) < 300 and 1001 not in texts and 1002 not in texts
    original = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all(len(text) <= len(original[d]) for d, text in texts.items())


def test_no_documents(spark, odd_documents, tmp_path):
    odd_documents.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
