"""Quality scores on held-out labels, and what each text statistic counts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from partsflow.llm import quality


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    labels = labels.select("doc_id", F.col("quality").alias("label"), F.pmod(F.xxhash64("doc_id"), F.lit(5)).alias("part"))
    found = quality.score(docs, labels.where("part > 0")).join(labels.where("part = 0"), "doc_id").select("score", "label").toPandas()
    good, bad = found.score[found.label == 1].to_numpy(), found.score[found.label == 0].to_numpy()
    ranked = (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2
    print("ranked right", ranked, "agree", ((found.score >= 0.7) == found.label).mean(), "good kept", (good >= 0.7).mean(), "bad dropped", (bad < 0.7).mean())
    assert ranked > 0.9 and ((found.score >= 0.7) == found.label).mean() > 0.93
    assert found.score.between(0, 1).all()


def test_statistics_of_a_text():
    row = dict(zip(quality.STATISTICS, quality.statistics(pa.array(["A a a b!\nCé 12 |", None, "x" * 20]))[0]))
    n = len("A a a b!\nCé 12 |".encode())
    assert np.isclose([row[k] * n for k in ("upper", "digits", "symbols", "stops", "shouts", "wide")], [2, 2, 1, 1, 1, 2]).all()
    assert row["again"] == 1 / 7 and row["short_words"] == 4 / 7 and row["ended_lines"] == 0.5
    assert row["variety"] == pytest.approx(np.log(7) / np.log(8))
    assert quality.statistics(pa.array([], pa.string())).shape == (0, len(quality.STATISTICS))


def test_isotonic_steps_rise():
    at, chance = quality.isotonic(np.array([2.0, 2, 1, 4]), np.array([0.0, 2, 0, 4]), np.array([0.0, 1, 2, 3]))
    assert at.tolist() == [0, 4 / 3, 3] and chance.tolist() == [0, 2 / 3, 1]


def test_unusual_documents(spark, documents):
    labels = lambda rows: spark.createDataFrame(rows, "doc_id long, label int")
    docs = documents([(1, None), (2, ""), (3, "word " * 200_000), (4, "a b"), (4, "a b")]).withColumns({"label": F.lit(7), "fold": F.lit("x"), "bytes": F.lit(0)})
    assert [r["score"] for r in quality.score(docs, labels([])).collect()] == [0.5] * 5
    assert {r["score"] for r in quality.score(docs, labels([(1, 1), (3, 1), (4, None), (9, 0)])).collect()} == {1.0}
    assert quality.score(documents([]), labels([(1, 1)])).count() == 0
