"""Text quality, learned from labelled documents.

Each text is described by statistics of its characters, words and lines. Random Fourier features
of these approximate a Gaussian kernel, so that a ridge regression on them can follow curved
boundaries. Its normal equations are sums over rows: tasks add up their rows, for each of ``FOLDS`` folds
apart, and the sums less a fold give the model that has not seen it. Scores of rows by such models
choose the ridge and calibrate the final score, isotonically, as the chance of label 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.llm.batches import importable, map_batches, slices, text_bytes, word_spans
from partsflow.llm.scratch import written

STATISTICS = ("bytes", "words", "word_length", "upper", "digits", "symbols", "stops", "shouts", "wide", "long_words", "short_words", "again", "variety", "line_length", "ended_lines")
FEATURES, FOLDS = 256, 4
RIDGES = tuple(10.0**k for k in range(-4, 3))
#: Scores are counted in cells of this width before they are calibrated.
CELL = 1 / 512
STOPS, SYMBOLS = np.zeros(256, bool), np.zeros(256, bool)
STOPS[list(b".,;:!?")] = True
SYMBOLS[list(b"#$%&*+/<=>@[\\]^_`{|}~")] = True


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; a null text counts as empty."""
    data, offsets = text_bytes(texts)
    size = np.diff(offsets)
    starts, ends, bounds = word_spans(data, offsets)
    words = np.diff(bounds)
    doc = np.repeat(np.arange(len(size)), words)
    length = ends - starts

    def share(marked: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marked)])
        return (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(1, size)

    def of_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc, values, len(size)) / np.maximum(1, words)

    # A word is told by its first and last eight bytes and its length.
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    head, tail = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64)
    for k in range(8):
        head = head * np.uint64(0x100000001B3) ^ np.where(k < length, padded[starts + k], 0).astype(np.uint64)
        tail = tail * np.uint64(0x100000001B3) ^ np.where(k < length, padded[ends - 1 - np.minimum(k, length - 1)], 0).astype(np.uint64)
    word = head * np.uint64(0x9E3779B97F4A7C15) ^ tail ^ (length.astype(np.uint64) << np.uint64(40))
    again = np.zeros(len(word), bool)
    again[1:] = (word[1:] == word[:-1]) & (doc[1:] == doc[:-1])
    order = np.lexsort((word, doc))
    fresh = np.ones(len(word), bool)
    fresh[1:] = (word[order][1:] != word[order][:-1]) | (doc[order][1:] != doc[order][:-1])
    distinct = np.bincount(doc[order], fresh, len(size))
    breaks = data == 10
    ended = np.zeros(len(data), bool)
    ended[1:] = breaks[1:] & np.isin(data[:-1], np.frombuffer(b".!?", np.uint8))
    lines = share(breaks) * size + 1
    return np.column_stack([
        np.log1p(size), np.log1p(words), np.log1p(of_words(length)), share((data >= 65) & (data <= 90)), share((data >= 48) & (data <= 57)),
        share(SYMBOLS[data]), share(STOPS[data]), share(data == 33), share(data >= 128), of_words(length > 12), of_words(length == 1), of_words(again),
        np.log1p(distinct) / np.maximum(1, np.log1p(words)), np.log1p(size / lines), share(ended) * size / lines,
    ])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, statistics(batch.column("text")).T)], ["doc_id", *STATISTICS])


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``STATISTICS`` of each of ``docs`` (``doc_id``, ``text``)."""
    return map_batches(docs.select("doc_id", "text"), _describe, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


@dataclass
class QualityModel:
    """Standardised statistics, their random features, weights, and the calibration curve."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None
    chance: np.ndarray | None = None

    def features(self, batch: pa.RecordBatch) -> np.ndarray:
        rng = np.random.default_rng(0)
        waves = rng.standard_normal((len(STATISTICS), FEATURES - 1)) / np.sqrt(len(STATISTICS))
        shifts = rng.uniform(0, 2 * np.pi, FEATURES - 1)
        x = np.column_stack([batch.column(s).to_numpy(zero_copy_only=False) for s in STATISTICS])
        x = np.clip((x - self.mean) / self.spread, -6, 6)
        return np.hstack([np.ones((len(x), 1)), np.cos(x @ waves + shifts) * np.sqrt(2 / FEATURES)])

    def score(self, batch: pa.RecordBatch) -> np.ndarray:
        if self.weights is None:
            return np.full(batch.num_rows, 0.5)
        return np.interp(self.features(batch) @ self.weights, self.raw, self.chance)


def _add_up(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    """Normal equations of a task's rows: for each fold the rows of Z'Z, with Z'y behind."""
    sums = np.zeros((FOLDS, FEATURES + 1, FEATURES + 1))
    for batch in batches:
        fold = batch.column("fold").to_numpy()
        z = np.hstack([model.features(batch), batch.column("label").to_numpy()[:, None]])
        for k in range(FOLDS):
            sums[k] += z[fold == k].T @ z[fold == k]
    fold, row = np.divmod(np.arange(FOLDS * (FEATURES + 1)), FEATURES + 1)
    yield pa.RecordBatch.from_arrays([pa.array(fold, pa.int32()), pa.array(row, pa.int32()), pa.array([r.tobytes() for r in sums.reshape(len(fold), -1)])], ["fold", "row", "sums"])


def _total(pdf: pd.DataFrame) -> pd.DataFrame:
    parts = sorted(pdf["sums"])  # in a fixed order, so that reruns agree
    return pdf[["fold", "row"]].head(1).assign(sums=sum(np.frombuffer(p) for p in parts).tobytes())


def ridge_weights(sums: np.ndarray, ridge: float) -> np.ndarray:
    free = np.full(FEATURES, ridge)
    free[0] = 1e-9  # the constant isn't held down
    return np.linalg.solve(sums[:-1, :-1] + np.diag(free), sums[:-1, -1])


def _cells(batches: Iterator[pa.RecordBatch], model: QualityModel, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        score = np.einsum("rf,rf->r", model.features(batch), weights[batch.column("fold").to_numpy()])
        cell = np.clip(np.round(score / CELL), -2 / CELL, 3 / CELL).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(cell), batch.column("label")], ["cell", "label"])


def isotonic(n: np.ndarray, positive: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function nearest to the shares ``positive / n``, by the middle of each step."""
    steps: list[tuple[float, float, float]] = []
    for step in zip(n.tolist(), positive.tolist(), (at * n).tolist()):
        while steps and steps[-1][1] * step[0] >= step[1] * steps[-1][0]:
            step = tuple(a + b for a, b in zip(steps.pop(), step))
        steps.append(step)
    n, positive, places = np.array(steps).T
    return places / n, positive / n


def fit(described: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all rows of ``labels`` (``doc_id``, ``label`` 0 or 1, null is left out) that ``described`` has."""
    spark = described.sparkSession
    importable(spark)
    known = labels.where("label IS NOT NULL").select("doc_id", F.col("label").cast("double").alias("label"))
    rows = written(known.join(described, "doc_id").withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int")), "labelled-texts")
    level = rows.agg(F.count("*").alias("n"), *(F.avg(s).alias(f"m_{s}") for s in STATISTICS), *(F.stddev_pop(s).alias(f"d_{s}") for s in STATISTICS)).first()
    if not level["n"]:
        return QualityModel(np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)))
    model = QualityModel(np.array([level[f"m_{s}"] for s in STATISTICS]), np.array([max(level[f"d_{s}"], 1e-6) for s in STATISTICS]))
    parts = map_batches(rows, partial(_add_up, model=model), "fold int, row int, sums binary")
    totals = parts.groupBy("fold", "row").applyInPandas(_total, "fold int, row int, sums binary").collect()
    sums = np.zeros((FOLDS, FEATURES + 1, FEATURES + 1))
    for r in totals:
        sums[r["fold"], r["row"]] = np.frombuffer(r["sums"])
    whole = sums.sum(0)

    def unseen(ridge: float) -> tuple[float, np.ndarray]:
        """Squared error over all folds of the models that haven't seen them, and those models."""
        weights = np.array([ridge_weights(whole - part, ridge) for part in sums])
        ends = np.hstack([weights, np.full((FOLDS, 1), -1.0)])
        return float(np.einsum("ki,kij,kj->", ends, sums, ends)), weights

    ridge = min(RIDGES, key=lambda r: unseen(r)[0])
    cells = map_batches(rows, partial(_cells, model=model, weights=unseen(ridge)[1]), "cell int, label double")
    found = cells.groupBy("cell").agg(F.count("*").alias("n"), F.sum("label").alias("positive")).orderBy("cell").collect()
    n, positive, at = (np.array([r[c] for r in found], float) for c in ("n", "positive", "cell"))
    model.weights = ridge_weights(whole, ridge)
    model.raw, model.chance = isotonic(n, positive, at * CELL)
    return model


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(batch))], ["doc_id", "score"])


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` of each of ``docs`` (``doc_id``, ``text``): the chance that its label is 1.

    ``labels`` (``doc_id``, ``label``) are learned from; ids and any further columns of ``docs`` are not.
    A null text is an empty one and gets a score too. Repeated rows of ``docs`` are returned as often as
    they occur. Without any label for ``docs`` every score is 0.5; with one kind of label, that label.
    """
    described = written(describe(docs), "text-statistics")
    return map_batches(described, partial(_score, model=fit(described, labels)), "doc_id long, score double")
