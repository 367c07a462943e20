"""Whitened embeddings against numpy's eigenvectors and exact whole-number sums."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from partsflow.llm import whitening


@pytest.mark.parametrize("values", [
    [5.0, 3, 2, 1], [1.0] * 5, [4.0, 4, 4, 1, 1, 0], [1e9, 1, 1e-3, 0], [0.0, 0, 0], [2.0], list(np.geomspace(1, 1e-8, 40)), [1.0] * 20 + [1 + 1e-12] * 20,
])
def test_components_of_a_known_matrix(values):
    turned = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))[0]
    matrix = turned @ np.diag(values) @ turned.T
    matrix = (matrix + matrix.T) / 2
    found, axes = whitening.principal_components(matrix)
    scale = max(values) or 1
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=1e-13 * scale)
    assert np.allclose(axes @ axes.T, np.eye(len(values)), atol=1e-13)
    assert np.allclose(axes @ matrix, found[:, None] * axes, rtol=0, atol=1e-13 * scale)


def expected(vectors: dict[int, list[float]], components: int = 8) -> dict[tuple[int, int], tuple[int, float, float]]:
    """Deviation, size of the whitened value and explained share, straight from the definitions."""
    whole = {k: [math.floor(1024 * float(c)) + 100000 for c in v] for k, v in vectors.items()}
    n, sums = len(whole), [sum(c) for c in zip(*whole.values())]
    centred = np.array(list(whole.values()), float) - np.array([s / n for s in sums])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    out = {}
    for row, (k, x) in zip(centred, whole.items()):
        deviation = sum((n * a - s) ** 2 for a, s in zip(x, sums))
        for c in range(min(components, len(values))):
            out[k, c + 1] = (deviation, abs(row @ axes[:, -1 - c]) / np.sqrt(values[-1 - c]), values[-1 - c] / values.sum())
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whitened_vectors_match_the_definitions(spark, folder):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "embeddings.parquet"))
    found = whitening.whiten(table.withColumns({"n": table["vec_id"], "size": table["vec_id"], "w0": table["vec_id"]})).collect()
    usable = {r["vec_id"]: r["embedding"] for r in table.collect()
              if r["embedding"] and all(c is not None and math.isfinite(c) for c in r["embedding"])}
    wanted = expected(usable)
    assert len(found) == len(wanted) == 8 * len(usable)
    for row in found:
        deviation, size, share = wanted[row["vec_id"], row["component"]]
        assert (row["n"], int(row["deviation"])) == (len(usable), deviation)
        assert abs(row["whitened"]) == pytest.approx(size, abs=1e-8)
        assert row["explained"] == pytest.approx(share, rel=1e-9)
        assert row["identity_error"] < 1e-9


def test_unusual_vectors(spark):
    build = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert whitening.whiten(build([])).count() == 0
    assert whitening.whiten(build([(1, None), (2, []), (3, [float("nan")]), (4, [None, 1.0])])).count() == 0
    # Vectors that don't vary have components but no whitened value.
    same = whitening.whiten(build([(1, [0.5, 0.5]), (2, [0.5, 0.5])])).collect()
    assert [(int(r["deviation"]), r["whitened"], r["explained"], r["identity_error"]) for r in same] == [(0, None, 0.0, None)] * 4
    # Another length than most, and an infinite entry, take no part; large entries stay exact.
    rows = [(1, [1e9, 0.0]), (2, [-1e9, 1.0]), (3, [3.0]), (4, [float("inf"), 1.0]), (5, [2.0, 2.0]), (5, [2.0, 2.0])]
    found = whitening.whiten(build(rows)).where("component = 1").collect()
    assert sorted(r["vec_id"] for r in found) == [1, 2, 5, 5] and {r["n"] for r in found} == {4}
    whole = [[math.floor(1024 * c) + 100000 for c in v] for k, v in rows if k not in (3, 4)]
    sums = [sum(c) for c in zip(*whole)]
    assert {int(r["deviation"]) for r in found} == {sum((4 * a - s) ** 2 for a, s in zip(x, sums)) for x in whole}
