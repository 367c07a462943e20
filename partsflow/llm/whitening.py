"""Whitening embeddings: uncorrelated components of variance one.

Entries become whole numbers, so sums over all vectors are exact and come out the same in any
order. Their covariance is taken apart by spectral divide and conquer: the polar factor of the
covariance less a shift tells components above the shift from those below, which splits the space
in two, and each part again until single components are left. Only a matrix of the vectors' length
is on the driver; means and components are then sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.llm.batches import map_batches
from partsflow.llm.scratch import written

SCALE, OFFSET = 1024, 100_000
#: Entries from this size on are no longer whole-number steps apart once scaled.
LARGEST = 2.0**42
EPS = np.finfo(float).eps
EXACT = pa.decimal128(38, 0)


# ------------------------------------------------------------------ components of a matrix

def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: its eigenvectors with the signs of their
    eigenvalues. Each step is weighted by how small a singular value can still be (QDWH)."""
    size = len(matrix)
    x, least = matrix / np.linalg.norm(matrix), EPS
    for _ in range(20):
        square = least * least
        root = np.sqrt(1 + np.cbrt(4 * (1 - square) / square**2))
        a = root + np.sqrt(max(0.0, 8 - 4 * (root**2 - 1) + 8 * (2 - square) / (square * root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))[0]
        new = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        new, moved = (new + new.T) / 2, np.linalg.norm(new - x)
        x, least = new, min(1.0, least * (a + b * square) / (1 + c * square))
        if least > 1 - 1e-8 and moved < 1e-10 * np.sqrt(size):
            break
    return x


def _split(matrix: np.ndarray, scale: float) -> tuple[np.ndarray, int] | None:
    """A basis whose first vectors span the components above some shift, and their number."""
    size = len(matrix)
    middle, spread = np.trace(matrix) / size, np.linalg.norm(matrix - np.diag(np.full(size, np.trace(matrix) / size)))
    start = np.random.default_rng(size).standard_normal((size, size))
    best, least = None, np.inf
    # The mean always has components on both sides; the median halves them more evenly.
    for shift in (np.median(np.diag(matrix)), middle, *(middle + spread / size * t for t in (0.37, -0.37, 0.11, -0.11))):
        projector = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
        above = round(np.trace(projector))
        if not 0 < above < size:
            continue
        basis = np.linalg.qr(projector @ start[:, :above], mode="complete")[0]
        basis = np.linalg.qr(projector @ basis[:, :above], mode="complete")[0]
        left = np.linalg.norm(basis[:, above:].T @ matrix @ basis[:, :above])
        if left < least:
            best, least = (basis, above), left
        if least <= 4 * size * EPS * scale:
            break
    return best


def principal_components(matrix: np.ndarray, scale: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as rows."""
    size = len(matrix)
    scale = np.linalg.norm(matrix) if scale is None else scale
    level = np.diag(np.full(size, np.trace(matrix) / max(1, size)))
    parts = None if size < 2 or np.linalg.norm(matrix - level) <= size * EPS * scale else _split(matrix, scale)
    if parts is None:
        values, vectors = np.diag(matrix).copy(), np.eye(size)
    else:
        basis, above = parts
        found = []
        for part in (basis[:, :above], basis[:, above:]):
            inner = part.T @ matrix @ part
            values, vectors = principal_components((inner + inner.T) / 2, scale)
            found.append((values, vectors @ part.T))
        values, vectors = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[order]


# ------------------------------------------------------------------ exact sums

def _whole_vectors(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and scaled whole-number vectors of a batch, for each length that occurs."""
    lists = batch.column("embedding").cast(pa.large_list(pa.float64()))
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = pc.fill_null(lists.flatten(), np.nan).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    bad = np.concatenate([[0], np.cumsum(~(np.abs(flat) < LARGEST))])
    usable = (sizes > 0) & (bad[ends] == bad[ends - sizes])
    for size in np.unique(sizes[usable]):
        rows = np.flatnonzero(usable & (sizes == size))
        yield rows, np.floor(flat[(ends - size)[rows][:, None] + np.arange(size)] * SCALE).astype(np.int64) + OFFSET


def _exact(values: np.ndarray, most: int) -> np.ndarray:
    """``values`` as they are if products of ``most`` times their size fit 64 bits, else as integers of any size."""
    return values if int(np.abs(values).max(initial=0)) * most < 1 << 62 else values.astype(object)


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of vectors and sum of each of their dimensions, by length."""
    found: dict[int, list] = {}
    for batch in batches:
        for _, x in _whole_vectors(batch):
            n, total = found.get(x.shape[1], (0, 0))
            found[x.shape[1]] = [n + len(x), total + _exact(x, len(x)).sum(0).astype(object)]
    rows = [(size, k, n, int(t)) for size, (n, total) in found.items() for k, t in enumerate(total)]
    columns = list(zip(*rows)) or [[]] * 4
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64(), EXACT))], ["size", "i", "n", "total"])


def _products(batches: Iterator[pa.RecordBatch], centre: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums of products of each two dimensions, of vectors less ``centre``."""
    size, total = len(centre), 0
    for batch in batches:
        for _, x in _whole_vectors(batch):
            if x.shape[1] == size:
                x = x - centre
                rows = (1 << 53) // max(1, int(np.abs(x).max()) ** 2)  # as many add up exactly as doubles
                for k in range(0, len(x), max(1, rows)):
                    part = x[k : k + max(1, rows)].astype(float if rows else object)
                    total = total + (part.T @ part).astype(np.int64 if rows else object).astype(object)
    i, j = np.triu_indices(size)
    sums = [int(t) for t in total[i, j]] if isinstance(total, np.ndarray) else []
    yield pa.RecordBatch.from_arrays([pa.array(i[: len(sums)], pa.int32()), pa.array(j[: len(sums)], pa.int32()), pa.array(sums, EXACT)], ["i", "j", "total"])


@dataclass
class Whitening:
    """What whitens a vector: mean as a whole ``centre`` and what is left, ``rest`` / ``n``; components and their variances."""

    n: int
    centre: np.ndarray
    rest: list[int]
    variances: np.ndarray
    components: np.ndarray
    whole_variance: float


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on all of ``vectors``; None where none is usable."""
    sums = map_batches(vectors.select("embedding"), _totals, "size int, i int, n long, total decimal(38,0)")
    sums = sums.groupBy("size", "i").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    sums = written(sums, "vector-sums")
    common = sums.where("i = 0").orderBy(F.desc("n"), "size").first()
    if common is None:
        return None
    n, total = common["n"], [int(r["total"]) for r in sums.where(F.col("size") == common["size"]).orderBy("i").collect()]
    centre = np.array([(2 * t + n) // (2 * n) for t in total], np.int64)
    rest = [t - n * int(c) for t, c in zip(total, centre)]
    products = map_batches(vectors.select("embedding"), partial(_products, centre=centre), "i int, j int, total decimal(38,0)")
    covariance = np.zeros((len(centre), len(centre)))
    for row in products.groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        i, j = row["i"], row["j"]
        covariance[i, j] = covariance[j, i] = (n * int(row["total"]) - rest[i] * rest[j]) / n**2
    variances, axes = principal_components(covariance)
    axes *= np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(1)])[:, None]
    return Whitening(n, centre, rest, variances[:components], axes[:components], float(np.trace(covariance)))


def _whiten(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    n, rest = model.n, np.array(model.rest, object)
    left = sum(r * r for r in model.rest)
    flat = model.variances <= len(model.centre) * EPS * max(model.variances[0], EPS)
    scaled = model.components / np.sqrt(np.where(flat, np.nan, model.variances))[:, None]
    for batch in batches:
        for rows, x in _whole_vectors(batch):
            if x.shape[1] != len(model.centre):
                continue
            x = x - model.centre
            exact = _exact(x, max(n, int(np.abs(x).max())) * x.shape[1])
            squares, crossed = (exact * exact).sum(1), (exact * rest.astype(exact.dtype)).sum(1)
            deviation = [n * n * int(s) - 2 * n * int(c) + left for s, c in zip(squares, crossed)]
            white = (x - np.array([r / n for r in model.rest])) @ scaled.T
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows)), pa.array([d if d < 10**38 else None for d in deviation], EXACT),
                 *(pa.array(w, from_pandas=True) for w in white.T)],
                ["vec_id", "deviation", *(f"w{k}" for k in range(white.shape[1]))],
            )


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Whiten ``vectors`` (``vec_id``, ``embedding``) along their first ``components``.

    Entries c count as the whole numbers floor(1024 c) + 100000. All vectors are fitted and all
    are returned but for those that are null or empty, hold null, non-finite or huge entries (from
    2^42), or differ in length from most (of equally common lengths the shorter is taken).
    Further columns are ignored, and repeated rows count and come back as often as they occur.

    One row per vector and component, numbered by falling variance: ``n`` vectors fitted;
    ``deviation``, the exact sum of squares of n times the vector less the sum of all (null beyond 38
    digits); ``whitened``, null for a component in which the vectors don't vary; ``explained``,
    the component's share of the variance; ``identity_error``, by how much the covariance of all
    whitened values differs at most from the identity.
    """
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    model = fit(vectors, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    every = range(len(model.variances))
    columns = "vec_id long, deviation decimal(38,0), " + ", ".join(f"w{k} double" for k in every)
    white = written(map_batches(vectors.select("vec_id", "embedding"), partial(_whiten, model=model), columns), "whitened")
    pairs = list(combinations_with_replacement(every, 2))
    found = white.agg(*(F.covar_pop(f"w{i}", f"w{j}") for i, j in pairs)).first()
    error = max((abs(v - (i == j)) for v, (i, j) in zip(found, pairs) if v is not None), default=None)
    share = [float(v) / model.whole_variance if model.whole_variance else 0.0 for v in model.variances]
    parts = F.array(*(F.struct(F.lit(k + 1).alias("component"), F.col(f"w{k}").alias("whitened"), F.lit(share[k]).alias("explained")) for k in every))
    return white.select("vec_id", "deviation", F.explode(parts).alias("part")).select(
        "vec_id", "part.component", F.lit(model.n).cast("long").alias("n"), "deviation", "part.whitened", "part.explained",
        F.lit(error).cast("double").alias("identity_error"),
    )
