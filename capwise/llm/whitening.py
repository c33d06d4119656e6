"""Whiten embeddings along their leading components.

The covariance matrix is summed by Spark; what is left is a matrix as wide as one
vector, whose leading eigenvalues are isolated by spectrum slicing.  By Sylvester's law
the factors L D L^T of a matrix shifted by s have as many positive pivots as it has
eigenvalues above s, so counts at a few shifts fence in the k-th eigenvalue alone.
Rayleigh quotient iteration then converges cubically to its eigenvector, and counts
just above and below the result certify that it is the k-th.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capwise.llm.vectors import matrix, usable
from capwise.session import Scratch

#: Eigenvalues closer than this, relative to the largest, count as equal.
CLOSE = 1e-11
#: Pivots of one row, rather than two, are taken from this share of the largest entry on (Bunch and Parlett).
PIVOT = (1 + 17 ** 0.5) / 8


def eigenvalues_above(a: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of its L D L^T factors."""
    a, above = a - shift * np.eye(len(a)), 0
    while len(a):
        size = np.abs(a)
        d = int(size.diagonal().argmax())
        i, j = divmod(int(size.argmax()), len(a))
        if size[i, j] == 0:
            break
        if size[d, d] >= PIVOT * size[i, j]:
            pivot, above = [d], above + (a[d, d] > 0)
        else:
            pivot, above = [i, j], above + 1  # a block with one eigenvalue of each sign
        rest = np.delete(np.arange(len(a)), pivot)
        column = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - column @ np.linalg.solve(a[np.ix_(pivot, pivot)], column.T)
    return above


def _fence(a: np.ndarray, k: int, low: float, high: float, close: float) -> tuple[float, float]:
    """Narrow an interval that holds the k-th eigenvalue until it holds no other, or only ones equal to it."""
    below, above = eigenvalues_above(a, low), eigenvalues_above(a, high)
    while (below > k or above < k - 1) and high - low > close:
        middle = (low + high) / 2
        n = eigenvalues_above(a, middle)
        if n >= k:
            low, below = middle, n
        else:
            high, above = middle, n
    return low, high


def leading_components(a: np.ndarray, top: int) -> list[tuple[float, np.ndarray]]:
    """(eigenvalue, unit eigenvector) of a covariance matrix, largest first; those without variance are left out.

    Equal eigenvalues get orthogonal vectors.
    """
    if not a.size or not np.abs(a).max() > 0:
        return []
    reach = float(np.abs(a).sum(1).max())  # no eigenvalue is larger
    close, found = CLOSE * reach, []
    for k in range(1, min(top, eigenvalues_above(a, close)) + 1):
        low, high = _fence(a, k, close, reach + close, close)
        while True:
            value, vector = _rayleigh(a, (low + high) / 2, [v for _, v in found], k)
            if low - close <= value <= high + close and eigenvalues_above(a, value - close) >= k > eigenvalues_above(a, value + close):
                break
            middle = (low + high) / 2  # it went to another eigenvalue: start closer
            low, high = (middle, high) if eigenvalues_above(a, middle) >= k else (low, middle)
        found.append((value, vector))
    return found


def _rayleigh(a: np.ndarray, shift: float, earlier: list[np.ndarray], seed: int) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from a shift, orthogonal to the vectors found earlier."""
    def clean(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            for e in earlier:
                v = v - (e @ v) * e
            v = v / np.linalg.norm(v)
        return v

    def solved(shift: float, v: np.ndarray) -> np.ndarray:
        for nudge in (0, 1e-14, 1e-13):  # for a shift that is an eigenvalue to the last bit
            try:
                w = np.linalg.solve(a - (shift + nudge * np.abs(a).max()) * np.eye(len(a)), v)
            except np.linalg.LinAlgError:
                continue
            if np.isfinite(w).all():
                return clean(w / np.abs(w).max())
        return v

    vector = clean(np.random.default_rng(seed).normal(size=len(a)))
    for _ in range(3):  # settle on what is nearest to the shift first
        vector = solved(shift, vector)
    value, last = vector @ a @ vector, np.inf
    for _ in range(20):
        residual = np.linalg.norm(a @ vector - value * vector)
        if residual >= last / 2:
            break
        last, best = residual, (value, vector)
        vector = solved(value, vector)
        value = vector @ a @ vector
    return best


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's sum for each dimension, in two parts that can't overflow."""
    high = low = np.zeros(0, np.int64)
    add = lambda a, b: np.pad(a, (0, max(0, len(b) - len(a)))) + np.pad(b, (0, max(0, len(a) - len(b))))
    for batch in batches:
        x = matrix(batch["x"])
        high, low = add(high, (x >> 32).sum(0)), add(low, (x & 0xFFFFFFFF).sum(0))
    yield pa.RecordBatch.from_pydict({"place": np.arange(len(high)), "high": high, "low": low})


def _products(mean: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's products of centred dimensions; ``place`` numbers the pairs on and above the diagonal."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            x = _padded(matrix(batch["x"]), len(mean)) - mean
            total += x.T @ x
        upper = total[np.triu_indices(len(mean))]
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(upper)), "value": upper})
    return run


def _padded(x: np.ndarray, width: int) -> np.ndarray:
    return np.pad(x, ((0, 0), (0, width - x.shape[1])))


def _project(n: int, sums: list[int], components: list[tuple[float, np.ndarray]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    mean = np.array([s / n for s in sums])
    onto = np.array([v / e ** 0.5 for e, v in components]).T
    wrapped = np.array([s % 2 ** 64 for s in sums], np.uint64).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _padded(matrix(batch["x"]), len(mean))
            off = n * x - wrapped  # exact if it fits, as the sum of squares is: overflow only wraps around
            fits = ((n * (x - mean)) ** 2).sum(1) < 2 ** 63 * (1 - 1e-9)
            white = (x - mean) @ onto
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array((off * off).sum(1), mask=~fits), pa.FixedSizeListArray.from_arrays(white.ravel(), len(components)).cast(pa.list_(pa.float64()))],
                ["id", "deviation", "white"])
    return run


PROJECTED = "id long, deviation long, white array<double>"


def whiten(rows: DataFrame, top: int = 4) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error), a row for each vector and component.

    ``rows``: (vec_id, embedding).  Entries become ``x = floor(256 * c)``.  Components are
    unit eigenvectors of the covariance of the ``n`` distinct vectors, numbered from 1 by
    falling variance; ``explained`` is a component's share of it.  ``deviation`` is the sum
    of ``(n * x - S) ** 2`` with S the sums of the distinct vectors, null beyond a long;
    ``identity_error`` measures how far the whitened vectors' covariance is from the identity.
    Vectors that are null or hold null or non-finite entries are left out, shorter ones
    go on with zeros, and repeated rows each get their result.  Where the vectors vary in
    fewer directions there are fewer components, and no rows where they don't vary.
    The driver solves a matrix as wide as one vector.
    """
    spark = rows.sparkSession
    scratch = Scratch(spark, "whitening")
    whole = rows.where(usable("embedding")).select(
        F.col("vec_id").cast("long").alias("id"), F.transform("embedding", lambda c: F.floor(256 * c.cast("double"))).alias("x"))
    fit = scratch.save(whole.select("x").distinct())
    n = fit.count()
    sums = fit.mapInArrow(_sums, "place long, high long, low long").groupBy("place").agg(
        *(F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low"))).orderBy("place").collect()
    sums = [int(r["high"]) * 2 ** 32 + int(r["low"]) for r in sums]
    mean = np.array([s / n for s in sums])
    products = fit.mapInArrow(_products(mean), "place long, value double").groupBy("place").agg(F.sum("value")).toPandas()
    covariance = np.zeros((len(mean), len(mean)))
    covariance[np.triu_indices(len(mean))] = products.sort_values("place").iloc[:, 1] / max(n, 1)
    covariance += np.triu(covariance, 1).T
    components = leading_components(covariance, top)
    if not components:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    project = _project(n, sums, components)
    white = fit.select(F.lit(0).cast("long").alias("id"), "x").mapInArrow(project, PROJECTED)
    pairs = [(i, j) for i in range(len(components)) for j in range(i + 1)]
    measured = white.agg(*(F.covar_pop(F.col("white")[i], F.col("white")[j]) for i, j in pairs)).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(measured, pairs))
    explained = F.array(*(F.lit(float(e / covariance.trace())) for e, _ in components))
    return whole.mapInArrow(project, PROJECTED).select(
        F.col("id").alias("vec_id"), "deviation", F.posexplode("white").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(float(error)).alias("identity_error"))
