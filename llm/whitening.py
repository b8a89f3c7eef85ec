"""Whitening of vectors along the leading principal components of all of them.

Spark adds up the covariance in two passes: exact sums first, then products of centred
entries. Its eigenvectors come from contour integration: the inverse of the shifted
covariance, integrated around an interval of the real axis, projects any vectors onto
the eigenvectors whose eigenvalues lie inside. A Rayleigh-Ritz step takes the single
components out of that space, and the signs of the pivots of symmetric elimination
tell how many eigenvalues there are, so none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from llm.vectors import as_matrix, of_usual_length, whole

COMPONENTS = 8
# Points of the half circle at which the shifted covariance is solved.
CONTOUR_POINTS = 8
# Eigenvalues below this share of their sum count as no variance.
LEAST_SHARE = 1e-12
_ROUNDING = 64 * np.finfo(float).eps
_MOST_ROUNDS = 40


def tridiagonal(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Main and side diagonal of a tridiagonal matrix with the eigenvalues of the symmetric ``v``."""
    a = v.copy()
    for i in range(len(a) - 2):
        mirror = a[i + 1:, i].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if (length := np.linalg.norm(mirror)) > 0:
            mirror /= length
            a[i + 1:] -= 2 * np.outer(mirror, mirror @ a[i + 1:])
            a[:, i + 1:] -= 2 * np.outer(a[:, i + 1:] @ mirror, mirror)
    return np.diag(a), np.diag(a, 1)


def values_above(diagonals: tuple[np.ndarray, np.ndarray], border: float) -> int:
    """How many eigenvalues exceed ``border``: the positive pivots of elimination on the shifted matrix."""
    main, side = diagonals
    count, pivot = 0, 1.0
    for entry, linked in zip((main - border).tolist(), [0.0, *np.square(side).tolist()]):
        pivot = entry - linked / pivot or 1e-300
        count += pivot > 0
    return count


def _intervals(v: tuple[np.ndarray, np.ndarray], low: float, high: float, least: float) -> list[tuple[float, float, int, int]]:
    """Intervals that hold all eigenvalues between ``low`` and ``high``, their numbers, and those nearby.

    An interval is halved, down to width ``least``, while many more eigenvalues lie close
    outside it than inside, as the projection could not tell them apart.
    """
    inside = values_above(v, low) - values_above(v, high)
    if not inside:
        return []
    margin = (high - low) / 2
    near = values_above(v, low - margin) - values_above(v, high + margin)
    if near <= 2 * inside + 4 or high - low <= least:
        return [(low, high, inside, near)]
    return _intervals(v, low + margin, high, least) + _intervals(v, low, low + margin, least)


def _border(v: tuple[np.ndarray, np.ndarray], k: int, top: float) -> float:
    """A value with at least ``k`` eigenvalues above it, and few more if they differ."""
    low, high, above = -top, top, len(v[0])
    while above > k + k // 2 and high - low > 1e-9 * top:
        middle = (low + high) / 2
        if (found := values_above(v, middle)) >= k:
            low, above = middle, found
        else:
            high = middle
    return low


def _projected(v: np.ndarray, y: np.ndarray, low: float, high: float) -> np.ndarray:
    """``y`` projected onto the eigenvectors with eigenvalues between ``low`` and ``high``."""
    points, weights = np.polynomial.legendre.leggauss(CONTOUR_POINTS)
    radius, out = (high - low) / 2, np.zeros_like(y)
    for at, weight in zip(points, weights):
        turn = radius * np.exp(0.5j * np.pi * (1 - at))
        shifted = (low + radius + turn) * np.eye(len(v)) - v
        out += weight / 2 * (turn * np.linalg.solve(shifted, y.astype(complex))).real
    return out


def leading_components(v: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Components without variance are left out. The largest entry of a vector is positive.
    """
    scale = float(np.trace(v))
    diagonals = tridiagonal(v)
    k = min(k, values_above(diagonals, LEAST_SHARE * scale)) if scale > 0 else 0
    if not k:
        return np.zeros(0), np.zeros((len(v), 0))
    top = float(np.abs(v).sum(1).max()) * 1.01
    found = [_inside(v, *interval) for interval in _intervals(diagonals, _border(diagonals, k, top), top, 1e-9 * top)]
    values, y = _ritz(v, np.hstack(found))
    y = y[:, :k]
    return values[:k], y * np.sign(y[np.abs(y).argmax(0), np.arange(k)])


def _ritz(v: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors of ``v`` within the space of the columns of ``y``."""
    basis, _ = np.linalg.qr(y)
    values, turned = np.linalg.eigh(basis.T @ v @ basis)
    return values[::-1], (basis @ turned)[:, ::-1]


def _inside(v: np.ndarray, low: float, high: float, inside: int, near: int) -> np.ndarray:
    """The ``inside`` eigenvectors with eigenvalues between ``low`` and ``high``, all of them."""
    y = np.random.default_rng(7).standard_normal((len(v), min(len(v), near + 2)))
    for _ in range(_MOST_ROUNDS):
        values, y = _ritz(v, _projected(v, y, low, high))
        own = (values > low) & (values <= high)
        if own.sum() == inside and np.abs(v @ y[:, own] - y[:, own] * values[own]).max() <= _ROUNDING * np.abs(v).sum(1).max():
            return y[:, own]
    raise ArithmeticError(f"{inside} components between {low} and {high} did not settle")


def _added(rows: DataFrame, make: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum of the matrices that ``make`` returns for blocks of vectors ``x``.

    A task adds its own blocks up and Spark adds up the tasks, so the session gets one matrix.
    """
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added = sum(make(as_matrix(b["x"])) for b in batches if len(b))
        if isinstance(added, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(added))), pa.array(list(added))], names=["i", "row"])

    cells = (rows.select("x").mapInArrow(total, f"i bigint, row array<{kind}>")
             .select("i", F.posexplode("row").alias("j", "value"))
             .groupBy("i", "j").agg(F.sum("value").alias("value")).orderBy("i", "j").toArrow())
    if not len(cells):
        return None
    return cells["value"].to_numpy().reshape(cells["i"][-1].as_py() + 1, -1)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector on the leading components of all vectors, each scaled to variance 1.

    ``vectors`` has ``vec_id`` and ``x``, an array of integers. Returns a row per vector
    and component (from 1, by falling variance): ``vec_id``, ``component``, ``n``
    (vectors), ``deviation`` (the exact sum over dimensions of (n * entry - sum)², null
    beyond 64 bits), ``whitened``, ``explained`` (the component's share of all variance)
    and ``identity_error``: how far the covariance of the whitened vectors is from the
    identity. All vectors count in the covariance, with divisor n.

    Vectors that are null, empty, of another length than most or that hold a null take
    no part; repeated rows each count. Components without variance are left out, so a
    single vector, or equal ones, give no rows. Other columns are ignored.
    """
    rows = of_usual_length(vectors.select("vec_id", F.col("x").cast("array<bigint>").alias("x")).filter(whole(F.col("x"))), "x")
    schema = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    counted = _added(rows, lambda x: np.vstack([x.sum(0), np.full(x.shape[1], len(x))]), "bigint")
    if counted is None:
        return vectors.sparkSession.createDataFrame([], schema)
    sums, n = counted[0], int(counted[1, 0])

    def products(x: np.ndarray) -> np.ndarray:
        centred = (n * x - sums) / n
        return centred.T @ centred

    covariance = _added(rows, products, "double") / n
    values, directions = leading_components(covariance, components)
    explained, k = values / np.trace(covariance), len(values)
    if not k:
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = directions / np.sqrt(values)

    def spread(x: np.ndarray) -> np.ndarray:
        white = ((n * x - sums) / n) @ scaled
        return white.T @ white

    identity_error = float(np.abs(_added(rows, spread, "double") / n - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            off, size = n * as_matrix(batch["x"]) - sums, len(batch)
            too_large = np.square(off.astype(float)).sum(1) > 9.2e18
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"].take(pa.array(np.repeat(np.arange(size), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)), pa.array(np.full(size * k, n)),
                pa.array(np.repeat(np.square(off).sum(1), k), mask=np.repeat(too_large, k)),
                pa.array(((off / n) @ scaled).ravel()), pa.array(np.tile(explained, size)),
                pa.array(np.full(size * k, identity_error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.withColumn("vec_id", F.col("vec_id").cast("bigint")).mapInArrow(project, schema)
