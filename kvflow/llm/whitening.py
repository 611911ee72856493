"""Whitened principal components of vectors, by FEAST contour integration.

The covariance matrix's spectrum is cut into slices by counting the eigenvalues
above a number. A contour integral around each slice, taken as a weighted sum of
solutions of complex shifted systems, projects random vectors onto the slice's
eigenvectors; the Rayleigh-Ritz procedure extracts them. The counts show that
none is missing. Slices are independent, so Spark solves each in a task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
SLICE = 8  # eigenvalues in a slice, but for clusters
POINTS = 8  # of the quadrature on half the contour
MOST_STEPS = 30
FAN_IN = 8  # tasks that add up what all others summed
SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def eigenvalues_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed `bound`: the positive
    pivots of a factorisation of the shifted matrix (Sylvester's law of inertia)."""
    rest, above = matrix - bound * np.eye(len(matrix)), 0
    while len(rest):
        sizes = np.abs(rest)
        one = int(sizes.diagonal().argmax())
        pivots = [one]
        largest = np.unravel_index(int(sizes.argmax()), sizes.shape)
        if sizes[one, one] < 0.6 * sizes[largest]:
            pivots = list(map(int, largest))  # a pair of pivots with opposite signs
        block = rest[np.ix_(pivots, pivots)]
        above += 1 if len(pivots) == 2 else int(block[0, 0] > 0)
        others = np.delete(np.arange(len(rest)), pivots)
        side = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)]
        if block.any():
            rest = rest - side @ np.linalg.solve(block, side.T)
    return above


def spectrum_slices(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """Ranges (low, high, eigenvalues inside) that hold the `wanted` largest
    eigenvalues of a covariance matrix; those that are zero but for rounding are left out."""
    top = float(np.abs(matrix).sum(axis=1).max()) * 1.01
    least = top * len(matrix) * 1e-14

    def cut(low: float, high: float, above_low: int, above_high: int):
        inside = above_low - above_high
        if not inside or above_high >= wanted:
            return []
        if inside <= SLICE or high - low < 1e-6 * top:
            return [(low, high, inside)]
        for share in (0.5, 0.45, 0.55, 0.4, 0.6):  # away from any eigenvalue
            middle, gap = low + share * (high - low), 1e-4 * (high - low)
            above = eigenvalues_above(matrix, middle - gap)
            if above == eigenvalues_above(matrix, middle + gap):
                break
        return cut(middle, high, above, above_high) + cut(low, middle, above_low, above)

    return cut(least, top, eigenvalues_above(matrix, least), 0) if top else []


def _between_neighbours(matrix: np.ndarray, end: float, other: float) -> float:
    """`end` of a slice, moved towards the `other` so that the contour keeps away from the eigenvalues next to it."""
    outside = eigenvalues_above(matrix, end)
    free, beyond = end, other
    for _ in range(8):
        middle = (free + beyond) / 2
        if eigenvalues_above(matrix, middle) == outside:
            free = middle
        else:
            beyond = middle
    return (end + free) / 2


def slice_eigenpairs(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` eigenvalues of a symmetric matrix between `low` and `high`, and their unit vectors as columns."""
    size = len(matrix)
    places, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (1 - places))
    ends = _between_neighbours(matrix, low, high), _between_neighbours(matrix, high, low)
    centre, radius = (ends[0] + ends[1]) / 2, (ends[1] - ends[0]) / 2
    inverses = [np.linalg.inv((centre + radius * turn) * np.eye(size) - matrix) * turn * weight for turn, weight in zip(turns, weights)]
    projector = np.real(sum(inverses)) * radius / 2
    scale = np.abs(matrix).sum(axis=1).max()
    width = min(size, 2 * count + 4)
    while True:
        block = np.random.default_rng(0).normal(size=(size, width))
        last = np.inf
        for _ in range(MOST_STEPS):
            basis = np.linalg.qr(projector @ block)[0]
            values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
            block = basis @ turned
            inside = (values > low) & (values <= high)
            error = np.abs(matrix @ block[:, inside] - block[:, inside] * values[inside]).max(initial=0)
            settled = error < 1e-15 * scale or last / 2 < error < 1e-12 * scale  # as exact as rounding allows
            if inside.sum() == count and settled:
                return values[inside], block[:, inside]
            last = error
        if width == size:
            raise ArithmeticError(f"{inside.sum()} of {count} eigenvalues found between {low} and {high}")
        width = min(size, 2 * width)


def _principal(rows: DataFrame, covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and their vectors as columns, a Spark task for each slice."""
    slices = spectrum_slices(covariance, wanted)
    size = len(covariance)
    if not slices:
        return np.zeros(0), np.zeros((size, 0))
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(covariance)

    def solve(batches):
        import pyarrow as pa

        for batch in batches:
            for low, high, count in zip(*[column.to_pylist() for column in batch.columns]):
                values, vectors = slice_eigenpairs(shared.value, low, high, count)
                yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(vectors.T.tolist())], ["value", "vector"])

    table = spark.createDataFrame(slices, "low double, high double, count int").repartition(len(slices))
    found = table.mapInArrow(solve, "value double, vector array<double>").collect()  # few more than `wanted`
    found = sorted(((r["value"], r["vector"]) for r in found), reverse=True)[:wanted]
    vectors = np.array([v for _, v in found]).T
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(found))])
    return np.array([value for value, _ in found]), vectors * signs


def _matrix(column, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _sum(vectors: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray], kind=np.float64) -> np.ndarray:
    """The sum of `of(rows)` over all batches of rows: within each task, then in FAN_IN tasks."""

    def add(parts):
        import pyarrow as pa

        total = None
        for part in parts:
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    def within(batches):
        return add(of(_matrix(batch.column(0), width)) for batch in batches if len(batch))

    def between(batches):
        return add(np.frombuffer(total, kind) for batch in batches for total in batch.column(0).to_pylist())

    parts = vectors.select("vector").mapInArrow(within, "total binary").repartition(FAN_IN).mapInArrow(between, "total binary")
    return sum(np.frombuffer(r["total"], kind) for r in parts.collect())


def whiten(vectors: DataFrame, key: str, vector: str, components: int = COMPONENTS) -> DataFrame:
    """A row for each vector and principal component: `vec_id, component, n, deviation,
    whitened, explained, identity_error`.

    Entries must be integers, so scale and round fractions before; this makes all
    sums exact, and the result the same in every run. The covariance of all vectors, with
    their number `n` as divisor, gives the components, numbered from 1 by
    falling eigenvalue; there are fewer than `components` where the vectors span
    fewer dimensions. `whitened` has mean 0 and variance 1 for each component and no
    correlations; `identity_error` is the largest deviation from that. `explained`
    is the component's share of the variance. `deviation` is the squared distance
    from the mean times n squared, or null where that exceeds 64 bits.

    Null vectors and those with a null entry take no part, nor do those whose length
    isn't the commonest one (of two, the larger). Rows without a key count like others.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"))
    rows = rows.where(F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    common = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    spark = vectors.sparkSession
    if common is None or not common["width"]:
        return spark.createDataFrame([], SCHEMA)
    width, n = common["width"], common["count"]
    rows = rows.where(F.size("vector") == width)

    sums = _sum(rows, width, lambda x: x.sum(axis=0), np.int64)
    middle = sums // n
    rest = sums - n * middle  # what the rounded mean leaves, exact

    def moments(x):
        x = (x - middle).astype(np.float64)
        return x.T @ x

    covariance = _sum(rows, width, moments).reshape(width, width) / n - np.outer(rest / n, rest / n)
    values, axes = _principal(rows, covariance, min(components, width))
    found = len(values)
    explained = values / covariance.trace() if found else values
    axes = axes / np.sqrt(values)

    def project(x):
        return ((x - middle) - rest / n) @ axes

    def scatter(x):
        x = project(x)
        return np.concatenate([x.sum(axis=0), (x.T @ x).ravel()])

    if not found:
        return spark.createDataFrame([], SCHEMA)
    moved = _sum(rows, width, scatter) / n
    error = float(np.abs(moved[found:].reshape(found, found) - np.outer(moved[:found], moved[:found]) - np.eye(found)).max())

    def write(batches):
        import pyarrow as pa

        for batch in batches:
            x = _matrix(batch.column(1), width)
            apart = n * (x - middle) - rest
            fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**62
            columns = [
                np.repeat(np.arange(len(x)), found),
                np.tile(np.arange(1, found + 1, dtype=np.int32), len(x)),
                np.full(len(x) * found, n),
                pa.array((apart * apart).sum(axis=1), mask=~fits).take(pa.array(np.repeat(np.arange(len(x)), found))),
                project(x).ravel(),
                np.tile(explained, len(x)),
                np.full(len(x) * found, error),
            ]
            columns[0] = batch.column(0).take(pa.array(columns[0]))
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], [f.split()[0] for f in SCHEMA.split(", ")])

    return rows.mapInArrow(write, SCHEMA)
