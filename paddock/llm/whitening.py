"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Vectors are kept as whole numbers, so sums over any number of rows are exact. Every distinct
vector counts once in the fit, so copies do not bend the axes. Spark sums up the covariance,
a matrix as wide as one vector; from then on the number of rows no longer matters.

Its strongest eigenvectors come from contour integration (FEAST). An interval of the
spectrum is enclosed by a circle in the complex plane, and a quadrature over shifted
solves on that circle projects a block of vectors onto the eigenvectors inside. Rayleigh
and Ritz's method reads the eigenpairs off the projected block, which is repeated until
they stand still. How many lie in an interval is known beforehand from the inertia of the
shifted matrix, so none can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import stored

COMPONENTS = 16
STEPS = 64  # whole numbers per unit
OFFSET = 1_000_000  # keeps them positive

NODES = 8  # quadrature points on the upper half of the circle; the lower half mirrors them
ROUNDS = 60
SPREAD = 8.0  # largest over smallest eigenvalue of one interval
PRECISION = np.finfo(float).eps


def is_complete(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda entry: F.coalesce(F.abs(entry) < float("inf"), F.lit(False)) & ~F.isnan(entry))
    return F.coalesce(finite, F.lit(False))


def whole_numbers(vector: Column) -> Column:
    """Entries rounded down to 1 / STEPS, as positive whole numbers."""
    return F.transform(vector, lambda entry: F.floor(entry.cast("double") * STEPS) + OFFSET)


class Spectrum:
    """Counts eigenvalues of a symmetric matrix by the inertia of its shifted tridiagonal form."""

    def __init__(self, matrix: np.ndarray):
        work = matrix.copy()
        for i in range(len(work) - 2):
            mirror = work[i + 1:, i].copy()
            mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
            length = np.linalg.norm(mirror)
            if length == 0:
                continue
            mirror /= length
            work[i + 1:] -= 2 * np.outer(mirror, mirror @ work[i + 1:])
            work[:, i + 1:] -= 2 * np.outer(work[:, i + 1:] @ mirror, mirror)
        self.diagonal = np.diag(work)
        self.beside = np.concatenate([[0.0], np.diag(work, 1) ** 2])
        self.tiny = max(float(np.abs(work).max(initial=0)) * PRECISION ** 2, 1e-290)

    def above(self, shift: float) -> int:
        """Number of eigenvalues greater than ``shift``."""
        count, pivot = 0, 1.0
        for value, beside in zip(self.diagonal, self.beside):
            pivot = value - shift - beside / pivot
            if abs(pivot) < self.tiny:
                pivot = -self.tiny
            count += pivot > 0
        return count


def eigenpairs_between(matrix: np.ndarray, spectrum: Spectrum, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues in (low, high] and their eigenvectors, by contour integration."""
    wanted = spectrum.above(low) - spectrum.above(high)
    centre, radius = (low + high) / 2, (high - low) / 2
    if not wanted:
        return np.empty(0), np.empty((len(matrix), 0))
    # Eigenvalues just outside fade slowly, so the block has room for them.
    near = spectrum.above(low - radius / 4) - spectrum.above(high + radius / 4)
    width = min(len(matrix), near + wanted // 2 + 4)
    block = np.random.default_rng(5).standard_normal((len(matrix), width))
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    angles = np.exp(1j * np.pi / 2 * (1 - nodes))
    scale = np.abs(matrix).sum(axis=1).max()
    best = np.inf
    for _ in range(ROUNDS):
        projected = sum(weight / 2 * (radius * angle * np.linalg.solve(
            (centre + radius * angle) * np.eye(len(matrix)) - matrix, block)).real
            for weight, angle in zip(weights, angles))
        basis = np.linalg.qr(projected)[0]
        values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ mixed
        left = np.linalg.norm(matrix @ block - block * values, axis=0)
        inside = (values > low) & (values <= high)
        worst = left[inside].max(initial=0)
        if inside.sum() == wanted and (worst <= 4 * PRECISION * scale or worst <= 1e-12 * scale and worst > best / 2):
            return values[inside], block[:, inside]
        best = min(best, worst) if inside.sum() == wanted else best
    raise ArithmeticError(f"{wanted} eigenvalues lie between {low} and {high}, but they were not all found")


def strongest(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors.

    Fewer than ``count`` if the others are zero. The largest entry of a vector is positive.
    """
    spectrum = Spectrum(matrix)
    high = float(np.abs(matrix).sum(axis=1).max(initial=0))  # no eigenvalue is larger
    floor = high * len(matrix) * PRECISION
    count = min(count, spectrum.above(floor))
    found = []
    high *= 1 + 1e-9
    while spectrum.above(high) < count:
        low = max(high / SPREAD, floor)
        while spectrum.above(low) > count and spectrum.above((low + high) / 2) >= count:
            low = (low + high) / 2  # no need to look further down
        found.append(eigenpairs_between(matrix, spectrum, low, high))
        high = low
    if not found:
        return np.empty(0), np.empty((len(matrix), 0))
    basis = np.linalg.qr(np.hstack([vectors for _, vectors in found]))[0]
    values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values)[:count]
    vectors = basis @ mixed[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), range(count)])
    return values[order], vectors * signs


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten a row; its size depends on the vectors' length alone."""

    rows: int  # distinct vectors in the fit
    sums: list[int]  # of each dimension
    values: np.ndarray  # eigenvalues, falling
    axes: np.ndarray  # one column per component, scaled to unit variance
    variance: float  # of all dimensions together

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Distance from the mean; whole parts are subtracted first, so nothing is rounded away."""
        whole = np.array([total // self.rows for total in self.sums], np.int64)
        part = np.array([total % self.rows / self.rows for total in self.sums])
        return (vectors - whole) - part

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """Exact sums over the dimensions of (rows * x - sum)^2."""
        whole = np.array([total // self.rows for total in self.sums], np.int64)
        part = [total % self.rows for total in self.sums]
        apart = vectors - whole
        if not len(apart):
            return []
        largest = int(np.abs(apart).max(initial=0)) + 1
        safe = largest * max(largest, self.rows) * len(part) < 2 ** 62
        apart = apart if safe else apart.astype(object)
        squares, products = (apart * apart).sum(axis=1), apart @ np.array(part, apart.dtype)
        rest = sum(value * value for value in part)
        return [self.rows ** 2 * int(a) - 2 * self.rows * int(b) + rest for a, b in zip(squares, products)]


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(vectors: DataFrame, model: Whitening) -> np.ndarray:
    """Sum over all rows of the outer product of each whitened row with itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((model.axes.shape[1],) * 2)
        for batch in batches:
            if len(batch):
                rows = model.centred(_matrix(batch.column(0))) @ model.axes
                total += rows.T @ rows
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "value"])

    sums = vectors.mapInArrow(run, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value")).collect()
    out = np.zeros((model.axes.shape[1],) * 2)
    for i, j, value in sums:
        out[i, j] = out[j, i] = value
    return out


def fit(vectors: DataFrame, components: int = COMPONENTS) -> tuple[Whitening | None, float]:
    """Whitening of the distinct ``x`` (array of long, all of one length), and its error.

    The error is the largest entry by which the covariance of the whitened vectors, measured
    over all of them, differs from the identity. Without any vector there is no whitening.
    """
    distinct = stored(vectors.select("x").distinct(), "vectors")
    count = distinct.count()
    if not count:
        return None, 0.0
    sums = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).sort("pos").collect()
    sums = [total for _, total in sums]
    plain = Whitening(count, sums, np.empty(0), np.eye(len(sums)), 0.0)
    covariance = _products(distinct, plain) / count
    values, axes = strongest(covariance, components)
    model = Whitening(count, sums, values, axes / np.sqrt(values), float(np.trace(covariance)))
    error = _products(distinct, model) / count - np.eye(len(values))
    return model, float(np.abs(error).max(initial=0))


def usual_length(vectors: DataFrame) -> int:
    """The most common length of ``x``; of two equally common ones the longer."""
    found = vectors.groupBy(F.size("x").alias("length")).count().sort(F.desc("count"), F.desc("length")).first()
    return found["length"] if found else 0


def whiten(df: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Replace each embedding by its whitened components.

    Rows whose vector is null, incomplete or of another length than most are left out. Adds
    ``whitened`` (array of double, strongest component first), ``explained`` (share of the
    variance of each), ``deviation`` (sum over the dimensions of the squared distance from
    the mean, times ``fitted`` squared; exact), ``fitted`` (distinct vectors) and
    ``identity_error`` (see ``fit``). Repeated rows all stay. If all vectors are equal there
    is no component, and the arrays are empty.
    """
    rows = df.where(is_complete(F.col(vector))).withColumn("x", whole_numbers(F.col(vector))).drop(vector)
    rows = rows.where(F.size("x") == usual_length(rows))
    model, error = fit(rows, components)
    added = "whitened array<double>, deviation long"
    kept = [name for name in rows.columns if name not in ("x", "whitened", "deviation")]
    schema = ", ".join([f"`{name}` {rows.schema[name].dataType.simpleString()}" for name in kept] + [added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch.column("x"))
            whitened = model.centred(vectors) @ model.axes
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * whitened.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in kept]
                + [pa.ListArray.from_arrays(ends, pa.array(whitened.ravel())),
                   pa.array(model.deviations(vectors), pa.int64())], [*kept, "whitened", "deviation"])

    shares = [] if model is None else [float(value / model.variance) for value in model.values]
    return (rows.mapInArrow(run, schema)
            .withColumn("explained", F.array(*map(F.lit, shares)).cast("array<double>"))
            .withColumn("fitted", F.lit(0 if model is None else model.rows).cast("long"))
            .withColumn("identity_error", F.lit(error)))


def run_whitening(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest whitened components of every complete row of ``embeddings``."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding")
    return whiten(rows).select("*", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), F.col("fitted").alias("n"), "deviation",
        F.col("value").alias("whitened"), F.get("explained", "place").alias("explained"), "identity_error")
