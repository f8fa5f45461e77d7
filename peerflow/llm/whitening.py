"""Whitening of vectors: centred, turned to the principal directions and scaled to unit variance.

Every partition keeps the spectrum of the rows it has seen and adds one row at a
time: a centred rank-one update, whose new eigenvalues are the roots of a secular
equation.  Spectra of partitions are combined by further updates of the same kind,
a few at a time.  Rounding errors of all these updates are then removed by one
Rayleigh-Ritz step: the scatter of the rows within the directions found is summed
over all partitions, and the directions are turned to diagonalise it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerflow.llm.shared import checkpointed

FAN_IN = 16  # spectra that one task combines
SLICE_NUMBERS = 1 << 20  # entries of vectors that are worked on at once
SMALLEST = 1e-12  # directions with less than this part of the variance can't be scaled


@dataclass(frozen=True)
class Whitening:
    """What all rows are measured against."""

    n: int  # vectors it was fitted on
    sums: list  # their exact sum in each dimension, whole numbers if the vectors hold such
    directions: np.ndarray  # a column for each component, by falling variance
    variances: np.ndarray
    total_variance: float  # over all dimensions
    identity_error: float  # largest difference between the covariance of the whitened vectors and the identity

    @property
    def centre(self) -> np.ndarray:
        return np.array([total / self.n for total in self.sums], dtype=float)


@dataclass
class Spectrum:
    """Count, mean and eigendecomposition of the scatter of the rows seen so far."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    directions: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray) -> None:
        """Take in one row; its distance from the old mean gives the update."""
        away = vector - self.mean
        self.update(away, self.n / (self.n + 1))
        self.n += 1
        self.mean = self.mean + away / self.n

    def merge(self, other: Spectrum) -> None:
        """Take in all rows that another spectrum has seen."""
        for value, direction in zip(other.values, other.directions.T, strict=True):
            self.update(direction, value)
        away, n = other.mean - self.mean, self.n + other.n
        self.update(away, self.n * other.n / n)
        self.mean, self.n = self.mean + away * (other.n / n), n

    def update(self, vector: np.ndarray, weight: float) -> None:
        """Add ``weight`` times the outer product of ``vector`` with itself to the scatter."""
        part = np.sqrt(weight) * (vector @ self.directions)
        values, turn = rank_one_update(self.values, part)
        order = np.argsort(values)
        self.values, self.directions = values[order], self.directions @ turn[:, order]


def rank_one_update(values: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``diag(values) + part part'``, for rising ``values``."""
    size = len(values)
    turn, values, part = np.eye(size), values.copy(), part.copy()
    scale = max(values[-1], part @ part)
    if scale == 0:
        return values, turn
    # Deflation: of equal eigenvalues only one takes part, after turning the others away from the update.
    for i in np.flatnonzero(np.diff(values) <= 1e-14 * scale):
        length = np.hypot(part[i], part[i + 1])
        if length:
            c, s = part[i + 1] / length, part[i] / length
            part[i], part[i + 1] = 0.0, length
            turn[:, [i, i + 1]] = turn[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
    live = np.flatnonzero(part * part > 1e-28 * scale)
    if not len(live):
        return values, turn
    old, squares = values[live], part[live] ** 2
    new, gaps = secular_roots(old, squares)
    # The update that has exactly these roots; taking it keeps the eigenvectors at right angles.
    others = old[None, :] - old[:, None]
    np.fill_diagonal(others, 1.0)
    ratios = gaps.T / np.where(others == 0, 1.0, others)
    exact = np.sqrt(np.abs(np.prod(ratios, axis=1)))
    vectors = np.copysign(exact, part[live])[:, None] / -gaps.T
    vectors /= np.linalg.norm(vectors, axis=0)
    values[live] = new
    turn[:, live] = turn[:, live] @ vectors
    return values, turn


def secular_roots(old: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(squares / (old - x))`` and their distances ``root[i] - old[j]``.

    One root lies above each old value and below the next.  All are bisected at once,
    as distances from the nearer end, so that none is lost to rounding.
    """
    width = np.append(np.diff(old), squares.sum())
    shifts = old[:, None] - old[None, :]
    middle = 1 - (squares / (shifts + (width / 2)[:, None])).sum(axis=1)
    nearer_next = (middle < 0) & (np.arange(len(old)) < len(old) - 1)
    shifts = np.where(nearer_next[:, None], np.append(old[1:], old[-1])[:, None] - old[None, :], shifts)
    low = np.where(nearer_next, -width / 2, 0.0)
    high = np.where(nearer_next, 0.0, width)
    for _ in range(54):
        at = (low + high) / 2
        below = 1 - (squares / (shifts + at[:, None])).sum(axis=1) < 0
        low, high = np.where(below, at, low), np.where(below, high, at)
    at = np.where(nearer_next, low, high)
    return np.where(nearer_next, np.append(old[1:], old[-1]), old) + at, shifts + at[:, None]


def matrices(batches: Iterator[pa.RecordBatch], place: int = 0) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches with their vectors as a matrix, in slices of bounded size."""
    for batch in batches:
        if batch.num_rows:
            size = len(batch.column(place)[0])
            for start in range(0, batch.num_rows, max(1, SLICE_NUMBERS // size)):
                part = batch.slice(start, max(1, SLICE_NUMBERS // size))
                numbers = pc.list_flatten(part.column(place)).to_numpy(zero_copy_only=False)
                yield part, numbers.reshape(part.num_rows, size).astype(float)


def as_batch(spectrum: Spectrum) -> pa.RecordBatch:
    columns = [[spectrum.n], [spectrum.mean], [spectrum.values], [spectrum.directions.ravel()]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["n", "mean", "values", "directions"])


def spectra_of_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spectrum = None
    for _, matrix in matrices(batches):
        spectrum = spectrum or Spectrum.empty(matrix.shape[1])
        for vector in matrix:
            spectrum.add(vector)
    if spectrum:
        yield as_batch(spectrum)


def combined_spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    whole = None
    for batch in batches:
        for row in batch.to_pylist():
            spectrum = as_spectrum(row)
            if whole:
                whole.merge(spectrum)
            else:
                whole = spectrum
    if whole:
        yield as_batch(whole)


def as_spectrum(row: dict) -> Spectrum:
    size = len(row["mean"])
    return Spectrum(row["n"], np.array(row["mean"]), np.array(row["values"]), np.array(row["directions"]).reshape(size, size))


def principal_directions(vectors: DataFrame) -> np.ndarray:
    """The eigenvectors of the vectors' scatter, from the updates of all partitions."""
    schema = "n long, mean array<double>, values array<double>, directions array<double>"
    spectra = checkpointed(vectors.mapInArrow(spectra_of_partitions, schema))
    left = spectra.count()
    while left > 1:
        left = -(-left // FAN_IN)
        spectra = checkpointed(spectra.repartition(left).mapInArrow(combined_spectra, schema))
    return as_spectrum(spectra.first().asDict()).directions


def covariance(vectors: DataFrame, n: int, centre: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The covariance of the centred vectors within ``directions``, summed over all partitions."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((directions.shape[1],) * 2)
        for _, matrix in matrices(batches):
            turned = (matrix - centre) @ directions
            total += turned.T @ turned
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], ["line", "numbers"])

    lines = vectors.mapInArrow(products, "line long, numbers array<double>").select("line", F.posexplode("numbers").alias("place", "number"))
    sums = lines.groupBy("line", "place").agg(F.sum("number").alias("total")).collect()
    result = np.zeros((directions.shape[1],) * 2)
    for line, place, total in sums:
        result[line, place] = total / n
    return result


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is neither null nor empty and holds only finite numbers."""
    finite = F.forall(vector_col, lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) < float("inf")))
    return vectors.where((F.size(vector_col) > 0) & finite)


def fit_whitening(vectors: DataFrame, components: int = 16, vector_col: str = "embedding") -> Whitening:
    """Learn the centre, the ``components`` directions of largest variance and their variances.

    Equal vectors count once, so a group of copies has no more weight than one
    row.  Vectors that are null or empty or hold null or non-finite entries are left out; so
    are those of another length than most.  Directions without variance
    aren't components.  With no usable vector at all, there are none.
    """
    fit = usable(vectors.select(F.col(vector_col).alias("vector")), "vector").distinct()
    fit = checkpointed(fit)
    lengths = fit.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if not lengths:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    size, n = lengths
    fit = fit.where(F.size("vector") == size)
    sums = fit.select(F.posexplode("vector").alias("place", "number")).groupBy("place").agg(F.sum("number").alias("total"))
    sums = [total for _, total in sorted(sums.collect())]
    centre = np.array([total / n for total in sums], dtype=float)
    directions = principal_directions(fit)
    within = covariance(fit, n, centre, directions)
    values, turn = np.linalg.eigh(within)
    total = float(np.trace(within))
    order = [i for i in np.argsort(-values) if values[i] > SMALLEST * total][:components]
    directions, values = directions @ turn[:, order], values[order]
    whitened = covariance(fit, n, centre, directions / np.sqrt(values))
    error = float(np.abs(whitened - np.eye(len(order))).max(initial=0.0))
    return Whitening(n, sums, directions, values, total, error)


def whitened(vectors: DataFrame, whitening: Whitening, vector_col: str = "embedding", out_col: str = "whitened") -> DataFrame:
    """``vectors`` with ``out_col``, the components of each vector, of mean 0 and variance 1.

    Repeated rows stay.  Rows without a usable vector of the fitted length go.
    """
    rows = usable(vectors, vector_col).where(F.size(vector_col) == len(whitening.sums))
    place = rows.columns.index(vector_col)
    centre, scaled = whitening.centre, whitening.directions / np.sqrt(whitening.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in matrices(batches, place):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list((matrix - centre) @ scaled))], [*part.schema.names, out_col])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema]
    return rows.mapInArrow(project, ", ".join([*fields, f"`{out_col}` array<double>"]))
