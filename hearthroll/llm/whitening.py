"""PCA whitening: project embeddings onto their principal axes and scale each axis to unit variance.

Entries are quantized to an integer grid. Tasks compute their cross products exactly, using bit planes, and the totals
are centred in integer arithmetic. The covariance is rounded once, just before the eigendecomposition, so it is
independent of partitioning and loses no precision when the mean is large relative to the standard deviation.

Input tables have a ``vec_id`` and an array ``embedding``; no other column is read. A row is skipped if its vector is
null or contains a null or non-finite value. Ids may be null or duplicated, and duplicate rows are each counted. Short
or empty vectors are zero-padded. Axes of equal variance have an arbitrary but deterministic order. Zero-variance axes
cannot be scaled and are dropped, so n vectors have at most n - 1 components, and an empty table produces no rows. A
vector with more than `MAX_DIMENSIONS` entries, or with an entry too large for the grid, raises an error.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from hearthroll.functions.sql import aggregate_by
from hearthroll.llm.arrays import Batches, list_array, to_matrix, columns_to_numpy
from hearthroll.llm.bit_slices import moments
from hearthroll.llm.frames import broadcast_model, repartition_small_input

# Bounds the size of the covariance matrix (the only data collected to the driver) and of the broadcast model.
MAX_DIMENSIONS = 4096
VALUES_PER_BLOCK = 1 << 21
# Exact totals are shuffled as digits of this many bits, so a sum over a billion tasks still fits in a long.
DIGIT_BITS = 32
# Eigenvalues below this fraction of the largest are indistinguishable from rounding error.
RESOLUTION = 1e-11


@dataclass(frozen=True)
class QuantizationGrid:
    """Maps an entry c to the integer ``floor(scale * c) + offset``."""

    scale: int = 1024
    offset: int = 0

    def place(self, vectors: pa.Array, dimension: int) -> np.ndarray:
        """Quantize the vectors into an integer matrix with one row per vector."""
        quantized = np.floor(self.scale * to_matrix(vectors, dimension))
        if np.abs(quantized).max(initial=0) + abs(self.offset) >= 2**61:
            raise ValueError(f"An entry is too large for a grid of scale {self.scale}")
        return quantized.astype(np.int64) + self.offset


@dataclass(frozen=True)
class WhiteningModel:
    """Whitening parameters fitted on ``n`` vectors, in grid units.

    Attributes:
        sums: The exact sum of each dimension.
        components: Unit eigenvectors of the covariance, as columns. The largest-magnitude entry of each is positive.
        variances: The corresponding eigenvalues, in descending order. The divisor is ``n``.
        total_variance: The trace of the covariance.
    """

    grid: QuantizationGrid
    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def project(self, points: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of quantized points."""
        centred, remainders = self._from_mean(points)
        return (centred - remainders / max(self.n, 1)) @ (
            self.components / np.sqrt(self.variances)
        )

    def deviations(self, points: np.ndarray) -> np.ndarray:
        """Return the sum over dimensions of ``(n * x - sums) ** 2`` for each point, as Python integers."""
        centred, remainders = self._from_mean(points)
        if (
            max(int(np.abs(centred).max(initial=0)), self.n) ** 2 * len(remainders)
            >= 2**63
        ):
            centred = centred.astype(object)
            remainders = remainders.astype(object)
        squared_norms = (centred * centred).sum(axis=1).astype(object)
        cross_terms = (centred @ remainders).astype(object)
        return (
            self.n**2 * squared_norms
            - 2 * self.n * cross_terms
            + int(remainders @ remainders)
        )

    def _from_mean(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the points minus the floor of the mean, and n times the mean's fractional part. Both are exact."""
        mean_floor, remainders = (
            np.array([divmod(total, self.n) for total in self.sums], np.int64)
            .reshape(-1, 2)
            .T
        )
        return points - mean_floor, remainders


def fit_whitening(
    embeddings: DataFrame,
    components: int | None = None,
    grid: QuantizationGrid = QuantizationGrid(),
) -> WhiteningModel:
    """Fit up to ``components`` components (default: all) on the valid rows. The table is read once and not shuffled."""
    totals = compute_exact_moments(embeddings, grid)
    n = totals[0, 0]
    sums = totals[0, 1:]
    products = totals[1:, 1:]
    scatter = n * products - np.outer(sums, sums)
    variances, axes = np.linalg.eigh((scatter / max(n, 1) ** 2).astype(float))
    top_indices = np.flatnonzero(variances > RESOLUTION * variances.max(initial=0))[
        ::-1
    ][:components]
    signs = [np.sign(max(axis, key=abs)) for axis in axes.T[top_indices]]
    total_variance = sum(scatter.diagonal()) / max(n, 1) ** 2
    return WhiteningModel(
        grid,
        n,
        tuple(sums + n * grid.offset),
        axes[:, top_indices] * signs,
        variances[top_indices],
        total_variance,
    )


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return each valid row's ``vec_id``, ``whitened`` coordinates and ``deviation``.

    The deviation is n squared times the squared distance from the mean: an exact decimal, or null beyond 38 digits.
    Entries beyond the model's dimensions are ignored.
    """
    project = partial(_project, model=broadcast_model(embeddings.sparkSession, model))
    return _filter_valid_embeddings(embeddings).mapInArrow(
        project, "vec_id long, whitened array<double>, deviation decimal(38, 0)"
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance of `whiten` output and the identity matrix.

    On the training rows this measures rounding error, and on new rows it measures drift.
    """
    partial_moments = whitened.select("whitened").mapInArrow(
        _compute_float_moments, "cell long, total double"
    )
    cell_indices, totals = columns_to_numpy(
        aggregate_by(partial_moments, ["cell"], total="sum(total)").toArrow(),
        "cell",
        "total",
    )
    if not len(cell_indices):
        return 0.0
    means = _build_symmetric_matrix(totals[np.argsort(cell_indices)])
    means /= means[0, 0]
    covariance = (means - np.outer(means[0], means[0]))[1:, 1:]
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def compute_exact_moments(embeddings: DataFrame, grid: QuantizationGrid) -> np.ndarray:
    """Compute the `moments` of all valid rows about the grid's zero point, so missing entries contribute nothing."""
    partial_digits = _filter_valid_embeddings(embeddings).mapInArrow(
        partial(_compute_moment_digits, grid=grid), "cell long, shift long, digit long"
    )
    digit_sums = aggregate_by(
        partial_digits, ["cell", "shift"], digit="sum(digit)"
    ).toArrow()
    cell_indices, shifts, digits = columns_to_numpy(
        digit_sums, "cell", "shift", "digit"
    )
    totals = np.zeros(cell_indices.max(initial=0) + 1, object)
    np.add.at(totals, cell_indices, digits.astype(object) << shifts.astype(object))
    return _build_symmetric_matrix(totals)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = repartition_small_input(embeddings).selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    return vectors.filter(
        "forall(vector, entry -> coalesce(abs(entry) < double('inf'), false))"
    )


def _build_symmetric_matrix(lower_triangle: np.ndarray) -> np.ndarray:
    """Build a symmetric matrix from its row-major lower triangle. In that order, indices do not depend on the width."""
    width = math.isqrt(2 * len(lower_triangle))
    matrix, (rows, columns) = np.zeros(
        (width, width), lower_triangle.dtype
    ), np.tril_indices(width)
    matrix[rows, columns] = matrix[columns, rows] = lower_triangle
    return matrix


def _split_into_blocks(
    batch: pa.RecordBatch, dimension: int
) -> Iterator[pa.RecordBatch]:
    rows_per_block = VALUES_PER_BLOCK // max(dimension, 1)
    return (
        batch.slice(start, rows_per_block)
        for start in range(0, len(batch), rows_per_block)
    )


def _compute_moment_digits(
    batches: Batches, grid: QuantizationGrid
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(0, object)
    for batch in filter(len, batches):
        dimension = pc.max(pc.list_value_length(batch["vector"])).as_py()
        if dimension > MAX_DIMENSIONS:
            raise ValueError(
                f"A vector has {dimension} entries; at most {MAX_DIMENSIONS} can be whitened"
            )
        for block in _split_into_blocks(batch, dimension):
            partial_totals = moments(
                grid.place(block["vector"], dimension), grid.offset
            )[np.tril_indices(dimension + 1)]
            partial_totals, totals = sorted([partial_totals, totals], key=len)
            totals[: len(partial_totals)] += partial_totals
    for shift in range(0, np.abs(totals).max(initial=0).bit_length(), DIGIT_BITS):
        digits = np.sign(totals) * (np.abs(totals) >> shift & (1 << DIGIT_BITS) - 1)
        cell_indices = np.arange(len(totals))
        yield pa.record_batch(
            {
                "cell": cell_indices,
                "shift": np.full_like(cell_indices, shift),
                "digit": digits.astype(np.int64),
            }
        )


def _project(batches: Batches, model: Broadcast) -> Iterator[pa.RecordBatch]:
    whitening = model.value
    dimension, num_components = whitening.components.shape
    for block in (
        block for batch in batches for block in _split_into_blocks(batch, dimension)
    ):
        points = whitening.grid.place(block["vector"], dimension)
        whitened = list_array(
            whitening.project(points).ravel(),
            num_components * np.arange(len(block) + 1),
        )
        deviations = whitening.deviations(points)
        deviations = pa.array(deviations, pa.decimal128(38), mask=deviations >= 10**38)
        yield pa.record_batch(
            {"vec_id": block["vec_id"], "whitened": whitened, "deviation": deviations}
        )


def _compute_float_moments(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Compute moments in floating point, which is stable because whitened rows are already centred and scaled."""
    totals = 0
    for batch in filter(len, batches):
        augmented = np.column_stack(
            [
                np.ones(len(batch)),
                to_matrix(batch["whitened"], len(batch["whitened"][0])),
            ]
        )
        totals = totals + (augmented.T @ augmented)[np.tril_indices(augmented.shape[1])]
    if np.ndim(totals):
        yield pa.record_batch({"cell": np.arange(len(totals)), "total": totals})
