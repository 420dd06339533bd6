"""PCA whitening of embeddings, with vectors deduplicated before any computation.

Rows with the same vector are grouped into one *distinct* vector and a count. The fit weights each vector either by
that count, which gives the covariance of all rows, or by one, so that heavily duplicated vectors cannot bias it. Each
task computes the moments of its centered blocks, and the partial moments are merged by tree aggregation (Chan, Golub
and LeVeque, "Updating formulae and a pairwise algorithm for computing sample variances", 1979). Each distinct vector is
then whitened once and joined back to its rows. Only distinct vectors are shuffled in full; rows are shuffled as an id
and a join key.

Rows whose vector is null or contains a null or non-finite value are dropped. All other rows are kept, including those
with a null or duplicate id. Shorter vectors are zero-padded to the longest length. Zero-variance directions cannot be
whitened and produce no component, so empty input or a single distinct vector yields none. For equal variances, the
choice of orthogonal axes is arbitrary. When large outliers dominate the covariance, an extra pass recomputes the other
directions separately to preserve precision. Exceeding ``MAX_DIMENSIONS`` is an error, and extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType, StructType

from arborline.functions.sql import literal, literals
from arborline.llm.arrays import to_list_array, concat_ranges
from arborline.llm.joins import salted_join
from arborline.llm.tables import load
from arborline.operators.keyed import aggregate
from arborline.scratch import materialize_as_parquet

# Each task holds the full covariance matrix in memory, which takes 128 MB at this dimensionality.
MAX_DIMENSIONS = 4096
BLOCK_ENTRIES = 1 << 20
# Approximate total size of the partial matrices merged by a single task or the driver.
MERGE_BYTES = 16 << 20
# One eigendecomposition gives ten significant digits for variances of at least this fraction of the largest.
RESOLVED_VARIANCE_RATIO = 1e-6
# Variances below this fraction of both the largest variance and the median squared norm are floating-point noise.
NOISE_VARIANCE_RATIO = 1e-13
# Variances below this fraction of the largest are rounding error from the fit itself.
MIN_VARIANCE_RATIO = 1e-22
REPORTED_COMPONENTS = 4
_MOMENTS_SCHEMA = "weight double, mean array<double>, scatter array<double>"


@dataclass(frozen=True)
class Moments:
    """Total weight, weighted mean and scatter matrix (weighted sum of centered outer products) of a set of vectors."""

    weight: float
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, weights: np.ndarray) -> Moments:
        # Shift by the first vector so that constant dimensions are exactly zero, regardless of their magnitude.
        offsets = vectors - vectors[0]
        mean_offset = weights @ offsets / weights.sum()
        centered = offsets - mean_offset
        return cls(
            float(weights.sum()),
            vectors[0] + mean_offset,
            (centered * weights[:, None]).T @ centered,
        )

    @classmethod
    def merged(cls, parts: Iterable[Moments], dimensions: int) -> Moments:
        weight = 0.0
        mean = np.zeros(dimensions)
        scatter = np.zeros((dimensions, dimensions))
        for part in parts:
            if part.weight:
                delta = part.mean - mean
                weight_ratio = part.weight / (weight + part.weight)
                scatter += part.scatter + np.outer(
                    delta * (weight * weight_ratio), delta
                )
                weight = weight + part.weight
                mean = mean + delta * weight_ratio
        return cls(weight, mean, scatter)

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / (self.weight or 1)


def _iter_matrix_blocks(
    batches: Iterable[pa.RecordBatch], dimensions: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield blocks of rows of bounded size, each paired with its ``vector`` column as a zero-padded matrix."""
    block_rows = max(1, BLOCK_ENTRIES // max(dimensions, 1))
    for batch in batches:
        for start in range(0, len(batch), block_rows):
            block = batch.slice(start, block_rows)
            lengths = block["vector"].value_lengths().to_numpy()
            matrix = np.zeros((len(block), dimensions))
            matrix.ravel()[
                concat_ranges(np.arange(len(block)) * dimensions, lengths)
            ] = (block["vector"].flatten().to_numpy())
            yield block, matrix


def weighted_moments(
    rows: DataFrame,
    vector: str,
    weight: str,
    length: int,
    axes: np.ndarray | None = None,
) -> Moments:
    """Compute the :class:`Moments` of a materialized DataFrame, given SQL expressions for its vector and weight.

    Weights must be positive. Vectors are padded to ``length`` and, if ``axes`` is given, projected onto its columns.
    """
    dimensions = length if axes is None else axes.shape[1]

    def merge_and_serialize(parts: Iterable[Moments]) -> Iterator[pa.RecordBatch]:
        total = Moments.merged(parts, dimensions)
        mean, scatter = (
            to_list_array(values.ravel(), np.array([values.size]))
            for values in (total.mean, total.scatter)
        )
        yield pa.record_batch(
            {"weight": [total.weight], "mean": mean, "scatter": scatter}
        )

    def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[Moments]:
        for batch in batches:
            for total_weight, mean, scatter in zip(*batch.columns, strict=True):
                scatter_matrix = scatter.values.to_numpy().reshape(
                    dimensions, dimensions
                )
                yield Moments(
                    total_weight.as_py(), mean.values.to_numpy(), scatter_matrix
                )

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            Moments.of(
                matrix if axes is None else matrix @ axes, block["weight"].to_numpy()
            )
            for block, matrix in _iter_matrix_blocks(batches, length)
        )

    weighted_df = rows.selectExpr(f"{vector} AS vector", f"double({weight}) AS weight")
    partials_df = weighted_df.mapInArrow(compute_partition_moments, _MOMENTS_SCHEMA)
    n_partitions = weighted_df.rdd.getNumPartitions()
    fan_in = max(2, MERGE_BYTES // (8 * (dimensions + 1) ** 2))
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        partials_df = partials_df.repartition(n_partitions).mapInArrow(
            lambda batches: merge_and_serialize(deserialize(batches)), _MOMENTS_SCHEMA
        )
    return Moments.merged(deserialize(partials_df.toArrow().to_batches()), dimensions)


def _compute_principal_axes(
    moments: Moments,
    compute_moments: Callable[[np.ndarray], Moments],
    n_components: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return all variances in descending order, with their principal axes as columns.

    The first ``n_components`` are accurate even if their magnitudes differ widely. A covariance matrix is only precise
    relative to its largest variance, so the moments of the low-variance subspace are recomputed and decomposed
    separately. Typical data needs no extra pass.
    """
    variances, axes = (
        np.flip(array, -1) for array in np.linalg.eigh(moments.covariance)
    )
    min_variance = MIN_VARIANCE_RATIO * variances.max(initial=0)
    start = 0
    while start < n_components and variances[start] > min_variance:
        start += np.count_nonzero(
            variances[start:] >= RESOLVED_VARIANCE_RATIO * variances[start]
        )
        if start < n_components:
            subspace_variances, rotation = np.linalg.eigh(
                compute_moments(axes[:, start:]).covariance
            )
            variances[start:], axes[:, start:] = (
                subspace_variances[::-1],
                axes[:, start:] @ rotation[:, ::-1],
            )
    descending_order = np.argsort(-variances, kind="stable")
    return variances[descending_order], axes[:, descending_order]


@dataclass(frozen=True)
class DistinctVectors:
    """The valid rows of a DataFrame with ``vec_id`` and ``embedding`` columns, grouped by vector."""

    # One row per valid input row: its vec_id and vector_key, a 128-bit hash of its vector.
    members: DataFrame
    # One row per vector_key: the vector and its occurrence count (copies).
    vectors: DataFrame
    dimensions: int

    @classmethod
    def of(cls, embeddings: DataFrame) -> DistinctVectors:
        key_expr = "struct(xxhash64(vector) AS high, xxhash64(size(vector), reverse(vector)) AS low) AS vector_key"
        valid_df = filter_finite_embeddings(embeddings).selectExpr(
            "vec_id", "embedding AS vector"
        )
        vectors = materialize_as_parquet(
            aggregate(valid_df, ["vector"], "count(*) AS copies").selectExpr(
                key_expr, "*"
            )
        )
        dimensions = vectors.selectExpr("max(size(vector))").first()[0] or 0
        if dimensions > MAX_DIMENSIONS:
            raise ValueError(
                f"a vector has {dimensions} dimensions; at most {MAX_DIMENSIONS} can be whitened"
            )
        return cls(valid_df.selectExpr("vec_id", key_expr), vectors, dimensions)

    def typical_square(self) -> float:
        """Return the approximate median of the vectors' squared L2 norms."""
        squared_norm_expr = "aggregate(vector, 0D, (total, c) -> total + pow(c, 2))"
        return self.vectors.selectExpr(
            f"percentile_approx({squared_norm_expr}, 0.5)"
        ).first()[0]

    def per_row(self, results: DataFrame) -> DataFrame:
        """Join materialized per-vector ``results``, which have ``vector_key`` and ``copies``, back to each ``vec_id``."""
        # Salt by partition id too, since null or duplicate ids alone would leave a hot key's rows in one partition.
        rows = self.members.selectExpr("*", "spark_partition_id() AS task")
        return salted_join(rows, results, "vector_key", "copies", "vec_id, task").drop(
            "vector_key", "copies", "task"
        )


@dataclass(frozen=True)
class Whitening:
    """A transform that gives the fitted vectors zero mean and identity covariance."""

    weigh_copies: bool
    mean: np.ndarray
    # Sorted descending. Each matching column of axes is a unit eigenvector whose largest-magnitude entry is positive.
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls,
        distinct: DistinctVectors,
        n_components: int | None = None,
        weigh_copies: bool = False,
    ) -> Whitening:
        """Fit on all vectors, keeping at most ``n_components``. ``weigh_copies`` weights vectors by their row count."""
        weight = "copies" if weigh_copies else "1"
        dimensions = distinct.dimensions
        compute_moments = partial(
            weighted_moments, distinct.vectors, "vector", weight, dimensions
        )
        moments = compute_moments()
        max_components = (
            dimensions if n_components is None else min(n_components, dimensions)
        )
        variances, axes = _compute_principal_axes(
            moments, compute_moments, max_components
        )
        max_variance = variances.max(initial=0)
        noise_floor = NOISE_VARIANCE_RATIO * max_variance
        if (variances[:max_components] < noise_floor).any():
            noise_floor = np.clip(
                NOISE_VARIANCE_RATIO * distinct.typical_square(),
                MIN_VARIANCE_RATIO * max_variance,
                noise_floor,
            )
        component_indices = np.flatnonzero(variances[:max_components] > noise_floor)
        signs = [
            np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[component_indices]
        ]
        return cls(
            weigh_copies,
            moments.mean,
            variances[component_indices],
            axes[:, component_indices] * signs,
            moments.covariance.trace(),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, distinct: DistinctVectors) -> DataFrame:
        """Add a ``whitened`` array column to the distinct vectors, which may differ from those used for fitting."""
        mean = self.mean
        projection = self.axes / np.sqrt(self.variances)
        if distinct.dimensions > len(mean):
            raise ValueError(
                f"a vector has {distinct.dimensions} dimensions, but the fit had {len(mean)}"
            )

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, matrix in _iter_matrix_blocks(batches, len(mean)):
                whitened = (matrix - mean) @ projection
                yield block.append_column(
                    "whitened",
                    to_list_array(whitened.ravel(), np.full(*whitened.shape)),
                )

        schema = StructType([*distinct.vectors.schema]).add(
            "whitened", ArrayType(DoubleType())
        )
        return distinct.vectors.mapInArrow(project, schema)

    def identity_error(self, whitened: DataFrame) -> float:
        """Return the max absolute difference between the covariance of ``whitened`` and the identity matrix.

        ``whitened`` must be a materialized result of :meth:`apply`.
        """
        n_components = len(self.variances)
        moments = weighted_moments(
            whitened, "whitened", "copies" if self.weigh_copies else "1", n_components
        )
        return float(np.abs(moments.covariance - np.eye(n_components)).max(initial=0))


def filter_finite_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows whose vector contains only finite values."""
    return embeddings.select("vec_id", "embedding").where(
        "forall(embedding, c -> abs(double(c)) < double('inf'))"
    )


def whiten_embeddings(
    embeddings: DataFrame, n_components: int | None = None, weigh_copies: bool = False
) -> DataFrame:
    """Fit a :class:`Whitening` on the valid rows and return ``vec_id`` and the ``whitened`` array for each of them."""
    distinct = DistinctVectors.of(embeddings)
    return distinct.per_row(
        materialize_as_parquet(
            Whitening.fit(distinct, n_components, weigh_copies)
            .apply(distinct)
            .drop("vector")
        )
    )


def _exact_squared_deviation_expr(vectors: DataFrame, n: int) -> str:
    """Build a SQL expression that sums (n * x - S)^2 over dimensions, or evaluates to null on 64-bit overflow.

    S is the per-dimension sum of the ``n`` integer vectors.
    """
    entries = vectors.selectExpr("posexplode(vector) AS (dimension, x)")
    sums = sorted(
        aggregate(entries, ["dimension"], "sum(CAST(x AS decimal(38, 0)))").collect()
    )
    # Compute n * (x - whole) - rest, where whole, rest = divmod(S, n), so no step overflows unless the result does.
    mean_structs = ", ".join(
        "struct({}L AS whole, {}L AS rest)".format(*divmod(int(total), n))
        for _, total in sums
    )
    delta_expr = f"try_subtract(try_multiply({n}L, try_subtract(coalesce(x, 0), mean.whole)), mean.rest)"
    deltas_expr = f"zip_with(vector, CAST(array({mean_structs}) AS array<struct<whole: bigint, rest: bigint>>), (x, mean) -> {delta_expr})"
    return f"aggregate({deltas_expr}, 0L, (total, gap) -> try_add(total, try_multiply(gap, gap)))"


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings down to steps of 1/256 and return their first four whitened components, one per row.

    The fit weights the ``n`` distinct vectors equally. ``deviation`` is exactly n^2 times the squared distance from
    their mean, and ``identity_error`` measures how far the whitened covariance is from the identity matrix.
    """
    quantize_expr = "transform(embedding, c -> floor(256 * double(c))) AS embedding"
    distinct = DistinctVectors.of(
        filter_finite_embeddings(load(spark, data_dir, "embeddings")).selectExpr(
            "vec_id", quantize_expr
        )
    )
    whitening = Whitening.fit(distinct, REPORTED_COMPONENTS)
    n = distinct.vectors.count()
    deviation_expr = (
        f"{_exact_squared_deviation_expr(distinct.vectors, n)} AS deviation"
    )
    whitened = materialize_as_parquet(
        whitening.apply(distinct).selectExpr(
            "vector_key", "copies", "whitened", deviation_expr
        )
    )
    return (
        distinct.per_row(whitened)
        .selectExpr("vec_id", "deviation", "posexplode(whitened) AS (place, whitened)")
        .selectExpr(
            "vec_id",
            "place + 1 AS component",
            f"{n}L AS n",
            "deviation",
            "whitened",
            f"double(get(array({literals(whitening.explained.tolist())}), place)) AS explained",
            f"{literal(whitening.identity_error(whitened))} AS identity_error",
        )
    )
