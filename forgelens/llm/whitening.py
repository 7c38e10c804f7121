"""PCA whitening: project embeddings onto their leading principal components and scale to unit variance.

The first pass computes the mean. In the second pass, each task centres its vectors and sums their outer
products into a single matrix. Centring first avoids precision loss from a large common offset, and only
the per-task matrices are shuffled. The eigenproblem is d x d for d-dimensional vectors, and its solution
is broadcast for the projection.

A vector is invalid if it is null or empty, contains a null, NaN or infinite entry, or differs from the most
common length among the remaining vectors (ties go to the greatest length). Rows are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    posexplode,
    sort_array,
    struct,
)

from forgelens.llm.broadcasting import broadcast
from forgelens.llm.documents import limit_arrow_batch_size
from forgelens.llm.eigen import EPSILON, leading_eigenpairs
from forgelens.llm.words import lengths_to_offsets
from forgelens.sources.scratch import create_small_dataframe

# Caps the covariance matrix on each task and the driver, and the broadcast projection, at 128 MB.
MAX_DIMENSIONS = 4096

# Larger entries are treated as infinite because their sum of squares could overflow a double.
MAX_ABS_VALUE = 1e140


class Moments(NamedTuple):
    """The count, sum and population covariance of the valid vectors."""

    count: int
    total: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.total / self.count

    def identity_error(self) -> float:
        """Return the maximum absolute difference between the covariance and the identity (0 if perfectly whitened)."""
        return float(np.abs(self.covariance - np.eye(len(self.total))).max(initial=0))

    def merged(self, other: Moments) -> Moments:
        """Combine the moments of two sets of vectors without rescanning either (Chan, Golub and LeVeque)."""
        if not self.count or not other.count:
            return self if self.count else other
        if len(self.total) != len(other.total):
            raise ValueError(
                f"vectors of {len(self.total)} and of {len(other.total)} dimensions have no common fit"
            )
        count = self.count + other.count
        delta = other.mean - self.mean
        self_weight = self.count / count
        other_weight = other.count / count
        covariance = (
            self_weight * self.covariance
            + other_weight * other.covariance
            + self_weight * other_weight * np.outer(delta, delta)
        )
        return Moments(count, self.total + other.total, covariance)


class Whitening(NamedTuple):
    """A fitted whitening model. ``components`` holds unit column vectors, ordered by descending ``variances``."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def compute_moments(rows: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of the valid vectors in a numeric array column (zero-dimensional if there are none)."""
    vectors = limit_arrow_batch_size(rows).select(
        col(column).cast("array<double>").alias("vector")
    )
    sums_by_length = _sum_partial_arrays(
        vectors.mapInArrow(_compute_partial_sums, "line int, values array<double>")
    )
    most_common = sums_by_length.orderBy(col("values")[0].desc(), desc("line")).first()
    if most_common is None:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    size, (count, *total) = most_common
    if size > MAX_DIMENSIONS:
        raise ValueError(
            f"the vectors have {size} dimensions, and at most {MAX_DIMENSIONS} can be whitened"
        )
    partial_products = vectors.mapInArrow(
        partial(_compute_partial_outer_products, np.array(total) / count),
        "line int, values array<double>",
    )
    triangle_rows = (
        _sum_partial_arrays(partial_products).toArrow().sort_by("line")["values"]
    )
    lower_triangle = np.zeros((size, size))
    lower_triangle[np.tril_indices(size)] = (
        pc.list_flatten(triangle_rows).to_numpy() / count
    )
    return Moments(
        int(count), np.array(total), lower_triangle + np.tril(lower_triangle, -1).T
    )


def fit_whitening(
    rows: DataFrame, column: str = "embedding", components: int = 32
) -> Whitening:
    """Fit a whitening model on all valid vectors.

    The model has fewer components than requested if the covariance has lower rank, and none if the vectors
    are all equal or none are valid. Components with equal variance form an arbitrary orthonormal basis of
    their subspace.
    """
    return fit_whitening_from_moments(compute_moments(rows, column), components)


def fit_whitening_from_moments(moments: Moments, components: int = 32) -> Whitening:
    """Fit a whitening model from precomputed moments, e.g. an earlier model's ``merged`` with those of new vectors."""
    if components < 1:
        raise ValueError("whitening needs at least one component")
    variances, eigenvectors = leading_eigenpairs(moments.covariance, components)
    # Variance attributable to floating-point rounding in the eigenvalues and the mean.
    noise_floor = len(moments.total) * EPSILON * variances.max(initial=0) + np.sum(
        (64 * EPSILON * moments.mean) ** 2
    )
    return Whitening(
        moments,
        variances[variances > noise_floor],
        eigenvectors[:, variances > noise_floor],
    )


def whiten(
    rows: DataFrame, model: Whitening, column: str = "embedding", name: str = "whitened"
) -> DataFrame:
    """Add the whitened vector as column ``name``, with null for invalid vectors.

    Other columns are unchanged and no shuffle is needed. ``rows`` need not be the data the model was fitted on.
    """
    broadcast_params = broadcast(
        rows.sparkSession,
        (model.moments.mean, model.components / np.sqrt(model.variances)),
    )

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        mean, projection = broadcast_params.value
        is_valid, matrix = _filter_valid_vectors(vectors, len(mean))
        offsets = pa.array(
            lengths_to_offsets(is_valid * projection.shape[1]), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, ((matrix - mean) @ projection).ravel(), mask=pa.array(~is_valid)
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    projected = project.asNondeterministic()(col(column).cast("array<double>"))
    return limit_arrow_batch_size(rows).withColumn(name, projected)


def write_whitening(spark: SparkSession, model: Whitening, path: str) -> None:
    """Save a model to a new Parquet directory so later vectors and search queries project into the same space."""
    count, total, covariance = model.moments
    matrices = {"count": [[count]], "total": [total], "covariance": covariance}
    matrices |= {"variances": [model.variances], "components": model.components}
    records = [
        (part, row_index, values)
        for part, matrix in matrices.items()
        for row_index, values in enumerate(matrix)
    ]
    create_small_dataframe(
        spark, records, "part string, line int, values array<double>"
    ).write.parquet(path)


def read_whitening(spark: SparkSession, path: str) -> Whitening:
    """Load a model saved by ``write_whitening``. The round trip is bit-exact."""
    table = spark.read.parquet(path).toArrow().sort_by("line")

    def get_values(part: str) -> np.ndarray:
        return pc.list_flatten(
            table.filter(pc.field("part") == part)["values"]
        ).to_numpy()

    total = get_values("total")
    variances = get_values("variances")
    moments = Moments(
        int(get_values("count")[0]),
        total,
        get_values("covariance").reshape(len(total), len(total)),
    )
    return Whitening(
        moments, variances, get_values("components").reshape(len(total), len(variances))
    )


def _filter_valid_vectors(
    vectors: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the valid vectors with ``size`` dimensions, and a matrix with those vectors as rows."""
    is_valid = (pc.list_value_length(vectors).fill_null(0).to_numpy() == size) & (
        size > 0
    )
    matrix = (
        vectors.filter(is_valid)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(is_valid.sum(), size)
    )
    is_finite = np.all(np.abs(matrix) <= MAX_ABS_VALUE, axis=1)
    is_valid[is_valid] = is_finite
    return is_valid, matrix[is_finite]


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into one row per vector length, holding the vector count followed by the sum."""
    totals = {}
    for batch in batches:
        for size in (
            pc.list_value_length(batch["vector"]).drop_null().unique().to_pylist()
        ):
            _, matrix = _filter_valid_vectors(batch["vector"], size)
            if len(matrix):
                totals[size] = totals.get(size, 0) + np.append(
                    len(matrix), np.asfortranarray(matrix).sum(axis=0)
                )
    yield _to_record_batch(totals)


def _compute_partial_outer_products(
    mean: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of a partition's centred vectors and emit the rows of the lower triangle."""
    scatter_matrix = np.zeros((len(mean), len(mean)))
    for batch in batches:
        centred = _filter_valid_vectors(batch["vector"], len(mean))[1] - mean
        scatter_matrix += centred.T @ centred
    yield _to_record_batch(
        {
            row_index: values[: row_index + 1]
            for row_index, values in enumerate(scatter_matrix)
        }
    )


def _to_record_batch(arrays_by_key: dict[int, np.ndarray]) -> pa.RecordBatch:
    values = pa.array(list(arrays_by_key.values()), pa.list_(pa.float64()))
    return pa.record_batch(
        {"line": pa.array(list(arrays_by_key), pa.int32()), "values": values}
    )


def _sum_partial_arrays(partials: DataFrame) -> DataFrame:
    """Sum the per-task arrays element-wise by ``line``.

    Arrays are shuffled before being exploded, and their elements are then summed in a streaming fashion.
    """
    elements = partials.repartition("line").select(
        "line", posexplode("values").alias("place", "value")
    )
    sums = elements.groupBy("line", "place").agg(F.sum("value").alias("value"))
    return sums.groupBy("line").agg(
        sort_array(collect_list(struct("place", "value"))).value.alias("values")
    )
