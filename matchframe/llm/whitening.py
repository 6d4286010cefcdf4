"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

The covariance matrix is never materialized. Centred rows are packed into blocks once, and each
`lanczos` iteration makes one pass over the blocks and returns a single vector. Time and memory
therefore scale linearly, not quadratically, with the embedding dimension.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.sql import quoted
from matchframe.llm.arrays import split_batches
from matchframe.llm.lanczos import leading_singular_pairs
from matchframe.llm.saved_models import load_arrays, save_arrays
from matchframe.operators.columns import derive, require_columns
from matchframe.operators.grouping import aggregate
from matchframe.sources.tables import scratch_tables

_ENTRIES_PER_BLOCK = 1 << 17
_BLOCKS_PER_TASK = 8
_MAX_COLLECTED_VECTORS = 32
# Components with a lower explained variance ratio are indistinguishable from rounding error.
_MIN_VARIANCE_RATIO = 1e-13
_MODEL_KIND = "whitening"


@dataclass(frozen=True, eq=False)
class Whitening:
    """A whitening transform fitted on `rows` vectors.

    Holds their `mean`, the unit-length `components` (one per row), and the standard `deviations` along them.
    """

    rows: int
    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    total_variance: float

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        arrays = load_arrays(spark, folder, _MODEL_KIND)
        return cls(
            **{
                name: array if array.ndim else array.item()
                for name, array in arrays.items()
            }
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model. Vectors from different runs are only comparable if the same model whitened them."""
        save_arrays(spark, folder, _MODEL_KIND, vars(self))

    def explained(self) -> list[float]:
        """Return the explained variance ratio of each component."""
        return [float(stddev**2 / self.total_variance) for stddev in self.deviations]

    def transform(
        self, df: DataFrame, column: str = "embedding", output_column: str = "whitened"
    ) -> DataFrame:
        """Drop invalid vectors and add the whitened array as `output_column`, replacing any column of that name.

        Elements beyond the fitted dimension are ignored.
        """
        mean = self.mean
        projection = self.components.T / self.deviations

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * projection.shape[1]
            return pa.ListArray.from_arrays(
                offsets, ((_to_matrix(vectors, len(mean)) - mean) @ projection).ravel()
            )

        return filter_valid_vectors(df, column).withColumn(
            output_column, whiten(F.expr(_to_fixed_width_doubles(column, len(mean))))
        )

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity, or 0 if empty."""
        whitened_df = self.transform(df.select(column), column).select("whitened")
        n_components = len(self.deviations)

        def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
            augmented = np.column_stack(
                [_to_matrix(batch["whitened"], n_components), np.ones(batch.num_rows)]
            )
            return (augmented.T @ augmented).ravel()

        sums = _sum_over_batches(
            whitened_df, compute_moments, (n_components + 1) ** 2
        ).reshape(n_components + 1, -1)
        if not sums[-1, -1]:
            return 0.0
        means = sums / sums[-1, -1]
        covariance = means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
        return float(np.abs(covariance - np.eye(n_components)).max(initial=0))


def fit_whitening(
    df: DataFrame, column: str = "embedding", components: int = 4
) -> Whitening:
    """Fit the leading principal components of all valid vectors, using population variance.

    Components are sorted by descending variance and signed so that their largest-magnitude element is
    positive. Tied components form an arbitrary orthogonal basis of their subspace. Zero-variance
    directions are dropped, so there may be fewer components than requested, and none if the input is
    empty or constant. Rows are not deduplicated, short and empty vectors are zero-padded, and other
    columns are ignored.
    """
    if components < 1:
        raise ValueError("components must be at least 1")
    valid_df = filter_valid_vectors(df, column)
    n_rows, width = valid_df.selectExpr(
        "count(*)", f"coalesce(max(size({quoted(column)})), 0)"
    ).first()
    if not width:
        return Whitening(n_rows, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0)
    padded_df = valid_df.selectExpr(
        f"{_to_fixed_width_doubles(column, width)} AS vector"
    )
    # Shift by one of the rows so that the mean of a constant dimension is exact.
    origin = np.array(padded_df.first().vector)
    mean = (
        origin
        + _sum_over_batches(
            padded_df,
            lambda batch: (_to_matrix(batch["vector"], width) - origin).sum(axis=0),
            width,
        )
        / n_rows
    )
    with scratch_tables(df.sparkSession) as store:
        stored_df = store(
            padded_df.mapInArrow(
                partial(_centred_blocks, mean), "block binary, squares double"
            )
        )
        (sum_squares,) = stored_df.selectExpr("sum(squares)").first()
        if not sum_squares:
            return Whitening(n_rows, mean, np.empty((0, width)), np.empty(0), 0.0)
        tasks = math.ceil(n_rows * width / (_BLOCKS_PER_TASK * _ENTRIES_PER_BLOCK))
        # If an executor is lost, its cached blocks are reread from the scratch table.
        blocks = stored_df.select("block").coalesce(tasks).persist()
        try:
            eigenvalues, directions = leading_singular_pairs(
                partial(_compute_matvec_products, blocks, tasks),
                width,
                sum_squares,
                components,
            )
        finally:
            blocks.unpersist()
    signs = np.sign([direction[np.abs(direction).argmax()] for direction in directions])
    has_variance = eigenvalues > _MIN_VARIANCE_RATIO * sum_squares
    return Whitening(
        n_rows,
        mean,
        (directions * signs[:, None])[has_variance],
        np.sqrt(eigenvalues[has_variance] / n_rows),
        sum_squares / n_rows,
    )


def filter_valid_vectors(df: DataFrame, column: str = "embedding") -> DataFrame:
    """Keep rows whose vector is non-null and contains no null, NaN or infinite elements."""
    require_columns(df, [column], "embeddings")
    # NaN sorts above infinity. With a null element and no match, array_contains returns null, dropping the row.
    array_expr = f"concat(CAST({quoted(column)} AS array<double>), array(0D))"
    return df.filter(
        f"array_max({array_expr}) < double('inf') AND NOT array_contains({array_expr}, double('-inf'))"
    )


def quantize_vectors(
    df: DataFrame, column: str = "embedding", steps: int = 256
) -> DataFrame:
    """Drop invalid vectors, zero-pad the rest to equal length, and quantize each element to `floor(steps * x)`."""
    valid_df = filter_valid_vectors(df, column)
    (width,) = valid_df.selectExpr(f"coalesce(max(size({quoted(column)})), 0)").first()
    return derive(
        valid_df,
        {
            column: f"transform({_to_fixed_width_doubles(column, width)}, entry -> floor({steps} * entry))"
        },
    )


def scaled_square_distance(points: DataFrame, column: str = "embedding") -> str:
    """Build a SQL expression for a quantized vector's squared distance from the mean of n `points`, times n squared.

    The result is exact, or null on 64-bit overflow.
    """
    exploded_df = points.selectExpr(f"posexplode({quoted(column)}) AS (place, entry)")
    aggregations = {"total": "sum(CAST(entry AS decimal(28)))", "n": "count(*)"}
    sums = sorted(aggregate(exploded_df, ["place"], aggregations).collect())
    if not sums:
        return "0L"
    # Split each sum into n * quotient + remainder so that intermediates overflow only if the result does.
    n = sums[0].n
    mean_structs = ", ".join(
        "named_struct('whole', {}L, 'rest', {}L)".format(*divmod(int(row.total), n))
        for row in sums
    )
    diff_expr = (
        f"try_subtract(try_multiply({n}L, try_subtract(entry, mean.whole)), mean.rest)"
    )
    diff_array_expr = f"zip_with({quoted(column)}, array({mean_structs}), (entry, mean) -> {diff_expr})"
    return f"aggregate({diff_array_expr}, 0L, (total, gap) -> try_add(total, try_multiply(gap, gap)))"


def _compute_matvec_products(
    blocks: DataFrame, tasks: int, right: np.ndarray, recipe: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute both products of a Lanczos step in one pass: each block computes its part of u, then of X.T @ u."""

    def multiply(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros(len(right) + 1)
        for block in batch["block"]:
            matrix = np.frombuffer(block.as_buffer()).reshape(-1, len(right))
            left = matrix @ right - matrix @ recipe
            sums += np.append(matrix.T @ left, left @ left)
        return sums

    sums = _sum_over_batches(blocks, multiply, len(right) + 1, tasks)
    return sums[-1], sums[:-1]


def _sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    size: int,
    max_tasks: float = math.inf,
) -> np.ndarray:
    """Sum `batch_fn` over all batches. Partial sums are aggregated in Spark unless `max_tasks` is small."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "place": np.arange(size),
                "value": sum(map(batch_fn, batches), np.zeros(size)),
            }
        )

    partial_sums = df.mapInArrow(sum_partition, "place long, value double")
    totals = np.zeros(size)
    for index, value in (
        partial_sums
        if max_tasks <= _MAX_COLLECTED_VECTORS
        else partial_sums.groupBy("place").sum("value")
    ).collect():
        totals[index] += value
    return totals


def _centred_blocks(
    mean: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, ["vector"], _ENTRIES_PER_BLOCK):
        centred = _to_matrix(batch["vector"], len(mean)) - mean
        yield pa.record_batch(
            {"block": [centred.tobytes()], "squares": [np.square(centred).sum()]}
        )


def _to_fixed_width_doubles(column: str, width: int) -> str:
    return f"slice(concat(CAST({quoted(column)} AS array<double>), array_repeat(0D, {width})), 1, {width})"


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)
