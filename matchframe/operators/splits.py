"""Deterministic train/test splits, shards and mini-batches.

Rows are ordered by a hash of the seed and the key columns that uniquely identify a row. Results
are therefore independent of storage layout, partitioning and task retries.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe import settings
from matchframe.functions.sql import quote_columns

SEED = 42
TEST_FRACTION = 0.2
BATCH_SIZE = 64
EPOCHS = 10

# Smaller shards increase parallelism, but each runs fewer sequential training steps: 512 per epoch at this size.
SHARD_ROWS = 2**15

_SHARDS_PER_PARTITION = 8

# Each epoch advances a row's sort key by a pseudorandom per-row stride. The initial value and stride
# are the low and high 32 bits of the row hash, so SQL and NumPy produce the same order.
_LOW_32_BITS_MASK = 2**32 - 1
_EPOCH_SORT_KEY = f"((row_hash & {_LOW_32_BITS_MASK}) + epoch * shiftright(row_hash, 32)) & {_LOW_32_BITS_MASK}"

_BITS_PER_PASS = 10
_MOST_ROWS_TO_SORT = 100_000


def train_test_split(
    rows: DataFrame,
    keys: Sequence[str],
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a `split` column: 'test' for exactly ceil(n * test_share) pseudorandom rows, 'train' for the rest.

    The test rows are those with the lowest hashes. The hash threshold is found in a few passes
    over the key columns, which avoids shuffling or sorting the full rows.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    return rows.selectExpr(
        "*",
        f"IF({_lowest_hash_predicate(rows, keys, test_share, seed)}, 'test', 'train') AS split",
    )


def assign_folds(
    rows: DataFrame,
    keys: Sequence[str],
    num_folds: int,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a zero-based `fold` column, null for `train_test_split` test rows. Fold sizes differ by at most one."""
    if num_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {num_folds}")
    split_df = train_test_split(rows, keys, test_share, seed)
    train_df = split_df.filter("split = 'train'")
    fold_predicates = [
        _lowest_hash_predicate(train_df, keys, Fraction(fold, num_folds), seed)
        for fold in range(1, num_folds)
    ]
    fold_expr = " + ".join(f"IF({predicate}, 0, 1)" for predicate in fold_predicates)
    return split_df.selectExpr(
        "* EXCEPT (split)", f"IF(split = 'test', NULL, {fold_expr}) AS fold"
    )


def _lowest_hash_predicate(
    rows: DataFrame, keys: Sequence[str], fraction: float | Fraction, seed: int
) -> str:
    """Return a SQL predicate matching exactly the ceil(n * fraction) rows with the lowest hashes."""
    hash_expr = f"xxhash64({seed}L, {quote_columns(keys)})"
    tiebreaker = f"xxhash64({quote_columns(keys)}, {seed}L)"
    threshold = _find_hash_threshold(
        rows.selectExpr(f"{hash_expr} AS draw", f"{tiebreaker} AS tiebreak"), fraction
    )
    return (
        f"{hash_expr} < {threshold[0]}L OR ({hash_expr} = {threshold[0]}L AND {tiebreaker} <= {threshold[1]}L)"
        if threshold
        else "false"
    )


def _find_hash_threshold(
    hashes_df: DataFrame, fraction: float | Fraction
) -> tuple[int, int] | None:
    """Return the largest (hash, tiebreaker) in the lowest `fraction` of hashes, or None if that selects no rows.

    Uses radix selection: each pass buckets the remaining hashes by their next leading bits and
    keeps the bucket containing the threshold, until it is small enough to sort.
    """
    shift = 64 - _BITS_PER_PASS
    prefixes, counts = _histogram(hashes_df, shift)
    rank = math.ceil(sum(counts) * Fraction(str(fraction)))
    if rank == 0:
        return None
    while True:
        bucket = bisect_left(list(accumulate(counts)), rank)
        rank -= sum(counts[:bucket])
        hashes_df = hashes_df.filter(F.shiftright("draw", shift) == prefixes[bucket])
        shift -= _BITS_PER_PASS
        if counts[bucket] <= _MOST_ROWS_TO_SORT or shift < 0:
            return tuple(hashes_df.orderBy("draw", "tiebreak").offset(rank - 1).first())
        prefixes, counts = _histogram(hashes_df, shift)


def _histogram(hashes_df: DataFrame, shift: int) -> tuple[list[int], list[int]]:
    """Return the hash prefixes in ascending order and their counts (at most 2 ** `_BITS_PER_PASS` buckets)."""
    buckets = sorted(hashes_df.groupBy(F.shiftright("draw", shift)).count().collect())
    return [prefix for prefix, _ in buckets], [count for _, count in buckets]


class TrainTestData(NamedTuple):
    """Features and targets of the train and test sets. Each DataFrame retains the join keys."""

    train_features: DataFrame
    test_features: DataFrame
    train_target: DataFrame
    test_target: DataFrame


def separate_train_test(
    rows: DataFrame, keys: Sequence[str], features: Sequence[str], target: str
) -> TrainTestData:
    """Separate the output of `train_test_split` into feature and target DataFrames for each split."""
    split_dfs = [rows.filter("split = 'train'"), rows.filter("split = 'test'")]
    return TrainTestData(
        *(
            df.select(*keys, *columns)
            for columns in (features, [target])
            for df in split_dfs
        )
    )


def shard_count(rows: int, shard_rows: int = SHARD_ROWS) -> int:
    """Return the number of shards for a training set, based on its row count and independent of cluster size."""
    return max(1, math.ceil(rows / shard_rows))


def assign_shards(
    rows: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    num_shards: int,
    seed: int = SEED,
) -> DataFrame:
    """Select `values`, add `row_hash` and `shard`, and repartition so each shard is in a single partition.

    A shard is an evenly sized subset of the rows that one worker trains on.
    """
    num_partitions = min(
        num_shards,
        max(
            settings.get_parallelism(rows.sparkSession),
            num_shards // _SHARDS_PER_PARTITION,
        ),
    )
    return (
        rows.selectExpr(
            *values, f"xxhash64('shard', {seed}L, {quote_columns(keys)}) AS row_hash"
        )
        .selectExpr("*", f"int(pmod(row_hash, {num_shards})) AS shard")
        .repartitionById(num_partitions, "shard")
    )


def epoch_permutation(row_hashes: np.ndarray, epoch: int) -> np.ndarray:
    """Return the permutation of a shard's rows for an epoch. `row_hashes` must be sorted; see `_EPOCH_SORT_KEY`."""
    sort_keys = (
        (row_hashes & _LOW_32_BITS_MASK) + epoch * (row_hashes >> 32)
    ) & _LOW_32_BITS_MASK
    # Pack the row index into the low 32 bits: a plain sort then matches a stable argsort but is several times faster.
    return (
        np.sort(
            sort_keys.view(np.uint64) << 32 | np.arange(len(sort_keys), dtype=np.uint64)
        ).view(np.int64)
        & _LOW_32_BITS_MASK
    )


def assign_batches(
    rows: DataFrame,
    keys: Sequence[str],
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return the training `shard` and `batch` for each row and epoch.

    Epochs start at 1. Batches start at 0 within each shard and epoch, and only the last may be partial.
    """
    shard_window = f"PARTITION BY epoch, shard ORDER BY {_EPOCH_SORT_KEY}, row_hash, {quote_columns(keys)}"
    batch_expr = f"(row_number() OVER ({shard_window}) - 1) DIV {batch_size}"
    return (
        assign_shards(rows, keys, keys, shard_count(rows.count(), shard_rows), seed)
        .selectExpr("*", f"explode(sequence(1, {epochs})) AS epoch")
        .selectExpr(*keys, "epoch", "shard", f"{batch_expr} AS batch")
    )
