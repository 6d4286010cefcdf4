"""Joins that keep tasks balanced when join keys are skewed."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe import settings
from matchframe.functions.sql import key_hash, quote_columns, lookup_or_default, quoted
from matchframe.operators.columns import union_sources
from matchframe.operators.grouping import aggregate
from matchframe.sources.tables import Store, materialize

_BYTES_PER_FIELD = 8
_CELLS_PER_TASK = 4


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a summary with one row per key, using null-safe equality.

    Adaptive query execution splits skewed partitions only if both sides come directly from a
    shuffle, which is not the case for an aggregate joined on its own grouping keys. The null-safe
    condition forces a separate shuffle of the summary, so skew join optimization can still apply.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in key_aliases.items()
    )
    joined = rows.join(
        summary.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined.drop(*key_aliases.values())


def broadcast_if_small(summary: DataFrame) -> DataFrame:
    """Materialize a summary and add a broadcast hint if it fits within the broadcast threshold.

    Without the hint, Spark detects that an aggregate is small only after it has also shuffled the
    other side of the join. Larger summaries use a regular shuffle join.
    """
    materialized = materialize(summary)
    return F.broadcast(materialized) if _fits_broadcast(materialized) else materialized


def narrow_down(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], store: Store = materialize
) -> DataFrame:
    """Keep rows whose keys appear in `wanted`, using a left semi join. Null keys never match."""
    return join_lookup(rows, wanted.select(*keys).distinct(), keys, "left_semi", store)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    store: Store = materialize,
    nulls_match: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key.

    The lookup table is materialized once and broadcast if small enough. Otherwise, the join uses
    `join_salted` with `counts`. Both strategies return the same result.
    """
    materialized = store(lookup)
    if _fits_broadcast(materialized):
        return _join_on_keys(rows, F.broadcast(materialized), keys, how, nulls_match)
    return join_salted(rows, materialized, keys, how, counts, nulls_match)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Run an inner or left join, salting skewed keys and replicating their lookup rows for each salt.

    `counts` optionally supplies the row `count` per key, for example from a stored table.
    Key columns must have the same types in all tables.
    """
    salt_counts = _get_salt_counts(
        rows.groupBy(*keys).count() if counts is None else counts, keys
    )
    if not salt_counts:
        return _join_on_keys(rows, lookup, keys, how, nulls_match)
    salt_count_expr = lookup_or_default(key_hash(keys), salt_counts, default=1)
    salted = rows.selectExpr("*", f"{_salt_expr(rows, salt_count_expr)} AS _salt")
    replicated = lookup.selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS _salt"
    )
    return _join_on_keys(salted, replicated, [*keys, "_salt"], how, nulls_match).drop(
        "_salt"
    )


def _get_salt_counts(counts: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each skewed key's hash to its number of salt buckets. Any other key fits in a single bucket."""
    spark = counts.sparkSession
    max_buckets = _CELLS_PER_TASK * settings.get_parallelism(spark)
    min_rows = settings.MIN_SLICE_ROWS.value(spark)
    key_sizes = counts.filter(f"count > {min_rows}").selectExpr(
        f"{key_hash(keys)} AS key_hash", "count AS size"
    )
    skewed_keys = key_sizes.orderBy(F.desc("size")).take(max_buckets)
    rows_per_bucket = max(min_rows, sum(key.size for key in skewed_keys) / max_buckets)
    return {key.key_hash: math.ceil(key.size / rows_per_bucket) for key in skewed_keys}


def _join_on_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    """Join on `keys`, keeping the columns of `rows` first and in their original order."""
    if nulls_match:
        return join_summary(rows, lookup, keys, how)
    joined = rows.join(lookup, list(keys), how)
    return joined.selectExpr(
        *map(quoted, dict.fromkeys([*rows.columns, *joined.columns]))
    )


def _fits_broadcast(rows: DataFrame) -> bool:
    size_exprs = [
        expr
        for name, dtype in rows.dtypes
        if (expr := _variable_size_expr(quoted(name), dtype))
    ]
    row_bytes = " + ".join(
        [
            f"{_BYTES_PER_FIELD * (len(rows.columns) + 1)}L",
            *(f"coalesce({s}, 0)" for s in size_exprs),
        ]
    )
    (total_bytes,) = rows.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()
    return total_bytes <= settings.BROADCAST_BYTES.value(rows.sparkSession)


def _variable_size_expr(column: str, dtype: str) -> str | None:
    """Return an expression estimating a variable-length value's size in bytes, or None for fixed-width types."""
    if dtype in ("string", "binary"):
        return f"octet_length({column})"
    if re.fullmatch(r"array<(\w*int|float|double)>", dtype):
        return f"{_BYTES_PER_FIELD}L * (2 + array_size({column}))"
    # Each nested field takes at least one JSON character, so the JSON length bounds the field count.
    return (
        f"{_BYTES_PER_FIELD}L * octet_length(to_json({column}))"
        if "<" in dtype or dtype == "variant"
        else None
    )


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    multiplies: bool = False,
    right_like: DataFrame | None = None,
) -> DataFrame:
    """Inner join two DataFrames that may both have duplicate keys. Null keys never match.

    Skewed keys are salted on a two-dimensional grid. Each left row is replicated across one grid row
    and each right row across one grid column, so every pair matches in exactly one cell and cells are
    distributed across tasks. Set `multiplies` if the output is far larger than the inputs; Spark would
    otherwise choose the partition count by input size. `right_like` optionally supplies a cheaper table
    with the same keys as `right`, used to count them. Key columns must have the same types on both sides,
    and inputs must be deterministic across task retries, so `materialize` floating-point aggregates first.
    """
    join_keys = list(keys)
    if grids := _get_skewed_key_grids(
        left, right if right_like is None else right_like, keys
    ):
        left_buckets = lookup_or_default(
            key_hash(keys), {key: grid[0] for key, grid in grids.items()}, default=1
        )
        right_buckets = lookup_or_default(
            key_hash(keys), {key: grid[1] for key, grid in grids.items()}, default=1
        )
        left = _salt_and_replicate(
            left, "_down", left_buckets, "_across", right_buckets
        )
        right = _salt_and_replicate(
            right, "_across", right_buckets, "_down", left_buckets
        )
        join_keys += ["_down", "_across"]
    if multiplies:
        num_partitions = settings.get_parallelism(left.sparkSession)
        left = left.repartition(num_partitions, *join_keys)
        right = right.repartition(num_partitions, *join_keys)
    return left.join(right, join_keys).drop("_down", "_across")


def _get_skewed_key_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> dict[int, tuple[int, int]]:
    """Map each skewed key's hash to its number of left and right salt buckets.

    Only the top `max_cells` keys are needed: any other key produces fewer pairs than the
    target for a single cell.
    """
    spark = left.sparkSession
    max_cells = _CELLS_PER_TASK * settings.get_parallelism(spark)
    min_pairs = settings.MIN_CELL_PAIRS.value(spark)
    key_hashes = union_sources(
        df.dropna(subset=list(keys)).selectExpr(
            f"{key_hash(keys)} AS key_hash", f"{is_left} AS is_left"
        )
        for df, is_left in [(left, True), (right, False)]
    )
    count_aggs = {
        "left_rows": "count_if(is_left)",
        "right_rows": "count_if(NOT is_left)",
    }
    skewed_keys = (
        aggregate(key_hashes, ["key_hash"], count_aggs)
        .selectExpr("*", "double(left_rows) * right_rows AS pairs")
        .filter(f"pairs > {min_pairs}")
        .orderBy(F.desc("pairs"))
        .take(max_cells)
    )
    pairs_per_cell = max(min_pairs, sum(key.pairs for key in skewed_keys) / max_cells)
    return {
        key.key_hash: _choose_grid_shape(
            math.ceil(key.pairs / pairs_per_cell), key.left_rows, key.right_rows
        )
        for key in skewed_keys
    }


def _choose_grid_shape(
    num_cells: int, left_rows: int, right_rows: int
) -> tuple[int, int]:
    """Choose a grid with near-square cells to minimize row replication."""
    left_buckets = min(
        num_cells, math.ceil(math.sqrt(num_cells * left_rows / right_rows))
    )
    return left_buckets, math.ceil(num_cells / left_buckets)


def _salt_and_replicate(
    rows: DataFrame,
    salt_col: str,
    salt_count_expr: str,
    replica_col: str,
    replica_count_expr: str,
) -> DataFrame:
    """Assign each row a salt in `salt_col` and replicate it for every salt value of the other side."""
    salted = rows.selectExpr("*", f"{_salt_expr(rows, salt_count_expr)} AS {salt_col}")
    return salted.selectExpr(
        "*", f"explode(sequence(0, {replica_count_expr} - 1)) AS {replica_col}"
    )


def _salt_expr(rows: DataFrame, salt_count_expr: str) -> str:
    # Include the partition ID to spread identical rows across salt buckets.
    row_hash = f"xxhash64({quote_columns(rows.columns)}, spark_partition_id())"
    return f"IF({salt_count_expr} = 1, 0, int(pmod({row_hash}, {salt_count_expr})))"
