"""Aggregations that combine map-side, so a skewed key shuffles only one row per task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.sql import quote_columns, quoted
from matchframe.operators.columns import alias_exprs


def aggregate(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Group by `keys` and apply named SQL aggregates. Returns a single row if `keys` is empty."""
    return rows.groupBy(*keys).agg(*map(F.expr, alias_exprs(aggregates)))


def get_first_rows(
    rows: DataFrame, keys: Sequence[str], order_by: str, count_as: str | None = None
) -> DataFrame:
    """Return the row with the lowest `order_by` value per key. That column must be unique and non-null.

    Each column is aggregated separately so Spark can prune unused ones. If set, `count_as`
    names an extra column holding the group's row count.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    first_value_aggs = {
        name: f"min_by({quoted(name)}, {quoted(order_by)})" for name in value_columns
    }
    return aggregate(
        rows, keys, first_value_aggs | ({count_as: "count(*)"} if count_as else {})
    )


def get_latest_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the entire row with the highest `order_by` values per key. Also supports streaming DataFrames.

    If set, `count_as` names an extra column holding the group's row count.
    """
    count_agg = {count_as: "count(*)"} if count_as else {}
    value_columns = [name for name in rows.columns if name not in keys]
    latest_row_expr = f"max_by(struct({quote_columns(value_columns)}), struct({quote_columns(order_by)}))"
    return aggregate(rows, keys, {"_latest": latest_row_expr} | count_agg).select(
        *keys, "_latest.*", *count_agg
    )
