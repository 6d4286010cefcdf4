"""Measure drift in column distributions between two datasets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.cleaning import coerce_numeric
from matchframe.operators.columns import union_sources, unpivot
from matchframe.operators.grouping import aggregate
from matchframe.operators.running import running_totals
from matchframe.sources.tables import materialize, create_small_dataframe


def compare_distributions(
    datasets: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Compare two named datasets, returning counts, missing counts, means and `distance` per `column_name`.

    `distance` is the exact Kolmogorov-Smirnov statistic: the largest difference between the empirical
    CDFs. It is null if either side has no values. Equal values are pre-aggregated before the shuffle,
    and high-cardinality columns are split across tasks.
    """
    left, right = datasets
    values = union_sources(
        unpivot(
            coerce_numeric(df, columns),
            [],
            "column_name",
            columns,
            lambda name: {"value": name},
        ).selectExpr("*", f"'{side}' AS side")
        for side, df in datasets.items()
    )
    count_aggs = {side: f"count_if(side = '{side}')" for side in datasets}
    value_counts = materialize(aggregate(values, ["column_name", "value"], count_aggs))

    summary_aggs = {}
    for side in datasets:
        summary_aggs[f"{side}_count"] = non_null_count = (
            f"coalesce(sum({side}) FILTER (WHERE value IS NOT NULL), 0)"
        )
        summary_aggs[f"{side}_missing"] = (
            f"coalesce(sum({side}) FILTER (WHERE value IS NULL), 0)"
        )
        summary_aggs[f"{side}_mean"] = (
            f"try_divide(sum(value * {side}), {non_null_count})"
        )
    column_names = create_small_dataframe(
        values.sparkSession, zip(columns), {"column_name": "string"}
    )
    summary = materialize(
        aggregate(
            union_sources([value_counts, column_names]), ["column_name"], summary_aggs
        )
    )

    cumulative_aggs = {f"{side}_so_far": f"sum({side})" for side in datasets}
    cumulative = running_totals(
        value_counts.filter("value IS NOT NULL"),
        ["column_name"],
        ["value"],
        cumulative_aggs,
    )
    cdf_diff = f"abs(try_divide({left}_so_far, {left}_count) - try_divide({right}_so_far, {right}_count))"
    # The summary has only one row per column, so it is safe to broadcast.
    distances = aggregate(
        cumulative.join(F.broadcast(summary), "column_name"),
        ["column_name"],
        {"distance": f"max({cdf_diff})"},
    )
    return summary.join(distances, "column_name", "left")
