"""Data profiles of the box-score sources, each computed in a single pass."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.functions.numbers import is_minutes_seconds
from matchframe.functions.sql import null_as_false
from matchframe.operators.cleaning import coerce_numeric, numeric_cast_exprs
from matchframe.operators.columns import derive, unpivot
from matchframe.operators.grouping import aggregate
from matchframe.schemas import FEATURES, SCALED_COLUMNS
from matchframe.sources.tables import read_table

_PERCENTILES = (1, 25, 50, 75, 99)

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# The theta sketch retains the 2 ** 14 smallest hashes. It is exact up to that many distinct values, with
# a standard error below 1 percent beyond that. Duplicates and row order do not affect the estimate.
_SKETCH_BITS = 14


def coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many values normalization coerces to 0, and why, per source and scaled column.

    Each value is classified as numeric, null, a duration such as '34:12', or otherwise invalid.
    `lowers_minimum` flags columns where zero-filling lowers the minimum.
    """
    box_scores = read_table(spark, data_dir, "box_scores")
    dtypes = dict(box_scores.dtypes)
    box_scores = derive(
        box_scores,
        {
            f"{name}_number": expr
            for name, expr in numeric_cast_exprs(box_scores, SCALED_COLUMNS).items()
        },
    )
    agg_exprs = {"row_count": "count(*)"}
    for name in SCALED_COLUMNS:
        agg_exprs[f"{name}_filled"] = f"count({name})"
        agg_exprs[f"{name}_numbers"] = f"count({name}_number)"
        agg_exprs[f"{name}_least"] = f"min({name}_number)"
        agg_exprs[f"{name}_clocks"] = (
            f"count_if({is_minutes_seconds(name)})"
            if dtypes[name] == "string"
            else "0L"
        )
    return unpivot(
        aggregate(box_scores, ["source"], agg_exprs),
        ["source"],
        "column_name",
        SCALED_COLUMNS,
        lambda name: {
            "row_count": "row_count",
            "number_count": f"{name}_numbers",
            "null_count": f"row_count - {name}_filled",
            "clock_count": f"{name}_clocks",
            "other_count": f"{name}_filled - {name}_numbers - {name}_clocks",
            "lowers_minimum": null_as_false(
                f"{name}_numbers < row_count AND {name}_least > 0"
            ),
        },
    )


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's quantiles per source to reveal outliers that distort min-max scaling.

    Returns one row per source, feature with non-null values, and percentile (1, 25, 50, 75 and 99).
    """
    box_scores = coerce_numeric(read_table(spark, data_dir, "box_scores"), FEATURES)
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in _PERCENTILES)
    feature_values = unpivot(
        box_scores, ["source"], "column_name", FEATURES, lambda name: {"value": name}
    )
    quantiles = aggregate(
        feature_values.filter("value IS NOT NULL"),
        ["source", "column_name"],
        {
            "value_count": "count(*)",
            "quantiles": f"approx_percentile(value, array({probabilities}), {_QUANTILE_ACCURACY})",
        },
    )
    return quantiles.selectExpr(
        "*", "posexplode(quantiles) AS (place, value)"
    ).selectExpr(
        "source",
        "column_name",
        f"array{_PERCENTILES}[place] AS percent",
        "value_count",
        "value",
    )


def approx_season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct box-score, game and player counts per season across all sources."""
    id_columns = {
        "line_count": "id",
        "game_count": "game_id",
        "player_count": "player_id",
    }
    estimate_exprs = {
        alias: f"theta_sketch_estimate(theta_sketch_agg({column}, {_SKETCH_BITS}))"
        for alias, column in id_columns.items()
    }
    box_scores = read_table(spark, data_dir, "box_scores")
    return aggregate(
        box_scores, ["game_season"], {"row_count": "count(*)", **estimate_exprs}
    )
