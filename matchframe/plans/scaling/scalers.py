"""Fit and apply the min-max scaler and the standardizer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchframe import settings
from matchframe.operators import scaling
from matchframe.operators.cleaning import coerce_numeric, drop_missing_target, fill_zero
from matchframe.operators.columns import derive_apart, unpivot
from matchframe.operators.scaling import MinMaxScaler, Standardizer, column_statistics
from matchframe.schemas import FEATURES, SCALED_COLUMNS
from matchframe.sources.csv_exports import write_csv
from matchframe.sources.folders import resolve_output_folder
from matchframe.sources.pages import box_score_records
from matchframe.sources.tables import read_table


def normalize_box_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training table by zero-filling and min-max scaling each export independently.

    Scaled values are never null and lie between 0 and 1. Writes the `normalized_csv` export. Long decimal
    values make it much larger than the input, so it is gzipped above `settings.PLAIN_CSV_ROWS` rows.
    """
    output_path = resolve_output_folder(spark, output_dir, "normalize_box_scores")
    box_scores = read_table(spark, data_dir, "box_scores")
    normalized = scaling.normalize(box_scores)
    write_csv(
        normalized,
        f"{output_path}/normalized_csv",
        compressed=box_scores.count() > settings.PLAIN_CSV_ROWS.value(spark),
    )
    return normalized


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum of each scaled column per export, ignoring missing values."""
    box_scores = coerce_numeric(
        read_table(spark, data_dir, "box_scores"), SCALED_COLUMNS
    )
    aggregations = {"value_count": "count", "min_value": "min", "max_value": "max"}
    return _statistics_by_column(
        box_scores, SCALED_COLUMNS, aggregations, by=["source"]
    )


def feature_moments(
    spark: SparkSession, data_dir: str, target: str = "pts"
) -> DataFrame:
    """Compute each feature's mean and population standard deviation over rows with a target."""
    aggregations = {"value_count": "count", "mean": "mean", "std": "std"}
    return _statistics_by_column(
        _read_rows_with_target(spark, data_dir, target), FEATURES, aggregations
    )


def minmax_scale(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = SCALED_COLUMNS
) -> DataFrame:
    """Min-max scale box scores using global ranges across all exports, preserving missing values."""
    scaled = scaling.minmax_scale(read_table(spark, data_dir, "box_scores"), columns)
    return scaled.select(
        "row_no", *(name for name in columns if name in scaled.columns)
    )


def standardize(spark: SparkSession, data_dir: str, target: str = "pts") -> DataFrame:
    """Drop box scores without a target and standardize the features, leaving `target` unscaled."""
    df = _read_rows_with_target(spark, data_dir, target)
    return Standardizer.fit(df, FEATURES).transform(df)


def scale_new_box_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale newly crawled box scores using ranges fitted on the stored box scores and saved as `ranges`.

    New records never affect the ranges. `out_of_range` counts each record's values outside the fitted
    ranges, which can indicate drift or data entry errors.
    """
    scaler_path = (
        f"{resolve_output_folder(spark, output_dir, 'scale_new_box_scores')}/ranges"
    )
    reference_df = fill_zero(read_table(spark, data_dir, "box_scores"), SCALED_COLUMNS)
    MinMaxScaler.fit(reference_df, SCALED_COLUMNS).save(spark, scaler_path)
    scaler = MinMaxScaler.load(spark, scaler_path)
    records = box_score_records(
        read_table(spark, data_dir, "stat_pages"), keep=["fetch_id"]
    )
    filled = fill_zero(
        records.select("fetch_id", "pos", "id", *SCALED_COLUMNS), SCALED_COLUMNS
    )
    range_checked = derive_apart(filled, {"out_of_range": scaler.count_outside()})
    return scaler.transform(range_checked)


def _read_rows_with_target(
    spark: SparkSession, data_dir: str, target: str
) -> DataFrame:
    df = drop_missing_target(read_table(spark, data_dir, "box_scores"), target)
    return coerce_numeric(df.select("row_no", *FEATURES, "target"), FEATURES)


def _statistics_by_column(
    df: DataFrame,
    columns: Sequence[str],
    aggregations: dict[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and column; `aggregations` maps each output column to its statistic."""
    return unpivot(
        column_statistics(df, columns, list(aggregations.values()), by),
        by,
        "column_name",
        columns,
        lambda name: {
            alias: f"{name}_{statistic}" for alias, statistic in aggregations.items()
        },
    )
