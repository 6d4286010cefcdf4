"""Feature importance and data drift monitoring for saved networks."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.models.importance import compute_masking_effects
from matchframe.operators.drift import compare_distributions
from matchframe.plans.scoring.predictions import load_model_and_rows
from matchframe.schemas import FEATURES
from matchframe.sources.pages import box_score_records
from matchframe.sources.tables import read_table


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    weights_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Measure how the saved network's error and predictions change when one feature is replaced by its mean.

    A feature with little effect can be dropped. One whose masking severely degrades the model may indicate target leakage.
    """
    model, df = load_model_and_rows(spark, data_dir, weights_dir, model_dir)
    return compute_masking_effects(df, model)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each feature's raw values between the stored and crawled box scores.

    `distance` ranges from 0 (identical distributions) to 1. A large value means the model should be retrained.
    """
    reference_df = read_table(spark, data_dir, "box_scores")
    stat_pages = read_table(spark, data_dir, "stat_pages")
    return compare_distributions(
        {"stored": reference_df, "crawled": box_score_records(stat_pages)}, FEATURES
    )
