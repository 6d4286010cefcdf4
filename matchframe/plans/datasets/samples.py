"""Jobs that prepare box scores for model training."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators import splits
from matchframe.operators.cleaning import drop_missing_target
from matchframe.operators.scaling import normalize
from matchframe.schemas import FEATURES
from matchframe.sources.tables import read_table


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    target: str = "pts",
    test_share: float = splits.TEST_FRACTION,
    seed: int = splits.SEED,
) -> DataFrame:
    """Randomly split the box scores that have a target into train and test sets of exact sizes."""
    labeled_df = drop_missing_target(read_table(spark, data_dir, "box_scores"), target)
    return splits.train_test_split(
        labeled_df.select("row_no", "source", "target"), ["row_no"], test_share, seed
    )


def assemble_features(
    spark: SparkSession, data_dir: str, target: str = "pts"
) -> DataFrame:
    """Assemble normalized box scores into single-precision feature vectors and targets."""
    normalized_df = normalize(read_table(spark, data_dir, "box_scores"), FEATURES)
    feature_exprs = ", ".join(f"float({name})" for name in FEATURES)
    return normalized_df.selectExpr(
        "row_no", f"array({feature_exprs}) AS features", f"float({target}) AS target"
    )


def assign_batches(
    spark: SparkSession,
    data_dir: str,
    target: str = "pts",
    epochs: int = splits.EPOCHS,
    batch_size: int = splits.BATCH_SIZE,
    seed: int = splits.SEED,
) -> DataFrame:
    """Assign the box scores that have a target to shards and batches, reshuffling each epoch.

    The batches match those that `models.training.train_networks` builds from the same rows.
    """
    labeled_df = drop_missing_target(read_table(spark, data_dir, "box_scores"), target)
    return splits.assign_batches(labeled_df, ["row_no"], epochs, batch_size, seed)
