"""Train and save models, then reload them for inference."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from matchframe.functions.sql import quoted
from matchframe.models.evaluation import evaluate
from matchframe.models.regressor import StatModel, fit_pipeline, save_pipeline
from matchframe.models.training import Objective
from matchframe.operators.splits import train_test_split
from matchframe.plans.scaling.scalers import normalize_box_scores
from matchframe.plans.scoring.by_name import predict_by_name
from matchframe.plans.training.holdout import (
    NON_POINTS_FEATURES,
    load_normalized_columns,
)
from matchframe.schemas import FEATURES
from matchframe.sources.csv_exports import read_csv_columns
from matchframe.sources.folders import resolve_output_folder
from matchframe.sources.tables import materialize

_ROW_KEYS = ["row_no"]


def train_from_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
    features: Sequence[str] = FEATURES,
    target: str = "pts",
) -> DataFrame:
    """Train the `player_stat_model` network on a CSV export of normalized box scores and save it as `model`.

    `export_dir` is a `normalized_csv` directory written by `normalize_box_scores`; if omitted, that job
    runs first. Returns every row with its `split`, `target` and `prediction`.
    """
    output_path = resolve_output_folder(spark, output_dir, "train_from_export")
    if not export_dir:
        normalize_box_scores(spark, data_dir, output_path)
    schema = {"row_no": "bigint", **dict.fromkeys([*features, target], "double")}
    export_df = read_csv_columns(
        spark, export_dir or f"{output_path}/normalized_csv", schema
    )
    df = train_test_split(materialize(export_df), _ROW_KEYS)
    model = StatModel.of_pipeline(
        fit_pipeline(df, _ROW_KEYS, Objective(features, target), scaler_sees_all=True)
    )
    model.save(spark, f"{output_path}/model")
    return evaluate(df, _ROW_KEYS, {target: model}, output_path)[0].drop("statistic")


def predict_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `train_from_export`, then score all player lookups with the saved model via `predict_by_name`.

    `trained_prediction` is the prediction made for the same row by the original in-memory model.
    """
    output_path = resolve_output_folder(spark, output_dir, "predict_with_saved_model")
    trained_predictions = train_from_export(spark, data_dir, output_path).selectExpr(
        *_ROW_KEYS, "prediction AS trained_prediction"
    )
    predictions = predict_by_name(spark, data_dir, f"{output_path}/model").join(
        trained_predictions, _ROW_KEYS
    )
    return predictions.select(
        "lookup_id",
        *_ROW_KEYS,
        "player_id",
        "target",
        "trained_prediction",
        "prediction",
    )


def player_stat_pipeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = NON_POINTS_FEATURES,
    target: str = "pts",
) -> DataFrame:
    """Save the leak-free network as a `pyspark.ml` model in `pipeline`, then reload it to generate predictions.

    Other Spark applications can load it with `PipelineModel.load` and apply it to normalized box scores.
    Returns every row with its `split`, `target` and `prediction`.
    """
    pipeline_path = (
        f"{resolve_output_folder(spark, output_dir, 'player_stat_pipeline')}/pipeline"
    )
    df = train_test_split(
        load_normalized_columns(spark, data_dir, [*features, target]), _ROW_KEYS
    )
    save_pipeline(
        spark, fit_pipeline(df, _ROW_KEYS, Objective(features, target)), pipeline_path
    )
    scored = PipelineModel.load(pipeline_path).transform(df)
    return scored.selectExpr(
        *_ROW_KEYS, "split", f"{quoted(target)} AS target", "prediction"
    )
