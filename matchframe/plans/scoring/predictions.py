"""Compute a saved network's predictions and errors on box scores normalized per export.

The default network is the one in `net_weights`, which predicts normalized points from the 19
features. It is read from the data directory or from `weights_dir`, such as the output directory of
`train_regressor`. Alternatively, `model_dir` points to a `model` saved by `player_stat_model` or its
leak-free variant, with its own inputs, target and standardizer.
"""

from pyspark.sql import DataFrame, SparkSession

from matchframe.functions.sql import double
from matchframe.models.regressor import StatModel
from matchframe.models.scoring import SQUARED_ERROR, error_summary
from matchframe.models.training import POINTS_OBJECTIVE
from matchframe.models.weights import load_network
from matchframe.operators.columns import derive
from matchframe.operators.grouping import aggregate
from matchframe.operators.joins import join_many_to_many
from matchframe.operators.lookups import filter_by_lookups, get_player_lookups
from matchframe.operators.running import add_row_numbers
from matchframe.operators.scaling import normalize
from matchframe.operators.splits import BATCH_SIZE
from matchframe.schemas import PLAYER_NAME_COLUMNS
from matchframe.sources.tables import materialize, read_table


def score_rows(
    spark: SparkSession,
    data_dir: str,
    weights_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the saved network's prediction for every box score, in both normalized and original units."""
    return _predict_box_scores(spark, data_dir, weights_dir, model_dir).selectExpr(
        "row_no",
        "target",
        "prediction",
        "target_min + prediction * (target_max - target_min) AS predicted_points",
    )


def mean_squared_error(
    spark: SparkSession,
    data_dir: str,
    weights_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the mean squared error of the saved network and of a baseline that always predicts the mean."""
    return error_summary(_predict_box_scores(spark, data_dir, weights_dir, model_dir))


def epoch_loss(
    spark: SparkSession,
    data_dir: str,
    weights_dir: str | None = None,
    model_dir: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Return the saved network's loss on each consecutive batch, in load order, and the epoch loss.

    The epoch loss is the unweighted mean of the batch losses, so a partial final batch has the same
    weight as a full one.
    """
    scored = _predict_box_scores(spark, data_dir, weights_dir, model_dir)
    errors = materialize(scored.selectExpr("row_no", f"{SQUARED_ERROR} AS error"))
    batched = add_row_numbers(errors, [], ["row_no"], "place").selectExpr(
        f"place DIV {batch_size} AS batch", "error"
    )
    batch_losses = materialize(
        aggregate(
            batched,
            ["batch"],
            {"batch_size": "int(count(*))", "batch_loss": "avg(error)"},
        )
    )
    (mean_loss,) = batch_losses.selectExpr("avg(batch_loss)").first()
    return derive(batch_losses, {"epoch_loss": double(mean_loss)})


def player_prediction_errors(
    spark: SparkSession,
    data_dir: str,
    weights_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Aggregate the saved network's errors by player and season to show where it performs poorly."""
    scored = _predict_box_scores(spark, data_dir, weights_dir, model_dir).filter(
        "player_id IS NOT NULL"
    )
    return aggregate(
        scored,
        ["player_id", "game_season"],
        {
            "row_count": "count(*)",
            "mean_error": "avg(prediction - target)",
            "mse": f"avg({SQUARED_ERROR})",
        },
    )


def predict_player(
    spark: SparkSession,
    data_dir: str,
    weights_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """For each player lookup, return the prediction for that player's first box score."""
    model, df = load_model_and_rows(spark, data_dir, weights_dir, model_dir)
    lookups = get_player_lookups(read_table(spark, data_dir, "lookups"))
    predictions = model.predict_players(df, lookups, keep=["player_id"])
    return predictions.select("lookup_id", "row_no", "player_id", "prediction")


def predict_player_rows(
    spark: SparkSession,
    data_dir: str,
    weights_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """For each player lookup, return predictions for all of that player's box scores.

    `position` is the zero-based row index within each lookup, in load order.
    """
    model, df = load_model_and_rows(spark, data_dir, weights_dir, model_dir)
    lookups = get_player_lookups(read_table(spark, data_dir, "lookups"))
    value_columns = ["player_id", "game_id", "prediction"]
    matched = filter_by_lookups(df, lookups, PLAYER_NAME_COLUMNS)
    scored = materialize(
        model.transform(matched).select(*PLAYER_NAME_COLUMNS, "row_no", *value_columns)
    )
    predictions = add_row_numbers(scored, PLAYER_NAME_COLUMNS, ["row_no"], "position")
    joined = join_many_to_many(
        lookups, predictions, PLAYER_NAME_COLUMNS, right_like=scored
    )
    return joined.select("lookup_id", "row_no", "position", *value_columns)


def load_model_and_rows(
    spark: SparkSession, data_dir: str, weights_dir: str | None, model_dir: str | None
) -> tuple[StatModel, DataFrame]:
    """Return the selected model and the box scores with its input and target columns normalized."""
    if weights_dir and model_dir:
        raise ValueError("Name either weights_dir or model_dir, not both")
    if model_dir:
        model = StatModel.load(spark, model_dir)
    else:
        model = StatModel(
            POINTS_OBJECTIVE.inputs,
            POINTS_OBJECTIVE.target,
            load_network(spark, weights_dir or data_dir),
        )
    columns = list(dict.fromkeys([*model.inputs, model.target]))
    return model, normalize(
        read_table(spark, data_dir, "box_scores"), columns, keep_ranges=[model.target]
    )


def _predict_box_scores(
    spark: SparkSession, data_dir: str, weights_dir: str | None, model_dir: str | None
) -> DataFrame:
    model, df = load_model_and_rows(spark, data_dir, weights_dir, model_dir)
    return model.transform(
        derive(
            df,
            {
                f"target{suffix}": f"{model.target}{suffix}"
                for suffix in ("", "_min", "_max")
            },
        )
    )
