"""Train and evaluate networks on a shuffled 80/20 train/test split.

Each job returns every row with its `split`, `target` and `prediction`. It writes these to
`predictions`, the test errors to `metrics` and the mean batch losses to `epoch_losses`, and also logs the
errors and losses. `shard_rows` is the maximum number of rows one task trains on sequentially; see `TrainingOptions`.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchframe.functions.sql import double
from matchframe.models.evaluation import evaluate
from matchframe.models.regressor import (
    PLAYER_GAME_PAIRS,
    StatModel,
    fit_model,
    fit_models,
    fit_pipeline,
)
from matchframe.models.training import Objective, TrainingOptions
from matchframe.operators.columns import derive
from matchframe.operators.joins import join_lookup
from matchframe.operators.lookups import (
    create_player_lookups,
    filter_by_lookups,
    first_row_per_name,
)
from matchframe.operators.scaling import normalize
from matchframe.operators.splits import SHARD_ROWS, train_test_split
from matchframe.plans.datasets.training_tables import (
    GAME_FEATURES,
    PAIR_FEATURES,
    PAIR_KEYS,
    build_pair_tables,
)
from matchframe.schemas import FEATURES, PLAYER_NAME_COLUMNS
from matchframe.sources.folders import resolve_output_folder
from matchframe.sources.tables import materialize, read_table, write_table

log = logging.getLogger(__name__)

HEADLINE_STATISTICS = ("pts", "reb", "ast", "stl", "blk")
NON_POINTS_FEATURES = tuple(name for name in FEATURES if name != "pts")
OUTCOME_FEATURES = (*FEATURES, *(name for name in GAME_FEATURES if name != "outcome"))

_ROW_KEYS = ["row_no"]
_MAX_LOGGED_PREDICTIONS = 20


def player_stat_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = FEATURES,
    target: str = "pts",
    player_names: Sequence[str] = (),
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Normalize, standardize and split the box scores, train a network and report its test error.

    By default the target is also an input, and the standardizer is fitted on the test rows too, so the error
    is optimistic; `player_stat_model_leak_free` avoids both sources of leakage. The fitted model is saved as
    `model`, which the scoring jobs accept as `model_dir`. Its prediction for the first box score of
    each player in `player_names` is logged and written to `player_predictions`.
    """
    output_path = resolve_output_folder(spark, output_dir, "player_stat_model")
    df = _split_box_scores(
        spark,
        data_dir,
        [*features, target],
        keep=PLAYER_NAME_COLUMNS if player_names else (),
    )
    model = _fit_stat_model(
        df, _ROW_KEYS, Objective(features, target), shard_rows, scaler_sees_all=True
    )
    model.save(spark, f"{output_path}/model")
    predictions = _with_test_error(df, _ROW_KEYS, model, output_path)
    if player_names:
        first_rows = first_row_per_name(
            df, create_player_lookups(spark, player_names), _ROW_KEYS
        )
        _report_by_name(
            predictions,
            first_rows.select(*PLAYER_NAME_COLUMNS, *_ROW_KEYS),
            output_path,
        )
    return predictions


def player_stat_model_leak_free(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = "pts",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Train and evaluate with the target excluded from the inputs and the standardizer fitted on training rows only.

    The model is saved with its standardizer as `model`, then reloaded to generate the predictions.
    """
    output_path = resolve_output_folder(
        spark, output_dir, "player_stat_model_leak_free"
    )
    df = _split_box_scores(spark, data_dir, [*FEATURES, target])
    _fit_stat_model(df, _ROW_KEYS, _build_objective(target), shard_rows).save(
        spark, f"{output_path}/model"
    )
    return _with_test_error(
        df, _ROW_KEYS, StatModel.load(spark, f"{output_path}/model"), output_path
    )


def models_per_statistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statistics: Sequence[str] = HEADLINE_STATISTICS,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Train one network per statistic, each on the other 18 features, and compare their errors.

    The networks share the same split and every pass over the data. Returns one row per statistic and box score.
    """
    df = _split_box_scores(spark, data_dir, [*FEATURES, *statistics])
    objectives = {name: _build_objective(name) for name in statistics}
    models = fit_models(
        df, _ROW_KEYS, objectives, options=TrainingOptions(shard_rows=shard_rows)
    )
    predictions, _ = evaluate(
        df,
        _ROW_KEYS,
        models,
        resolve_output_folder(spark, output_dir, "models_per_statistic"),
    )
    return predictions


def player_game_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = "pts",
    features: Sequence[str] = PAIR_FEATURES,
    player_names: Sequence[str] = (),
    model_dir: str | None = None,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Train a network on player means joined to their team's home games, without scaling the inputs.

    By default the inputs are the 19 means and the game's two scores. `features` may also include the team
    record and calendar columns of `game_features`; pairs with missing values are dropped. The model is
    saved as `model`. If `model_dir` points to such a model, the job uses it instead of training one.
    Predictions for all pairs matching `player_names` are written to `player_predictions`.
    """
    output_path = resolve_output_folder(spark, output_dir, "player_game_model")
    saved_model = (
        StatModel.load(spark, model_dir, PLAYER_GAME_PAIRS) if model_dir else None
    )
    objective = (
        Objective(saved_model.inputs, saved_model.target)
        if saved_model
        else Objective(features, target)
    )
    complete_pairs = build_pair_tables(
        spark, data_dir, objective.target, objective.inputs, complete_only=True
    ).paired()
    pairs = train_test_split(
        derive(complete_pairs, {objective.target: "target"}), PAIR_KEYS
    )
    options = TrainingOptions(shard_rows=shard_rows)
    model = saved_model or fit_model(
        pairs, PAIR_KEYS, objective, fit_scaler_on="none", options=options
    )
    model.save(spark, f"{output_path}/model", PLAYER_GAME_PAIRS)
    predictions = _with_test_error(pairs, PAIR_KEYS, model, output_path)
    if player_names:
        matched = filter_by_lookups(
            read_table(spark, data_dir, "box_scores"),
            create_player_lookups(spark, player_names),
            PLAYER_NAME_COLUMNS,
        )
        _report_by_name(
            predictions,
            matched.select(*PLAYER_NAME_COLUMNS, "player_id").distinct(),
            output_path,
        )
    return predictions


def team_date_outcome_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = OUTCOME_FEATURES,
    target: str = "outcome",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Train a network to predict a game's outcome from a home player's means and the team and date features.

    Returns one row per player and home game of their team retained by `game_features`. Inputs are
    standardized on the training rows and missing values are mean-imputed, so no pair is dropped. The team
    record features include the game itself, so leakage makes the error optimistic. `calls` holds the
    test accuracy, with both prediction and target thresholded at 0.5. The saved `model` can be used with
    `predict_by_name`.
    """
    output_path = resolve_output_folder(spark, output_dir, "team_date_outcome_model")
    pairs = build_pair_tables(spark, data_dir, target, features).paired()
    df = train_test_split(derive(pairs, {target: "target"}), PAIR_KEYS)
    model = _fit_stat_model(
        df, PAIR_KEYS, Objective(features, target), shard_rows, fill_missing=True
    )
    model.save(spark, f"{output_path}/model", PLAYER_GAME_PAIRS)
    predictions = _with_test_error(df, PAIR_KEYS, model, output_path).drop("test_mse")
    is_correct = "int((prediction >= 0.5) = (target >= 0.5))"
    accuracy_df = predictions.filter("split = 'test'").selectExpr(
        f"avg({is_correct}) AS share_right"
    )
    log.info(
        "Share of test outcomes called right: %s",
        write_table(accuracy_df, f"{output_path}/calls").first().share_right,
    )
    return predictions


def load_normalized_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return `row_no`, the `keep` columns and the normalized columns, materialized to avoid rereading the box scores."""
    scaled_columns = list(dict.fromkeys(columns))
    return materialize(
        normalize(read_table(spark, data_dir, "box_scores"), scaled_columns).select(
            *_ROW_KEYS, *keep, *scaled_columns
        )
    )


def _split_box_scores(
    spark: SparkSession, data_dir: str, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    return train_test_split(
        load_normalized_columns(spark, data_dir, columns, keep), _ROW_KEYS
    )


def _fit_stat_model(
    df: DataFrame, keys: Sequence[str], objective: Objective, shard_rows: int, **kwargs
) -> StatModel:
    options = TrainingOptions(shard_rows=shard_rows)
    return StatModel.of_pipeline(
        fit_pipeline(df, keys, objective, options=options, **kwargs)
    )


def _report_by_name(
    predictions: DataFrame, players: DataFrame, output_path: str
) -> None:
    """Join the predictions to `players` on its non-name columns, write the result and log the first rows."""
    player_predictions = join_lookup(
        predictions, players, players.drop(*PLAYER_NAME_COLUMNS).columns
    ).drop("split", "target", "test_mse")
    for row in write_table(
        player_predictions, f"{output_path}/player_predictions"
    ).take(_MAX_LOGGED_PREDICTIONS):
        log.info(
            "Prediction for %s %s: %.4f",
            *(row[name] for name in PLAYER_NAME_COLUMNS),
            row.prediction,
        )


def _build_objective(statistic: str) -> Objective:
    return Objective([name for name in FEATURES if name != statistic], statistic)


def _with_test_error(
    df: DataFrame, keys: Sequence[str], model: StatModel, output_path: str
) -> DataFrame:
    predictions, errors = evaluate(df, keys, {model.target: model}, output_path)
    return derive(
        predictions.drop("statistic"), {"test_mse": double(errors.get(model.target))}
    )
