"""Predict by player name with any saved model, regardless of its training dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchframe.functions.sql import quoted
from matchframe.models.regressor import (
    CRAWLED_RECORDS,
    NORMALIZED_BOX_SCORES,
    PLAYER_GAME_PAIRS,
    StatModel,
)
from matchframe.models.training import POINTS_OBJECTIVE
from matchframe.models.weights import load_network
from matchframe.operators.joins import join_many_to_many
from matchframe.operators.lookups import (
    create_player_lookups,
    filter_by_lookups,
    get_player_lookups,
)
from matchframe.operators.scaling import normalize
from matchframe.plans.datasets.training_tables import PAIR_KEYS, build_pair_tables
from matchframe.schemas import PLAYER_NAME_COLUMNS
from matchframe.sources.pages import box_score_records
from matchframe.sources.tables import materialize, read_table


def predict_by_name(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    player_names: Sequence[str] = (),
) -> DataFrame:
    """Load a saved model and score every row for the requested players without retraining.

    `model_dir` is a `model` or `pipeline` saved by any training job; by default the network in
    `net_weights` is used. Rows come from the dataset type the model was trained on: box scores, crawled
    records, or pairs of a player and a home game. If `player_names` is given, `lookup_id` is each
    name's position in the list; otherwise the player lookups are read from `lookups`.
    """
    if model_dir:
        model = StatModel.load(spark, model_dir, trained_on=None)
    else:
        model = StatModel(
            POINTS_OBJECTIVE.inputs,
            POINTS_OBJECTIVE.target,
            load_network(spark, data_dir),
        )
    if player_names:
        questions = create_player_lookups(spark, player_names)
    else:
        questions = get_player_lookups(read_table(spark, data_dir, "lookups"))
    load_dataset, keys = _DATASET_LOADERS[model.trained_on]
    df = load_dataset(spark, data_dir, model, questions)
    scored = materialize(
        model.transform(df).select(*PLAYER_NAME_COLUMNS, *keys, "target", "prediction")
    )
    return join_many_to_many(questions, scored, PLAYER_NAME_COLUMNS).drop(
        *PLAYER_NAME_COLUMNS
    )


def _load_box_scores(
    spark: SparkSession, data_dir: str, model: StatModel, questions: DataFrame
) -> DataFrame:
    return _normalize_for_lookups(
        read_table(spark, data_dir, "box_scores"), ["source"], model, questions
    )


def _load_crawled_records(
    spark: SparkSession, data_dir: str, model: StatModel, questions: DataFrame
) -> DataFrame:
    records = box_score_records(
        read_table(spark, data_dir, "stat_pages"), keep=["fetch_id"]
    )
    return _normalize_for_lookups(materialize(records), [], model, questions)


def _normalize_for_lookups(
    box_scores: DataFrame,
    group_by: Sequence[str],
    model: StatModel,
    questions: DataFrame,
) -> DataFrame:
    """Normalize before filtering, so predictions do not depend on which players are requested."""
    scaled = normalize(
        box_scores, list(dict.fromkeys([*model.inputs, model.target])), group_by
    )
    return filter_by_lookups(scaled, questions, PLAYER_NAME_COLUMNS).selectExpr(
        "*", f"{quoted(model.target)} AS target"
    )


def _load_player_game_pairs(
    spark: SparkSession, data_dir: str, model: StatModel, questions: DataFrame
) -> DataFrame:
    box_scores = filter_by_lookups(
        read_table(spark, data_dir, "box_scores"), questions, PLAYER_NAME_COLUMNS
    )
    pair_tables = build_pair_tables(
        spark,
        data_dir,
        model.target,
        model.inputs,
        complete_only=not model.fills_missing,
    )
    matched_players = pair_tables.players.join(
        box_scores.select(*PLAYER_NAME_COLUMNS, "player_id").distinct(), "player_id"
    )
    return pair_tables._replace(players=materialize(matched_players)).paired(
        keep=PLAYER_NAME_COLUMNS
    )


# Maps each training dataset type to a loader for the requested players' rows and to their key columns.
_DATASET_LOADERS = {
    NORMALIZED_BOX_SCORES: (_load_box_scores, ["row_no", "player_id"]),
    CRAWLED_RECORDS: (_load_crawled_records, ["fetch_id", "pos", "player_id"]),
    PLAYER_GAME_PAIRS: (_load_player_game_pairs, PAIR_KEYS),
}
