"""Tests for the output rows and predictions of the model jobs."""

import json
import math

import numpy as np
import pytest
from matchframe.functions.names import is_single_token
from matchframe.plans.datasets.training_tables import player_game_pairs
from matchframe.plans.games.features import game_features
from matchframe.plans.scoring.by_name import predict_by_name
from matchframe.plans.scoring.monitoring import feature_importance
from matchframe.plans.scoring.predictions import (
    mean_squared_error,
    predict_player,
    score_rows,
)
from matchframe.plans.training import end_to_end, holdout, weights
from matchframe.schemas import PLAYER_NAME_COLUMNS
from matchframe.sources.tables import read_table
from tests.helpers import append_rows, run_sql, stop, collect_sorted_tuples

TIME_SPLIT_SQL = "if(g.moment < TIMESTAMP '2024-01-01', 'train', 'test') AS split"
SCORED_GAMES_SQL = """
    FROM opening_rows g WHERE moment IS NOT NULL AND game_home_team_score + game_visitor_team_score IS NOT NULL"""


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs)


def test_player_stat_model_predicts_by_player_name(spark, tiny_dir, tmp_path):
    scored_df = holdout.player_stat_model(
        spark, tiny_dir, str(tmp_path), player_names=["Unlisted Player", "No One"]
    )
    first_row_sql = "SELECT min(row_no) FROM box_scores WHERE player_first_name || player_last_name = 'UnlistedPlayer'"
    expected = (
        scored_df.filter(f"row_no = {run_sql(tiny_dir, first_row_sql)[0][0]}")
        .first()
        .prediction
    )
    predictions_df = spark.read.parquet(str(tmp_path / "player_predictions"))
    assert collect_sorted_tuples(
        predictions_df.select(*PLAYER_NAME_COLUMNS, "prediction")
    ) == [("Unlisted", "Player", expected)]


def test_player_game_model_accepts_date_features_and_predicts_by_name_after_reload(
    spark, tiny_dir, tmp_path
):
    features = ["fga", "fta", "is_playoff", "late_season_weight"]
    model_dir = str(tmp_path / "first/model")
    scored_df = holdout.player_game_model(
        spark, tiny_dir, str(tmp_path / "first"), features=features
    )
    single_token_names_df = read_table(spark, tiny_dir, "box_scores").filter(
        " AND ".join(map(is_single_token, PLAYER_NAME_COLUMNS))
    )
    player = (
        single_token_names_df.join(scored_df, "player_id", "left_semi")
        .orderBy("row_no")
        .first()
    )
    player_name = " ".join(player[column] for column in PLAYER_NAME_COLUMNS)

    holdout.player_game_model(
        spark,
        tiny_dir,
        str(tmp_path / "second"),
        player_names=[player_name],
        model_dir=model_dir,
    )
    predictions_df = spark.read.parquet(str(tmp_path / "second/player_predictions"))
    expected, actual = (
        collect_sorted_tuples(
            df.filter(f"player_id = {player.player_id}").selectExpr(
                "game_row_no", "round(prediction, 9)"
            )
        )
        for df in (scored_df, predictions_df)
    )
    assert actual == expected and len({prediction for _, prediction in actual}) > 2
    with pytest.raises(ValueError, match="trained on pairs"):
        score_rows(spark, tiny_dir, model_dir=model_dir)
    with pytest.raises(ValueError, match="have no weather"):
        holdout.player_game_model(spark, tiny_dir, features=["weather"])


def test_pipeline_ingests_new_pages_on_rerun(spark, tmp_path):
    names = ["Ann Lee", "Bo Park"]
    append_rows(
        tmp_path,
        "lookups",
        [{"lookup_id": i, "kind": "player", "player_name": names[i]} for i in (0, 1)],
    )
    for i, name in enumerate(names):
        record = {
            "pts": i,
            "player": dict(zip(["first_name", "last_name"], name.split())),
        }
        append_rows(
            tmp_path,
            "stat_pages",
            [{"fetch_id": i, "body": json.dumps({"data": [record]})}],
        )
        predictions_df = end_to_end.pages_to_predictions(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert [row[0] for row in collect_sorted_tuples(predictions_df)] == list(
            range(i + 1)
        )
