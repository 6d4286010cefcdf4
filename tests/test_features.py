"""Tests for player history and game features against hand-computed results."""

import pytest

from matchframe.operators import history
from matchframe.operators.cleaning import cast_box_scores
from matchframe.plans.games.features import game_features
from matchframe.plans.history.lineups import participant_history
from matchframe.sources.tables import read_table
from tests.helpers import append_rows, collect_sorted_tuples

BOX_SCORE_COLUMNS = ("id", "game_id", "game_date", "player_id", "pts", "min")
BOX_SCORE_ROWS = [
    (1, 10, "2021-01-01", 7, 10, "30"),
    (2, 11, "2021-01-02", 7, None, "12:30"),
    (3, 12, "2021-01-03", 7, 20, "20"),
    (4, 13, "2021-01-04", 7, 99, "40"),
    (5, 14, "2021-01-04", 7, 50, "35"),
    (6, 14, "2021-01-04", 8, 5, "10"),
]
GAME_COLUMNS = (
    "row_no",
    "date",
    "home_team_id",
    "visitor_team_id",
    "home_team_score",
    "visitor_team_score",
)
GAME_ROWS = [
    (1, "2019-12-31", 1, 2, 100, 90),
    (2, "2020-01-01", 1, 2, 100, 90),
    (3, "2020-04-01", 1, 2, 95, 95),
    (4, "2024-10-15 12:00:00", 1, 3, 80, 99),
    (5, "2025-04-15 12:00:00", 2, 1, 110, 100),
]


@pytest.fixture
def data_dir(tmp_path):
    common_fields = {
        "source": "a",
        "game_home_team_score": 100,
        "game_visitor_team_score": 90,
    }
    append_rows(
        tmp_path,
        "box_scores",
        [
            dict(zip(BOX_SCORE_COLUMNS, row), row_no=row[0], **common_fields)
            for row in BOX_SCORE_ROWS
        ],
    )
    append_rows(
        tmp_path, "games", [dict(zip(GAME_COLUMNS, game)) for game in GAME_ROWS]
    )
    append_rows(
        tmp_path,
        "teams",
        [{"team_id": 1, "team_wins": 5, "team_games_played": 10}, {"team_id": 2}],
    )
    return str(tmp_path)


@pytest.mark.parametrize(("game_id", "earlier"), [(12, [1, 2]), (10, []), (99, [])])
def test_history_returns_box_scores_before_game(spark, data_dir, game_id, earlier):
    append_rows(
        data_dir,
        "box_scores",
        [
            dict(
                zip(BOX_SCORE_COLUMNS, (7, 11, "2021-01-02", 9, 1, "1")),
                row_no=7,
                source="a",
            )
        ],
    )
    assert (
        sorted(
            row.id for row in participant_history(spark, data_dir, game_id).collect()
        )
        == earlier
    )
    full_history_df = history.history_before_game(
        cast_box_scores(read_table(spark, data_dir, "box_scores")), game_id
    )
    assert sorted(row.id for row in full_history_df.collect()) == (
        [*earlier, 7] if earlier else []
    )


def test_game_features_preserve_edge_case_behavior(spark, data_dir):
    features_df = game_features(spark, data_dir).select(
        "row_no",
        "outcome",
        "home_seasonal_win_percentage",
        "visitor_seasonal_win_percentage",
        "is_playoff",
        "days_remaining",
        "late_playoff_weight",
    )
    assert collect_sorted_tuples(features_df) == [
        (2, 1, 1.0, 1.0, 0, 1931, 0.0),
        (3, 0, 0.5, 0.5, 1, 1840, 0.0),
        (4, 0, 1 / 3, 0.0, 1, 181, 1 - 181 / 365),
        (5, 1, 1.0, 1.0, 1, -1, 0.0),
    ]


def test_game_features_reject_duplicate_team_ids(spark, data_dir):
    append_rows(data_dir, "teams", [{"team_id": 2}])
    with pytest.raises(ValueError, match="team 2 2 times"):
        game_features(spark, data_dir)
