"""Participants, timestamps, labels and prior box-score history for each game."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.results import is_winning_score
from matchframe.operators import history
from matchframe.operators.cleaning import cast_box_scores
from matchframe.operators.columns import union_sources
from matchframe.operators.grouping import aggregate
from matchframe.operators.running import add_row_numbers, running_totals
from matchframe.sources.box_store import PublishedBoxScores
from matchframe.sources.folders import resolve_output_folder
from matchframe.sources.tables import materialize, read_table


def game_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct players in each game, numbered from 0 in order of first appearance."""
    box_scores = read_table(spark, data_dir, "box_scores").dropna(
        subset=["game_id", "player_id"]
    )
    lineups = add_row_numbers(
        history.participants(box_scores),
        ["game_id"],
        ["row_no"],
        "position",
        spread_like=box_scores,
    )
    return lineups.selectExpr(
        "game_id",
        "player_id",
        "int(position) AS position",
        "row_no AS first_row_no",
        "team_id",
        "row_count",
    )


def game_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's timestamp, scores and home-win label from its first row.

    `disagreeing_rows` counts the game's rows with a different timestamp or score.
    """
    box_scores = cast_box_scores(read_table(spark, data_dir, "box_scores")).filter(
        "game_id IS NOT NULL"
    )
    game_columns = ["game_time", "home_team_score", "visitor_team_score"]
    game_rows = box_scores.select(
        "game_id",
        "row_no",
        "game_date",
        "game_home_team_score",
        "game_visitor_team_score",
    ).toDF("game_id", "row_no", *game_columns)
    versions = aggregate(
        game_rows,
        ["game_id", *game_columns],
        {"row_no": "min(row_no)", "rows": "count(*)"},
    )
    games = aggregate(
        versions,
        ["game_id"],
        {
            **{column: f"min_by({column}, row_no)" for column in game_columns},
            "disagreeing_rows": "sum(rows) - min_by(rows, row_no)",
        },
    )
    home_win_expr = is_winning_score("home_team_score", "visitor_team_score")
    return games.selectExpr(
        "game_id", *game_columns, f"{home_win_expr} AS home_win", "disagreeing_rows"
    )


def history_before_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each game with a timestamp, count the box scores and distinct players strictly before it.

    Each player debuts exactly once, so the running distinct player count is computed as a
    cumulative sum of debuts.
    """
    box_scores = cast_box_scores(read_table(spark, data_dir, "box_scores"))
    appearances = box_scores.selectExpr("player_id", "game_date AS game_time")
    debuts = aggregate(
        appearances.filter("player_id IS NOT NULL"),
        ["player_id"],
        {"game_time": "min(game_time)"},
    )
    events = union_sources(
        [
            history.game_facts(box_scores),
            aggregate(appearances, ["game_time"], {"lines": "count(*)"}),
            aggregate(debuts, ["game_time"], {"debuts": "count(*)"}),
        ]
    )
    timeline = materialize(events).filter("game_time IS NOT NULL")
    running_counts = running_totals(
        timeline.selectExpr("*", "game_id IS NULL AS is_count"),
        keys=[],
        order=["game_time", "is_count", "game_id"],
        totals={"history_rows": "sum(lines)", "history_players": "sum(debuts)"},
    )
    return running_counts.filter("NOT is_count").select(
        "game_id", "game_time", "history_rows", "history_players"
    )


def participant_history(
    spark: SparkSession,
    data_dir: str,
    game_id: int | None = None,
    published_dir: str | None = None,
) -> DataFrame:
    """Return all earlier box scores for the players in a game, defaulting to the latest game.

    Pass the output directory of `publish_box_scores` as `published_dir` to scan only files with matching rows.
    """
    if published_dir:
        store = PublishedBoxScores(spark, published_dir)
        return store.participant_history(
            _resolve_game_id(game_id, store.game_times())
        ).drop("source")
    box_scores = cast_box_scores(read_table(spark, data_dir, "box_scores")).drop(
        "source"
    )
    return history.participant_history(
        box_scores, _resolve_game_id(game_id, history.game_facts(box_scores))
    )


def box_scores_before_game(
    spark: SparkSession,
    data_dir: str,
    game_id: int | None = None,
    published_dir: str | None = None,
) -> DataFrame:
    """Return all players' box scores strictly before a game, defaulting to the latest game.

    This is a point-in-time snapshot for backtesting. It reads the year partitions up to the game from
    `published_dir`, the output directory of `publish_box_scores`. If omitted, the box scores are published first.
    """
    store = PublishedBoxScores(
        spark, resolve_output_folder(spark, published_dir, "box_scores_before_game")
    )
    if not published_dir:
        store.write(read_table(spark, data_dir, "box_scores"))
    return store.history_before_game(_resolve_game_id(game_id, store.game_times()))


def _resolve_game_id(game_id: int | None, games: DataFrame) -> int | None:
    if game_id is not None:
        return game_id
    latest_game = games.orderBy(F.desc("game_time"), F.desc("game_id")).first()
    return latest_game and latest_game.game_id
