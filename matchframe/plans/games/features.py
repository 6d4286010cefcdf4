"""Per-game features. Duplicate and unplayed games are kept, and dates are timezone-naive timestamps."""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchframe.functions.dates import wall_time
from matchframe.functions.seasons import LAST_PLAYOFF_MONTH, SEASON_END_MONTH
from matchframe.operators import games as game_steps
from matchframe.operators.columns import derive
from matchframe.operators.games import RECORD_COLUMNS, FeatureRules
from matchframe.operators.joins import join_many_to_many
from matchframe.schemas import SIDES
from matchframe.sources.folders import resolve_output_folder
from matchframe.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

_PER_SEASON_RULES = FeatureRules(
    season_end=None, playoff_months=range(SEASON_END_MONTH, LAST_PLAYOFF_MONTH + 1)
)


def _read_game_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_steps.select_game_scores(read_table(spark, data_dir, "games"))


def join_home_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each game to its home team's record to build the base table for the game features."""
    return game_steps.join_home_team(
        _read_game_scores(spark, data_dir), read_table(spark, data_dir, "teams")
    )


def join_player_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each roster row to every home game of its team, regardless of date.

    `id_x` is the player id and `id_y` is the game id. Teams missing from `teams` are excluded.
    """
    players = read_table(spark, data_dir, "players").selectExpr(
        "id AS id_x", "first_name", "last_name", "team_id"
    )
    games = derive(read_table(spark, data_dir, "games"), {"date": wall_time("date")})
    home_games = game_steps.join_home_team(
        games, read_table(spark, data_dir, "teams")
    ).selectExpr(
        "team_id",
        "row_no AS game_row_no",
        "id AS id_y",
        "date",
        "home_team_score",
        "visitor_team_score",
        "visitor_team_id",
        *RECORD_COLUMNS,
    )
    player_games = join_many_to_many(players, home_games, ["team_id"], multiplies=True)
    return player_games.select(*players.columns, *home_games.drop("team_id").columns)


def game_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = FeatureRules.start,
    season_end: date = FeatureRules.season_end,
) -> DataFrame:
    """Derive twelve running-record, playoff and calendar features for the games since `start`.

    Drops games whose home team is missing from `teams`. Rows with an unparseable date are also dropped
    and written to `unreadable_dates`. See `FeatureRules` for the feature definitions and their caveats.
    """
    output_path = resolve_output_folder(spark, output_dir, "game_features")
    games = read_table(spark, data_dir, "games")
    invalid_dates = games.filter(f"{wall_time('date')} IS NULL")
    if invalid_count := write_table(
        invalid_dates, f"{output_path}/unreadable_dates"
    ).count():
        log.warning("%d games rows have an unreadable date", invalid_count)
    rules = FeatureRules(start=start, season_end=season_end)
    return game_steps.game_features(
        game_steps.select_game_scores(games),
        read_table(spark, data_dir, "teams"),
        rules,
    )


def leak_free_game_features(
    spark: SparkSession, data_dir: str, start: date = FeatureRules.start
) -> DataFrame:
    """Derive point-in-time versions of the `game_features` columns, as inputs for a win model.

    Finished games are deduplicated to their last row. Team records include only strictly earlier games
    of the same season, so results of the current, simultaneous or later games cannot leak into them.
    The manually maintained `teams` table is not used. Only `outcome` and the scores reveal the result.
    """
    finished_games = game_steps.deduplicate_games(
        read_table(spark, data_dir, "games")
    ).filter(game_steps.IS_FINISHED)
    return game_steps.pregame_features(
        finished_games, replace(_PER_SEASON_RULES, start=start)
    )


def running_team_records(
    spark: SparkSession, data_dir: str, start: date = FeatureRules.start
) -> DataFrame:
    """Return the running totals used for the win percentages in `game_features`, for all teams.

    Totals include the current game and never reset. The visitor's "wins" actually count home wins.
    """
    records = game_steps.running_records(
        _read_game_scores(spark, data_dir), FeatureRules(start=start)
    )
    metrics = ("running_wins", "running_games", "win_percentage")
    return records.select(
        "row_no",
        "date",
        "home_team_id",
        "visitor_team_id",
        "outcome",
        *(f"{side}_{metric}" for side in SIDES for metric in metrics),
    )


def season_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar features relative to each game's own season, so they are valid for any year.

    A season ends on April 15, and the playoffs run from April to June. Rows with an unparseable date are dropped.
    """
    games = (
        _read_game_scores(spark, data_dir)
        .select("row_no", "date")
        .filter("date IS NOT NULL")
    )
    return game_steps.calendar_features(games, _PER_SEASON_RULES)
