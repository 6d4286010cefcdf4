"""Team records computed from the last row of each finished game. A tie counts as a game but not a win."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.functions.dates import parse_timestamp
from matchframe.functions.results import in_playoff_hunt, compute_win_rate
from matchframe.operators.columns import derive
from matchframe.operators.games import (
    RECORD_COLUMNS,
    unpivot_team_games,
    deduplicate_games,
    season_records,
    with_standing,
)
from matchframe.operators.running import with_prior_totals
from matchframe.schemas import TEAM_SCHEMA
from matchframe.sources.csv_exports import write_csv
from matchframe.sources.folders import exists, resolve_output_folder
from matchframe.sources.tables import materialize, read_table, create_small_dataframe


def build_team_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each team's wins and games per season instead of using the manually maintained totals in `teams`.

    Team names come from `teams` and are null if that table does not exist yet. Exports the result to
    `team_records_csv`.
    """
    output_path = resolve_output_folder(spark, output_dir, "build_team_records")
    has_teams = exists(spark, f"{data_dir}/teams.parquet")
    teams = (
        read_table(spark, data_dir, "teams")
        if has_teams
        else create_small_dataframe(spark, [], TEAM_SCHEMA)
    )
    team_names = teams.select("team_id", "full_name")
    totals = season_records(deduplicate_games(read_table(spark, data_dir, "games")))
    named_totals = totals.join(team_names, "team_id", "left").select(
        "team_id", "season", "full_name", *RECORD_COLUMNS
    )
    records = materialize(with_standing(named_totals))
    write_csv(records, f"{output_path}/team_records_csv")
    return records


def pregame_team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's season record, home and away combined, before every finished game.

    The current game and other games with the same timestamp are excluded, so the columns can be
    used in a win model without target leakage.
    """
    games = derive(
        deduplicate_games(read_table(spark, data_dir, "games")),
        {"game_id": "id", "moment": parse_timestamp("date")},
    )
    team_games = materialize(
        unpivot_team_games(games, ["game_id", "season", "moment"])
    ).filter("moment IS NOT NULL")
    # Null join keys never match, so use a null-safe key that puts games without a season in their own group.
    keyed_games = derive(
        team_games,
        {"has_season": "season IS NOT NULL", "season_key": "coalesce(season, 0)"},
    )
    keys = ["team_id", "has_season", "season_key"]
    results = keyed_games.selectExpr(*keys, "moment", "game_id", "won AS result")
    agg_exprs = {"games_before": "count(result)", "wins_before": "sum(result)"}
    win_rate_expr = compute_win_rate("wins_before", "games_before")
    return with_prior_totals(
        keyed_games, results, keys, "moment", "game_id", agg_exprs
    ).selectExpr(
        "game_id",
        "side",
        "team_id",
        "season",
        "won",
        *agg_exprs,
        f"{win_rate_expr} AS win_percentage",
        f"{in_playoff_hunt(win_rate_expr)} AS in_playoff_hunt",
    )
