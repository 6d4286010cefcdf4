"""Team records and per-game features from the games table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from matchframe.functions import seasons
from matchframe.functions.dates import parse_timestamp, wall_time
from matchframe.functions.results import (
    is_winning_score,
    in_playoff_hunt,
    compute_win_rate,
)
from matchframe.functions.sql import to_int_flag
from matchframe.operators.columns import derive, require_columns, unpivot
from matchframe.operators.grouping import aggregate, get_latest_rows
from matchframe.operators.running import running_totals, with_prior_totals
from matchframe.schemas import OPPONENT, SIDES
from matchframe.sources.tables import materialize

IS_FINISHED = "status = 'Final' AND home_team_score IS NOT NULL AND visitor_team_score IS NOT NULL"
RECORD_COLUMNS = ("team_wins", "team_games_played")


@dataclass(frozen=True)
class FeatureRules:
    """Configuration for computing game features.

    The defaults preserve quirks that trained models depend on; each can be overridden.
    """

    # Games before this date are dropped and excluded from team records.
    start: date = date(2020, 1, 1)
    # Fixed end date for all seasons; None uses the end of each game's own season.
    season_end: date | None = date(2025, 4, 15)
    playoff_months: Sequence[int] = range(4, 13)
    # If False, the visitor's win count uses home team wins, which are really the visitor's losses.
    true_visitor_wins: bool = False
    # If False, records carry over from one calendar year to the next.
    reset_each_season: bool = False
    # If True, a game's own result is included, which leaks the label into the features.
    include_current: bool = True


def deduplicate_games(games: DataFrame) -> DataFrame:
    """Keep the latest row per game ID, dropping duplicates and superseded in-progress rows."""
    return get_latest_rows(games.filter("id IS NOT NULL"), ["id"], ["row_no"])


def side_win_expr(side: str) -> str:
    """Return a SQL expression that is 1 if `side` has the strictly higher score, otherwise 0."""
    return to_int_flag(
        is_winning_score(f"{side}_team_score", f"{OPPONENT[side]}_team_score")
    )


def unpivot_team_games(games: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot finished games to one row per non-null team, with `id_columns`, `side`, `team_id` and `won`."""
    team_games = unpivot(
        games.filter(IS_FINISHED),
        id_columns,
        "side",
        SIDES,
        lambda side: {"team_id": f"{side}_team_id", "won": side_win_expr(side)},
    )
    return team_games.filter("team_id IS NOT NULL")


def season_records(games: DataFrame) -> DataFrame:
    """Count wins and games played per team and season. Expects one row per game."""
    record_aggs = dict(zip(RECORD_COLUMNS, ["sum(won)", "count(*)"]))
    return aggregate(
        unpivot_team_games(games, ["season"]), ["team_id", "season"], record_aggs
    )


def with_standing(records: DataFrame) -> DataFrame:
    """Add `team_win_percentage` and `in_playoff_hunt` to team records."""
    win_rate = compute_win_rate(*RECORD_COLUMNS)
    return derive(
        records,
        {"team_win_percentage": win_rate, "in_playoff_hunt": in_playoff_hunt(win_rate)},
    )


def validate_unique_teams(teams: DataFrame) -> None:
    """Raise a `ValueError` unless `team_id` is unique, since a duplicate key would duplicate games in the join."""
    require_columns(teams, ["team_id", *RECORD_COLUMNS], "teams")
    if duplicate := teams.groupBy("team_id").count().filter("count > 1").first():
        raise ValueError(
            f"teams lists team {duplicate.team_id} {duplicate['count']} times"
        )


def select_game_scores(games: DataFrame) -> DataFrame:
    """Select the feature input columns, parsing `date` as wall-clock time."""
    return games.selectExpr(
        "row_no",
        f"{wall_time('date')} AS date",
        "home_team_score",
        "visitor_team_score",
        "home_team_id",
        "visitor_team_id",
    )


def join_home_team(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Join each game to its home team, dropping games whose home team is unknown."""
    return games.join(teams, games.home_team_id == teams.team_id)


def filter_games_since(games: DataFrame, start_date: date) -> DataFrame:
    """Keep games whose wall-clock time is on or after `start_date`."""
    return games.filter(f"date >= TIMESTAMP_NTZ'{start_date.isoformat()}'")


def running_records(
    games: DataFrame, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Add `season`, `outcome` and each side's `running_wins`, `running_games` and `win_percentage`.

    Home and away records are tracked separately. Games are ordered by wall-clock time, then
    `row_no`. A side with a null team ID gets null totals.
    """
    df = derive(
        filter_games_since(games, rules.start),
        {"season": seasons.season_year("date"), "outcome": side_win_expr("home")},
    )
    base_df = df
    for side in SIDES:
        team_col, wins_col, games_col = (
            f"{side}_team_id",
            f"{side}_running_wins",
            f"{side}_running_games",
        )
        win_expr = side_win_expr(side) if rules.true_visitor_wins else "outcome"
        df = running_totals(
            df,
            [team_col, "season"] if rules.reset_each_season else [team_col],
            ["date", "row_no"],
            {wins_col: f"sum({win_expr})", games_col: "count(*)"},
            rules.include_current,
            spread_like=base_df,
        )
        exprs = {
            wins_col: wins_col,
            games_col: games_col,
            f"{side}_win_percentage": compute_win_rate(wins_col, games_col),
        }
        df = derive(
            df,
            {
                name: f"IF({team_col} IS NULL, NULL, {expr})"
                for name, expr in exprs.items()
            },
        )
    return df


def calendar_features(
    games: DataFrame, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Add `season_end`, `is_playoff`, `days_remaining` and `late_season_weight`."""
    fixed_end = rules.season_end and f"DATE'{rules.season_end.isoformat()}'"
    with_season_end = derive(
        games, {"season_end": fixed_end or seasons.regular_season_end("date")}
    )
    with_calendar = derive(
        with_season_end,
        {
            "is_playoff": seasons.is_playoff("date", rules.playoff_months),
            "days_remaining": seasons.days_remaining("date", "season_end"),
        },
    )
    return derive(
        with_calendar,
        {"late_season_weight": seasons.late_season_weight("days_remaining")},
    )


def game_features(
    games: DataFrame, teams: DataFrame, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Join `select_game_scores` output to the home team and add the twelve record and calendar features."""
    validate_unique_teams(teams)
    records = running_records(
        join_home_team(games, teams.select("team_id", *RECORD_COLUMNS)), rules
    )
    return _with_features(records, games.columns, rules)


def pregame_features(games: DataFrame, rules: FeatureRules) -> DataFrame:
    """Compute the `game_features` columns for finished games (one row each) from strictly earlier results.

    Records cover the game's own season, and `season` is its start year. The team columns combine
    the home team's home and away games. Only the start date and calendar settings in `rules`
    apply; games before the start date still count toward records.
    """
    columns = select_game_scores(games).columns
    parsed = derive(
        games, {"date": wall_time("date"), "moment": parse_timestamp("date")}
    ).filter("moment IS NOT NULL")
    season_expr = f"year({seasons.regular_season_end('date')}) - 1 AS season"
    with_season = materialize(parsed.selectExpr(*columns, "moment", season_expr))
    team_games = unpivot(
        with_season,
        with_season.columns,
        "side",
        SIDES,
        lambda side: {"team": f"{side}_team_id", "won": side_win_expr(side)},
    )

    results = team_games.selectExpr(
        "team", "season", "moment", "row_no", "won AS result", "side AS result_side"
    )
    total_aggs = dict(zip(RECORD_COLUMNS, ["sum(result)", "count(result)"]))
    record_aggs = {
        name: f"max({name}) FILTER (WHERE side = 'home')" for name in RECORD_COLUMNS
    }
    for side in SIDES:
        side_result = f"IF(result_side = '{side}', result, NULL)"
        wins_col = f"{side}_wins"
        games_col = f"{side}_games"
        total_aggs |= {
            wins_col: f"sum({side_result})",
            games_col: f"count({side_result})",
        }
        record_aggs[f"{side}_win_percentage"] = (
            f"max({compute_win_rate(wins_col, games_col)}) FILTER (WHERE side = '{side}')"
        )
    prior_totals = with_prior_totals(
        team_games, results, ["team", "season"], "moment", "row_no", total_aggs
    )
    records = aggregate(
        filter_games_since(prior_totals, rules.start), [*columns, "season"], record_aggs
    )
    return _with_features(
        derive(records, {"outcome": side_win_expr("home")}), columns, rules
    )


def _with_features(
    records: DataFrame, columns: Sequence[str], rules: FeatureRules
) -> DataFrame:
    """Select `columns` and the twelve features, given each side's win rate and the home team's record."""
    return with_standing(calendar_features(records, rules)).selectExpr(
        *columns,
        "season",
        "outcome",
        *(f"{side}_win_percentage AS {side}_seasonal_win_percentage" for side in SIDES),
        *(
            f"{in_playoff_hunt(f'{side}_win_percentage')} AS {side}_in_playoff_hunt"
            for side in SIDES
        ),
        "is_playoff",
        "days_remaining",
        "late_season_weight",
        "team_win_percentage",
        "in_playoff_hunt",
        "late_season_weight * in_playoff_hunt AS late_playoff_weight",
    )
