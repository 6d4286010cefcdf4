"""Batch processing of user lookup requests.

Requests often repeat, so each distinct lookup is computed once and the result is joined back to
all matching requests.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchframe.functions.dates import parse_timestamp
from matchframe.functions.names import name_token
from matchframe.functions.sql import quote_columns
from matchframe.operators.grouping import aggregate
from matchframe.operators.joins import join_many_to_many, narrow_down
from matchframe.schemas import PLAYER_NAME_COLUMNS
from matchframe.sources.tables import create_small_dataframe


def get_game_lookups(lookups: DataFrame) -> DataFrame:
    """Return `lookup_id` and `game_id` for valid game lookups."""
    return lookups.filter("kind = 'game'").select("lookup_id", "game_id").dropna()


def get_team_lookups(lookups: DataFrame) -> DataFrame:
    """Return `lookup_id`, `team_name` and the parsed `since` timestamp for valid team lookups."""
    team_lookups = lookups.filter("kind = 'team'")
    return team_lookups.selectExpr(
        "lookup_id", "team_name", f"{parse_timestamp('since')} AS since"
    ).dropna()


def get_player_lookups(lookups: DataFrame) -> DataFrame:
    """Return `lookup_id` and the first and last name for valid player lookups.

    The first two words are used as the first and last name; single-word names are dropped.
    """
    name_exprs = [
        f"{name_token('player_name', i)} AS {name}"
        for i, name in enumerate(PLAYER_NAME_COLUMNS)
    ]
    return (
        lookups.filter("kind = 'player'").selectExpr("lookup_id", *name_exprs).dropna()
    )


def create_player_lookups(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Apply `get_player_lookups` to a short list of user-entered names, using the list index as `lookup_id`."""
    schema = {"lookup_id": "bigint", "kind": "string", "player_name": "string"}
    rows = [(i, "player", name) for i, name in enumerate(names)]
    return get_player_lookups(create_small_dataframe(spark, rows, schema))


def filter_by_lookups(
    rows: DataFrame, lookups: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys match at least one lookup, without duplicating them."""
    return narrow_down(rows, lookups, keys)


def first_row_per_name(
    rows: DataFrame, lookups: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the first row by `order_by` for each requested name, across all players with that name."""
    value_columns = [name for name in rows.columns if name not in PLAYER_NAME_COLUMNS]
    first_row_expr = f"min_by(struct({quote_columns(value_columns)}), struct({quote_columns(order_by)}))"
    first_rows = aggregate(
        filter_by_lookups(rows, lookups, PLAYER_NAME_COLUMNS),
        PLAYER_NAME_COLUMNS,
        {"first_row": first_row_expr},
    )
    return first_rows.select(*PLAYER_NAME_COLUMNS, "first_row.*")


def join_team_games(games: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join `get_team_lookups` output to each team's games at or after `since`. `date` must be a `TIMESTAMP_LTZ`."""
    # Explode the distinct team names to turn the "home or visitor" condition into an equi-join.
    team_name_expr = (
        "explode(array_distinct(array(home_team_full_name, visitor_team_full_name)))"
    )
    team_games = games.selectExpr("*", f"{team_name_expr} AS team_name")
    joined = join_many_to_many(lookups, team_games, ["team_name"])
    return joined.filter("date >= since").select("lookup_id", *games.columns)
