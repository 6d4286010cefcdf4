"""Resolve the requests in the `lookups` table.

Each result row includes the `lookup_id` of its request. Duplicate requests each get their own results,
and unmatched requests return no rows. Game lookups accept the output directory of
`publish_box_scores` as `published_dir`, in which case they scan only files with matching rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchframe.functions.dates import parse_timestamp
from matchframe.operators import history, lookups
from matchframe.operators.cleaning import (
    coerce_numeric,
    nullify_non_finite,
    cast_box_scores,
)
from matchframe.operators.columns import derive
from matchframe.operators.joins import join_many_to_many, narrow_down
from matchframe.operators.running import add_row_numbers
from matchframe.schemas import (
    AVERAGED_COLUMNS,
    BOX_SCORE_SCHEMA,
    FEATURES,
    PLAYER_NAME_COLUMNS,
)
from matchframe.sources.box_store import PublishedBoxScores
from matchframe.sources.tables import materialize, read_table


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested team's home and away games on or after the requested date."""
    requests = lookups.get_team_lookups(read_table(spark, data_dir, "lookups"))
    games = derive(
        read_table(spark, data_dir, "games"), {"date": parse_timestamp("date")}
    )
    return lookups.join_team_games(games, requests)


def rows_for_game(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Return the box scores for each requested game, numbered from 0 in load order."""
    requests = lookups.get_game_lookups(read_table(spark, data_dir, "lookups"))
    if published_dir:
        box_scores = matched_rows = PublishedBoxScores(
            spark, published_dir
        ).rows_of_games(requests, as_loaded=True)
    else:
        box_scores = nullify_non_finite(read_table(spark, data_dir, "box_scores"))
        matched_rows = lookups.filter_by_lookups(box_scores, requests, ["game_id"])
    numbered_rows = add_row_numbers(
        matched_rows, ["game_id"], ["row_no"], "position", spread_like=box_scores
    )
    results = join_many_to_many(
        requests, numbered_rows, ["game_id"], right_like=box_scores
    )
    return results.select("lookup_id", "row_no", "position", *BOX_SCORE_SCHEMA)


def player_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box scores for all players whose first and last names equal the first two words of a requested name."""
    requests = lookups.get_player_lookups(read_table(spark, data_dir, "lookups"))
    columns = [
        "row_no",
        "player_id",
        *PLAYER_NAME_COLUMNS,
        "game_id",
        "game_date",
        *FEATURES,
    ]
    box_scores = read_table(spark, data_dir, "box_scores").select(*columns)
    results = join_many_to_many(requests, box_scores, PLAYER_NAME_COLUMNS).select(
        "lookup_id", *columns
    )
    return coerce_numeric(results, FEATURES)


def prior_averages(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """For each requested game, compute every participant's averages over all their earlier box scores.

    Players with history are numbered from 0 in order of first appearance.
    """
    requests = lookups.get_game_lookups(read_table(spark, data_dir, "lookups"))
    if published_dir:
        store = PublishedBoxScores(spark, published_dir)
        get_game_rows = store.rows_of_games
        get_player_rows = store.rows_of_players
    else:
        box_scores = cast_box_scores(read_table(spark, data_dir, "box_scores"))
        get_game_rows, get_player_rows = (
            partial(narrow_down, box_scores, keys=[key])
            for key in ("game_id", "player_id")
        )
    game_rows = get_game_rows(requests)
    lineups = history.participants(game_rows).select("game_id", "player_id", "row_no")
    participants = materialize(history.with_game_facts(lineups, game_rows))
    averages = materialize(
        history.with_prior_averages(participants, get_player_rows(participants)).filter(
            "history_rows > 0"
        )
    )
    numbered_averages = add_row_numbers(averages, ["game_id"], ["row_no"], "position")
    return join_many_to_many(
        requests, numbered_averages, ["game_id"], right_like=averages
    ).selectExpr(
        "lookup_id",
        "player_id",
        "game_id",
        "int(position) AS position",
        "history_rows",
        *history.mean_column_names(AVERAGED_COLUMNS),
    )
