"""Point-in-time player statistics as of the start of each game.

These operators take typed box scores (see `cleaning.cast_box_scores`). Rows of the same game can
conflict, so game-level values come from its *first row* (lowest `row_no`), whose date is the
*game time*. A player's *history* is all of their rows dated strictly before the game time.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchframe.functions.results import is_winning_score
from matchframe.functions.sql import null_as_false
from matchframe.operators import bundles
from matchframe.operators.cleaning import drop_missing_target
from matchframe.operators.columns import alias_exprs, unpivot
from matchframe.operators.grouping import aggregate, get_first_rows
from matchframe.operators.joins import join_lookup, narrow_down
from matchframe.operators.running import SlicedRows, build_timeline, totals_at_requests
from matchframe.schemas import AVERAGED_COLUMNS, FEATURES, GAME_SCORES, OPPONENT, SIDES

HOME_WIN = {"home_win": is_winning_score(*GAME_SCORES)}

# Games are shuffled in ID ranges. For games close in time, a player's totals are similar and compress well.
_GAMES_PER_CHUNK = 256


def game_facts(
    box_scores: DataFrame, facts: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per game with `game_id`, `game_time` and `facts`, evaluated on its first row."""
    game_rows = box_scores.filter("game_id IS NOT NULL").selectExpr(
        "game_id", "row_no", "game_date AS game_time", *alias_exprs(facts or {})
    )
    return get_first_rows(game_rows, ["game_id"], "row_no").drop("row_no")


def participants(box_scores: DataFrame) -> DataFrame:
    """Return one row per game and player, with `row_count` and their first row's `row_no` and `team_id`.

    A game's rows with a null `player_id` are grouped into one participant, so every
    game has at least one.
    """
    player_rows = box_scores.filter("game_id IS NOT NULL").select(
        "game_id", "player_id", "row_no", "team_id"
    )
    return get_first_rows(
        player_rows, ["game_id", "player_id"], "row_no", count_as="row_count"
    )


def with_game_facts(
    rows: DataFrame, box_scores: DataFrame, facts: Mapping[str, str] | None = None
) -> DataFrame:
    """Join `game_time` and `facts` on `game_id`, dropping rows with no matching game in `box_scores`."""
    return join_lookup(
        rows,
        game_facts(box_scores, facts),
        ["game_id"],
        counts=box_scores.groupBy("game_id").count(),
    )


def mean_column_names(columns: Sequence[str]) -> list[str]:
    return [f"avg_{name}" for name in columns]


def sum_and_count_exprs(columns: Sequence[str]) -> dict[str, str]:
    """Return the partial aggregates (sum and count) for each column's mean. Both ignore nulls."""
    return {
        f"{agg}_{name}": f"{agg}({name})"
        for name in columns
        for agg in ("sum", "count")
    }


def mean_exprs(columns: Sequence[str]) -> dict[str, str]:
    """Return mean expressions over the `sum_and_count_exprs` columns. A zero count yields null."""
    return {f"avg_{name}": f"try_divide(sum_{name}, count_{name})" for name in columns}


def with_prior_averages(
    requests: DataFrame,
    box_scores: DataFrame,
    columns: Sequence[str] = AVERAGED_COLUMNS,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Add `history_rows` and `avg_<column>`, computed over each request's history.

    Requests must contain `player_id`, `game_time` and `row_no`, and none of the averaged columns.
    `extra_keys` lists additional columns, such as the season, on which history must match the request.
    Requests without history are kept, with a row count of 0 and null means.
    """
    return _compute_timeline_averages(
        _build_timelines(requests, box_scores, columns, extra_keys),
        requests.columns,
        columns,
    )


def _build_timelines(
    requests: DataFrame,
    box_scores: DataFrame,
    columns: Sequence[str],
    extra_keys: Sequence[str] = (),
) -> SlicedRows:
    keys = ["player_id", *extra_keys]
    history = box_scores.selectExpr(
        *keys, "game_date AS game_time", "row_no", "1 AS _line", *columns
    )
    total_aggs = {"history_rows": "count(_line)", **sum_and_count_exprs(columns)}
    return build_timeline(requests, history, keys, "game_time", "row_no", total_aggs)


def _compute_timeline_averages(
    timelines: SlicedRows,
    keep: Sequence[str],
    columns: Sequence[str],
    with_parts: bool = False,
) -> DataFrame:
    parts = sum_and_count_exprs(columns) if with_parts else ()
    return totals_at_requests(timelines, keep).selectExpr(
        *keep, "history_rows", *alias_exprs(mean_exprs(columns)), *parts
    )


def player_timelines(
    box_scores: DataFrame, labels: Mapping[str, str] = HOME_WIN
) -> SlicedRows:
    """Build a single table with all the box score data that `timeline_averages` needs."""
    requests = with_game_facts(
        participants(box_scores).select("game_id", "player_id", "row_no"),
        box_scores,
        labels,
    )
    return _build_timelines(requests, box_scores, AVERAGED_COLUMNS)


def timeline_averages(
    timelines: SlicedRows, labels: Collection[str] = HOME_WIN, with_parts: bool = False
) -> DataFrame:
    """Compute prior averages from `player_timelines` built with `labels`. `with_parts` adds the sums and counts."""
    return _compute_timeline_averages(
        timelines,
        ["game_id", "player_id", "row_no", *labels],
        AVERAGED_COLUMNS,
        with_parts,
    )


def prior_averages(
    box_scores: DataFrame,
    columns: Sequence[str] = AVERAGED_COLUMNS,
    facts: Mapping[str, str] | None = None,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Return each game's participants with their pregame averages and the game's `facts`."""
    requests = with_game_facts(
        participants(box_scores).drop("row_count"), box_scores, facts
    )
    return with_prior_averages(requests, box_scores, columns, extra_keys)


def box_scores_with_prior_means(
    box_scores: DataFrame,
    target: str,
    line_facts: Sequence[str] = (),
    facts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return prior feature means for each box score that has a game, a player, a `target` and history.

    `line_facts` are extra expressions evaluated on the box score row; `facts` are evaluated on its game's first row.
    """
    labeled_rows = drop_missing_target(
        box_scores.dropna(subset=["game_id", "player_id"]), target
    ).selectExpr("row_no", "game_id", "player_id", "target", *line_facts)
    return with_prior_averages(
        with_game_facts(labeled_rows, box_scores, facts), box_scores, FEATURES
    ).filter("history_rows > 0")


def game_matrices(
    box_scores: DataFrame, labels: Mapping[str, str] = HOME_WIN
) -> DataFrame:
    """Return one row per game with `player_ids`, a `matrix` of their prior averages, and `labels`.

    Players are ordered by first appearance. Those without history are excluded, so both arrays can be
    empty. The matrix columns are `schemas.AVERAGED_COLUMNS`.
    """
    averages = timeline_averages(
        player_timelines(box_scores, labels), labels, with_parts=True
    )
    return stack_averages(averages, labels, box_scores.count())


def stack_averages(
    averages: DataFrame, labels: Collection[str] = HOME_WIN, row_count: int = 0
) -> DataFrame:
    """Collect participants' prior averages into the `game_matrices` format.

    For averages computed with `with_parts`, an estimated `row_count` can be passed. For large inputs, the sums
    and counts are shuffled using `bundles` and divided afterwards, because means compress poorly.
    """
    player_struct = f"struct(row_no, player_id, array({', '.join(mean_column_names(AVERAGED_COLUMNS))}) AS averages)"
    lineups = aggregate(
        averages,
        ["game_id", *labels],
        {
            "lineup": f"sort_array(collect_list(IF(history_rows > 0, {player_struct}, NULL)))"
        },
    )
    matrices = lineups.selectExpr(
        "game_id",
        "lineup.player_id AS player_ids",
        "lineup.averages AS matrix",
        *labels,
    )
    required_columns = {
        "game_id",
        "row_no",
        "player_id",
        "history_rows",
        *labels,
        *sum_and_count_exprs(AVERAGED_COLUMNS),
    }
    parts = averages.drop(*set(averages.columns) - required_columns)
    if not (num_groups := bundles.estimate_group_count(parts, row_count)):
        return matrices
    group_expr = f"pmod(xxhash64(game_id DIV {_GAMES_PER_CHUNK}), {num_groups})"
    return bundles.apply_to_groups(
        parts,
        group_expr,
        partial(_build_matrix_table, list(labels)),
        matrices.schema.toNullable(),
    )


def _build_matrix_table(labels: list[str], parts: pa.Table) -> pa.Table:
    """Build game matrices from sums and counts. `parts` must include all participants of each game it covers."""
    game_keys = ["game_id", *labels]
    sort_keys = [(name, "ascending") for name in [*game_keys, "row_no", "player_id"]]
    parts = parts.sort_by(sort_keys, null_placement="at_start")
    bounds = bundles.find_run_boundaries(parts, game_keys)
    row_indices = np.flatnonzero(parts["history_rows"])
    averages = np.empty((len(row_indices), len(AVERAGED_COLUMNS)))
    is_null = np.empty((len(row_indices), len(AVERAGED_COLUMNS)), bool)
    for i, name in enumerate(AVERAGED_COLUMNS):
        sums, counts = (
            parts[f"{agg}_{name}"].to_numpy()[row_indices] for agg in ("sum", "count")
        )
        averages[:, i], is_null[:, i] = sums / np.maximum(counts, 1), counts == 0
    flat_values = pa.array(averages.ravel(), mask=is_null.ravel())
    player_vectors = pa.ListArray.from_arrays(
        len(AVERAGED_COLUMNS) * np.arange(len(row_indices) + 1), flat_values
    )
    offsets = np.searchsorted(row_indices, bounds)
    first_rows = parts.select(game_keys).take(bounds[:-1])
    return pa.table(
        {
            "game_id": first_rows["game_id"],
            "player_ids": pa.ListArray.from_arrays(
                offsets, parts["player_id"].combine_chunks().take(row_indices)
            ),
            "matrix": pa.ListArray.from_arrays(offsets, player_vectors),
            **{name: first_rows[name] for name in labels},
        }
    )


def side_aggregate_exprs(columns: Sequence[str]) -> dict[str, str]:
    """Return the aggregate expressions for a side, weighting players equally regardless of history length."""
    return {
        "player_count": "count(*)",
        **{name: f"avg({name})" for name in mean_column_names(columns)},
    }


def side_averages(box_scores: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Aggregate players' prior averages into two rows per game, one for each side.

    Columns: `game_id`, `game_time`, `side`, `team_id`, `score`, `opponent_score`, and `side_aggregate_exprs`
    over the side's players with history. A player's side is determined by the team on their first row
    in the game.
    """
    facts = {
        f"{side}_{field}": f"game_{side}_team_{field}"
        for side in SIDES
        for field in ("id", "score")
    }
    players = prior_averages(box_scores, columns, {"first_row_no": "row_no", **facts})
    player_sides = unpivot(
        players,
        [
            "game_id",
            "game_time",
            "row_no",
            "first_row_no",
            "history_rows",
            *mean_column_names(columns),
        ],
        "side",
        SIDES,
        lambda side: {
            "team_id": f"{side}_id",
            "score": f"{side}_score",
            "opponent_score": f"{OPPONENT[side]}_score",
            "counts": null_as_false(f"team_id = {side}_id AND history_rows > 0"),
        },
    )
    # Keep each game's first participant on both sides so a side with no players still produces a row.
    return aggregate(
        player_sides.filter("counts OR row_no = first_row_no"),
        ["game_id", "game_time", "side", "team_id", "score", "opponent_score"],
        {
            name: f"{expr} FILTER (WHERE counts)"
            for name, expr in side_aggregate_exprs(columns).items()
        },
    )


def history_before_game(box_scores: DataFrame, game_id: int) -> DataFrame:
    """Return all players' rows dated strictly before the given game, or no rows if its time is unknown."""
    game = (
        game_facts(box_scores.filter(box_scores.game_id == game_id))
        .selectExpr("unix_micros(game_time)")
        .first()
    )
    if game is None or game[0] is None:
        return box_scores.filter("false")
    return box_scores.filter(f"game_date < timestamp_micros({game[0]}L)")


def participant_history(box_scores: DataFrame, game_id: int) -> DataFrame:
    """Return the history rows for the players in the given game."""
    return narrow_down(
        history_before_game(box_scores, game_id),
        box_scores.filter(box_scores.game_id == game_id),
        ["player_id"],
    )
