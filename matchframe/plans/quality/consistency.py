"""Consistency checks for conflicting data and misleading processing results."""

from pyspark.sql import DataFrame, SparkSession

from matchframe import settings
from matchframe.functions.names import is_single_token
from matchframe.functions.results import is_winning_score
from matchframe.operators.cleaning import coerce_numeric, numeric_cast_exprs
from matchframe.operators.columns import derive
from matchframe.operators.games import IS_FINISHED, deduplicate_games
from matchframe.operators.grouping import aggregate, get_first_rows
from matchframe.operators.joins import join_summary
from matchframe.operators.scaling import normalize
from matchframe.schemas import FEATURES, GAME_SCORES, PLAYER_NAME_COLUMNS, SIDES
from matchframe.sources.tables import read_table

# Pair generation for a large overlap pattern is split across tasks in chunks of this many sources.
_SOURCES_PER_TASK = 256


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared and conflicting box-score ids for each pair of sources.

    Each source is deduplicated to the first row per id. Two rows conflict if any feature differs
    numerically, which is detected by comparing a 64-bit hash of all features.
    """
    box_scores = coerce_numeric(read_table(spark, data_dir, "box_scores"), FEATURES)
    # xxhash64 skips nulls, so use a NaN sentinel to preserve each feature's position.
    hash_args = ", ".join(f"coalesce({name}, double('nan'))" for name in FEATURES)
    hashed_rows = box_scores.filter("id IS NOT NULL").selectExpr(
        "id", "source", "row_no", f"xxhash64({hash_args}) AS content"
    )
    # Sources with the same hash for an id form one variant, identified by the minimum source name.
    variants = aggregate(
        get_first_rows(hashed_rows, ["id", "source"], "row_no"),
        ["id", "content"],
        {"sources": "collect_list(source)", "variant": "min(source)"},
    )
    variants_expr = "transform(sources, source -> struct(source AS source, variant))"
    # Pre-aggregate ids with the same overlap pattern (the same sources and variants), so that
    # source pairs are generated once per pattern instead of once per id.
    id_patterns = aggregate(
        variants,
        ["id"],
        {"pattern": f"sort_array(flatten(collect_list({variants_expr})))"},
    )
    shared_ids = id_patterns.filter("size(pattern) > 1")
    patterns = aggregate(
        shared_ids,
        ["pattern"],
        {"ids": "count(*)", "low": "min(id)", "high": "max(id)"},
    )
    source_pairs = (
        patterns.selectExpr(
            "*", f"explode(sequence(1, size(pattern), {_SOURCES_PER_TASK})) AS start"
        )
        .repartition(settings.get_parallelism(spark), "low", "start")
        .selectExpr(
            "*", f"posexplode(slice(pattern, start, {_SOURCES_PER_TASK})) AS (place, a)"
        )
        .selectExpr(
            "ids",
            "low",
            "high",
            "a",
            "explode(slice(pattern, start + place + 1, size(pattern))) AS b",
        )
        .selectExpr("*", "a.source AS source_a", "b.source AS source_b")
    )
    return aggregate(
        source_pairs,
        ["source_a", "source_b"],
        {
            "shared_ids": "sum(ids)",
            "conflicting_ids": "sum(IF(a.variant = b.variant, 0, ids))",
            "first_id": "min(low)",
            "last_id": "max(high)",
        },
    )


def reconcile_game_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each finished game's box-score points sum to its final score.

    Box scores are deduplicated to the last row per id. A 'no_lines' verdict suggests missing pages,
    and 'mismatch' suggests missing or incorrect rows.
    """
    box_scores = coerce_numeric(read_table(spark, data_dir, "box_scores"), ["pts"])
    latest_exprs = {
        name: f"max_by({name}, row_no)" for name in ("game_id", "team_id", "pts")
    }
    latest_rows = aggregate(box_scores.filter("id IS NOT NULL"), ["id"], latest_exprs)
    team_points = aggregate(latest_rows, ["game_id", "team_id"], {"points": "sum(pts)"})
    games = deduplicate_games(read_table(spark, data_dir, "games")).filter(IS_FINISHED)
    for side in SIDES:
        side_points = team_points.toDF("id", f"{side}_team_id", f"{side}_points")
        games = games.join(side_points, ["id", f"{side}_team_id"], "left")
    return games.selectExpr(
        "id AS game_id",
        "home_team_score",
        "visitor_team_score",
        "home_points",
        "visitor_points",
        """CASE WHEN home_points IS NULL OR visitor_points IS NULL THEN 'no_lines'
                WHEN home_points = home_team_score AND visitor_points = visitor_team_score
                THEN 'match' ELSE 'mismatch' END AS verdict""",
    )


def label_flip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games whose winner changes when the two score columns are normalized independently.

    Shows why labels must be derived from raw scores. Each game is evaluated using its first row.
    """
    box_scores = read_table(spark, data_dir, "box_scores").select(
        "game_id", "row_no", "source", *GAME_SCORES
    )
    raw_score_exprs = dict(
        zip(
            ["home_score", "visitor_score"],
            numeric_cast_exprs(box_scores, GAME_SCORES).values(),
        )
    )
    normalized = normalize(derive(box_scores, raw_score_exprs), GAME_SCORES)
    games = get_first_rows(
        normalized.filter("game_id IS NOT NULL"), ["game_id"], "row_no"
    )
    return games.selectExpr(
        "game_id",
        "source",
        *raw_score_exprs,
        *(f"{column} AS {side}_scaled" for side, column in zip(SIDES, GAME_SCORES)),
        f"{is_winning_score(*raw_score_exprs)} AS raw_home_win",
        f"{is_winning_score(*GAME_SCORES)} AS scaled_home_win",
    ).filter("raw_home_win <> scaled_home_win")


def ambiguous_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the players that a name lookup would miss or match ambiguously.

    A name is 'unreachable' if the first or last name is not exactly one word. Otherwise, it is
    'shared' if another player has the same name.
    """
    box_scores = read_table(spark, data_dir, "box_scores").filter(
        "player_id IS NOT NULL"
    )
    players = aggregate(
        box_scores, ["player_id", *PLAYER_NAME_COLUMNS], {"row_count": "count(*)"}
    )
    # Referencing `row_count` lets both uses of `players` share one scan.
    name_counts = aggregate(
        players, PLAYER_NAME_COLUMNS, {"bearers": "count_if(row_count > 0)"}
    )
    reachable_expr = " AND ".join(map(is_single_token, PLAYER_NAME_COLUMNS))
    problem_expr = f"CASE WHEN NOT ({reachable_expr}) THEN 'unreachable' WHEN bearers > 1 THEN 'shared' END"
    return (
        join_summary(
            players, name_counts.filter("bearers > 1"), PLAYER_NAME_COLUMNS, "left"
        )
        .selectExpr(
            "player_id", *PLAYER_NAME_COLUMNS, f"{problem_expr} AS problem", "row_count"
        )
        .filter("problem IS NOT NULL")
    )
