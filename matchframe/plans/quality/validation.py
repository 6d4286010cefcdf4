"""Validate input rows and quarantine those that fail data quality checks.

Each row is written with all its columns to exactly one partition: `checked/verdict=clean` or, with all its
failure reasons, `checked/verdict=quarantine`. Both are written in a single pass, so they are always consistent.
An empty partition has no directory; reading `checked` and filtering on `verdict` always works.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from matchframe import settings
from matchframe.functions.dates import wall_time
from matchframe.operators.cleaning import numeric_cast_exprs
from matchframe.operators.joins import join_lookup
from matchframe.operators.repeats import mark_repeats
from matchframe.schemas import FEATURES, GAME_SCORES, SIDES
from matchframe.sources.folders import resolve_output_folder
from matchframe.sources.tables import read_table, write_table

_MADE_AND_ATTEMPTED = (("fgm", "fga"), ("fg3m", "fg3a"), ("ftm", "fta"))
# Spark sorts each task's rows by verdict unless the concurrent writer limit exceeds the number of verdicts.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def validate_box_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the box scores that would break or distort averages and models.

    Writes the clean and quarantine partitions under `checked` and returns the quarantined rows with all
    their failure reasons. Every row after the first for an id is flagged as a 'repeat'.
    """
    box_scores = read_table(spark, data_dir, "box_scores")
    cast_exprs = numeric_cast_exprs(box_scores, (*FEATURES, *GAME_SCORES))
    has_negative = f"exists(array({', '.join(cast_exprs[name] for name in FEATURES)}), value -> value < 0)"
    made_exceeds_attempted = [
        f"{cast_exprs[made]} > {cast_exprs[attempted]}"
        for made, attempted in _MADE_AND_ATTEMPTED
    ]
    checks = {
        "no_key": "id IS NULL OR game_id IS NULL OR player_id IS NULL",
        "bad_date": f"{wall_time('game_date')} IS NULL",
        "no_target": f"{cast_exprs['pts']} IS NULL",
        "no_score": " OR ".join(
            f"{cast_exprs[score]} IS NULL" for score in GAME_SCORES
        ),
        "impossible": " OR ".join([has_negative, *made_exceeds_attempted]),
        "repeat": "is_repeat",
    }
    output_path = resolve_output_folder(spark, output_dir, "validate_box_scores")
    quarantined = _write_validated_rows(
        box_scores, mark_repeats(box_scores, keep="first"), checks, output_path
    )
    return quarantined.select("row_no", "source", "id", "reasons")


def validate_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the game rows that the feature job would drop, double-count or mislabel.

    Writes the clean and quarantine partitions under `checked` and returns the quarantined rows with all
    their failure reasons. Every row before the last for an id is flagged as 'superseded'.
    """
    games = read_table(spark, data_dir, "games")
    teams = read_table(spark, data_dir, "teams")
    flagged_df = mark_repeats(games, keep="last")
    for side in SIDES:
        team_lookup = teams.selectExpr(
            f"team_id AS {side}_team_id", f"true AS {side}_is_listed"
        )
        flagged_df = join_lookup(flagged_df, team_lookup, [f"{side}_team_id"], "left")
    checks = {
        "no_id": "id IS NULL",
        "bad_date": f"{wall_time('date')} IS NULL",
        **{f"unknown_{side}": f"{side}_is_listed IS NULL" for side in SIDES},
        "not_final": "NOT status <=> 'Final'",
        "no_winner": "coalesce(home_team_score = visitor_team_score, true)",
        "superseded": "is_repeat",
    }
    output_path = resolve_output_folder(spark, output_dir, "validate_games")
    return _write_validated_rows(games, flagged_df, checks, output_path).select(
        "row_no", "id", "reasons"
    )


def _write_validated_rows(
    source_df: DataFrame,
    flagged_df: DataFrame,
    checks: Mapping[str, str],
    output_path: str,
) -> DataFrame:
    """Write the rows with their source columns and `reasons`, and return the quarantined rows."""
    reasons_sql = ", ".join(
        f"IF({condition}, '{reason}', NULL)" for reason, condition in checks.items()
    )
    checked_df = flagged_df.selectExpr(
        *source_df.columns, f"array_compact(array({reasons_sql})) AS reasons"
    ).selectExpr("*", "IF(size(reasons) = 0, 'clean', 'quarantine') AS verdict")
    write_table(
        settings.with_isolated_conf(checked_df, _CONCURRENT_WRITER_CONF),
        f"{output_path}/checked",
        partition_by=["verdict"],
    )
    return (
        flagged_df.sparkSession.read.schema(checked_df.schema)
        .parquet(f"{output_path}/checked")
        .filter("verdict = 'quarantine'")
    )
