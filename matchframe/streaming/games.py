"""Streaming updates of games and team records from game pages."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators.columns import derive, union_sources
from matchframe.operators.games import RECORD_COLUMNS, season_records, with_standing
from matchframe.operators.grouping import aggregate
from matchframe.schemas import GAME_RECORD_SCHEMA, SIDES, TYPED_GAME_SCHEMA
from matchframe.sources.folders import resolve_output_folder
from matchframe.sources.pages import (
    ARRIVAL_COLUMNS,
    ARRIVAL_ORDER,
    flatten_games,
    get_latest_records,
    read_records,
)
from matchframe.sources.tables import stream_table
from matchframe.sources.versioned import VersionedTable
from matchframe.streaming.sinks import apply_once, update_table

_LATEST_GAME_SCHEMA = {
    **TYPED_GAME_SCHEMA,
    "fetched_at": "timestamp",
    "times_seen": "bigint",
}
_RESULT_COLUMNS = (
    "id",
    "season",
    "status",
    *(f"{side}_team_{field}" for side in SIDES for field in ("id", "score")),
)
_RESULT_SCHEMA = {name: TYPED_GAME_SCHEMA[name] for name in _RESULT_COLUMNS}
_TEAM_SEASON_KEY = ("team_id", "season")
_TEAM_RECORD_SCHEMA = {
    **dict.fromkeys([*_TEAM_SEASON_KEY, *RECORD_COLUMNS], "bigint"),
    "team_win_percentage": "double",
    "in_playoff_hunt": "int",
}


def _read_game_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_games(
        read_records(
            stream_table(spark, data_dir, "game_pages"),
            GAME_RECORD_SCHEMA,
            keep=ARRIVAL_COLUMNS,
        )
    )


def stream_latest_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest record for each game into `games`, counting occurrences in `times_seen`.

    Records are ordered by request time, so a late-arriving stale page never overwrites newer data.
    """
    output_path = resolve_output_folder(spark, output_dir, "stream_latest_games")
    games_df = _read_game_stream(spark, data_dir)
    table = VersionedTable(
        spark, f"{output_path}/games", _LATEST_GAME_SCHEMA, ["id"], bucket_by=["id"]
    )
    return update_table(
        get_latest_records(games_df, count_as="times_seen"), table, output_path
    )


def stream_team_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each team's wins, games played and playoff-hunt status per season in `records`.

    Each game counts once, using its latest record, which is stored in `results`. When a game changes,
    its old result is retracted and the new one added, so a batch never recomputes a season. A team record
    whose games have all been retracted stays in the table with zero counts and is not returned.
    """
    output_path = resolve_output_folder(spark, output_dir, "stream_team_records")
    results_table = VersionedTable(
        spark, f"{output_path}/results", _RESULT_SCHEMA, ["id"], bucket_by=["id"]
    )
    records_table = VersionedTable(
        spark,
        f"{output_path}/records",
        _TEAM_RECORD_SCHEMA,
        _TEAM_SEASON_KEY,
        bucket_by=_TEAM_SEASON_KEY,
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_once(results_table, batch_df, batch_id)
        new_results_df = results_table.changes(batch_id)
        old_results_df = results_table.rows_for(new_results_df, batch_id - 1)
        retractions_df = derive(
            season_records(old_results_df),
            {name: f"-{name}" for name in RECORD_COLUMNS},
        )
        deltas_df = season_records(new_results_df).unionByName(retractions_df)
        existing_df = records_table.rows_for(deltas_df)
        agg_exprs = {name: f"sum({name})" for name in RECORD_COLUMNS}
        updated_df = aggregate(
            union_sources([existing_df, deltas_df]), _TEAM_SEASON_KEY, agg_exprs
        )
        records_table.upsert(with_standing(updated_df), batch_id)

    stream_df = _read_game_stream(spark, data_dir).select(
        *ARRIVAL_ORDER, *_RESULT_SCHEMA
    )
    return update_table(
        get_latest_records(stream_df), records_table, output_path, apply_batch
    ).filter("team_games_played > 0")
