"""Export and publish tables for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.functions.dates import parse_timestamp
from matchframe.operators.columns import derive
from matchframe.operators.grouping import aggregate
from matchframe.schemas import INPUT_TABLE_SCHEMAS
from matchframe.sources.box_store import PublishedBoxScores
from matchframe.sources.csv_exports import (
    ROW_INDEX,
    has_line_breaks,
    read_csv,
    write_indexed_csv,
)
from matchframe.sources.folders import resolve_output_folder
from matchframe.sources.tables import read_table


def export_games_by_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all games sorted by date with a leading row index, then read the export back and return it.

    Unparseable dates sort last, and ties are broken by `row_no`. The original date strings are
    preserved. Writes `games_by_date_csv`.
    """
    export_path = f"{resolve_output_folder(spark, output_dir, 'export_games_by_date')}/games_by_date_csv"
    schema = INPUT_TABLE_SCHEMAS["games"]
    timestamped_games = derive(
        read_table(spark, data_dir, "games"), {"moment": parse_timestamp("date")}
    )
    games = derive(timestamped_games, {"is_undated": "moment IS NULL"})
    write_indexed_csv(
        games, export_path, ["is_undated", "moment", "row_no"], list(schema)
    )
    return read_csv(
        spark, export_path, {ROW_INDEX: "bigint", **schema}, has_line_breaks(games)
    )


def publish_box_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write typed box scores partitioned by source and year, then reload the latest source.

    Returns a summary of each partition of the published `box_scores` table. Jobs that query individual
    games accept the output directory as `published_dir`, in which case they scan only the files they need.
    """
    store = PublishedBoxScores(
        spark, resolve_output_folder(spark, output_dir, "publish_box_scores")
    )
    box_scores = read_table(spark, data_dir, "box_scores")
    store.write(box_scores)
    if (latest_source := get_latest_source(box_scores)) is not None:
        store.reload(box_scores, latest_source)
    store.build_directories()
    return aggregate(
        store.read(),
        ["source", "game_year"],
        {
            "row_count": "count(*)",
            "game_count": "count(DISTINCT game_id)",
            "player_count": "count(DISTINCT player_id)",
            "total_pts": "sum(pts)",
            "total_min": "sum(min)",
        },
    )


def get_latest_source(box_scores: DataFrame) -> str | None:
    """Return the most recently loaded source, or None if the table is empty."""
    last_row = (
        box_scores.select("row_no", "source").orderBy(box_scores.row_no.desc()).first()
    )
    return last_row.source if last_row else None
