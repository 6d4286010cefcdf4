"""Streaming ingestion of box-score pages and crawl progress tracking."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators.crawls import crawl_progress, page_status
from matchframe.sources.folders import resolve_output_folder
from matchframe.sources.pages import (
    box_scores_and_failures,
    parse_responses,
    read_partition,
)
from matchframe.sources.tables import stream_table
from matchframe.sources.versioned import VersionedTable
from matchframe.streaming.sinks import append_stream, apply_once, update_table

_PROGRESS_SCHEMA = {
    **dict.fromkeys(
        ["crawl_id", "total_pages", "good_pages", "rate_limited", "next_page"], "bigint"
    ),
    "complete": "boolean",
}


def incremental_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append records from new pages to the `landed` table without deduplicating.

    Invalid responses do not fail the stream; they go to the table's quarantine partition. Each body
    is parsed once, and one commit covers both partitions. Read them with `pages.read_partition`.
    """
    output_path = resolve_output_folder(spark, output_dir, "incremental_ingest")
    append_stream(
        box_scores_and_failures(stream_table(spark, data_dir, "stat_pages")),
        output_path,
        "landed",
        ["part"],
    )
    return read_partition(spark, f"{output_path}/landed", "box_scores")


def stream_crawl_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each box-score crawl's progress and next page to fetch in `progress`.

    State is stored per page in `pages`, so a long crawl does not overload a single task. Each batch
    reads and re-aggregates only the crawls it affects.
    """
    output_path = resolve_output_folder(spark, output_dir, "stream_crawl_progress")
    status_df = page_status(
        parse_responses(stream_table(spark, data_dir, "stat_pages"))
    )
    pages_table = VersionedTable(
        spark,
        f"{output_path}/pages",
        dict(status_df.dtypes),
        ["crawl_id", "page"],
        bucket_by=["crawl_id"],
    )
    progress_table = VersionedTable(
        spark,
        f"{output_path}/progress",
        _PROGRESS_SCHEMA,
        ["crawl_id"],
        bucket_by=["crawl_id"],
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_once(pages_table, batch_df, batch_id)
        progress_table.upsert(
            crawl_progress(pages_table.rows_for(pages_table.changes(batch_id))),
            batch_id,
        )

    return update_table(status_df, progress_table, output_path, apply_batch)
