"""Load API response files from a landing directory into the page tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators.columns import union_sources
from matchframe.operators.grouping import get_first_rows
from matchframe.schemas import FEED_TABLES, to_ddl
from matchframe.sources import folders
from matchframe.sources.page_files import (
    CRAWLS_PER_BATCH,
    LOADED_RESPONSE_SCHEMA,
    PageFiles,
)
from matchframe.sources.tables import materialize, write_table

log = logging.getLogger(__name__)

_RESPONSE_KEYS = ["feed", "fetch_id"]


def load_page_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    crawls_at_once: int = CRAWLS_PER_BATCH,
) -> DataFrame:
    """Append new response files to the three page tables and return all loaded responses.

    Here `data_dir` is the landing directory; see `sources.page_files` for its path layout. The output
    directory can be the `data_dir` of the batch or streaming page jobs. Empty and bad responses are also
    loaded because the audits count them. The `quarantine` table lists their paths, along with the files
    rejected for an invalid name or a duplicate `fetch_id`.

    The tables are append-only, and load state is derived from their rows. An interrupted run is therefore
    safe to retry, and the next run appends only the missing responses. Files are listed and loaded in
    batches of `crawls_at_once` crawls; the batch size does not affect the result.
    """
    output_path = folders.resolve_output_folder(spark, output_dir, "load_page_files")
    listings = []
    for batch in PageFiles.under(spark, data_dir, crawls_at_once):
        _append_responses(
            batch.read(
                _find_pending_files(
                    batch.listing, _read_loaded_responses(spark, output_path)
                )
            ),
            output_path,
        )
        listings.append(batch.listing)
    loaded = _read_loaded_responses(spark, output_path)
    write_table(
        _find_rejected_files(union_sources(listings), loaded),
        f"{output_path}/quarantine",
    )
    return loaded.drop("path").withColumnRenamed("record_count", "records")


def _find_pending_files(listing: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return the first file, by path, for each listed response that has not been loaded yet."""
    candidates = listing.filter("is_named")
    # The range filter lets the scan skip data loaded by other batches.
    loaded_in_range = loaded.filter(
        loaded.fetch_id.between(
            *candidates.selectExpr("min(fetch_id)", "max(fetch_id)").first()
        )
    )
    return materialize(
        get_first_rows(
            candidates.join(loaded_in_range.hint("merge"), _RESPONSE_KEYS, "left_anti"),
            _RESPONSE_KEYS,
            "path",
        )
    )


def _append_responses(responses: DataFrame, output_path: str) -> None:
    """Append responses to their feed tables, ensuring all three tables exist even if there are no new rows."""
    feed_counts = dict(responses.groupBy("feed").count().collect())
    for feed, table in FEED_TABLES.items():
        log.info("%d new responses for %s", feed_counts.get(feed, 0), table)
        if feed in feed_counts or not folders.glob_paths(
            responses.sparkSession, f"{output_path}/{table}.parquet/part-*"
        ):
            responses.filter(responses.feed == feed).select(
                *LOADED_RESPONSE_SCHEMA
            ).write.mode("append").parquet(f"{output_path}/{table}.parquet")


def _read_loaded_responses(spark: SparkSession, output_path: str) -> DataFrame:
    def read_feed(feed: str) -> DataFrame:
        paths = folders.glob_paths(spark, f"{output_path}/{FEED_TABLES[feed]}.parquet")
        return (
            spark.read.schema(to_ddl(LOADED_RESPONSE_SCHEMA))
            .parquet(*paths)
            .selectExpr(f"'{feed}' AS feed", "*")
        )

    return union_sources(map(read_feed, FEED_TABLES))


def _find_rejected_files(listing: DataFrame, loaded: DataFrame) -> DataFrame:
    # Compare only path suffixes so that the landing directory can be moved.
    suffix_expr = "substring_index(path, '/', -3) AS name"
    skipped_files = listing.selectExpr("*", suffix_expr).join(
        loaded.selectExpr(suffix_expr).hint("merge"), "name", "left_anti"
    )
    return union_sources(
        [
            loaded.filter("NOT good").selectExpr(
                "path", "IF(size_bytes = 0, 'empty', 'broken') AS reason"
            ),
            skipped_files.selectExpr(
                "path", "IF(is_named, 'repeated fetch_id', 'wrong name') AS reason"
            ),
        ]
    )
