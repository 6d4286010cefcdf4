"""Jobs that audit crawl results and identify pages to refetch."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators.columns import derive
from matchframe.operators.crawls import (
    HTTP_TOO_MANY_REQUESTS,
    crawl_progress,
    expected_pages,
    failed_pages,
    page_status,
)
from matchframe.operators.grouping import aggregate
from matchframe.sources.folders import resolve_output_folder
from matchframe.sources.pages import read_all_responses, parse_responses
from matchframe.sources.tables import materialize, read_table, write_table

# Crawl ids are unique only within their feed.
_CRAWL_KEYS = ("feed", "crawl_id")


def first_failed_page(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_page: int = 0,
) -> DataFrame:
    """Find the first page without a valid response in each box-score crawl.

    This is the page to resume from, or null for a complete crawl. Incomplete crawls are written
    to `failed_pages`. Set `first_page` for crawls whose page numbers do not start at 0.
    """
    output_path = resolve_output_folder(spark, output_dir, "first_failed_page")
    zero_based_df = derive(
        read_table(spark, data_dir, "stat_pages"), {"page": f"page - {first_page}"}
    )
    failed_pages_df = failed_pages(
        crawl_progress(page_status(parse_responses(zero_based_df)))
    )
    crawls_df = materialize(
        derive(failed_pages_df, {"failed_page": f"failed_page + {first_page}"})
    )
    write_table(
        crawls_df.filter("failed_page IS NOT NULL"), f"{output_path}/failed_pages"
    )
    return crawls_df


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every expected page of the three feeds that has no valid response.

    `attempts` is the number of responses received for the page, and `last_status` is the latest HTTP status.
    """
    status_df = materialize(
        page_status(parse_responses(read_all_responses(spark, data_dir)), _CRAWL_KEYS)
    )
    return (
        expected_pages(status_df, _CRAWL_KEYS)
        .join(status_df, [*_CRAWL_KEYS, "page"], "left")
        .filter("good_fetch_id IS NULL")
        .selectExpr(
            *_CRAWL_KEYS, "page", "coalesce(attempts, 0) AS attempts", "last_status"
        )
    )


def crawl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each crawl with counts of valid, rate-limited and failed responses, pages and records.

    If `records` exceeds `distinct_ids`, the feed returned duplicates.
    """
    is_rate_limited = f"http_status <=> {HTTP_TOO_MANY_REQUESTS}"
    # Explode to one row per record, keeping a row for responses with no records, so each body is parsed only once.
    records_df = parse_responses(read_all_responses(spark, data_dir)).selectExpr(
        *_CRAWL_KEYS,
        "page",
        "fetched_at",
        f"CASE WHEN is_good THEN 'good' WHEN {is_rate_limited} THEN 'limited' END AS outcome",
        "posexplode_outer(records.id) AS (pos, id)",
    )
    is_first_in_response = "coalesce(pos, 0) = 0"
    return aggregate(
        records_df,
        _CRAWL_KEYS,
        {
            "responses": f"count_if({is_first_in_response})",
            "good_responses": f"count_if({is_first_in_response} AND outcome = 'good')",
            "rate_limited": "count_if(outcome = 'limited')",
            "failed": "count_if(outcome IS NULL)",
            "good_pages": "count(DISTINCT IF(outcome = 'good', page, NULL))",
            "records": "count(pos)",
            "distinct_ids": "count(DISTINCT id)",
            "started_at": "min(fetched_at)",
            "ended_at": "max(fetched_at)",
        },
    )
