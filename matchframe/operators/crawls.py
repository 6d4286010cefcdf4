"""Track which pages of a crawl have been fetched and which are still missing.

A crawl requests pages 0, 1, 2 and so on. Its *page total* comes from the first successful
response that reports one; totals reported later are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchframe import settings
from matchframe.operators.grouping import aggregate

HTTP_TOO_MANY_REQUESTS = 429
_PAGES_PER_BLOCK = 10_000


def page_status(
    responses: DataFrame, crawl_keys: Sequence[str] = ("crawl_id",)
) -> DataFrame:
    """Aggregate parsed responses into one row per requested page. Also supports streaming DataFrames.

    `good_fetch_id` identifies the page's first successful response, or is null if there is none.
    `total_pages` is the first total reported on this page, and `total_fetch_id` identifies that response.
    """
    total_fetch_id_expr = "IF(total_pages IS NULL, NULL, fetch_id)"
    return aggregate(
        responses,
        [*crawl_keys, "page"],
        {
            "attempts": "count(*)",
            "rate_limited": f"count_if(http_status = {HTTP_TOO_MANY_REQUESTS})",
            "last_status": "max_by(http_status, fetch_id)",
            "good_fetch_id": "min(IF(is_good, fetch_id, NULL))",
            "total_fetch_id": f"min({total_fetch_id_expr})",
            "total_pages": f"min_by(total_pages, {total_fetch_id_expr})",
        },
    )


def crawl_progress(
    pages: DataFrame, crawl_keys: Sequence[str] = ("crawl_id",)
) -> DataFrame:
    """Summarize `page_status` per crawl as `total_pages`, `good_pages`, `rate_limited`, `next_page`
    and `complete`.

    `next_page` is the lowest page without a successful response. It can only be page 0 or the page
    after a successful one, so it is computed by aggregation, without sorting a crawl's pages.
    """
    expanded_pages = pages.selectExpr(
        *crawl_keys,
        "total_pages",
        "total_fetch_id",
        """inline(array(
            struct(page, good_fetch_id IS NOT NULL AS is_good, rate_limited),
            struct(greatest(IF(good_fetch_id IS NULL, 0, page + 1), 0) AS page,
                   false AS is_good, 0L AS rate_limited),
            struct(0L AS page, false AS is_good, 0L AS rate_limited)))""",
    )
    common_aggs = {
        "total_pages": "min_by(total_pages, total_fetch_id)",
        "total_fetch_id": "min(total_fetch_id)",
        "rate_limited": "sum(rate_limited)",
    }
    candidates = aggregate(
        expanded_pages,
        [*crawl_keys, "page"],
        {**common_aggs, "is_good": "bool_or(is_good)"},
    )
    crawls = aggregate(
        candidates,
        crawl_keys,
        {
            **common_aggs,
            "good_pages": "count_if(is_good)",
            "next_page": "min(IF(is_good OR page < 0, NULL, page))",
        },
    )
    return crawls.selectExpr(
        *crawl_keys,
        "total_pages",
        "good_pages",
        "rate_limited",
        "next_page",
        "coalesce(next_page >= total_pages, false) AS complete",
    )


def failed_pages(progress: DataFrame) -> DataFrame:
    """Return each crawl's `total_pages` and the `failed_page` where it stopped (null if complete).

    A crawl with an unknown page total is reported as failing at page 0.
    """
    failed_page_expr = (
        "CASE WHEN total_pages IS NULL THEN 0 WHEN NOT complete THEN next_page END"
    )
    return progress.selectExpr(
        "crawl_id", "total_pages", f"{failed_page_expr} AS failed_page"
    )


def expected_pages(
    pages: DataFrame, crawl_keys: Sequence[str] = ("crawl_id",)
) -> DataFrame:
    """List each crawl's expected pages from `page_status`, or only page 0 if the total is unknown."""
    total_pages_expr = "coalesce(min_by(total_pages, total_fetch_id), 1)"
    # Generate pages in blocks to distribute very long crawls across tasks.
    blocks = (
        aggregate(
            pages, crawl_keys, {"last_page": f"greatest({total_pages_expr}, 0) - 1"}
        )
        .filter("last_page >= 0")
        .selectExpr(
            "*", f"explode(sequence(0, last_page, {_PAGES_PER_BLOCK})) AS block"
        )
        .repartition(settings.get_parallelism(pages.sparkSession), *crawl_keys, "block")
    )
    block_pages_expr = (
        f"sequence(block, least(block + {_PAGES_PER_BLOCK - 1}, last_page))"
    )
    return blocks.selectExpr(*crawl_keys, f"explode({block_pages_expr}) AS page")
