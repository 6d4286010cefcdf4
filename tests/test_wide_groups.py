"""Tests that jobs return complete results when a skewed group is split across tasks."""

from matchframe.plans.crawls.audits import pages_to_refetch
from matchframe.plans.quality.consistency import source_overlap
from tests.helpers import append_rows, assert_matches_definition


def test_source_overlap_counts_every_pair_for_record_in_hundreds_of_exports(
    spark, tmp_path
):
    records = [
        {
            "row_no": export_id,
            "source": f"export-{export_id}",
            "id": 1,
            "pts": export_id % 3,
        }
        for export_id in range(300)
    ]
    append_rows(tmp_path, "box_scores", records)
    assert_matches_definition(
        source_overlap(spark, str(tmp_path)), source_overlap, tmp_path
    )


def test_pages_to_refetch_lists_all_missing_pages_of_large_crawl(spark, tmp_path):
    for table_name, total_pages in {
        "game_pages": 10_000,
        "player_pages": 10_001,
        "stat_pages": 25_000,
    }.items():
        body = f'{{"data":[],"meta":{{"total_pages":{total_pages}}}}}'
        append_rows(
            tmp_path,
            table_name,
            [{"fetch_id": 1, "crawl_id": 1, "page": 9_999, "body": body}],
        )
    assert_matches_definition(
        pages_to_refetch(spark, str(tmp_path)), pages_to_refetch, tmp_path
    )
