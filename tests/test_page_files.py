"""Tests for loading landed response files. All bodies are synthetic, and some are deliberately malformed."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql import DataFrameWriter

from matchframe.plans.crawls.audits import crawl_audit
from matchframe.plans.ingest.feeds import build_roster
from matchframe.plans.ingest.landing import load_page_files
from matchframe.schemas import FEED_TABLES
from matchframe.sources import page_files
from matchframe.streaming.ingest import incremental_ingest
from tests.helpers import (
    SimulatedCrash,
    assert_matches_definition,
    assert_same_table,
    get_bytes_read,
    plans_run,
    run_sql,
    stop,
    collect_sorted_tuples,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def land(
    landing_dir,
    feed,
    fetch_id,
    body,
    crawl_id=1,
    page=0,
    fetched_at=EPOCH,
    http_status=200,
):
    epoch_micros = (fetched_at - EPOCH) // timedelta(microseconds=1)
    status = str(http_status).lower()
    path = Path(
        landing_dir,
        feed,
        f"crawl-{crawl_id}",
        f"fetch-{fetch_id}_page-{page}_at-{epoch_micros}_status-{status}.json",
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(body if isinstance(body, bytes) else (body or "").encode())
    return path


def read_quarantine(spark, output_dir):
    return {
        Path(path).name: reason
        for path, reason in spark.read.parquet(f"{output_dir}/quarantine").collect()
    }


def test_loaded_files_match_page_tables_and_feed_downstream_jobs(
    spark, awkward_tables, awkward_dir, tmp_path
):
    landing_dir = str(tmp_path / "landed pages")
    output_dir = str(tmp_path / "out")
    for feed, table in FEED_TABLES.items():
        for response in awkward_tables[table]:
            land(landing_dir, feed, **response)
    expected = run_sql(
        awkward_dir,
        """
        SELECT feed, fetch_id, crawl_id, page, fetched_at, http_status, nullif(body, '') AS body,
               coalesce(strlen(body), 0) AS size_bytes, records IS NOT NULL AS good,
               coalesce(len(records), 0) AS records
        FROM responses""",
    )
    assert_same_table(
        load_page_files(spark, landing_dir, output_dir).toArrow(), expected
    )
    assert spark.read.parquet(f"{output_dir}/quarantine").count() == expected[
        "good"
    ].to_pylist().count(False)
    for job in (crawl_audit, build_roster, incremental_ingest):
        assert_matches_definition(job(spark, output_dir), job, awkward_dir)


def test_preserves_body_text_and_quarantines_invalid_files(spark, tmp_path):
    body = ' {"data":\r\n[{"name":"Zoé"},\n null]}\n\n'
    land(
        tmp_path,
        "stats",
        -1,
        body,
        crawl_id=-2,
        fetched_at=EPOCH - timedelta(days=1),
        http_status=None,
    )
    expected_reasons = {
        land(tmp_path, "stats", 1, None).name: "empty",
        land(tmp_path, "stats", 2, b'{"data":["\xff"]}').name: "broken",
        land(tmp_path, "stats", 2, body, page=1).name: "repeated fetch_id",
        land(tmp_path, "scores", 3, body).name: "wrong name",
        land(tmp_path, "stats", 2**70, body).name: "wrong name",
    }
    loaded_df = load_page_files(spark, str(tmp_path), str(tmp_path / "out"))
    assert collect_sorted_tuples(
        loaded_df.select(
            "fetch_id",
            "crawl_id",
            "http_status",
            "body",
            "size_bytes",
            "good",
            "records",
        )
    ) == [
        (-1, -2, None, body, len(body.encode()), True, 2),
        (1, 1, 200, None, 0, False, 0),
        (2, 1, 200, None, 14, False, 0),
    ]
    assert read_quarantine(spark, tmp_path / "out") == expected_reasons


def test_reruns_read_and_append_only_new_files_even_after_failure(
    spark, tmp_path, monkeypatch
):
    def load():
        return collect_sorted_tuples(
            load_page_files(spark, landing_dir, str(output_dir)).select(
                "feed", "fetch_id"
            )
        )

    landing_dir = str(tmp_path / "landed")
    output_dir = tmp_path / "out"
    original_write = DataFrameWriter.parquet
    land(landing_dir, "stats", 1, json.dumps({"data": [], "note": "x" * 5_000_000}))
    assert load() == [("stats", 1)]
    land(landing_dir, "games", 1, "{}")
    land(landing_dir, "stats", 2, "{}")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            DataFrameWriter,
            "parquet",
            lambda *args: (stop if "stat_pages" in args[1] else original_write)(*args),
        )
        load()
    assert spark.read.parquet(f"{output_dir}/stat_pages.parquet").count() == 1

    bytes_before = get_bytes_read(spark)
    assert (
        load() == [("games", 1), ("stats", 1), ("stats", 2)]
        and get_bytes_read(spark) - bytes_before < 2_000_000
    )
    files_before = set(output_dir.glob("*.parquet/*.parquet"))
    assert (
        len(load()) == 3 and set(output_dir.glob("*.parquet/*.parquet")) == files_before
    )


def test_batched_load_covers_all_files_and_limits_files_per_scan(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    files_per_scan = []
    original_contents = page_files._contents
    # The fifth crawl duplicates the fetch_id of the first, which is in a different batch.
    valid_paths = [
        f"games/crawl-{crawl_id}/fetch-{crawl_id % 4}_page-0_at-5_status-200.json"
        for crawl_id in range(5)
    ]
    invalid_paths = [
        "stray.json",
        "games/odd [1] {a,b}/stray.json",
        "kept.json/stray.json",
    ]
    for relative_path in [
        *valid_paths,
        *invalid_paths,
        "_hidden/crawl-1/a.json",
        "games/.hidden/a.json",
    ]:
        (landing_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / relative_path).write_text(
            "" if relative_path == valid_paths[2] else '{"data": [{"id": 1}]}'
        )

    def read_and_count_files(*args):
        df = original_contents(*args)
        files_per_scan.append(len(df.inputFiles()))
        return df

    monkeypatch.setattr(page_files, "_contents", read_and_count_files)
    loaded_df = load_page_files(
        spark, str(landing_dir), f"{tmp_path}/out", crawls_at_once=3
    )
    assert collect_sorted_tuples(
        loaded_df.select("fetch_id", "crawl_id", "records")
    ) == [(0, 0, 1), (1, 1, 1), (2, 2, 0), (3, 3, 1)]
    quarantined_rows = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert {
        unquote(path).partition("/landing/")[2]: reason
        for path, reason in quarantined_rows
    } == {
        valid_paths[2]: "empty",
        valid_paths[4]: "repeated fetch_id",
        **dict.fromkeys(invalid_paths, "wrong name"),
    }
    # Each of the three batches is listed exactly once.
    assert files_per_scan == [3, 3, 2]


def test_file_paths_are_not_broadcast(spark, tmp_path):
    for fetch_id in range(3):
        land(tmp_path / "landed", "stats", fetch_id, "{}")
    with plans_run(spark) as plans:
        assert (
            load_page_files(spark, f"{tmp_path}/landed", f"{tmp_path}/out").count() == 3
        )
    assert not any("BroadcastExchange" in plan for plan in plans)
