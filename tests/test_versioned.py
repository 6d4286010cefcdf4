"""Tests for the key-value semantics and atomic commits of VersionedTable."""

import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from matchframe import settings
from matchframe.sources import folders, versioned
from matchframe.sources.tables import create_small_dataframe
from matchframe.sources.versioned import VersionedTable
from tests.helpers import (
    SimulatedCrash,
    get_bytes_read,
    session_settings,
    stop,
    collect_sorted_tuples,
)

SCHEMA = {"id": "bigint", "season": "bigint", "pts": "int"}
# Keep the bytes-read metric accurate: Hadoop counts read-ahead bytes but omits vectored reads.
MINIMAL_BUFFERING_CONF = {
    "fs.file.impl.disable.cache": "true",
    "io.file.buffer.size": 512,
    "parquet.hadoop.vectored.io.enabled": "false",
}


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path), SCHEMA, ["id"], partition_by=["season"], compact_after=2
    )


def test_new_table_is_empty(table):
    assert table.latest_version() == -1
    assert table.read().dtypes == list(SCHEMA.items()) and table.read().isEmpty()


def test_upserts_replace_rows_by_key_across_compactions(spark, table):
    rng = random.Random(1)
    rows_by_key = {}
    snapshots = []
    for version in range(6):
        changes = [
            (key, rng.choice([2020, 2021, None]), version)
            for key in rng.sample([None, *range(8)], 3)
        ]
        assert table.upsert(create_small_dataframe(spark, changes, SCHEMA)) == version
        rows_by_key |= {row[0]: row for row in changes}
        snapshots.append(set(rows_by_key.values()))
    for version, expected in enumerate(snapshots):
        actual = collect_sorted_tuples(table.read(version))
        assert set(actual) == expected and len(actual) == len(expected)
    assert len(table.superseded_folders()) == 6


def test_small_changes_are_compacted_without_rewriting_base_snapshot(spark, tmp_path):
    table = VersionedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["id"],
        ["season"],
        bucket_by=["id"],
        compact_after=2,
    )
    rows_by_key = {key: (key, 2020, 0) for key in [None, *range(40)]}
    with session_settings(spark, {settings.BUCKET_ROWS.key: 11}):
        table.replace(create_small_dataframe(spark, rows_by_key.values(), SCHEMA))
        for version in range(1, 5):
            rows_by_key[7] = (7, None, version)
            table.upsert(create_small_dataframe(spark, [rows_by_key[7]], SCHEMA))
        table.upsert(create_small_dataframe(spark, [], SCHEMA), progress={"seen": 5})

    assert sorted(collect_sorted_tuples(table.read()), key=str) == sorted(
        rows_by_key.values(), key=str
    )
    assert (
        table.progress() == {"seen": 5}
        and table.changes(5).isEmpty()
        and table.changes(3).first().pts == 3
    )
    lookup_keys_df = create_small_dataframe(spark, [(None,), (7,)], {"id": "bigint"})
    assert collect_sorted_tuples(table.rows_for(lookup_keys_df, version=1)) == [
        rows_by_key[None],
        (7, None, 1),
    ]
    assert len(list(tmp_path.glob("00000000-snapshot-*/key_bucket=*"))) == 4
    assert {
        spark.read.parquet(str(folder)).count()
        for folder in tmp_path.glob("*-merged-*/*/*")
    } == {1}
    assert [Path(folder).name[7:12] for folder in table.superseded_folders()] == [
        "1-cha",
        "2-cha",
        "2-mer",
        "3-cha",
        "3-mer",
        "4-cha",
    ]


def test_buckets_split_as_the_table_grows(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), SCHEMA, ["id"], bucket_by=["id"], compact_after=2
    )
    with session_settings(spark, {settings.BUCKET_ROWS.key: 50}):
        for version in range(6):
            keys_df = spark.range(50 * version, 50 * version + 60)
            table.upsert(
                keys_df.selectExpr("id", "2020L AS season", f"{version} AS pts")
            )
    assert [
        len(list(folder.glob("key_bucket=*")))
        for folder in sorted(tmp_path.glob("*-merged-*"))
    ] == [4, 8]
    result_df = table.rows_for(spark.sql("SELECT 55L AS id"))
    assert (
        collect_sorted_tuples(result_df) == [(55, 2020, 1)]
        and sum("key_bucket" in file for file in result_df.inputFiles()) == 2
    )
    assert collect_sorted_tuples(table.read()) == [
        (key, 2020, min(key // 50, 5)) for key in range(310)
    ]


def test_key_lookup_reads_similar_bytes_from_10x_larger_table(spark, tmp_path):
    schema = {"id": "bigint", **{f"value_{i}": "bigint" for i in range(3)}}

    def measure_lookup_bytes(num_rows):
        table = VersionedTable(
            spark, str(tmp_path / str(num_rows)), schema, ["id"], bucket_by=["id"]
        )
        table.replace(
            spark.range(num_rows).selectExpr(
                "id", *(f"xxhash64(id, {i}) AS value_{i}" for i in range(3))
            )
        )
        keys = sorted(zip(random.Random(0).sample(range(num_rows), 200)))
        bytes_before = get_bytes_read(spark)
        assert [
            row[:1]
            for row in collect_sorted_tuples(
                table.rows_for(create_small_dataframe(spark, keys, {"id": "bigint"}))
            )
        ] == keys
        return get_bytes_read(spark) - bytes_before

    with session_settings(spark, MINIMAL_BUFFERING_CONF):
        small_table_bytes = measure_lookup_bytes(200_000)
        large_table_bytes = measure_lookup_bytes(2_000_000)
    # Each key lookup reads one Parquet page per column, 20 kB here. In the smaller table, some keys share pages.
    assert (
        small_table_bytes < large_table_bytes < min(2 * small_table_bytes, 200 * 30_000)
    )


@pytest.mark.parametrize("most_pushed_keys", [512, 4])
def test_rows_since_applies_per_key_lower_bounds(
    spark, tmp_path, as_if_huge, monkeypatch, most_pushed_keys
):
    monkeypatch.setattr(versioned, "_MOST_PUSHED_KEYS", most_pushed_keys)
    monkeypatch.setattr(versioned, "_PAGE_ROWS", 4)
    table = VersionedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["id", "season"],
        bucket_by=["id"],
        sort_by="season",
    )
    rng, rows_by_key = random.Random(2), {}
    primary_keys = [
        (key, season) for key in [None, *range(60)] for season in range(-5, 5)
    ]
    assert table.rows_since(
        create_small_dataframe(spark, [(1, 0, 0)], SCHEMA)
    ).isEmpty()
    for version in range(2):
        changes = {
            primary_key: (*primary_key, version)
            for primary_key in rng.sample(primary_keys, 300)
        }
        table.upsert(create_small_dataframe(spark, changes.values(), SCHEMA))
        rows_by_key |= changes
    lower_bounds = [
        (*primary_key, 0) for primary_key in [(None, 0), *rng.sample(primary_keys, 90)]
    ]
    expected = [
        row
        for row in rows_by_key.values()
        if any(key == row[0] and start <= row[1] for key, start, _ in lower_bounds)
    ]
    assert sorted(
        collect_sorted_tuples(
            table.rows_since(create_small_dataframe(spark, lower_bounds, SCHEMA))
        ),
        key=str,
    ) == sorted(expected, key=str)
    assert table.rows_since(create_small_dataframe(spark, [], SCHEMA)).isEmpty()


def test_hot_key_tail_scan_reads_similar_bytes_with_10x_longer_history(spark, tmp_path):
    schema = dict.fromkeys(["id", "tick", "value"], "bigint")

    def measure_tail_scan_bytes(history_length):
        table = VersionedTable(
            spark,
            f"{tmp_path}/{history_length}",
            schema,
            ["id", "tick"],
            bucket_by=["id"],
            sort_by="tick",
        )
        other_keys_df = spark.range(1, 1001).selectExpr("id", "0L AS tick")
        hot_key_df = spark.range(history_length).selectExpr("0L AS id", "id AS tick")
        table.replace(
            other_keys_df.union(hot_key_df).selectExpr("*", "xxhash64(*) AS value")
        )
        bytes_before = get_bytes_read(spark)
        # The other keys are too numerous for predicate pushdown, and their full history is requested.
        assert (
            len(
                table.rows_since(
                    other_keys_df.union(
                        hot_key_df.filter(f"tick >= {history_length - 5}")
                    )
                ).collect()
            )
            == 1005
        )
        return get_bytes_read(spark) - bytes_before

    with session_settings(spark, MINIMAL_BUFFERING_CONF):
        short_history_bytes = measure_tail_scan_bytes(100_000)
        long_history_bytes = measure_tail_scan_bytes(1_000_000)
    # The values of the longer history alone take 8 MB. Bytes read grow only because the Parquet footer does.
    assert long_history_bytes < min(2 * short_history_bytes, 400_000)


@pytest.mark.parametrize(
    "crowded_keys, late_keys, most_bytes", [(1, 1000, 400_000), (50, 100, 1_200_000)]
)
def test_late_rows_for_other_keys_do_not_trigger_full_scan_of_hot_keys(
    spark, tmp_path, crowded_keys, late_keys, most_bytes
):
    schema = dict.fromkeys(["id", "tick", "value"], "bigint")
    num_rows = 1_000_000
    table = VersionedTable(
        spark, str(tmp_path), schema, ["id", "tick"], bucket_by=["id"], sort_by="tick"
    )
    hot_keys_df = spark.range(num_rows).selectExpr(
        f"-1 - id % {crowded_keys} AS id", "id AS tick"
    )
    # Each late-arriving key has more rows in the batch than any hot key.
    late_df = spark.range(2 * late_keys).selectExpr("id DIV 2 AS id", "id % 2 AS tick")
    table.replace(late_df.union(hot_keys_df).selectExpr("*", "xxhash64(*) AS value"))
    with session_settings(spark, MINIMAL_BUFFERING_CONF):
        bytes_before = get_bytes_read(spark)
        result_rows = table.rows_since(
            late_df.union(hot_keys_df.filter(f"tick >= {num_rows - crowded_keys}"))
        ).collect()
        bytes_read = get_bytes_read(spark) - bytes_before
    assert len(result_rows) == 2 * late_keys + crowded_keys
    # The values in the hot keys' histories alone take 8 MB.
    assert bytes_read < most_bytes


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(create_small_dataframe(spark, [(1, 2020, 10)], SCHEMA))
    failing_df = spark.range(4).selectExpr(
        "id", "id AS season", "IF(id < 3, 0, raise_error('lost')) AS pts"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df)
    assert collect_sorted_tuples(table.read()) == [(1, 2020, 10)]


def test_crash_before_commit_leaves_table_unchanged_and_allows_retry(
    spark, table, monkeypatch
):
    table.replace(create_small_dataframe(spark, [(1, 2020, 10)], SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(folders, "commit", stop)
        table.upsert(
            create_small_dataframe(spark, [(1, 2021, 11), (2, 2021, 12)], SCHEMA)
        )
    assert collect_sorted_tuples(table.read()) == [(1, 2020, 10)]
    assert table.upsert(create_small_dataframe(spark, [(1, 2021, 13)], SCHEMA)) == 1
    assert collect_sorted_tuples(table.read()) == [(1, 2021, 13)]
