"""Tests that an output stays readable if an overwrite fails at any point."""

import pytest
from pyspark.errors import PySparkException

from matchframe import settings
from matchframe.sources import folders
from matchframe.sources.csv_exports import (
    read_csv,
    read_csv_columns,
    write_csv,
    write_indexed_csv,
)
from matchframe.sources.staging import list_previous_versions
from matchframe.sources.tables import compute_file_metadata_digest, write_table
from tests.helpers import SimulatedCrash, append_rows, stop, collect_sorted_tuples


def ids(spark, path):
    return [
        row[0]
        for row in collect_sorted_tuples(
            read_csv_columns(spark, path, {"id": "bigint"})
        )
    ]


def make_failing_df(spark):
    return spark.range(10, 14, numPartitions=2).selectExpr(
        "IF(id < 13, id, raise_error('lost')) AS id"
    )


def test_failed_overwrite_preserves_previous_export(spark, tmp_path):
    path = str(tmp_path / "export")
    write_csv(spark.range(3), path)
    with pytest.raises(PySparkException):
        write_csv(make_failing_df(spark), path)
    assert ids(spark, path) == [0, 1, 2] and list_previous_versions(spark, path) == []
    write_indexed_csv(spark.range(5, 7), path, ["id"], ["id"])
    assert collect_sorted_tuples(read_csv(spark, path)) == [(0, 5), (1, 6)]
    assert [
        ids(spark, version_path) for version_path in list_previous_versions(spark, path)
    ] == [[0, 1, 2]]


@pytest.mark.parametrize(
    ("stopping_at", "readable"), [("/old", [0]), ("/export", [0, 1])]
)
def test_crash_at_either_rename_leaves_complete_export(
    spark, tmp_path, monkeypatch, stopping_at, readable
):
    path = str(tmp_path / "export")
    rename = folders.rename
    write_csv(spark.range(1), path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            folders,
            "rename",
            lambda *args: (stop if args[2].endswith(stopping_at) else rename)(*args),
        )
        write_csv(spark.range(2), path)
    assert ids(spark, path) == readable
    write_csv(spark.range(3), path)
    assert (
        ids(spark, path) == [0, 1, 2]
        and ids(spark, list_previous_versions(spark, path)[-1]) == readable
    )


def test_write_table_recovers_from_failed_first_write_and_can_overwrite_its_source(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    with pytest.raises(PySparkException):
        write_table(make_failing_df(spark), path)
    stored_df = write_table(spark.range(4), path)
    assert collect_sorted_tuples(write_table(stored_df.filter("id > 1"), path)) == [
        (2,),
        (3,),
    ]


def test_table_digest_changes_only_when_files_change(spark, tmp_path):
    append_rows(tmp_path, "teams", [{"team_id": 1}])
    initial_digest = compute_file_metadata_digest(spark, str(tmp_path), "teams")
    assert compute_file_metadata_digest(spark, str(tmp_path), "teams") == initial_digest
    append_rows(tmp_path, "teams", [{"team_id": 2}])
    assert compute_file_metadata_digest(spark, str(tmp_path), "teams") != initial_digest


def test_with_isolated_conf_inherits_session_conf_without_modifying_it(spark):
    df = settings.with_isolated_conf(
        spark.range(2), {"spark.sql.caseSensitive": "true"}
    )
    assert collect_sorted_tuples(df.selectExpr("id AS a", "-id AS A").select("A")) == [
        (-1,),
        (0,),
    ]
    assert df.sparkSession.conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
