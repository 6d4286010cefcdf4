"""Tests that shuffling wide rows in compressed bundles does not change results."""

import pytest

from matchframe import settings
from matchframe.operators import bundles, slices
from tests.helpers import LARGE_SCALE_CONF, session_settings

SMALL_BUNDLES_CONF = {settings.BUNDLE_BYTES.key: 20_000}


def test_bundled_repartition_preserves_all_values(spark):
    edge_case_doubles = "array(double('NaN'), double('-Infinity'), double('-0.0'), 4.9E-324, NULL, id / 7)"
    df = spark.range(0, 3000, 1, 3).selectExpr(
        "id",
        f"{edge_case_doubles}[int(id % 6)] AS odd",
        "IF(id % 2 = 0, 9223372036854775807, -9223372036854775807) AS extreme",
        "timestamp_micros(nullif(id * 999, 0)) AS instant",
        "nullif(string(id % 5), '3') AS text",
        "array(id, NULL) AS list",
        "id % 3 = 0 AS flag",
    )
    for columns in (df.columns, ["id", "odd"]):
        with session_settings(spark, SMALL_BUNDLES_CONF):
            repartitioned_df = bundles.repartition(df.select(*columns), 4, "id % 4")
            assert repr(sorted(repartitioned_df.collect())) == repr(
                df.select(*columns).collect()
            )
            assert repartitioned_df.filter("spark_partition_id() != id % 4").isEmpty()


def test_slice_size_is_bounded_on_small_cluster(spark, monkeypatch):
    monkeypatch.setattr(slices, "_MOST_SLICE_ROWS", 100)
    df = spark.range(100_000).selectExpr("7 AS key", "id")
    with session_settings(spark, LARGE_SCALE_CONF):
        sliced_df = slices.Slicing.find_short(df, ["key"], ["id"]).assign(df, "slice")
    assert sliced_df.groupBy("slice").count().selectExpr("max(count)").first()[0] < 400
