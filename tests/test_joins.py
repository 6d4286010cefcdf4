"""Tests for join correctness, skew handling and size-based broadcasting."""

import pytest
from pyspark.sql import functions as F

from matchframe import settings
from matchframe.operators.grouping import aggregate
from matchframe.operators.joins import (
    broadcast_if_small,
    join_many_to_many,
    join_salted,
    join_summary,
    join_lookup,
    narrow_down,
)
from tests.helpers import (
    LARGE_SCALE_CONF,
    get_physical_plan,
    session_settings,
    collect_sorted_tuples,
)


def test_salted_join_matches_unsalted_join(spark, as_if_huge):
    # Both sides contain duplicate rows and null join keys.
    left_df = spark.range(150).selectExpr(
        "nullif(IF(id % 3 = 0, 0, id % 20), 7) AS team", "id % 4 AS player"
    )
    right_df = spark.range(200).selectExpr(
        "nullif(IF(id % 2 = 0, 0, id % 25), 7) AS team", "id % 50 AS game"
    )
    assert collect_sorted_tuples(
        join_many_to_many(left_df, right_df, ["team"])
    ) == collect_sorted_tuples(left_df.join(right_df, "team"))


def test_many_to_many_join_distributes_skewed_key_across_partitions(spark, as_if_huge):
    left_df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS team", "id AS player"
    )
    right_df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS team", "id AS game"
    )
    joined_df = join_many_to_many(left_df, right_df, ["team"], multiplies=True)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000 * 1000 + 2000
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_join_summary_allows_aqe_skew_join(spark, as_if_huge):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS game", "xxhash64(id) AS line"
    )
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        },
    ):
        joined_df = join_summary(
            df, aggregate(df, ["game"], {"lines": "count(*)"}), ["game"]
        )
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_broadcast_size_includes_string_columns(spark):
    df = spark.range(10)

    def get_join_plan(note_length):
        summary_df = broadcast_if_small(
            df.selectExpr("id", f"repeat('x', {note_length}) AS note")
        )
        return get_physical_plan(join_summary(df, summary_df, ["id"]))

    with session_settings(
        spark,
        {
            settings.BROADCAST_BYTES.key: 1000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        assert "BroadcastHashJoin" in get_join_plan(10)
        assert "Broadcast" not in get_join_plan(1000)


def test_broadcast_size_includes_array_columns(spark):
    def get_join_plan(array_length):
        lookup_df = spark.range(3).selectExpr(
            "id", f"IF(id > 0, sequence(1, {array_length}), NULL) AS numbers"
        )
        return get_physical_plan(join_lookup(spark.range(100), lookup_df, ["id"]))

    with session_settings(
        spark,
        {
            settings.BROADCAST_BYTES.key: 1000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        assert "BroadcastHashJoin" in get_join_plan(5)
        assert "Broadcast" not in get_join_plan(500)


@pytest.mark.parametrize("broadcast_bytes", [-1, 10**6])
def test_lookup_results_do_not_depend_on_broadcast_threshold(spark, broadcast_bytes):
    df = spark.range(300).selectExpr(
        "id % 7 AS line", "nullif(IF(id % 3 = 0, 0, id % 20), 7) AS team"
    )
    lookup_df = spark.range(12).selectExpr("nullif(id % 10, 7) AS team", "id AS note")
    with session_settings(
        spark, LARGE_SCALE_CONF | {settings.BROADCAST_BYTES.key: broadcast_bytes}
    ):
        expected_df = df.filter("team < 10")
        assert collect_sorted_tuples(
            narrow_down(df, lookup_df, ["team"])
        ) == collect_sorted_tuples(expected_df)
        for how in ("inner", "left", "left_anti"):
            joined_df = join_lookup(df, lookup_df, ["team"], how)
            assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
                df.join(lookup_df, "team", how).select(*joined_df.columns)
            )
        assert (
            join_lookup(df, lookup_df, ["team"], nulls_match=True)
            .filter("team IS NULL")
            .count()
            == 10
        )


def test_salted_join_distributes_skewed_key_across_partitions(spark, as_if_huge):
    df = spark.range(6000).selectExpr("IF(id % 2 = 0, 0, id) AS team", "id AS line")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_salted(df, spark.range(6000).toDF("team"), ["team"])
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 0.25 * 6000
