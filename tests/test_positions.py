"""Tests that large tables drop superseded rows by position without shuffling the remaining rows."""

import re

import pytest

from matchframe import settings
from matchframe.sources.versioned import VersionedTable
from tests.helpers import get_physical_plan, session_settings, collect_sorted_tuples

LARGE_TABLE_CONF = {
    settings.BUCKET_ROWS.key: 10,
    settings.BUNDLE_BYTES.key: 20_000,
    settings.BROADCAST_BYTES.key: 4096,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def get_shuffled_columns(plan):
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput .*", plan)))
    )


@pytest.mark.parametrize("broadcast_bytes", [4096, -1])
def test_merge_on_read_shuffles_only_keys_unless_broadcast_is_disabled(
    spark, tmp_path, broadcast_bytes
):
    schema = {"id": "bigint", "season": "bigint", "pts": "bigint"}
    table = VersionedTable(
        spark, str(tmp_path), schema, ["id"], partition_by=["season"]
    )
    base_df = spark.range(0, 20_000, 1, 2).selectExpr(
        "nullif(id DIV 2, 0) AS id", "id % 2 AS season", "id AS pts"
    )
    updates_df = spark.range(0, 12_000, 7).selectExpr(
        "nullif(id, 0) AS id", "5L AS season", "-id AS pts"
    )
    table.replace(base_df)
    table.upsert(updates_df)
    with session_settings(
        spark, LARGE_TABLE_CONF | {settings.BROADCAST_BYTES.key: broadcast_bytes}
    ):
        merged_df = table.read()
        assert ("pts" in get_shuffled_columns(get_physical_plan(merged_df))) == (
            broadcast_bytes < 0
        )
        assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(
            base_df.filter("id % 7 != 0").union(updates_df)
        )
