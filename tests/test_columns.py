"""Tests for the column reshaping and cleaning operators."""

import pytest

from matchframe.operators.cleaning import drop_missing_target, fill_zero
from matchframe.operators.columns import (
    derive,
    derive_apart,
    flatten,
    require_columns,
    union_sources,
)
from tests.helpers import collect_sorted_tuples


@pytest.fixture
def nested(spark):
    schema = "id int, game struct<id: int, venue: struct<neutral: boolean>>, flags array<string>"
    return spark.createDataFrame(
        [(1, (5, (True,)), ["starter"]), (2, None, [])], schema
    )


def test_flatten_expands_nested_structs_and_preserves_arrays(nested):
    flat_df = flatten(nested)
    assert flat_df.columns == ["id", "game_id", "game_venue_neutral", "flags"]
    assert collect_sorted_tuples(flat_df) == [
        (1, 5, True, ["starter"]),
        (2, None, None, []),
    ]


def test_flatten_respects_depth_limit(nested):
    assert flatten(nested, levels=1).columns == ["id", "game_id", "game_venue", "flags"]


@pytest.mark.parametrize("add_columns", [derive, derive_apart])
def test_derived_columns_use_original_values(spark, add_columns):
    df = spark.range(1, 3).selectExpr("id AS `game.id`", "10 * id AS pts")
    result_df = add_columns(
        df, {"`double`": "2 * pts", "game.id": "pts", "pts": "`game.id`"}
    )
    assert result_df.columns == ["game.id", "pts", "`double`"]
    assert collect_sorted_tuples(result_df) == [(10, 1, 20), (20, 2, 40)]


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    first_df = spark.sql("SELECT 1 AS pts, 2 AS reb")
    second_df = spark.sql("SELECT 3 AS ast, 1 AS pts")
    assert collect_sorted_tuples(union_sources([first_df, first_df, second_df])) == [
        (1, None, 3),
        (1, 2, None),
        (1, 2, None),
    ]


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(ValueError, match="games lacks the columns date, status"):
        require_columns(spark.range(1), ["id", "date", "status"], "games")


def test_missing_values_can_be_zero_filled_or_dropped(spark):
    df = spark.sql(
        "VALUES ('12', 3D), ('34:12', double('nan')), (NULL, NULL) AS lines(min, pts)"
    )
    assert collect_sorted_tuples(fill_zero(df, ["min", "pts"])) == [
        (0, 0),
        (0, 0),
        (12, 3),
    ]
    assert collect_sorted_tuples(drop_missing_target(df, "pts")) == [("12", 3, 3)]
