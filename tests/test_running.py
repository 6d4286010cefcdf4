"""Tests that running totals match a plain Python loop regardless of how skewed keys are split."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest

from matchframe.operators.running import (
    add_row_numbers,
    running_totals,
    with_prior_totals,
)
from matchframe.operators.slices import Slicing
from matchframe.sources.tables import create_small_dataframe

SCHEMA = {"team": "string", "day": "timestamp", "row_no": "bigint", "points": "bigint"}


def generate_skewed_rows(count, seed):
    """Generate rows where about half share a team and half share a day. All columns but `row_no` are nullable."""
    choice = random.Random(seed).choice
    days = [
        None,
        *(
            datetime(2021, 1, 1, tzinfo=UTC) + timedelta(microseconds=offset)
            for offset in range(20)
        ),
    ]
    teams = [None, *"bcdefgh"]
    return [
        (
            choice(["a", choice(teams)]),
            choice([days[7], choice(days)]),
            row_no,
            choice([None, 1, 2, 30]),
        )
        for row_no in range(count)
    ]


def sort_by_day(rows):
    return sorted(rows, key=lambda row: (row[1] is not None, row[1] or 0, row[2]))


@pytest.mark.parametrize("include_current", [True, False])
def test_running_totals_accumulate_across_slice_boundaries(
    spark, as_if_huge, include_current
):
    rows = generate_skewed_rows(3000, seed=1)
    expected = {}
    team_totals = Counter()
    for team, _, row_no, points in sort_by_day(rows):
        team_totals[team] += points or 0
        expected[row_no] = team_totals[team] - (0 if include_current else points or 0)

    df = create_small_dataframe(spark, rows, SCHEMA)
    result_df = running_totals(
        df, ["team"], ["day", "row_no"], {"total": "sum(points)"}, include_current
    )
    assert result_df.columns == [*SCHEMA, "total"]
    assert sorted((row.row_no, row.total) for row in result_df.collect()) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_global_row_numbers_are_contiguous(spark, count):
    rows = generate_skewed_rows(count, seed=2)
    numbered_df = add_row_numbers(
        create_small_dataframe(spark, rows, SCHEMA), [], ["day", "row_no"], "place"
    )
    assert sorted((row.place, row.row_no) for row in numbered_df.collect()) == [
        (i, row[2]) for i, row in enumerate(sort_by_day(rows))
    ]


def test_prior_totals_include_only_strictly_earlier_events_for_same_key(
    spark, as_if_huge
):
    events = generate_skewed_rows(2000, seed=3)
    requests = generate_skewed_rows(500, seed=4)
    non_null_events = [event for event in events if None not in event]
    expected = [
        (
            row_no,
            sum(
                points
                for event_team, event_day, _, points in non_null_events
                if event_team == team and day and event_day < day
            ),
        )
        for team, day, row_no, _ in requests
    ]
    result_df = with_prior_totals(
        create_small_dataframe(spark, requests, SCHEMA).drop("points"),
        create_small_dataframe(spark, events, SCHEMA),
        ["team"],
        "day",
        "row_no",
        {"total": "sum(points)"},
    )
    assert sorted((row.row_no, row.total) for row in result_df.collect()) == expected


def test_only_skewed_key_is_split_and_slices_are_balanced(spark):
    # A third of the rows share the same key and the same day.
    df = spark.range(1_500_000).selectExpr(
        "IF(id % 3 = 0, 0, 1 + id % 1000) AS team", "0 AS day", "id AS row_no"
    )
    sliced_df = Slicing.find(df, ["team"], ["day", "row_no"]).assign(df, "slice")
    slice_sizes = sliced_df.groupBy("team", "slice").count().collect()
    assert {row.team for row in slice_sizes if row.slice > 0} == {0}
    assert max(row["count"] for row in slice_sizes) < 150_000
