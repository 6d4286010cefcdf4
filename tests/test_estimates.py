"""Tests that approximate aggregations stay within tolerance of the exact results."""

import pytest

from matchframe.plans.quality.profiles import (
    approx_season_coverage,
    approx_stat_quantiles,
)
from matchframe.schemas import FEATURES
from tests.helpers import append_rows, run_sql, collect_sorted_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    box_scores_pdf = run_sql(data_dir, "FROM typed_box").to_pandas()
    grouped = (
        box_scores_pdf.melt("source", list(FEATURES), "column_name")
        .dropna()
        .groupby(["source", "column_name"])
        .value
    )
    estimates = approx_stat_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == [
        (*key, p) for key in grouped.groups for p in (1, 25, 50, 75, 99)
    ]
    for source, column, percentile, count, value in estimates:
        values = grouped.get_group((source, column))
        assert count == len(values) and (values == value).any()
        assert (values < value).sum() <= (percentile / 100 + 0.002) * count + 1
        assert (values <= value).sum() >= (percentile / 100 - 0.002) * count - 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """
        SELECT game_season, count(*) AS row_count, count(DISTINCT id) AS line_count,
               count(DISTINCT game_id) AS game_count, count(DISTINCT player_id) AS player_count
        FROM box_scores GROUP BY ALL""",
    ).to_pylist()
    estimates = {
        row.game_season: row.asDict()
        for row in approx_season_coverage(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    for expected in exact_counts:
        estimate = estimates[expected.pop("game_season")]
        assert estimate["row_count"] == expected.pop("row_count")
        assert {name: estimate[name] for name in expected} == pytest.approx(
            expected, rel=0.05
        )


def test_duplicate_rows_do_not_change_distinct_estimates(spark, tmp_path):
    rows = [{"id": line_id, "game_season": 2020} for line_id in range(60_000)]
    append_rows(tmp_path, "box_scores", rows)
    baseline = collect_sorted_tuples(
        approx_season_coverage(spark, str(tmp_path)).drop("row_count")
    )
    assert baseline == [(2020, pytest.approx(60_000, rel=0.05), 0, 0)]
    append_rows(tmp_path, "box_scores", rows[::-2])
    assert (
        collect_sorted_tuples(
            approx_season_coverage(spark, str(tmp_path)).drop("row_count")
        )
        == baseline
    )
