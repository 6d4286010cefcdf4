"""Tests that physical plans avoid unnecessary scans, shuffles, sorts and writes."""

import re

import pytest

from matchframe.plans.datasets.samples import assemble_features, train_test_split
from matchframe.plans.datasets.training_tables import prepare_training_set
from matchframe.plans.history.lineups import game_labels
from matchframe.plans.lookups.answers import team_games
from matchframe.plans.quality.validation import validate_box_scores
from matchframe.plans.training import holdout
from matchframe.sources.pages import box_score_records
from matchframe.sources.tables import read_table
from tests.helpers import get_physical_plan, plans_run, session_settings


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_scan_prunes_unused_columns(spark, tiny_dir):
    (read_schema,) = re.findall(
        "ReadSchema: struct<(.*)>", get_physical_plan(game_labels(spark, tiny_dir))
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "row_no",
        "game_id",
        "game_date",
        "game_home_team_score",
        "game_visitor_team_score",
    ]


def test_lookup_kind_filter_is_pushed_down(spark, tiny_dir):
    assert re.search(
        r"PushedFilters: .*EqualTo\(kind,team\)",
        get_physical_plan(team_games(spark, tiny_dir)),
    )


def test_normalization_and_split_do_not_shuffle_box_scores(spark, tiny_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Exchange" not in get_plan_operators(assemble_features(spark, tiny_dir))
        assert "Exchange" not in get_plan_operators(train_test_split(spark, tiny_dir))


def test_write_partitioned_by_verdict_does_not_sort(spark, tiny_dir):
    with plans_run(spark) as plans:
        validate_box_scores(spark, tiny_dir)
    (write_plan,) = (
        plan for plan in plans if "WriteFiles" in plan and "verdict" in plan
    )
    assert not re.search(r"\) Sort\b", write_plan)


def test_page_bodies_are_not_reparsed_by_filters(spark, tiny_dir):
    assert "Filter" not in get_plan_operators(
        box_score_records(read_table(spark, tiny_dir, "stat_pages"))
    )


@pytest.mark.parametrize(
    "job",
    [
        holdout.player_stat_model,
        holdout.player_stat_model_leak_free,
        holdout.models_per_statistic,
    ],
)
def test_holdout_jobs_scan_box_scores_twice(spark, tiny_dir, job):
    with plans_run(spark) as plans:
        job(spark, tiny_dir).collect()
    assert sum("box_scores.parquet" in plan for plan in plans) == 2


@pytest.mark.parametrize(
    ("job", "writes"), [(holdout.player_game_model, 0), (prepare_training_set, 1)]
)
def test_scans_games_once_and_materializes_wide_pairs_only_as_output(
    spark, tiny_dir, job, writes
):
    with plans_run(spark) as plans:
        job(spark, tiny_dir).collect()
    assert sum("games.parquet" in plan and "game_row_no" in plan for plan in plans) == 1
    write_args = re.findall(
        r"InsertIntoHadoopFsRelationCommand\n.*\nArguments: (.*)", "\n".join(plans)
    )
    assert (
        len(
            {
                args
                for args in write_args
                if "game_row_no" in args and "turnover" in args
            }
        )
        == writes
    )
