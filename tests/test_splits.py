"""Tests that splits and batches are exactly sized, shuffled and deterministic."""

import math

import numpy as np
import pandas as pd
import pytest

from matchframe.definitions import get_sql_definition
from matchframe.operators import splits
from matchframe.plans.datasets import samples, training_tables
from matchframe.schemas import FEATURES
from tests.helpers import assert_same_table, run_sql


def held_out(df, **kwargs):
    return {
        row.id
        for row in splits.train_test_split(df, ["id"], **kwargs)
        .where("split = 'test'")
        .collect()
    }


@pytest.mark.parametrize(
    ("count", "tested"), [(0, 0), (1, 1), (11, 3), (15, 3), (5001, 1001)]
)
def test_holdout_size_is_one_fifth_rounded_up(spark, count, tested):
    assert len(held_out(spark.range(count))) == tested


@pytest.mark.parametrize(
    ("count", "sizes"),
    [(1, {None: 1}), (3, {None: 1, 0: 1, 1: 1}), (13, {None: 3, 0: 4, 1: 3, 2: 3})],
)
def test_assign_folds_distributes_training_rows_evenly(spark, count, sizes):
    folds_df = splits.assign_folds(spark.range(count), ["id"], 3)
    assert dict(folds_df.groupBy("fold").count().collect()) == sizes
    assert {row.id for row in folds_df.where("fold IS NULL").collect()} == held_out(
        spark.range(count)
    )


def test_split_depends_on_seed_but_not_partitioning_or_row_order(spark):
    df = spark.range(2000)
    assert held_out(df) == held_out(df.repartition(5).sortWithinPartitions(-df.id))
    assert held_out(df) != held_out(df, seed=7)


def test_multi_pass_search_finds_same_split_threshold(spark, monkeypatch):
    df = spark.range(50_000)
    expected = held_out(df)
    monkeypatch.setattr(splits, "_BITS_PER_PASS", 3)
    monkeypatch.setattr(splits, "_MOST_ROWS_TO_SORT", 5)
    assert held_out(df) == expected


def test_box_score_split_is_uniform_across_load_order(spark, sample_dir):
    result = samples.train_test_split(spark, sample_dir).toArrow()
    expected_sql = (
        "SELECT row_no, source, pts AS target FROM box_scores WHERE isfinite(pts)"
    )
    assert_same_table(result.drop(["split"]), run_sql(sample_dir, expected_sql))
    is_test = result.sort_by("row_no")["split"].to_numpy() == "test"
    assert is_test.sum() == math.ceil(len(is_test) / 5)
    assert all(0.14 < decile.mean() < 0.26 for decile in np.array_split(is_test, 10))


@pytest.mark.parametrize("rows", [0, 100, 8192, 40_000, 10**7, 10**12])
def test_shard_count_keeps_shard_size_within_bounds(rows):
    num_shards = splits.shard_count(rows)
    assert rows / num_shards <= 2**17
    assert num_shards == 1 or rows / num_shards >= 2**12


def test_batches_are_full_and_reshuffled_in_each_epoch(spark):
    batches = (
        splits.assign_batches(spark.range(80_000), ["id"], epochs=3, shard_rows=20_000)
        .toArrow()
        .to_pandas()
    )
    assert (batches.groupby("id").epoch.apply(set) == {1, 2, 3}).all() and len(
        batches
    ) == 240_000
    assert set(batches.shard) == {0, 1, 2, 3}
    for _, shard_pdf in batches.groupby(["epoch", "shard"]):
        *full_sizes, last_size = np.bincount(shard_pdf.batch)
        assert set(full_sizes) == {64} and 1 <= last_size <= 64

    def count_same_batch_pairs(*epochs):
        sizes = (
            batches.pivot(index=["shard", "id"], columns="epoch", values="batch")
            .groupby(["shard", *epochs])
            .size()
        )
        return (sizes * (sizes - 1)).sum()

    assert count_same_batch_pairs(1, 2) < 0.01 * count_same_batch_pairs(1)
    assert count_same_batch_pairs(2, 3) < 0.01 * count_same_batch_pairs(2)


def test_every_box_score_with_points_is_in_one_batch_per_epoch(spark, awkward_dir):
    result = samples.assign_batches(spark, awkward_dir).select("row_no", "epoch")
    expected_sql = "SELECT row_no, unnest(range(1, 11))::INTEGER AS epoch FROM box_scores WHERE isfinite(pts)"
    assert_same_table(result.toArrow(), run_sql(awkward_dir, expected_sql))


def test_training_set_contains_all_player_home_game_pairs(
    spark, awkward_dir, as_if_huge, tmp_path
):
    result = training_tables.prepare_training_set(
        spark, awkward_dir, str(tmp_path)
    ).toArrow()
    assert_same_table(
        result.drop(["split"]),
        run_sql(awkward_dir, get_sql_definition(training_tables.player_game_pairs)),
    )
    num_test = math.ceil(len(result) / 5)
    assert pd.Series(result["split"]).value_counts().to_dict() == {
        "train": len(result) - num_test,
        "test": num_test,
    }

    dataset = training_tables.read_training_set(spark, str(tmp_path))
    assert [df.count() for df in dataset] == [len(result) - num_test, num_test] * 2
    assert (
        set(FEATURES) < set(dataset.train_features.columns)
        and "target" not in dataset.train_features.columns
    )
    assert dataset.test_target.columns == [*training_tables.PAIR_KEYS, "target"]
