"""Tests that shard packing and stacked training reduce work and give bit-identical results."""

import numpy as np
import pytest

from matchframe.models import training
from matchframe.models.matrices import packed, unpack_matrix
from matchframe.models.minibatches import NetworkStack
from matchframe.models.network import Network, TrainingState
from matchframe.models.shards import Shard, sharded
from matchframe.models.training import Objective, TrainingOptions, train_networks
from matchframe.operators.splits import epoch_permutation

OBJECTIVES = {
    "slow": Objective(["a", "b"], "y"),
    "quick": Objective(["b", "y"], "a", learning_rate=0.01),
    "narrow": Objective(["a"], "y", hidden_units=5),
}


@pytest.mark.parametrize(
    ("rows", "distinct"),
    [(1, 1), (3000, 255), (3000, 256), (3000, 3000), (200_000, 70_000)],
)
def test_packing_is_lossless_and_adds_only_header_overhead(rows, distinct):
    values = np.random.default_rng(rows).normal(size=distinct)
    matrix = np.column_stack(
        [np.resize(values, rows), np.resize([0.0, -0.0, np.nan, np.inf, 5e-324], rows)]
    )
    assert np.array_equal(
        unpack_matrix(packed(matrix)).view(np.int64), matrix.view(np.int64)
    )
    assert len(packed(matrix[:, :1])) < 8 * rows + 1000


def test_cached_low_cardinality_columns_use_one_byte_per_value(spark):
    moduli = {f"count_{limit}": limit for limit in range(10, 30)}
    df = spark.range(20_000).selectExpr(
        "id", *(f"pmod(hash(id), {n}) AS {name}" for name, n in moduli.items())
    )
    with sharded(df, ["id"], list(moduli), seed=1, shard_rows=10_000) as dataset:
        assert dataset.blocks.selectExpr("sum(length(matrix))").first()[
            0
        ] < 1.1 * 20_000 * len(moduli)


def test_shards_are_stacked_until_shortest_is_exhausted(monkeypatch):
    rng = np.random.default_rng(1)
    calls = []
    original_learn = NetworkStack.learn
    shards = [
        Shard("aby", np.arange(n), rng.normal(size=(n, 3))) for n in (4096, 4100, 6200)
    ]

    def spy_learn(stack, examples, batch_size):
        calls.append((len(examples), len(examples[0])))
        original_learn(stack, examples, batch_size)

    monkeypatch.setattr(NetworkStack, "learn", spy_learn)
    initial_states = {"slow": TrainingState.starting_from(Network.untrained(2, seed=1))}
    results = training._train_shards(
        shards, 1, {"slow": OBJECTIVES["slow"]}, initial_states, TrainingOptions()
    )
    assert calls == [(3, 2048), (3, 2048), (1, 4), (1, 2048), (1, 56)]
    assert [sums["slow"][0] for sums in results] == [64, 65, 97]


@pytest.mark.parametrize("names", [["slow"], list(OBJECTIVES)])
def test_stacked_training_matches_sequential_training(spark, monkeypatch, names):
    df = spark.range(40_000).selectExpr(
        "id", "sin(id) AS a", "id % 7 AS b", "a - b AS y"
    )

    def train():
        options = TrainingOptions(epochs=2, batch_size=4, shard_rows=400)
        states = train_networks(
            df, ["id"], {name: OBJECTIVES[name] for name in names}, options
        )
        return [
            (state.network.weights.tolist(), state.steps, state.losses)
            for state in states.values()
        ]

    stacked_results = train()
    monkeypatch.setattr(training, "_NETWORKS_AT_ONCE", 1)
    assert stacked_results == train()


def test_epoch_permutation_breaks_ties_in_hash_order():
    hashes = [
        (stride << 32) + start
        for stride in range(-20, 20)
        for start in (*range(40), 2**31, 2**32 - 1)
    ]
    sort_keys = [(value + 3 * (value >> 32)) % 2**32 for value in hashes]
    assert epoch_permutation(np.array(hashes), 3).tolist() == sorted(
        range(len(sort_keys)), key=sort_keys.__getitem__
    )
