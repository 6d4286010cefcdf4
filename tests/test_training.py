"""Tests for distributed training, checked against single-process reference implementations."""

import tracemalloc
from functools import partial

import numpy as np
import pytest

from matchframe.models import shards
from matchframe.models.checkpoints import Checkpoints
from matchframe.models.network import Network, TrainingState
from matchframe.models.regressor import StatModel, fit_model
from matchframe.models.scoring import with_prediction
from matchframe.models.training import Objective, TrainingOptions, train_networks
from matchframe.models.weights import network_from_table, network_to_table, load_network
from matchframe.operators import splits
from matchframe.operators.scaling import normalize
from matchframe.plans.training.weights import train_regressor_full_batch
from matchframe.schemas import FEATURES, WEIGHT_SCHEMA
from matchframe.sources.tables import materialize, read_table, create_small_dataframe
from tests.helpers import run_sql, collect_sorted_tuples

OBJECTIVES = {"y": Objective(["a", "b"], "y")}


@pytest.fixture
def rows(spark):
    return spark.range(600).selectExpr(
        "id", "sin(id) AS a", "cos(3 * id) AS b", "a - abs(b) AS y"
    )


@pytest.fixture
def many_shards(monkeypatch):
    """Return an options factory that splits 600 rows into nine shards with multi-level tree aggregation."""
    monkeypatch.setattr(shards, "_FAN_IN", 2)
    return partial(TrainingOptions, shard_rows=67)


def random_network(width, seed, units=64):
    num_weights = len(Network.zeros(width, units).weights)
    return Network(width, np.random.default_rng(seed).uniform(-0.5, 0.5, num_weights))


def reference_gradient(network, inputs, targets):
    """Compute the gradient of the mean squared error one row at a time."""
    hidden, output = network.layers()
    hidden_grad = np.zeros_like(hidden)
    output_grad = np.zeros_like(output)
    for row, target in zip(np.column_stack([inputs, np.ones(len(inputs))]), targets):
        pre_activations = row @ hidden
        activations = np.append(np.maximum(pre_activations, 0), 1)
        prediction_grad = 2 * (activations @ output - target) / len(targets)
        output_grad += prediction_grad * activations
        hidden_grad += prediction_grad * np.outer(
            row, output[:-1] * (pre_activations > 0)
        )
    return np.concatenate([hidden_grad.ravel(), output_grad])


def reference_adam(network, batches):
    weights, m, v = network.weights.copy(), 0, 0
    for step, (inputs, targets) in enumerate(batches, start=1):
        gradient = reference_gradient(Network(network.width, weights), inputs, targets)
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        weights -= (
            0.001 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        )
    return weights


def test_network_from_table_matches_hand_computed_prediction(spark):
    weights = [
        (1, 0, 0, 1),
        (1, 0, 1, -1),
        (1, 1, 0, 0.5),
        (1, 1, 1, 1),
        (1, 1, -1, 0.5),
    ]
    weights += [(2, 0, 0, 2), (2, 0, 1, 3), (2, 0, -1, 1), (2, 1, 0, 99), (1, 0, 2, 99)]
    network = network_from_table(
        create_small_dataframe(spark, weights, WEIGHT_SCHEMA), width=2
    )
    input_df = create_small_dataframe(
        spark, [(1, 2), (None, 2)], {"a": "double", "b": "double"}
    )
    assert collect_sorted_tuples(with_prediction(input_df, network, ["a", "b"])) == [
        (None, 2, None),
        (1, 2, 10),
    ]


def test_network_round_trips_through_weights_table(spark):
    network = random_network(19, seed=1)
    weights_df = network_to_table(spark, network)
    assert weights_df.count() == 1345
    assert np.array_equal(network_from_table(weights_df, 19).weights, network.weights)


def test_predict_does_not_hold_all_activations_in_memory():
    network = random_network(3, seed=1)
    inputs = np.random.default_rng(1).normal(size=(10_001, 3))
    tracemalloc.start()
    predictions, (_, peak_bytes) = (
        network.predict(inputs),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    hidden, output = network.layers()
    assert predictions == pytest.approx(
        np.maximum(inputs @ hidden[:-1] + hidden[-1], 0) @ output[:-1] + output[-1]
    )
    assert peak_bytes < 1_000_000 and network.predict(inputs[:0]).shape == (0,)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = random_network(3, seed=1, units=5)
    inputs = rng.normal(size=(20, 3))
    targets = rng.normal(size=20)

    def compute_loss(weights):
        return np.mean((Network(3, weights).predict(inputs) - targets) ** 2)

    deltas = 1e-6 * np.eye(len(network.weights))
    numerical_gradient = [
        (compute_loss(network.weights + delta) - compute_loss(network.weights - delta))
        / 2e-6
        for delta in deltas
    ]
    loss, gradient = network.loss_and_gradient(inputs, targets)
    assert loss == pytest.approx(compute_loss(network.weights))
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


def test_single_shard_matches_sequential_training_on_assigned_batches(rows):
    initial_network = random_network(2, seed=5)
    batched_pdf = (
        splits.assign_batches(rows, ["id"], epochs=3)
        .join(rows, "id")
        .toArrow()
        .to_pandas()
    )
    batches = [
        (batch[["a", "b"]].to_numpy(), batch.y)
        for _, batch in batched_pdf.groupby(["epoch", "batch"])
    ]
    states = train_networks(
        rows,
        ["id"],
        OBJECTIVES,
        TrainingOptions(epochs=3),
        {"y": TrainingState.starting_from(initial_network)},
    )
    assert states["y"].network.weights == pytest.approx(
        reference_adam(initial_network, batches), abs=1e-9
    )
    assert states["y"].steps == 30 and len(states["y"].losses) == 3


def test_epoch_averages_independently_trained_shard_weights(rows, many_shards):
    initial_network = random_network(2, seed=5)
    shard_weights = []
    shard_sizes = []
    losses = []
    batched_pdf = (
        splits.assign_batches(rows, ["id"], epochs=1, shard_rows=67)
        .join(rows, "id")
        .toArrow()
        .to_pandas()
    )
    for _, shard in batched_pdf.groupby("shard"):
        batches = [
            (batch[["a", "b"]].to_numpy(), batch.y)
            for _, batch in shard.groupby("batch")
        ]
        shard_weights.append(reference_adam(initial_network, batches))
        shard_sizes.append(len(shard))
        for step, (inputs, targets) in enumerate(batches):
            losses.append(
                np.mean(
                    (
                        Network(
                            2, reference_adam(initial_network, batches[:step])
                        ).predict(inputs)
                        - targets
                    )
                    ** 2
                )
            )
    states = train_networks(
        rows,
        ["id"],
        OBJECTIVES,
        many_shards(epochs=1),
        {"y": TrainingState.starting_from(initial_network)},
    )
    assert states["y"].network.weights == pytest.approx(
        np.average(shard_weights, axis=0, weights=shard_sizes), abs=1e-9
    )
    assert states["y"].losses == pytest.approx([np.mean(losses)])


def test_resume_after_repartition_matches_uninterrupted_run(
    spark, rows, many_shards, tmp_path, caplog
):
    caplog.set_level("INFO", "matchframe")
    uninterrupted = train_networks(rows, ["id"], OBJECTIVES, many_shards(epochs=3))["y"]
    checkpoints = Checkpoints(spark, str(tmp_path))
    train_networks(
        rows, ["id"], OBJECTIVES, many_shards(epochs=1), checkpoints=checkpoints
    )
    resumed = train_networks(
        rows.repartition(3),
        ["id"],
        OBJECTIVES,
        many_shards(epochs=3),
        checkpoints=checkpoints,
    )["y"]
    assert "Resuming after epoch 1" in caplog.text
    assert np.array_equal(resumed.network.weights, uninterrupted.network.weights)
    assert resumed.losses == uninterrupted.losses


def test_checkpoint_is_ignored_when_data_or_options_differ(spark, rows, tmp_path):
    def train_weights(df, options, checkpoints=None):
        return train_networks(df, ["id"], OBJECTIVES, options, checkpoints=checkpoints)[
            "y"
        ].network.weights.tolist()

    checkpoints = Checkpoints(spark, str(tmp_path))
    one_epoch_options = TrainingOptions(epochs=1)
    train_weights(rows, TrainingOptions(epochs=2), checkpoints)
    modified_df = rows.selectExpr("id", "a", "b", "IF(id = 5, 9, y) AS y")
    for df, options in [
        (modified_df, one_epoch_options),
        (rows, TrainingOptions(epochs=1, learning_rate=0.1)),
        (rows, one_epoch_options),
    ]:
        assert train_weights(df, options, checkpoints) == train_weights(df, options)


def test_points_regressor_converges_with_more_than_64_shards(spark, sample_dir):
    box_scores_df = splits.train_test_split(
        normalize(read_table(spark, sample_dir, "box_scores"), FEATURES), ["row_no"]
    )
    box_scores_df = materialize(box_scores_df.select("row_no", "split", *FEATURES))
    replicated_df = (
        box_scores_df.where("split = 'train'")
        .repartition(8)
        .selectExpr("*", "explode(sequence(1, 24)) AS copy")
    )
    options = TrainingOptions(shard_rows=2**13)
    objective = Objective([name for name in FEATURES if name != "pts"], "pts")
    assert splits.shard_count(replicated_df.count(), options.shard_rows) > 64
    scored_df = fit_model(
        replicated_df, ["row_no", "copy"], objective, options=options
    ).transform(box_scores_df.where("split = 'test'"))
    assert (
        scored_df.selectExpr("avg(pow(prediction - pts, 2)) / var_pop(pts)").first()[0]
        <= 0.15
    )


def test_each_row_is_counted_once_before_and_after_cache_eviction(rows, many_shards):
    def count_ids(shard):
        ids = np.concatenate(list(shard.batches(["id"], size=7))).ravel()
        return {"ids": np.bincount(ids.astype(int), minlength=600).astype(float)}

    with shards.sharded(rows, ["id"], ["a", "id"], seed=1, shard_rows=67) as dataset:
        assert dataset.shard_count == 9
        assert (dataset.sum_over_shards(count_ids)["ids"] == 1).all()
        dataset.blocks.unpersist(blocking=True)
        assert (dataset.sum_over_shards(count_ids)["ids"] == 1).all()


@pytest.mark.parametrize("missing", ["NULL", "double('nan')"])
def test_missing_inputs_are_rejected(rows, missing):
    with pytest.raises(ValueError, match="2 training rows have missing values"):
        train_networks(
            rows.selectExpr("id", f"IF(id < 2, {missing}, a) AS a", "b", "y"),
            ["id"],
            OBJECTIVES,
        )


def test_full_batch_training_matches_ten_reference_adam_steps(
    spark, awkward_dir, many_shards, tmp_path
):
    box_scores_pdf = run_sql(awkward_dir, "FROM normalized_box").to_pandas()
    initial_network = load_network(spark, awkward_dir)
    full_batch = (box_scores_pdf[list(FEATURES)].to_numpy(), box_scores_pdf.pts)
    weights_df = train_regressor_full_batch(
        spark, awkward_dir, str(tmp_path), shard_rows=67
    )
    trained_network = network_from_table(weights_df, len(FEATURES))
    assert trained_network.weights == pytest.approx(
        reference_adam(initial_network, [full_batch] * 10), abs=1e-9
    )
    losses = collect_sorted_tuples(spark.read.parquet(str(tmp_path / "losses")))
    assert len(losses) == 10
    assert losses[0] == (
        1,
        pytest.approx(
            np.mean((initial_network.predict(full_batch[0]) - box_scores_pdf.pts) ** 2)
        ),
    )


def test_fit_ignores_test_split_and_saved_model_round_trips(spark, rows, tmp_path):
    split_df = splits.train_test_split(rows, ["id"])
    corrupted_df = split_df.selectExpr(
        "id",
        "split",
        *(f"IF(split = 'test', 1000, {name}) AS {name}" for name in "aby"),
    )
    model, other_model = (
        fit_model(df, ["id"], OBJECTIVES["y"], options=TrainingOptions(epochs=1))
        for df in (split_df, corrupted_df)
    )
    assert other_model.network.weights == pytest.approx(model.network.weights, abs=1e-9)
    model.save(spark, str(tmp_path))
    assert collect_sorted_tuples(
        StatModel.load(spark, str(tmp_path)).transform(rows)
    ) == collect_sorted_tuples(model.transform(rows))
    assert collect_sorted_tuples(
        model.transform(rows, scale_inputs=False)
    ) != collect_sorted_tuples(model.transform(rows))
