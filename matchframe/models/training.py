"""Distributed network training.

Mini-batch training partitions the rows into shards once. In each epoch every shard starts from the
global weights and takes local Adam steps, and the results are averaged, weighted by row count (McMahan
et al., "Communication-Efficient Learning of Deep Networks from Decentralized Data", 2017). With one
shard this is plain sequential training. Rows stay on the executors; only weights are transferred.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from matchframe.functions.sql import quoted
from matchframe.models.checkpoints import Checkpoints
from matchframe.models.minibatches import NetworkStack
from matchframe.models.network import (
    HIDDEN_UNITS,
    LEARNING_RATE,
    Network,
    TrainingState,
)
from matchframe.models.shards import Shard, ShardedRows, sharded
from matchframe.operators import splits
from matchframe.schemas import FEATURES

log = logging.getLogger(__name__)

# Small enough for a chunk's hidden activations to fit in the CPU cache.
_MATMUL_CHUNK_ROWS = 512
# Number of mini-batches read from a shard at a time.
_BATCHES_PER_CHUNK = 32
# Limits on the total networks and rows when a task trains several shards at once.
_NETWORKS_AT_ONCE = 8
_MAX_CONCURRENT_ROWS = 2**18


@dataclass(frozen=True)
class Objective:
    """The `inputs` and `target` columns of one network, with optional hidden size and learning rate overrides."""

    inputs: Sequence[str]
    target: str
    hidden_units: int | None = None
    learning_rate: float | None = None


# The stored network's objective: predict points from all features.
POINTS_OBJECTIVE = Objective(FEATURES, "pts")


@dataclass(frozen=True)
class TrainingOptions:
    """Network size and training hyperparameters. `seed` determines initial weights, shards and batches.

    Rows are partitioned into the fewest shards whose mean size does not exceed `shard_rows`, so
    training is fully sequential for a table with at most that many rows.
    """

    epochs: int = splits.EPOCHS
    batch_size: int = splits.BATCH_SIZE
    learning_rate: float = LEARNING_RATE
    hidden_units: int = HIDDEN_UNITS
    seed: int = splits.SEED
    shard_rows: int = splits.SHARD_ROWS

    def of(self, objective: Objective) -> Self:
        """Return these options with the objective's overrides applied."""
        units = objective.hidden_units or self.hidden_units
        rate = objective.learning_rate or self.learning_rate
        return replace(self, hidden_units=units, learning_rate=rate)


def train_networks(
    rows: DataFrame,
    keys: Sequence[str],
    objectives: Mapping[str, Objective],
    options: TrainingOptions = TrainingOptions(),
    start: Mapping[str, TrainingState] | None = None,
    checkpoints: Checkpoints | None = None,
) -> dict[str, TrainingState]:
    """Train one network per objective to minimize squared error, sharing each pass over the data.

    `keys` identify a row and seed the shuffle. Networks are trained from scratch unless `start`
    provides initial states. With `checkpoints`, the states are saved after every epoch, and a later call
    with the same data and configuration resumes from there, producing exactly the weights of an
    uninterrupted run; any other call starts over. Raises a `ValueError` if a value is missing.
    """
    states, columns = dict(
        start or _init_training_states(objectives, options)
    ), _get_required_columns(objectives.values())
    if checkpoints:
        initial_weights = {
            name: state.network.weights.tolist() for name, state in states.items()
        }
        run_config = (keys, objectives, replace(options, epochs=0), initial_weights)
        checkpoints = checkpoints.of_run(
            rows.selectExpr(*map(quoted, [*keys, *columns])), run_config
        )
    finished_epochs = (
        min(max(0, checkpoints.table.latest_version()), options.epochs)
        if checkpoints
        else 0
    )
    if finished_epochs:
        log.info("Resuming after epoch %d", finished_epochs)
        states = checkpoints.load(finished_epochs)
    if finished_epochs == options.epochs:
        return states

    with sharded(rows, keys, columns, options.seed, options.shard_rows) as data:
        if not data.row_count:
            return states
        for epoch in range(finished_epochs + 1, options.epochs + 1):
            train_epoch = partial(
                _train_shards,
                epoch=epoch,
                objectives=objectives,
                states=states,
                options=options,
            )
            sums = data.sum_over_groups(
                train_epoch, _max_concurrent_shards(len(objectives), options.shard_rows)
            )
            states = {
                name: _average_shard_states(state, sums[name], data)
                for name, state in states.items()
            }
            for name, state in states.items():
                log.info(
                    "%s: epoch %d, mean batch loss %.6g", name, epoch, state.losses[-1]
                )
            if checkpoints:
                checkpoints.save(states, version=epoch)
    return states


def train_full_batch(
    rows: DataFrame,
    keys: Sequence[str],
    objective: Objective,
    network: Network,
    steps: int,
    options: TrainingOptions = TrainingOptions(),
) -> TrainingState:
    """Run Adam using the exact gradient over all rows; `losses` records the loss before each step."""
    state = TrainingState.starting_from(network)
    with sharded(
        rows, keys, _get_required_columns([objective]), options.seed, options.shard_rows
    ) as data:
        if not data.row_count:
            return state
        for step in range(1, steps + 1):
            sums = data.sum_over_shards(
                partial(_sum_gradients, objective=objective, network=state.network)
            )
            state = state.with_loss(sums["loss"][0] / data.row_count)
            log.info("Loss before step %d: %.6g", step, state.losses[-1])
            state = state.step(sums["gradient"] / data.row_count, options.learning_rate)
    return state


def _init_training_states(
    objectives: Mapping[str, Objective], options: TrainingOptions
) -> dict[str, TrainingState]:
    def init_network(objective: Objective) -> Network:
        return Network.untrained(
            len(objective.inputs), options.seed, options.of(objective).hidden_units
        )

    return {
        name: TrainingState.starting_from(init_network(objective))
        for name, objective in objectives.items()
    }


def _get_required_columns(objectives: Iterable[Objective]) -> list[str]:
    return sorted(
        {
            name
            for objective in objectives
            for name in (*objective.inputs, objective.target)
        }
    )


def _max_concurrent_shards(num_networks: int, shard_rows: int) -> int:
    return max(
        1,
        min(
            _NETWORKS_AT_ONCE // max(1, num_networks),
            _MAX_CONCURRENT_ROWS // shard_rows,
        ),
    )


def _train_shards(
    shards: Sequence[Shard],
    epoch: int,
    objectives: Mapping[str, Objective],
    states: Mapping[str, TrainingState],
    options: TrainingOptions,
) -> list[dict[str, np.ndarray]]:
    """Train one epoch. Return the batch count, summed loss and row-count-weighted state per shard and network."""
    permutations = [
        splits.epoch_permutation(shard.row_hashes, epoch) for shard in shards
    ]
    results = [{} for _ in shards]
    objective_groups = defaultdict(dict)
    for name, objective in objectives.items():
        objective_groups[states[name].network.layers()[0].shape, states[name].steps][
            name
        ] = objective
    for group in objective_groups.values():
        stacks = _train_in_lockstep(
            shards,
            permutations,
            list(group.values()),
            [states[name] for name in group],
            options,
        )
        for shard_result, order, stack in zip(results, permutations, stacks):
            for name, state, summed_loss in zip(
                group, stack.states(), stack.summed_losses
            ):
                state_vector = np.concatenate(
                    [state.network.weights, state.first_moment, state.second_moment]
                )
                shard_result[name] = np.concatenate(
                    [[stack.batches, summed_loss], len(order) * state_vector]
                )
    return results


def _train_in_lockstep(
    shards: Sequence[Shard],
    permutations: Sequence[np.ndarray],
    objectives: Sequence[Objective],
    states: list[TrainingState],
    options: TrainingOptions,
) -> list[NetworkStack]:
    """Train a replica of the networks per shard, in lockstep until the smallest shard has no full chunk left."""
    chunk_size = _BATCHES_PER_CHUNK * options.batch_size

    def train_stack(
        stack: NetworkStack, shard_orders: Sequence[tuple[Shard, np.ndarray]]
    ) -> None:
        iterators = [
            shard.batches([*obj.inputs, obj.target], chunk_size, order)
            for shard, order in shard_orders
            for obj in objectives
        ]
        for chunks in zip(*iterators):
            stack.learn(chunks, options.batch_size)

    lockstep_rows = min(map(len, permutations)) // chunk_size * chunk_size
    combined_stack = NetworkStack(
        states * len(shards),
        [options.of(obj).learning_rate for obj in objectives] * len(shards),
    )
    train_stack(
        combined_stack,
        [(shard, order[:lockstep_rows]) for shard, order in zip(shards, permutations)],
    )
    shard_stacks = combined_stack.split(len(objectives))
    for stack, shard, order in zip(shard_stacks, shards, permutations):
        train_stack(stack, [(shard, order[lockstep_rows:])])
    return shard_stacks


def _average_shard_states(
    previous: TrainingState, sums: np.ndarray, data: ShardedRows
) -> TrainingState:
    """Compute the averaged end-of-epoch state from the `_train_shards` results summed over all shards."""
    num_batches, summed_loss = sums[:2]
    weights, first_moment, second_moment = sums[2:].reshape(3, -1) / data.row_count
    steps = previous.steps + math.ceil(num_batches / data.shard_count)
    averaged = TrainingState(
        Network(previous.network.width, weights),
        first_moment,
        second_moment,
        steps,
        previous.losses,
    )
    return averaged.with_loss(summed_loss / num_batches)


def _sum_gradients(
    shard: Shard, objective: Objective, network: Network
) -> dict[str, np.ndarray]:
    """Sum the loss and its gradient over the rows of one shard."""
    sums = {"loss": np.zeros(1), "gradient": np.zeros_like(network.weights)}
    for batch in shard.batches(
        [*objective.inputs, objective.target], _MATMUL_CHUNK_ROWS
    ):
        loss, gradient = network.loss_and_gradient(batch[:, :-1], batch[:, -1])
        sums["loss"] += len(batch) * loss
        sums["gradient"] += len(batch) * gradient
    return sums
