"""Tests that training stacked networks matches training each network independently."""

import numpy as np
import pytest

from matchframe.models.minibatches import NetworkStack
from matchframe.models.network import Network, TrainingState


@pytest.mark.parametrize("rows", [1, 64, 65, 1000])
@pytest.mark.parametrize("rates", [[0.001], [0.001, 0.01, 0.003]])
def test_stacked_in_place_updates_match_independent_training(rows, rates):
    examples = np.random.default_rng(rows).normal(size=(len(rates), rows, 19))
    initial_states = [
        TrainingState.starting_from(Network.untrained(18, seed))
        for seed in range(len(rates))
    ]
    stack = NetworkStack(initial_states, rates)
    for _ in range(2):
        stack.learn(examples, 64)
    for state, network_examples, learning_rate, stacked_state, total_loss in zip(
        initial_states, examples, rates, stack.states(), stack.summed_losses
    ):
        losses = []
        for batch in 2 * np.split(network_examples, range(64, rows, 64)):
            loss, gradient = state.network.loss_and_gradient(
                batch[:, :-1], batch[:, -1]
            )
            state = state.step(gradient, learning_rate)
            losses.append(loss)
        assert stacked_state.network.weights == pytest.approx(
            state.network.weights, rel=1e-10
        )
        assert stacked_state.first_moment == pytest.approx(
            state.first_moment, rel=1e-10
        )
        assert stacked_state.second_moment == pytest.approx(
            state.second_moment, rel=1e-10
        )
        assert (stacked_state.steps, stack.batches, total_loss) == (
            state.steps,
            len(losses),
            pytest.approx(sum(losses)),
        )
