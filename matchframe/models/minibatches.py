"""Minibatch Adam updates, vectorized across networks of the same shape.

Minibatches are so small that NumPy call overhead and array allocation cost more than the arithmetic.
This module therefore reimplements `Network.loss_and_gradient` and `TrainingState.step` in place, with one
call for all networks. The order of operations is preserved, since training amplifies rounding differences.
"""

from collections.abc import Sequence
from typing import Self

import numpy as np

from matchframe.models.network import (
    BIAS_SLOT,
    EPSILON,
    FIRST_MOMENT_DECAY,
    SECOND_MOMENT_DECAY,
    Network,
    TrainingState,
)


class NetworkStack:
    """A stack of networks with the same shape and step count. Every array has one entry per network."""

    def __init__(
        self, states: Sequence[TrainingState], learning_rates: Sequence[float]
    ):
        self._before = states
        self._steps = states[0].steps
        self._slots, self._units = states[0].network.layers()[0].shape
        self._rates = np.array(learning_rates)[:, None]
        self._weights = np.stack([state.network.weights for state in states])
        self._moments = np.stack(
            [(state.first_moment, state.second_moment) for state in states], axis=1
        )
        self._decays = np.multiply.outer(
            [FIRST_MOMENT_DECAY, SECOND_MOMENT_DECAY], np.ones_like(self._weights)
        )
        self.batches = 0
        self.summed_losses = np.zeros(len(states))

    def states(self) -> list[TrainingState]:
        """Return a snapshot of each network's current training state."""
        return [
            TrainingState(
                Network(initial.network.width, weights.copy()),
                first_moment,
                second_moment,
                self._steps,
                initial.losses,
            )
            for initial, weights, first_moment, second_moment in zip(
                self._before, self._weights, *self._moments.copy()
            )
        ]

    def split(self, group_size: int) -> list[Self]:
        """Split into independent stacks of up to `group_size` networks, preserving batch counts and summed losses."""
        states, groups = self.states(), []
        for start in range(0, len(states), group_size):
            group_slice = slice(start, start + group_size)
            group = type(self)(states[group_slice], self._rates[group_slice, 0])
            group.batches, group.summed_losses = (
                self.batches,
                self.summed_losses[group_slice].copy(),
            )
            groups.append(group)
        return groups

    def learn(self, examples: Sequence[np.ndarray], batch_size: int) -> None:
        """Run one Adam step per minibatch of each network's examples.

        The last column is the target. The final minibatch may be smaller than `batch_size`.
        """
        stacked = np.stack(examples)
        full_batch_rows = stacked.shape[1] // batch_size * batch_size
        if full_batch_rows:
            self._take_steps(
                stacked[:, :full_batch_rows].reshape(
                    len(stacked), -1, batch_size, self._slots
                )
            )
        if full_batch_rows < stacked.shape[1]:
            self._take_steps(stacked[:, None, full_batch_rows:])

    def _take_steps(self, examples: np.ndarray) -> None:
        """Train on `examples` of shape (networks, batches, rows, slots), overwriting the targets in place."""
        n_networks, n_batches, batch_size, n_slots = examples.shape
        by_batch = examples.swapaxes(0, 1)
        errors = np.negative(by_batch[..., BIAS_SLOT], order="C")
        # Replace the targets with ones so the hidden biases can be treated as ordinary weights.
        by_batch[..., BIAS_SLOT] = 1
        weights, moments, (first_moment, second_moment) = (
            self._weights,
            self._moments,
            self._moments,
        )
        gradient, squared_gradient = update, denominator = moment_updates = (
            np.empty_like(moments)
        )
        decays = self._decays
        one_minus_decays = 1 - self._decays
        hidden, output, bias = self._layers(weights)
        hidden_gradient, output_gradient, bias_gradient = self._layers(gradient)
        activations, relu_mask, hidden_deltas = np.empty(
            (3, n_networks, batch_size, self._units)
        )
        is_positive = np.empty(activations.shape, bool)
        predictions = np.empty((n_networks, batch_size))
        # Zero-padding turns the outer product into a matrix product, which is several times faster.
        padded_deltas = np.zeros((n_networks, 2, batch_size))
        padded_output = np.zeros((n_networks, 2, self._units))
        deltas = padded_deltas[:, 0]
        delta_row = padded_deltas[:, :1]
        delta_columns = padded_deltas.swapaxes(1, 2)
        output_copy = padded_output[:, 0]
        output_gradient = output_gradient[:, None]
        bias_gradient = bias_gradient[:, 0]
        steps = range(self._steps + 1, self._steps + n_batches + 1)
        rates = (
            self._rates
            / np.array([1 - FIRST_MOMENT_DECAY**step for step in steps])[:, None, None]
        )
        for inputs, inputs_t, error, step, rate in zip(
            by_batch, by_batch.swapaxes(2, 3), errors, steps, rates
        ):
            np.matmul(inputs, hidden, activations)
            np.copyto(relu_mask, np.greater(activations, 0.0, is_positive))
            activations *= relu_mask
            np.einsum("nru,nu->nr", activations, output, out=predictions)
            predictions += bias
            error += predictions

            np.multiply(error, 2 / batch_size, deltas)
            np.copyto(output_copy, output)
            np.matmul(delta_columns, padded_output, hidden_deltas)
            hidden_deltas *= relu_mask
            np.matmul(inputs_t, hidden_deltas, hidden_gradient)
            np.matmul(delta_row, activations, output_gradient)
            np.add.reduce(deltas, axis=1, out=bias_gradient)

            np.square(gradient, squared_gradient)
            moment_updates *= one_minus_decays
            moments *= decays
            moments += moment_updates
            np.sqrt(
                np.divide(second_moment, 1 - SECOND_MOMENT_DECAY**step, denominator),
                denominator,
            )
            denominator += EPSILON
            np.multiply(first_moment, rate, update)
            update /= denominator
            weights -= update
        self._steps += n_batches
        self.batches += n_batches
        self.summed_losses += [
            np.square(network_errors).sum() / batch_size
            for network_errors in errors.swapaxes(0, 1)
        ]

    def _layers(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of each network's hidden layer, output weights and output bias."""
        hidden, output = np.split(vectors, [self._slots * self._units], axis=1)
        return (
            hidden.reshape(-1, self._slots, self._units),
            output[:, :BIAS_SLOT],
            output[:, BIAS_SLOT:],
        )
