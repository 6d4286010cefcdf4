"""A bidirectional LSTM that outputs one score per time step (Graves and Schmidhuber, 2005).

A batch consists of the concatenated rows of its sequences and their lengths. No padding is used:
each time step processes only the sequences that are still active, in both directions at once.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

from matchframe.llm.arrays import lengths_to_offsets, concat_ranges

_DIRECTIONS = np.arange(2)[:, None]


class Example(NamedTuple):
    """A training sequence with one label per time step: 1, 0, or NaN if unlabeled."""

    inputs: np.ndarray
    labels: np.ndarray


class _ForwardCache(NamedTuple):
    """Forward-pass values cached for backpropagation. `visits` holds each direction's row indices in time-step order."""

    visits: np.ndarray
    steps: list[slice]
    embedded: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    outputs: np.ndarray


class BiLstm(NamedTuple):
    """A dense layer, forward and backward LSTMs, and a linear output layer over all three."""

    embedding: np.ndarray
    embedding_bias: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    read_states: np.ndarray
    read_input: np.ndarray
    read_bias: np.ndarray

    @classmethod
    def untrained(cls, input_size: int, units: int, seed: int) -> Self:
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return (rng.uniform(-1, 1, shape) / np.sqrt(units)).astype(np.float32)

        gate_bias = init_weights(2, 1, 4 * units)
        # Add 1 to the forget gate bias to reduce vanishing gradients early in training.
        gate_bias[..., :units] += 1
        lstm_params = (
            init_weights(2, units, 4 * units),
            init_weights(2, units, 4 * units),
            gate_bias,
        )
        return cls(
            init_weights(input_size, units),
            init_weights(units),
            *lstm_params,
            init_weights(2, 1, units),
            init_weights(units),
            init_weights(1),
        )

    def scores(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the logit of label 1 for each row."""
        return self._forward(inputs, lengths)[0]

    def loss_and_gradient(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Self]:
        """Compute the mean cross-entropy over labeled rows, and its gradient by backpropagation through time."""
        logits, cache = self._forward(inputs, lengths)
        is_labeled = ~np.isnan(labels)
        labels = np.nan_to_num(labels)
        sample_weights = (is_labeled / max(is_labeled.sum(), 1)).astype(logits.dtype)
        d_logits = sample_weights * (_sigmoid(logits) - labels)
        d_packed_logits = d_logits[cache.visits][..., None]
        d_gates, prev_outputs = self._backward(
            cache, d_packed_logits * self.read_states
        )
        d_lstm_inputs = _sum_directions(d_gates @ self.from_input.mT, cache.visits)
        d_dense = (d_lstm_inputs + d_logits[:, None] * self.read_input) * (
            1 - cache.embedded**2
        )
        return float(
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
        ), type(self)(
            inputs.T @ d_dense,
            d_dense.sum(axis=0),
            cache.embedded[cache.visits].mT @ d_gates,
            prev_outputs.mT @ d_gates,
            d_gates.sum(axis=1, keepdims=True),
            (d_packed_logits * cache.outputs).sum(axis=1, keepdims=True),
            d_logits @ cache.embedded,
            d_logits.sum(keepdims=True),
        )

    def _forward(
        self, inputs: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, _ForwardCache]:
        row_indices, steps = _pack_sequences(lengths)
        embedded = np.tanh(inputs @ self.embedding + self.embedding_bias)
        units = embedded.shape[1]
        gates = embedded[row_indices] @ self.from_input + self.gate_bias
        forget_gate, input_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        cells, outputs = np.empty((2, 2, len(inputs), units), gates.dtype)
        cell = output = np.zeros((2, len(lengths), units), gates.dtype)
        for step in steps:
            num_active = step.stop - step.start
            preactivation = gates[:, step] + output[:, :num_active] @ self.from_state
            gates[:, step, :-units], candidate[:, step] = _sigmoid(
                preactivation[..., :-units]
            ), np.tanh(preactivation[..., -units:])
            cell = cells[:, step] = (
                forget_gate[:, step] * cell[:, :num_active]
                + input_gate[:, step] * candidate[:, step]
            )
            output = outputs[:, step] = output_gate[:, step] * np.tanh(cell)
        logits = (
            _sum_directions((outputs * self.read_states).sum(axis=2), row_indices)
            + embedded @ self.read_input
            + self.read_bias
        )
        return logits, _ForwardCache(
            row_indices, steps, embedded, gates, cells, outputs
        )

    def _backward(
        self, cache: _ForwardCache, d_outputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gate pre-activation gradients and the previous time step's output for each packed row."""
        forget_gate, input_gate, output_gate, candidate = np.split(
            cache.gates, 4, axis=2
        )
        prev_cells, prev_outputs, d_cells = np.zeros(
            (3, *cache.cells.shape), cache.cells.dtype
        )
        prev_steps = [slice(0, 0)]
        for prev_step, step in zip(cache.steps, cache.steps[1:]):
            prev_steps.append(
                prev_active := slice(
                    prev_step.start, prev_step.start + step.stop - step.start
                )
            )
            prev_cells[:, step], prev_outputs[:, step] = (
                cache.cells[:, prev_active],
                cache.outputs[:, prev_active],
            )
        tanh_cells = np.tanh(cache.cells)
        d_output_d_cell = output_gate * (1 - tanh_cells**2)
        local_grads = [
            prev_cells * forget_gate * (1 - forget_gate),
            candidate * input_gate * (1 - input_gate),
            tanh_cells * output_gate * (1 - output_gate),
        ]
        d_gates = np.concatenate(
            [*local_grads, input_gate * (1 - candidate**2)], axis=2
        )
        for step, prev_step in zip(reversed(cache.steps), reversed(prev_steps)):
            d_cell = d_cells[:, step] + d_outputs[:, step] * d_output_d_cell[:, step]
            d_gates[:, step] *= np.concatenate(
                [d_cell, d_cell, d_outputs[:, step], d_cell], axis=2
            )
            if step.start:
                d_cells[:, prev_step] = d_cell * forget_gate[:, step]
                d_outputs[:, prev_step] += d_gates[:, step] @ self.from_state.mT
        return d_gates, prev_outputs


def train(
    examples: Sequence[Example],
    units: int,
    steps: int,
    batch_size: int = 16,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> BiLstm:
    """Train with Adam on random mini-batches, decaying the learning rate linearly to zero."""
    model = BiLstm.untrained(examples[0].inputs.shape[1], units, seed)
    rng = np.random.default_rng(seed)
    moments = [np.zeros((2, *weights.shape), weights.dtype) for weights in model]
    for step in range(1, steps + 1):
        inputs, labels = zip(
            *(examples[i] for i in rng.integers(len(examples), size=batch_size))
        )
        lengths = np.array(list(map(len, labels)))
        _, grads = model.loss_and_gradient(
            np.concatenate(inputs), lengths, np.concatenate(labels)
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, (first_moment, second_moment) in zip(model, grads, moments):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return each direction's row indices in time-major order, longest sequence first, and a slice per time step."""
    offsets = lengths_to_offsets(lengths)
    by_length = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(
        -lengths[by_length], -np.arange(lengths.max(initial=0))
    )
    seq_indices = by_length[concat_ranges(np.zeros_like(batch_sizes), batch_sizes)]
    time_steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    step_offsets = lengths_to_offsets(batch_sizes).tolist()
    return np.stack(
        [offsets[seq_indices] + time_steps, offsets[seq_indices + 1] - 1 - time_steps]
    ), list(map(slice, step_offsets, step_offsets[1:]))


def _sum_directions(packed: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Restore the original row order and sum the values of both directions."""
    unpacked = np.empty_like(packed)
    unpacked[_DIRECTIONS, row_indices] = packed
    return unpacked.sum(axis=0)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
