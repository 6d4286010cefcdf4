"""The arithmetic that a task does on its rows: a network with one ReLU layer, and Adam.

Adam follows Kingma and Ba, "Adam: A Method for Stochastic Optimization" (2015).
"""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

HIDDEN_UNITS = 64
LEARNING_RATE = 0.001
FIRST_MOMENT_DECAY = 0.9
SECOND_MOMENT_DECAY = 0.999
EPSILON = 1e-8

# The last entry of each unit's weights is its bias.
BIAS_SLOT = -1

# Few enough rows for their hidden activations to stay in the processor's cache.
_PREDICTION_BATCH_SIZE = 192


@dataclass(frozen=True, eq=False)
class Network:
    """`width` inputs, one hidden ReLU layer and one output, with all weights in one vector."""

    width: int
    weights: np.ndarray

    @classmethod
    def zeros(cls, width: int, units: int = HIDDEN_UNITS) -> Self:
        return cls(width, np.zeros((width + 1) * units + units + 1))

    @classmethod
    def untrained(cls, width: int, seed: int, units: int = HIDDEN_UNITS) -> Self:
        """A random hidden layer, within one over the square root of the width, and a zero output layer.

        Random output weights would start with more noise than a normalized target has variance, and
        the first epochs would go to unlearning it.
        """
        network = cls.zeros(width, units)
        hidden, _ = network.layers()
        hidden[...] = np.random.default_rng(seed).uniform(
            -1, 1, hidden.shape
        ) / math.sqrt(width)
        return network

    def layers(self) -> tuple[np.ndarray, np.ndarray]:
        """Views of the weights: the hidden layer by slot and unit, and the output by slot."""
        units = (len(self.weights) - 1) // (self.width + 2)
        return self.weights[: -units - 1].reshape(-1, units), self.weights[-units - 1 :]

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        predictions = np.empty(len(inputs))
        for start in range(0, len(inputs), _PREDICTION_BATCH_SIZE):
            rows = slice(start, start + _PREDICTION_BATCH_SIZE)
            predictions[rows] = self._forward(inputs[rows])[1]
        return predictions

    def loss_and_gradient(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """The mean squared error, and its gradient in the order of `weights`."""
        active, predictions = self._forward(inputs)
        errors = predictions - targets
        slopes = errors * (2 / len(targets))
        unit_slopes = np.outer(slopes, self.layers()[1][:BIAS_SLOT]) * (active > 0)
        gradient = [
            (inputs.T @ unit_slopes).ravel(),
            unit_slopes.sum(axis=0),
            slopes @ active,
            [slopes.sum()],
        ]
        return float(errors @ errors) / len(targets), np.concatenate(gradient)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's hidden activations and its output."""
        hidden, output = self.layers()
        active = np.maximum(inputs @ hidden[:BIAS_SLOT] + hidden[BIAS_SLOT], 0)
        # Unlike a matrix-vector product, this adds up every row in the same order.
        return (
            active,
            np.einsum("ru,u->r", active, output[:BIAS_SLOT]) + output[BIAS_SLOT],
        )


@dataclass(frozen=True, eq=False)
class TrainingState:
    """A network in training: all that is needed to go on exactly where it stopped."""

    network: Network
    first_moment: np.ndarray
    second_moment: np.ndarray
    steps: int = 0
    losses: tuple[float, ...] = ()

    @classmethod
    def starting_from(cls, network: Network) -> Self:
        return cls(
            network, np.zeros_like(network.weights), np.zeros_like(network.weights)
        )

    def step(self, gradient: np.ndarray, learning_rate: float = LEARNING_RATE) -> Self:
        """The state after one Adam update."""
        steps = self.steps + 1
        first = (
            FIRST_MOMENT_DECAY * self.first_moment + (1 - FIRST_MOMENT_DECAY) * gradient
        )
        second = (
            SECOND_MOMENT_DECAY * self.second_moment
            + (1 - SECOND_MOMENT_DECAY) * gradient**2
        )
        scale = np.sqrt(second / (1 - SECOND_MOMENT_DECAY**steps)) + EPSILON
        move = learning_rate / (1 - FIRST_MOMENT_DECAY**steps) * first / scale
        network = Network(self.network.width, self.network.weights - move)
        return type(self)(network, first, second, steps, self.losses)

    def with_loss(self, loss: float) -> Self:
        """The state with one more entry in its record of losses, which has one per epoch."""
        return replace(self, losses=(*self.losses, float(loss)))
