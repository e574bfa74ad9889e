"""Small dense and LSTM neural networks, each with a forward pass and the gradients of its mean loss."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

Weights = list[np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _glorot_uniform(rng: np.random.Generator, fan_in: int, fan_out: int) -> np.ndarray:
    return rng.uniform(-1, 1, (fan_in, fan_out)) * np.sqrt(6 / (fan_in + fan_out))


@dataclass(frozen=True)
class Dense:
    """A fully connected network with ReLU hidden layers and sigmoid outputs, using log loss or squared error."""

    sizes: tuple[int, ...]
    log_loss: bool

    def initial(self, rng: np.random.Generator) -> Weights:
        """Initialize a kernel and a bias for each layer. Biases start positive to avoid dead ReLU units."""
        return [
            param
            for m, n in pairwise(self.sizes)
            for param in (_glorot_uniform(rng, m, n), np.full(n, 0.1))
        ]

    def _activations(self, weights: Weights, x: np.ndarray) -> list[np.ndarray]:
        activations = [x]
        for kernel, bias in zip(weights[:-2:2], weights[1:-2:2]):
            activations.append(np.maximum(activations[-1] @ kernel + bias, 0))
        return [*activations, _sigmoid(activations[-1] @ weights[-2] + weights[-1])]

    def outputs(self, weights: Weights, x: np.ndarray) -> np.ndarray:
        """Run the forward pass and return one output row per input row."""
        return self._activations(weights, x)[-1]

    def loss(self, weights: Weights, x: np.ndarray, y: np.ndarray) -> float:
        """Return the mean loss per row."""
        abs_error = np.abs(self.outputs(weights, x) - y)
        return (
            -np.log(np.maximum(1 - abs_error, 1e-15)) if self.log_loss else abs_error**2
        ).sum() / len(x)

    def gradients(self, weights: Weights, x: np.ndarray, y: np.ndarray) -> Weights:
        """Compute the gradients of the mean loss by backpropagation."""
        *activations, output = self._activations(weights, x)
        delta = (
            (output - y) * (1 if self.log_loss else 2 * output * (1 - output)) / len(x)
        )
        gradients = []
        for activation, kernel in zip(reversed(activations), reversed(weights[::2])):
            gradients = [activation.T @ delta, delta.sum(0), *gradients]
            delta = delta @ kernel.T * (activation > 0)
        return gradients


@dataclass(frozen=True)
class Lstm:
    """A single-layer LSTM over a univariate sequence, with one linear output and squared error loss."""

    units: int

    def initial(self, rng: np.random.Generator) -> Weights:
        """Initialize the gate kernel and bias (input, forget, output, candidate), then the output kernel and bias."""
        bias = np.repeat([0.0, 1.0, 0.0, 0.0], self.units)
        return [
            _glorot_uniform(rng, 1 + self.units, 4 * self.units),
            bias,
            _glorot_uniform(rng, self.units, 1),
            np.zeros(1),
        ]

    def _unroll(
        self, weights: Weights, x: np.ndarray
    ) -> tuple[np.ndarray, list[tuple]]:
        hidden = cell = np.zeros((len(x), self.units))
        cache = []
        for x_t in x.T:
            gate_inputs = np.column_stack([x_t, hidden])
            *gates, candidate = np.split(
                gate_inputs @ weights[0] + weights[1], 4, axis=1
            )
            (input_gate, forget_gate, output_gate), candidate = map(
                _sigmoid, gates
            ), np.tanh(candidate)
            prev_cell = cell
            cell = forget_gate * cell + input_gate * candidate
            cell_tanh = np.tanh(cell)
            hidden = output_gate * cell_tanh
            cache.append(
                (
                    gate_inputs,
                    input_gate,
                    forget_gate,
                    output_gate,
                    candidate,
                    prev_cell,
                    cell_tanh,
                )
            )
        return hidden, cache

    def outputs(self, weights: Weights, x: np.ndarray) -> np.ndarray:
        """Run the forward pass and return one output per input row. Each row is a sequence, oldest value first."""
        return self._unroll(weights, x)[0] @ weights[2] + weights[3]

    def loss(self, weights: Weights, x: np.ndarray, y: np.ndarray) -> float:
        """Return the mean loss per row."""
        return ((self.outputs(weights, x) - y) ** 2).mean()

    def gradients(self, weights: Weights, x: np.ndarray, y: np.ndarray) -> Weights:
        """Compute the gradients of the mean loss by backpropagation through time."""
        hidden, cache = self._unroll(weights, x)
        grad_output = 2 * (hidden @ weights[2] + weights[3] - y) / len(x)
        grad_hidden = grad_output @ weights[2].T
        grad_cell = 0.0
        grad_kernel = 0.0
        grad_bias = 0.0
        for (
            gate_inputs,
            input_gate,
            forget_gate,
            output_gate,
            candidate,
            prev_cell,
            cell_tanh,
        ) in reversed(cache):
            grad_cell = grad_cell + grad_hidden * output_gate * (1 - cell_tanh**2)
            grad_gates = np.hstack(
                [
                    grad_cell * candidate * input_gate * (1 - input_gate),
                    grad_cell * prev_cell * forget_gate * (1 - forget_gate),
                    grad_hidden * cell_tanh * output_gate * (1 - output_gate),
                    grad_cell * input_gate * (1 - candidate**2),
                ]
            )
            grad_kernel = grad_kernel + gate_inputs.T @ grad_gates
            grad_bias = grad_bias + grad_gates.sum(0)
            grad_hidden = grad_gates @ weights[0][1:].T
            grad_cell = grad_cell * forget_gate
        return [grad_kernel, grad_bias, hidden.T @ grad_output, grad_output.sum(0)]
