"""A GRU language model (Cho et al. 2014) with a class-factored softmax (Mikolov et al. 2011), in NumPy.

Sequences are processed in batches. Arrays put the feature axis before the batch axis, so that each gate is contiguous.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from tallyloom.llm.words import lengths_to_offsets

# End-of-sequence token. As an input it also resets the hidden state, so every text starts from the same state.
END = 0

_SCORED_AT_ONCE = 8192
_SCORED_LANES = 512


def _softmax(
    weights: np.ndarray, bias: np.ndarray, states: np.ndarray, targets: np.ndarray
) -> tuple:
    """Return each target's log probability, and a function for the cross-entropy gradient with respect to the logits."""
    logits = weights @ states.T
    logits += bias
    logits -= logits.max(axis=0)
    target_indices = targets, np.arange(len(targets))
    target_logits = logits[target_indices]
    normalizer = np.exp(logits, out=logits).sum(axis=0)

    def gradient() -> np.ndarray:
        np.divide(logits, normalizer, out=logits)[target_indices] -= 1
        return logits

    return target_logits - np.log(normalizer), gradient


class Network:
    """A GRU whose parameters are views of one flat ``weights`` vector. Class ``k`` spans ``borders[k:k + 2]``."""

    def __init__(
        self,
        class_boundaries: np.ndarray,
        hidden: int,
        weights: np.ndarray | None = None,
    ):
        self.borders = class_boundaries
        self.hidden = hidden
        vocab_size = int(class_boundaries[-1])
        n_classes = len(class_boundaries) - 1
        self.class_of = np.repeat(
            np.arange(n_classes, dtype=np.uint16), np.diff(class_boundaries)
        )
        shapes = [
            (vocab_size, hidden),
            (3 * hidden, hidden),
            (3 * hidden, hidden),
            (3 * hidden, 1),
        ]
        shapes += [
            (n_classes, hidden),
            (n_classes, 1),
            (vocab_size, hidden),
            (vocab_size, 1),
        ]
        offsets = lengths_to_offsets(np.prod(shapes, axis=1))
        self.weights = np.zeros(offsets[-1], np.float32) if weights is None else weights
        views = [
            self.weights[start:stop].reshape(shape)
            for (start, stop), shape in zip(pairwise(offsets), shapes)
        ]
        self.embedding, self.from_input, self.from_state, self.gate_bias = views[:4]
        self.to_class, self.class_bias, self.to_token, self.token_bias = views[4:]

    @classmethod
    def from_frequencies(
        cls, frequencies: np.ndarray, classes: int, hidden: int, seed: int
    ) -> "Network":
        """Initialize an untrained network that predicts the unigram distribution, regardless of context.

        Classes have equal sums of square-root frequency, so frequent tokens fall into small classes.
        """
        cumulative_sqrt = np.cumsum(np.sqrt(frequencies))
        split_points = (
            np.searchsorted(
                cumulative_sqrt, cumulative_sqrt[-1] * np.arange(1, classes) / classes
            )
            + 1
        )
        network = cls(np.unique([0, *split_points, len(frequencies)]), hidden)
        rng = np.random.default_rng(seed)
        network.embedding[:] = rng.normal(0, 0.1, network.embedding.shape)
        for matrix in (network.from_input, network.from_state):
            matrix[:] = rng.normal(0, 0.5 / np.sqrt(hidden), matrix.shape)
        # Bias the update gates so that the units' initial timescales range from one token to a few tens of tokens.
        network.gate_bias[:hidden, 0] = np.linspace(-1, 3, hidden)
        network.class_bias[:, 0] = np.log(
            np.add.reduceat(frequencies, network.borders[:-1])
        )
        network.token_bias[:, 0] = np.log(frequencies)
        return network

    def like(self, weights: np.ndarray) -> "Network":
        """Return a network with the same architecture and the given weights."""
        return Network(self.borders, self.hidden, weights)

    def _forward(
        self, inputs: np.ndarray, state: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return the hidden states, shaped (steps, features, batch). ``cache`` collects activations for backprop."""
        size = self.hidden
        embedded = self.embedding.take(inputs, axis=0)
        states = np.empty((len(inputs), *state.shape), state.dtype)
        state_mask = (inputs != END).astype(state.dtype)
        for step in range(len(inputs)):
            prev_state = state * state_mask[step]
            input_proj = self.from_input @ embedded[step].T + self.gate_bias
            state_proj = self.from_state @ prev_state
            gates = 0.5 + 0.5 * np.tanh(
                0.5 * (input_proj[: 2 * size] + state_proj[: 2 * size])
            )
            update, reset = gates[:size], gates[size:]
            candidate = np.tanh(input_proj[2 * size :] + reset * state_proj[2 * size :])
            state = np.add(
                candidate, update * (prev_state - candidate), out=states[step]
            )
            if cache is not None:
                cache.append(
                    (
                        embedded[step],
                        state_mask[step],
                        prev_state,
                        update,
                        reset,
                        state_proj[2 * size :],
                        candidate,
                    )
                )
        return states

    def _classes_among(self, targets: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the token slice and target indices for each multi-token class that occurs in ``targets``."""
        classes = self.class_of[targets]
        order = np.argsort(classes, kind="stable")
        offsets = lengths_to_offsets(np.bincount(classes)).tolist()
        for (token_start, token_stop), (start, stop) in zip(
            pairwise(self.borders.tolist()), pairwise(offsets)
        ):
            if token_stop - token_start > 1 and stop > start:
                yield slice(token_start, token_stop), order[start:stop]

    def _log_probabilities(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        log_probs = _softmax(
            self.to_class, self.class_bias, states, self.class_of[targets]
        )[0]
        for token_slice, indices in self._classes_among(targets):
            log_probs[indices] += _softmax(
                self.to_token[token_slice],
                self.token_bias[token_slice],
                states[indices],
                targets[indices] - token_slice.start,
            )[0]
        return log_probs

    def _output_gradient(
        self, states: np.ndarray, targets: np.ndarray, grads: "Network"
    ) -> np.ndarray:
        """Write the output layers' gradients to ``grads`` and return the gradient with respect to the states."""
        d_logits = _softmax(
            self.to_class, self.class_bias, states, self.class_of[targets]
        )[1]()
        grads.to_class[:], grads.class_bias[:, 0] = d_logits @ states, d_logits.sum(
            axis=1
        )
        d_states = d_logits.T @ self.to_class
        for token_slice, indices in self._classes_among(targets):
            class_states = states.take(indices, axis=0)
            d_logits = _softmax(
                self.to_token[token_slice],
                self.token_bias[token_slice],
                class_states,
                targets[indices] - token_slice.start,
            )[1]()
            grads.to_token[token_slice], grads.token_bias[token_slice, 0] = (
                d_logits @ class_states,
                d_logits.sum(axis=1),
            )
            d_states[indices] += d_logits.T @ self.to_token[token_slice]
        return d_states

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a window's negative log-likelihood gradient (BPTT truncated at its first step) and the final state."""
        size = self.hidden
        cache = []
        grads = self.like(np.zeros_like(self.weights))
        states = self._forward(inputs, state, cache)
        d_outputs = self._output_gradient(
            states.transpose(0, 2, 1).reshape(-1, size), targets.ravel(), grads
        )
        d_outputs = d_outputs.reshape(*inputs.shape, size)
        d_embedded = np.empty((size, *inputs.shape))
        d_prev_state = 0
        for step in reversed(range(len(inputs))):
            embedded, state_mask, prev_state, update, reset, state_proj, candidate = (
                cache[step]
            )
            d_state = np.ascontiguousarray(d_outputs[step].T) + d_prev_state
            d_candidate_out = d_state * (1 - update)
            d_candidate = d_candidate_out * (1 - candidate * candidate)
            d_state_proj = d_candidate * reset
            d_update = d_candidate_out * update * (prev_state - candidate)
            d_reset = d_state_proj * state_proj * (1 - reset)
            d_gates = np.concatenate([d_update, d_reset, d_candidate])
            grads.from_input += d_gates @ embedded
            grads.gate_bias[:, 0] += d_gates.sum(axis=1)
            d_embedded[:, step] = self.from_input.T @ d_gates
            d_gates[2 * size :] = d_state_proj
            grads.from_state += d_gates @ prev_state.T
            d_prev_state = (d_state * update + self.from_state.T @ d_gates) * state_mask
        tokens = inputs.ravel().astype(np.intp)
        for feature, values in enumerate(d_embedded):
            grads.embedding[:, feature] = np.bincount(
                tokens, values.ravel(), len(self.embedding)
            )
        return grads.weights, states[-1]

    def trained(
        self, stream: np.ndarray, window: int, steps: int, rate: float
    ) -> "Network":
        """Return a copy trained for one epoch, in at most ``steps`` Adam steps of ``window`` tokens per sequence."""
        batch_size = -(-len(stream) // (window * steps))
        shape = (batch_size, -(-len(stream) // batch_size))
        # The stream ends with END, so the last sequence can be padded by wrapping around to the start of the stream.
        inputs, targets = (
            np.resize(tokens, shape).T for tokens in (np.roll(stream, 1), stream)
        )
        network = self.like(self.weights.copy())
        state = np.zeros((self.hidden, batch_size), np.float32)
        first_moment, second_moment = np.zeros((2, len(self.weights)), np.float32)
        for step, start in enumerate(range(0, len(inputs), window), 1):
            gradient, state = network.gradient(
                inputs[start : start + window], targets[start : start + window], state
            )
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.02 * (gradient * gradient - second_moment)
            # Epsilon is roughly the size of one token's gradient, which damps the updates for rare tokens.
            network.weights -= (
                rate
                / (1 - 0.8**step)
                * first_moment
                / (np.sqrt(second_moment / (1 - 0.98**step)) + 0.5)
            )
        return network

    def log_likelihoods(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the natural log-likelihood of each text, given as an array of tokens ending with ``END``.

        Texts of similar length are batched together. Each keeps its batch position and hidden state across windows.
        """
        lengths = np.array([len(text) for text in texts])
        totals = np.zeros(len(texts))
        stream = np.concatenate(texts)
        starts = lengths_to_offsets(lengths)
        order = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(order), _SCORED_LANES):
            active = order[batch_start : batch_start + _SCORED_LANES]
            offset = 0
            state = np.zeros((self.hidden, len(active)), self.weights.dtype)
            while len(active := active[lengths[active] > offset]):
                steps = np.arange(
                    offset,
                    min(offset + _SCORED_AT_ONCE // len(active), lengths[active[0]]),
                )[:, None]
                positions = starts[active] + steps
                is_valid = steps < lengths[active]
                states = self._forward(
                    stream.take(positions - 1, mode="wrap"), state[:, : len(active)]
                )
                log_probs = self._log_probabilities(
                    states.transpose(0, 2, 1)[is_valid], stream[positions[is_valid]]
                )
                totals[active] += np.bincount(np.nonzero(is_valid)[1], log_probs)
                state, offset = states[-1], offset + len(steps)
        return totals
