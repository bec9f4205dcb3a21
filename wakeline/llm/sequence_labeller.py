"""A bidirectional LSTM in NumPy for binary sequence labelling.

Sequences are packed, not padded: step ``t`` processes only those with an element ``t``, so one very long sequence
adds no memory overhead to the others. Both directions are computed together, along a leading axis of length 2.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from wakeline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from wakeline.llm.linear import sigmoid

_BATCH_SEQUENCES = 24
_LEARNING_RATE = 0.02
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99


class _ForwardCache(NamedTuple):
    """Forward-pass values cached for backpropagation. All fields except the first two are in packed order."""

    embedded: np.ndarray
    joined: np.ndarray
    order: np.ndarray
    steps: list[slice]
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray


class SequenceLabeller:
    """A dense layer, a bidirectional LSTM, and a linear layer over their concatenated outputs."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def random(cls, n_inputs: int, hidden: int, seed: int = 0) -> Self:
        """Create a randomly initialised network with a forget gate bias of 1."""
        shapes = {
            "embed": (n_inputs, hidden),
            "input": (2, hidden, 4 * hidden),
            "recurrent": (2, hidden, 4 * hidden),
            "output": (3 * hidden, 1),
        }
        rng = np.random.default_rng(seed)
        weights = {
            name: rng.normal(0, shape[-2] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights["gate_bias"] = np.tile(np.repeat([0, 1, 0, 0], hidden), (2, 1, 1))
        weights |= {"embed_bias": np.zeros(hidden), "output_bias": np.zeros(1)}
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def logits(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the logit of every element. ``inputs`` holds the concatenated sequences."""
        return self._forward(inputs, lengths)[0]

    def fit(
        self,
        inputs: Sequence[np.ndarray],
        labels: Sequence[np.ndarray],
        epochs: int,
        seed: int = 0,
    ) -> Self:
        """Train with Adam on length-bucketed batches, decaying the learning rate linearly to 0."""
        lengths = np.array([len(sequence) for sequence in labels])
        batches = np.array_split(
            np.argsort(lengths, kind="stable"), -(-len(lengths) // _BATCH_SEQUENCES)
        )
        rng = np.random.default_rng(seed)
        schedule = np.concatenate(
            [rng.permutation(len(batches)) for _ in range(epochs)]
        )
        exp_avg = dict.fromkeys(self.weights, 0.0)
        exp_avg_sq = dict.fromkeys(self.weights, 0.0)
        for step, batch_idx in enumerate(schedule, 1):
            batch = batches[batch_idx]
            batch_inputs, batch_labels = (
                np.concatenate([arrays[i] for i in batch])
                for arrays in (inputs, labels)
            )
            lr = _LEARNING_RATE * (1 - (step - 1) / len(schedule))
            lr *= (1 - _SQUARE_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
            for name, gradient in self.gradients(
                batch_inputs, lengths[batch], batch_labels
            ).items():
                exp_avg[name] += (1 - _MOMENTUM) * (gradient - exp_avg[name])
                exp_avg_sq[name] += (1 - _SQUARE_MOMENTUM) * (
                    gradient**2 - exp_avg_sq[name]
                )
                self.weights[name] -= (
                    lr * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-5)
                )
        return self

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean log loss using backpropagation through time."""
        logits, cache = self._forward(inputs, lengths)
        d_logits = ((sigmoid(logits) - labels) / len(labels))[:, None]
        d_embedded, *d_directions = np.split(
            d_logits @ self.weights["output"].T, 3, axis=1
        )
        d_states = np.stack(
            [grad[order] for grad, order in zip(d_directions, cache.order, strict=True)]
        )
        d_gates, prev_states = self._backward_steps(cache, d_states)
        for grad, order in zip(
            d_gates @ self.weights["input"].mT, cache.order, strict=True
        ):
            d_embedded[order] += grad
        d_embedded *= 1 - cache.embedded**2
        return {
            "output": cache.joined.T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
            "input": cache.embedded[cache.order].mT @ d_gates,
            "recurrent": prev_states.mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "embed": inputs.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
        }

    def _forward(
        self, inputs: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, _ForwardCache]:
        weights = self.weights
        hidden = len(self.weights["embed_bias"])
        embedded = np.tanh(inputs @ weights["embed"] + weights["embed_bias"])
        order, steps = _pack_sequences(lengths)
        gates = embedded[order] @ weights["input"] + weights["gate_bias"]
        in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=2)
        cells = np.empty_like(in_gate)
        states = np.empty_like(in_gate)
        cell = state = np.zeros((2, len(lengths), hidden), gates.dtype)
        for step in steps:
            n_active = step.stop - step.start
            gates_t = gates[:, step]
            gates_t += state[:, :n_active] @ weights["recurrent"]
            gates_t[..., :-hidden], gates_t[..., -hidden:] = sigmoid(
                gates_t[..., :-hidden]
            ), np.tanh(gates_t[..., -hidden:])
            cells[:, step] = cell = (
                forget_gate[:, step] * cell[:, :n_active]
                + in_gate[:, step] * candidate[:, step]
            )
            states[:, step] = state = out_gate[:, step] * np.tanh(cell)
        unpacked = np.empty_like(states)
        unpacked[[[0], [1]], order] = states
        features = np.hstack([embedded, *unpacked])
        logits = (features @ weights["output"] + weights["output_bias"])[:, 0]
        return logits, _ForwardCache(
            embedded, features, order, steps, gates, cells, states
        )

    def _backward_steps(
        self, cache: _ForwardCache, d_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the gate pre-activations and the previous hidden state for each step."""
        step_pairs = [
            (slice(a.start, a.start + b.stop - b.start), b)
            for a, b in pairwise(cache.steps)
        ]
        prev_cells, prev_states, d_cells = (
            np.zeros_like(cache.cells) for _ in range(3)
        )
        for prev_step, step in step_pairs:
            prev_cells[:, step], prev_states[:, step] = (
                cache.cells[:, prev_step],
                cache.states[:, prev_step],
            )
        in_gate, forget_gate, out_gate, candidate = np.split(cache.gates, 4, axis=2)
        tanh_cells = np.tanh(cache.cells)
        d_state_d_cell = out_gate * (1 - tanh_cells**2)
        derivs = [
            gate * (1 - gate) * value
            for gate, value in ((in_gate, candidate), (forget_gate, prev_cells))
        ]
        d_gates = np.concatenate(
            [
                *derivs,
                out_gate * (1 - out_gate) * tanh_cells,
                in_gate * (1 - candidate**2),
            ],
            axis=2,
        )
        for prev_step, step in reversed([(None, cache.steps[0]), *step_pairs]):
            d_cell = d_cells[:, step] + d_states[:, step] * d_state_d_cell[:, step]
            d_gates[:, step] *= np.concatenate(
                [d_cell, d_cell, d_states[:, step], d_cell], axis=2
            )
            if prev_step:
                d_cells[:, prev_step] = d_cell * forget_gate[:, step]
                d_states[:, prev_step] += (
                    d_gates[:, step] @ self.weights["recurrent"].mT
                )
        return d_gates, prev_states


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the packed element indices for each direction, and the slice of those indices for each time step."""
    offsets = lengths_to_offsets(lengths)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    bounds = lengths_to_offsets(batch_sizes)
    sequence_ids = np.argsort(-lengths, kind="stable")[
        concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
    ]
    time_steps = offsets_to_row_indices(bounds)
    order = np.stack(
        [offsets[sequence_ids] + time_steps, offsets[sequence_ids + 1] - 1 - time_steps]
    )
    return order, [slice(*pair) for pair in pairwise(bounds.tolist())]
