"""A recurrent autoencoder: one LSTM layer encodes a window and a second one reconstructs it."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class Autoencoder:
    """An LSTM autoencoder. Each LSTM layer has input weights ``w``, recurrent weights ``u`` and a bias ``b``.

    Their rows are stacked in four blocks: input gate, forget gate, cell candidate and output gate.
    """

    encoder_w: np.ndarray
    encoder_u: np.ndarray
    encoder_b: np.ndarray
    decoder_w: np.ndarray
    decoder_u: np.ndarray
    decoder_b: np.ndarray
    output_w: np.ndarray
    output_b: np.ndarray

    @classmethod
    def from_flat(
        cls, weights: Mapping[str, Sequence[float]], n_hidden: int, n_features: int
    ) -> Self:
        """Build a model from weights flattened in row-major order. Raises ``ValueError`` on a size mismatch."""
        n_gate_units = 4 * n_hidden
        shapes = {
            "encoder_w": (n_gate_units, n_features),
            "encoder_u": (n_gate_units, n_hidden),
            "encoder_b": (n_gate_units,),
            "decoder_w": (n_gate_units, n_hidden),
            "decoder_u": (n_gate_units, n_hidden),
            "decoder_b": (n_gate_units,),
            "output_w": (n_features, n_hidden),
            "output_b": (n_features,),
        }
        for name, shape in shapes.items():
            if (size := len(weights[name] or ())) != np.prod(shape):
                raise ValueError(
                    f"{name} has {size} weights, but {n_hidden} hidden units need the shape {shape}."
                )
        return cls(
            **{
                name: np.reshape(weights[name], shape).astype(float)
                for name, shape in shapes.items()
            }
        )

    def score(self, x: np.ndarray) -> np.ndarray:
        """Return the mean squared reconstruction error of each scaled window. Missing values are treated as 0."""
        return self.feature_errors(x).mean(axis=1) / x.shape[1]

    def feature_errors(self, x: np.ndarray) -> np.ndarray:
        """Return the squared errors per window and feature, summed over the time steps."""
        return sum(self._step_errors(x))

    def cell_errors(self, x: np.ndarray) -> np.ndarray:
        """Return each window's per-feature squared errors, concatenated in step order."""
        return np.hstack(list(self._step_errors(x)))

    def _step_errors(self, x: np.ndarray) -> Iterator[np.ndarray]:
        steps = np.nan_to_num(x).astype(float).swapaxes(0, 1)
        *_, latent = _iter_hidden_states(
            (step @ self.encoder_w.T + self.encoder_b for step in steps), self.encoder_u
        )
        decoded = _iter_hidden_states(
            [latent @ self.decoder_w.T + self.decoder_b] * len(steps), self.decoder_u
        )
        for state, step in zip(decoded, steps, strict=True):
            yield (state @ self.output_w.T + self.output_b - step) ** 2


def _iter_hidden_states(
    projected_inputs: Iterable[np.ndarray], recurrent_weights: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the hidden states of an LSTM layer, starting from a zero state."""
    hidden = cell_state = np.zeros((1, recurrent_weights.shape[1]))
    for projected in projected_inputs:
        in_gate, forget_gate, candidate, out_gate = np.split(
            projected + hidden @ recurrent_weights.T, 4, axis=1
        )
        in_gate, forget_gate, out_gate = (
            0.5 + 0.5 * np.tanh(0.5 * gate) for gate in (in_gate, forget_gate, out_gate)
        )
        cell_state = forget_gate * cell_state + in_gate * np.tanh(candidate)
        hidden = out_gate * np.tanh(cell_state)
        yield hidden
