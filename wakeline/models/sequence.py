"""An LSTM for next-step prediction within a window.

Training is data-parallel by model averaging (McMahan et al., 2017). Spark partitions the windows into
shards of bounded size, each task trains a copy of the weights on one shard, and the copies are
averaged. A task depends only on its shard and the weights, so failed tasks are safe to retry.
"""

from __future__ import annotations

import io
import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline import limits
from wakeline.models.arrays import sum_vectors, to_list_array, to_numpy
from wakeline.operators.cuts import MAX_SLICES
from wakeline.workspace import materialize

log = logging.getLogger(__name__)

_MIN_SHARDS = 8
_MIN_SHARD_WINDOWS = 256
_MAX_SHARD_WINDOWS = 20_000
_ADAM_DECAY = 0.9
_ADAM_SQUARE_DECAY = 0.999
_ADAM_EPSILON = 1e-8
# Scoring batch size, small enough for the activations to fit in the CPU cache.
_SCORED_AT_ONCE = 128


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each window is used ``syncs * local_epochs`` times, regardless of dataset size.

    ``syncs`` is the number of averaging rounds. Each runs ``local_epochs`` epochs of ``batches`` mini-batches per shard.
    """

    hidden_units: int = 32
    syncs: int = 6
    local_epochs: int = 3
    batches: int = 20
    learning_rate: float = 0.02
    seed: int = limits.SEED


class ActivationBuffers:
    """Reusable buffers for an LSTM's per-step intermediate values. Allocating memory costs more than filling it."""

    def __init__(self) -> None:
        self._arrays: dict[tuple, np.ndarray] = {}

    def get(self, name: str, like: np.ndarray, *shape: int) -> np.ndarray:
        """Return the buffer for this name, dtype and shape. It is initialized to ones and not reset between uses."""
        if (key := (name, like.dtype, shape)) not in self._arrays:
            self._arrays[key] = np.ones(shape, like.dtype)
        return self._arrays[key]


@dataclass(frozen=True)
class Lstm:
    """``gates`` maps (step, hidden state, 1) to the four gates; ``readout`` maps (hidden state, 1) to the next step."""

    gates: np.ndarray
    readout: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Return each scaled window's mean squared prediction error, ignoring missing values."""
        buffers = ActivationBuffers()
        squared_errors = np.empty(len(x))
        for start in range(0, len(x), _SCORED_AT_ONCE):
            batch = slice(start, start + _SCORED_AT_ONCE)
            errors, _ = self._predict(x[batch], buffers)
            squared_errors[batch] = np.sum(errors**2, axis=(1, 2))
        return squared_errors / np.maximum(np.sum(~np.isnan(x[:, 1:]), axis=(1, 2)), 1)

    def loss_and_gradient(
        self, x: np.ndarray, buffers: ActivationBuffers | None = None
    ) -> tuple[float, np.ndarray]:
        """Return the mean squared error and its gradient with respect to ``weights``, using backpropagation through time."""
        buffers = buffers or ActivationBuffers()
        errors, (inputs, gates, cell, cell_tanh, hidden_states) = self._predict(
            x, buffers
        )
        d_gates = np.zeros_like(self.gates)
        d_readout = np.zeros_like(self.readout)
        d_outputs = 2 * errors / errors.size
        units = len(self.readout) - 1
        d_per_gate, gate_derivs = buffers.get("d_each", errors, 2, 4, len(x), units)
        d_preactivations = buffers.get("d_sums", errors, len(x), 4 * units)
        d_hidden, d_cell, term, tanh_deriv = buffers.get(
            "d_cell", errors, 4, len(x), units
        )
        d_hidden[:] = d_cell[:] = 0
        for step in reversed(range(len(inputs))):
            input_gate, forget_gate, output_gate, candidate = gates[step]
            d_output = np.ascontiguousarray(d_outputs[:, step])
            d_readout += hidden_states[step].T @ d_output
            d_hidden += np.matmul(d_output, self.readout[:-1].T, out=term)
            np.subtract(1, np.square(cell_tanh[step], out=tanh_deriv), out=tanh_deriv)
            d_cell += np.multiply(
                np.multiply(d_hidden, output_gate, out=term), tanh_deriv, out=term
            )
            factors = (
                (d_cell, candidate),
                (d_cell, cell[step]),
                (d_hidden, cell_tanh[step]),
                (d_cell, input_gate),
            )
            for d_gate, pair in zip(d_per_gate, factors, strict=True):
                np.multiply(*pair, out=d_gate)
            d_per_gate[:3] *= gates[step, :3]
            np.subtract(1, gates[step, :3], out=gate_derivs[:3])
            np.subtract(1, np.square(candidate, out=gate_derivs[3]), out=gate_derivs[3])
            d_per_gate *= gate_derivs
            d_preactivations.reshape(len(x), 4, units)[:] = d_per_gate.swapaxes(0, 1)
            d_gates += inputs[step].T @ d_preactivations
            if step:
                np.matmul(d_preactivations, self.gates[x.shape[2] : -1].T, out=d_hidden)
                d_cell *= forget_gate
        return float(np.mean(errors**2)), Lstm(d_gates, d_readout).weights

    @property
    def weights(self) -> np.ndarray:
        """All parameters flattened into one vector."""
        return np.concatenate([self.gates.ravel(), self.readout.ravel()])

    def with_weights(self, weights: np.ndarray) -> Lstm:
        """Return a model of the same shape with the given ``weights``."""
        gates, readout = np.split(weights, [self.gates.size])
        return Lstm(
            gates.reshape(self.gates.shape), readout.reshape(self.readout.shape)
        )

    def _predict(
        self, x: np.ndarray, buffers: ActivationBuffers
    ) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Run the forward pass. Return errors for all steps but the first (0 where missing) and per-step activations."""
        x = x.astype(np.result_type(x, self.gates), copy=False)
        (n, length, n_features), units = x.shape, len(self.readout) - 1
        # The last column of ``inputs`` and ``hidden_states`` stays 1 for the bias term.
        inputs = buffers.get("seen", x, length - 1, n, len(self.gates))
        hidden_states = buffers.get("state", x, length - 1, n, units + 1)
        gates = buffers.get("gates", x, length - 1, 4, n, units)
        preactivations = buffers.get("sums", x, n, 4 * units)
        cell = buffers.get("memory", x, length, n, units)
        cell_tanh = buffers.get("shown", x, length - 1, n, units)
        hidden = buffers.get("hidden", x, n, units)
        errors = buffers.get("errors", x, n, length - 1, n_features)
        inputs[:, :, :n_features] = np.where(np.isnan(x), 0, x)[:, :-1].swapaxes(0, 1)
        hidden[:] = cell[0] = 0
        # The input, forget and output gates use sigmoid(z) = (1 + tanh(z / 2)) / 2.
        scaled_weights = self.gates * np.repeat(
            np.array([0.5, 0.5, 0.5, 1], x.dtype), units
        )
        for step in range(length - 1):
            inputs[step, :, n_features:-1] = hidden
            np.tanh(
                np.matmul(inputs[step], scaled_weights, out=preactivations),
                out=preactivations,
            )
            gates[step] = preactivations.reshape(n, 4, units).swapaxes(0, 1)
            sigmoid_gates, (input_gate, forget_gate, output_gate, candidate) = (
                gates[step, :3],
                gates[step],
            )
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            new_cell = np.multiply(forget_gate, cell[step], out=cell[step + 1])
            new_cell += np.multiply(input_gate, candidate, out=hidden)
            hidden_states[step, :, :-1] = np.multiply(
                output_gate, np.tanh(new_cell, out=cell_tanh[step]), out=hidden
            )
            errors[:, step] = hidden_states[step] @ self.readout
        errors -= x[:, 1:]
        errors[np.isnan(errors)] = 0
        return errors, (inputs, gates, cell, cell_tanh, hidden_states)


def train_lstm(
    matrices: DataFrame,
    n_features: int,
    n_windows: int,
    training: TrainingConfig = TrainingConfig(),
) -> Lstm:
    """Train on every window in column ``x``. The random ``draw`` column determines shard assignment and order."""
    hidden_units = training.hidden_units
    gates = np.random.default_rng(training.seed).normal(
        0, hidden_units**-0.5, (n_features + hidden_units + 1, 4 * hidden_units)
    )
    model = Lstm(gates, readout=np.zeros((hidden_units + 1, n_features)))
    if not n_windows:
        return model

    windows_per_shard = min(
        max(n_windows / _MIN_SHARDS, _MIN_SHARD_WINDOWS), _MAX_SHARD_WINDOWS
    )
    n_shards = math.ceil(n_windows / windows_per_shard)
    n_partitions = min(n_shards, MAX_SLICES)
    partitioned = matrices.withColumn(
        "shard", F.pmod("draw", n_shards).cast("int")
    ).repartitionById(n_partitions, "shard")
    serialized = materialize(
        partitioned.groupBy("shard").applyInArrow(
            _serialize_shard, "shard int, windows binary"
        )
    )
    shards = serialized.repartitionById(n_partitions, "shard")
    for sync in range(training.syncs):
        model = _train_and_average(
            model,
            shards,
            training,
            training.learning_rate * (1 - sync / training.syncs),
        )
    return model


def _serialize_shard(shard: pa.Table) -> pa.Table:
    """Serialize a shard's sorted windows in ``.npy`` format, so that they are sorted and converted only once."""
    np.save(buffer := io.BytesIO(), to_numpy(shard.sort_by("draw")["x"]))
    return pa.table({"shard": shard["shard"][:1], "windows": [buffer.getvalue()]})


def _train_and_average(
    model: Lstm, shards: DataFrame, training: TrainingConfig, learning_rate: float
) -> Lstm:
    """Train a model replica on each shard and average the replicas, weighted by shard size."""

    def train_replica(shard: pa.Table) -> pa.Table:
        x = np.load(io.BytesIO(shard["windows"][0].as_py()))
        loss, weights = _train_shard(model, x, training, learning_rate)
        return pa.table(
            {
                "vector": to_list_array(
                    len(x) * np.concatenate([[1.0, loss], weights])[None]
                )
            }
        )

    total = sum_vectors(
        shards.groupBy("shard").applyInArrow(train_replica, "vector array<double>")
    )
    log.info("Trained on %d windows; mean loss %.4f.", total[0], total[1] / total[0])
    return model.with_weights(total[2:] / total[0])


def _train_shard(
    model: Lstm, x: np.ndarray, training: TrainingConfig, learning_rate: float
) -> tuple[float, np.ndarray]:
    """Train on one shard with Adam. Return the mean loss and the updated weights."""
    batches = np.array_split(x, min(training.batches, len(x))) * training.local_epochs
    weights = model.weights.astype(x.dtype)
    first_moment = 0.0
    second_moment = 0.0
    losses = []
    buffers = ActivationBuffers()
    for step, batch in enumerate(batches, 1):
        loss, gradient = model.with_weights(weights).loss_and_gradient(batch, buffers)
        first_moment = _ADAM_DECAY * first_moment + (1 - _ADAM_DECAY) * gradient
        second_moment = (
            _ADAM_SQUARE_DECAY * second_moment + (1 - _ADAM_SQUARE_DECAY) * gradient**2
        )
        denominator = (
            np.sqrt(second_moment / (1 - _ADAM_SQUARE_DECAY**step)) + _ADAM_EPSILON
        )
        weights = (
            weights
            - learning_rate * first_moment / (1 - _ADAM_DECAY**step) / denominator
        )
        losses.append(loss)
    return float(np.mean(losses)), weights
