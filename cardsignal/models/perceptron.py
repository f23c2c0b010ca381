"""Executor-side code for training and applying a dense network on one partition."""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

RMSPROP_DECAY = 0.9
RMSPROP_EPSILON = 1e-7

TOTALS_SCHEMA = "fold int, totals array<double>"

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Spread:
    """The minimum, maximum and mean of each column over the training rows."""

    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray

    def scaled(self, values: np.ndarray) -> np.ndarray:
        """Impute missing values with the mean and scale the training range to [0, 1]."""
        imputed = np.where(np.isnan(values), self.mean, values)
        value_range = np.where(self.high > self.low, self.high - self.low, 1.0)
        return np.nan_to_num((imputed - self.low) / value_range, copy=False)


@dataclass(frozen=True)
class Perceptron:
    """A multilayer perceptron with ReLU hidden layers and one linear output.

    ``state`` has two rows: all weights and biases, and RMSprop's mean squared gradient of each.
    """

    widths: Sequence[int]
    inputs: Spread
    state: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_units: Sequence[int], input_stats: Spread, seed: int
    ) -> "Perceptron":
        """Create a network with Glorot uniform weights (Glorot and Bengio, 2010), zero biases."""
        widths = (len(input_stats.mean), *hidden_units, 1)
        rng = np.random.default_rng(seed)
        params = []
        for fan_in, fan_out in pairwise(widths):
            limit = np.sqrt(6 / (fan_in + fan_out))
            params += [rng.uniform(-limit, limit, fan_in * fan_out), np.zeros(fan_out)]
        weights = np.concatenate(params)
        return cls(
            widths, input_stats, np.array([weights, 0 * weights], dtype=np.float32)
        )

    def with_state(self, state: np.ndarray) -> "Perceptron":
        return replace(self, state=np.array(state, dtype=np.float32).reshape(2, -1))

    def prepare(self, raw_inputs: np.ndarray) -> np.ndarray:
        """Scale and mean-centre the inputs.

        Centring is equivalent to shifting the first layer's biases. Without it all inputs are
        positive, so every step updates all weights of a unit in the same direction.
        """
        return self.inputs.scaled(raw_inputs) - self.inputs.scaled(self.inputs.mean)

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return self._activations(inputs)[-1][:, 0]

    def gradient(self, inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean absolute error with respect to all weights and biases."""
        *layer_inputs, output = self._activations(inputs)
        delta = np.sign(output - labels[:, None]) / len(labels)
        gradients = []
        for layer_input, (weights, _bias) in zip(
            layer_inputs[::-1], self._layers()[::-1], strict=True
        ):
            gradients += [delta.sum(axis=0), (layer_input.T @ delta).ravel()]
            if layer_input is not inputs:
                delta = (delta @ weights.T) * (layer_input > 0)
        return np.concatenate(gradients[::-1])

    def descend(
        self, inputs: np.ndarray, labels: np.ndarray, learning_rate: float
    ) -> None:
        """Take one RMSprop step on a batch, in place."""
        gradient = self.gradient(inputs, labels)
        weights, mean_square = self.state
        mean_square += (1 - RMSPROP_DECAY) * (gradient**2 - mean_square)
        weights -= learning_rate * gradient / (np.sqrt(mean_square) + RMSPROP_EPSILON)

    def _layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        layers, offset = [], 0
        for fan_in, fan_out in pairwise(self.widths):
            params = self.state[0, offset : offset + (fan_in + 1) * fan_out].reshape(
                -1, fan_out
            )
            layers.append((params[:-1], params[-1]))
            offset += params.size
        return layers

    def _activations(self, inputs: np.ndarray) -> list[np.ndarray]:
        *hidden_layers, (output_weights, output_bias) = self._layers()
        activations = [inputs]
        for hidden_weights, hidden_bias in hidden_layers:
            activations.append(
                np.maximum(activations[-1] @ hidden_weights + hidden_bias, 0)
            )
        return [*activations, activations[-1] @ output_weights + output_bias]


class _MiniBatchTrainer:
    """Trains a copy of a network, buffering incoming rows into fixed-size mini-batches."""

    def __init__(self, network: Perceptron, learning_rate: float, batch_size: int):
        self._network = network.with_state(network.state)
        self._learning_rate = learning_rate
        self._batch_size = batch_size
        self._waiting = np.empty((0, network.widths[0] + 1), np.float32)

    def feed(self, inputs: np.ndarray, labels: np.ndarray) -> None:
        rows = np.vstack(
            [self._waiting, np.column_stack([inputs, labels]).astype(np.float32)]
        )
        batch_ends = range(self._batch_size, len(rows) + 1, self._batch_size)
        *batches, remainder = np.split(rows, batch_ends)
        self._waiting = remainder.copy()
        for batch in batches:
            self._step(batch)

    def finish(self) -> Perceptron:
        if len(self._waiting):
            self._step(self._waiting)
        return self._network

    def _step(self, batch: np.ndarray) -> None:
        self._network.descend(batch[:, :-1].copy(), batch[:, -1], self._learning_rate)


def train_partition(
    batches: Iterator[pa.RecordBatch],
    networks: Mapping[int, Perceptron],
    learning_rate: float,
    batch_size: int,
) -> Iterator[pa.RecordBatch]:
    """Evaluate each fold's network on a partition, and train a copy on the rows in input order.

    A fold's totals are the training row count and summed error, the validation row count and summed
    error, and then the trained state weighted by the training row count. They are additive across
    partitions.
    """
    trainers = {
        fold: _MiniBatchTrainer(network, learning_rate, batch_size)
        for fold, network in networks.items()
    }
    metrics_by_fold = {fold: np.zeros(4) for fold in networks}
    for batch in batches:
        raw_inputs = _to_input_matrix(batch)
        labels = batch["label"].to_numpy()
        folds = batch["fold"].to_numpy()
        for fold, network in networks.items():
            inputs = network.prepare(raw_inputs)
            is_held_out = folds == fold
            errors = np.abs(network.predict(inputs) - labels)
            train_errors = errors[~is_held_out]
            valid_errors = errors[is_held_out]
            metrics_by_fold[fold] += (
                len(train_errors),
                train_errors.sum(),
                len(valid_errors),
                valid_errors.sum(),
            )
            trainers[fold].feed(inputs[~is_held_out], labels[~is_held_out])
    for fold, metrics in metrics_by_fold.items():
        weighted_state = metrics[0] * trainers[fold].finish().state.ravel()
        yield _totals_batch(fold, np.concatenate([metrics, weighted_state]))


def sum_totals_by_fold(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    """Sum the totals element-wise for each fold."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for fold, totals in zip(
            batch["fold"].to_pylist(), batch["totals"], strict=True
        ):
            sums[fold] = sums.get(fold, 0) + totals.values.to_numpy()
    return sums


def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply ``sum_totals_by_fold`` to a partition, as one stage of a tree aggregation."""
    for fold, totals in sum_totals_by_fold(batches).items():
        yield _totals_batch(fold, totals)


def predict_partition(
    batches: Iterator[pa.RecordBatch], networks: Mapping[int, Perceptron]
) -> Iterator[pa.RecordBatch]:
    """Replace ``inputs`` with the out-of-fold prediction.

    Rows without a fold get the mean prediction of all networks.
    """
    for batch in batches:
        raw_inputs = _to_input_matrix(batch)
        folds = batch["fold"].to_numpy(zero_copy_only=False)
        is_unlabelled = np.isnan(folds)
        predictions = np.zeros(len(raw_inputs))
        for fold, network in networks.items():
            mask = is_unlabelled | (folds == fold)
            predictions[mask] += network.predict(network.prepare(raw_inputs[mask]))
        predictions[is_unlabelled] /= len(networks)
        yield batch.drop_columns("inputs").append_column(
            "prediction", pa.array(predictions)
        )


def _to_input_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["inputs"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
    )


def _totals_batch(fold: int, totals: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"fold": pa.array([fold], pa.int32()), "totals": pa.array([totals])}
    )
