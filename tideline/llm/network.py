"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from typing import NamedTuple

import numpy as np

HIDDEN_UNITS = 32
TRAINING_STEPS = 2500
BATCH_ROWS = 128
LEARNING_RATE = 3e-3
WEIGHT_DECAY = 1e-3

# Gaussian noise added to the standardised inputs to prevent overfitting on small training sets.
INPUT_NOISE = 0.5

# Every nth row is held out to fit the temperature.
CALIBRATION_STRIDE = 5


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


class Network(NamedTuple):
    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        inputs = (features.astype(np.float64) - self.centre) / self.spread
        return (
            np.maximum(inputs @ self.hidden + self.hidden_bias, 0) @ self.output
            + self.output_bias
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss. Platt's label smoothing limits overconfidence on few rows."""
    num_positives = labels.sum()
    targets = np.where(
        labels > 0,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    temperatures = np.geomspace(0.1, 10, 201)
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).sum() for t in temperatures
    ]
    return float(temperatures[np.argmin(losses)]) if len(labels) else 1.0


def _train_with_adam(
    network: Network, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Minimise log loss with Adam, updating the network's weights in place."""
    weights = [network.hidden, network.hidden_bias, network.output, network.output_bias]
    first_moments = [np.zeros_like(w) for w in weights]
    second_moments = [np.zeros_like(w) for w in weights]
    for step in range(1, TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=BATCH_ROWS)
        inputs = (features[batch_indices] - network.centre) / network.spread
        inputs += INPUT_NOISE * rng.standard_normal(inputs.shape, np.float32)
        activations = np.maximum(inputs @ network.hidden + network.hidden_bias, 0)
        output_grad = (
            sigmoid(activations @ network.output + network.output_bias)
            - labels[batch_indices]
        ) / BATCH_ROWS
        hidden_grad = np.outer(output_grad, network.output) * (activations > 0)
        gradients = [
            inputs.T @ hidden_grad + WEIGHT_DECAY * network.hidden,
            hidden_grad.sum(axis=0),
            activations.T @ output_grad + WEIGHT_DECAY * network.output,
            output_grad.sum(keepdims=True),
        ]
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, first_moment, second_moment, gradient in zip(
            weights, first_moments, second_moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train a network on shuffled rows. If either class is missing, it predicts the smoothed positive rate."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    network = Network(
        centre=np.zeros(num_features),
        spread=np.ones(num_features),
        hidden=rng.standard_normal((num_features, HIDDEN_UNITS))
        / np.sqrt(num_features),
        hidden_bias=np.zeros(HIDDEN_UNITS),
        output=np.zeros(HIDDEN_UNITS),
        output_bias=np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]),
    )
    if len(np.unique(labels)) < 2:
        return network
    network = network._replace(
        centre=features.mean(axis=0), spread=features.std(axis=0) + 1e-3
    )
    is_holdout = np.arange(1, len(labels) + 1) % CALIBRATION_STRIDE == 0
    _train_with_adam(network, features[~is_holdout], labels[~is_holdout], rng)
    return network._replace(
        temperature=fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        )
    )
