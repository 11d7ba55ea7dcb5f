"""A two-layer binary classifier in NumPy, calibrated by temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
TRAINING_STEPS = 1500
BATCH_SIZE = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.0005
CALIBRATION_FRACTION = 0.2
TEMPERATURE_GRID = np.geomspace(0.25, 8, 151)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Network:
    """A network with standardised inputs, one hidden ReLU layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return each row's logit. Unlike matmul, ``einsum`` rounds consistently across rows."""
        inputs = (features - self.centre) / self.scale
        hidden = np.einsum("nf,fh->nh", inputs, self.hidden_weights) + self.hidden_bias
        return (np.maximum(hidden, 0) * self.output_weights).sum(
            axis=1
        ) + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    feature_weights: np.ndarray | float = 1.0,
    seed: int = 0,
) -> Network:
    """Train on all rows, fitting the temperature on a second network's holdout predictions.

    Each feature is scaled to the standard deviation given by ``feature_weights``.
    """
    is_holdout = np.random.default_rng(seed).random(len(labels)) < CALIBRATION_FRACTION
    network = _train(features, labels, feature_weights, seed)
    if (
        len(np.unique(labels[~is_holdout])) < 2
        or len(np.unique(labels[is_holdout])) < 2
    ):
        return network
    calibration_network = _train(
        features[~is_holdout], labels[~is_holdout], feature_weights, seed
    )
    temperature = fit_temperature(
        calibration_network.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises log loss.

    Labels are Laplace-smoothed so that a small, perfectly classified sample does not drive the
    probabilities to 0 and 1.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )

    def log_loss(temperature: float) -> float:
        return (
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        ).sum()

    return float(min(TEMPERATURE_GRID, key=log_loss))


def _train(
    features: np.ndarray,
    labels: np.ndarray,
    feature_weights: np.ndarray | float,
    seed: int,
) -> Network:
    """Minimise log loss with Adam. If either class is missing, predict the smoothed base rate."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    weights = [
        rng.normal(0, num_features**-0.5, (num_features, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]),
    ]
    if len(np.unique(labels)) < 2:
        return Network(np.zeros(num_features), np.ones(num_features), *weights)

    centre = features.mean(axis=0)
    scale = (features.std(axis=0) + 1e-3) / feature_weights
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
        gradients = _compute_gradients(
            weights, (features[batch_indices] - centre) / scale, labels[batch_indices]
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, first_moment, second_moment, gradient in zip(
            weights, first_moments, second_moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(centre, scale, *weights)


def _compute_gradients(
    weights: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    error = (sigmoid(hidden @ output_weights + output_bias) - labels) / len(labels)
    hidden_error = np.outer(error, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_error + WEIGHT_DECAY * hidden_weights,
        hidden_error.sum(axis=0),
        hidden.T @ error + WEIGHT_DECAY * output_weights,
        error.sum(keepdims=True),
    ]
