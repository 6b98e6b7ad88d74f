"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32

_STEPS = 1500
_BATCH_ROWS = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.003
_CALIBRATION_FOLDS = 3
_TEMPERATURES = np.geomspace(0.1, 10, 81)

# Clip standardised features to this magnitude so that a single outlier cannot dominate.
_FEATURE_LIMIT = 6.0


@dataclass(frozen=True)
class Network:
    """A trained network.

    Attributes:
        centre: Per-feature mean, subtracted before dividing by ``scale``.
        weights: Weights and biases of the hidden layer, followed by those of the output layer.
        temperature: Divisor applied to the logits before the sigmoid.
    """

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    @classmethod
    def train(cls, features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
        """Train on all examples, with labels in [0, 1]. With no examples, every prediction is 0.5.

        A network is overconfident on its training data, so the temperature is fitted on
        out-of-fold logits from cross-validation.
        """
        out_of_fold_logits = np.zeros(len(labels))
        for fold in range(_CALIBRATION_FOLDS):
            holdout_mask = np.arange(len(labels)) % _CALIBRATION_FOLDS == fold
            fold_model = cls._fit(features[~holdout_mask], labels[~holdout_mask], seed)
            out_of_fold_logits[holdout_mask] = fold_model.outputs(
                features[holdout_mask]
            )
        temperature = fit_temperature(out_of_fold_logits, labels)
        return replace(cls._fit(features, labels, seed), temperature=temperature)

    def outputs(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated positive-class logit for each row."""
        return _forward(self.weights, self._standardise(features))[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated positive-class probability for each row."""
        return _sigmoid(self.outputs(features) / self.temperature)

    def _standardise(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            (features - self.centre) / self.scale, -_FEATURE_LIMIT, _FEATURE_LIMIT
        )

    @classmethod
    def _fit(cls, features: np.ndarray, labels: np.ndarray, seed: int) -> Network:
        rng = np.random.default_rng(seed)
        n_features = features.shape[1]
        hidden_weights = rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS))
        weights = (
            hidden_weights,
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        if not len(labels):
            return cls(np.zeros(n_features), np.ones(n_features), weights)
        features = features.astype(np.float64)
        network = cls(features.mean(axis=0), features.std(axis=0) + 1e-3, weights)
        _train_with_adam(weights, network._standardise(features), labels, rng)
        return network


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the cross-entropy of the scaled logits.

    Laplace smoothing of the labels prevents overconfidence on a small, perfectly classified sample.
    """
    smoothed_labels = (labels * len(labels) + 1) / (len(labels) + 2)
    scaled_logits = logits / _TEMPERATURES[:, None]
    losses = (np.logaddexp(0, scaled_logits) - smoothed_labels * scaled_logits).sum(
        axis=1
    )
    return float(_TEMPERATURES[losses.argmin()]) if logits.any() else 1.0


def _train_with_adam(
    weights: tuple[np.ndarray, ...],
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Update the weights in place with Adam, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(param) for param in weights]
    second_moments = [np.zeros_like(param) for param in weights]
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        grads = _gradients(weights, inputs[batch_indices], labels[batch_indices])
        lr = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            weights, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= lr * m / (np.sqrt(v) + 1e-8)


def _forward(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _gradients(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the gradients of the mean cross-entropy loss, with weight decay."""
    hidden_weights, _, output_weights, _ = weights
    hidden, logits = _forward(weights, inputs)
    output_errors = (_sigmoid(logits) - labels) / len(labels)
    hidden_errors = np.outer(output_errors, output_weights) * (hidden > 0)
    return (
        inputs.T @ hidden_errors + _WEIGHT_DECAY * hidden_weights,
        hidden_errors.sum(axis=0),
        hidden.T @ output_errors + _WEIGHT_DECAY * output_weights,
        output_errors.sum(keepdims=True),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
