"""Online training and calibration for sparse multinomial logistic regression."""

from dataclasses import dataclass

import numpy as np

# Search grid for temperature scaling, with values about 3% apart.
TEMPERATURES = np.geomspace(0.05, 20, 201)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularized-leader with an elastic-net penalty and per-coordinate learning rates.

    Implements FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the trenches",
    2013). The state has shape ``(2, features, classes)`` and holds the adjusted gradient sums and
    the sums of squared gradients. The L1 penalty keeps most weights at exactly zero.
    """

    rate: float = 4.0
    smoothing: float = 0.1
    l1: float = 0.002
    l2: float = 0.001

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the regularized cumulative loss."""
        grad_sums, squared_grad_sums = state
        thresholded = np.clip(grad_sums, -self.l1, self.l1) - grad_sums
        return thresholded / (
            (self.smoothing + np.sqrt(squared_grad_sums)) / self.rate + self.l2
        )

    def learn(
        self,
        state: np.ndarray,
        feature_indices: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update the state in place from one example's distinct feature indices and values."""
        active_state = state.take(feature_indices, axis=1)
        weights = self.weights(active_state)
        error = softmax(values @ weights)
        error[label] -= 1
        gradient = np.outer(values, error)
        squared_grad_sums = active_state[1] + gradient * gradient
        active_state[0] += (
            gradient
            - (np.sqrt(squared_grad_sums) - np.sqrt(active_state[1]))
            / self.rate
            * weights
        )
        active_state[1] = squared_grad_sums
        state[:, feature_indices] = active_state


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out examples, or 1 if there are none.

    Label smoothing allows for one unobserved error. Without it, a perfectly classified sample
    would drive the temperature to zero and make every prediction fully confident.
    """
    num_examples, num_classes = logits.shape
    if not num_examples or num_classes < 2:
        return 1.0
    label_smoothing = 1 / (num_examples + 2)
    targets = np.full(logits.shape, label_smoothing / (num_classes - 1))
    targets[np.arange(num_examples), labels] = 1 - label_smoothing

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)
        ).sum()

    return float(min(TEMPERATURES, key=log_loss))
