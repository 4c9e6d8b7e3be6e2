"""Train a linear classifier on positive and unlabelled (PU) examples (Kiryo et al., 2017).

Unlabelled text is a mixture of positives, with class prior ``prior``, and negatives. No negatives
are labelled, so their loss is estimated as the loss on the unlabelled rows minus ``prior`` times
the loss of classifying the positives as negative. A flexible model can drive this estimate below
zero by overfitting the positives; the *non-negative* estimator clamps it at zero.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from coverlake.session import register_module_by_value

register_module_by_value(__name__)

# Maps margins to the per-row loss for a negative label and its derivative.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

# Adam learning rate and decay rates for the first and second moments.
_RATE, _MEAN_DECAY, _SQUARE_DECAY = 0.1, 0.9, 0.99


@dataclass(frozen=True)
class Examples:
    """A sparse feature matrix in COO format, with masks for the positive and unlabelled rows."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    positive: np.ndarray
    unlabelled: np.ndarray


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the logistic loss and its derivative.

    The loss is convex, so it gives a useful descent direction from any initial weights.
    """
    return np.logaddexp(0, margins), sigmoid(margins)


def sigmoid_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sigmoid loss and its derivative.

    The loss is bounded, so an unlabelled positive cannot dominate the other unlabelled rows.
    """
    loss = sigmoid(margins)
    return loss, loss * (1 - loss)


def non_negative_risk(
    margins: np.ndarray, examples: Examples, prior: float, loss_fn: Loss
) -> tuple[float, np.ndarray]:
    """Return the prior-corrected risk and its gradient with respect to the margins."""
    pos_weights = prior * examples.positive / examples.positive.sum()
    neg_weights = examples.unlabelled / examples.unlabelled.sum() - pos_weights
    (pos_loss, pos_grad), (neg_loss, neg_grad) = loss_fn(-margins), loss_fn(margins)
    risk = pos_weights @ pos_loss
    gradient = -pos_weights * pos_grad
    if (negative_risk := neg_weights @ neg_loss) > 0:
        return risk + negative_risk, gradient + neg_weights * neg_grad
    return risk, gradient


def fit(
    examples: Examples,
    prior: float,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
    steps: int = 200,
) -> np.ndarray:
    """Fit weights by minimising the risk, first with logistic loss and then with sigmoid loss.

    A positive entry in ``penalties`` is that weight's L1 penalty and also keeps it non-negative.
    """
    rows = examples.rows
    columns = examples.columns
    values = examples.values
    weights = initial_weights
    lower_bounds = np.where(penalties > 0, 0.0, -np.inf)
    for loss_fn in (logistic_loss, sigmoid_loss):
        first_moment = second_moment = np.zeros(len(weights))
        for step in range(1, steps + 1):
            margins = np.bincount(
                rows, values * weights[columns], len(examples.positive)
            )
            _, margin_grad = non_negative_risk(margins, examples, prior, loss_fn)
            gradient = (
                np.bincount(columns, values * margin_grad[rows], len(weights))
                + penalties
            )
            first_moment = first_moment + (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment = second_moment + (1 - _SQUARE_DECAY) * (
                gradient**2 - second_moment
            )
            scale = np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + 1e-8
            step_size = _RATE * (1 - step / (steps + 1)) / (1 - _MEAN_DECAY**step)
            weights = np.maximum(
                weights - step_size * first_moment / scale, lower_bounds
            )
    return weights
