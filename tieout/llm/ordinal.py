"""Ordinal regression with a cumulative logit link on sparse features (McCullagh, JRSS B 1980).

A single weight vector produces a score, and the probability of grade k or higher is
sigmoid(score - thresholds[k - 1]), with the thresholds in ascending order.
"""

from collections import deque
from collections.abc import Callable, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

LBFGS_HISTORY_SIZE = 6
# Log-likelihood ratio at which a rate difference between two grades is equally likely real or noise.
RATE_SMOOTHING = 6.0
BASE_PRIOR_SCALE = 0.3


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` holds entries ``bounds[i]:bounds[i + 1]`` and must not be empty."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            weights.take(self.columns) * self.values, self.bounds[:-1]
        )


class OrdinalModel(NamedTuple):
    """Weights shared by all grades, and one threshold for each grade above 0."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: SparseRows) -> np.ndarray:
        """Return each row's tail probabilities P(grade >= k) for k = 1, 2 and so on."""
        return _sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def fit_ordinal(
    examples: Sequence[tuple[SparseRows, np.ndarray]],
    num_grades: int,
    dimension: int,
    penalty: float,
    iterations: int,
) -> OrdinalModel:
    """Fit a model to batches of features and grade labels by penalised maximum likelihood.

    A weight is penalised less the more its feature's rate differs between grades (Wang and Manning,
    ACL 2012), so a few discriminative words can outweigh many uninformative ones. One synthetic
    all-zero row per grade keeps the thresholds finite when a grade has no examples.
    """
    prior_scales = _compute_prior_scales(examples, num_grades, dimension)
    active_features = np.flatnonzero(prior_scales)
    pseudo_rows = SparseRows(
        np.arange(num_grades + 1), np.zeros(num_grades, np.int32), np.zeros(num_grades)
    )
    examples = [*examples, (pseudo_rows, np.arange(num_grades))]

    def unpack_params(params: np.ndarray) -> OrdinalModel:
        weights = np.zeros(dimension)
        weights[active_features] = (
            params[: len(active_features)] * prior_scales[active_features]
        )
        first_threshold = params[len(active_features)]
        log_gaps = params[len(active_features) + 1 :]
        return OrdinalModel(weights, np.cumsum([first_threshold, *np.exp(log_gaps)]))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack_params(params)
        cutpoints = np.r_[-np.inf, model.thresholds, np.inf]
        loss = 0.0
        weight_grad = np.zeros(dimension)
        cutpoint_grad = np.zeros(num_grades + 1)
        for features, labels in examples:
            scores = features.times(model.weights)
            lower_margin = scores - cutpoints[labels]
            upper_margin = cutpoints[labels + 1] - scores
            gap = np.diff(cutpoints)[labels]
            gap_factor = -np.expm1(-gap)
            loss += np.sum(
                np.logaddexp(0, -lower_margin)
                + np.logaddexp(0, -upper_margin)
                - np.log(gap_factor)
            )
            lower_term = _sigmoid(-lower_margin)
            upper_term = _sigmoid(-upper_margin)
            gap_term = np.exp(-gap) / gap_factor
            score_grad = np.repeat(upper_term - lower_term, np.diff(features.bounds))
            np.add.at(weight_grad, features.columns, score_grad * features.values)
            np.add.at(cutpoint_grad, labels, lower_term + gap_term)
            np.add.at(cutpoint_grad, labels + 1, -upper_term - gap_term)
        raw_weights = params[: len(active_features)]
        threshold_param_grad = (
            np.cumsum(cutpoint_grad[-2:0:-1])[::-1]
            * np.r_[1, np.diff(model.thresholds)]
        )
        grad = np.r_[
            weight_grad[active_features] * prior_scales[active_features]
            + penalty * raw_weights,
            threshold_param_grad,
        ]
        return loss + penalty * (raw_weights @ raw_weights) / 2, grad

    model = unpack_params(
        _minimise_lbfgs(
            objective, np.zeros(len(active_features) + num_grades - 1), iterations
        )
    )
    return model._replace(weights=model.weights.astype(np.float32))


def _compute_prior_scales(
    examples: Sequence[tuple[SparseRows, np.ndarray]], num_grades: int, dimension: int
) -> np.ndarray:
    """Return the prior scale of each feature's weight, or 0 if it occurs in fewer than two rows.

    The scale grows with the squared log ratio of the feature's rates in two grades, discounted when
    the evidence is weak: among a million features, many rare ones occur in one grade by chance.
    """
    feature_counts = np.zeros((num_grades, dimension), np.float32)
    grade_counts = np.zeros(num_grades)
    for features, labels in examples:
        flat_indices = (
            np.repeat(labels, np.diff(features.bounds)) * dimension + features.columns
        )
        np.add.at(feature_counts.reshape(-1), flat_indices, np.float32(1))
        grade_counts += np.bincount(labels, minlength=num_grades)
    active_features = np.flatnonzero(feature_counts.sum(axis=0) > 1)
    prior_scales = np.zeros(dimension)
    for grade_pair in map(list, combinations(np.flatnonzero(grade_counts), 2)):
        observed = feature_counts[np.ix_(grade_pair, active_features)]
        proportions = grade_counts[grade_pair, None] / grade_counts[grade_pair].sum()
        expected = proportions * np.maximum(observed.sum(axis=0), 1)
        log_likelihood_ratio = np.sum(
            observed * np.log(np.maximum(observed, 1) / expected), axis=0
        )
        log_rate_ratio = np.ptp(np.log(observed / proportions + 2), axis=0)
        prior_scales[active_features] = np.maximum(
            prior_scales[active_features],
            log_rate_ratio**2 * _sigmoid(log_likelihood_ratio - RATE_SMOOTHING),
        )
    prior_scales[active_features] += BASE_PRIOR_SCALE
    return prior_scales


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimise ``objective`` using limited-memory BFGS with a backtracking line search."""
    loss, grad = objective(params)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(iterations):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= max(np.linalg.norm(grad), 1)
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step

        with np.errstate(all="ignore"):
            while -(directional_derivative := grad @ direction) > 1e-9 * loss:
                new_loss, new_grad = objective(params + direction)
                if new_loss <= loss + 1e-4 * directional_derivative:
                    break
                direction /= 2
            else:
                return params
        if direction @ (new_grad - grad) > 0:
            history.append((direction, new_grad - grad))
        params = params + direction
        loss = new_loss
        grad = new_grad
    return params


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
