"""Brute-force reference implementations of the statistics, written from their definitions."""

import numpy as np


def auc(label, score) -> float:
    label = np.asarray(label)
    score = np.asarray(score)
    difference = score[label == 1][:, None] - score[label == 0]
    return ((difference > 0) + (difference == 0) / 2).mean()


def average_precision(label, score) -> float:
    label, score = np.asarray(label), np.asarray(score)
    return np.mean(
        [label[score >= threshold].mean() for threshold in score[label == 1]]
    )


def pair_counts(duration, event, score) -> tuple[int, int, int]:
    """Count the comparable, concordant and tied pairs."""
    duration, event, score = (np.asarray(values) for values in (duration, event, score))
    outlives = (duration > duration[:, None]) | (duration == duration[:, None]) & (
        event == 0
    )
    comparable = outlives & (event[:, None] == 1)
    higher = score[:, None] > score
    equal = score[:, None] == score
    return comparable.sum(), (comparable & higher).sum(), (comparable & equal).sum()


def concordance(duration, event, score) -> float:
    comparable, concordant, tied = pair_counts(duration, event, score)
    return (concordant + tied / 2) / comparable


def survival_at(duration, event, day) -> float:
    days = np.unique(duration[duration <= day])
    return np.prod(
        [1 - event[duration == t].sum() / (duration >= t).sum() for t in days]
    )


def log_rank(duration, event, left_mask) -> float:
    """Return the tie-corrected log-rank chi-square between the `left_mask` rows and the rest."""
    days = np.unique(duration[event == 1])[:, None]
    at_risk = duration >= days
    failed = (duration == days) & (event == 1)
    n_at_risk = at_risk.sum(1)
    n_events = failed.sum(1)
    left_frac = (at_risk & left_mask).sum(1) / at_risk.sum(1)
    observed_minus_expected = (failed & left_mask).sum() - n_events @ left_frac
    variance = (
        n_events
        * left_frac
        * (1 - left_frac)
        * (n_at_risk - n_events)
        / np.maximum(n_at_risk - 1, 1)
    ).sum()
    return observed_minus_expected**2 / variance if variance else 0.0


def boosted_log_odds(
    features,
    label,
    trees: int,
    max_depth: int,
    learning_rate: float,
    min_leaf_size: int,
) -> np.ndarray:
    """Return log-odds from gradient boosting with exact greedy splits and an L2 penalty of 1."""
    margin = np.full(len(label), np.log(label.mean() / (1 - label.mean())))

    def node_score(mask):
        return residual[mask].sum() ** 2 / (hessian[mask].sum() + 1)

    def fit_predict_tree(mask, depth):
        splits = [
            (mask & (x <= threshold), mask & (x > threshold))
            for x in features.T
            for threshold in set(x)
        ]
        splits = [
            split
            for split in splits
            if depth and min(map(np.sum, split)) >= min_leaf_size
        ]
        best_split = max(
            splits, key=lambda split: sum(map(node_score, split)), default=()
        )
        if sum(map(node_score, best_split)) > node_score(mask) + 1e-9:
            return sum(
                fit_predict_tree(child_mask, depth - 1) for child_mask in best_split
            )
        return mask * residual[mask].sum() / (hessian[mask].sum() + 1)

    for _ in range(trees):
        prob = 1 / (1 + np.exp(-margin))
        residual, hessian = label - prob, prob * (1 - prob)
        margin += learning_rate * fit_predict_tree(np.ones(len(label), bool), max_depth)
    return margin


def efron_likelihood(weights, z, duration, event) -> float:
    risk, log_likelihood = np.exp(z @ weights), 0.0
    for day in np.unique(duration[event == 1]):
        failed = (duration == day) & (event == 1)
        tie_correction = np.arange(failed.sum()) / failed.sum() * risk[failed].sum()
        log_likelihood += (
            np.log(risk[failed]).sum()
            - np.log(risk[duration >= day].sum() - tie_correction).sum()
        )
    return log_likelihood


def weibull_likelihood(intercept, weights, shape, z, duration, event) -> float:
    scale = np.exp(intercept + z @ weights)
    hazard_rate = shape / scale * (duration / scale) ** (shape - 1)
    return (event * np.log(hazard_rate) - (duration / scale) ** shape).sum()


def gradient(func, point, step=1e-5) -> np.ndarray:
    offsets = np.eye(len(point)) * step
    return np.array([(func(point + h) - func(point - h)) / (2 * step) for h in offsets])


def ridge_logistic(z, label) -> np.ndarray:
    """Fit L2-regularized logistic regression and return the coefficients without the intercept."""
    z = np.column_stack([np.ones(len(z)), z])
    weights = np.zeros(z.shape[1])
    l2_penalty = np.diag([0.0] + [1.0] * (z.shape[1] - 1))
    for _ in range(40):
        prob = 1 / (1 + np.exp(-z @ weights))
        hessian = z.T @ np.diag(prob * (1 - prob)) @ z + l2_penalty
        weights -= np.linalg.solve(hessian, z.T @ (prob - label) + l2_penalty @ weights)
    return weights[1:]


def lasso(z, label, penalties) -> tuple[np.ndarray, np.ndarray]:
    """Return an intercept and a coefficient column per penalty, using proximal gradient descent."""
    centered = z - z.mean(axis=0)
    target = label - label.mean()
    gram = centered.T @ centered / len(z)
    target_cov = (centered.T @ target / len(z))[:, None]
    step = 1 / np.linalg.norm(gram, 2)
    weights = np.zeros((z.shape[1], len(penalties)))
    for _ in range(5000):
        updated = weights + step * (target_cov - gram @ weights)
        weights = np.sign(updated) * np.maximum(abs(updated) - step * penalties, 0)
    return label.mean() - z.mean(axis=0) @ weights, weights
