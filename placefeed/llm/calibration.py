"""Calibration of raw classifier scores to log odds using Platt scaling."""

from __future__ import annotations

import numpy as np

_L2_PENALTY = 1e-3
_TOLERANCE = 1e-8


def fit_platt_scaling(
    scores: np.ndarray, is_positive: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map weighted `scores` to positive-class log odds.

    Targets are smoothed with one pseudo-count per class, so the fit is finite even if the classes
    are separable or one is missing. Empty input gives zero log odds for every score.
    """
    if not len(scores):
        return 0.0, 0.0
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    weights = weights / weights.mean()
    mean = scores.mean()
    scale = scores.std() if np.ptp(scores) else 1.0
    features = np.column_stack([(scores - mean) / scale, np.ones(len(scores))])

    def loss(coef: np.ndarray) -> float:
        log_odds = features @ coef
        return (
            weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + _L2_PENALTY * coef @ coef / 2
        )

    coef = np.zeros(2)
    while True:
        probs = sigmoid(features @ coef)
        gradient = features.T @ (weights * (probs - targets)) + _L2_PENALTY * coef
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while loss(coef - step) > loss(coef):
            step /= 2
        if loss(coef) - loss(coef - step) < _TOLERANCE:
            return float(coef[0] / scale), float(coef[1] - coef[0] * mean / scale)
        coef -= step


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))
