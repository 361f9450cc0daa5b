"""Calibrated logistic regression on a bounded sample."""

from typing import NamedTuple

import numpy as np

from wreckoner.runtime import register_module_by_value

register_module_by_value(__name__)

_N_FOLDS = 4


class WeightedSample(NamedTuple):
    """A feature matrix with a label between 0 and 1 and a weight for each row."""

    measures: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


class LinearModel(NamedTuple):
    """A model of the log odds as a linear function of the features."""

    slopes: np.ndarray
    intercept: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row."""
        return features @ self.slopes + self.intercept


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities with an overflow-safe sigmoid."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_calibrated(
    labelled: WeightedSample, pseudo_labelled: WeightedSample | None, penalty: float
) -> LinearModel:
    """Fit on both samples, then apply Platt scaling using out-of-fold ``labelled`` predictions.

    A model that does no better than chance on held-out rows falls back to their base rate.
    """
    combined = (
        WeightedSample(*map(np.concatenate, zip(labelled, pseudo_labelled)))
        if pseudo_labelled
        else labelled
    )
    model = _fit(combined, penalty)
    fold_ids = np.full(len(combined.labels), -1)
    fold_ids[labelled.labels.argsort(kind="stable")] = (
        np.arange(len(labelled.labels)) % _N_FOLDS
    )
    oof_log_odds = np.zeros(len(fold_ids))
    for fold in range(_N_FOLDS):
        fold_model = _fit(
            combined._replace(weights=combined.weights * (fold_ids != fold)),
            penalty,
            model,
        )
        oof_log_odds[fold_ids == fold] = fold_model.log_odds(
            combined.measures[fold_ids == fold]
        )

    n_pos = labelled.labels.sum()
    n_neg = (1 - labelled.labels).sum()
    smoothed_labels = np.interp(
        labelled.labels, [0, 1], [1 / (n_neg + 2), (n_pos + 1) / (n_pos + 2)]
    )
    (slope,), intercept = _fit(
        WeightedSample(
            oof_log_odds[fold_ids >= 0, None], smoothed_labels, labelled.weights
        ),
        1.0,
    )
    if slope <= 0:
        return LinearModel(0 * model.slopes, base_log_odds(labelled.labels))
    return LinearModel(slope * model.slopes, slope * model.intercept + intercept)


def base_log_odds(labels: np.ndarray) -> float:
    """Return the prior log odds of the positive class, with add-one (Laplace) smoothing."""
    return float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))


def _fit(
    sample: WeightedSample, penalty: float, initial_model: LinearModel | None = None
) -> LinearModel:
    """Minimise the weighted log loss plus a ridge ``penalty`` using damped Newton steps."""
    design = np.column_stack([sample.measures, np.ones(len(sample.labels))])
    ridge = np.append(np.full(sample.measures.shape[1], penalty), 1e-4)

    def loss(candidate_coefs: np.ndarray) -> float:
        margins = design @ candidate_coefs
        log_losses = np.logaddexp(0, margins) - sample.labels * margins
        return sample.weights @ log_losses + ridge @ candidate_coefs**2 / 2

    coefs = np.append(*initial_model) if initial_model else np.zeros(len(ridge))
    for _ in range(50):
        predicted = probability(design @ coefs)
        gradient = (
            sample.weights * (predicted - sample.labels)
        ) @ design + ridge * coefs
        scaled = design * np.sqrt(sample.weights * predicted * (1 - predicted))[:, None]
        step = np.linalg.solve(scaled.T @ scaled + np.diag(ridge), gradient)
        if gradient @ step < 1e-3:
            break
        current_loss = loss(coefs)
        while loss(coefs - step) > current_loss:
            step /= 2
        coefs = coefs - step
    return LinearModel(coefs[:-1], float(coefs[-1]))
