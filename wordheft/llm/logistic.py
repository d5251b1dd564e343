"""Logistic regression on a bounded sample, with cross-validated probability calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_FOLDS = 4
_MAX_NEWTON_STEPS = 30
# Clip features to this many standard deviations so that outliers do not get extreme scores.
_FEATURE_RANGE = 8


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with the logistic function."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class Examples:
    """A feature matrix with a binary label and a sample weight for each row."""

    features: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def __getitem__(self, rows: np.ndarray | slice) -> Examples:
        return Examples(self.features[rows], self.labels[rows], self.weights[rows])

    def __add__(self, other: Examples) -> Examples:
        return Examples(
            *map(np.concatenate, zip(vars(self).values(), vars(other).values()))
        )

    def seen_as(self, *columns: np.ndarray) -> Examples:
        """Return examples with the same labels and weights, using ``columns`` as the features."""
        return Examples(np.column_stack(columns), self.labels, self.weights)


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression on standardized features. The last coefficient is the intercept."""

    means: np.ndarray
    deviations: np.ndarray
    coefficients: np.ndarray

    @classmethod
    def fit(cls, examples: Examples, ridge: float = 1.0) -> LogisticModel:
        """Minimize weighted log loss plus the L2 penalty ``ridge / 2 * ||w||^2`` by Newton's method."""
        n_samples, n_features = examples.features.shape
        means = examples.features.sum(axis=0, dtype=float) / max(n_samples, 1)
        stddevs = np.sqrt(
            ((examples.features - means) ** 2).sum(axis=0) / max(n_samples, 1)
        )
        model = cls(means, np.maximum(stddevs, 0.02), np.zeros(n_features + 1))
        design_matrix = model._design(examples.features)
        penalty = np.append(np.full(n_features, ridge), 0.01)
        for _ in range(_MAX_NEWTON_STEPS):
            probs = sigmoid(design_matrix @ model.coefficients)
            gradient = (examples.weights * (probs - examples.labels)) @ design_matrix
            hessian = (
                design_matrix.T * (examples.weights * probs * (1 - probs))
            ) @ design_matrix
            gradient += penalty * model.coefficients
            step = np.linalg.solve(hessian + np.diag(penalty), gradient)
            model.coefficients[:] -= step / max(np.abs(step).max() / 2, 1)
            if np.abs(step).max() < 1e-3:
                break
        return model

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row."""
        return (self._design(features) * self.coefficients).sum(axis=1)

    def _design(self, features: np.ndarray) -> np.ndarray:
        standardized = ((features - self.means) / self.deviations).clip(
            -_FEATURE_RANGE, _FEATURE_RANGE
        )
        return np.column_stack((standardized, np.ones(len(features))))


@dataclass(frozen=True)
class CalibratedModel:
    """A logistic model calibrated by Platt scaling on held-out ground-truth labels."""

    model: LogisticModel
    scaling: LogisticModel

    @classmethod
    def fit(
        cls, labeled: Examples, pseudo_labeled: Examples
    ) -> tuple[CalibratedModel, np.ndarray]:
        """Train on both datasets, but calibrate on ``labeled`` only.

        Returns the model and the calibrated out-of-fold log-odds for each labeled row.
        """
        fold_ids = np.arange(len(labeled.labels)) % _NUM_FOLDS
        oof_log_odds = np.zeros(len(fold_ids))
        for fold in range(_NUM_FOLDS):
            model = LogisticModel.fit(labeled[fold_ids != fold] + pseudo_labeled)
            oof_log_odds[fold_ids == fold] = model.log_odds(
                labeled.features[fold_ids == fold]
            )
        calibrator = LogisticModel.fit(labeled.seen_as(oof_log_odds), ridge=0.1)
        return cls(
            LogisticModel.fit(labeled + pseudo_labeled), calibrator
        ), calibrator.log_odds(oof_log_odds[:, None])

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log-odds of the positive class for each row."""
        return self.scaling.log_odds(self.model.log_odds(features)[:, None])
