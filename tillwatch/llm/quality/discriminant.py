"""Regularised quadratic discriminant analysis for binary classification (Friedman, 1989)."""

from dataclasses import dataclass

import numpy as np

# Variance floor for the shrinkage target, so features that are constant in training still get a nonzero variance.
MIN_VARIANCE = 0.01


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. Its inverse Cholesky factor is computed once and serialised with the model."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        """Factorise ``covariance`` and combine its determinant with ``prior`` to get the class's log weight."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Compute each row's prior-weighted log density from its Mahalanobis distance, up to a shared constant."""
        return (
            self.log_weight
            - np.square((features - self.mean) @ self.inverse_factor.T).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """A binary classifier with one Gaussian each for labels 0 and 1."""

    negative: Gaussian
    positive: Gaussian

    @classmethod
    def from_moments(
        cls, class_moments: np.ndarray, shrinkage: float
    ) -> "QuadraticDiscriminant":
        """Fit the model from the per-class sums of :func:`compute_moments`.

        Each class is smoothed with one pseudo-observation of the overall moments, so an empty class is still defined.
        Its covariance is then shrunk towards the overall feature variances by the fraction ``shrinkage``.
        """
        if not 0 < shrinkage <= 1:
            raise ValueError(f"Shrinkage is above 0 and at most 1, not {shrinkage}.")
        total_moments = class_moments.sum(axis=0)
        num_rows = total_moments[0, 0]
        mean_moments = (
            total_moments / num_rows if num_rows else np.eye(len(total_moments))
        )
        target = np.diag(
            np.maximum(_mean_and_covariance(mean_moments)[1].diagonal(), MIN_VARIANCE)
        )

        def fit_class(moments: np.ndarray) -> Gaussian:
            mean, covariance = _mean_and_covariance(moments + mean_moments)
            return Gaussian.of(
                mean,
                (1 - shrinkage) * covariance + shrinkage * target,
                (moments[0, 0] + 1) / (num_rows + 2),
            )

        return cls(*map(fit_class, class_moments))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 versus label 0 for each row."""
        return self.positive.log_density(features) - self.negative.log_density(features)


def compute_moments(features: np.ndarray) -> np.ndarray:
    """Return the row count, feature sums and cross-product sums as one matrix that is additive across partitions."""
    augmented = np.hstack([np.ones((len(features), 1)), features])
    return augmented.T @ augmented


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
