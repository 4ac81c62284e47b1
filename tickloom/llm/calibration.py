"""Calibrate scores to positive-class (``good``) probabilities using Platt scaling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scores are binned to this precision and range, so at most 120,002 rows are used for fitting.
_DECIMALS, _SCORE_LIMIT = 3, 30.0

_NEWTON_STEPS = 50
_STEP_SIZES = 0.5 ** np.arange(20)


@dataclass(frozen=True)
class Calibration:
    """An increasing linear mapping from score to the log-odds of the positive class.

    A slope of zero means the examples were uninformative, in which case every row is accepted.
    """

    slope: float = 0.0
    intercept: float = 0.0

    def probability(self, score: Column) -> Column:
        """Return the positive-class probability for a score."""
        return 1 / (1 + F.exp(-(self.slope * score + self.intercept)))

    def accepts(self, score: Column) -> Column:
        """Return whether the positive-class probability for a score is at least 0.5."""
        return self.slope * score + self.intercept >= 0


def calibrate(holdout_df: DataFrame) -> Calibration:
    """Fit a calibration on all held-out rows with a ``score`` and a non-null boolean ``good`` label.

    Returns the accept-all default if a class is missing or positive rows do not score higher.
    """
    clipped_score = F.greatest(
        F.least("score", F.lit(_SCORE_LIMIT)), F.lit(-_SCORE_LIMIT)
    )
    bin_counts = (
        holdout_df.groupBy(F.round(clipped_score, _DECIMALS), "good").count().collect()
    )
    bins = sorted(row for row in bin_counts if row["good"] is not None)
    if len({row[0] for row in bins}) < 2 or len({row[1] for row in bins}) < 2:
        return Calibration()
    slope, intercept = _fit_platt_scaling(*map(np.array, zip(*bins)))
    return Calibration(float(slope), float(intercept)) if slope > 0 else Calibration()


def _fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on smoothed targets, keeping coefficients finite on separable data."""
    targets = np.where(
        labels, 1 - 1 / (counts[labels].sum() + 2), 1 / (counts[~labels].sum() + 2)
    )
    design = np.column_stack([scores, np.ones_like(scores)])

    def loss(coefs: np.ndarray) -> float:
        logits = design @ coefs
        return counts @ (np.logaddexp(0, logits) - targets * logits)

    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -design @ coefs))
        hessian = (design.T * counts * probs * (1 - probs)) @ design
        step = np.linalg.pinv(hessian) @ design.T @ (counts * (targets - probs))
        coefs = min((coefs + step_size * step for step_size in _STEP_SIZES), key=loss)
    return coefs
