"""Unregularised logistic regression that detects when no unique, finite estimate exists.

An optimiser with an iteration limit returns coefficients even for collinear or separable data.
Newton's method detects these cases: its steps shrink quickly only near a finite maximum. Each
iteration runs one aggregation over the distinct rows.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from fairlake.session import checkpoint

MAX_STEPS = 100
STEP_TOLERANCE = 1e-7
# Minimum allowed eigenvalue of the negative Hessian after scaling it to a unit diagonal.
CURVATURE_TOLERANCE = 1e-12


class LogisticFit(NamedTuple):
    """The intercept and one coefficient per feature, or None if no unique finite maximum exists."""

    coefficients: list[float] | None
    rows: int


class _LogLikelihood(NamedTuple):
    """Log-likelihood (``height``), gradient (``slope``) and negative Hessian (``curvature``)."""

    height: float
    slope: np.ndarray
    curvature: np.ndarray


def fit_logistic(df: DataFrame, features: Sequence[str], label_col: str) -> LogisticFit:
    """Fit the 0/1 ``label_col`` by maximum likelihood, dropping rows with missing ``features``.

    Raises ArithmeticError if the iteration limit is reached without converging or showing that no
    maximum exists.
    """
    is_positive = col(label_col) == 1
    distinct = df.dropna(subset=list(features)).groupBy(*features)
    distinct = distinct.agg(
        count_if(~is_positive).alias("_low"), count_if(is_positive).alias("_high")
    )
    distinct = checkpoint(distinct)
    ranges = (F.max(name).cast("double") - F.min(name) for name in features)
    negatives, positives, means, ranges = distinct.agg(
        F.sum("_low"), F.sum("_high"), array(*map(avg, features)), array(*ranges)
    ).first()
    if not (negatives and positives and all(ranges)):
        return LogisticFit(None, (negatives or 0) + (positives or 0))
    has_separation = partial(_has_separation, distinct, features)
    return LogisticFit(
        _maximize_likelihood(
            _build_log_likelihood(distinct, features), has_separation, means, ranges
        ),
        negatives + positives,
    )


def _has_separation(
    distinct: DataFrame,
    features: Sequence[str],
    direction: np.ndarray,
    centre: np.ndarray,
) -> bool:
    """Check for complete or quasi-complete separation of the classes along ``direction``."""
    intercept, *slopes = direction.tolist()
    terms = zip(features, centre.tolist(), slopes)
    margin = sum(
        ((col(name) - offset) * slope for name, offset, slope in terms), lit(intercept)
    )
    signed_margins = when(col("_high") > 0, margin), when(col("_low") > 0, -margin)
    min_margin, max_margin = distinct.agg(
        F.min(least(*signed_margins)), F.max(greatest(*signed_margins))
    ).first()
    return max_margin > 0 and min_margin >= -STEP_TOLERANCE * max_margin


def _build_log_likelihood(
    distinct: DataFrame, features: Sequence[str]
) -> Callable[[np.ndarray, np.ndarray], _LogLikelihood]:
    """Return the log-likelihood as a function of the coefficients and feature centring offsets."""
    num_params = len(features) + 1
    terms = [
        lit(1.0),
        *(col(name) - col("_centre")[i] for i, name in enumerate(features)),
    ]
    margin = sum(term * col("_point")[i] for i, term in enumerate(terms))
    # Compute each class probability separately so that neither rounds to 0 prematurely.
    log_normalizer = log1p(exp(-F.abs("_margin")))
    log_prob_pos = least(col("_margin"), lit(0.0)) - log_normalizer
    log_prob_neg = least(-col("_margin"), lit(0.0)) - log_normalizer
    negatives = col("_low")
    positives = col("_high")
    row_exprs = {
        "_height": positives * log_prob_pos + negatives * log_prob_neg,
        "_residual": positives * exp(log_prob_neg) - negatives * exp(log_prob_pos),
        "_weight": (negatives + positives) * exp(log_prob_neg + log_prob_pos),
    }
    upper_indices = np.triu_indices(num_params)
    agg_exprs = [
        F.sum("_height"),
        *(F.sum(col("_residual") * term) for term in terms),
        *(F.sum(col("_weight") * terms[i] * terms[j]) for i, j in zip(*upper_indices)),
    ]

    def log_likelihood(coefs: np.ndarray, centre: np.ndarray) -> _LogLikelihood:
        with_params_df = distinct.withColumns(
            {"_point": lit(coefs), "_centre": lit(centre)}
        )
        value, *derivatives = (
            with_params_df.withColumn("_margin", margin)
            .withColumns(row_exprs)
            .agg(*agg_exprs)
            .first()
        )
        neg_hessian = np.zeros((num_params, num_params))
        neg_hessian[upper_indices] = neg_hessian.T[upper_indices] = derivatives[
            num_params:
        ]
        return _LogLikelihood(value, np.array(derivatives[:num_params]), neg_hessian)

    return log_likelihood


def _maximize_likelihood(
    log_likelihood: Callable[[np.ndarray, np.ndarray], _LogLikelihood],
    has_separation: Callable[[np.ndarray, np.ndarray], bool],
    means: Sequence[float],
    ranges: Sequence[float],
) -> list[float] | None:
    centre = np.array(means)
    coef_scales = 1 / np.array([1.0, *ranges])
    coefs = np.zeros(len(coef_scales))
    step = np.zeros(len(coef_scales))
    objective = -math.inf
    for _ in range(MAX_STEPS):
        candidate = log_likelihood(coefs + step, centre)
        if candidate.height < objective - 1e-9 * abs(objective):
            step /= 2
            continue
        coefs, objective = coefs + step, candidate.height
        separates_all_rows = objective > math.log(0.5)
        step = None if separates_all_rows else _newton_step(candidate)
        if step is None:
            return None
        if np.all(np.abs(step) <= STEP_TOLERANCE * (np.abs(coefs) + coef_scales)):
            intercept, *slopes = (coefs + step).tolist()
            return [intercept - float(centre @ slopes), *slopes]
        # Recentre on the weighted mean so that outliers are not mistaken for collinearity.
        shift = candidate.curvature[0, 1:] / candidate.curvature[0, 0]
        centre = centre + shift
        coefs[0] += coefs[1:] @ shift
        step[0] += step[1:] @ shift
    if has_separation(step, centre):
        return None
    raise ArithmeticError(f"the fit did not settle in {MAX_STEPS} steps")


def _newton_step(likelihood: _LogLikelihood) -> np.ndarray | None:
    """Return the Newton step, or None if the Hessian is numerically singular."""
    scale = np.sqrt(np.diag(likelihood.curvature))
    if not np.all(scale > 0):
        return None
    scaled = likelihood.curvature / np.outer(scale, scale)
    if np.linalg.eigvalsh(scaled)[0] < CURVATURE_TOLERANCE:
        return None
    return np.linalg.solve(scaled, likelihood.slope / scale) / scale
