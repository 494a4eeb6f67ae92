"""Stratified Cox regression with time-varying covariates, fitted by Newton's method.

The likelihood needs sums over the risk set on each event day. Instead of exploding at-risk intervals into days,
each interval is decomposed into a few dyadic ranges (aligned ranges of 1, 2, 4, ... days), and each event day sums
the ranges that contain it. All sums use partial aggregation, so a stratum may be of any size, and only one row of
totals is collected per iteration.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint

from gleanery.sources.folders import scratch_table

_MAX_ITERATIONS = 60
_TOLERANCE = 1e-7
# Observed information below this fraction of the covariates' second moments is rounding noise.
_MIN_INFORMATION = 1e-12
# Risk scores are summed in log-scale buckets of this width to avoid overflow with arbitrarily large coefficients.
_BAND = 100
_RANGE_KEYS = ["stratum", "level", "slot"]


@dataclass(frozen=True)
class CoxFit:
    """The log hazard ratio and its standard error for each covariate."""

    coefficients: list[float]
    std_errors: list[float]


def fit_cox(intervals: DataFrame, covariates: Sequence[str]) -> CoxFit | None:
    """Maximise the partial likelihood, using Breslow's method for ties. Return None without a unique finite maximum.

    Each row of ``intervals`` is at risk in its ``stratum`` from ``first_day`` (at least 1) to ``last_day``, with
    constant values in the ``covariates`` columns. ``has_ended`` indicates whether the event occurred on ``last_day``.
    """
    mean_exprs = (
        f"avg({covariate}) FILTER (WHERE has_ended)" for covariate in covariates
    )
    n_events, last_day, *means = intervals.selectExpr(
        "count_if(has_ended)", "max(last_day)", *mean_exprs
    ).first()
    if not n_events:
        return None
    # After centring on their mean, the covariates of the event rows sum to zero and drop out of the likelihood.
    centred = intervals.withColumns(
        {covariate: col(covariate) - mean for covariate, mean in zip(covariates, means)}
    )
    risk_ranges, event_ranges = _build_risk_and_event_ranges(
        centred, covariates, (last_day + 1).bit_length()
    )

    coefficients = np.zeros(len(covariates))
    step = np.zeros(len(covariates))
    best_loglik = -np.inf
    for _ in range(_MAX_ITERATIONS):
        loglik, gradient, information, second_moments = _evaluate_likelihood(
            risk_ranges, event_ranges, covariates, coefficients + step
        )
        if loglik < best_loglik - _TOLERANCE * (1 + abs(best_loglik)):
            step /= 2
            continue
        scales = np.sqrt(second_moments + _MIN_INFORMATION * n_events)
        if (
            np.linalg.eigvalsh(information / np.outer(scales, scales))[0]
            < _MIN_INFORMATION
        ):
            return None
        coefficients = coefficients + step
        best_loglik = loglik
        covariance = np.linalg.inv(information)
        step = covariance @ gradient
        if np.all(np.abs(step) <= _TOLERANCE * (1 + np.abs(coefficients))):
            return CoxFit(
                (coefficients + step).tolist(), np.sqrt(np.diag(covariance)).tolist()
            )
    return None


def _build_risk_and_event_ranges(
    intervals: DataFrame, covariates: Sequence[str], n_levels: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ranges covering each interval and those containing each event day. Each spans 2 ** level days."""
    levels = f"explode(sequence(0, {n_levels - 1})) AS level"
    bounds = intervals.selectExpr("*", levels).selectExpr(
        "*",
        "shiftright(first_day - 1, level) + 1 AS low",
        "shiftright(last_day + 1, level) AS high",
    )
    # Ranges in [low, high) lie within the interval. Sibling pairs are covered at the next level.
    unpaired = (
        "stack(2, IF(low % 2 = 1, low, NULL), IF(high % 2 = 1, high - 1, NULL)) AS slot"
    )
    risk_ranges = (
        bounds.filter("low < high")
        .selectExpr("stratum", "level", unpaired, *covariates)
        .filter("slot IS NOT NULL")
    )
    event_days = (
        intervals.filter("has_ended")
        .groupBy("stratum", "last_day")
        .agg(F.expr("count(*) AS n_ended"))
    )
    event_ranges = event_days.selectExpr("*", levels).selectExpr(
        "*", "shiftright(last_day, level) AS slot"
    )
    return scratch_table(
        risk_ranges.groupBy(*_RANGE_KEYS, *covariates).agg(
            F.expr("count(*) AS n_spells")
        )
    ), scratch_table(event_ranges)


def _evaluate_likelihood(
    risk_ranges: DataFrame,
    event_ranges: DataFrame,
    covariates: Sequence[str],
    coefficients: np.ndarray,
) -> tuple:
    """Return the log likelihood, its gradient, the observed information and the covariates' second moments."""
    pairs = list(combinations_with_replacement(range(len(covariates)), 2))
    moments = {
        "risk": "1",
        **{f"first_{i}": covariate for i, covariate in enumerate(covariates)},
        **{f"second_{i}_{j}": f"{covariates[i]} * {covariates[j]}" for i, j in pairs},
    }
    log_risk = sum(
        col(covariate) * coefficient
        for covariate, coefficient in zip(covariates, coefficients.tolist())
    )
    range_sums = (
        risk_ranges.withColumns(
            {"log_risk": log_risk, "band": rint(log_risk / _BAND) * _BAND}
        )
        .groupBy(*_RANGE_KEYS, "band")
        .agg(
            *(
                F.expr(f"sum(n_spells * exp(log_risk - band) * {value}) AS {name}")
                for name, value in moments.items()
            )
        )
    )
    risk_set_sums = (
        range_sums.join(event_ranges, _RANGE_KEYS)
        .selectExpr("*", "max(band) OVER (PARTITION BY stratum, last_day) AS top")
        .groupBy("stratum", "last_day", "n_ended", "top")
        .agg(*(F.expr(f"sum({name} * exp(band - top)) AS {name}") for name in moments))
    )
    loglik, gradient, covariances, second_moments = risk_set_sums.selectExpr(
        "-sum(n_ended * (top + ln(risk)))",
        _build_event_weighted_sums_sql(
            f"-first_{i} / risk" for i in range(len(covariates))
        ),
        _build_event_weighted_sums_sql(
            f"second_{i}_{j} / risk - (first_{i} / risk) * (first_{j} / risk)"
            for i, j in pairs
        ),
        _build_event_weighted_sums_sql(
            f"second_{i}_{i} / risk" for i in range(len(covariates))
        ),
    ).first()
    information = np.zeros((len(covariates), len(covariates)))
    for (i, j), covariance in zip(pairs, covariances):
        information[i, j] = information[j, i] = covariance
    return loglik, np.array(gradient), information, np.array(second_moments)


def _build_event_weighted_sums_sql(exprs) -> str:
    return f"array({', '.join(f'sum(n_ended * ({expr}))' for expr in exprs)})"
