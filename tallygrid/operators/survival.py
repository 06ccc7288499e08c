"""Survival curves and Cox regression over at-risk intervals (spells) in calendar time.

A spell is at risk over the interval (`start`, `end`], and ends in an `event` or is censored. This supports delayed
entry, right censoring and covariates that vary between spells. Individual spells are never exploded by date: they
are pre-aggregated by `start` and `end`, and only the aggregates are exploded over the dates they cover. The driver
collects one row per event date.
"""

from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, exp, explode, lit, stddev_pop, when

from tallygrid.functions.columns import sum_columns
from tallygrid.operators.regression import standardize
from tallygrid.workspace import stage

MAX_ITERATIONS = 60

# The fit has converged when the Newton step changes every standardized coefficient by less than this.
CONVERGENCE_TOLERANCE = 1e-9

# If the information matrix has an eigenvalue at or below this per event, the likelihood has no unique finite maximum.
CURVATURE_TOLERANCE = 1e-9


class CoxFit(NamedTuple):
    """The log hazard ratio and its standard error for each covariate."""

    coefficients: np.ndarray
    standard_errors: np.ndarray


class _Likelihood(NamedTuple):
    value: float
    gradient: np.ndarray
    information: np.ndarray
    events: int


def estimate_survival_curve(spells: DataFrame) -> DataFrame:
    """Return the `at_risk` and `events` counts and the Kaplan-Meier `survival` estimate for each spell end `date`."""
    risk_sets_df = _aggregate_risk_sets(spells, {"at_risk": lit(1)}, {"events": lit(1)})
    running_window = Window.partitionBy(lit(0)).orderBy("date")
    return risk_sets_df.withColumn(
        "survival", F.product(1 - col("events") / col("at_risk")).over(running_window)
    )


def fit_cox(spells: DataFrame, covariates: Sequence[str]) -> CoxFit | None:
    """Fit a Cox model by Newton's method, with Breslow's method for ties and one pass over the data per iteration.

    Return None if the partial likelihood has no unique finite maximum: there are no events, covariates are constant
    or collinear within risk sets, or a covariate perfectly separates events from non-events.
    """
    standardized_df = stage(
        standardize(spells, covariates, "scores").select(
            "start", "end", "event", "scores"
        )
    )
    beta = np.zeros(len(covariates))
    current = _partial_likelihood(standardized_df, beta)
    damping = 1.0
    for _ in range(MAX_ITERATIONS):
        if (
            np.linalg.eigvalsh(current.information)[0]
            <= CURVATURE_TOLERANCE * current.events
        ):
            return None
        step = np.linalg.solve(current.information, current.gradient)
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            stddevs = np.array(spells.agg(*map(stddev_pop, covariates)).first())
            return CoxFit(
                (beta + step) / stddevs,
                np.sqrt(np.diag(np.linalg.inv(current.information))) / stddevs,
            )
        candidate = _partial_likelihood(standardized_df, beta + damping * step)
        if np.isfinite(
            candidate.information
        ).all() and candidate.value >= current.value - 1e-10 * abs(current.value):
            beta = beta + damping * step
            current = candidate
            damping = 1.0
        else:
            damping /= 2
    return None


def _partial_likelihood(
    standardized_df: DataFrame, coefficients: np.ndarray
) -> _Likelihood:
    num_covariates = len(coefficients)
    terms = [lit(1.0), *(col("scores")[i] for i in range(num_covariates))]
    hazard = exp(
        sum_columns(
            term * float(coefficient)
            for term, coefficient in zip(terms[1:], coefficients)
        )
    )
    risk_terms = {
        f"risk_{i}_{j}": hazard * terms[i] * terms[j]
        for i, j in product(range(num_covariates + 1), repeat=2)
    }
    event_terms = {f"event_{i}": term for i, term in enumerate(terms)}
    risk_sets_df = (
        _aggregate_risk_sets(standardized_df, risk_terms, event_terms)
        .filter(col("event_0") > 0)
        .select(*risk_terms, *event_terms)
    )
    sums = np.array(risk_sets_df.collect()).reshape(
        -1, num_covariates + 2, num_covariates + 1
    )

    events = sums[:, -1, 0]
    covariate_sums = sums[:, -1, 1:].sum(axis=0)
    with np.errstate(all="ignore"):
        moments = sums[:, :-1] / sums[:, :1, :1]
        means = moments[:, 0, 1:]
        covariances = moments[:, 1:, 1:] - means[:, :, None] * means[:, None, :]
        log_likelihood = covariate_sums @ coefficients - events @ np.log(sums[:, 0, 0])
        return _Likelihood(
            log_likelihood,
            covariate_sums - events @ means,
            np.tensordot(events, covariances, 1),
            events.sum(),
        )


def _aggregate_risk_sets(
    spells: DataFrame,
    risk_terms: Mapping[str, Column],
    event_terms: Mapping[str, Column],
) -> DataFrame:
    """For each spell end `date`, sum `risk_terms` over the risk set and `event_terms` over that date's events."""
    intervals_df = spells.groupBy("start", "end").agg(
        *[F.sum(term).alias(name) for name, term in risk_terms.items()],
        *[
            F.sum(when(col("event"), term).otherwise(0)).alias(name)
            for name, term in event_terms.items()
        ],
    )
    is_end_date = col("end") == col("date")
    end_dates = intervals_df.agg(collect_set("end")).scalar()
    at_risk_dates = F.filter(
        "calendar", lambda date: (col("start") < date) & (date <= col("end"))
    )
    return (
        intervals_df.withColumn("calendar", end_dates)
        .withColumn("date", explode(at_risk_dates))
        .groupBy("date")
        .agg(
            *[F.sum(name).alias(name) for name in risk_terms],
            *[F.sum(when(is_end_date, col(name))).alias(name) for name in event_terms],
        )
    )
