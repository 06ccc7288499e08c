"""Estimate excess cases after a county reopened, using a synthetic control of counties still in lockdown."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    lit,
    ln,
    log1p,
    sort_array,
    struct,
    when,
)

from tallygrid.functions import floor_at, pad_code, per_capita, week_end
from tallygrid.operators.joins import attach_dimension, require_dimension
from tallygrid.operators.nearest import find_nearest_neighbors
from tallygrid.operators.regression import standardize
from tallygrid.operators.reshape import with_columns_no_pushdown, require_values
from tallygrid.operators.wide import DayArrays
from tallygrid.plans.cases.series import DAYS_PER_WEEK, read_series_with_population
from tallygrid.plans.geography.names import resolve_names
from tallygrid.plans.levels import Levels
from tallygrid.plans.mobility.panels import get_latest_by_place
from tallygrid.sources.schemas import WORKPLACES_COLUMN
from tallygrid.sources.tables import read_tables
from tallygrid.workspace import checkpoint

# A county counts as locked down if its workplace mobility fell to LOCKDOWN_THRESHOLD or lower. It has
# rebounded once it has recovered REBOUND_SHARE of the drop.
LOCKDOWN_THRESHOLD = -10
REBOUND_SHARE = 1 / 3

WEEKS_BEFORE = 3
WEEKS_AFTER = 4
NUM_DONORS = 10

# Ridge penalty that shrinks donor weights toward uniform, so the control does not overfit one or two noisy donors.
WEIGHT_PENALTY = 0.5


def reopening_effect_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each county's excess cases in the four weeks after its workplace mobility rebounded.

    The county is compared with a synthetic control (Abadie, Diamond and Hainmueller, 2010): a weighted average
    of similar counties that stayed in lockdown throughout those weeks. `prior_gap_per_100k` is the weekly
    difference between the two before the rebound; a larger gap means a less reliable estimate. Counties
    choose when to reopen, so this measures association, not causation.

    Returns one row per county that rebounded. `status` is `estimated`, or the reason the estimate is null:
    `too_recent` (under four weeks of follow-up), `no_figures` (missing demographic or case data) or `no_donors`.
    """
    reports, states, counties, census = read_tables(
        spark,
        data_dir,
        "mobility_reports",
        "state_codes",
        "county_codes",
        "county_demographics",
    )
    rebounds = resolve_names(
        find_rebound_weeks(Levels.split(get_latest_by_place(reports)).county),
        states,
        counties,
    )
    rebound_dates = checkpoint(
        rebounds.select(
            col("fips").alias("county_fips"), "rebound_week", "home_through"
        )
    )
    covariates = census.select(
        col("id").alias("county_fips"), "poverty", "income_per_cap"
    )
    series = read_series_with_population(spark, data_dir).transform(
        attach_dimension, covariates, ["county_fips"]
    )
    return estimate_rebound_effects(rebound_dates, series)


def find_rebound_weeks(daily_mobility: DataFrame) -> DataFrame:
    """Return the `rebound_week`, if any, and last lockdown week of each locked-down `place`, as week-ending Sundays."""
    valid_df = require_values(daily_mobility, [WORKPLACES_COLUMN]).repartition("place")
    weekly = valid_df.groupBy("place", week_end("date").alias("week")).agg(
        avg(WORKPLACES_COLUMN).alias("level")
    )
    with_trough = weekly.withColumn(
        "trough", F.min(struct("level", "week")).over(Window.partitionBy("place"))
    )
    recovered = (col("week") > col("trough.week")) & (
        col("level") >= (1 - REBOUND_SHARE) * col("trough.level")
    )
    rebound = F.min(when(recovered, col("week")))
    return (
        with_trough.filter(col("trough.level") <= LOCKDOWN_THRESHOLD)
        .groupBy("place")
        .agg(
            rebound.alias("rebound_week"),
            coalesce(date_sub(rebound, DAYS_PER_WEEK), F.max("week")).alias(
                "home_through"
            ),
        )
    )


def estimate_rebound_effects(rebound_dates: DataFrame, series: DayArrays) -> DataFrame:
    """Estimate excess cases for each county in `rebound_dates` that has a `rebound_week`.

    A county's expected rate is its synthetic control's rate plus the pre-rebound gap between the two.
    """

    @arrow_udf("struct<before: double, after: double>")
    def synthetic_control_udf(points: pa.Array, donor_lists: pa.Array) -> pa.Array:
        rates = [
            _build_synthetic_control(point.values, donors.values)
            for point, donors in zip(points, donor_lists)
        ]
        return pa.array(
            rates, pa.struct({"before": pa.float64(), "after": pa.float64()})
        )

    candidates = checkpoint(
        _build_candidates(
            series.transform(require_dimension, rebound_dates, ["county_fips"])
        )
    )
    treated = require_values(rebound_dates, ["rebound_week"]).select(
        col("county_fips").alias("id"), "rebound_week"
    )
    with_features = attach_dimension(treated, candidates.filter("rebounds"), ["id"])
    with_control = attach_dimension(
        with_features, _select_donors(candidates), ["id"]
    ).withColumn("blend", synthetic_control_udf("point", "donors"))
    status = (
        when(
            date_add("rebound_week", DAYS_PER_WEEK * WEEKS_AFTER)
            > lit(series.dates[-1]),
            "too_recent",
        )
        .when(col("point").isNull(), "no_figures")
        .when(col("donors").isNull(), "no_donors")
        .otherwise("estimated")
    )
    prior_gap = col("before") - col("blend.before")
    expected = (
        floor_at(col("blend.after") + prior_gap)
        * WEEKS_AFTER
        * col("population")
        / 100_000
    )
    return with_control.select(
        pad_code("id").alias("fips"),
        "rebound_week",
        status.alias("status"),
        coalesce(array_size("donors"), lit(0)).alias("donors"),
        "observed_cases",
        expected.alias("expected_cases"),
        (col("observed_cases") - expected).alias("extra_cases"),
        per_capita(col("observed_cases") - expected, "population").alias(
            "extra_per_100k"
        ),
        prior_gap.alias("prior_gap_per_100k"),
    )


def _build_candidates(series: DayArrays) -> DataFrame:
    """Return weekly case rates per Sunday and county that either `rebounds` then or stays in lockdown through follow-up.

    `point` is a standardized feature vector of population size, poverty, income and case rates up to that Sunday.
    """
    is_rebound_week = col("rebound_week").eqNullSafe(col("date"))
    horizon = date_add("date", DAYS_PER_WEEK * WEEKS_AFTER)
    sundays = series.by_day(series.sundays).filter(horizon <= lit(series.dates[-1]))
    eligible = sundays.filter(is_rebound_week | (col("home_through") >= horizon))

    totals = series.history("totals")
    lagged_cases = [
        totals.settled_change(DAYS_PER_WEEK, ago=DAYS_PER_WEEK * i)
        for i in range(WEEKS_BEFORE)
    ]
    rates = {
        f"rate_{i}": log1p(per_capita(cases, "population"))
        for i, cases in enumerate(lagged_cases)
    }
    metrics = {
        "before": per_capita(
            totals.settled_change(DAYS_PER_WEEK * WEEKS_BEFORE), "population"
        )
        / WEEKS_BEFORE,
        "observed_cases": totals.settled_change(
            DAYS_PER_WEEK * WEEKS_AFTER, ago=-DAYS_PER_WEEK * WEEKS_AFTER
        ),
        "size": ln("population"),
        **rates,
    }
    with_metrics = checkpoint(
        require_values(with_columns_no_pushdown(eligible, metrics), list(metrics)).drop(
            "totals"
        )
    )
    return standardize(
        with_metrics, ["size", "poverty", "income_per_cap", *rates], "point"
    ).select(
        col("date").alias("week"),
        col("county_fips").alias("id"),
        is_rebound_week.alias("rebounds"),
        "point",
        "population",
        "observed_cases",
        "before",
        (per_capita("observed_cases", "population") / WEEKS_AFTER).alias("after"),
    )


def _select_donors(candidates: DataFrame) -> DataFrame:
    """Select each rebounding county's nearest `donors` among the counties still in lockdown after the same Sunday."""
    matches = find_nearest_neighbors(
        candidates, NUM_DONORS, ["week"], seeks=col("rebounds"), serves=~col("rebounds")
    )
    donor = struct("id", "point", "before", "after")
    donor_lookup = candidates.select(
        "week", col("id").alias("neighbor"), donor.alias("donor")
    )
    matched_donors = matches.join(donor_lookup, ["week", "neighbor"])
    return matched_donors.groupBy("id").agg(
        sort_array(collect_list("donor")).alias("donors")
    )


def _fit_donor_weights(feature_diffs: np.ndarray) -> np.ndarray:
    """Fit non-negative weights summing to 1 that bring the weighted `feature_diffs` (a row per donor) close to zero."""
    weights = np.zeros(len(feature_diffs))
    active = np.arange(len(feature_diffs))
    while True:
        solution = np.linalg.solve(
            feature_diffs[active] @ feature_diffs[active].T
            + WEIGHT_PENALTY * np.eye(len(active)),
            np.ones(len(active)),
        )
        if solution.min() >= 0:
            weights[active] = solution / solution.sum()
            return weights
        active = np.delete(active, solution.argmin())


def _build_synthetic_control(
    point: pa.Array | None, donors: pa.StructArray | None
) -> tuple:
    if donors is None:
        return None, None
    weights = _fit_donor_weights(
        donors.field("point").flatten().to_numpy().reshape(len(donors), -1)
        - point.to_numpy()
    )
    return tuple(
        weights
        @ np.column_stack(
            [donors.field(name).to_numpy() for name in ("before", "after")]
        )
    )
