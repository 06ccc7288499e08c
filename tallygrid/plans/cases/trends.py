"""County-level growth and trend metrics. Lagged values are array lookups, which avoids shuffling daily rows."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    covar_pop,
    datediff,
    dayofmonth,
    ln,
    trunc,
    var_pop,
    when,
)

from tallygrid.functions import History, floor_at, positive, ratio
from tallygrid.functions.columns import sum_columns
from tallygrid.operators.reshape import with_columns_no_pushdown, require_values
from tallygrid.operators.wide import DayArrays
from tallygrid.plans.cases.series import (
    DAYS_PER_WEEK,
    build_county_series,
    build_case_death_series,
    read_series,
    weekly_cases,
)
from tallygrid.plans.geography.counties import by_state_code
from tallygrid.plans.levels import START_DATE
from tallygrid.sources.tables import read_table

# Relative infectiousness of a case 1 to 7 days after it is reported.
GENERATION_WEIGHTS = (1, 2, 3, 4, 3, 2, 1)

DAYS_FROM_CASE_TO_DEATH = 14
MIN_POINTS_PER_FIT = 10


def county_excess_over_trailing(
    spark: SparkSession, data_dir: str, *, start: dt.date | None = START_DATE
) -> DataFrame:
    """Return the difference between each cumulative total and its mean over the previous seven days.

    The mean is 0 until seven earlier totals exist, and whenever one of them is missing.
    """
    series = build_county_series(
        read_table(spark, data_dir, "county_counts"), start=start
    )
    totals = series.history("totals")
    return series.by_day().select(
        "feed",
        "county_fips",
        "date",
        totals.now.alias("total"),
        totals.trailing_mean().alias("trailing_mean"),
        (col("total") - col("trailing_mean")).alias("excess"),
    )


def county_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's new cases per week ending Sunday, week-over-week growth and the total's doubling time."""
    return compute_weekly_growth(read_series(spark, data_dir, "cases"))


def compute_weekly_growth(series: DayArrays) -> DataFrame:
    """Compute growth metrics with one row per series and Sunday.

    `growth` is null unless the previous week's count is positive; `doubling_days` is null unless the total rose.
    """
    totals = series.history("totals")
    this_week = totals.change(DAYS_PER_WEEK)
    last_week = totals.change(DAYS_PER_WEEK, ago=DAYS_PER_WEEK)
    growth_factor = totals.now / positive(totals.back(DAYS_PER_WEEK))
    return series.by_day(series.sundays).select(
        "county_fips",
        col("date").alias("week_ending"),
        this_week.alias("weekly_cases"),
        (this_week / positive(last_week) - 1).alias("growth"),
        when(growth_factor > 1, DAYS_PER_WEEK * math.log(2) / ln(growth_factor)).alias(
            "doubling_days"
        ),
    )


def county_peak_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest peak dates of each county's weekly cases and deaths, and the lag between them."""
    return compute_peak_timing(
        build_case_death_series(read_table(spark, data_dir, "county_counts"))
    )


def compute_peak_timing(series: DayArrays) -> DataFrame:
    """Find peaks in `build_case_death_series` output without exploding the arrays.

    The peak is null for a series that never increases.
    """

    def weekly_changes(totals_col: str) -> Column:
        return History.at_each(
            totals_col, lambda history: history.change(DAYS_PER_WEEK)
        )

    def peak_value(counts_col: str) -> Column:
        return positive(array_max(counts_col))

    def peak_date(counts_col: str) -> Column:
        return series.date_of(
            array_position(counts_col, peak_value(counts_col)).cast("int") - 1
        )

    weekly_counts = with_columns_no_pushdown(
        series.frame,
        {"cases": weekly_changes("totals"), "deaths": weekly_changes("death_totals")},
    )
    peaks = weekly_counts.select(
        "county_fips",
        peak_date("cases").alias("peak_case_date"),
        peak_value("cases").alias("peak_cases"),
        peak_date("deaths").alias("peak_death_date"),
        peak_value("deaths").alias("peak_deaths"),
    )
    return peaks.withColumn("lag_days", datediff("peak_death_date", "peak_case_date"))


def lagged_fatality_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's ratio of deaths to cases two weeks earlier, using only counties that report both."""
    return compute_fatality_ratios(
        build_case_death_series(read_table(spark, data_dir, "county_counts"))
    )


def compute_fatality_ratios(
    series: DayArrays, lag_days: int = DAYS_FROM_CASE_TO_DEATH
) -> DataFrame:
    """Compute deaths, cases `lag_days` earlier and their ratio per state and date.

    `series` is the output of `build_case_death_series`.
    """
    measures = {
        "deaths": series.history("death_totals").now,
        "earlier_cases": series.history("totals").back(lag_days),
    }
    daily = series.transform(by_state_code).by_day().withColumns(measures)
    return (
        require_values(daily, ["state", *measures])
        .groupBy("state", "date")
        .agg(
            F.count("*").alias("counties"),
            *[F.sum(name).alias(name) for name in measures]
        )
        .withColumn("fatality_ratio", col("deaths") / positive("earlier_cases"))
    )


def county_reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's daily reproduction number: weekly new cases divided by weekly infection pressure."""
    return estimate_reproduction_numbers(read_series(spark, data_dir, "cases"))


def estimate_reproduction_numbers(
    series: DayArrays, generation_weights: tuple[int, ...] = GENERATION_WEIGHTS
) -> DataFrame:
    """Estimate the reproduction number per county and date.

    A day's infection pressure is the mean of the preceding days' new cases, weighted by `generation_weights`.
    Negative daily changes are floored at 0. Dates with a missing value in their lookback window are dropped.
    """
    incidence = History.at_each("totals", lambda history: floor_at(history.change()))
    daily = series.transform(
        lambda counties: counties.withColumn("incidence", incidence)
    ).by_day()

    # Weekly pressure is linear in daily cases, so convolution reduces its seven overlapping sums to one weight per lag.
    weights = np.convolve([1] * DAYS_PER_WEEK, [0, *generation_weights]).tolist()
    lagged_cases = [
        series.history("incidence").back(lag) for lag in range(len(weights))
    ]
    weekly_sums = {
        "week_cases": sum_columns(lagged_cases[:DAYS_PER_WEEK]),
        "week_pressure": sum_columns(
            weight * count for weight, count in zip(weights, lagged_cases)
        )
        / sum(generation_weights),
    }
    complete_windows = require_values(
        with_columns_no_pushdown(daily, weekly_sums), ["week_pressure"]
    )
    return complete_windows.select(
        "county_fips",
        "date",
        *weekly_sums,
        ratio("week_cases", "week_pressure").alias("reproduction_number")
    )


def county_growth_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exponential growth rate of weekly cases for each county and month."""
    return fit_monthly_growth(read_series(spark, data_dir, "cases"))


def fit_monthly_growth(series: DayArrays) -> DataFrame:
    """Fit a least-squares regression of log weekly cases on day of month for each county and month.

    A fit requires at least `MIN_POINTS_PER_FIT` days with positive weekly cases.
    """
    points = (
        weekly_cases(series)
        .filter(col("weekly_cases") > 0)
        .withColumns(
            {
                "month": trunc("date", "month"),
                "x": dayofmonth("date"),
                "y": ln("weekly_cases"),
            }
        )
    )
    has_variance = F.min("weekly_cases") < F.max("weekly_cases")
    slope = when(has_variance, ratio(covar_pop("x", "y"), var_pop("x"))).otherwise(0.0)
    fits = points.groupBy("county_fips", "month").agg(
        F.count("*").cast("int").alias("points"),
        slope.alias("daily_growth"),
        (avg("y") - slope * avg("x")).alias("intercept"),
        when(has_variance, ratio(slope * covar_pop("x", "y"), var_pop("y"))).alias(
            "r_squared"
        ),
    )
    return fits.filter(col("points") >= MIN_POINTS_PER_FIT)
