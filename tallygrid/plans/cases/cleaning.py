"""Detect and repair anomalies in cumulative totals: decreases, reporting backlogs and spikes."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    datediff,
    desc,
    explode,
    get,
    lag,
    lead,
    least,
    lit,
    pandas_udf,
    sequence,
    shiftright,
    sort_array,
    when,
)

from tallygrid.functions import floor_at
from tallygrid.functions.columns import sum_columns
from tallygrid.operators.reshape import with_columns_no_pushdown
from tallygrid.operators.wide import DayArrays
from tallygrid.operators.windows import entity_window, cumulative_window
from tallygrid.plans.cases.series import (
    DAYS_PER_WEEK,
    explode_daily_totals,
    read_series,
)

SERIES_KEY = ["county_fips", "feed"]

# Spike threshold in median absolute deviations (MAD) from the rolling median, and the minimum non-null window size.
SPIKE_DEVIATIONS = 6
MIN_WINDOW_OBSERVATIONS = 8


def county_daily_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per feed, county and day, with the daily increment both raw and floored at 0."""
    series = read_series(spark, data_dir)
    totals = series.history("totals")
    return series.by_day().select(
        "feed",
        "county_fips",
        "date",
        totals.now.alias("total"),
        totals.increment().alias("increment"),
        floor_at(totals.increment()).alias("floored_increment"),
    )


def counter_monotone_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply downward revisions retroactively, so that totals are non-decreasing and the latest total is unchanged."""
    return repair_decreasing_totals(read_series(spark, data_dir))


def repair_decreasing_totals(series: DayArrays) -> DataFrame:
    """Compute each day's repaired total as the minimum total reported on or after that day."""
    date_desc = desc("date")
    daily = explode_daily_totals(series).withColumns(
        {
            "repaired_total": F.min("total").over(
                cumulative_window(SERIES_KEY, date_desc)
            ),
            "previous_total": lead("total").over(entity_window(SERIES_KEY, date_desc)),
        }
    )
    repaired = col("repaired_total")
    # The previous day's repaired total is the lesser of its raw total and this repaired total, avoiding a second sort.
    previous_repaired = when(col("previous_total").isNull(), 0).otherwise(
        least("previous_total", repaired)
    )
    return daily.select(
        "feed",
        "county_fips",
        "date",
        "total",
        repaired,
        (col("total") - repaired).alias("removed"),
        (repaired - previous_repaired).alias("repaired_increment"),
    )


def counter_isotonic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic regression (the least-squares non-decreasing fit) to each cumulative series.

    Unlike `counter_monotone_repair`, this weights all days equally and preserves the sum of the series.
    """
    return fit_isotonic_totals(read_series(spark, data_dir))


def fit_isotonic_totals(series: DayArrays) -> DataFrame:
    """Return each non-null total with its `fitted_total`. Each series is one array, so the UDF needs no shuffle."""

    @pandas_udf("array<double>")
    def fit(totals: pd.Series) -> pd.Series:
        return totals.map(_pool_adjacent_violators)

    daily = explode_daily_totals(
        series.transform(lambda df: df.withColumn("fitted", fit("totals")))
    )
    return daily.select(
        "feed",
        "county_fips",
        "date",
        "total",
        series.history("fitted").now.alias("fitted_total"),
    )


def _pool_adjacent_violators(totals: np.ndarray) -> np.ndarray:
    """Merge adjacent decreasing blocks into their mean until the series is non-decreasing (PAVA). NaNs are preserved."""
    fitted = np.array(totals, dtype=float)
    is_observed = ~np.isnan(fitted)
    block_sums, block_sizes = [], []
    for value in fitted[is_observed].tolist():
        size = 1
        while block_sums and block_sums[-1] * size > value * block_sizes[-1]:
            value = value + block_sums.pop()
            size = size + block_sizes.pop()
        block_sums.append(value)
        block_sizes.append(size)
    fitted[is_observed] = np.repeat(np.divide(block_sums, block_sizes), block_sizes)
    return fitted


def backlog_dump_spreading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute each batch of cases that a county reports evenly over the days since its previous update."""
    return redistribute_backlogs(read_series(spark, data_dir, "cases"))


def redistribute_backlogs(series: DayArrays) -> DataFrame:
    """Return one row per day between a county's updates, with the change split evenly across those days.

    An update is a day on which the total changes, starting from the county's first case.
    """
    county_window = entity_window(["county_fips"], "date")
    total_changed = ~col("total").eqNullSafe(lag("total").over(county_window))
    has_had_cases = F.max("total").over(cumulative_window(["county_fips"], "date")) > 0
    updates = (
        explode_daily_totals(series)
        .withColumn("is_update", total_changed & has_had_cases)
        .filter("is_update")
    )
    spans = updates.select(
        "county_fips",
        col("date").alias("update_date"),
        datediff("date", lag("date").over(county_window)).alias("span_days"),
        (col("total") - lag("total").over(county_window)).alias("change"),
    )
    daily = spans.withColumn(
        "days_before", explode(sequence(lit(0), col("span_days") - 1))
    )
    return daily.select(
        "county_fips",
        date_sub("update_date", "days_before").alias("date"),
        "update_date",
        "span_days",
        (col("change") / col("span_days")).alias("spread_cases"),
    )


def case_spike_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the county-days whose change in cases is an outlier relative to the preceding and following week."""
    return find_spikes(read_series(spark, data_dir, "cases"))


def find_spikes(
    series: DayArrays, mad_threshold: float = SPIKE_DEVIATIONS
) -> DataFrame:
    """Detect outlying daily changes using a centered rolling median and MAD, which are both robust to spikes."""
    totals = series.history("totals")
    changes = [
        totals.change(ago=offset) for offset in range(-DAYS_PER_WEEK, DAYS_PER_WEEK + 1)
    ]
    daily = with_columns_no_pushdown(
        series.by_day(),
        {"increment": totals.change(), "nearby": _sorted_array(changes)},
    )
    window_changes = [col("nearby")[i] for i in range(len(changes))]
    with_counts = with_columns_no_pushdown(
        daily,
        {
            "known": sum_columns(
                change.isNotNull().cast("int") for change in window_changes
            )
        },
    )
    with_median = with_counts.withColumn("local_median", _median("nearby")).filter(
        col("known") >= MIN_WINDOW_OBSERVATIONS
    )

    # The MAD is effectively floored at 1, so most days can be filtered out before computing it.
    abs_deviation = F.abs(col("increment") - col("local_median"))
    candidates = with_median.filter(abs_deviation > mad_threshold)
    window_deviations = _sorted_array(
        [F.abs(change - col("local_median")) for change in window_changes]
    )
    return (
        with_columns_no_pushdown(candidates, {"distances": window_deviations})
        .withColumn("local_mad", _median("distances"))
        .filter(abs_deviation > mad_threshold * col("local_mad"))
        .select("county_fips", "date", "increment", "local_median", "local_mad")
    )


def _sorted_array(values: list[Column]) -> Column:
    """Return the values as an array sorted in descending order, with nulls last."""
    return sort_array(array(*values), asc=False)


def _median(array_column: str) -> Column:
    """Return the median of the first `known` elements of a sorted array."""
    return (
        get(array_column, shiftright(col("known") - 1, 1))
        + get(array_column, shiftright("known", 1))
    ) / 2
