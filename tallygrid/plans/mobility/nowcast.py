"""Nowcast county mobility for days that are missing from the feed because of reporting lag or gaps."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    col,
    count,
    inline,
    lit,
    size,
    sqrt,
    unix_date,
)

from tallygrid.functions import pad_code
from tallygrid.operators.kalman import (
    fit_local_level,
    collect_series,
    estimate_latest_levels,
    smooth_levels,
)
from tallygrid.operators.reshape import with_columns_no_pushdown, split_by_depth
from tallygrid.plans.geography.names import resolve_names
from tallygrid.plans.levels import START_DATE
from tallygrid.plans.mobility.panels import get_latest_by_place
from tallygrid.plans.mobility.reports import PLACE_COLUMNS, overall_index
from tallygrid.session import run_concurrently
from tallygrid.sources.sinks import write_report
from tallygrid.sources.tables import read_tables
from tallygrid.workspace import resolve_output_folder, stage

# The last date in the case feed, which the mobility feed lags behind.
END_DATE = dt.date(2020, 7, 31)

HELD_OUT_DAYS = 7

# Half-width of a 95% interval, in standard deviations.
_Z_95 = 1.96


def mobility_tail_nowcast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: dt.date | None = START_DATE,
    end: dt.date | None = END_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate each county's overall mobility and its variance for every day through `end`.

    The published table imputes a missing day with the county's all-time mean, which ignores its current level.
    This job uses a local level model (a random walk with observation noise), with both variances shared across
    counties. After a county's last report the estimate stays constant while its variance grows. Reports after
    `end` extend the output, and counties with no reports have no rows.

    `nowcast_errors` compares both imputation methods on each county's last week, which is held out from that fit.
    """
    reports, states, counties = read_tables(
        spark, data_dir, "mobility_reports", "state_codes", "county_codes"
    )
    series = stage(build_county_index_series(reports, states, counties, start))
    out_dir = resolve_output_folder(spark, out_dir, "mobility_tail_nowcast")
    jobs = [
        fit_local_level,
        lambda df: write_report(compute_held_out_errors(df), out_dir, "nowcast_errors"),
    ]
    model, _ = run_concurrently(spark, lambda job: job(series), jobs)
    variances = {name: lit(value) for name, value in model._asdict().items()}
    return smooth_levels(series, model, start, end).withColumns(variances)


def build_county_index_series(
    reports: DataFrame, states: DataFrame, counties: DataFrame, start: dt.date | None
) -> DataFrame:
    """Collect each county's unsmoothed overall index into one row. Names are resolved last, once per place."""
    _, _, county_reports = split_by_depth(reports, PLACE_COLUMNS)
    place_series = collect_series(
        get_latest_by_place(county_reports, start, index=overall_index()),
        ["place"],
        "date",
        "index",
    )
    return resolve_names(place_series, states, counties).select(
        pad_code("fips").alias("fips"), "cells"
    )


def compute_held_out_errors(
    series: DataFrame, holdout_days: int = HELD_OUT_DAYS
) -> DataFrame:
    """Backtest the model on the last `holdout_days` of each series, skipping series with no earlier training data.

    Returns one row with the mean absolute errors of the smoother and of the series-mean baseline, and the coverage
    of the 95% interval.
    """
    split_columns = {
        "cells": F.filter("cells", lambda cell: cell["period"] <= col("cut")),
        "held_out": F.filter("cells", lambda cell: cell["period"] > col("cut")),
    }
    with_cutoff = with_columns_no_pushdown(
        series, {"cut": array_max("cells.period") - holdout_days}
    )
    split_series = stage(
        with_cutoff.filter(array_min("cells.period") <= col("cut")).withColumns(
            split_columns
        )
    )
    model = fit_local_level(split_series)

    train_mean = aggregate(
        "cells.value", lit(0.0), lambda acc, value: acc + value
    ) / size("cells")
    predictions = estimate_latest_levels(
        split_series.withColumn("own_mean", train_mean), model
    ).select("*", inline("held_out"))
    abs_error = F.abs(col("value") - col("estimate"))
    forecast_variance = (
        col("variance")
        + (col("period") - unix_date("date")) * model.step_variance
        + model.noise_variance
    )
    return predictions.agg(
        count("*").alias("held_out_days"),
        avg(abs_error).alias("nowcast_error"),
        avg(F.abs(col("value") - col("own_mean"))).alias("county_mean_error"),
        avg((abs_error <= _Z_95 * sqrt(forecast_variance)).cast("int")).alias(
            "within_95_percent_interval"
        ),
    )
