"""Forecast next week's cases per county and backtest the model."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
)

from tallygrid.functions import History, floor_at
from tallygrid.operators.joins import attach_dimension
from tallygrid.operators.regression import fit_least_squares, predict_linear
from tallygrid.operators.reshape import require_values
from tallygrid.operators.wide import DayArrays
from tallygrid.plans.cases.series import DAYS_PER_WEEK, read_series
from tallygrid.sources.sinks import write_report
from tallygrid.workspace import checkpoint, resolve_output_folder

# Default forecast origin dates.
FORECAST_ORIGINS = (
    dt.date(2020, 6, 12),
    dt.date(2020, 6, 26),
    dt.date(2020, 7, 10),
    dt.date(2020, 7, 24),
)

TRAINING_WEEKS = 2
FEATURES = ("last_step", "earlier_step")
RIDGE_PENALTY = 0.01


def case_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    origins: Sequence[dt.date] = FORECAST_ORIGINS,
    out_dir: str | None = None
) -> DataFrame:
    """Return each county's predicted, actual and baseline cases for the week after each origin.

    The naive baseline repeats the previous week. The mean absolute errors of the model and the baseline are written
    to `forecast_errors`, one row per origin.
    """
    forecasts = checkpoint(
        forecast_weekly_cases(read_series(spark, data_dir, "cases"), origins)
    )
    eval_df = require_values(forecasts, ["actual_cases", "baseline_cases"])
    errors = eval_df.groupBy("origin_date").agg(
        count("*").alias("counties"),
        avg(F.abs(col("predicted_cases") - col("actual_cases"))).alias("model_error"),
        avg(F.abs(col("baseline_cases") - col("actual_cases"))).alias("baseline_error"),
    )
    write_report(
        errors,
        resolve_output_folder(spark, out_dir, "case_forecast_backtest"),
        "forecast_errors",
    )
    return forecasts


def forecast_weekly_cases(series: DayArrays, origins: Sequence[dt.date]) -> DataFrame:
    """Return one forecast per county and origin, from a pooled model trained only on data up to that origin.

    The model regresses the week-over-week difference in cases on its two lags. It trains on only the latest two
    weeks, because epidemic trends reverse. Counts are square-root transformed to stabilize the variance across
    small and large counties. There is one small model per origin, so broadcasting them is safe.
    """
    weekly_history = checkpoint(_build_weekly_history(series, origins))
    models = fit_least_squares(
        _build_training_examples(weekly_history),
        ["origin_date"],
        FEATURES,
        "next_step",
        RIDGE_PENALTY,
    )

    features_df = weekly_history.withColumns(
        {
            name: coalesce(_weekly_diff(lag), lit(0.0))
            for lag, name in enumerate(FEATURES)
        }
    )
    latest_sqrt_cases = coalesce(get(array_compact("roots"), 0), lit(0.0))
    predicted_cases = (
        floor_at(latest_sqrt_cases + coalesce(predict_linear(FEATURES), lit(0.0))) ** 2
    )
    predictions = attach_dimension(
        features_df, broadcast(models), ["origin_date"]
    ).withColumn("predicted_cases", predicted_cases)
    return predictions.select(
        "county_fips",
        "origin_date",
        "actual_cases",
        "baseline_cases",
        "predicted_cases",
    )


def _build_weekly_history(series: DayArrays, origins: Sequence[dt.date]) -> DataFrame:
    """Return the actual cases, baseline and `roots` (square roots of weekly cases, newest first) per county and origin."""
    week_ends = sequence(
        "day",
        col("day") - DAYS_PER_WEEK * (TRAINING_WEEKS + len(FEATURES)),
        lit(-DAYS_PER_WEEK),
    )
    sqrt_cases = transform(
        week_ends,
        lambda day: sqrt(History.in_array("totals", day).steady_change(DAYS_PER_WEEK)),
    )
    return series.by_day(origins).select(
        "county_fips",
        col("date").alias("origin_date"),
        floor_at(
            series.history("totals").change(DAYS_PER_WEEK, ago=-DAYS_PER_WEEK)
        ).alias("actual_cases"),
        floor_at(series.history("totals").change(DAYS_PER_WEEK)).alias(
            "baseline_cases"
        ),
        sqrt_cases.alias("roots"),
    )


def _build_training_examples(weekly_history: DataFrame) -> DataFrame:
    """Build training rows with each recent weekly difference as the `next_step` target and its lags as features."""
    columns = ["next_step", *FEATURES]
    examples = [
        struct(
            *[
                _weekly_diff(weeks_ago + lag).alias(name)
                for lag, name in enumerate(columns)
            ]
        )
        for weeks_ago in range(TRAINING_WEEKS)
    ]
    return require_values(
        weekly_history.select("origin_date", inline(array(*examples))), columns
    )


def _weekly_diff(weeks_ago: int) -> Column:
    return col("roots")[weeks_ago] - col("roots")[weeks_ago + 1]
