"""Tests for time series windows, lags and resampling."""

import datetime as dt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, posexplode

from tallygrid.functions import History
from tallygrid.operators import resample, windows
from tests.support import day, frame, rows

TOTALS = [10, 12, 15, 15, 20, 26, 28, 35, 5]

series_with_nulls = st.lists(
    st.lists(st.none() | st.integers(-50, 500), min_size=1, max_size=20),
    min_size=10,
    max_size=30,
)
large_example_settings = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def make_series_df(spark, values):
    """Build a single-entity time series with irregularly spaced days, in reverse chronological order."""
    return frame(
        spark,
        "key int, day int, x bigint",
        [(1, i * i, value) for i, value in enumerate(values)][::-1],
    )


def collect_last_column(df):
    return [row[-1] for row in rows(df)]


def test_first_increment_equals_cumulative_total(spark):
    assert collect_last_column(
        windows.add_increments(make_series_df(spark, TOTALS), ["key"], "day", "x")
    ) == [10, 2, 3, 0, 5, 6, 2, 7, -30]
    assert collect_last_column(
        windows.add_increments(
            make_series_df(spark, [1, None, 4, 6]), ["key"], "day", "x"
        )
    ) == [1, None, None, 2]


@pytest.mark.parametrize(("floor", "last"), [(0, 0), (None, -1)])
def test_smoothed_increments_start_on_seventh_row(spark, floor, last):
    smoothed_df = windows.add_smoothed_increments(
        make_series_df(spark, TOTALS), ["key"], "day", ["x"], floor=floor
    )
    assert collect_last_column(smoothed_df) == [0] * 6 + [4, 25 / 7, last]


def test_excess_equals_total_until_trailing_window_is_full(spark):
    excess_df = windows.add_excess_over_trailing_mean(
        make_series_df(spark, TOTALS), ["key"], "day", "x"
    )
    assert collect_last_column(excess_df) == pytest.approx(
        [*TOTALS[:6], 14, 17, -116 / 7]
    )


def test_null_in_window_invalidates_rolling_mean(spark):
    df = make_series_df(spark, [7, 14, None, 7, 14, 21, 28, 35, 42, 49])
    assert collect_last_column(windows.rolling_mean(df, ["key"], "day", "x")) == [
        None
    ] * 9 + [28]
    assert collect_last_column(windows.add_rolling_mean(df, ["key"], "day", "x")) == [
        7,
        14,
        0,
        7,
        14,
        21,
        0,
        0,
        0,
        28,
    ]
    assert collect_last_column(
        windows.add_rolling_mean(df, ["key"], "day", "x", warmup="zero")
    ) == [0] * 9 + [28]


def test_new_run_starts_when_max_gap_is_exceeded(spark):
    df = frame(
        spark,
        "key int, date date",
        [(1, day(1, day_of_month)) for day_of_month in (1, 3, 6, 7)],
    )
    assert (
        collect_last_column(windows.label_runs(df, ["key"], "date", max_gap=2))
        == [day(1, 1)] * 2 + [day(1, 6)] * 2
    )


@large_example_settings
@given(series_with_nulls)
def test_array_history_matches_window_history(spark, series):
    array_df = frame(spark, "key int, totals array<bigint>", list(enumerate(series)))
    daily_df = array_df.select("*", posexplode("totals").alias("day", "x"))
    array_rows, window_rows = (
        rows(
            daily_df.select(
                "key",
                "day",
                history.increment(),
                history.smoothed_increment(3),
                history.trailing_mean(2),
                history.change(2),
            )
        )
        for history in (
            History.in_array("totals", "day"),
            History.in_window("x", windows.entity_window(["key"], "day")),
        )
    )
    assert array_rows == window_rows


def test_steady_change_is_robust_to_outliers_and_nulls(spark):
    series = [
        [100, 110, 120, 130, 140],
        [100, 110, 120, 130, 1400],
        [100, 110, 120, 1300, None],
        [100, 110, 120, 90, 80],
    ]
    array_df = frame(spark, "key int, totals array<bigint>", list(enumerate(series)))
    assert collect_last_column(
        array_df.select("key", History.in_array("totals", lit(4)).steady_change(4))
    ) == [40, 20, 20, 0]


def test_monthly_to_daily_resampling_matches_densify_then_interpolate(spark):
    monthly_df = frame(
        spark,
        "key int, date date, state string, rent double, value double",
        [
            (1, day(1, 31), "A", None, 100),
            (1, day(2, 29), "A", 1000, 129),
            (1, day(3, 31), "A", 1031, None),
        ],
    )
    daily_rows = rows(
        resample.resample_daily(monthly_df, ["key"], "date", ["rent", "value"])
    )
    assert len(daily_rows) == 61
    assert daily_rows[10] == (1, day(2, 10), "A", None, 110)
    assert daily_rows[39] == (1, day(3, 10), "A", 1010, 129)
    dense_df = resample.densify(monthly_df, ["key"], "date", carry=["state"])
    assert rows(dense_df)[1] == (1, day(2, 1), "A", None, None)
    assert (
        rows(resample.interpolate(dense_df, ["key"], "date", ["rent", "value"]))
        == daily_rows
    )


@large_example_settings
@given(series_with_nulls)
def test_resampling_matches_numpy(spark, series):
    records = [
        (key, day(1, 1) + dt.timedelta(3 * i), x)
        for key, values in enumerate(series)
        for i, x in enumerate(values)
    ]
    daily_rows = rows(
        resample.resample_daily(
            frame(spark, "key int, date date, x bigint", records),
            ["key"],
            "date",
            ["x"],
        )
    )
    for key, values in enumerate(series):
        observations = [(3 * i, x) for i, x in enumerate(values) if x is not None] or [
            (0, np.nan)
        ]
        expected = np.interp(
            range(3 * len(values) - 2), *zip(*observations), left=np.nan
        )
        assert_allclose(
            np.array(
                [x for row_key, _, x in daily_rows if row_key == key], dtype=float
            ),
            expected,
            atol=1e-9,
        )


def test_densify_rejects_duplicate_dates(spark):
    df = frame(spark, "key int, date date", [(1, day(1, 1)), (1, day(1, 1))])
    with pytest.raises(PySparkException, match="repeated date: 1, 2020-01-01"):
        resample.densify(df, ["key"], "date").collect()
