"""Tests for Denton disaggregation against a dense constrained reference solution."""

import datetime as dt

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallygrid.operators.checks import FeedError
from tallygrid.operators.disaggregate import disaggregate, require_period_means
from tests.dense_solutions import solve_daily_disaggregation
from tests.examples.feeds import march
from tests.support import frame, rows

SCHEMA = "id int, first date, last date, x double"


def test_variable_length_periods_with_gaps_match_dense_solution(spark):
    rng = np.random.default_rng(0)
    records = []
    expected = []
    for entity in range(40):
        lengths = rng.choice([1, 2, 7, 31], 1 + entity % 9)
        gaps = rng.choice([0, 0, 1, 30], 1 + entity % 9)
        starts = march(1).toordinal() + np.cumsum(lengths + gaps) - lengths
        periods, means = list(map(range, starts, starts + lengths)), rng.normal(
            1e6, 1e5, (len(starts), 1)
        )
        records += [
            (entity, *map(dt.date.fromordinal, (p[0], p[-1])), x)
            for p, [x] in zip(periods, means)
        ]
        expected += list(solve_daily_disaggregation(periods, means)[:, 0])
    daily_df = disaggregate(
        frame(spark, SCHEMA, records[::-1]), ["id"], "first", "last", ["x"]
    )
    assert_allclose(
        [x for _, _, x in rows(daily_df, "id", "date", "x")], expected, rtol=1e-9
    )


def test_matches_hand_computed_values_and_validates_period_means(spark):
    periods_df = frame(
        spark, SCHEMA, [(1, march(1), march(2), 0), (1, march(3), march(4), 6)]
    )
    daily_df = disaggregate(periods_df, ["id"], "first", "last", ["x"])
    assert_allclose([x for _, x in rows(daily_df, "date", "x")], [-1, 1, 5, 7])
    require_period_means(daily_df, periods_df, ["id"], "first", ["x"])
    with pytest.raises(FeedError, match="id=1, first=2020-03-01 do not average"):
        require_period_means(
            daily_df.withColumn("x", F.abs("x")), periods_df, ["id"], "first", ["x"]
        )


def test_overlapping_periods_raise_error(spark):
    periods_df = frame(
        spark, SCHEMA, [(1, march(1), march(3), 0), (1, march(3), march(4), 6)]
    )
    with pytest.raises(PythonException, match="Periods overlap"):
        disaggregate(periods_df, ["id"], "first", "last", ["x"]).collect()
