"""Tests for the pooled Kalman smoother, using dense Gaussian solutions as a reference."""

import datetime as dt

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tallygrid.operators.kalman import (
    LocalLevelModel,
    fit_local_level,
    collect_series,
    smooth_levels,
)
from tallygrid.plans.mobility.nowcast import (
    compute_held_out_errors,
    mobility_tail_nowcast,
)
from tallygrid.workspace import stage
from tests.dense_solutions import (
    assert_variances_maximize_likelihood,
    random_walk_posterior,
)
from tests.examples.feeds import make_lookup_tables, march, mobility, report
from tests.support import read_csv_with_pandas, frame, rows, write_tables


def make_series_df(spark, values: np.ndarray):
    records = [
        (int(n), march(1) + dt.timedelta(int(day)), values[n, day])
        for n, day in np.argwhere(~np.isnan(values))
    ]
    return stage(
        collect_series(
            frame(spark, "id int, date date, value double", records),
            ["id"],
            "date",
            "value",
        )
    )


@pytest.fixture(scope="module")
def walks():
    rng = np.random.default_rng(0)
    values = (
        1e4
        + np.cumsum(rng.normal(0, 2, (150, 60)), axis=1)
        + rng.normal(0, 3, (150, 60))
    )
    values[rng.random(values.shape) < 0.3] = np.nan
    values[0], values[0, 20] = np.nan, 5.0
    return values


def test_fitted_variances_maximize_likelihood_and_are_em_fixed_point(spark, walks):
    process_var, noise_var = fit_local_level(
        make_series_df(spark, walks).repartition(3)
    )
    assert (process_var, noise_var) == pytest.approx((4, 9), rel=0.1)
    assert_variances_maximize_likelihood(list(walks), process_var, noise_var)

    diff_matrix = np.diff(np.eye(60), axis=0)
    process_moments = []
    noise_moments = []
    for observed in walks:
        is_observed = ~np.isnan(observed)
        covariance = np.linalg.inv(
            diff_matrix.T @ diff_matrix / process_var + np.diag(is_observed / noise_var)
        )
        level = covariance @ np.nan_to_num(observed) / noise_var
        process_moments += list(
            np.diff(level) ** 2 + np.diag(diff_matrix @ covariance @ diff_matrix.T)
        )
        noise_moments += list(
            ((observed - level) ** 2 + np.diag(covariance))[is_observed]
        )
    assert (np.mean(process_moments), np.mean(noise_moments)) == pytest.approx(
        (process_var, noise_var), rel=1e-4
    )


def test_estimates_before_between_and_after_observations_match_dense_solution(
    spark, walks
):
    smoothed = smooth_levels(
        make_series_df(spark, walks[:5]),
        LocalLevelModel(4, 9),
        dt.date(2020, 2, 28),
        dt.date(2020, 5, 2),
    )
    actual = np.array(
        [row[2:] for row in rows(smoothed, "id", "date", "estimate", "variance")]
    )
    padded = np.pad(walks[:5], [(0, 0), (2, 3)], constant_values=np.nan)
    assert_allclose(
        actual,
        np.hstack([random_walk_posterior(observed, 4, 9) for observed in padded]).T,
    )


def test_nowcast_outperforms_mean_baseline_on_held_out_days(spark, walks):
    [(days, nowcast_error, baseline_error, coverage)] = rows(
        compute_held_out_errors(make_series_df(spark, walks))
    )
    assert days == sum(
        (~np.isnan(row[: np.flatnonzero(~np.isnan(row))[-1] + 1][-7:])).sum()
        for row in walks[1:]
    )
    assert nowcast_error < 0.7 * baseline_error and 0.9 < coverage < 0.99


def test_constant_feed_yields_constant_estimates_through_latest_report(
    spark, tmp_path, caplog
):
    reports = [
        report("Elm", march(1), 9),
        report("Elm", march(1), -4),
        report("Elm", march(4), -4),
    ]
    reports += [report("Oak", march(2), 3), report("Ash", march(9), None)]
    counties = [(1001, "Elm", "AAA"), (1002, "Oak", "AAA"), (1003, "Ash", "AAA")]
    write_tables(tmp_path, make_lookup_tables(*counties) | mobility(*reports))
    result = mobility_tail_nowcast(
        spark, tmp_path, start=march(1), end=march(2), out_dir=tmp_path
    )
    levels = [("01001", pytest.approx(-4)), ("01002", pytest.approx(3))]
    expected = [
        (fips, march(day), level) for fips, level in levels for day in (1, 2, 3, 4)
    ]
    assert rows(result, "fips", "date", "estimate") == expected
    assert (
        "cannot be estimated" in caplog.text
        and read_csv_with_pandas(tmp_path / "nowcast_errors").held_out_days[0] == 0
    )
