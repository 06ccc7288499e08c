"""Kalman smoothing for many daily time series with missing values, with two variances pooled across all series.

Each series follows a local level model: a latent Gaussian random walk with a diffuse prior, observed with Gaussian
noise on some days. The filter tracks precisions instead of variances, so the diffuse prior is represented exactly
by a precision of 0. It runs on dense blocks of series, with one vectorized operation per day.
"""

import datetime as dt
import logging
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, unix_date

from tallygrid.functions.columns import ColumnOrName
from tallygrid.operators.sparse_rows import (
    iter_dense_blocks,
    collect_sparse_rows,
    sum_over_blocks,
    with_columns,
)

log = logging.getLogger(__name__)

# Grid search over log(step variance / noise variance). Each pass narrows the search range by a factor of 12.
LOG_RATIO_LIMIT = 18.0
_GRID_POINTS, _PASSES = 25, 3

_EPOCH = dt.date(1970, 1, 1)


class LocalLevelModel(NamedTuple):
    """Parameters of a local level model: the daily step (process) variance and the observation noise variance."""

    step_variance: float
    noise_variance: float


def collect_series(
    df: DataFrame, keys: Sequence[str], date: str, value: ColumnOrName
) -> DataFrame:
    """Build this module's input format: one row per entity that has a value, with its daily values in `cells`."""
    return collect_sparse_rows(df, keys, unix_date(date), value)


def fit_local_level(series: DataFrame) -> LocalLevelModel:
    """Estimate both variances by maximum likelihood, conditional on the first observation of each series.

    For a given variance ratio, the optimal common scale has a closed form. Each pass over the data therefore
    evaluates a grid of ratios, and parabolic interpolation on the final grid locates the maximum. This takes three
    passes, whereas expectation-maximization needs hundreds. If no maximum has both variances positive, log a warning
    and use the most extreme ratio, or return 1 for both variances if no series varies.
    """
    days = get_observed_day_range(series)
    low = -LOG_RATIO_LIMIT
    high = LOG_RATIO_LIMIT
    for _ in range(_PASSES):
        grid = np.linspace(low, high, _GRID_POINTS)
        count, squared_errors, log_variances = _sum_innovation_statistics(
            series, days, _step_variance_fraction(grid)
        )
        if not squared_errors.all():
            log.warning("No series varies, so the variances cannot be estimated")
            return LocalLevelModel(1.0, 1.0)
        deviance = np.log(squared_errors / count) + log_variances / count
        best_idx = int(np.clip(deviance.argmin(), 1, _GRID_POINTS - 2))
        low, high = grid[best_idx - 1], grid[best_idx + 1]

    left, middle, right = deviance[best_idx - 1 : best_idx + 2]
    if middle <= min(left, right) and middle < max(left, right):
        log_ratio = grid[best_idx] + (high - low) / 4 * (left - right) / (
            left - 2 * middle + right
        )
    else:
        log.warning("The likelihood has no peak at which both variances are positive")
        log_ratio = grid[deviance.argmin()]
    scale = np.interp(log_ratio, grid, squared_errors / count)
    step_fraction = _step_variance_fraction(log_ratio)
    return LocalLevelModel(
        float(scale * step_fraction), float(scale * (1 - step_fraction))
    )


def smooth_levels(
    series: DataFrame,
    model: LocalLevelModel,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
) -> DataFrame:
    """Return the `observed` value and the smoothed level's `estimate` and `variance` for each series and `date`.

    All series share one date range, which covers every observation and at least `start_date` through `end_date`.
    """
    days = get_observed_day_range(series, *filter(None, [start_date, end_date]))

    def smooth_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in iter_dense_blocks(batches, days):
            estimate, variance = _compute_posterior(values, model)
            yield with_columns(
                keys.take(np.repeat(np.arange(len(values)), len(days))),
                date=_as_dates(np.tile(days, len(values))),
                observed=pa.array(values.ravel(), from_pandas=True),
                estimate=estimate.ravel(),
                variance=variance.ravel(),
            )

    key_ddl = series.drop("cells").schema.toDDL()
    return series.mapInArrow(
        smooth_batches,
        f"{key_ddl}, date date, observed double, estimate double, variance double",
    )


def estimate_latest_levels(series: DataFrame, model: LocalLevelModel) -> DataFrame:
    """Return the last observed `date` of each series, with the level's `estimate` and `variance` on that date."""
    days = get_observed_day_range(series)

    def estimate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in iter_dense_blocks(batches, days):
            last_idx = len(days) - 1 - np.isnan(values[:, ::-1]).argmin(axis=1)
            estimate, variance = (
                stat[np.arange(len(values)), last_idx]
                for stat in _compute_posterior(values, model)
            )
            yield with_columns(
                keys,
                date=_as_dates(days.start + last_idx),
                estimate=estimate,
                variance=variance,
            )

    key_ddl = series.drop("cells").schema.toDDL()
    return series.mapInArrow(
        estimate_batches, f"{key_ddl}, date date, estimate double, variance double"
    )


def get_observed_day_range(series: DataFrame, *extra_dates: dt.date) -> range:
    """Return the range of epoch days that covers all observations and any `extra_dates`."""
    observed_bounds = series.agg(
        F.min(array_min("cells.period")), F.max(array_max("cells.period"))
    ).first()
    bounds = [day for day in observed_bounds if day is not None] + [
        (date - _EPOCH).days for date in extra_dates
    ]
    return range(min(bounds, default=0), max(bounds, default=0) + 1)


def _as_dates(days: np.ndarray) -> pa.Array:
    return pa.array(days.astype(np.int32), pa.date32())


def _step_variance_fraction(log_ratio: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_ratio))


def _iter_forecasts(
    values: np.ndarray, step_var: np.ndarray, noise_var: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the one-step-ahead forecast (mean and precision) of every series' level for each day."""
    mean = precision = np.zeros(
        np.broadcast_shapes(np.shape(step_var), values.shape[:1])
    )
    for observed in values.T:
        yield mean, precision
        obs_precision = ~np.isnan(observed) / noise_var
        precision = precision + obs_precision
        mean = mean + np.nan_to_num(observed - mean) * obs_precision / np.where(
            precision > 0, precision, 1
        )
        precision = precision / (1 + precision * step_var)


def _sum_innovation_statistics(
    series: DataFrame, days: range, step_fractions: np.ndarray
) -> np.ndarray:
    """Sum the innovation count, squared standardized innovations and log variances, with total variance set to 1."""
    step_var = step_fractions[:, None]
    noise_var = 1 - step_fractions[:, None]

    def compute_block_stats(values: np.ndarray) -> np.ndarray:
        sums = np.zeros((3, len(step_fractions)))
        for observed, (mean, precision) in zip(
            values.T, _iter_forecasts(values, step_var, noise_var)
        ):
            valid_mask = ~np.isnan(observed) & (precision[0] > 0)
            variance = 1 / precision[:, valid_mask] + noise_var
            sums[0] += valid_mask.sum()
            sums[1] += ((observed - mean)[:, valid_mask] ** 2 / variance).sum(axis=1)
            sums[2] += np.log(variance).sum(axis=1)
        return sums

    return sum_over_blocks(series, days, compute_block_stats)


def _compute_posterior(
    values: np.ndarray, model: LocalLevelModel
) -> tuple[np.ndarray, np.ndarray]:
    """Combine each day's independent forward forecast, backward forecast and observation, weighted by precision."""
    forward = np.array(list(_iter_forecasts(values, *model)))
    backward = np.array(list(_iter_forecasts(values[:, ::-1], *model)))[::-1]
    observations = np.stack(
        [np.nan_to_num(values.T), ~np.isnan(values.T) / model.noise_variance], axis=1
    )
    means, precisions = np.stack([forward, backward, observations]).transpose(
        2, 0, 3, 1
    )
    variance = 1 / precisions.sum(axis=0)
    return (means * precisions).sum(axis=0) * variance, variance
