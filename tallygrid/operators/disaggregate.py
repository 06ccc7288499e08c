"""Denton disaggregation: compute the smoothest daily series that matches given means over longer periods.

At the optimum, the day-to-day change is linear within each period, constant between periods, and 0 at both ends.
The only unknowns are therefore the slopes at period boundaries, which satisfy a tridiagonal system with one equation
per period. Tasks solve this system on period-level rows. Daily values are then computed in closed form, so they are
never shuffled or passed to Python.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    date_from_unix_date,
    datediff,
    explode,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from tallygrid.functions.columns import all_of
from tallygrid.operators.checks import FeedError, is_close
from tallygrid.operators.reshape import repartition_full_width
from tallygrid.operators.sparse_rows import with_columns


def disaggregate(
    periods: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    measures: Sequence[str],
) -> DataFrame:
    """Return one row per entity and `date`, from the start of its first period through the end of its last.

    For each non-null measure, daily values average to each period's value and minimize the sum of squared day-to-day
    changes. Days between periods are unconstrained. In the output, `start_col` identifies each day's period and is
    null between periods. An entity's periods must not overlap.
    """
    length = datediff(end_col, start_col) + 1
    means = array(*measures).cast("array<double>")
    period = struct(
        unix_date(start_col).alias("start"),
        length.alias("length"),
        means.alias("means"),
    )
    entities = (
        repartition_full_width(periods, *keys)
        .groupBy(*keys)
        .agg(sort_array(collect_list(period)).alias("periods"))
    )
    array_fields = ", ".join(
        f"{name} array<double>" for name in ("means", "slopes_in", "slopes_out")
    )
    schema = f"{periods.select(*keys).schema.toDDL()}, start int, length int, gap int, {array_fields}"
    days = entities.mapInArrow(_add_slopes, schema).withColumn(
        "day", explode(sequence(lit(0), col("length") + col("gap") - 1))
    )
    return days.select(
        *keys,
        date_from_unix_date(col("start") + col("day")).alias("date"),
        when(col("day") < col("length"), date_from_unix_date("start")).alias(start_col),
        *[_daily_value(i).alias(name) for i, name in enumerate(measures)],
    )


def require_period_means(
    daily: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    start_col: str,
    measures: Sequence[str],
) -> None:
    """Raise `FeedError`, with an example period, unless the `daily` rows of every period average to its values."""
    means = daily.groupBy(*keys, start_col).agg(
        struct(*[avg(name).alias(name) for name in measures]).alias("_means")
    )
    means_match = all_of(is_close(col("_means")[name], col(name)) for name in measures)
    if (
        mismatch := periods.join(means, [*keys, start_col], "left")
        .filter(~means_match)
        .first()
    ):
        period_key = ", ".join(
            f"{name}={mismatch[name]}" for name in [*keys, start_col]
        )
        raise FeedError(f"The days of {period_key} do not average to its figures")


def _daily_value(measure_index: int) -> Column:
    """Evaluate the quadratic with the period's mean and boundary slopes, extended linearly over the following gap."""
    mean, slope_in, slope_out = (
        col(name)[measure_index] for name in ("means", "slopes_in", "slopes_out")
    )
    length = col("length").cast("double")
    clamped_day = least("day", length - 1)
    quadratic_term = (
        clamped_day * (clamped_day + 1) / 2 - (length * length - 1) / 6
    ) / length
    in_period_value = (
        mean
        + slope_in * (clamped_day - (length - 1) / 2)
        + (slope_out - slope_in) * quadratic_term
    )
    return in_period_value + slope_out * (col("day") - clamped_day)


def _add_slopes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per period, with its two boundary slopes and the `gap` in days before the next period."""
    for batch in batches:
        counts, periods = (
            pc.list_value_length(batch["periods"]).to_numpy(),
            batch["periods"].flatten(),
        )
        entity_indices = np.repeat(np.arange(len(batch)), counts)
        start, length = (periods.field(name).to_numpy() for name in ("start", "length"))
        means = periods.field("means").flatten().to_numpy().reshape(len(periods), -1)
        # Indices of the periods that have a successor, grouped by their position within the entity.
        boundaries = [
            (np.cumsum(counts) - counts)[counts > pos + 1] + pos
            for pos in range(counts.max() - 1)
        ]
        gap = np.where(
            np.diff(entity_indices, append=-1) == 0,
            np.roll(start, -1) - start - length,
            0,
        ).astype(np.int32)
        entity_keys = batch.drop_columns("periods").take(entity_indices)
        if (gap < 0).any():
            raise ValueError(
                f"Periods overlap in {entity_keys.filter(gap < 0)[:1].to_pylist()}"
            )

        slopes_out = _solve_slopes(
            boundaries, length.astype(float)[:, None], gap[:, None], means
        )
        columns = {
            "start": start,
            "length": length,
            "gap": gap,
            "means": periods.field("means"),
        }
        offsets = np.arange(0, means.size + 1, means.shape[1], dtype=np.int32)
        for name, slopes in (
            ("slopes_in", np.roll(slopes_out, 1, axis=0)),
            ("slopes_out", slopes_out),
        ):
            columns[name] = pa.ListArray.from_arrays(offsets, slopes.ravel())
        yield with_columns(entity_keys, **columns)


def _solve_slopes(
    boundaries: list[np.ndarray], length: np.ndarray, gap: np.ndarray, means: np.ndarray
) -> np.ndarray:
    """Solve for the slope after each period with the Thomas algorithm, vectorized across entities.

    The difference between two consecutive means is a weighted sum of the slope between them and its two neighbors.
    The slope after an entity's last period is 0.
    """
    diag_weight = (length - 1) * (2 * length - 1) / (6 * length)
    off_diag = (length * length - 1) / (6 * length)
    slopes = np.zeros_like(means)
    upper_coef = np.zeros_like(length)
    for idx in boundaries:
        pivot = (
            diag_weight[idx]
            + gap[idx]
            + 1
            + diag_weight[idx + 1]
            - off_diag[idx] * upper_coef[idx - 1]
        )
        upper_coef[idx] = off_diag[idx + 1] / pivot
        slopes[idx] = (
            means[idx + 1] - means[idx] - off_diag[idx] * slopes[idx - 1]
        ) / pivot
    for idx in reversed(boundaries):
        slopes[idx] -= upper_coef[idx] * slopes[idx + 1]
    return slopes
