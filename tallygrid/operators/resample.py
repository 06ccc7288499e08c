"""Resample sparse observations to daily time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_add,
    datediff,
    explode,
    expr,
    last,
    lead,
    lit,
    raise_error,
    sequence,
    struct,
    try_divide,
    when,
)

from tallygrid.functions.columns import quoted
from tallygrid.operators.windows import entity_window, cumulative_window


def densify(
    df: DataFrame, keys: Sequence[str], date: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per day between each entity's first and last date. Duplicate dates fail the job.

    Inserted rows forward-fill the `carry` columns; their other non-key columns are null.
    """
    preserved_cols = {*keys, date, *carry}
    return _explode_days(df, keys, date).select(
        *[
            (
                name
                if name in preserved_cols
                else when(col("_observed"), col(name)).alias(name)
            )
            for name in df.columns
        ]
    )


def interpolate(
    df: DataFrame, keys: Sequence[str], date: str, measures: Sequence[str]
) -> DataFrame:
    """Fill each measure's nulls by linear interpolation, in elapsed days, between the nearest non-null values.

    Leading nulls stay null; trailing nulls are forward-filled with the last value.
    """
    bounds_df = _add_interpolation_bounds(df, keys, date, measures)
    return bounds_df.withColumns(
        {name: _interpolate_linear(name, date) for name in measures}
    ).select(*df.columns)


def resample_daily(
    df: DataFrame,
    keys: Sequence[str],
    date: str,
    measures: Sequence[str],
    observed: str | None = None,
) -> DataFrame:
    """Apply `densify` and `interpolate` in one step. Other columns are forward-filled; `observed` flags input rows.

    Interpolation bounds are computed before exploding to days, so for monthly input the sort processes thirty
    times fewer rows, and the daily rows are never shuffled.
    """
    daily_df = _explode_days(
        _add_interpolation_bounds(df, keys, date, measures), keys, date
    )
    flag_cols = [col("_observed").alias(observed)] if observed else []
    return daily_df.withColumns(
        {name: _interpolate_linear(name, date) for name in measures}
    ).select(*df.columns, *flag_cols)


def _explode_days(df: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    """Explode each row into one row per day, up to but excluding the date of the entity's next row."""
    spans_df = df.withColumn(
        "_days",
        coalesce(datediff(lead(date).over(entity_window(keys, date)), date), lit(1)),
    )
    entity_and_date = concat_ws(
        ", ", *[col(name).cast("string") for name in (*keys, date)]
    )
    duplicate_error = raise_error(
        concat(lit("A series has a repeated date: "), entity_and_date)
    )
    last_offset = when(col("_days") > 0, col("_days") - 1).otherwise(duplicate_error)
    daily_df = spans_df.withColumn("_offset", explode(sequence(lit(0), last_offset)))
    return daily_df.withColumns(
        {date: date_add(date, "_offset"), "_observed": col("_offset") == 0}
    )


def _add_interpolation_bounds(
    df: DataFrame, keys: Sequence[str], date: str, measures: Sequence[str]
) -> DataFrame:
    """Add each measure's last non-null (date, value) point at or before the current row, and the first one after it."""
    points, bounds = {}, {}
    for name in measures:
        point_col = f"_point_{name}"
        point = struct(col(date).alias("date"), col(name).cast("double").alias("value"))
        points[point_col] = when(col(name).isNotNull(), point)
        bounds[f"_before_{name}"] = last(point_col, ignorenulls=True).over(
            cumulative_window(keys, date)
        )
        # An unbounded following frame would be rescanned for every row; `lead` runs in linear time.
        bounds[f"_after_{name}"] = expr(f"lead({quoted(point_col)}) IGNORE NULLS").over(
            entity_window(keys, date)
        )
    return df.withColumns(points).withColumns(bounds)


def _interpolate_linear(measure: str, date: str) -> Column:
    before = col(f"_before_{measure}")
    after = col(f"_after_{measure}")
    numerator = (after["value"] - before["value"]) * datediff(date, before["date"])
    return before["value"] + coalesce(
        try_divide(numerator, datediff(after["date"], before["date"])), lit(0.0)
    )
