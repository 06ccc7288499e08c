"""Window statistics over each entity's time series.

Window frames count rows, not days, and `(keys, date)` must be unique. A window partition therefore holds at most
one row per calendar day, regardless of skew in the raw feed.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, datediff, lag, lit, row_number, when

from tallygrid.functions import History


def entity_window(keys: Sequence[str], date: str | Column) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by `date`."""
    return Window.partitionBy(*keys).orderBy(date)


def cumulative_window(keys: Sequence[str], date: str | Column) -> WindowSpec:
    """Return a window over each entity's rows up to and including the current row."""
    return entity_window(keys, date).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def add_increments(
    df: DataFrame, keys: Sequence[str], date: str, col: str, into: str = "increment"
) -> DataFrame:
    """Add the change in a running total since the previous row. The first row gets the full total."""
    return df.withColumn(
        into, History.in_window(col, entity_window(keys, date)).increment()
    )


def rolling_mean(
    df: DataFrame,
    keys: Sequence[str],
    date: str,
    col: str,
    n: int = 7,
    into: str = "rolling_mean",
) -> DataFrame:
    """Add the mean of the last `n` rows, or null if there are fewer than `n` non-null values."""
    window = entity_window(keys, date).rowsBetween(1 - n, Window.currentRow)
    return df.withColumn(
        into, when(count(col).over(window) == n, F.sum(col).over(window) / n)
    )


def add_smoothed_increments(
    df: DataFrame,
    keys: Sequence[str],
    date: str,
    cols: Sequence[str],
    n: int = 7,
    floor: float | None = 0,
) -> DataFrame:
    """Add `new_<col>` for each running total: its mean increment over `n` rows, or 0 if any is missing."""
    window = entity_window(keys, date)
    return df.withColumns(
        {
            f"new_{col}": History.in_window(col, window).smoothed_increment(n, floor)
            for col in cols
        }
    )


def add_rolling_mean(
    df: DataFrame,
    keys: Sequence[str],
    date: str,
    col: str,
    n: int = 7,
    warmup: Literal["raw", "zero"] | Column = "raw",
    into: str = "smoothed",
) -> DataFrame:
    """Add a rolling mean that is never null.

    `warmup` sets the first `n - 1` rows to their own value (`raw`), 0 (`zero`) or the given column. Any
    remaining null, such as the mean of a window with a missing value, is replaced with 0.
    """
    warmup_value = (
        {"raw": F.col(col), "zero": lit(0.0)}[warmup]
        if isinstance(warmup, str)
        else warmup
    )
    numbered_df = df.withColumn("_row", row_number().over(entity_window(keys, date)))
    smoothed = coalesce(
        when(F.col("_row") < n, warmup_value).otherwise(F.col("_mean")), lit(0.0)
    )
    return (
        rolling_mean(numbered_df, keys, date, col, n, "_mean")
        .withColumn(into, smoothed)
        .drop("_row", "_mean")
    )


def add_excess_over_trailing_mean(
    df: DataFrame,
    keys: Sequence[str],
    date: str,
    col: str,
    n: int = 7,
    into: str = "excess",
) -> DataFrame:
    """Add the difference between a running total and its mean over the previous `n` rows."""
    return df.withColumn(
        into,
        F.col(col) - History.in_window(col, entity_window(keys, date)).trailing_mean(n),
    )


def label_runs(
    df: DataFrame,
    keys: Sequence[str],
    date: str,
    max_gap: int = 1,
    into: str = "run_start",
) -> DataFrame:
    """Add the start date of each row's run, a sequence of consecutive rows at most `max_gap` days apart."""
    is_same_run = datediff(date, lag(date).over(entity_window(keys, date))) <= max_gap
    run_starts_df = df.withColumn(into, when(is_same_run, None).otherwise(F.col(date)))
    return run_starts_df.withColumn(
        into, F.max(into).over(cumulative_window(keys, date))
    )
