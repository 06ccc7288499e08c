"""Data quality checks that fail a job with a clear message before it publishes invalid data."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    dayofmonth,
    explode,
    lit,
    trunc,
)

from tallygrid.session import with_shuffle_cleanup
from tallygrid.workspace import ZSTD_WRITE_OPTIONS, new_scratch_folder, stage

log = logging.getLogger(__name__)


class FeedError(ValueError):
    """Raised when a table violates the schema or constraints that a job requires."""


def is_close(value: Column, target: Column) -> Column:
    """Return whether two doubles are equal within floating-point tolerance, or false if either is null."""
    return coalesce(F.abs(value - target) <= 1e-6 + 1e-9 * F.abs(target), lit(False))


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str
) -> None:
    """Raise `FeedError` if `df` is missing any required column."""
    present = set(df.columns)
    missing = [name for name in required_cols if name not in present]
    if missing:
        raise FeedError(
            f"{table_name} lacks the required columns: {', '.join(missing)}"
        )


def warn_on_missing_columns(
    records: DataFrame, source_col: str, expected_cols: Iterable[str]
) -> None:
    """Log a warning, with an example source, for each expected column missing from any source's `header`."""
    missing_col = explode(
        array_except(lit(list(expected_cols)).cast("array<string>"), "header")
    ).alias("name")
    missing_df = (
        records.select(source_col, "header").distinct().select(source_col, missing_col)
    )
    for name, source_count, example in sorted(
        missing_df.groupBy("name").agg(count("*"), F.min(source_col)).collect()
    ):
        log.warning(
            "%d source(s), such as %s, lack the column %s", source_count, example, name
        )


def require_unique(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise `FeedError`, with an example key, if `df` has duplicate keys."""
    duplicate = (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > 1)
        .first()
    )
    if duplicate:
        key = ", ".join(f"{name}={duplicate[name]}" for name in keys)
        raise FeedError(f"{table_name} has {duplicate['_rows']} rows with {key}")


def require_unique_days(
    df: DataFrame, keys: Sequence[str], date_col: str, table_name: str
) -> None:
    """Check a panel like `require_unique`, but shuffle one row per entity and month instead of one per day.

    Each day sets one bit in a monthly bitmask, so fewer set bits than rows indicates a duplicate.
    """
    day_mask = bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), dayofmonth(date_col))
    )
    months = df.groupBy(*keys, trunc(date_col, "month")).agg(
        (bit_count(day_mask) < count("*")).alias("_repeats")
    )
    if not months.filter("_repeats").isEmpty():
        require_unique(df, [*keys, date_col], table_name)


def stage_unique(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Stage a table and validate key uniqueness during the write.

    This needs no extra scan, and no shuffle if `df` is already partitioned by a subset of the keys. The observed
    metric is the maximum row count per key, which task retries cannot change. Shuffle files are cleaned up.
    """
    observation = Observation()
    path = new_scratch_folder(df.sparkSession, "staged")
    # Unlike `row_number`, a running count needs no ordering, so rows already sorted by key are not sorted again.
    key_window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = df.withColumn("_nth", count("*").over(key_window))
    stage(
        with_shuffle_cleanup(numbered)
        .observe(observation, F.max("_nth").alias("most"))
        .drop("_nth"),
        path,
        ZSTD_WRITE_OPTIONS,
    )
    staged_df = df.sparkSession.read.schema(df.schema).parquet(path)
    if observed(observation).get("most") != 1:
        require_unique(staged_df, keys, table_name)
    return staged_df


def observed(observation: Observation) -> dict[str, int]:
    """Return the observed metrics, or an empty dict if Spark pruned the observation because its input was empty."""
    return observation.get if observation._jo.getRow().size() else {}
