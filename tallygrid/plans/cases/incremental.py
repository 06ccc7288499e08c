"""Incremental loads that append new days to the stored county case table without rebuilding its history."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallygrid.operators.wide import day_columns
from tallygrid.plans.cases.series import DAYS_PER_WEEK, build_county_series
from tallygrid.plans.levels import START_DATE
from tallygrid.sources.stored import StoredTable
from tallygrid.sources.tables import read_table
from tallygrid.workspace import resolve_output_folder

# Default end dates (inclusive) of the initial loads.
LOAD_END_DATES = (
    dt.date(2020, 6, 30),
    dt.date(2020, 7, 10),
    dt.date(2020, 7, 20),
    dt.date(2020, 7, 31),
)

SCHEMA = (
    "county_fips bigint, date date, cases bigint, new_cases double, loaded_through date"
)


def case_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: Sequence[dt.date] | None = None,
    start: dt.date = START_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally load the stored county case table and return its contents.

    The result matches a full refresh. Rerun with the same `out_dir` to add later loads or resume an
    interrupted run; completed loads are skipped. If `loads` is omitted, the default loads are followed by a
    final one that covers all remaining days in the feed.
    """
    counts = read_table(spark, data_dir, "county_counts")
    table = get_cases_table(
        spark, resolve_output_folder(spark, out_dir, "case_incremental_refresh")
    )
    for end_date in (*LOAD_END_DATES, dt.date.max) if loads is None else loads:
        load_new_days(table, counts, end_date, start)
    return table.read()


def get_cases_table(spark: SparkSession, out_dir: str) -> StoredTable:
    """Return the county case table, partitioned by load. Each load is labeled with its last date."""
    return StoredTable(
        spark, f"{out_dir}/county_cases", SCHEMA, part=col("loaded_through")
    )


def load_new_days(
    table: StoredTable,
    counts: DataFrame,
    end_date: dt.date,
    start: dt.date = START_DATE,
) -> None:
    """Append the days after the last completed load, up to and including `end_date`.

    Only the new day columns and a one-week lookback are read. Existing rows are neither read nor rewritten.
    """
    first_new_date = max(
        [
            start,
            *[
                dt.date.fromisoformat(label) + dt.timedelta(1)
                for label in table.applied
            ],
        ]
    )
    dates = [
        day for day in day_columns(counts.columns) if first_new_date <= day <= end_date
    ]
    if not dates:
        return
    series = build_county_series(
        counts, "cases", max(start, dates[0] - dt.timedelta(DAYS_PER_WEEK)), dates[-1]
    )
    totals = series.history("totals")
    new_rows = series.by_day(dates).select(
        "county_fips",
        "date",
        totals.now.alias("cases"),
        totals.smoothed_increment().alias("new_cases"),
        lit(dates[-1]).alias("loaded_through"),
    )
    table.replace(new_rows, parts=[], label=dates[-1].isoformat())
