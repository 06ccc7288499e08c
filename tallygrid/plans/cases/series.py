"""Reshape the wide case and death feeds into one row per county, with cumulative totals in an array column."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, when

from tallygrid.operators.aggregate import keep_last
from tallygrid.operators.reshape import repartition_by_size, require_values
from tallygrid.operators.wide import DayArrays
from tallygrid.plans.geography.counties import filter_valid_counties, with_residents
from tallygrid.sources.schemas import TABLE_SCHEMAS
from tallygrid.sources.tables import read_table

LABEL_COLUMNS = list(TABLE_SCHEMAS["county_counts"])
DAYS_PER_WEEK = 7


def build_county_series(
    counts: DataFrame,
    feed: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DayArrays:
    """Build each valid county's `totals` array for one feed or all feeds, keeping the last row among duplicates."""
    valid_rows = filter_valid_counties(
        counts if feed is None else counts.filter(col("feed") == feed)
    )
    dedup_keys = ["county_fips", "feed"] if feed is None else ["county_fips"]
    return DayArrays.pack(valid_rows, LABEL_COLUMNS, "totals", start, end).transform(
        keep_last, dedup_keys, "row_no"
    )


def build_case_death_series(
    counts: DataFrame, start: dt.date | None = None
) -> DayArrays:
    """Build each county's case series, with its `death_totals` and `death_state_fips` where available."""

    def combine_feeds(df: DataFrame) -> DataFrame:
        case_row_no, death_row_no = (
            when(col("feed") == feed, col("row_no")) for feed in ("cases", "deaths")
        )
        cases = struct("county_name", "state", "state_fips", "totals")
        deaths = struct(
            col("state_fips").alias("death_state_fips"),
            col("totals").alias("death_totals"),
        )
        by_county = repartition_by_size(df, "county_fips")
        latest = by_county.groupBy("county_fips").agg(
            max_by(cases, case_row_no).alias("cases"),
            max_by(deaths, death_row_no).alias("deaths"),
        )
        return require_values(latest, ["cases"]).select(
            "county_fips", "cases.*", "deaths.*"
        )

    return DayArrays.pack(
        filter_valid_counties(counts), LABEL_COLUMNS, "totals", start
    ).transform(combine_feeds)


def read_series(
    spark: SparkSession, data_dir: str, feed: str | None = None
) -> DayArrays:
    """Read the stored feed and apply `build_county_series` over its full date range."""
    return build_county_series(read_table(spark, data_dir, "county_counts"), feed)


def read_series_with_population(
    spark: SparkSession, data_dir: str, feed: str | None = "cases"
) -> DayArrays:
    """Read the county series joined with `population`, keeping only counties where it is positive."""
    population = read_table(spark, data_dir, "county_population")
    return read_series(spark, data_dir, feed).transform(with_residents, population)


def explode_daily_totals(series: DayArrays) -> DataFrame:
    """Explode to one row per series and date, dropping rows with a null `total`."""
    return require_values(
        series.by_day().withColumn("total", series.history("totals").now), ["total"]
    ).drop("totals")


def weekly_cases(series: DayArrays) -> DataFrame:
    """Return one row per series and date with non-null `weekly_cases`, the seven-day change in the total."""
    daily = series.by_day().withColumn(
        "weekly_cases", series.history("totals").change(DAYS_PER_WEEK)
    )
    return require_values(daily, ["weekly_cases"]).drop("totals")
