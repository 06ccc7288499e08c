"""Clean the main job's feeds and audit how many rows are kept or dropped."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallygrid.functions.columns import all_of, quoted
from tallygrid.operators.accounting import AuditedTable
from tallygrid.operators.joins import attach_dimension
from tallygrid.operators.reshape import at_depth
from tallygrid.operators.wide import month_columns
from tallygrid.plans.employment.panels import FIRST_MONTH
from tallygrid.plans.employment.report import parse_lines
from tallygrid.plans.geography.counties import CRUISE_SHIP_FIPS, UNASSIGNED_FIPS
from tallygrid.plans.geography.names import build_place_key, build_place_lookup
from tallygrid.plans.housing.monthly import home_value_fips
from tallygrid.plans.housing.panels import YEAR
from tallygrid.plans.levels import COUNTRY, START_DATE
from tallygrid.plans.mobility.reports import PLACE_COLUMNS, add_report_date
from tallygrid.session import run_concurrently
from tallygrid.sources.sinks import write_table
from tallygrid.sources.tables import read_table, read_tables, table_path
from tallygrid.workspace import resolve_output_folder, stage


def refresh_row_accounting(
    spark: SparkSession,
    data_dir: str,
    *,
    start: dt.date = START_DATE,
    out_dir: str | None = None
) -> DataFrame:
    """Clean the main job's feeds and count each feed's kept rows and dropped rows by reason.

    The panels drop rows silently in many places, so these counts help detect a bad delivery. Each feed is scanned
    once, and the counts are collected while its kept rows are written to `out_dir` under the input table's name.
    The main job produces the same output from the cleaned tables. The counts are written alongside as `row_counts`.
    """
    out_dir = resolve_output_folder(spark, out_dir, "refresh_row_accounting")
    lookup_names = "county_population", "state_codes", "county_codes", "zip_counties"
    population, states, counties, crosswalk = read_tables(
        spark, data_dir, *lookup_names
    )
    cleaners = {
        "county_counts": lambda df: audit_count_rows(df, population),
        "mobility_reports": lambda df: audit_mobility_rows(df, states, counties, start),
        "employment_lines": account_for_employment,
        "housing_indexes": lambda df: audit_housing_rows(df, crosswalk),
    }

    def clean_and_write(name: str) -> dict[tuple[str, str], int]:
        return cleaners[name](read_table(spark, data_dir, name)).write(
            table_path(out_dir, name)
        )

    count_rows = [
        (*key, count)
        for counts in run_concurrently(spark, clean_and_write, cleaners)
        for key, count in counts.items()
    ]
    counts_df = spark.createDataFrame(
        count_rows, "feed string, outcome string, row_count bigint"
    ).coalesce(1)
    rows_in = F.sum("row_count").over(Window.partitionBy("feed"))
    return write_table(
        counts_df.withColumn("rows_in", rows_in), table_path(out_dir, "row_counts")
    )


def audit_count_rows(counts: DataFrame, population: DataFrame) -> AuditedTable:
    """Keep the latest row per feed and county in the population table. Deaths need a case row with the same state code."""
    fips = col("county_fips")
    audited = AuditedTable.of(counts, _build_feed_filters("cases", "deaths"))
    latest = audited.drop_where(
        fips.isNull() | (fips <= UNASSIGNED_FIPS) | (fips == CRUISE_SHIP_FIPS),
        "no_county",
    )
    latest = latest.keep_last([fips], "row_no")
    case_state = F.max(when(col("feed") == "cases", col("state_fips"))).over(
        Window.partitionBy(fips)
    )
    flagged = _flag_lookup_matches(latest.rows, population, "county_fips").withColumn(
        "case_state", case_state
    )
    is_matched = col("listed") & (
        (col("feed") == "cases") | (col("state_fips") == col("case_state"))
    )
    return latest.with_rows(flagged).drop_where(
        ~is_matched.eqNullSafe(True), "unmatched"
    )


def audit_mobility_rows(
    reports: DataFrame, states: DataFrame, counties: DataFrame, start: dt.date
) -> AuditedTable:
    """Keep the latest domestic report per place and date from `start` onward, dropping places not in the lookups."""
    audited = AuditedTable.of(reports, {"mobility": lit(True)})
    latest = (
        audited.with_rows(
            add_report_date(audited.rows).withColumn(
                "place", build_place_key(*PLACE_COLUMNS)
            )
        )
        .drop_where(~col("country_region_code").eqNullSafe(COUNTRY), "foreign")
        .drop_where(col("date").isNull(), "bad_date")
        .drop_where(col("date") < start, "early")
        .keep_last([col("date")], "report_no", has_copies=True, entity=["place"])
    )
    flagged = _flag_lookup_matches(
        latest.rows, build_place_lookup(states, counties), "place"
    )
    is_unmatched = col("listed").isNull() & ~at_depth(PLACE_COLUMNS, 0)
    return latest.with_rows(flagged).drop_where(
        is_unmatched, "unmatched", with_replaced=True
    )


def account_for_employment(lines: DataFrame) -> AuditedTable:
    """Keep the latest valid record per county and month, from `FIRST_MONTH` onward."""
    audited = AuditedTable.of(lines, {"employment": lit(True)})
    audited = audited.with_rows(parse_lines(audited.rows))
    for reason in ("skipped", "malformed", "no_rate"):
        audited = audited.drop_where(col("flaw") == reason, reason)
    latest = audited.keep_last([col("fips"), col("month")], "line_no")
    return latest.drop_where(col("month") < FIRST_MONTH, "early")


def audit_housing_rows(indexes: DataFrame, crosswalk: DataFrame) -> AuditedTable:
    """Keep rent rows in the crosswalk and each county's latest home value row, unless all months of `YEAR` are null."""
    is_rent = col("feed") == "rent"
    audited = AuditedTable.of(indexes, _build_feed_filters("rent", "home_value"))
    latest = audited.drop_where(~is_rent & home_value_fips().isNull(), "no_county")
    latest = latest.keep_last(
        [when(is_rent, col("row_no")).otherwise(home_value_fips())], "row_no"
    )
    months = [
        name
        for end_date, name in month_columns(indexes.columns).items()
        if end_date.year == YEAR
    ]
    return (
        latest.with_rows(_flag_lookup_matches(latest.rows, crosswalk, "zip"))
        .drop_where(is_rent & col("listed").isNull(), "unmatched")
        .drop_where(all_of(col(quoted(name)).isNull() for name in months), "empty")
    )


def _build_feed_filters(*names: str) -> dict[str, Column]:
    return {name: col("feed") == name for name in names}


def _flag_lookup_matches(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Add `listed`: true if `key` is in `lookup`, else null. The keys are staged so AQE can split a skewed partition."""
    return attach_dimension(
        df, stage(lookup.select(key).distinct()).withColumn("listed", lit(True)), [key]
    )
