"""Nursing home jobs. Facilities report weekly running totals that may decrease or reset, so peak values are used."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from tallygrid.functions import per_capita, positive, total
from tallygrid.operators.aggregate import (
    count_peaks_above,
    max_per_entity,
    keep_last,
    sum_peaks,
)
from tallygrid.operators.joins import outer_join_panels, attach_dimension, join_skewed
from tallygrid.operators.reshape import require_values, union_panels
from tallygrid.operators.windows import entity_window, add_increments, cumulative_window
from tallygrid.plans.cases.panels import build_case_panels
from tallygrid.plans.geography.counties import UNASSIGNED_FIPS
from tallygrid.sources.schemas import FACILITY_COUNTERS
from tallygrid.sources.tables import read_table, read_tables

FACILITY_KEY = "provider_number"
FACILITY_WEEK_KEY = [FACILITY_KEY, "week_ending"]
CONFIRMED, RESIDENT_DEATHS, STAFF_DEATHS = FACILITY_COUNTERS


def facility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with counts of nursing homes with cases and with deaths, and total resident and staff deaths."""
    peaks = max_per_entity(
        read_table(spark, data_dir, "facility_reports"), FACILITY_KEY, FACILITY_COUNTERS
    )
    return peaks.agg(*summary_aggregates())


def summary_aggregates() -> list[Column]:
    """Return the four summary aggregate expressions, which expect one row of peak values per facility."""
    return [
        count_peaks_above(CONFIRMED).alias("facilities_with_cases"),
        count_peaks_above(RESIDENT_DEATHS).alias("facilities_with_deaths"),
        sum_peaks(RESIDENT_DEATHS).alias("resident_deaths"),
        sum_peaks(STAFF_DEATHS).alias("staff_deaths"),
    ]


def versioned_value(name: str) -> Column:
    """Wrap non-null values in a (`report_no`, `value`) struct, so that `max` selects the latest reported value."""
    return when(col(name).isNotNull(), struct("report_no", col(name).alias("value")))


def get_latest_weekly_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each facility and week."""
    return keep_last(
        require_values(reports, FACILITY_WEEK_KEY), FACILITY_WEEK_KEY, "report_no"
    )


def compute_weekly_increases(weekly_df: DataFrame) -> DataFrame:
    """Add `running_peak` and its increment, `new_confirmed`, to weekly reports, dropping those with no case total."""
    running_peak = F.max(CONFIRMED).over(
        cumulative_window([FACILITY_KEY], "week_ending")
    )
    peaks = require_values(weekly_df, [CONFIRMED]).withColumn(
        "running_peak", running_peak
    )
    return add_increments(
        peaks, [FACILITY_KEY], "week_ending", "running_peak", into="new_confirmed"
    )


def facility_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nursing home's peak counters, and whether its latest case total is below its peak."""
    is_valid = col(CONFIRMED).isNotNull() & col("week_ending").isNotNull()
    peaks = max_per_entity(
        read_table(spark, data_dir, "facility_reports"),
        FACILITY_KEY,
        FACILITY_COUNTERS,
        reports=count_distinct("report_no"),
        latest_confirmed=max_by(
            CONFIRMED, when(is_valid, struct("week_ending", "report_no"))
        ),
    )
    return peaks.select(
        FACILITY_KEY,
        "reports",
        col(CONFIRMED).alias("peak_confirmed"),
        col(RESIDENT_DEATHS).alias("peak_resident_deaths"),
        col(STAFF_DEATHS).alias("peak_staff_deaths"),
        "latest_confirmed",
        coalesce(col("latest_confirmed") < col(CONFIRMED), lit(False)).alias(
            "below_peak"
        ),
    )


def facility_weekly_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nursing home's new cases per week. Decreases are ignored, so the increments sum to its peak."""
    previous_week = lag("week_ending").over(
        entity_window([FACILITY_KEY], "week_ending")
    )
    return compute_weekly_increases(
        get_latest_weekly_reports(read_table(spark, data_dir, "facility_reports"))
    ).select(
        *FACILITY_WEEK_KEY,
        "running_peak",
        "new_confirmed",
        datediff("week_ending", previous_week).alias("days_since_previous"),
        per_capita("new_confirmed", "occupied_beds", per=1_000, default=None).alias(
            "per_1000_residents"
        ),
    )


def facility_death_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nursing home residents' share of cumulative deaths, by state and week."""
    reports, counts, population = read_tables(
        spark, data_dir, "facility_reports", "county_counts", "county_population"
    )
    return compute_resident_death_shares(
        reports, build_case_panels(counts, population).state
    )


def compute_resident_death_shares(
    reports: DataFrame, state_cases: DataFrame
) -> DataFrame:
    """Compute the resident share of deaths for each `state_cases` row whose date is any facility's `week_ending`.

    A facility contributes its running maximum to its last reported state, carried forward over missing weeks.
    Only the increments of those maximums are aggregated per state; a cumulative sum then restores the totals.
    """
    valid_reports = require_values(reports, FACILITY_WEEK_KEY)
    state_days = state_cases.select("region", "date", "deaths").toDF(
        "state", "week_ending", "state_deaths"
    )
    state_weeks = state_days.join(
        valid_reports.select("week_ending").distinct(), "week_ending", "left_semi"
    )
    running_window = cumulative_window(["state"], "week_ending")
    totals = outer_join_panels(
        state_weeks, _aggregate_death_changes(valid_reports), ["state", "week_ending"]
    ).select(
        "state",
        "week_ending",
        coalesce(F.sum("new_facilities").over(running_window), lit(0)).alias(
            "facilities"
        ),
        coalesce(F.sum("new_deaths").over(running_window), lit(0)).alias(
            "resident_deaths"
        ),
        "state_deaths",
    )
    share = col("resident_deaths") / positive("state_deaths")
    return require_values(totals, ["state_deaths"]).withColumn("resident_share", share)


def _aggregate_death_changes(valid_reports: DataFrame) -> DataFrame:
    """Per state and week, count facilities reporting their first death total and sum the increases in peak deaths."""
    weekly_df = valid_reports.groupBy(*FACILITY_WEEK_KEY).agg(
        F.max(RESIDENT_DEATHS).alias("deaths"),
        F.max(versioned_value("provider_state")).alias("named_state"),
    )
    peaks = weekly_df.select(
        *FACILITY_WEEK_KEY,
        F.max("named_state")
        .over(Window.partitionBy(FACILITY_KEY))["value"]
        .alias("state"),
        F.max("deaths")
        .over(cumulative_window([FACILITY_KEY], "week_ending"))
        .alias("figure"),
    )
    lagged_df = peaks.withColumn(
        "previous", lag("figure").over(entity_window([FACILITY_KEY], "week_ending"))
    )
    return (
        require_values(lagged_df, ["state", "figure"])
        .groupBy("state", "week_ending")
        .agg(
            count_if(col("previous").isNull()).alias("new_facilities"),
            (total("figure") - total("previous")).alias("new_deaths"),
        )
    )


def facility_county_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate nursing homes and their peak cases and deaths to counties, without double counting."""
    return allocate_to_counties(
        *read_tables(spark, data_dir, "facility_reports", "zip_counties")
    )


def allocate_to_counties(reports: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Split each facility evenly among the counties of its last reported ZIP code.

    Unmatched facilities are assigned FIPS code 0, so every column total is preserved.
    Facilities are pre-aggregated by ZIP code to avoid a many-to-many join on skewed codes.
    """
    latest_zip = F.max(versioned_value("provider_zip"))["value"]
    by_zip = (
        max_per_entity(
            reports, FACILITY_KEY, [CONFIRMED, RESIDENT_DEATHS], zip=latest_zip
        )
        .groupBy("zip")
        .agg(
            count("*").alias("facilities"),
            total(CONFIRMED).alias("resident_cases"),
            total(RESIDENT_DEATHS).alias("resident_deaths"),
        )
    )
    zip_counties = crosswalk.distinct()
    with_county_count_df = attach_dimension(
        by_zip, zip_counties.groupBy("zip").agg(count("*").alias("counties")), ["zip"]
    )
    matched_df = join_skewed(zip_counties, with_county_count_df, ["zip"])
    unmatched_df = with_county_count_df.filter(col("counties").isNull()).withColumns(
        {"fips": lit(UNASSIGNED_FIPS), "counties": lit(1)}
    )
    shares = [
        F.sum(col(name) / col("counties")).alias(name)
        for name in by_zip.drop("zip").columns
    ]
    return union_panels([matched_df, unmatched_df]).groupBy("fips").agg(*shares)
