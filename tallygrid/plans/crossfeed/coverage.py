"""Raw observations and coverage gaps across the county feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    element_at,
    lit,
    map_from_entries,
    sort_array,
    struct,
)

from tallygrid.operators.aggregate import entity_spans
from tallygrid.operators.joins import attach_scalar_columns
from tallygrid.operators.reshape import union_panels
from tallygrid.operators.wide import DayArrays, stack_months
from tallygrid.plans.cases.series import explode_daily_totals
from tallygrid.plans.employment.report import parse_lines
from tallygrid.plans.geography.counties import filter_valid_counties
from tallygrid.plans.housing.monthly import filter_home_value_rows
from tallygrid.sources.tables import read_tables

OBSERVATION_COLUMNS = ("measure", "source_no", "date", "county_fips", "value")


def county_observations_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all reported case totals, death totals, home values and unemployment rates for valid counties.

    Nothing is deduplicated or interpolated. `source_no` is the value's source row or line number.
    """
    counts, indexes, lines = read_tables(
        spark, data_dir, "county_counts", "housing_indexes", "employment_lines"
    )
    totals = explode_daily_totals(
        DayArrays.pack(counts, ["feed", "row_no", "county_fips"], "totals")
    )
    home_values = stack_months(
        filter_home_value_rows(indexes), ["feed", "row_no", "fips"], "home_value"
    )
    unemployment_rates = parse_lines(lines).filter(col("flaw").isNull())
    sources = (
        totals.select(
            "feed", "row_no", "date", "county_fips", col("total").cast("double")
        ),
        home_values.select("feed", "row_no", "date", "fips", "home_value"),
        unemployment_rates.select(
            lit("unemp_rate"),
            "line_no",
            "month",
            col("fips").try_cast("bigint"),
            "unemp_rate",
        ),
    )
    return filter_valid_counties(
        union_panels(df.toDF(*OBSERVATION_COLUMNS) for df in sources)
    )


def feed_coverage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, missing and duplicate date counts, and reporting lag for each county and measure."""
    return compute_coverage_spans(county_observations_union(spark, data_dir))


def compute_coverage_spans(observations: DataFrame) -> DataFrame:
    """Compute coverage statistics per county and measure.

    An unreported date counts as missing only if it is within the county's date range and another county reports it.
    """
    series_keys = ["county_fips", "measure"]
    report_counts = observations.groupBy(*series_keys, "date").agg(
        count("*").alias("reports")
    )
    spans = entity_spans(
        report_counts,
        series_keys,
        "date",
        dates=count("*"),
        repeated_dates=count_if(col("reports") > 1),
    )
    calendar = col("calendars")[col("measure")]
    expected_count = (
        array_position(calendar, col("last_date"))
        - array_position(calendar, col("first_date"))
        + 1
    )
    return attach_scalar_columns(spans, _collect_measure_dates(observations)).select(
        *spans.columns,
        (expected_count - col("dates")).alias("missing_dates"),
        datediff(element_at(calendar, -1), "last_date").alias("lag_days"),
    )


def _collect_measure_dates(observations: DataFrame) -> DataFrame:
    """Return a single-row DataFrame mapping each measure to the sorted dates reported by any county."""
    dates = observations.select("measure", "date").distinct()
    by_measure = dates.groupBy("measure").agg(
        sort_array(collect_list("date")).alias("dates")
    )
    return by_measure.agg(
        map_from_entries(collect_list(struct("measure", "dates"))).alias("calendars")
    )
