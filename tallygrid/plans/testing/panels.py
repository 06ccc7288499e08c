"""Test positivity for the country, states and counties."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallygrid.functions import pad_code, parse_date, positive, ratio
from tallygrid.operators.aggregate import keep_last, share_of_parent
from tallygrid.operators.impute import push_down_rates
from tallygrid.operators.reshape import with_columns_no_pushdown, require_values
from tallygrid.plans.geography.counties import (
    build_population_dimension,
    filter_valid_counties,
)
from tallygrid.plans.levels import COUNTRY, Levels, write_levels
from tallygrid.sources.schemas import TEST_COUNTS
from tallygrid.sources.sinks import quarantine_rows
from tallygrid.sources.tables import read_tables

FRACTION_COLUMNS = ["daily_frac_positive", "frac_positive"]
INCREASE_COLUMNS = ["positive_increase", "total_test_results_increase"]


def testing_panels(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compute daily and cumulative test positivity at all three levels. Rows with an unparseable date are quarantined."""
    feed, population = read_tables(
        spark, data_dir, "testing_daily", "county_population"
    )
    quarantine_rows(
        add_result_date(feed).filter(col("date").isNull()).drop("date"),
        out_dir,
        "undated_test_results",
    )
    stacked = build_testing_panels(feed, population).stacked()
    panels = stacked.select(
        "level", "region", "date", *TEST_COUNTS, *FRACTION_COLUMNS, "pop_frac"
    )
    return write_levels(panels, out_dir, "testing_panels")


def build_testing_panels(feed: DataFrame, population: DataFrame) -> Levels:
    """Build panels from the published national and state results, keeping the latest record per region and date.

    No county results are published. Counties inherit their state's two positivity rates and get `pop_frac`, their
    share of the state population, which can be used to scale down the state's counts.
    """
    region = when(col("feed") == "national", COUNTRY).when(
        col("feed") == "states", col("state")
    )
    valid_rows = require_values(
        add_result_date(feed).withColumn("region", region), ["region", "date"]
    )
    daily = keep_last(valid_rows, ["region", "date", "feed"], "row_no").withColumns(
        {
            "daily_frac_positive": ratio(*INCREASE_COLUMNS),
            "frac_positive": ratio("positive", "total_test_results"),
        }
    )
    country_panel, state_panel = (
        daily.filter(col("feed") == feed_name).select(
            "region", "date", *TEST_COUNTS, *FRACTION_COLUMNS
        )
        for feed_name in ("national", "states")
    )
    population_shares = filter_valid_counties(
        share_of_parent(build_population_dimension(population), "state", "population")
    )
    counties = population_shares.select(
        "state",
        pad_code("county_fips").alias("region"),
        col("state_share").alias("pop_frac"),
    )
    county_panel = push_down_rates(
        state_panel.withColumnRenamed("region", "state"),
        counties,
        "state",
        FRACTION_COLUMNS,
        "date",
    )
    return Levels(
        country_panel,
        state_panel,
        county_panel.select("region", "date", *FRACTION_COLUMNS, "pop_frac"),
    )


def add_result_date(feed: DataFrame) -> DataFrame:
    """Add a `date` column, which is null where `report_date` is not a valid `yyyyMMdd` date."""
    return with_columns_no_pushdown(
        feed, {"date": parse_date("report_date", "yyyyMMdd", strict=False)}
    )


def aggregate_test_results(daily: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute `testing_days`, `tests` and `positivity` per group, over days where both increase columns are non-null."""
    total_tests = F.sum("total_test_results_increase")
    return (
        require_values(daily, INCREASE_COLUMNS)
        .groupBy(*group_cols)
        .agg(
            count("*").cast("int").alias("testing_days"),
            total_tests.alias("tests"),
            (F.sum("positive_increase") / positive(total_tests)).alias("positivity"),
        )
    )
