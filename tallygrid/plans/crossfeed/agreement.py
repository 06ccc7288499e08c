"""Reconcile published totals with county aggregates, and correlate mobility with cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, get, lit, when

from tallygrid.functions import History, correlation, ratio, total
from tallygrid.operators.joins import outer_join_panels, require_dimension
from tallygrid.operators.reshape import repartition_by_size, require_values
from tallygrid.plans.cases.panels import build_case_panels, get_reporting_counties
from tallygrid.plans.geography.counties import with_residents
from tallygrid.plans.geography.names import resolve_names
from tallygrid.plans.levels import Levels
from tallygrid.plans.mobility.panels import get_latest_by_place, smooth_place_mobility
from tallygrid.plans.testing.panels import build_testing_panels
from tallygrid.sources.schemas import WORKPLACES_COLUMN
from tallygrid.sources.tables import read_tables

LAG_DAYS = (0, 7, 14, 21, 28)
MIN_PAIRS = 30


def testing_case_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the testing feed's published positives with summed county cases, per state and nationally."""
    test_results, counts, population = read_tables(
        spark, data_dir, "testing_daily", "county_counts", "county_population"
    )
    join_keys = ["level", "region", "date"]

    def select_state_and_country(panels: Levels, measure: str) -> DataFrame:
        return (
            panels._replace(county=None)
            .stacked()
            .select(*join_keys, measure, lit(True).alias(f"has_{measure}"))
        )

    positive_totals = select_state_and_country(
        build_testing_panels(test_results, population), "positive"
    )
    case_totals = select_state_and_country(
        build_case_panels(counts, population), "cases"
    )
    difference = col("positive") - col("cases")
    status = (
        when(col("has_cases").isNull(), "testing_only")
        .when(col("has_positive").isNull(), "cases_only")
        .when(difference.isNull(), "unknown")
        .when(difference == 0, "equal")
        .otherwise("different")
    )
    return outer_join_panels(positive_totals, case_totals, join_keys).select(
        *join_keys,
        "positive",
        "cases",
        difference.alias("difference"),
        ratio(difference, "cases").alias("relative_difference"),
        status.alias("status"),
    )


def mobility_level_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each state's published workplace mobility with the population-weighted mean of its counties."""
    reports, states, counties, population = read_tables(
        spark,
        data_dir,
        "mobility_reports",
        "state_codes",
        "county_codes",
        "county_population",
    )
    mobility = resolve_names(
        get_latest_by_place(reports),
        states,
        with_residents(counties, population, "fips"),
    )
    is_state = col("level") == "state"
    value = col(WORKPLACES_COLUMN)
    weight = when(value.isNotNull(), col("population"))
    # Repartition first: a state's counties span partitions, so partial aggregation would buffer every row and combine few.
    by_state_date = repartition_by_size(mobility, "state", "date", from_scan=False)
    comparison = by_state_date.groupBy("state", "date").agg(
        bool_or(is_state).alias("is_published"),
        F.max(when(is_state, value)).alias("published"),
        count(weight).alias("counties"),
        total(weight).alias("covered_population"),
        ratio(F.sum(weight * value), F.sum(weight)).alias("county_mean"),
    )
    gap = col("published") - col("county_mean")
    return comparison.filter("is_published").drop("is_published").withColumn("gap", gap)


def mobility_case_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each county's smoothed mobility with its smoothed new cases zero to four weeks later.

    The correlation is null with fewer than `MIN_PAIRS` paired observations, or when either series is constant.
    """
    counts, population, reports, states, counties = read_tables(
        spark,
        data_dir,
        "county_counts",
        "county_population",
        "mobility_reports",
        "state_codes",
        "county_codes",
    )
    cases = get_reporting_counties(counts, population)
    smoothed = History.at_each("totals", History.smoothed_increment)
    case_curves = cases.frame.select(
        col("county_fips").alias("fips"), "region", smoothed.alias("new_cases")
    )
    daily_mobility = resolve_names(
        smooth_place_mobility(reports),
        states,
        require_dimension(counties, case_curves, ["fips"]),
    )
    lagged = daily_mobility.withColumn("lag_days", explode(lit(list(LAG_DAYS))))
    pairs = lagged.withColumn(
        "later_cases", get("new_cases", cases.day_of("date") + col("lag_days"))
    )
    return (
        require_values(pairs, ["later_cases"])
        .groupBy(col("region").alias("fips"), "lag_days")
        .agg(
            count("*").alias("pairs"),
            when(
                count("*") >= MIN_PAIRS,
                correlation("overall_pct_change", "later_cases"),
            ).alias("correlation"),
        )
    )
