"""County health measures rolled up to state level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallygrid.functions import per_capita
from tallygrid.operators.aggregate import mean_by_key, weighted_mean
from tallygrid.plans.geography.counties import with_residents
from tallygrid.plans.health.workbooks import (
    HEALTH_COLUMNS,
    build_health_table,
    read_selected_sheet_rows,
)
from tallygrid.sources.tables import read_tables

RATE_COLUMNS = (
    "premature_deaths_per_100k",
    "smokers_pct",
    "obese_pct",
    "uninsured_pct",
)


def state_health_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's premature death, smoking, obesity and uninsured rates, for comparison with case counts.

    Each rate is the population-weighted mean over counties with a non-null value, so a suppressed cell is
    not treated as 0. Duplicate rows for a county are averaged, so the county counts once.
    """
    files, states, population = read_tables(
        spark, data_dir, "landed_files", "state_codes", "county_population"
    )
    rows, _ = read_selected_sheet_rows(files, states)
    health = build_health_table(rows).withColumn(
        "county_fips", col("fips").try_cast("bigint")
    )
    counties = with_residents(
        mean_by_key(health, ["county_fips", "state"], HEALTH_COLUMNS), population
    )
    rates = counties.withColumn(
        "premature_deaths_per_100k", per_capita("premature_deaths", "population")
    )
    return weighted_mean(rates, ["state"], RATE_COLUMNS, "population")
