"""Daily cases and deaths for counties, states and the country."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallygrid.functions import pad_code, per_capita
from tallygrid.operators.aggregate import rollup_population, rollup_sum
from tallygrid.operators.joins import attach_scalar_columns, require_dimension
from tallygrid.operators.wide import DayArrays
from tallygrid.operators.windows import (
    add_excess_over_trailing_mean,
    add_smoothed_increments,
)
from tallygrid.plans.cases.series import build_case_death_series
from tallygrid.plans.geography.counties import (
    by_region,
    by_state_code,
    build_population_dimension,
)
from tallygrid.plans.levels import COUNTRY, START_DATE, Levels, write_levels
from tallygrid.sources.tables import read_tables
from tallygrid.workspace import stage

COUNTER_ARRAYS = {"cases": "totals", "deaths": "death_totals"}
COUNTERS = list(COUNTER_ARRAYS)
COUNT_COLUMNS = ["cases", "deaths", "population", "new_cases", "new_deaths"]
RATE_COLUMNS = [
    "cases_per_100k",
    "deaths_per_100k",
    "new_cases_per_100k",
    "new_deaths_per_100k",
]


def case_panels(
    spark: SparkSession,
    data_dir: str,
    *,
    start: dt.date | None = START_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Return daily county, state and country totals, with smoothed new counts and rates per 100,000."""
    counts, population = read_tables(
        spark, data_dir, "county_counts", "county_population"
    )
    return write_levels(
        build_case_panels(counts, population, start).stacked(), out_dir, "case_panels"
    )


def build_case_panels(
    counts: DataFrame,
    population: DataFrame,
    start: dt.date | None = START_DATE,
    compat: bool = False,
    num_partitions: int | None = None,
) -> Levels:
    """Build daily panels from the wide case and death feeds.

    New counts are seven-day rolling means of the daily changes. Days before `start` are dropped first, so the
    first change includes all earlier history. Downward revisions are floored at 0, except nationally. State
    and national rates use the full population, including counties that report no data.

    `compat` reproduces two metrics from earlier publications: national new deaths are the total minus its
    trailing mean, and new deaths per 100,000 are null rather than 0 when there is no population.

    All three levels explode the same array-packed county rows, which are staged so each feed is read once.
    If `num_partitions` is set, the county panel is repartitioned by region before it is exploded.
    """
    population_dim = stage(build_population_dimension(population))
    counties = _get_series_with_population(counts, population_dim, start).transform(
        stage
    )
    county = explode_county_days(
        counties.transform(by_region, num_partitions) if num_partitions else counties
    )

    country_population, state_population = rollup_population(population_dim, ["state"])
    _, state_sums = rollup_sum(
        _explode_county_totals(counties.transform(by_state_code)),
        ["state"],
        "date",
        COUNTERS,
    )
    state = require_dimension(
        state_sums, state_population, ["state"]
    ).withColumnRenamed("state", "region")
    [country_sums] = rollup_sum(state, [], "date", COUNTERS)
    country = attach_scalar_columns(
        country_sums, country_population.withColumn("region", lit(COUNTRY))
    )

    state = add_smoothed_increments(state, ["region"], "date", COUNTERS)
    country = add_smoothed_increments(country, ["region"], "date", COUNTERS, floor=None)
    if compat:
        country = add_excess_over_trailing_mean(
            country, ["region"], "date", "deaths", into="new_deaths"
        )
    return Levels(
        _add_rates(country.select("region", "date", *COUNT_COLUMNS), compat),
        _add_rates(state.select("region", "date", *COUNT_COLUMNS), compat),
        _add_rates(
            county.select("region", "date", "state", "county_name", *COUNT_COLUMNS),
            compat,
        ),
    )


def get_reporting_counties(
    counts: DataFrame, population: DataFrame, start: dt.date | None = START_DATE
) -> DayArrays:
    """Return the series for counties that report cases and appear in the population table.

    Deaths are null unless the county has the same state FIPS code in both feeds.
    """
    return _get_series_with_population(
        counts, build_population_dimension(population), start
    )


def _get_series_with_population(
    counts: DataFrame, population_dim: DataFrame, start: dt.date | None
) -> DayArrays:
    def enrich_counties(df: DataFrame) -> DataFrame:
        matched = require_dimension(df, population_dim.drop("state"), ["county_fips"])
        deaths = when(col("state_fips") == col("death_state_fips"), col("death_totals"))
        return matched.withColumns(
            {"region": pad_code("county_fips"), "death_totals": deaths}
        )

    return build_case_death_series(counts, start).transform(enrich_counties)


def explode_county_days(counties: DayArrays) -> DataFrame:
    """Explode `get_reporting_counties` output to one row per county and day, with totals and smoothed new counts."""
    smoothed = {
        f"new_{name}": counties.history(array).smoothed_increment()
        for name, array in COUNTER_ARRAYS.items()
    }
    return _explode_county_totals(counties).withColumns(smoothed)


def _explode_county_totals(counties: DayArrays) -> DataFrame:
    return counties.by_day().withColumns(
        {name: counties.history(array).now for name, array in COUNTER_ARRAYS.items()}
    )


def _add_rates(panel: DataFrame, compat: bool) -> DataFrame:
    rates = {
        rate: per_capita(rate.removesuffix("_per_100k"), "population")
        for rate in RATE_COLUMNS
    }
    if compat:
        rates["new_deaths_per_100k"] = per_capita(
            "new_deaths", "population", default=None
        )
    return panel.withColumns(rates)
