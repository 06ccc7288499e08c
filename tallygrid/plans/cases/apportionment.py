"""Apportion state cases that have no assigned county and are therefore excluded from the panels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from tallygrid.operators.aggregate import keep_last
from tallygrid.operators.joins import SERIES_PER_SHARD, attach_dimension, join_skewed
from tallygrid.operators.ranking import add_running_totals
from tallygrid.operators.wide import DayArrays
from tallygrid.plans.cases.series import build_county_series
from tallygrid.plans.geography.counties import UNASSIGNED_FIPS, with_residents
from tallygrid.sources.tables import read_tables
from tallygrid.workspace import checkpoint


def unallocated_case_apportionment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each state's unassigned cases to its counties as integers, in proportion to population.

    Only counties with a positive population and a known state are included. A null or negative pool is treated as 0.
    """
    counts, population = read_tables(
        spark, data_dir, "county_counts", "county_population"
    )
    counties = build_county_series(counts, "cases").transform(
        with_residents, population
    )
    daily = counties.transform(
        _join_unassigned_cases, aggregate_unassigned_cases(counts)
    ).by_day()
    count_columns = {
        "cases": counties.history("totals").now,
        "pool": greatest(counties.history("pools").now, lit(0)),
    }
    allocations = allocate_by_largest_remainder(
        daily.withColumns(count_columns).drop("totals", "pools")
    )
    adjusted_cases = col("cases") + col("allocated")
    return allocations.select(
        "county_fips",
        "date",
        "state",
        "cases",
        "allocated",
        adjusted_cases.alias("adjusted_cases"),
    )


def aggregate_unassigned_cases(counts: DataFrame) -> DataFrame:
    """Return one row per state, with its daily totals of unassigned cases in the `pools` array."""
    unassigned = counts.filter(
        (col("feed") == "cases") & (col("county_fips") == UNASSIGNED_FIPS)
    )
    packed = DayArrays.pack(unassigned, ["state", "row_no"], "pools").frame
    return keep_last(packed, ["state"], "row_no").drop("row_no")


def allocate_by_largest_remainder(daily: DataFrame) -> DataFrame:
    """Add `allocated`, each county's integer share of its state's `pool` on that date.

    Each county gets the floor of its quota. The remaining cases go to the largest remainders, with ties broken by
    lowest FIPS code, so the allocations sum to the pool. Integer arithmetic keeps tie comparisons exact.
    """
    quotas = daily.withColumns(
        {
            "whole": expr("pool * population DIV state_population"),
            "short_of_next": expr(
                "state_population - pool * population % state_population"
            ),
            "counties": lit(1),
        }
    )
    ranked = add_running_totals(
        quotas,
        ["date", "state"],
        ["short_of_next", "county_fips"],
        ["counties", "whole"],
    )
    gets_extra_case = col("counties_so_far") <= col("pool") - col("whole_total")
    return ranked.select(
        *daily.columns, (col("whole") + gets_extra_case.cast("int")).alias("allocated")
    )


def _join_unassigned_cases(counties: DataFrame, pools: DataFrame) -> DataFrame:
    county_totals = counties.select("county_fips", "state", "population", "totals")
    state_populations = county_totals.groupBy("state").agg(
        F.sum("population").alias("state_population")
    )
    states = attach_dimension(state_populations, pools, ["state"])
    return checkpoint(
        join_skewed(county_totals, states, ["state"], rows_per_shard=SERIES_PER_SHARD)
    )
