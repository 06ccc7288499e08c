"""County FIPS codes and populations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit, when

from tallygrid.functions import ratio
from tallygrid.functions.columns import all_of
from tallygrid.operators.aggregate import keep_first, rollup_population, share_of_parent
from tallygrid.operators.joins import attach_scalar_columns, require_dimension
from tallygrid.operators.reshape import filter_entities, union_panels
from tallygrid.sources.tables import read_table, read_tables

# Placeholder FIPS codes that feeds use for counts not assigned to a county and for a cruise ship.
UNASSIGNED_FIPS = 0
CRUISE_SHIP_FIPS = 6000


def filter_valid_counties(df: DataFrame, code: str = "county_fips") -> DataFrame:
    """Drop rows whose FIPS code is null or a placeholder."""
    return filter_entities(df, code, exclude=[CRUISE_SHIP_FIPS], above=UNASSIGNED_FIPS)


def by_state_code(df: DataFrame, code: str = "county_fips") -> DataFrame:
    """Repartition compact county rows by `state_code` (FIPS DIV 1000) before they are exploded to daily rows.

    This co-locates a state's counties, so its daily sums are mostly aggregated map-side before the next shuffle.
    A state code has at most a thousand counties and a large state spans several codes, so there are no hot keys.
    """
    return df.withColumn("state_code", expr(f"{code} DIV 1000")).repartition(
        "state_code"
    )


def by_region(df: DataFrame, tasks: int) -> DataFrame:
    """Repartition compact county rows by `region`, so daily rows exploded from several feeds join without a shuffle."""
    return df.repartition(tasks, "region")


def build_population_dimension(population: DataFrame) -> DataFrame:
    """Deduplicate by FIPS code, placeholders included, keeping the first row's `state` and `population`."""
    return keep_first(population, ["county_fips"], "row_no").select(
        "county_fips", "state", "population"
    )


def with_residents(
    df: DataFrame, population: DataFrame, code: str = "county_fips"
) -> DataFrame:
    """Add `population`, and keep only the counties where it is positive."""
    population_dim = build_population_dimension(population).filter(
        col("population") > 0
    )
    return require_dimension(
        df, population_dim.select(col("county_fips").alias(code), "population"), [code]
    )


def population_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated population dimension with each county's share of state and national population.

    A county's first row is used, even if a later one differs. Counties without a state are excluded from
    the national total.
    """
    population = read_table(spark, data_dir, "county_population")
    counties = build_population_dimension(population)
    row_counts = population.groupBy("county_fips").agg(count("*").alias("listings"))
    national_total, _ = rollup_population(counties, ["state"])
    shares = share_of_parent(
        require_dimension(counties, row_counts, ["county_fips"]), "state", "population"
    )
    return attach_scalar_columns(
        shares, national_total.toDF("country_population")
    ).select(
        "county_fips",
        "state",
        "population",
        "listings",
        "state_population",
        "country_population",
        "state_share",
        ratio("population", "country_population").alias("country_share"),
    )


def county_key_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile county FIPS codes across lookups and feeds to find missing keys, duplicates and state mismatches.

    Joins on the code silently drop or duplicate such counties. A county is `consistent` if it has at least one
    ZIP code, exactly one row in every other source, and the same state throughout.
    """
    codes, population, census, crosswalk, counts = read_tables(
        spark,
        data_dir,
        "county_codes",
        "county_population",
        "county_demographics",
        "zip_counties",
        "county_counts",
    )
    feed_source = when(col("feed") == "cases", "case_rows").when(
        col("feed") == "deaths", "death_rows"
    )
    source_keys = union_panels(
        df.toDF("source", "county_fips", "state")
        for df in (
            codes.select(lit("code_rows"), "fips", "state"),
            population.select(lit("population_rows"), "county_fips", "state"),
            census.select(lit("demographic_rows"), "id", "state"),
            crosswalk.select(lit("zip_rows"), "fips", lit(None).cast("string")),
            counts.filter(feed_source.isNotNull()).select(
                feed_source, "county_fips", "state"
            ),
        )
    )
    sources = [
        "code_rows",
        "population_rows",
        "demographic_rows",
        "zip_rows",
        "case_rows",
        "death_rows",
    ]
    source_counts = [
        count_if(col("source") == source).alias(source) for source in sources
    ]
    exactly_once = all_of(
        col(name) == 1 for name in [*sources, "states"] if name != "zip_rows"
    )
    return (
        filter_valid_counties(source_keys)
        .groupBy("county_fips")
        .agg(*source_counts, count_distinct("state").alias("states"))
        .withColumn("consistent", exactly_once & (col("zip_rows") > 0))
    )
