"""Analyze how case and death rates vary with county demographics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, get, lit, log1p, posexplode

from tallygrid.functions import correlation, per_capita
from tallygrid.operators.joins import inner_join_panels, require_dimension
from tallygrid.operators.ranking import (
    ENTITIES_PER_SLICE,
    add_mean_ranks,
    add_positions,
)
from tallygrid.operators.regression import fit_least_squares
from tallygrid.operators.reshape import require_values
from tallygrid.operators.wide import DayArrays
from tallygrid.plans.cases.panels import explode_county_days, get_reporting_counties
from tallygrid.plans.cases.series import (
    explode_daily_totals,
    read_series_with_population,
)
from tallygrid.sources.schemas import CENSUS_ATTRIBUTES
from tallygrid.sources.tables import read_table, read_tables
from tallygrid.workspace import checkpoint

NUM_QUINTILES = 5

REGRESSORS = ["poverty", "income", "service", "production"]
MIN_COUNTIES_PER_FIT = 20


def poverty_quintile_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily pooled case and death rates per county poverty quintile, from lowest (1) to highest (5) poverty."""
    counties = get_reporting_counties(
        *read_tables(spark, data_dir, "county_counts", "county_population")
    )
    with_quintile = counties.transform(
        require_dimension,
        assign_poverty_quintiles(_read_census(spark, data_dir)),
        ["county_fips"],
    )
    total_population = F.sum("population")
    rates = [
        per_capita(F.sum(name), total_population).alias(f"{name}_per_100k")
        for name in ("cases", "deaths", "new_cases")
    ]
    return (
        require_values(explode_county_days(with_quintile), ["cases", "deaths"])
        .filter(col("population") > 0)
        .groupBy("quintile", "date")
        .agg(count("*").alias("counties"), total_population.alias("population"), *rates)
    )


def assign_poverty_quintiles(census: DataFrame) -> DataFrame:
    """Assign an exact `quintile` to each county that has a poverty rate. Ties are broken by FIPS code."""
    ranked = add_positions(
        require_values(census, ["poverty"]),
        [],
        ["poverty", "county_fips"],
        ENTITIES_PER_SLICE,
    )
    quintile = expr(f"1 + {NUM_QUINTILES} * (position - 1) DIV group_size").cast("int")
    return ranked.select("county_fips", quintile.alias("quintile"))


def demographic_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation of each census attribute with county case and death rates at every month end."""
    return compute_rank_correlations(
        read_series_with_population(spark, data_dir, feed=None),
        _read_census(spark, data_dir),
    )


def compute_rank_correlations(series: DayArrays, census: DataFrame) -> DataFrame:
    """Compute Spearman correlations over the counties where both values are non-null, using mean ranks for ties.

    Each month's rates are sorted once to get their ranks for all nine attributes, and each attribute is sorted
    once to get its ranks for all months.
    """
    key_cols = ["feed", "county_fips"]
    rates = [
        get("totals", series.day_of(lit(date))) / col("population")
        for date in series.month_ends
    ]
    array_cols = {"rates": array(*rates), "attributes": array(*CENSUS_ATTRIBUTES)}
    enriched = require_dimension(series.frame, census, ["county_fips"]).withColumns(
        array_cols
    )
    counties = checkpoint(enriched.select(*key_cols, *array_cols))

    def compute_pairwise_ranks(
        values_col: str, index_col: str, paired_col: str, num_paired: int
    ) -> DataFrame:
        """Explode `values_col` and rank each value once per element of `paired_col`, among counties where it is non-null."""
        exploded = counties.select(
            *key_cols, paired_col, posexplode(values_col).alias(index_col, "value")
        )
        paired_not_null = [col(paired_col)[i].isNotNull() for i in range(num_paired)]
        ranked = add_mean_ranks(
            require_values(exploded, ["value"]),
            ["feed", index_col],
            "value",
            paired_not_null,
        )
        return ranked.select(
            *key_cols, index_col, col("ranks").alias(f"{values_col}_ranks")
        )

    rate_ranks = compute_pairwise_ranks(
        "rates", "month", "attributes", len(CENSUS_ATTRIBUTES)
    )
    attribute_ranks = compute_pairwise_ranks(
        "attributes", "column", "rates", len(rates)
    )
    pairs = inner_join_panels(rate_ranks, attribute_ranks, key_cols).groupBy(
        "feed", "month", "column"
    )
    spearman = correlation(
        get("rates_ranks", "column"), get("attributes_ranks", "month")
    )
    return pairs.agg(count("*").alias("counties"), spearman.alias("spearman")).select(
        "feed",
        get(lit(series.month_ends), "month").alias("month_end"),
        get(lit(list(CENSUS_ATTRIBUTES)), "column").alias("attribute"),
        "counties",
        "spearman",
    )


def incidence_demographic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a daily least-squares regression of log county case rates on poverty, income and occupation mix."""
    return fit_daily_regressions(
        read_series_with_population(spark, data_dir), _read_census(spark, data_dir)
    )


def fit_daily_regressions(series: DayArrays, census: DataFrame) -> DataFrame:
    """Regress ln(1 + cases per 100,000) on `REGRESSORS` for each date, with income in thousands.

    Dates with fewer than 20 counties with complete data, no cases or no unique solution are excluded.
    """
    regressors = census.withColumn("income", col("income_per_cap") / 1000).select(
        "county_fips", *REGRESSORS
    )
    counties = series.transform(
        require_dimension, require_values(regressors, REGRESSORS), ["county_fips"]
    )
    outcome = log1p(per_capita("total", "population"))
    daily = (
        explode_daily_totals(counties)
        .filter(col("total") >= 0)
        .withColumn("outcome", outcome)
    )
    fits = fit_least_squares(
        daily, ["date"], REGRESSORS, "outcome", highest=F.max("total")
    )

    is_valid_fit = (
        (col("rows") >= MIN_COUNTIES_PER_FIT)
        & (col("highest") > 0)
        & col("intercept").isNotNull()
    )
    slopes = [col("slopes")[i].alias(f"b_{name}") for i, name in enumerate(REGRESSORS)]
    return fits.filter(is_valid_fit).select(
        "date", col("rows").alias("counties"), "intercept", *slopes, "r_squared"
    )


def _read_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw census attributes, keyed by `county_fips`."""
    census = read_table(spark, data_dir, "county_demographics")
    return census.select(col("id").alias("county_fips"), *CENSUS_ATTRIBUTES)
