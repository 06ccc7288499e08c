"""Housing affordability trends and bootstrap standard errors for the state home value index."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    crc32,
    explode,
    first,
    get,
    lit,
    month,
    pandas_udf,
    pmod,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from tallygrid.functions import ratio
from tallygrid.operators.joins import attach_dimension, require_dimension
from tallygrid.operators.ranking import assign_blocks
from tallygrid.operators.reshape import repartition_full_width
from tallygrid.operators.windows import entity_window
from tallygrid.plans.geography.counties import with_residents
from tallygrid.plans.housing.monthly import (
    get_county_home_values,
    build_county_months,
    select_years,
    select_latest_month,
)
from tallygrid.plans.housing.panels import YEAR
from tallygrid.sources.tables import read_tables
from tallygrid.workspace import checkpoint

# With this many resamples, the Monte Carlo error of a standard error is about 3%.
NUM_RESAMPLES = 500
COUNTIES_PER_BLOCK = 1_000


def housing_affordability_trend(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Compute monthly county price-to-rent and rent-to-income ratios, and year-over-year rent and value changes."""
    indexes, crosswalk, census = read_tables(
        spark, data_dir, "housing_indexes", "zip_counties", "county_demographics"
    )
    county_months = build_county_months(
        select_years(indexes, year - 1, year), crosswalk
    )
    incomes = census.select(col("id").alias("fips"), "income_per_cap")
    prior_year_window = entity_window(
        ["fips"], F.year("date") * 12 + month("date")
    ).rangeBetween(-12, -12)
    annual_rent = 12 * col("rent_index")
    trend = attach_dimension(county_months, incomes, ["fips"]).select(
        "fips",
        col("date").alias("month_end"),
        ratio("home_value", annual_rent).alias("price_to_rent"),
        ratio(annual_rent, "income_per_cap").alias("rent_to_income"),
        (ratio("rent_index", first("rent_index").over(prior_year_window)) - 1).alias(
            "rent_change"
        ),
        (ratio("home_value", first("home_value").over(prior_year_window)) - 1).alias(
            "value_change"
        ),
    )
    return trend.filter(F.year("month_end") == year)


def state_home_value_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's latest population-weighted home value and its standard error by bootstrapping counties."""
    indexes, codes, population = read_tables(
        spark, data_dir, "housing_indexes", "county_codes", "county_population"
    )
    home_values = get_county_home_values(select_latest_month(indexes)).select(
        "fips", "home_value"
    )
    with_state = require_dimension(home_values, codes.select("fips", "state"), ["fips"])
    counties = checkpoint(with_residents(with_state, population, "fips"))
    states = counties.groupBy("state").agg(
        count("*").alias("counties"),
        (F.sum(col("home_value") * col("population")) / F.sum("population")).alias(
            "home_value"
        ),
        (F.min("home_value") < F.max("home_value")).alias("varies"),
    )
    stderr = when(col("varies"), col("standard_error")).otherwise(0.0)
    return (
        states.join(bootstrap_standard_errors(counties), "state")
        .withColumn("standard_error", stderr)
        .drop("varies")
    )


def bootstrap_standard_errors(
    counties: DataFrame,
    num_resamples: int = NUM_RESAMPLES,
    block_size: int = COUNTIES_PER_BLOCK,
) -> DataFrame:
    """Compute each state's bootstrap `standard_error` of the population-weighted `home_value`.

    Each resample draws n of the state's n counties uniformly with replacement, for any n. Counties are split into
    blocks of bounded size. Each block computes its multinomial share of the n draws and samples locally, so only
    partial sums are shuffled. All draws are seeded, so results are deterministic across reruns and task retries.
    """

    @pandas_udf("array<int>")
    def draw_counts_udf(
        seeds: pd.Series, group_sizes: pd.Series, block_ids: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [
                sample_block_draw_counts(*args, block_size, num_resamples)
                for args in zip(seeds, group_sizes, block_ids)
            ]
        )

    bucketed = assign_blocks(counties, ["state"], ["fips"], block_size)
    members = sort_array(collect_list(struct("fips", "home_value", "population")))
    blocks = bucketed.groupBy("state", "group_size", "block").agg(
        members.alias("members"), F.min("fips").alias("seed")
    )
    sampled = get(
        "members",
        pmod(xxhash64("seed", "resample", "draw"), size("members")).cast("int"),
    )
    means = (
        repartition_full_width(blocks, "seed")
        .withColumn("shares", draw_counts_udf(crc32("state"), "group_size", "block"))
        .select(
            "state",
            "seed",
            "members",
            posexplode_outer("shares").alias("resample", "draws"),
        )
        .filter(col("draws") > 0)
        .withColumn("draw", explode(sequence(lit(1), "draws")))
        .groupBy("state", "resample")
        .agg(
            (
                F.sum(sampled["home_value"] * sampled["population"])
                / F.sum(sampled["population"])
            ).alias("mean")
        )
    )
    # Single precision is sufficient, and masks rounding differences caused by nondeterministic summation order.
    return means.groupBy("state").agg(
        stddev_samp("mean").cast("float").cast("double").alias("standard_error")
    )


def sample_block_draw_counts(
    seed: int, num_counties: int, block_id: int, block_size: int, num_resamples: int
) -> np.ndarray:
    """Return the number of draws that fall into one block of a state, for each resample.

    The draws are split binomially between the two halves of the block range, then repeatedly within the half that
    contains this block. Each split is seeded by its range, so all blocks compute the same split without coordination.
    """
    num_blocks = math.ceil(num_counties / block_size)
    start, end, draws = 0, num_blocks, np.full(num_resamples, num_counties)
    while end - start > 1:
        mid = (start + end) // 2
        low, split, high = (
            math.ceil(boundary * num_counties / num_blocks)
            for boundary in (start, mid, end)
        )
        left_draws = np.random.default_rng([seed, start, end]).binomial(
            draws, (split - low) / (high - low)
        )
        start, end, draws = (
            (start, mid, left_draws)
            if block_id < mid
            else (mid, end, draws - left_draws)
        )
    return draws
