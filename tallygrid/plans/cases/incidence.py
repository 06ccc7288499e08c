"""Per-capita incidence metrics compared across counties. Input series must have a positive `population`."""

from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    min_by,
    percentile_approx,
    struct,
    transform,
    when,
)

from tallygrid.functions import per_capita
from tallygrid.operators.graph import Neighborhoods
from tallygrid.operators.impute import fill_constant
from tallygrid.operators.joins import left_join_measures, join_skewed
from tallygrid.operators.ranking import add_positions, top_k, weighted_quantiles
from tallygrid.operators.reshape import (
    with_columns_no_pushdown,
    conform,
    require_values,
)
from tallygrid.operators.wide import DayArrays, day_columns
from tallygrid.operators.windows import label_runs
from tallygrid.plans.cases.series import (
    build_county_series,
    explode_daily_totals,
    read_series_with_population,
    weekly_cases,
)
from tallygrid.plans.geography.counties import by_state_code, with_residents
from tallygrid.plans.levels import COUNTRY
from tallygrid.sources.tables import read_table, read_tables
from tallygrid.workspace import checkpoint

HOTSPOTS_PER_STATE = 5

# Episode thresholds: minimum consecutive days and minimum weekly cases per 100,000.
MIN_EPISODE_DAYS = 7
HIGH_WEEKLY_PER_100K = 100

ONSET_CASES = 100

RESIDENT_QUANTILES = {
    "median_per_100k": Fraction(1, 2),
    "p90_per_100k": Fraction(9, 10),
}

# Percentiles for the map's color breaks, and their `percentile_approx` accuracy (1 / relative rank error).
BREAK_PERCENTILES = (20, 40, 60, 80, 95)
BREAK_ACCURACY = 1_000


def hotspot_top_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five counties with the highest weekly case rate for each state and date."""
    return rank_hotspots(read_series_with_population(spark, data_dir))


def rank_hotspots(series: DayArrays, top_n: int = HOTSPOTS_PER_STATE) -> DataFrame:
    """Return the `top_n` counties by weekly case rate for each state and date.

    Only counties with a non-null state and positive weekly cases are ranked. Ties go to the lower FIPS code.
    """
    series_by_state = series.transform(require_values, ["state"]).transform(
        by_state_code
    )
    with_new_cases = weekly_cases(series_by_state).filter(col("weekly_cases") > 0)
    rates = with_new_cases.withColumn(
        "weekly_per_100k", per_capita("weekly_cases", "population")
    )
    ranked = top_k(
        rates, ["state", "date"], [desc("weekly_per_100k"), "county_fips"], top_n
    )
    return ranked.select(
        "state", "date", "position", "county_fips", "weekly_cases", "weekly_per_100k"
    )


def outbreak_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's sustained high-incidence episodes, with their duration and earliest peak date."""
    return find_high_incidence_episodes(read_series_with_population(spark, data_dir))


def find_high_incidence_episodes(
    series: DayArrays,
    threshold: int = HIGH_WEEKLY_PER_100K,
    min_days: int = MIN_EPISODE_DAYS,
) -> DataFrame:
    """Find runs of at least `min_days` consecutive days with `threshold` or more weekly cases per 100,000.

    A day with a missing value ends the run.
    """
    high_days = weekly_cases(series).filter(
        100_000 * col("weekly_cases") >= threshold * col("population")
    )
    return (
        label_runs(high_days, ["county_fips"], "date", into="start_date")
        .groupBy("county_fips", "start_date")
        .agg(
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("high_days"),
            min_by("date", struct(-col("weekly_cases"), "date")).alias("peak_date"),
            F.max(per_capita("weekly_cases", "population")).alias("peak_per_100k"),
            (F.max("date") == lit(series.dates[-1])).alias("ongoing"),
        )
        .filter(col("high_days") >= min_days)
    )


def onset_aligned_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return epidemic curves aligned by days since each county's 100th case."""
    return align_curves_by_onset(read_series_with_population(spark, data_dir))


def align_curves_by_onset(
    series: DayArrays, onset_cases: int = ONSET_CASES
) -> DataFrame:
    """Compute the pooled and exact median rates by days since each county's total first reached `onset_cases`."""

    def add_onset_index(counties: DataFrame) -> DataFrame:
        reached_onset = transform("totals", lambda total: total >= onset_cases)
        with_onset = with_columns_no_pushdown(
            counties, {"onset": array_position(reached_onset, True).cast("int") - 1}
        )
        return checkpoint(
            with_onset.filter(col("onset") >= 0).select(
                "county_fips", "population", "totals", "onset"
            )
        )

    daily_rates = (
        explode_daily_totals(series.transform(add_onset_index))
        .withColumns(
            {
                "days_since_onset": col("day") - col("onset"),
                "rate": per_capita("total", "population"),
            }
        )
        .filter(col("days_since_onset") >= 0)
    )
    is_median_row = F.abs(2 * col("position") - col("group_size") - 1) <= 1
    return (
        add_positions(daily_rates, ["days_since_onset"], ["rate", "county_fips"])
        .groupBy("days_since_onset")
        .agg(
            count("*").alias("counties"),
            per_capita(F.sum("total"), F.sum("population")).alias("pooled_per_100k"),
            avg(when(is_median_row, col("rate"))).alias("median_per_100k"),
        )
    )


def weighted_median_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population-weighted median weekly case rate per date, for each state and the country."""
    return compute_resident_quantiles(read_series_with_population(spark, data_dir))


def compute_resident_quantiles(series: DayArrays) -> DataFrame:
    """Compute the population-weighted median and 90th percentile of county weekly case rates.

    Both are exact and not interpolated, so each equals an observed county rate.
    """
    counties = series.transform(
        conform, ["county_fips", "state", "population", "totals"]
    ).transform(checkpoint)
    # Count each county once for its state, if it has one, and once for the country (represented by a null area).
    areas = explode(array_distinct(array("state", lit(None))))
    daily = weekly_cases(counties.transform(lambda df: df.withColumn("area", areas)))
    rates = daily.withColumn("rate", per_capita("weekly_cases", "population"))
    return weighted_quantiles(
        rates, ["date", "area"], "rate", "population", "county_fips", RESIDENT_QUANTILES
    ).select(
        when(col("area").isNull(), "country").otherwise("state").alias("level"),
        coalesce("area", lit(COUNTRY)).alias("region"),
        "date",
        "population",
        *RESIDENT_QUANTILES,
    )


def neighbor_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's weekly case rate and the pooled rate of the counties it shares a ZIP code with."""
    neighborhoods = Neighborhoods.of(
        read_table(spark, data_dir, "zip_counties"), node="fips", group="zip"
    )
    return compute_neighbor_rates(
        read_series_with_population(spark, data_dir), neighborhoods
    )


def compute_neighbor_rates(
    series: DayArrays, neighborhoods: Neighborhoods
) -> DataFrame:
    """Compute each county's weekly case rate and its neighbors' pooled rate per date.

    Counties with null weekly cases on a date are excluded, both as output rows and as neighbors.
    """

    def explode_weekly_cases(counties: DataFrame) -> DataFrame:
        return weekly_cases(replace(series, frame=counties))

    counties = series.frame.select(
        col("county_fips").alias("node"), "population", "totals"
    )
    neighbor_sums = neighborhoods.sums(
        counties,
        ["weekly_cases", "population"],
        by=["date"],
        unfold=explode_weekly_cases,
    )
    rate = per_capita("weekly_cases", "population")
    county_rates = explode_weekly_cases(counties).select(
        "node", "date", rate.alias("own_per_100k")
    )
    neighbor_rates = neighbor_sums.select(
        "node", "date", "neighbors", rate.alias("neighbor_per_100k")
    )
    joined = left_join_measures(county_rates, [neighbor_rates], ["node", "date"])
    return fill_constant(joined, ["neighbors"]).withColumnRenamed("node", "county_fips")


def approx_incidence_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily quantiles of county cases per 100,000, for use as map color breaks."""
    return compute_map_breaks(read_series_with_population(spark, data_dir))


def compute_map_breaks(
    series: DayArrays, percentiles: tuple[int, ...] = BREAK_PERCENTILES
) -> DataFrame:
    """Return one row per date and percentile. A date's breaks share one quantile sketch, so they never decrease."""
    probabilities = [percentile / 100 for percentile in percentiles]
    breaks = percentile_approx(
        per_capita("total", "population"), probabilities, BREAK_ACCURACY
    )
    daily_breaks = (
        explode_daily_totals(series)
        .groupBy("date")
        .agg(count("*").alias("counties"), breaks.alias("breaks"))
    )
    exploded_breaks = explode(map_from_arrays(lit(list(percentiles)), "breaks")).alias(
        "percent", "break_per_100k"
    )
    return daily_breaks.select("date", "counties", exploded_breaks).select(
        "date", "percent", "counties", "break_per_100k"
    )


def county_death_rate_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's latest death rate, shrunk toward the state rate. Smaller counties shrink more."""
    counts, population = read_tables(
        spark, data_dir, "county_counts", "county_population"
    )
    latest_series = build_county_series(
        counts, "deaths", start=max(day_columns(counts.columns), default=None)
    )
    latest_totals = require_values(
        explode_daily_totals(latest_series.transform(with_residents, population)),
        ["state"],
    )
    return estimate_empirical_bayes_rates(
        checkpoint(latest_totals.select("county_fips", "state", "population", "total"))
    )


def estimate_empirical_bayes_rates(counties: DataFrame) -> DataFrame:
    """Compute the empirical Bayes estimate (Marshall, 1991) of `total` per capita from one row per county.

    The prior variance is the observed variance of a state's county rates minus the expected sampling variance.
    It determines `weight`, the fraction of a county's deviation from the state rate that is retained.
    """
    rate = col("total") / col("population")
    pooled_rate = F.sum("total") / F.sum("population")
    observed_variance = (
        F.sum(col("total") * rate) / F.sum("population") - pooled_rate**2
    )
    state_priors = counties.groupBy("state").agg(
        pooled_rate.alias("state_rate"),
        (observed_variance - pooled_rate / avg("population")).alias("real_variance"),
    )

    state_rate = col("state_rate")
    prior_variance = col("real_variance")
    sampling_variance = state_rate / col("population")
    has_excess_variance = (prior_variance > 0) & (state_rate > 0)
    weight = when(
        has_excess_variance, prior_variance / (prior_variance + sampling_variance)
    ).otherwise(0.0)
    return join_skewed(counties, state_priors, ["state"]).select(
        "county_fips",
        "state",
        (100_000 * rate).alias("raw_per_100k"),
        weight.alias("weight"),
        (100_000 * (state_rate + weight * (rate - state_rate))).alias(
            "shrunk_per_100k"
        ),
    )
