"""Imputation of rents and home values for every county and month by low-rank matrix completion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    array_repeat,
    avg,
    broadcast,
    col,
    count,
    exp,
    lit,
    log,
    map_from_entries,
    month,
    pmod,
    posexplode,
    transform,
)

from tallygrid.operators.completion import fit_low_rank
from tallygrid.operators.joins import attach_dimension
from tallygrid.operators.reshape import union_panels
from tallygrid.operators.sparse_rows import collect_sparse_rows
from tallygrid.operators.wide import month_columns
from tallygrid.plans.housing.monthly import (
    get_county_home_values,
    aggregate_county_rents,
)
from tallygrid.session import run_concurrently
from tallygrid.sources.sinks import write_report
from tallygrid.sources.tables import read_tables
from tallygrid.workspace import resolve_output_folder, stage

RANK = 5

# One in this many observed cells is held out from training for evaluation.
HOLD_OUT_EVERY = 7


def housing_matrix_completion(
    spark: SparkSession, data_dir: str, *, rank: int = RANK, out_dir: str | None = None
) -> DataFrame:
    """Estimate the rent and the home value of every known county in every month.

    The published table fills missing values with the national value, ignoring the county's level in other months.
    This job models the log of each measure as a matrix of low `rank`: a national trend plus a few latent factors
    with per-county loadings. A county with no observations gets the national trend, and a measure with no
    observations stays null. A measure with a non-positive value is fitted without the log transform.

    `completion_errors` reports the mean absolute error on the `held_out` cells against a monthly mean baseline.
    """
    indexes, crosswalk, counties = read_tables(
        spark, data_dir, "housing_indexes", "zip_counties", "county_codes"
    )
    months = list(month_columns(indexes.columns))
    feeds = {
        "rent_index": aggregate_county_rents(indexes, crosswalk),
        "home_value": get_county_home_values(indexes),
    }
    imputed = run_concurrently(
        spark,
        lambda name: impute_measure(feeds[name], name, counties, months, rank),
        feeds,
    )
    estimates = stage(union_panels(imputed))
    out_dir = resolve_output_folder(spark, out_dir, "housing_matrix_completion")
    write_report(completion_errors(estimates), out_dir, "completion_errors")
    return estimates


def impute_measure(
    observations: DataFrame, measure: str, counties: DataFrame, months: list, rank: int
) -> DataFrame:
    """Return an `estimate` of `measure` for every county and month, given observations keyed by `fips` and `date`."""
    month_ends = lit(months)

    def is_held_out(period: Column) -> Column:
        return pmod(col("fips") + month(month_ends[period]), lit(HOLD_OUT_EVERY)) == 0

    sparse = collect_sparse_rows(
        observations, ["fips"], array_position(month_ends, col("date")) - 1, measure
    )
    matrix = stage(
        attach_dimension(
            counties.select("fips"),
            sparse.withColumnRenamed("cells", "known"),
            ["fips"],
        )
    )
    training = matrix.withColumn(
        "cells", F.filter("known", lambda cell: ~is_held_out(cell["period"]))
    )
    min_value = training.agg(F.min(array_min("cells.value"))).first()[0]
    if min_value is None:
        completed = matrix.withColumn(
            "estimates", array_repeat(lit(None).cast("double"), len(months))
        )
    elif min_value > 0:
        log_cells = transform(
            "cells", lambda cell: cell.withField("value", log(cell["value"]))
        )
        log_training = training.withColumn("cells", log_cells)
        completed = fit_low_rank(log_training, len(months), rank - 1).complete(
            log_training
        )
        completed = completed.withColumn(
            "estimates", transform("estimates", lambda estimate: exp(estimate))
        )
    else:
        completed = fit_low_rank(training, len(months), rank - 1).complete(training)

    by_period = completed.select(
        "fips", "estimates", map_from_entries("known").alias("known")
    )
    observed_value = col("known")[col("period")]
    return by_period.select(
        "fips", "known", posexplode("estimates").alias("period", "estimate")
    ).select(
        "fips",
        lit(measure).alias("measure"),
        month_ends[col("period")].alias("month_end"),
        observed_value.alias("observed"),
        (observed_value.isNotNull() & is_held_out(col("period"))).alias("held_out"),
        "estimate",
    )


def completion_errors(df: DataFrame) -> DataFrame:
    """Compute each measure's mean absolute error on held-out cells, for the estimates and a monthly mean baseline."""
    means = (
        df.filter(~col("held_out"))
        .groupBy("measure", "month_end")
        .agg(avg("observed").alias("mean"))
    )
    held_out = attach_dimension(
        df.filter("held_out"), broadcast(means), ["measure", "month_end"]
    )
    return held_out.groupBy("measure").agg(
        count("*").alias("held_out_cells"),
        avg(F.abs(col("observed") - col("estimate"))).alias("completion_error"),
        avg(F.abs(col("observed") - col("mean"))).alias("national_mean_error"),
    )
