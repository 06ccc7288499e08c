"""Rent imputation for the many counties missing from the rent feed, using neighbors or a regression model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    broadcast,
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    ln,
    percentile_approx,
    sequence,
)

from tallygrid.functions import positive
from tallygrid.operators.joins import attach_scalar_columns, attach_dimension
from tallygrid.operators.outward import fill_from_neighbors
from tallygrid.operators.ranking import add_positions
from tallygrid.operators.regression import (
    fit_least_squares,
    predict_linear,
    standardize,
)
from tallygrid.operators.reshape import conform, require_values
from tallygrid.plans.housing.monthly import (
    build_county_months,
    aggregate_county_rents,
    select_latest_month,
)
from tallygrid.sources.sinks import write_report
from tallygrid.sources.tables import read_tables
from tallygrid.workspace import checkpoint, resolve_output_folder

NUM_FOLDS = 10
RIDGE_PENALTY = 2.0

# Rent model inputs: magnitudes are log-transformed, and shares are not.
LOG_INPUTS = ("home_value", "income_per_cap", "total_pop")
LINEAR_INPUTS = ("poverty", "production")
INPUTS = LOG_INPUTS + LINEAR_INPUTS


def rent_neighbor_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing county rents breadth-first from neighbors, as a local alternative to the national fallback.

    Counties are neighbors if they share a postal code. `hops` is the distance to the nearest county with an observed
    rent in the latest month, and each county gets the mean of its neighbors that are one hop closer. Counties with
    no path to an observed rent stay null.
    """
    indexes, crosswalk = read_tables(spark, data_dir, "housing_indexes", "zip_counties")
    observed = aggregate_county_rents(select_latest_month(indexes), crosswalk).select(
        col("fips").alias("node"), "rent_index"
    )
    filled = fill_from_neighbors(
        crosswalk.select("fips", "zip").toDF("node", "group"), observed, "rent_index"
    )
    return attach_dimension(
        crosswalk.select("fips").distinct(),
        filled.withColumnRenamed("node", "fips"),
        ["fips"],
    )


def rent_imputation_model(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Return each census county's latest observed rent, if any, and a prediction from its demographics and home value.

    Predictions are out-of-fold, so a county's own rent never leaks into its prediction. The mean absolute error is
    written to `rent_model_errors`, along with that of a median rent baseline.
    """
    census, indexes, crosswalk = read_tables(
        spark, data_dir, "county_demographics", "housing_indexes", "zip_counties"
    )
    housing = build_county_months(select_latest_month(indexes), crosswalk)
    observed = conform(
        housing, drop=["date"], rename={"fips": "id", "rent_index": "observed_rent"}
    )
    predictions = checkpoint(
        predict_rents(checkpoint(attach_dimension(census, observed, ["id"])))
    )
    write_report(
        evaluate_rent_predictions(predictions),
        resolve_output_folder(spark, out_dir, "rent_imputation_model"),
        "rent_model_errors",
    )
    return predictions


def predict_rents(counties: DataFrame) -> DataFrame:
    """Predict rents by cross-fitted ridge regression on log rent, scoring each fold with a model fit on the others.

    Predictions are clipped to the range of their model's training rents. Only the ten models are broadcast.
    """
    features = _build_rent_features()
    log_columns = {name: ln(positive(name)) for name in LOG_INPUTS} | {
        "log_rent": ln(positive("observed_rent"))
    }
    with_logs = counties.withColumns(log_columns).withColumn(
        "is_observed", col("log_rent").isNotNull()
    )
    # Assign folds by rank rather than by hash so that every model has training data, even with few observed rents.
    with_folds = add_positions(with_logs, ["is_observed"], ["id"]).withColumn(
        "fold", (col("position") % NUM_FOLDS).cast("int")
    )
    examples = checkpoint(
        standardize(with_folds, INPUTS, "scores").withColumns(features)
    )

    other_folds = array_remove(sequence(lit(0), lit(NUM_FOLDS - 1)), col("fold"))
    training = examples.filter("is_observed").withColumn("fold", explode(other_folds))
    clip_bounds = {"low": F.min("log_rent"), "high": F.max("log_rent")}
    models = fit_least_squares(
        training, ["fold"], list(features), "log_rent", RIDGE_PENALTY, **clip_bounds
    )

    prediction = exp(least(greatest(predict_linear(list(features)), "low"), "high"))
    with_models = attach_dimension(examples, broadcast(models), ["fold"])
    return with_models.select(
        "id", "observed_rent", F.round(prediction, 4).alias("predicted_rent")
    )


def _build_rent_features() -> dict[str, Column]:
    """Build feature columns from the standardized inputs, in which missing values are mean-imputed.

    Interaction terms give the other inputs separate slopes when the home value is missing, since they must then
    act as proxies for it.
    """
    z_scores = {name: col("scores")[i] for i, name in enumerate(INPUTS)}
    value_missing = col("home_value").isNull().cast("double")
    interactions = {
        f"{name}_alone": score * value_missing
        for name, score in z_scores.items()
        if name != "home_value"
    }
    return (
        {f"{name}_score": score for name, score in z_scores.items()}
        | interactions
        | {"no_value": value_missing}
    )


def evaluate_rent_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the predictions and of a median baseline."""
    observed = require_values(predictions, ["observed_rent"])
    median = observed.agg(percentile_approx("observed_rent", 0.5).alias("median_rent"))
    return attach_scalar_columns(observed, median).agg(
        count("*").alias("counties"),
        avg(F.abs(col("predicted_rent") - col("observed_rent"))).alias("model_error"),
        avg(F.abs(col("median_rent") - col("observed_rent"))).alias("median_error"),
    )
