"""Predict which nursing homes will report new resident cases next week."""

import datetime as dt
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    exp,
    lag,
    lead,
    lit,
    log1p,
    when,
)

from tallygrid.functions import floor_at, ratio
from tallygrid.functions.columns import sum_columns
from tallygrid.operators.ranking import add_running_totals
from tallygrid.operators.reshape import require_values
from tallygrid.operators.windows import entity_window
from tallygrid.plans.care.facilities import (
    CONFIRMED,
    FACILITY_KEY,
    FACILITY_WEEK_KEY,
    get_latest_weekly_reports,
)
from tallygrid.sources.sinks import write_report
from tallygrid.sources.tables import read_table
from tallygrid.workspace import checkpoint, resolve_output_folder

log = logging.getLogger(__name__)

TRAIN_THROUGH = dt.date(2020, 6, 28)


def facility_outbreak_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    train_through: dt.date = TRAIN_THROUGH,
    out_dir: str | None = None,
) -> DataFrame:
    """Train on the weeks up to `train_through`, and return the predicted `risk` and actual outcome of later reports.

    The logistic regression is saved to `risk_model` as a Spark ML pipeline that scores the output of
    `build_risk_features`. Its ROC AUC on the held-out reports is written to `risk_model_quality`.
    """
    out_dir = resolve_output_folder(spark, out_dir, "facility_outbreak_risk")
    examples = checkpoint(
        require_values(
            build_risk_features(read_table(spark, data_dir, "facility_reports")),
            ["rose"],
        )
    )
    is_training = col("week_ending") <= lit(train_through)
    train_df = examples.filter(is_training)
    test_df = examples.filter(~is_training)
    if train_df.isEmpty():
        log.warning(
            "No facility has two successive weeks that start by %s, so all risks are even.",
            train_through,
        )
        risk = lit(0.5)
    else:
        model = train_risk_model(train_df)
        model.write().overwrite().save(f"{out_dir}/risk_model")
        risk = predict_risk(model)
    predictions = test_df.select(*FACILITY_WEEK_KEY, "rose", risk.alias("risk"))
    write_report(area_under_roc(predictions), out_dir, "risk_model_quality")
    return predictions


def train_risk_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression of the `rose` label on the feature columns from `build_risk_features`."""
    assembler = VectorAssembler(
        inputCols=examples.drop(*FACILITY_WEEK_KEY, "rose").columns,
        outputCol="features",
    )
    classifier = LogisticRegression(
        family="binomial", regParam=0.001, maxIter=50, tol=1e-4
    )
    return Pipeline(stages=[assembler, classifier]).fit(
        examples.withColumn("label", col("rose").cast("double"))
    )


def predict_risk(model: PipelineModel) -> Column:
    """Return the model's predicted probability as a native column expression.

    Rounding to six decimals masks floating-point noise from the order in which task gradients were summed.
    """
    assembler, classifier = model.stages
    terms = [
        float(weight) * col(name)
        for weight, name in zip(
            classifier.coefficients.toArray(), assembler.getInputCols()
        )
    ]
    return F.round(1 / (1 + exp(-classifier.intercept - sum_columns(terms))), 6)


def build_risk_features(reports: DataFrame) -> DataFrame:
    """Build point-in-time features and the `rose` label for each weekly report with a case total.

    `rose` is whether the total increased a week later, or null if that week is not reported. Null features become 0.
    """
    facility_window = entity_window([FACILITY_KEY], "week_ending")
    total = col(CONFIRMED)
    increase = floor_at(total - lag(total).over(facility_window))
    previous_increase = floor_at(
        lag(total).over(facility_window) - lag(total, 2).over(facility_window)
    )
    features: dict[str, Column] = {
        "is_rising": increase > 0,
        "was_rising": previous_increase > 0,
        "keeps_rising": (increase > 0) & (previous_increase > 0),
        "log_rise": log1p(increase),
        "has_had_cases": total > 0,
        "starts_with_cases": increase.isNull() & (total > 0),
        "short_of_staff": col("staff_shortage") == "Y",
        "log_beds": log1p(floor_at(coalesce("all_beds", "occupied_beds"))),
        "beds_unknown": coalesce("all_beds", "occupied_beds").isNull(),
    }
    has_next_week = (
        datediff(lead("week_ending").over(facility_window), "week_ending") == 7
    )
    return require_values(get_latest_weekly_reports(reports), [CONFIRMED]).select(
        *FACILITY_WEEK_KEY,
        when(has_next_week, lead(total).over(facility_window) > total).alias("rose"),
        *[
            coalesce(value.cast("double"), lit(0.0)).alias(name)
            for name, value in features.items()
        ],
    )


def area_under_roc(predictions: DataFrame) -> DataFrame:
    """Return one row with the exact ROC AUC: the probability that a positive has a higher `risk` than a negative.

    `rose` is the label, and ties count as half. The AUC is null unless both classes are present.
    """
    class_counts = predictions.groupBy("risk").agg(
        count_if("rose").alias("rises"), count_if(~col("rose")).alias("calms")
    )
    cumulative_counts = add_running_totals(class_counts, [], ["risk"], ["calms"])
    u_statistic = F.sum(col("rises") * (col("calms_so_far") - col("calms") / 2))
    pair_count = F.sum("rises").cast("double") * F.sum("calms")
    report_count = F.sum("rises") + F.sum("calms")
    return cumulative_counts.agg(
        report_count.alias("reports"),
        ratio(u_statistic, pair_count).alias("area_under_roc"),
    )
