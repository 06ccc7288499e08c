"""Mean-preserving temporal disaggregation of monthly labor metrics to daily values."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallygrid.functions import month_end
from tallygrid.operators.disaggregate import disaggregate, require_period_means
from tallygrid.operators.reshape import since
from tallygrid.plans.employment.panels import FIRST_MONTH
from tallygrid.plans.employment.report import METRIC_COLUMNS, read_records
from tallygrid.workspace import stage


def employment_daily_disaggregation(
    spark: SparkSession, data_dir: str, *, start: dt.date | None = FIRST_MONTH
) -> DataFrame:
    """Disaggregate each county's monthly labor metrics into the smoothest daily series that preserves monthly means.

    The panels assign a month's value to its first day and interpolate linearly, so daily values do not average to
    the reported value and the last month has only one day. This job preserves the means and validates them. Missing
    months are interpolated, with `reported` set to false. The series may overshoot near a sudden jump, even below 0.
    """
    monthly = stage(
        since(read_records(spark, data_dir), "month", start).withColumn(
            "month_end", month_end("month")
        )
    )
    daily = disaggregate(monthly, ["fips"], "month", "month_end", METRIC_COLUMNS)
    require_period_means(daily, monthly, ["fips"], "month", METRIC_COLUMNS)
    return daily.select(
        "fips", "date", col("month").isNotNull().alias("reported"), *METRIC_COLUMNS
    )
