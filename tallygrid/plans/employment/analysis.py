"""Analyses of the monthly labor records as published, without interpolation."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    lit,
    max_by,
    min_by,
    nullif,
    struct,
    when,
)

from tallygrid.functions import month_end, positive
from tallygrid.operators.aggregate import keep_last
from tallygrid.operators.joins import join_as_of
from tallygrid.operators.reshape import require_values, since
from tallygrid.plans.cases.series import read_series
from tallygrid.plans.employment.report import read_records

# The last month before the epidemic affected the labor market.
BASELINE_MONTH = dt.date(2020, 2, 1)


def case_unemployment_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join daily county cases to the unemployment rate of the latest completed month.

    The panels interpolate toward the next month's rate, which leaks future data. This table does not, so use it
    to train forecasts. `age_days` is the number of days since the end of the matched month.
    """
    records = read_records(spark, data_dir).withColumn(
        "county_fips", col("fips").try_cast("bigint")
    )
    # Deduplicate again, since FIPS codes with and without leading zeros identify the same county.
    monthly = keep_last(
        records.repartition("county_fips"), ["county_fips", "month"], "line_no"
    )
    rates = monthly.select(
        "county_fips", "month", "unemp_rate", add_months("month", 1).alias("known_from")
    )
    series = read_series(spark, data_dir, "cases")
    daily_cases = series.by_day().select(
        "county_fips", "date", series.history("totals").now.alias("cases")
    )
    joined = join_as_of(daily_cases, rates, ["county_fips"], "date", "known_from")
    return joined.drop("known_from").withColumn(
        "age_days", datediff("date", month_end("month"))
    )


def unemployment_shock_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's rise in unemployment since February 2020 and the share since recovered.

    `jobs_lost` is null if baseline or peak employment is 0, which is how the report encodes a missing count.
    """
    is_baseline = col("month") == lit(BASELINE_MONTH)
    record = struct("month", "unemp_rate", nullif("employed", lit(0)).alias("employed"))
    counties = (
        since(read_records(spark, data_dir), "month", BASELINE_MONTH)
        .groupBy("fips")
        .agg(
            F.max(when(is_baseline, record)).alias("baseline"),
            min_by(
                record, when(~is_baseline, struct(-col("unemp_rate"), "month"))
            ).alias("peak"),
            max_by("unemp_rate", "month").alias("latest_rate"),
        )
    )
    baseline_rate = col("baseline.unemp_rate")
    peak_rate = col("peak.unemp_rate")
    return require_values(counties, ["baseline", "peak"]).select(
        "fips",
        baseline_rate.alias("baseline_rate"),
        col("peak.month").alias("peak_month"),
        peak_rate.alias("peak_rate"),
        "latest_rate",
        (col("baseline.employed") - col("peak.employed")).alias("jobs_lost"),
        ((peak_rate - col("latest_rate")) / positive(peak_rate - baseline_rate)).alias(
            "recovered_share"
        ),
    )
