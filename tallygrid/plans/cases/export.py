"""Export case counts as CSV for spreadsheet users."""

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    lit,
    nullif,
    try_element_at,
)

from tallygrid.functions import pad_code
from tallygrid.operators.wide import DayArrays
from tallygrid.plans.cases.series import read_series
from tallygrid.sources.sinks import read_csv, write_csv
from tallygrid.workspace import resolve_output_folder


def county_monthly_wide_export(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export each county's monthly new cases as CSV partitioned by state, and return the data as read back.

    The state is also kept as a data column so that each file is self-contained. Large states span several files.
    """
    monthly = pivot_monthly_new_cases(read_series(spark, data_dir, "cases"))
    path = f"{resolve_output_folder(spark, out_dir, 'county_monthly_wide_export')}/monthly_cases"
    export_df = monthly.withColumn("in_state", col("state"))
    write_csv(export_df.hint("rebalance", "in_state"), path, partition_by="in_state")
    return read_csv(spark, path, export_df.schema).select(*monthly.columns)


def pivot_monthly_new_cases(series: DayArrays) -> DataFrame:
    """Pivot new cases to one row per county and one column per month.

    Each value is the month's last non-null total minus the last non-null total before that month.
    """

    def last_non_null_total(start: int, stop: int) -> Column:
        return try_element_at(
            array_compact(F.slice("totals", start + 1, stop - start)), lit(-1)
        )

    month_columns = []
    for name, dates in groupby(series.dates, key=lambda date: f"cases_{date:%Y_%m}"):
        offsets = [(date - series.dates[0]).days for date in dates]
        month_columns.append(
            (
                last_non_null_total(offsets[0], offsets[-1] + 1)
                - coalesce(last_non_null_total(0, offsets[0]), lit(0))
            ).alias(name)
        )
    state = coalesce(nullif("state", lit("")), lit("unknown"))
    return series.frame.select(
        pad_code("county_fips").alias("fips"), state.alias("state"), *month_columns
    )
