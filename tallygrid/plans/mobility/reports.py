"""Shared readers and filters for the worldwide mobility feed."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallygrid.functions import parse_date, row_mean
from tallygrid.operators.aggregate import keep_last
from tallygrid.operators.reshape import (
    with_columns_no_pushdown,
    repartition_by_size,
    filter_entities,
    require_values,
    since,
    split_by_depth,
)
from tallygrid.plans.levels import COUNTRY
from tallygrid.sources.schemas import MOBILITY_MEASURES
from tallygrid.sources.tables import read_table

# The state name and county name columns that identify a place.
PLACE_COLUMNS = ["sub_region_1", "sub_region_2"]


def overall_index() -> Column:
    """Return a report's overall mobility index: the mean of its non-null measures."""
    return row_mean(MOBILITY_MEASURES)


def add_report_date(reports: DataFrame) -> DataFrame:
    """Add a `date` column, which is null where `report_date` cannot be parsed."""
    return with_columns_no_pushdown(
        reports, {"date": parse_date("report_date", strict=False)}
    )


def filter_domestic_reports(reports: DataFrame) -> DataFrame:
    """Return the domestic reports at all levels, with `date` added by `add_report_date`."""
    return add_report_date(
        filter_entities(reports, "country_region_code", include=[COUNTRY])
    )


def undated_reports(domestic_reports: DataFrame) -> DataFrame:
    """Return the rows from `filter_domestic_reports` whose date could not be parsed."""
    return domestic_reports.filter(col("date").isNull()).drop("date")


def filter_dated_county_reports(
    reports: DataFrame, start: dt.date | None = None
) -> DataFrame:
    """Return the domestic county-level reports with a valid date, including duplicates and corrections."""
    _, _, county_reports = split_by_depth(
        filter_domestic_reports(reports), PLACE_COLUMNS
    )
    return since(require_values(county_reports, ["date"]), "date", start)


def read_place_days(spark: SparkSession, data_dir: str, **metrics: Column) -> DataFrame:
    """Read the latest report for each county place and date, with either the six measures or the given `metrics`.

    Metrics are computed before deduplication, so that only they are shuffled. The result is partitioned
    by place, so per-place windows need no further shuffle.
    """
    value_cols = [
        metric.alias(name) for name, metric in metrics.items()
    ] or MOBILITY_MEASURES
    reports = filter_dated_county_reports(
        read_table(spark, data_dir, "mobility_reports")
    )
    dedup_keys = [*PLACE_COLUMNS, "date"]
    return keep_last(
        repartition_by_size(
            reports.select(*dedup_keys, "report_no", *value_cols), *PLACE_COLUMNS
        ),
        dedup_keys,
        "report_no",
    ).drop("report_no")
