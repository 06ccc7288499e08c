"""State- and country-level hospital occupancy estimates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallygrid.functions import parse_date, ratio, whole_number
from tallygrid.functions.columns import plain_name
from tallygrid.operators.aggregate import mean_by_key
from tallygrid.operators.checks import warn_on_missing_columns
from tallygrid.operators.resample import densify, interpolate
from tallygrid.operators.reshape import conform, drop_description_rows, split_total
from tallygrid.operators.windows import rolling_mean
from tallygrid.plans.levels import COUNTRY, Levels, write_levels
from tallygrid.sources.landed import csv_records, field
from tallygrid.sources.sinks import quarantine_rows
from tallygrid.sources.tables import read_table
from tallygrid.workspace import checkpoint

HOSPITAL_FOLDER = "hospital/"
DATE_FORMAT = "ddMMMyyyy"
BED_COUNTS = ("beds_total", "beds_occupied", "beds_epidemic", "icu_occupied")

# Identifier columns, and the default measure schema used when the caller does not supply one.
HOSPITAL_LABELS = ("state", "state_name", "collection_date")
HOSPITAL_MEASURES = dict.fromkeys(BED_COUNTS, "bigint") | {"notes": "string"}


def hospital_panels(
    spark: SparkSession,
    data_dir: str,
    *,
    schema: Mapping[str, str] = HOSPITAL_MEASURES,
    out_dir: str | None = None
) -> DataFrame:
    """Load the landed hospital estimates as typed state and country rows, without deduplicating.

    `schema` maps measure headers to types. A measure missing from a file is null and triggers a warning.
    Records with an unparseable date, including each file's column description row, are quarantined.
    """
    raw_records = checkpoint(
        parse_hospital_csv(read_table(spark, data_dir, "landed_files"))
    )
    warn_on_missing_columns(raw_records.filter(col("record_no") == 1), "path", schema)
    records = normalize_hospital_records(raw_records, schema)
    undated_records = records.filter(
        parse_date("date", DATE_FORMAT, strict=False).isNull()
    )
    quarantine_rows(undated_records, out_dir, "undated_hospital_records")
    return write_levels(
        build_hospital_panels(records).stacked(), out_dir, "hospital_panels"
    )


def hospital_occupancy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free daily bed occupancy series for each state and the country, ready to join to the panels.

    Duplicate estimates for a day are averaged, and missing days or values are interpolated.
    `weekly_occupancy` is the trailing seven-day mean.
    """
    records = normalize_hospital_records(
        parse_hospital_csv(read_table(spark, data_dir, "landed_files"))
    )
    estimates = (
        build_hospital_panels(checkpoint(records))
        .stacked()
        .withColumnRenamed("state", "region")
    )
    series_key = ["level", "region"]
    reported = mean_by_key(estimates, [*series_key, "date"], BED_COUNTS).withColumn(
        "reported", lit(True)
    )
    daily = interpolate(
        densify(reported, series_key, "date"), series_key, "date", BED_COUNTS
    ).fillna(False, ["reported"])
    with_ratios = daily.withColumns(
        {
            "occupancy": ratio("beds_occupied", "beds_total"),
            "epidemic_share": ratio("beds_epidemic", "beds_occupied"),
        }
    )
    return rolling_mean(
        with_ratios, series_key, "date", "occupancy", into="weekly_occupancy"
    )


def parse_hospital_csv(files: DataFrame) -> DataFrame:
    """Parse the files in the hospital folder with `csv_records`."""
    return csv_records(files.filter(col("path").startswith(HOSPITAL_FOLDER)))


def normalize_hospital_records(
    raw_records: DataFrame, schema: Mapping[str, str] = HOSPITAL_MEASURES
) -> DataFrame:
    """Map `parse_hospital_csv` output to one schema, regardless of each file's header. `date` remains a string."""

    def cast_field(header: str, data_type: str) -> Column:
        return (
            whole_number(field(header))
            if data_type == "bigint"
            else field(header).try_cast(data_type)
        )

    return raw_records.select(
        "path",
        "record_no",
        field("state").alias("state"),
        field("state_name").alias("state_name"),
        field("collection_date").alias("date"),
        *[
            cast_field(header, data_type).alias(plain_name(header))
            for header, data_type in schema.items()
        ],
    )


def build_hospital_panels(records: DataFrame) -> Levels:
    """Split records into country and state panels. Country rows are as published, not summed. There are no counties."""
    dated_records = drop_description_rows(records, "date", DATE_FORMAT)
    return Levels(
        *split_total(
            conform(dated_records, keep=records.columns, drop=["path", "record_no"]),
            "state",
            COUNTRY,
        )
    )
