"""Parse the pipe-delimited labor report into typed monthly records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tallygrid.functions import (
    compose_code,
    is_blank,
    parse_count,
    parse_period,
    parse_rate,
)
from tallygrid.functions.columns import all_of
from tallygrid.operators.aggregate import keep_last
from tallygrid.operators.joins import attach_dimension
from tallygrid.operators.reshape import (
    with_columns_no_pushdown,
    filter_prefix,
    has_prefix,
)
from tallygrid.sources.delimited import read_report, split_fields
from tallygrid.sources.sinks import quarantine_rows, write_table
from tallygrid.sources.tables import read_table
from tallygrid.workspace import checkpoint, resolve_output_folder

# Record fields in file order, and the key prefix that identifies county records.
FIELDS = (
    "key",
    "state_code",
    "county_code",
    "name",
    "period",
    "labor_force",
    "employed",
    "unemployed",
    "unemp_rate",
)
COUNTY_PREFIX = "CN"
SEPARATOR = "|"

LABOR_COUNTS = ["labor_force", "employed", "unemployed"]
METRIC_COLUMNS = [*LABOR_COUNTS, "unemp_rate"]
RECORD_COLUMNS = ["fips", "month", "preliminary", *METRIC_COLUMNS]


def employment_report_ingest(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest the labor report and return each line's status and, if it can be parsed, its typed record.

    Accepted records are written to `monthly_employment`, and malformed lines are quarantined with their raw text.
    """
    out_dir = resolve_output_folder(spark, out_dir, "employment_report_ingest")
    parsed = checkpoint(parse_lines(read_table(spark, data_dir, "employment_lines")))
    quarantine_rows(get_malformed_lines(parsed), out_dir, "malformed_employment_lines")
    accepted = write_table(
        get_latest_valid_records(parsed), f"{out_dir}/monthly_employment"
    )
    flagged = attach_dimension(
        parsed,
        accepted.select("line_no", lit("accepted").alias("outcome")),
        ["line_no"],
    )
    status = coalesce("flaw", "outcome", lit("replaced"))
    return flagged.select("line_no", status.alias("status"), *RECORD_COLUMNS)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into record columns and a rejection reason, `flaw`, which is null for valid records.

    Non-county lines are `skipped` and unparseable lines are `malformed`; both have null record columns.
    Records with a blank rate are flagged `no_rate`. Blank counts are parsed as 0.
    """
    return _parse_fields(split_fields(lines, "line", SEPARATOR, FIELDS))


def parse_county_lines(lines: DataFrame) -> DataFrame:
    """Apply `parse_lines` to the county lines only."""
    return parse_lines(filter_prefix(lines, "line", COUNTY_PREFIX))


def read_county_lines(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Read and parse county lines from the text files at `report_path` if given, otherwise from the stored report."""
    if report_path:
        return _parse_fields(
            read_report(spark, report_path, SEPARATOR, FIELDS, COUNTY_PREFIX)
        )
    return parse_county_lines(read_table(spark, data_dir, "employment_lines"))


def _parse_fields(fields_df: DataFrame) -> DataFrame:
    has_numeric_codes = all_of(
        col(code).rlike(r"\A[0-9]+\z") for code in ("state_code", "county_code")
    )
    typed_df = with_columns_no_pushdown(
        fields_df,
        {
            "on_county": has_prefix("line", COUNTY_PREFIX),
            "well_keyed": (col("field_count") == len(FIELDS)) & has_numeric_codes,
            "blank_rate": is_blank("unemp_rate"),
            "fips": compose_code(["state_code", "county_code"], widths=None),
            "month": parse_period("period", strict=False),
            "preliminary": col("period").endswith("(p)"),
            **{name: parse_count(name, strict=False) for name in LABOR_COUNTS},
            "unemp_rate": parse_rate("unemp_rate", strict=False),
        },
    )
    is_parseable = (
        col("well_keyed")
        & all_of(col(name).isNotNull() for name in ["month", *LABOR_COUNTS])
        & (col("blank_rate") | col("unemp_rate").isNotNull())
    )
    reject_reason = (
        when(~col("on_county"), "skipped")
        .when(~is_parseable, "malformed")
        .when(col("blank_rate"), "no_rate")
    )
    record_cols = [
        when(col("on_county") & is_parseable, col(name)).alias(name)
        for name in RECORD_COLUMNS
    ]
    return typed_df.select(
        *fields_df.drop(*FIELDS, "field_count").columns,
        reject_reason.alias("flaw"),
        *record_cols,
    )


def get_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the line number and raw text of county lines that failed to parse."""
    return parsed.filter(col("flaw") == "malformed").select("line_no", "line")


def get_latest_valid_records(parsed: DataFrame) -> DataFrame:
    """Deduplicate valid records by county and month, keeping the last one in the report."""
    return keep_last(
        parsed.filter(col("flaw").isNull()).select("line_no", *RECORD_COLUMNS),
        ["fips", "month"],
        "line_no",
    )


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest valid record per county and month from the stored report."""
    return get_latest_valid_records(read_county_lines(spark, data_dir))
