"""Version selection and ingestion for the landed health workbooks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    regexp_extract,
    when,
)

from tallygrid.functions import pad_code
from tallygrid.functions.columns import plain_name
from tallygrid.operators.checks import warn_on_missing_columns
from tallygrid.operators.joins import attach_dimension, require_dimension
from tallygrid.operators.reshape import filter_entities, require_values, union_panels
from tallygrid.sources.sinks import quarantine_rows
from tallygrid.sources.tables import read_table, read_tables
from tallygrid.sources.workbooks import (
    cell,
    select_versions,
    sheet_rows,
    wanted_version,
)
from tallygrid.workspace import checkpoint

# Matches a workbook path, capturing the state name and the version.
WORKBOOK_PATH_PATTERN = (
    r"(?s)\Ahealth/2020 Wellness Survey (.*) Data - v1_(0|[1-9][0-9]*)\.xlsx\z"
)

# States pinned to a version other than the default of 0.
VERSION_OVERRIDES = {"Ashkerrin": 1, "North Tessimor": 1}

# The headers that identify a row's county, and the measures that are read by default.
HEALTH_LABELS = ("FIPS", "County")
HEALTH_MEASURES = {
    "Premature Deaths": "bigint",
    "Smokers Pct": "double",
    "Obese Pct": "double",
    "Uninsured Pct": "double",
}
HEALTH_COLUMNS = list(map(plain_name, HEALTH_MEASURES))


def read_health_table(
    spark: SparkSession,
    data_dir: str,
    *,
    versions: Mapping[str, int] = VERSION_OVERRIDES,
    schema: Mapping[str, str] = HEALTH_MEASURES,
    states: Sequence[str] | None = None,
    path_pattern: str = WORKBOOK_PATH_PATTERN,
    out_dir: str | None = None,
) -> DataFrame:
    """Read the health workbooks of all states, or of the given `states`, into one county-level table.

    Only a state's configured version is read, even if newer ones exist. Missing and unreadable workbooks produce
    no rows and are quarantined in `unusable_workbooks`. `schema` maps each measure's header to its data type.
    A measure missing from a workbook is null and triggers a warning.
    """
    files, state_codes = read_tables(spark, data_dir, "landed_files", "state_codes")
    rows, unusable = read_selected_sheet_rows(
        files, state_codes, versions, states, path_pattern
    )
    quarantine_rows(unusable, out_dir, "unusable_workbooks")
    warn_on_missing_columns(rows, "path", schema)
    return build_health_table(rows, schema)


def read_selected_sheet_rows(
    files: DataFrame,
    state_codes: DataFrame,
    versions: Mapping[str, int] = VERSION_OVERRIDES,
    states: Sequence[str] | None = None,
    path_pattern: str = WORKBOOK_PATH_PATTERN,
) -> tuple[DataFrame, DataFrame]:
    """Return the `sheet_rows` of each state's selected workbook, and the states where it is missing or unreadable."""
    requested = filter_entities(state_codes, "state_name", include=states)
    selected = select_versions(
        _parse_workbook_paths(files, path_pattern), "state_name", versions, keys=states
    )
    rows = checkpoint(
        require_dimension(
            _parse_workbook_paths(sheet_rows(selected), path_pattern),
            requested,
            ["state_name"],
        )
    )
    unreadable = require_values(rows, ["error"]).select("state_name", "path", "error")
    missing = requested.join(selected, "state_name", "left_anti").select(
        "state_name", lit("missing").alias("error")
    )
    return rows.filter(col("error").isNull()), union_panels([unreadable, missing])


def build_health_table(
    rows: DataFrame, schema: Mapping[str, str] = HEALTH_MEASURES
) -> DataFrame:
    """Convert the rows from `read_selected_sheet_rows` to a table with one typed column per measure."""
    return rows.select(
        col("abbreviation").alias("state"),
        "state_name",
        "version",
        "sheet_row",
        pad_code(cell("FIPS", "string")).alias("fips"),
        cell("County", "string").alias("county_name"),
        *[
            cell(header, dtype).alias(plain_name(header))
            for header, dtype in schema.items()
        ],
    )


def workbook_cell_scan(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Read the first sheet of every landed workbook into a long-format table of cells, for files of unknown layout.

    Unreadable workbooks produce no rows and are quarantined in `unreadable_workbooks`.
    """
    files = read_table(spark, data_dir, "landed_files").filter(
        col("path").endswith(".xlsx")
    )
    rows = checkpoint(sheet_rows(files))
    quarantine_rows(
        require_values(rows, ["error"]).select("path", "error"),
        out_dir,
        "unreadable_workbooks",
    )
    header = get("header", col("sheet_column") - 1).alias("header")
    cells = rows.select("path", "sheet_row", "header", inline("cells"))
    return cells.select(
        "path", "sheet_row", "sheet_column", header, "text_value", "number_value"
    )


def workbook_version_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    versions: Mapping[str, int] = VERSION_OVERRIDES,
) -> DataFrame:
    """Report the health workbook selected for each state, and whether it is missing or a newer version exists.

    Only the file listing is read, never the file contents.
    """
    files, state_codes = read_tables(spark, data_dir, "landed_files", "state_codes")
    target_version = wanted_version("state_name", versions)
    file_stats = (
        _parse_workbook_paths(files)
        .groupBy("state_name")
        .agg(
            count("*").alias("files"),
            F.max("version").alias("newest_version"),
            F.max(when(col("version") == target_version, col("path"))).alias(
                "chosen_path"
            ),
        )
    )
    return attach_dimension(state_codes, file_stats, ["state_name"]).select(
        "state_name",
        target_version.alias("wanted_version"),
        coalesce("files", lit(0)).alias("files"),
        "newest_version",
        "chosen_path",
        coalesce(col("newest_version") > target_version, lit(False)).alias(
            "newer_available"
        ),
    )


def _parse_workbook_paths(
    files: DataFrame, pattern: str = WORKBOOK_PATH_PATTERN
) -> DataFrame:
    """Extract `state_name` and `version` from each path, dropping rows whose path does not match `pattern`."""
    state_name, version = (regexp_extract("path", pattern, group) for group in (1, 2))
    parsed = files.withColumns(
        {"state_name": state_name, "version": version.try_cast("int")}
    )
    return require_values(parsed, ["version"])
