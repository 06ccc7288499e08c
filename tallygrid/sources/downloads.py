"""Ingest raw downloads from their source formats into the input tables."""

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substr

from tallygrid.operators.reshape import conform, union_panels
from tallygrid.operators.wide import day_columns, month_columns
from tallygrid.session import clone_session, run_concurrently
from tallygrid.sources.changes import RECEIVED, ChangeLog
from tallygrid.sources.delimited import (
    read_feed,
    read_header,
    read_lines,
    read_wide_feed,
)
from tallygrid.sources.files import Folder
from tallygrid.sources.landed import read_files
from tallygrid.sources.schemas import MOBILITY_MEASURES, TABLE_SCHEMAS
from tallygrid.sources.sinks import write_table
from tallygrid.sources.tables import PERIOD_COLUMNS, as_declared, table_path
from tallygrid.sources.workbooks import read_workbooks


@dataclass(frozen=True)
class CsvLayout:
    """The target table, `feed` value and header-to-column mapping of a downloaded CSV file.

    If `keeps_added` is set, undeclared columns are kept: as doubles if they have the measure suffix, otherwise as strings.
    """

    table: str
    headers: Mapping[str, str]
    feed: str | None = None
    optional_headers: Mapping[str, str] = field(default_factory=dict)
    has_free_text: bool = False
    keeps_added: bool = False


_COUNT_HEADERS = {
    "countyFIPS": "county_fips",
    "County Name": "county_name",
    "State": "state",
    "stateFIPS": "state_fips",
}
_TEST_HEADERS = {
    "date": "report_date",
    "positive": "positive",
    "positiveIncrease": "positive_increase",
    "totalTestResults": "total_test_results",
    "totalTestResultsIncrease": "total_test_results_increase",
}
_MOBILITY_HEADERS = (
    "country_region_code",
    "country_region",
    "sub_region_1",
    "sub_region_2",
    *MOBILITY_MEASURES,
)
_MEASURE_SUFFIX = "_percent_change_from_baseline"

# Maps the expected file name of each download to its source layout.
CSV_LAYOUTS = {
    "states.csv": CsvLayout(
        "state_codes", {"State": "state_name", "Abbreviation": "abbreviation"}
    ),
    "counties.csv": CsvLayout(
        "county_codes", {"FIPS": "fips", "Name": "county_name", "State": "state"}
    ),
    "zip_counties.csv": CsvLayout("zip_counties", {"ZIP": "zip", "FIPS": "fips"}),
    "population.csv": CsvLayout(
        "county_population",
        {"countyFIPS": "county_fips", "State": "state", "population": "population"},
    ),
    "cases.csv": CsvLayout("county_counts", _COUNT_HEADERS, feed="cases"),
    "deaths.csv": CsvLayout("county_counts", _COUNT_HEADERS, feed="deaths"),
    "mobility.csv": CsvLayout(
        "mobility_reports",
        {name: name for name in _MOBILITY_HEADERS} | {"date": "report_date"},
        keeps_added=True,
    ),
    "rents.csv": CsvLayout("housing_indexes", {"RegionName": "zip"}, feed="rent"),
    "home_values.csv": CsvLayout(
        "housing_indexes",
        {
            "StateCodeFIPS": "state_code_fips",
            "MunicipalCodeFIPS": "municipal_code_fips",
        },
        feed="home_value",
    ),
    "testing_states.csv": CsvLayout(
        "testing_daily", _TEST_HEADERS | {"state": "state"}, feed="states"
    ),
    "testing_national.csv": CsvLayout("testing_daily", _TEST_HEADERS, feed="national"),
    "facilities.csv": CsvLayout(
        "facility_reports",
        {
            "Federal Provider Number": "provider_number",
            "Residents Total Confirmed COVID-19": "residents_total_confirmed",
            "Residents Total COVID-19 Deaths": "residents_total_deaths",
            "Staff Total COVID-19 Deaths": "staff_total_deaths",
        },
        optional_headers={
            "Week Ending": "week_ending",
            "Provider State": "provider_state",
            "Provider Zip Code": "provider_zip",
            "Number of All Beds": "all_beds",
            "Total Number of Occupied Beds": "occupied_beds",
            "Shortage of Nursing Staff": "staff_shortage",
        },
        has_free_text=True,
    ),
}
CENSUS_WORKBOOK = "census.xlsx"
LABOR_REPORT = "employment.txt"

# Folders whose files are stored unparsed in `landed_files`.
LANDING_FOLDERS = ("cases", "health", "hospital")

# Source tables of the streaming jobs. Each download's changes are appended instead of overwriting the table.
CHANGE_LOGS = {
    "mobility_reports": ChangeLog(
        ["country_region_code", "sub_region_1", "sub_region_2", "report_date"],
        "report_no",
        labels=["country_region"],
    ),
    "facility_reports": ChangeLog(["provider_number", "week_ending"], "report_no"),
    "testing_daily": ChangeLog(["feed", "state", "report_date"], "row_no"),
}

# Every import step writes its output to storage, so its shuffle files can be deleted before the next download is imported.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def import_downloads(
    spark: SparkSession,
    download_dir: str,
    data_dir: str,
    *,
    received_at: dt.date | None = None,
    facility_measures: Mapping[str, str] | None = None,
) -> list[str]:
    """Update the tables in `data_dir` for which `download_dir` has files, and return their names.

    The mobility, nursing home and testing tables are change logs: only new and updated records are appended, with higher
    sequence numbers, so imports are idempotent and streams see each revision once. Other tables are overwritten.

    A row's ingestion time comes from its file's `received_at` column, falling back to the `received_at` argument and
    then the current time. `facility_measures` maps extra columns to keep from the nursing home file to their types.
    Extra columns in the mobility file are always kept.
    """
    spark = clone_session(spark, _SHUFFLE_CLEANUP_CONF)
    tables = read_downloads(spark, download_dir, received_at, facility_measures)

    def save_table(name: str) -> None:
        write_fn = CHANGE_LOGS[name].append if name in CHANGE_LOGS else write_table
        write_fn(tables[name], table_path(data_dir, name))

    run_concurrently(spark, save_table, tables)
    return list(tables)


def read_downloads(
    spark: SparkSession,
    download_dir: str,
    received_at: dt.date | None = None,
    facility_measures: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Read the files in `download_dir` into input tables, keyed by name. Columns missing from every file are null."""
    folder = Folder(spark, download_dir)
    extra_schemas = {"facility_reports": facility_measures or {}}
    downloads = run_concurrently(
        spark, lambda name: _read_download(folder, name, extra_schemas), folder.names()
    )
    dfs_by_table: dict[str, list[DataFrame]] = {}
    for table, df in filter(None, downloads):
        dfs_by_table.setdefault(table, []).append(df)
    default_received_at = lit((received_at or dt.datetime.now()).isoformat()).cast(
        "timestamp_ntz"
    )
    return {
        table: _union_with_row_numbers(table, dfs, default_received_at)
        for table, dfs in dfs_by_table.items()
    }


def read_census_workbook(spark: SparkSession, path: str) -> DataFrame:
    """Read the census table from the first sheet of a workbook, ignoring undeclared columns."""
    columns = TABLE_SCHEMAS["county_demographics"]
    return read_workbooks(spark, path, columns).select(*columns)


def _read_download(
    folder: Folder, name: str, extra_schemas: Mapping[str, Mapping]
) -> tuple[str, DataFrame] | None:
    """Read a file or folder and return its target table name and rows, or None if `name` is not recognized."""
    spark = folder.spark
    path = f"{folder.path}/{name}"
    if name in CSV_LAYOUTS:
        layout = CSV_LAYOUTS[name]
        return layout.table, _read_csv(
            spark, path, layout, extra_schemas.get(layout.table, {})
        )
    if name in LANDING_FOLDERS:
        relative_path = substr("path", lit(len(f"{folder.full_path}/") + 1))
        return "landed_files", read_files(spark, path).withColumn("path", relative_path)
    if name == CENSUS_WORKBOOK:
        return "county_demographics", read_census_workbook(spark, path)
    if name == LABOR_REPORT:
        return "employment_lines", read_lines(spark, path)
    return None


def _read_csv(
    spark: SparkSession, path: str, layout: CsvLayout, extra_schema: Mapping[str, str]
) -> DataFrame:
    table_schema = TABLE_SCHEMAS[layout.table] | {RECEIVED: "timestamp_ntz"}
    optional_headers = {
        **layout.optional_headers,
        **({RECEIVED: RECEIVED} if layout.table in CHANGE_LOGS else {}),
    }
    renames = {**layout.headers, **optional_headers}
    schema = {
        **extra_schema,
        **{header: table_schema[name] for header, name in renames.items()},
    }
    if layout.keeps_added:
        added_headers = [
            header
            for header in read_header(spark, path)
            if header.lower() not in {*schema, *table_schema}
        ]
        schema |= {
            header: "double" if header.endswith(_MEASURE_SUFFIX) else "string"
            for header in added_headers
        }
    order_col = next(
        (name for name in ("row_no", "report_no") if name in table_schema), None
    )
    if layout.table not in PERIOD_COLUMNS:
        df = read_feed(
            spark, path, schema, order_col, layout.has_free_text, optional_headers
        )
    elif layout.table == "county_counts":
        df = read_wide_feed(spark, path, schema, "bigint", order_col)
        renames |= {
            header: f"d{day.month}_{day.day}_{day:%y}"
            for day, header in day_columns(df.columns).items()
        }
    else:
        df = read_wide_feed(spark, path, schema, "double", order_col)
        renames |= {
            header: f"m{month_end:%Y_%m}"
            for month_end, header in month_columns(df.columns).items()
        }
    renamed_df = conform(df, rename=renames)
    return (
        renamed_df.withColumn("feed", lit(layout.feed)) if layout.feed else renamed_df
    )


def _union_with_row_numbers(
    name: str, dfs: list[DataFrame], default_received_at: Column
) -> DataFrame:
    """Union a table's source files, interleaving their row numbers to keep them unique and ordered."""
    if "row_no" in TABLE_SCHEMAS[name]:
        dfs = [
            df.withColumn("row_no", col("row_no") * len(dfs) + i)
            for i, df in enumerate(dfs)
        ]
    union_df = union_panels(dfs)
    missing = {
        column: lit(None).cast(dtype)
        for column, dtype in TABLE_SCHEMAS[name].items()
        if column not in union_df.columns
    }
    if name not in CHANGE_LOGS:
        return as_declared(union_df.withColumns(missing), name)
    return union_df.withColumns(
        missing | {RECEIVED: coalesce(RECEIVED, default_received_at)}
    )
