"""Helpers for building small inputs and comparing results."""

import datetime as dt
import io
import os
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallygrid.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}


def sample_dir(name: str) -> str:
    """One of the sample data sets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data sets.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def day(month: int, day_of_month: int) -> dt.date:
    """Return a date in 2020."""
    return dt.date(2020, month, day_of_month)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark config values, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, run: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit `run` to a thread pool for each distinct `job` among the module's selected tests.

    Concurrency helps because runtime on small inputs is dominated by single-threaded query planning.
    """
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "job" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {
            job: pool.submit(run, job)
            for job in dict.fromkeys(test.callspec.params["job"] for test in tests)
        }
    finally:
        pool.shutdown(cancel_futures=True)


def frame(spark: SparkSession, ddl: str, records: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow, so that later actions do not need a Python worker."""
    schema = StructType.fromDDL(ddl)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def write_rows(
    data_dir: Path, table_name: str, records: Iterable[Mapping], part: str = "part-0"
) -> None:
    """Write records as one part file of an input table. Schema columns missing from a record are null."""
    records = list(records)
    period_type = pa.int64() if table_name == "county_counts" else pa.float64()
    fields = {
        column: ARROW_TYPES[dtype]
        for column, dtype in TABLE_SCHEMAS[table_name].items()
    }
    fields |= {
        column: period_type
        for record in records
        for column in record
        if column not in fields
    }
    write_part(
        data_dir, table_name, pa.Table.from_pylist(records, pa.schema(fields)), part
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> None:
    """Write several input tables with `write_rows`."""
    for table_name, records in tables.items():
        write_rows(data_dir, table_name, records)


def write_part(
    data_dir: Path, table_name: str, table: pa.Table, part: str = "part-0"
) -> None:
    """Write an Arrow table as one part file of an input table."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"{part}.parquet")


def make_day_columns(
    start_date: dt.date, totals: Iterable[int | None]
) -> dict[str, int | None]:
    """Convert cumulative totals to wide-format day columns, beginning at `start_date`."""
    dated_totals = (
        (start_date + dt.timedelta(offset), total)
        for offset, total in enumerate(totals)
    )
    return {
        f"d{date.month}_{date.day}_{date:%y}": total for date, total in dated_totals
    }


def workbook(sheet_rows: Sequence[Sequence], shared: bool = False) -> bytes:
    """Build an XLSX file with the rows in its first sheet, stored as sheet2.xml. None cells are omitted."""
    shared_strings, rows_xml = [], ""
    for row_number, values in enumerate(sheet_rows, start=1):
        cells_xml = ""
        for col_index, value in enumerate(values):
            cell_ref = f"{'A' if col_index >= 26 else ''}{chr(ord('A') + col_index % 26)}{row_number}"
            if isinstance(value, str) and shared:
                shared_strings.append(
                    f"<si><r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r></si>"
                )
                cells_xml += (
                    f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'
                )
            elif isinstance(value, str):
                cells_xml += f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            elif value is not None:
                cells_xml += f'<c r="{cell_ref}"><v>{value}</v></c>'
        rows_xml += f'<row r="{row_number}">{cells_xml}</row>'

    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    members = {
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>'
        '<sheet name="Data" r:id="rId2"/><sheet name="Notes" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="rId1" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="rId3" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def read_csv_with_pandas(table_dir: Path, **options: object) -> pd.DataFrame:
    """Read and concatenate a table's CSV files in path order, without Spark."""
    return pd.concat(
        [pd.read_csv(path, **options) for path in sorted(table_dir.rglob("*.csv"))],
        ignore_index=True,
    )


def run_duckdb_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(table_name)
        return pa.table(connection.sql(sql))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    fields_doubles_last = sorted(
        actual.schema, key=lambda field: field.type == pa.float64()
    )
    sort_keys = [(field.name, "ascending") for field in fields_doubles_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_doubles_last:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if field.type == pa.float64():
            both_null = (
                actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy()
            )
            matches = both_null | np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-9
            )
        else:
            matches = np.array(
                actual_col.equals(expected_col)
                or [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        if not matches.all():
            row_index = int(np.argmin(matches))
            raise AssertionError(
                f"{field.name} differs in {(~matches).sum()} rows, first in {actual.slice(row_index, 1).to_pylist()}, "
                f"which should be {expected.slice(row_index, 1).to_pylist()}"
            )
