"""Tests for importing files in their source formats through the CLI."""

import datetime as dt
import subprocess
import sys
from collections.abc import Sequence
from pathlib import Path
from typing import Literal

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tallygrid import catalog
from tallygrid.cli import build_parser, main
from tallygrid.operators.wide import day_columns, month_columns
from tallygrid.sources.downloads import CSV_LAYOUTS
from tallygrid.sqlspec import load_sql
from tests.support import (
    assert_tables_equal,
    sample_dir,
    run_duckdb_sql,
    workbook,
    write_part,
)

ROOT = Path(__file__).parents[1]


def load_sample_table(table_name: str) -> pd.DataFrame:
    table = pd.read_parquet(
        f"{sample_dir('sf0.001')}/{table_name}.parquet", dtype_backend="pyarrow"
    )
    return table.sort_values(table.columns[0])


@pytest.fixture(scope="module")
def imported(spark, tmp_path_factory):
    """Export the sample tables in their source formats, import them, and return the data directory."""
    downloads_dir = tmp_path_factory.mktemp("downloads")
    data_dir = tmp_path_factory.mktemp("imported")
    for filename, layout in CSV_LAYOUTS.items():
        table = load_sample_table(layout.table)
        headers = {
            column: header
            for header, column in {**layout.headers, **layout.optional_headers}.items()
        }
        headers |= {
            column: f"{date.month}/{date.day}/20"
            for date, column in day_columns(table.columns).items()
        }
        month_format = "%Y-%m" if layout.feed == "rent" else "%Y-%m-%d"
        headers |= {
            column: date.strftime(month_format)
            for date, column in month_columns(table.columns).items()
        }
        feed_rows = table[table.feed == layout.feed] if layout.feed else table
        note = "two\nlines" if layout.has_free_text else "unused"
        feed_rows[list(headers)].rename(columns=headers).assign(Note=note).to_csv(
            downloads_dir / filename, index=False
        )

    (downloads_dir / "employment.txt").write_text(
        "\n".join(load_sample_table("employment_lines").line), encoding="utf-8"
    )
    census = pq.read_table(f"{sample_dir('sf0.001')}/county_demographics.parquet")
    header = [name.title().replace("_", "") for name in census.column_names]
    (downloads_dir / "census.xlsx").write_bytes(
        workbook([header, *[list(row.values()) for row in census.to_pylist()]])
    )
    for file in load_sample_table("landed_files").itertuples():
        (downloads_dir / file.path).parent.mkdir(parents=True, exist_ok=True)
        (downloads_dir / file.path).write_bytes(file.content)

    assert (
        main(
            [
                "import_downloads",
                "--downloads",
                str(downloads_dir),
                "--data",
                str(data_dir),
            ]
        )
        == 0
    )
    return data_dir


@pytest.mark.parametrize(
    "statement",
    [
        "testing_panels",
        "facility_weekly_increments",
        "hospital_panels",
        "workbook_version_audit",
    ],
)
def test_import_round_trip_preserves_query_results(imported, statement):
    sql = load_sql(statement)
    assert_tables_equal(
        run_duckdb_sql(sql, imported), run_duckdb_sql(sql, sample_dir("sf0.001"))
    )


def test_cli_runs_job(imported, tmp_path):
    assert (
        main(
            [
                "facility_summary",
                "--data",
                str(imported),
                "--result",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert_tables_equal(
        pq.read_table(tmp_path / "result"),
        run_duckdb_sql(load_sql("facility_summary"), imported),
    )


def test_cli_reports_missing_required_columns(spark, tmp_path, capsys):
    write_part(
        tmp_path,
        "facility_reports",
        pq.read_table(f"{sample_dir('sf0.001')}/state_codes.parquet"),
    )
    assert main(["facility_summary", "--data", str(tmp_path)]) == 1
    assert (
        "facility_reports lacks the required columns: report_no"
        in capsys.readouterr().err
    )


def test_cli_options_are_inferred_from_type_annotations(monkeypatch):
    def new_job(
        spark,
        data_dir,
        *,
        share: float = 0,
        days: Sequence[dt.date] | None = None,
        side: Literal["a"] = "a",
    ):
        """A job whose parameters have no help text."""

    monkeypatch.setattr(catalog, "commands", lambda: {"new_job": new_job})
    args = build_parser().parse_args(
        "new_job --data in --share 0.5 --side a --days 2020-03-01 2020-03-02".split()
    )
    assert (args.share, args.side, args.days) == (
        0.5,
        "a",
        [dt.date(2020, 3, 1), dt.date(2020, 3, 2)],
    )
