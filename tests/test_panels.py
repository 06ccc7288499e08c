"""Tests for panel job parameters, side outputs, validation and publishing."""

from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tallygrid.plans.cases.export import county_monthly_wide_export
from tallygrid.plans.cases.incremental import case_incremental_refresh, get_cases_table
from tallygrid.plans.cases.panels import case_panels
from tallygrid.plans.mobility.panels import mobility_panels
from tallygrid.plans.mobility.quality import mobility_feed_validation
from tallygrid.plans.testing.panels import testing_panels as positivity_panels
from tallygrid.sources.files import Folder
from tallygrid.sqlspec import load_sql
from tests.support import (
    assert_tables_equal,
    day,
    make_day_columns,
    frame,
    rows,
    sample_dir,
    run_duckdb_sql,
    write_part,
    write_rows,
)


@pytest.fixture
def sample():
    return sample_dir("sf0.001")


def make_case_row(row_no, fips, totals, state="AAA", feed="cases", state_fips=1):
    id_columns = {
        "row_no": row_no,
        "feed": feed,
        "county_fips": fips,
        "state": state,
        "state_fips": state_fips,
    }
    return id_columns | make_day_columns(day(2, 26), totals)


def test_case_panels_respect_start_date_and_are_partitioned_by_level(spark, tmp_path):
    large_fips = 2**33
    totals = [3, 10, 12, 15, 15, 20, 26, 28, 35, 5]
    counts = [
        make_case_row(1, large_fips, [0] * 10),
        make_case_row(2, large_fips, totals),
        make_case_row(3, large_fips, [1] * 10, feed="deaths", state_fips=2),
        *[
            make_case_row(4 + i, code, totals)
            for i, code in enumerate([0, 6000, None, 9999])
        ],
    ]
    write_rows(tmp_path, "county_counts", counts)
    populations = [
        (large_fips, 50_000),
        (large_fips, 1),
        (6000, 25_000),
        (1003, 25_000),
    ]
    write_rows(
        tmp_path,
        "county_population",
        [
            {"row_no": i, "county_fips": code, "state": "AAA", "population": n}
            for i, (code, n) in enumerate(populations)
        ],
    )
    panels = case_panels(spark, tmp_path, start=day(2, 27), out_dir=tmp_path / "out")
    panel_rows = rows(
        panels,
        "date",
        "region",
        "deaths",
        "population",
        "new_cases",
        "new_cases_per_100k",
    )
    assert len(panel_rows) == 27
    assert panel_rows[18] == (day(3, 4), str(large_fips), None, 50_000, 4, 8)
    assert panel_rows[-2:] == [
        (day(3, 6), "AAA", 0, 100_000, 0, 0),
        (day(3, 6), "US", 0, 100_000, -1, -1),
    ]
    assert [
        len(pd.read_parquet(partition))
        for partition in tmp_path.glob("out/case_panels/level=*")
    ] == [9, 9, 9]


def test_incremental_refresh_resumes_after_failure_without_rewriting_earlier_loads(
    spark, tmp_path, monkeypatch
):
    write_rows(
        tmp_path,
        "county_counts",
        [
            make_case_row(1, 1001, [i * i for i in range(20)]),
            make_case_row(2, 1003, [None, 4] * 10),
        ],
    )
    loads = [day(2, 29), day(3, 9), day(3, 16)]
    out_dir = tmp_path / "out"
    first_files = case_incremental_refresh(
        spark, tmp_path, loads=loads[:1], out_dir=out_dir
    ).inputFiles()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "create_text", lambda *_: 1 / 0)
        case_incremental_refresh(spark, tmp_path, loads=loads, out_dir=out_dir)

    result = case_incremental_refresh(spark, tmp_path, loads=loads * 2, out_dir=out_dir)
    assert set(first_files) < set(result.inputFiles())
    assert get_cases_table(spark, out_dir).applied == [
        load.isoformat() for load in loads
    ]
    assert rows(result.groupBy("loaded_through").count()) == list(
        zip(loads, [8, 18, 14])
    )
    full_refresh = run_duckdb_sql(
        load_sql("case_incremental_refresh"), tmp_path
    ).drop_columns("loaded_through")
    assert_tables_equal(result.drop("loaded_through").toArrow(), full_refresh)


def test_incremental_refresh_loads_all_dates_by_default(spark, tmp_path):
    for days in (3, 5):
        row = {"row_no": 1, "feed": "cases", "county_fips": 1001} | make_day_columns(
            day(7, 31), range(days)
        )
        write_rows(tmp_path, "county_counts", [row])
        result = case_incremental_refresh(spark, tmp_path, out_dir=tmp_path / "out")
    assert rows(result, "cases", "loaded_through") == list(
        enumerate([day(7, 31), *[day(8, 2)] * 2, *[day(8, 4)] * 2])
    )


def test_export_preserves_unusual_state_values_and_removes_stale_partitions(
    spark, tmp_path
):
    for states in (["GONE"], [" aa ", "007", "A/B=C", "", None]):
        counts = [
            make_case_row(i, 1001 + i, [1, 2, 7, None, None], state)
            for i, state in enumerate(states)
        ]
        write_rows(tmp_path, "county_counts", counts)
        exported = rows(
            county_monthly_wide_export(spark, tmp_path, out_dir=tmp_path / "out")
        )
    assert exported == [
        (f"0{1001 + i}", state or "unknown", 7, None) for i, state in enumerate(states)
    ]
    assert len(list(tmp_path.glob("out/monthly_cases/in_state=*"))) == 4


def test_undated_mobility_reports_are_quarantined(spark, sample, tmp_path):
    mobility_panels(spark, sample, out_dir=tmp_path)
    statuses = run_duckdb_sql(load_sql("mobility_feed_validation"), sample).to_pandas()
    undated = set(statuses.report_no[statuses.status == "bad_date"])
    assert (
        set(pd.read_parquet(tmp_path / "undated_mobility_reports").report_no)
        == undated
        != set()
    )
    quarantined = spark.read.parquet(f"{tmp_path}/undated_mobility_reports")
    assert quarantined.subtract(
        spark.read.parquet(f"{sample}/mobility_reports.parquet")
    ).isEmpty()


def test_validation_writes_each_report_once_with_status_counts(spark, sample, tmp_path):
    statuses = mobility_feed_validation(spark, sample, out_dir=tmp_path).toPandas()
    accepted, quarantined = (
        pd.read_parquet(tmp_path / f"checked_reports/outcome={name}")
        for name in ("accepted", "quarantined")
    )
    assert sorted(accepted.report_no) == sorted(
        statuses.report_no[statuses.status == "accepted"]
    )
    assert sorted([*accepted.report_no, *quarantined.report_no]) == sorted(
        statuses.report_no
    )
    counts = pd.read_parquet(tmp_path / "status_counts")
    assert (
        dict(zip(counts.status, counts.reports))
        == statuses.status.value_counts().to_dict()
    )


def test_national_testing_feed_does_not_require_state_column(spark, tmp_path):
    counts = {
        "positive": [5, 1],
        "positive_increase": [2, 1],
        "total_test_results": [50, 1],
        "total_test_results_increase": [0, 1],
    }
    feed = {
        "row_no": [1, 2],
        "feed": ["national"] * 2,
        "report_date": [20200430, 20200431],
        **counts,
    }
    write_part(tmp_path, "testing_daily", pa.table(feed))
    write_rows(tmp_path, "county_population", [])
    panels = positivity_panels(spark, tmp_path, out_dir=tmp_path / "out")
    assert rows(panels) == [("country", "US", day(4, 30), 5, 2, 50, 0, None, 0.1, None)]
    assert list(pd.read_parquet(tmp_path / "out/undated_test_results").row_no) == [2]
