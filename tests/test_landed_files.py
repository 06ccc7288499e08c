"""Tests for jobs that ingest whole CSV files and workbooks. All input files, including corrupt ones, are synthetic."""

import datetime as dt

import pandas as pd
import pytest

from tallygrid.plans.care.hospitals import hospital_panels
from tallygrid.plans.cases.releases import (
    case_release_ingest,
    case_release_upsert,
    case_revision_history,
    current_cases,
)
from tallygrid.plans.health.profiles import state_health_profiles
from tallygrid.plans.health.workbooks import (
    read_health_table,
    workbook_cell_scan,
    workbook_version_audit,
)
from tallygrid.streaming.ledger import stream_landed_file_ledger
from tests import brute_force
from tests.support import day, rows, workbook, write_rows

STATES = {"ASH": "Ashkerrin", "NEW": "New Bel", "CUT": "Cutia", "NIL": "Nilia"}


def health_path(state_name, version):
    return f"health/2020 Wellness Survey {state_name} Data - v1_{version}.xlsx"


def add_landed_files(data_dir, files, part="part-0"):
    """Add files to the landed_files table with timestamps one hour apart."""
    records = [
        {"path": path, "content": content, "landed_at": dt.datetime(2020, 5, 1, hour)}
        for hour, (path, content) in enumerate(files.items())
    ]
    write_rows(data_dir, "landed_files", records, part)


@pytest.fixture(scope="module")
def health_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("health")
    header = [
        "FIPS",
        "County",
        "Premature Deaths",
        "Smokers Pct",
        "Obese Pct",
        "Uninsured Pct",
    ]
    elm_row = [1001, "Elm & Oak ", 50, 10.0, 30.0, None]
    files = {
        health_path("Ashkerrin", 0): workbook([header, [1001, "Outdated"]]),
        health_path("Ashkerrin", 1): workbook(
            [header, elm_row, [], elm_row, ["1003", "Zoré", "<10", 20.0, "31", 5]],
            shared=True,
        ),
        health_path("New Bel", 0): workbook([["Smokers Pct", "FIPS"], [12.5, 2**33]]),
        health_path("New Bel", 10): workbook(
            [["A", None, 2020], [" 7", 7.5] + [None] * 25 + [1]]
        ),
        health_path("New Bel", "01"): workbook([]),
        health_path("Cutia", 0): workbook([header, elm_row])[:300],
        health_path("Unlisted", 0): workbook([header, elm_row]),
    }
    add_landed_files(data_dir, files)
    write_rows(
        data_dir,
        "state_codes",
        [{"abbreviation": code, "state_name": name} for code, name in STATES.items()],
    )
    population_rows = [
        {"row_no": 1, "county_fips": 1001, "population": 1_000},
        {"row_no": 2, "county_fips": 1003, "population": 3_000},
    ]
    write_rows(data_dir, "county_population", population_rows)
    return data_dir


def test_reads_configured_workbook_per_state_and_reports_unusable_ones(
    spark, health_dir, tmp_path
):
    assert rows(read_health_table(spark, health_dir, out_dir=tmp_path)) == [
        ("ASH", "Ashkerrin", 1, 2, "01001", "Elm & Oak ", 50, 10, 30, None),
        ("ASH", "Ashkerrin", 1, 4, "01001", "Elm & Oak ", 50, 10, 30, None),
        ("ASH", "Ashkerrin", 1, 5, "01003", "Zoré", None, 20, None, 5),
        ("NEW", "New Bel", 0, 2, "8589934592", None, None, 12.5, None, None),
    ]
    unusable = (
        pd.read_parquet(tmp_path / "unusable_workbooks")
        .set_index("state_name")
        .error.str.split(":")
        .str[0]
    )
    assert unusable.to_dict() == {"Cutia": "BadZipFile", "Nilia": "missing"}


def test_versions_and_states_are_configurable(spark, health_dir):
    assert rows(
        read_health_table(spark, health_dir, versions={}, states=["Ashkerrin"]),
        "county_name",
    ) == [("Outdated",)]


def test_version_audit_does_not_fall_back_to_other_versions(spark, health_dir):
    assert rows(workbook_version_audit(spark, health_dir, versions={"Cutia": 2})) == [
        ("Ashkerrin", 0, 2, 1, health_path("Ashkerrin", 0), True),
        ("Cutia", 2, 1, 0, None, False),
        ("New Bel", 0, 2, 10, health_path("New Bel", 0), True),
        ("Nilia", 0, 0, None, None, False),
    ]


def test_state_profiles_weight_each_county_once_and_skip_suppressed_cells(
    spark, health_dir
):
    assert rows(state_health_profiles(spark, health_dir)) == [
        ("ASH", 5_000, 17.5, 30, 5)
    ]


def test_cell_scan_preserves_position_and_type(spark, health_dir, tmp_path):
    cells = rows(workbook_cell_scan(spark, health_dir, out_dir=tmp_path))
    assert len(cells) == 2 + 16 + 2 + 3 + 5
    assert [cell[1:] for cell in cells if cell[0] == health_path("New Bel", 10)] == [
        (2, 1, "A", " 7", None),
        (2, 2, None, None, 7.5),
        (2, 28, None, None, 1),
    ]
    assert list(pd.read_parquet(tmp_path / "unreadable_workbooks").path) == [
        health_path("Cutia", 0)
    ]


def test_hospital_files_are_parsed_with_per_file_headers(spark, tmp_path):
    first = (
        "\N{BYTE ORDER MARK}state,collection_date,beds_total,notes\r\n"
        'Area,Day,"Beds, all",Text\r\nUS,01APR2020, 70 ,"a ""b"",\nc"'
    )
    second = (
        "beds_total,collection_date,state,icu_occupied\n\n"
        "NA,02Apr2020,,3\nNA,02Apr2020,,3\n5,31APR2020,AAA,1\n5,03APR2020\n"
    )
    add_landed_files(
        tmp_path,
        {
            "hospital/1.csv": first.encode(),
            "hospital/2.csv": second.encode(),
            "hospital/3.csv": b"",
        },
    )
    result = hospital_panels(spark, tmp_path, out_dir=tmp_path / "out")
    assert rows(
        result, "level", "state", "date", "beds_total", "icu_occupied", "notes"
    ) == [
        ("country", "US", day(4, 1), 70, None, 'a "b",\nc'),
        ("state", None, day(4, 2), None, 3, None),
        ("state", None, day(4, 2), None, 3, None),
        ("state", None, day(4, 3), 5, None, None),
    ]
    assert sorted(pd.read_parquet(tmp_path / "out/undated_hospital_records").date) == [
        "31APR2020",
        "Day",
    ]
    assert len(pd.read_parquet(tmp_path / "out/hospital_panels/level=country")) == 1


RELEASES = {
    "cases/2020-03-03/a.csv": b"countyFIPS,State,2020-03-01,2020-03-02\n1001,NEW,5,n/a\n",
    "cases/2020-03-01/b.csv": b"State,countyFIPS,3/1/20,Checked By\nOLD,1001, 5,desk\n,unknown,1,\n,6000,1,\n",
    "cases/2020-03-01/a.csv": b"countyFIPS,State,2/29/20,3/1/20\n1001,LOST,9,9\n1003,,1,\n",
    "cases/2020-03-02/a.csv": b"countyFIPS,State,3/1/2020,3/2/2020\n1001,MID,4,6\n",
}


def test_latest_record_in_release_fully_replaces_earlier_duplicate(spark, tmp_path):
    add_landed_files(tmp_path, RELEASES)
    cells = case_release_ingest(spark, tmp_path, out_dir=tmp_path / "out")
    assert [cell[1:] for cell in rows(cells) if cell[0] == day(3, 1)] == [
        (1001, day(3, 1), "OLD", 5),
        (1003, day(2, 29), None, 1),
        (1003, day(3, 1), None, None),
    ]
    assert len(list(tmp_path.glob("out/case_releases/release_date=*"))) == 3
    unreadable = pd.read_parquet(tmp_path / "out/unreadable_case_values")
    assert set(zip(unreadable.path, unreadable.text)) == {
        ("cases/2020-03-03/a.csv", "n/a"),
        ("cases/2020-03-01/b.csv", "unknown"),
    }


def test_reverted_value_creates_new_version(spark, tmp_path):
    add_landed_files(tmp_path, RELEASES)
    versions = [
        row[2:]
        for row in rows(case_revision_history(spark, tmp_path))
        if row[:2] == (1001, day(3, 1))
    ]
    assert versions == [
        (1, 5, None, day(3, 1), day(3, 2)),
        (2, 4, -1, day(3, 2), day(3, 3)),
        (3, 5, 1, day(3, 3), None),
    ]


def test_late_arriving_release_does_not_overwrite_newer_values(spark, tmp_path):
    *early, late = RELEASES.items()
    for part, files in (("early", early), ("late", [late])):
        add_landed_files(tmp_path, dict(files), part)
        current = case_release_upsert(spark, tmp_path, out_dir=tmp_path / "out")
    assert rows(current) == [
        (1001, day(3, 1), "NEW", 5, day(3, 1), day(3, 3)),
        (1001, day(3, 2), "MID", 6, day(3, 2), day(3, 2)),
        (1003, day(2, 29), None, 1, day(3, 1), day(3, 1)),
    ]
    assert [label[:10] for label in current_cases(spark, tmp_path / "out").applied] == [
        "2020-03-03",
        "2020-03-01",
        "2020-03-02",
    ]


@pytest.mark.parametrize(
    "second_path", ["cases/2020-03-05/batch_2.csv", "cases/2020-03-05/batch_1.csv"]
)
def test_upsert_matches_full_refresh_when_applied_release_changes(
    spark, tmp_path, second_path
):
    header = b"countyFIPS,State,3/1/20,3/2/20\n"
    older = header + b"1003,OLD,1,2\n"
    first = header + b"1001,A,5,9\n1003,A,3,4\n1005,A,7,\n"
    add_landed_files(
        tmp_path,
        {"cases/2020-03-04/a.csv": older, "cases/2020-03-05/batch_1.csv": first},
    )
    case_release_upsert(spark, tmp_path, out_dir=tmp_path / "out")
    second = {
        "path": second_path,
        "content": header + b"1001,B,6,\n1003,B,,8\n",
        "landed_at": dt.datetime(2020, 6, 1),
    }
    write_rows(tmp_path, "landed_files", [second], "later")

    resumed = rows(case_release_upsert(spark, tmp_path, out_dir=tmp_path / "out"))
    assert resumed == rows(case_release_upsert(spark, tmp_path))
    assert resumed == [
        (1001, day(3, 1), "B", 6, day(3, 5), day(3, 5)),
        (1003, day(3, 1), "OLD", 1, day(3, 4), day(3, 4)),
        (1003, day(3, 2), "B", 8, day(3, 4), day(3, 5)),
        *(
            [(1005, day(3, 1), "A", 7, day(3, 5), day(3, 5))]
            if "batch_2" in second_path
            else []
        ),
    ]


def test_ledger_registers_each_file_once_and_quarantines_unreadable_files(
    spark, tmp_path
):
    readable = {
        "a/x.csv": b'h\n\n"one\nrecord"\ntwo',
        "header.csv": b"h\n",
        "b/x.xlsx": workbook([["h"], [], [1], ["x"], []]),
    }
    unreadable = {
        "a/empty.csv": b"",
        "a/latin.csv": b"h\n\xe9\n",
        "b/cut.xlsx": workbook([["h"]])[:99],
        "notes.txt": b"h\n1",
    }
    for part, files in (("first", readable), ("second", readable | unreadable)):
        add_landed_files(tmp_path, files, part)
        ledger = stream_landed_file_ledger(spark, tmp_path, out_dir=tmp_path / "out")
    assert dict(rows(ledger, "path", "records")) == {
        "a/x.csv": 2,
        "header.csv": 0,
        "b/x.xlsx": 2,
    } | dict.fromkeys(unreadable)
    brute_force.check_stream_landed_file_ledger(ledger.toPandas(), tmp_path)
    quarantine = pd.read_parquet(tmp_path / "out/ledger/readable=false")
    assert dict(zip(quarantine.path, quarantine.content)) == unreadable
