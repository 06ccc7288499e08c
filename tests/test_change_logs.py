"""Tests for change logs built from repeated downloads and their downstream streams. All input files are synthetic."""

import datetime as dt

import pytest

from tallygrid.cli import main
from tallygrid.functions.columns import quoted
from tallygrid.plans.mobility.quality import mobility_point_in_time
from tallygrid.sources.downloads import import_downloads
from tallygrid.sources.schemas import MOBILITY_MEASURES, WORKPLACES_COLUMN
from tallygrid.sources.tables import (
    read_table_with_schema_evolution,
    read_table,
    table_path,
    unpack_added_columns,
)
from tallygrid.streaming.mobility import stream_mobility_upsert, stream_mobility_weekly
from tests.support import day, rows, settings

FIRST_SNAPSHOT = [("Elm", 2, -5), ("Elm", 3, None), ("Oak", 2, -10), ("", 2, -1)]
SECOND_SNAPSHOT = [("Ash", 2, -7), ("", 2, -1), ("Oak", 2, -50), ("Elm", 3, 0)]


@pytest.fixture
def download(spark, tmp_path):
    """Provide a function that imports (county, day of March, workplaces) records and returns the change log."""

    def import_snapshot(records, received_at):
        header = [
            "country_region_code",
            "country_region",
            "sub_region_1",
            "sub_region_2",
            "date",
            *MOBILITY_MEASURES,
        ]
        # The country name varies between downloads, which must not count as a revision.
        lines = [
            f"US,As of {received_at},Aland,{county},{day(3, day_of_month)},,,,,{'' if value is None else value},"
            for county, day_of_month, value in records
        ]
        (tmp_path / "mobility.csv").write_text("\n".join([",".join(header), *lines]))
        import_downloads(spark, tmp_path, tmp_path / "data", received_at=received_at)
        change_log_df = read_table(spark, tmp_path / "data", "mobility_reports")
        return rows(
            change_log_df, "report_no", "received_at", "sub_region_2", WORKPLACES_COLUMN
        )

    return import_snapshot


def test_streams_apply_revisions_without_double_counting(spark, tmp_path, download):
    data_dir = tmp_path / "data"
    for records, received_at in (
        (FIRST_SNAPSHOT, day(3, 8)),
        (SECOND_SNAPSHOT, day(4, 5)),
    ):
        change_log = download(records, received_at)
        current_df = stream_mobility_upsert(
            spark, data_dir, out_dir=tmp_path / "current"
        )
        weekly_df = stream_mobility_weekly(spark, data_dir, out_dir=tmp_path / "weekly")
    assert [row[2:] for row in change_log[4:]] == [
        ("Ash", -7),
        ("Oak", -50),
        ("Elm", 0),
    ]
    assert len({row[0] for row in change_log}) == 7
    assert rows(current_df, "sub_region_2", WORKPLACES_COLUMN) == [
        (None, -1),
        ("Ash", -7),
        ("Elm", -5),
        ("Elm", 0),
        ("Oak", -50),
    ]
    assert rows(weekly_df, "timely_reports", "late_reports", "mean_index") == [
        (3, 3, -7.5)
    ]
    as_of_df = mobility_point_in_time(spark, data_dir, cutoffs=[day(4, 1)])
    assert rows(as_of_df, "sub_region_2", "overall_index") == [
        ("Elm", None),
        ("Oak", -10),
    ]


def test_reimport_is_idempotent_but_reverted_values_are_logged(download):
    initial_log = download(FIRST_SNAPSHOT, day(3, 8))
    updated_log = download(SECOND_SNAPSHOT, day(4, 5))
    assert updated_log[:4] == initial_log
    assert (
        download(SECOND_SNAPSHOT[::-1], day(4, 6))
        == download(FIRST_SNAPSHOT[::-1], day(3, 8))
        == updated_log
    )
    assert [row[2:] for row in download(FIRST_SNAPSHOT, day(5, 1))[7:]] == [
        ("Elm", None),
        ("Oak", -10),
    ]


def test_reordering_duplicate_keys_is_not_a_revision(download):
    duplicates = [("Elm", 2, -5), ("Elm", 2, None)]
    initial_log = download(duplicates, day(3, 8))
    assert (
        download(duplicates[::-1], day(3, 8))
        == download(duplicates, day(3, 9))
        == initial_log
    )
    assert [
        row[2:] for row in download([*duplicates[::-1], ("Oak", 2, 1)], day(4, 1))[2:]
    ] == [("Oak", 1)]
    assert [
        row[3] for row in download([*duplicates, duplicates[0]], day(5, 1))[3:]
    ] == [-5, None, -5]


def test_change_log_captures_added_columns(spark, tmp_path, download):
    download(FIRST_SNAPSHOT[:2], day(3, 8))
    header, revised, unchanged = (tmp_path / "mobility.csv").read_text().splitlines()
    added_columns = ["census.code", "schools_percent_change_from_baseline"]
    (tmp_path / "mobility.csv").write_text(
        f"{header},{','.join(added_columns)}\n{revised},01001,-3\n{unchanged},,"
    )
    import_downloads(spark, tmp_path, tmp_path / "data", received_at=day(4, 1))
    change_log_df = unpack_added_columns(
        read_table_with_schema_evolution(spark, tmp_path / "data", "mobility_reports")
    )
    assert rows(change_log_df, "report_no", *map(quoted, added_columns)) == [
        (1, None, None),
        (2, None, None),
        (3, "01001", -3.0),
    ]


def test_rerun_completes_partial_import(spark, tmp_path, download):
    records = [(f"Place {n}", 2, n) for n in range(200)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        download(records, day(3, 8))
    part_files = sorted(tmp_path.glob("data/mobility_reports.parquet/part-*"))
    assert len(part_files) > 2
    part_files[1].unlink()
    change_log = download(records, day(3, 8))
    assert (
        sorted(row[3] for row in change_log) == list(range(200))
        and len({row[0] for row in change_log}) == 200
    )


def test_reads_received_at_and_extra_measures_from_file(spark, tmp_path):
    count_headers = "Residents Total Confirmed COVID-19,Residents Total COVID-19 Deaths,Staff Total COVID-19 Deaths"
    (tmp_path / "facilities.csv").write_text(
        f"Federal Provider Number,{count_headers},Masks (N95),received_at\n01,1,0,0,12,2020-06-02 08:00:00\n02,1,0,0,,\n"
    )
    options = [
        "--received-at",
        "2020-07-01",
        "--facility-measures",
        '{"Masks (N95)": "int"}',
    ]
    assert (
        main(
            [
                "import_downloads",
                "--downloads",
                str(tmp_path),
                "--data",
                str(tmp_path / "data"),
                *options,
            ]
        )
        == 0
    )
    reports_df = spark.read.parquet(table_path(tmp_path / "data", "facility_reports"))
    assert rows(reports_df, "provider_number", "Masks (N95)", "received_at") == [
        ("01", 12, dt.datetime(2020, 6, 2, 8)),
        ("02", None, dt.datetime(2020, 7, 1)),
    ]
