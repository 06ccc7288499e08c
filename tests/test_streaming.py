"""Tests that streaming jobs match the batch result despite late data, duplicates and data arriving during downtime."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tallygrid.catalog import list_jobs
from tallygrid.sources.files import Folder
from tallygrid.sources.schemas import WORKPLACES_COLUMN
from tallygrid.sqlspec import load_sql
from tallygrid.streaming.facilities import (
    stream_facility_outbreaks,
    stream_facility_summary,
)
from tallygrid.streaming.mobility import stream_mobility_upsert
from tests.examples.feeds import march, mobility, report
from tests.support import (
    assert_tables_equal,
    day,
    rows,
    run_ahead,
    sample_dir,
    run_duckdb_sql,
    write_part,
    write_rows,
)

# The last table each job writes in a micro-batch. Failing that write leaves the job's other tables ahead of it.
RESULT_TABLES = {
    "stream_mobility_upsert": "current_reports",
    "stream_mobility_weekly": "weekly_totals",
    "stream_mobility_smoothing": "smoothed_series",
    "stream_facility_summary": "state_totals",
    "stream_facility_outbreaks": "outbreaks",
    "stream_facility_testing_join": "facility_testing",
}

# Each input's date column and the inclusive date range in which some rows arrive late.
LATE_DATE_RANGES = {
    "mobility_reports": ("report_date", "20200408", "20200414"),
    "facility_reports": ("week_ending", "20200607", "20200607"),
    "testing_daily": ("report_date", "20200703", "20200705"),
}


def build_edge_case_table(table_name: str) -> pa.Table:
    """Load a sample table and add edge cases where an update involves weeks beyond those of its own rows."""
    table = pq.read_table(f"{sample_dir('sf0.001')}/{table_name}.parquet")
    if table_name == "mobility_reports":
        # One state has a multi-week reporting gap before the late dates, so its rolling means need a long lookback.
        date = pc.field("report_date")
        in_gap = (
            (pc.field("sub_region_1") == "Velmorath")
            & (date >= "2020-03-01")
            & (date <= "2020-04-03")
        )
        return table.filter(~in_gap | in_gap.is_null())
    if table_name == "facility_reports":
        # Large facilities end their reporting weeks on Thursday, so each one spans two calendar weeks.
        offset_days = pc.if_else(
            pc.greater(table["all_beds"].fill_null(0), 100), 3, 0
        ).cast("int32")
        week_ending = pc.subtract(table["week_ending"].cast("int32"), offset_days).cast(
            "date32"
        )
        return table.set_column(
            table.column_names.index("week_ending"), "week_ending", week_ending
        )
    return table


def split_into_batches(table_name: str) -> list:
    """Split a table into three batches: earlier dates, later dates, and late-arriving rows mixed with duplicates."""
    table = build_edge_case_table(table_name)
    date_col, start_date, end_date = LATE_DATE_RANGES[table_name]
    dates = pd.Series(table[date_col].cast("string").fill_null("")).str.replace("-", "")
    random_values = np.random.default_rng(4).random(len(table))
    can_be_late = dates.between(start_date, end_date) | ~dates.str.fullmatch(
        "2020[0-9]{4}"
    )
    on_time = ~(can_be_late & (random_values < 0.5))
    batch_masks = (
        on_time & (dates < "20200620"),
        on_time & (dates >= "20200620"),
        can_be_late & (random_values < 0.8),
    )
    return [table.filter(mask.to_numpy()) for mask in batch_masks]


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    failure_paths = set()
    original_create_text = Folder.create_text
    job_dirs = {job: tmp_path_factory.mktemp(job) for job in RESULT_TABLES}

    def create_text_or_fail(folder, name, text):
        if folder.path in failure_paths:
            failure_paths.remove(folder.path)
            raise OSError("stopped by the test")
        original_create_text(folder, name, text)

    def run_job(job: str) -> tuple:
        data_dir = job_dirs[job] / "data"
        out_dir = job_dirs[job] / "out"

        def write_batch(batch_index: int) -> None:
            for table_name in LATE_DATE_RANGES:
                write_part(
                    data_dir,
                    table_name,
                    split_into_batches(table_name)[batch_index],
                    f"part-{batch_index}",
                )

        write_batch(0)
        list_jobs()[job](spark, data_dir, out_dir=out_dir)
        write_batch(1)
        failure_paths.add(f"{out_dir}/{RESULT_TABLES[job]}/versions")
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            list_jobs()[job](spark, data_dir, out_dir=out_dir)
        write_batch(2)
        return (
            list_jobs()[job](
                spark, data_dir, out_dir=out_dir, files_per_batch=1
            ).toArrow(),
            data_dir,
            out_dir,
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create_text", create_text_or_fail)
        with run_ahead(request, run_job) as futures:
            yield futures


@pytest.mark.parametrize("job", RESULT_TABLES)
def test_restarted_stream_matches_batch_result(job, runs):
    result, data_dir, _ = runs[job].result()
    assert_tables_equal(result, run_duckdb_sql(load_sql(job), data_dir))


def test_late_report_rewrites_one_bucket_of_its_week(spark, tmp_path):
    reports = mobility(
        *[report(f"Place {n}", march(2), n) for n in range(40)],
        report("Place 7", march(2), -1),
    )
    write_rows(tmp_path, "mobility_reports", reports["mobility_reports"][:-1])
    initial_files = stream_mobility_upsert(
        spark, tmp_path, place_buckets=4, out_dir=tmp_path / "out"
    ).inputFiles()
    write_rows(tmp_path, "mobility_reports", reports["mobility_reports"][-1:], "late")
    current_df = stream_mobility_upsert(spark, tmp_path, out_dir=tmp_path / "out")
    old_partitions, new_partitions = (
        {Path(file).parent for file in files}
        for files in (initial_files, current_df.inputFiles())
    )
    assert len(old_partitions) == 4 and len(old_partitions & new_partitions) == 3
    assert rows(current_df, WORKPLACES_COLUMN) == [
        (n,) for n in range(-1, 40) if n != 7
    ]


def make_facility_deaths_record(
    report_no: int, facility_id: int, state: str, deaths: int
) -> dict:
    columns = (
        "report_no",
        "provider_number",
        "provider_state",
        "residents_total_deaths",
    )
    return dict(zip(columns, (report_no, f"F{facility_id}", state, deaths)))


def test_correction_rewrites_only_partitions_with_changed_outbreaks(spark, tmp_path):
    def ingest_batch(
        part_name: str, first_report_no: int, *reports: tuple
    ) -> DataFrame:
        columns = (
            "report_no",
            "provider_number",
            "week_ending",
            "residents_total_confirmed",
        )
        records = [
            dict(zip(columns, (report_no, *values)))
            for report_no, values in enumerate(reports, first_report_no)
        ]
        write_rows(tmp_path, "facility_reports", records, part_name)
        return stream_facility_outbreaks(spark, tmp_path, out_dir=tmp_path / "out")

    may = day(5, 24)
    june = day(6, 21)
    july = day(7, 19)
    initial_df = ingest_batch(
        "first", 1, ("A", may, 3), ("A", july, 5), ("B", june, 4), ("C", july, 1)
    )
    assert rows(initial_df, "first_week", "new_confirmed") == [
        (may, 3),
        (june, 4),
        (july, 1),
        (july, 2),
    ]

    corrected_df = ingest_batch("corrections", 5, ("A", july, 9), ("B", june, 0))
    assert rows(corrected_df) == [
        ("A", may, may, 1, 3),
        ("A", july, july, 1, 6),
        ("C", july, july, 1, 1),
    ]
    unchanged_files = set(initial_df.inputFiles()) & set(corrected_df.inputFiles())
    assert {Path(file).parent.name for file in unchanged_files} == {"_part=2020-05-18"}

    replayed_df = ingest_batch("again", 5, ("A", july, 9))
    assert set(replayed_df.inputFiles()) == set(corrected_df.inputFiles())
