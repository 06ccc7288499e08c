"""Tests that task memory and job disk usage stay bounded as the feeds grow. All test data is synthetic."""

import re
import time
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallygrid import session
from tallygrid.catalog import list_jobs
from tallygrid.operators.checks import stage_unique
from tallygrid.operators.nearest import find_nearest_neighbors
from tallygrid.plans.demographics.burden import poverty_quintile_burden
from tallygrid.plans.mobility.panels import build_mobility_panels, get_latest_by_place
from tallygrid.sources import tables
from tallygrid.sources.downloads import import_downloads
from tallygrid.sources.files import stored_bytes
from tallygrid.sources.schemas import MOBILITY_MEASURES, WORKPLACES_COLUMN
from tallygrid.sources.tables import (
    ADDED_COLUMNS_FIELD,
    read_table_with_schema_evolution,
    read_table,
    read_tables,
)
from tallygrid.sqlspec import load_sql
from tests.examples.feeds import march, mobility, report
from tests.plan_log import RecordedPlans, recorded_plans
from tests.support import (
    assert_tables_equal,
    frame,
    rows,
    sample_dir,
    settings,
    run_duckdb_sql,
    write_tables,
)
from tests.test_plans import LARGE_INPUT_CONF, record_job_plans

# Spark uses the file open cost as the lower bound on split size.
LOW_OPEN_COST_CONF = {"spark.sql.files.openCostInBytes": "1"}


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower BYTES_PER_TASK so the sample mobility feed needs more shuffle partitions than the session default."""
    monkeypatch.setattr(session, "BYTES_PER_TASK", 5_000, raising=False)


def get_same_stage_nodes(node: dict) -> list[dict]:
    """Return the descendants of a plan node that are reachable without crossing an exchange."""
    children = [
        child for child in node["children"] if "Exchange" not in child["nodeName"]
    ]
    return [
        descendant
        for child in children
        for descendant in [child, *get_same_stage_nodes(child)]
    ]


def find_downstream_shuffles(plans: RecordedPlans, table_name: str) -> list[dict]:
    """Return the distinct shuffles directly or indirectly downstream of a scan of the table."""

    def reads_table(node: dict) -> bool:
        return bool(RecordedPlans([node]).scans_of(table_name)) or any(
            map(reads_table, node["children"])
        )

    shuffles = {
        node["simpleString"]: node
        for node in plans
        if node["nodeName"] == "Exchange" and reads_table(node)
    }
    return list(shuffles.values())


def partitions(shuffle: dict) -> int:
    return int(re.search(r", (\d+)\), [A-Z_]+", shuffle["simpleString"])[1])


def assert_streaming_scan_and_sized_shuffle(shuffle: dict) -> None:
    """Assert that the scan stage buffers no rows and the shuffle partition count is derived from the table size."""
    assert not [
        node["nodeName"]
        for node in get_same_stage_nodes(shuffle)
        if re.search("Aggregate|Sort", node["nodeName"])
    ]
    assert partitions(shuffle) > 8 and "REPARTITION_BY_NUM" in shuffle["simpleString"]


def assert_report_shuffles_are_sized(plans: RecordedPlans) -> None:
    shuffles = find_downstream_shuffles(plans, "mobility_reports")
    scan_shuffles = [
        node
        for node in shuffles
        if RecordedPlans(get_same_stage_nodes(node)).scans_of("mobility_reports")
    ]
    assert scan_shuffles
    for shuffle in scan_shuffles:
        assert_streaming_scan_and_sized_shuffle(shuffle)


def assert_no_shuffle_after_county_day_explode(plans: RecordedPlans) -> None:
    [alignment_agg] = [
        node for node in plans if "partial_first(_panel_0" in node["simpleString"]
    ]
    assert [node["nodeName"] for node in get_same_stage_nodes(alignment_agg)].count(
        "Generate"
    ) == 3


def test_added_columns_are_not_buffered_in_scan_stage(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "BYTES_PER_TASK", 400, raising=False)
    write_tables(
        tmp_path,
        mobility(*[report("Elm", march(2), n) | {"schools": 10.0 * n} for n in (1, 2)]),
    )
    with settings(spark, LARGE_INPUT_CONF), recorded_plans(spark) as plans:
        latest_df = get_latest_by_place(
            read_table_with_schema_evolution(spark, tmp_path, "mobility_reports")
        )
        assert rows(latest_df, WORKPLACES_COLUMN, f"{ADDED_COLUMNS_FIELD}.schools") == [
            (2, 20)
        ]
    assert_report_shuffles_are_sized(plans)


def test_download_is_staged_in_columnar_format_and_shuffled_once(spark, tmp_path):
    header = [
        "country_region_code",
        "country_region",
        "sub_region_1",
        "sub_region_2",
        "date",
        *MOBILITY_MEASURES,
    ]
    for received_day, values in (
        (8, {"Elm": 1, "Oak": 2}),
        (9, {"Elm": 1, "Oak": 3, "Ash": 4}),
    ):
        lines = [
            f"US,Union,Aland,{county},{march(2)},,,,,{value},"
            for county, value in values.items()
        ]
        (tmp_path / "mobility.csv").write_text("\n".join([",".join(header), *lines]))
        with settings(spark, LARGE_INPUT_CONF), recorded_plans(spark) as plans:
            import_downloads(
                spark, tmp_path, tmp_path / "data", received_at=march(received_day)
            )
    assert (
        sum(
            node["nodeName"] == "Exchange" and "sub_region_2" in node["simpleString"]
            for node in plans
        )
        == 1
    )
    assert not any("ExistingRDD" in node["nodeName"] for node in plans)
    report_log = rows(
        read_table(spark, tmp_path / "data", "mobility_reports"),
        "report_no",
        "country_region",
        WORKPLACES_COLUMN,
    )
    assert report_log == [
        (1, "Union", 1),
        (2, "Union", 2),
        (4, "Union", 3),
        (5, "Union", 4),
    ]


def test_county_series_are_not_broadcast_despite_small_size_estimate(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}), recorded_plans(
        spark
    ) as plans:
        result = poverty_quintile_burden(spark, sample_dir("sf0.1")).toArrow()
    broadcast_nodes = [
        node
        for root in plans
        if root["nodeName"] == "BroadcastExchange"
        for node in get_same_stage_nodes(root)
    ]
    assert not any("totals" in node["simpleString"] for node in broadcast_nodes)
    assert_tables_equal(
        result, run_duckdb_sql(load_sql("poverty_quintile_burden"), sample_dir("sf0.1"))
    )


def test_row_accounting_shuffles_reports_once(spark, small_tasks):
    [shuffle] = find_downstream_shuffles(
        record_job_plans(spark, "refresh_row_accounting"), "sf0.001/mobility_reports"
    )
    assert_streaming_scan_and_sized_shuffle(shuffle)


def test_legacy_values_explode_and_aggregate_in_same_stage(spark):
    assert_no_shuffle_after_county_day_explode(
        record_job_plans(spark, "combined_legacy_values")
    )


@pytest.mark.parametrize(
    "name",
    [
        "mobility_tail_nowcast",
        "mobility_level_reconciliation",
        "mobility_panels",
        "mobility_calendar_mean",
        "mobility_change_point",
        "mobility_gap_runs",
        "mobility_two_way_effects",
        "mobility_reporting_delay",
        "mobility_point_in_time",
        "mobility_gap_interpolation",
        "mobility_case_lag_correlation",
    ],
)
def test_report_aggregation_uses_bounded_partitions(spark, small_tasks, name):
    assert_report_shuffles_are_sized(record_job_plans(spark, name))


def test_provenance_explodes_and_aggregates_in_same_stage(spark):
    assert_no_shuffle_after_county_day_explode(
        record_job_plans(spark, "imputation_provenance")
    )


def test_validation_shuffles_reports_once(spark, small_tasks):
    shuffles = [
        node
        for node in record_job_plans(spark, "mobility_feed_validation")
        if node["nodeName"] == "Exchange"
    ]
    assert not any(
        re.search("report_no|report_date", node["simpleString"]) for node in shuffles
    )
    [place_shuffle] = [
        node for node in shuffles if "REPARTITION" in node["simpleString"]
    ]
    assert_streaming_scan_and_sized_shuffle(place_shuffle)


def test_neighbor_search_handles_blocks_split_across_arrow_batches(spark):
    points = np.random.default_rng(0).normal(size=(40, 3))
    records = [(n % 2, n, list(point)) for n, point in enumerate(points)]
    df = frame(spark, "half int, id bigint, point array<double>", records)
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ), recorded_plans(spark) as plans:
        actual = rows(
            find_nearest_neighbors(df, 1, ["half"], views=2), "id", "half", "neighbor"
        )
    python_operators = [
        node["simpleString"]
        for node in plans
        if re.search("Python|Arrow", node["nodeName"])
    ]
    assert python_operators and not any(
        "servers#" in operator for operator in python_operators
    )

    def find_expected_neighbor(n: int) -> int:
        return min(
            set(range(n % 2, 40, 2)) - {n},
            key=lambda other: np.linalg.norm(points[other] - points[n]),
        )

    assert actual == [(n, n % 2, find_expected_neighbor(n)) for n in range(40)]


def test_release_records_are_exploded_in_bounded_partitions(spark, small_tasks):
    [shuffle] = [
        node
        for node in record_job_plans(spark, "case_release_ingest")
        if node["nodeName"] == "Exchange"
    ]
    assert_streaming_scan_and_sized_shuffle(shuffle)


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir.getPath()).glob("*/shuffle_*.data")
    }


def assert_no_new_shuffle_files(spark, existing_files: set[Path]) -> None:
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files(spark) - existing_files


def test_staged_mobility_uses_zstd_and_leaves_no_shuffle_files(spark):
    input_dfs = read_tables(
        spark, sample_dir("sf0.001"), "mobility_reports", "state_codes", "county_codes"
    )
    existing_files = list_shuffle_files(spark)
    county_df = build_mobility_panels(*input_dfs).county
    assert_no_new_shuffle_files(spark, existing_files)
    assert county_df.sparkSession is spark and {
        path.split(".")[-2] for path in county_df.inputFiles()
    } == {"zstd"}


def test_stage_unique_leaves_no_shuffle_files(spark):
    existing_files = list_shuffle_files(spark)
    staged_df = stage_unique(spark.range(50).repartition(3, "id"), ["id"], "numbers")
    assert_no_new_shuffle_files(spark, existing_files)
    assert staged_df.sparkSession is spark and rows(staged_df) == [
        (n,) for n in range(50)
    ]


@pytest.fixture
def opened_tables(monkeypatch) -> dict:
    """Capture a job's input DataFrames, lowering BYTES_PER_TASK so the sample daily feeds count as large."""
    captured_dfs = {}
    original_as_declared = tables.as_declared

    def capture_table(df, name, **options):
        captured_dfs[name] = df
        return original_as_declared(df, name, **options)

    monkeypatch.setattr(session, "BYTES_PER_TASK", 4_000)
    monkeypatch.setattr(tables, "as_declared", capture_table)
    return captured_dfs


def run_job_on_large_feeds(spark, job: str) -> pa.Table:
    with settings(spark, LOW_OPEN_COST_CONF):
        result_df = list_jobs()[job](spark, sample_dir("sf0.001"))
        assert result_df.sparkSession is spark
        return result_df.toArrow()


def assert_splits_are_bounded(df) -> None:
    with settings(df.sparkSession, LOW_OPEN_COST_CONF):
        assert (
            stored_bytes(df) / df.rdd.getNumPartitions() <= 5 * session.BYTES_PER_TASK
        )


def test_legacy_values_input_splits_fit_shuffle_buffer(spark, opened_tables):
    result = run_job_on_large_feeds(spark, "combined_legacy_values")
    assert_splits_are_bounded(opened_tables["mobility_reports"])
    assert_splits_are_bounded(opened_tables["county_counts"])
    assert_tables_equal(
        result,
        run_duckdb_sql(load_sql("combined_legacy_values"), sample_dir("sf0.001")),
    )


def test_staged_mobility_split_count_scales_with_size(spark, small_tasks):
    with settings(spark, LOW_OPEN_COST_CONF):
        input_dfs = read_tables(
            spark,
            sample_dir("sf0.001"),
            "mobility_reports",
            "state_codes",
            "county_codes",
        )
        assert (
            build_mobility_panels(*input_dfs).county.rdd.getNumPartitions()
            > 2 * spark.sparkContext.defaultParallelism
        )


def get_dedup_buffer_columns(plans: RecordedPlans) -> set[str]:
    """Return the columns held in the aggregation buffer when selecting the latest report per place and day."""
    return {
        column
        for node in plans
        for column in re.findall(r"max_by\((\w+)#\w+, report_no#", node["simpleString"])
    }


def test_nowcast_deduplication_buffers_one_column(spark, opened_tables):
    with settings(spark, LOW_OPEN_COST_CONF):
        assert get_dedup_buffer_columns(
            record_job_plans(spark, "mobility_tail_nowcast")
        ) == {"index"}
    assert_splits_are_bounded(opened_tables["mobility_reports"])


def test_gap_detection_reads_bounded_splits(spark, opened_tables):
    result = run_job_on_large_feeds(spark, "mobility_gap_runs")
    assert_splits_are_bounded(opened_tables["mobility_reports"])
    assert_tables_equal(
        result, run_duckdb_sql(load_sql("mobility_gap_runs"), sample_dir("sf0.001"))
    )


def test_state_day_reconciliation_uses_bounded_partitions(spark, small_tasks):
    shuffles = find_downstream_shuffles(
        record_job_plans(spark, "mobility_level_reconciliation"), "mobility_reports"
    )
    [state_day_shuffle] = [
        node
        for node in shuffles
        if re.search(r"\(state#\d+, date#", node["simpleString"])
    ]
    assert partitions(state_day_shuffle) > 8
    assert not any(
        "keys=[state#" in node["simpleString"]
        for node in get_same_stage_nodes(state_day_shuffle)
    )


def test_mobility_smoothing_reads_bounded_splits(spark, opened_tables):
    result = run_job_on_large_feeds(spark, "mobility_panels")
    assert_splits_are_bounded(opened_tables["mobility_reports"])
    assert_tables_equal(
        result, run_duckdb_sql(load_sql("mobility_panels"), sample_dir("sf0.001"))
    )


def test_change_point_detection_reads_bounded_splits(spark, opened_tables):
    result = run_job_on_large_feeds(spark, "mobility_change_point")
    assert_splits_are_bounded(opened_tables["mobility_reports"])
    assert_tables_equal(
        result, run_duckdb_sql(load_sql("mobility_change_point"), sample_dir("sf0.001"))
    )


def test_two_way_effects_fit_reads_bounded_splits(spark, opened_tables, monkeypatch):
    result = run_job_on_large_feeds(spark, "mobility_two_way_effects")
    assert_splits_are_bounded(opened_tables["mobility_reports"])
    monkeypatch.undo()
    assert_tables_equal(
        result,
        list_jobs()["mobility_two_way_effects"](spark, sample_dir("sf0.001")).toArrow(),
    )


def test_gap_interpolation_reads_bounded_splits(spark, opened_tables):
    result = run_job_on_large_feeds(spark, "mobility_gap_interpolation")
    assert_splits_are_bounded(opened_tables["mobility_reports"])
    assert_tables_equal(
        result,
        run_duckdb_sql(load_sql("mobility_gap_interpolation"), sample_dir("sf0.001")),
    )


def test_case_lag_correlation_uses_bounded_partitions(spark, small_tasks):
    shuffles = find_downstream_shuffles(
        record_job_plans(spark, "mobility_case_lag_correlation"), "county_counts"
    )
    [scan_shuffle] = [
        node
        for node in shuffles
        if RecordedPlans(get_same_stage_nodes(node)).scans_of("county_counts")
    ]
    assert_streaming_scan_and_sized_shuffle(scan_shuffle)
