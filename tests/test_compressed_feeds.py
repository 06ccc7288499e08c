"""Tests that rows per task stay bounded for highly compressed feeds. All input rows are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tallygrid import session
from tallygrid.catalog import list_jobs
from tallygrid.operators.reshape import repartition_by_size
from tallygrid.sources.files import read_with_bounded_splits
from tallygrid.sqlspec import load_sql
from tests.brute_force import check_mobility_two_way_effects
from tests.examples.feeds import march, mobility, report
from tests.plan_log import recorded_plans
from tests.support import assert_tables_equal, rows, run_duckdb_sql, write_tables
from tests.test_scaling import (
    partitions,
    get_same_stage_nodes,
    find_downstream_shuffles,
)

ROWS_PER_TASK = 50


@pytest.fixture
def few_rows_per_task(monkeypatch):
    """Lower the row limit so that tables that fit in one task by byte size need many tasks by row count."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)


@pytest.fixture
def feed(tmp_path, few_rows_per_task) -> Path:
    """Write mobility reports for 40 locations with gaps, nulls, corrections and duplicates."""
    daily_reports = [
        report(
            f"Elm {i}",
            march(day),
            None if day % 11 == i % 4 else float(day * day % 7 + i - 30 * (day > 14)),
        )
        for i in range(40)
        for day in range(1, 31 - i % 3)
        if day % 9 != i % 5
    ]
    reports = mobility(
        *daily_reports, report("Elm 1", march(2), 9.0), report("Elm 2", "soon", 1.0)
    )["mobility_reports"]
    write_tables(tmp_path, {"mobility_reports": reports + reports[::5]})
    return tmp_path


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [count for _, count in rows(df.groupBy(spark_partition_id()).count())]


def run_and_assert_bounded_tasks(spark, job_name: str, data_dir: Path) -> pa.Table:
    """Run a job, assert that its shuffles by location have enough partitions for the input, and return its result."""
    with recorded_plans(spark) as plans:
        result = list_jobs()[job_name](spark, str(data_dir)).toArrow()
    num_reports = pq.read_table(data_dir / "mobility_reports.parquet").num_rows
    shuffles = [
        node
        for node in find_downstream_shuffles(plans, "mobility_reports")
        if "sub_region_2" in node["simpleString"]
    ]
    assert shuffles and all(
        num_reports / partitions(node) <= ROWS_PER_TASK for node in shuffles
    )
    return result


@pytest.mark.parametrize("count", [3_000_000, 30_000_000])
def test_highly_compressed_file_is_scanned_in_bounded_splits(spark, tmp_path, count):
    flags = np.random.default_rng(0).integers(2, size=count, dtype=bool)
    pq.write_table(
        pa.table({"flag": flags}), tmp_path / "flags", row_group_size=1 << 19
    )
    split_sizes = count_rows_per_partition(
        read_with_bounded_splits(spark, str(tmp_path))
    )
    assert sum(split_sizes) == count and max(split_sizes) <= (
        session.SPLIT_FACTOR + 1
    ) * (1 << 19)


def test_highly_compressed_row_group_is_rebalanced_before_wide_shuffle(
    spark, tmp_path, few_rows_per_task
):
    num_rows = 201 * ROWS_PER_TASK
    pq.write_table(pa.table({"id": range(num_rows)}), tmp_path / "numbers")
    with recorded_plans(spark) as plans:
        partition_sizes = count_rows_per_partition(
            repartition_by_size(spark.read.parquet(str(tmp_path)), "id")
        )
    assert (
        sum(partition_sizes) == num_rows and max(partition_sizes) <= 2 * ROWS_PER_TASK
    )
    assert sum("REBALANCE" in node["simpleString"] for node in plans) == 1


def test_corrupt_file_handling_is_deferred_to_scan(spark, tmp_path):
    pq.write_table(pa.table({"id": range(3)}), tmp_path / "numbers")
    # Write a truncated copy to simulate a corrupt file.
    (tmp_path / "torn").write_bytes((tmp_path / "numbers").read_bytes()[:-20])
    assert rows(
        repartition_by_size(
            read_with_bounded_splits(spark, str(tmp_path), ignoreCorruptFiles=True),
            "id",
        )
    ) == [(0,), (1,), (2,)]


def test_change_point_detection_bounds_rows_per_task(spark, feed):
    result = run_and_assert_bounded_tasks(spark, "mobility_change_point", feed)
    assert result["change_date"].to_pylist() == [march(15)] * 40
    assert_tables_equal(result, run_duckdb_sql(load_sql("mobility_change_point"), feed))


def test_gap_detection_bounds_rows_per_task(spark, feed):
    result = run_and_assert_bounded_tasks(spark, "mobility_gap_runs", feed)
    assert set(result["ongoing"].to_pylist()) == {False, True}
    assert_tables_equal(result, run_duckdb_sql(load_sql("mobility_gap_runs"), feed))


def test_two_way_effects_fit_bounds_rows_per_task(spark, feed):
    result = run_and_assert_bounded_tasks(spark, "mobility_two_way_effects", feed)
    check_mobility_two_way_effects(result.to_pandas(), feed)


def test_gap_interpolation_bounds_rows_per_task(spark, feed):
    result = run_and_assert_bounded_tasks(spark, "mobility_gap_interpolation", feed)
    assert set(result["reported"].to_pylist()) == {False, True}
    assert_tables_equal(
        result, run_duckdb_sql(load_sql("mobility_gap_interpolation"), feed)
    )


def test_gap_interpolation_sorts_once_before_copying_measures(spark, feed):
    with recorded_plans(spark) as plans:
        list_jobs()["mobility_gap_interpolation"](spark, str(feed)).toArrow()
    [sort_node] = [node for node in plans if node["nodeName"] == "Sort"]
    assert any("_point_" in node["simpleString"] for node in plans)
    assert not any(
        "_point_" in node["simpleString"] for node in get_same_stage_nodes(sort_node)
    )
