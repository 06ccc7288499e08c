"""End-to-end tests for every job on sample data with injected nulls and skew.

Each result is validated against the job's reference SQL, or with a brute-force check if it has none.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallygrid.catalog import list_jobs
from tallygrid.sources.schemas import TABLE_SCHEMAS
from tallygrid.sqlspec import load_sql, list_sql_names
from tests import brute_force, dense_solutions
from tests.plan_log import recorded_plans
from tests.support import (
    assert_tables_equal,
    run_ahead,
    sample_dir,
    run_duckdb_sql,
    write_part,
)

NON_NULLABLE_COLUMNS = {"row_no", "report_no", "feed", "id", "received_at"}
CLEAN_TABLES = {
    "state_codes",
    "county_codes",
    "zip_counties",
    "employment_lines",
    "landed_files",
}

# The first two compare all pairs of rows; the third evaluates a Python UDF row by row.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def inject_nulls_and_skew(
    table_name: str, table: pa.Table, rng: np.random.Generator
) -> pa.Table:
    """Set random values to null, add a hot key, and randomize the row order."""
    if table_name not in CLEAN_TABLES:
        # Rows with the same record number are duplicates and must stay identical, so they share a null mask.
        _, record_indices = np.unique(table[0], return_inverse=True)
        for index, column in enumerate(table.column_names):
            if column not in NON_NULLABLE_COLUMNS and (table_name, column) != (
                "county_population",
                "county_fips",
            ):
                null_mask = rng.random(len(table))[record_indices] < 0.01
                table = table.set_column(
                    index, column, pc.if_else(null_mask, None, table[index])
                )
    if "report_no" in table.column_names:
        table = pa.concat_tables(
            [table, table.take([len(table) // 2] * (len(table) // 2))]
        )
    if table_name == "zip_counties":
        counties = pc.unique(table["fips"]).to_pylist()
        hot_key_rows = [
            {"zip": 900_001, "fips": fips} for fips in counties[:90:2] + [2**33]
        ]
        hot_key_rows += [{"zip": 900_002, "fips": fips} for fips in counties[60:150:3]]
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(hot_key_rows * 15, table.schema)]
        )
    return table.take(rng.permutation(len(table)))


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(0)
    for table_name in TABLE_SCHEMAS:
        table = inject_nulls_and_skew(
            table_name,
            pq.read_table(f"{sample_dir('sf0.01')}/{table_name}.parquet"),
            rng,
        )
        write_part(base_dir, table_name, table[: len(table) // 2], "part-0")
        write_part(base_dir, table_name, table[len(table) // 2 :], "part-1")
    return str(base_dir)


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    def run_job(job: str) -> tuple[pa.Table, set[str]]:
        with recorded_plans(spark) as plans:
            result = list_jobs()[job](spark, data_dir).toArrow()
        return result, {node["nodeName"] for node in plans}

    with run_ahead(request, run_job) as futures:
        yield futures


def assert_job_matches_reference(job: str, result: pa.Table, data_dir: str) -> None:
    assert result.num_rows > 0
    if job in list_sql_names():
        assert_tables_equal(result, run_duckdb_sql(load_sql(job), data_dir))
    else:
        (vars(brute_force) | vars(dense_solutions))[f"check_{job}"](
            result.to_pandas(), data_dir
        )


@pytest.mark.parametrize("job", list_jobs())
def test_job_matches_reference_and_avoids_unscalable_operators(job, runs, data_dir):
    result, operators = runs[job].result()
    assert operators and operators.isdisjoint(UNSCALABLE_OPERATORS)
    assert_job_matches_reference(job, result, data_dir)
