"""Tests for column pruning and edge-case handling in the final tables. The edge-case rows are synthetic."""

import re

import pytest
from tallygrid.plans.dashboard.views import combined_legacy_values
from tallygrid.sqlspec import load_sql
from tests.examples import feeds
from tests.examples.dashboard import NATIONAL_TABLES
from tests.examples.feeds import march, report
from tests.support import assert_tables_equal, frame, run_duckdb_sql, write_tables
from tests.test_plans import record_job_plans
from tests.test_scaling import get_dedup_buffer_columns

REPORTS = feeds.mobility(
    *[
        report("Elm", march(n), -n) | {"parks_percent_change_from_baseline": 2.5 * n}
        for n in range(1, 11)
    ],
    report("Elm", march(2), None),
    report("Ash", march(9), 4),
    report("Unlisted", march(1), 5),
    report("Elm", "no date", 6),
    report("Elm", march(1), 7, state=None),
    report(None, march(1), -20, state=None),
    report(None, march(8), -30),
)["mobility_reports"]

EDGE_CASE_FEEDS = {
    # Covers duplicate reports, a correction to null, a county name with two FIPS codes, and null keys.
    "odd rows": NATIONAL_TABLES
    | {"mobility_reports": REPORTS * 2}
    | feeds.make_lookup_tables(
        (1001, "Elm", "AAA"),
        (1003, "Ash", "AAA"),
        (1005, "Ash", "AAA"),
        (2001, "Oak", "BBB"),
    )
    | feeds.residents((1001, 100_000), (1001, 5), (2001, 0, "BBB"), (3001, 7, None))
    | feeds.make_employment_table(
        (1001, "Mar-20", 950, 5), (1001, "Apr-20", 900, 10), (9001, "Mar-20", 800, 20)
    )
    | feeds.housing(
        feeds.rent(1, m2020_02=900, m2020_03=931),
        feeds.rent(None, m2020_02=1),
        feeds.home_value(1001, m2020_02=200_000, m2020_03=200_310),
    ),
    "no reports": NATIONAL_TABLES | {"mobility_reports": []},
}


@pytest.fixture(params=EDGE_CASE_FEEDS)
def odd_dir(request, tmp_path):
    write_tables(tmp_path, EDGE_CASE_FEEDS[request.param])
    return tmp_path


def test_legacy_values_prune_mobility_measures_and_staged_case_totals(spark):
    plans = record_job_plans(spark, "combined_legacy_values")
    assert get_dedup_buffer_columns(plans) == {"index"}
    read_schemas = [
        schema
        for node in plans
        if "death_totals:" in (schema := node["metadata"].get("ReadSchema", ""))
    ]
    assert read_schemas and not any(
        re.search(r"\b(totals|county_name):", schema) for schema in read_schemas
    )


def test_legacy_values_match_reference_sql_on_edge_cases(spark, odd_dir):
    actual = combined_legacy_values(spark, odd_dir).toArrow()
    assert_tables_equal(
        actual, run_duckdb_sql(load_sql("combined_legacy_values"), odd_dir)
    )
