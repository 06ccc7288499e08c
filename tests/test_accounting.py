"""Tests for auditing the outcome of every input row while writing the retained rows."""

import shutil

import pytest
from pyspark.sql.functions import col, lit

from tallygrid.operators.accounting import AuditedTable
from tallygrid.operators.checks import FeedError
from tallygrid.plans.dashboard.accounting import audit_mobility_rows
from tallygrid.sources.tables import read_tables
from tests.examples.feeds import make_lookup_tables, march, mobility, report
from tests.support import rows, write_tables

FEEDS = ("county_counts", "mobility_reports", "employment_lines", "housing_indexes")
LOOKUPS = (
    "county_population",
    "state_codes",
    "county_codes",
    "zip_counties",
    "county_demographics",
)


def count_mobility_outcomes(spark, data_dir, reports: list[dict]) -> dict:
    write_tables(
        data_dir,
        make_lookup_tables((1001, "Elm", "AAA"), (1002, "Elm", "AAA"))
        | {"mobility_reports": reports},
    )
    tables = read_tables(
        spark, data_dir, "mobility_reports", "state_codes", "county_codes"
    )
    return {
        outcome: n
        for (_, outcome), n in audit_mobility_rows(*tables, march(2))
        .write(f"{data_dir}/kept")
        .items()
    }


def test_assigns_first_matching_outcome_to_each_report(spark, tmp_path):
    old, new, national, unmatched, newer_unmatched, *others = mobility(
        report("Elm", march(2), 1),
        report("Elm", march(2), 2),
        report(None, march(2), 3, state=None),
        report("Oak", march(2), 4),
        report("Oak", march(2), 5),
        report("Elm", march(2), 6, state=None),
        report("Oak", march(1), 7),
        report("Oak", "2020-02-30", 8),
        report("Oak", None, 9) | {"country_region_code": None},
    )["mobility_reports"]
    reports = [
        old,
        old,
        new,
        new,
        new,
        national,
        unmatched,
        newer_unmatched,
        newer_unmatched,
        *others,
    ]
    counts = count_mobility_outcomes(spark, tmp_path, reports)
    assert counts == {
        "kept": 2,
        "copy": 2,
        "replaced": 2,
        "unmatched": 4,
        "early": 1,
        "bad_date": 1,
        "foreign": 1,
    }
    assert rows(spark.read.parquet(f"{tmp_path}/kept"), "report_no") == [(1,), (2,)]


def test_empty_feed_has_no_outcomes(spark, tmp_path):
    assert count_mobility_outcomes(spark, tmp_path, []) == {}


def test_unaudited_row_loss_raises_feed_error(spark, tmp_path):
    audited = AuditedTable.of(spark.range(10), {"numbers": lit(True)}).drop_where(
        col("id") > 7, "large"
    )
    with pytest.raises(
        FeedError, match=r"have \{'numbers': 10\} rows, but \{'numbers': 9\}"
    ):
        audited.with_rows(audited.rows.filter(col("id") > 0)).write(str(tmp_path))
