"""Tests for hierarchical reconciliation against a dense constrained least-squares solution."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col

from tallygrid.operators.checks import FeedError
from tallygrid.operators.reconcile import reconcile_hierarchy, require_coherent
from tallygrid.plans.cases.balancing import case_hierarchy_balancing
from tests.examples.feeds import counts, march, residents, make_count_row
from tests.support import frame, rows, write_tables
from tests.test_plans import record_job_plans, extract_shuffle_keys

SCHEMA = "node int, parent int, day int, variance double, value double"


def dense_solution(nodes: list[tuple]) -> np.ndarray:
    ids, parents, _, variances, values = map(np.array, zip(*nodes))
    constraints = np.array(
        [1.0 * (ids == node) - (parents == node) for node in ids if node in parents]
    )
    return values - variances * (
        constraints.T
        @ np.linalg.solve(constraints * variances @ constraints.T, constraints @ values)
    )


def test_four_level_hierarchy_with_orphans_and_childless_nodes_matches_dense_solution(
    spark,
):
    rng = np.random.default_rng(0)
    level_specs = [
        (range(1), [None]),
        (range(1, 5), [0, 0, 0, None]),
        (range(5, 17), [1, 2, 4, 999]),
    ]
    level_specs.append((range(17, 90), [5, 5, 5, 6, 7, 8, 10, None]))

    def make_random_row(node: int, parents: list, day: int) -> tuple:
        return (
            node,
            parents[node % len(parents)],
            day,
            10 ** rng.uniform(0, 5),
            rng.normal(9, 30),
        )

    levels = [
        [make_random_row(node, parents, day) for node in ids for day in (0, 1)]
        for ids, parents in level_specs
    ]
    level_dfs = [frame(spark, SCHEMA, level) for level in levels]
    reconciled_dfs = reconcile_hierarchy(
        level_dfs, {"value": "balanced"}, "node", "parent", "variance", ["day"]
    )
    actual = sorted(
        row for df in reconciled_dfs for row in rows(df, "day", "node", "balanced")
    )
    expected = [
        dense_solution([row for level in levels for row in level if row[2] == day])
        for day in (0, 1)
    ]
    assert_allclose([row[2] for row in actual], np.concatenate(expected), atol=1e-8)

    with pytest.raises(FeedError, match="The children of node=0, day=. do not add up"):
        require_coherent(level_dfs, ["value"], "node", "parent", ["day"])


def test_reconciliation_can_make_floored_county_negative(spark, tmp_path):
    # On day 8 the county increments are 3 and -1. The second is floored at zero, so they sum to 3 instead of 2.
    feed = counts(
        make_count_row(1001, [0] * 7 + [21]),
        make_count_row(1003, [7] * 7 + [0]),
        make_count_row(2001, [0] * 7 + [70], state=None),
    )
    write_tables(tmp_path, feed | residents((1001, 100), (1003, 200), (2001, 50, None)))
    balanced_df = case_hierarchy_balancing(spark, tmp_path).filter(
        col("date") == march(8)
    )
    expected = {
        "01001": 3 - 2 / 9,
        "01003": -4 / 9,
        "02001": 10,
        "AAA": 2 + 1 / 3,
        "US": 2 + 1 / 3,
    }
    assert dict(rows(balanced_df, "region", "balanced_cases")) == pytest.approx(
        expected
    )


def test_parent_joins_are_sharded_and_no_shuffle_uses_parent_key_alone(spark):
    plans = record_job_plans(spark, "case_hierarchy_balancing")
    joins = [
        node["simpleString"] for node in plans if node["nodeName"] == "SortMergeJoin"
    ]
    assert {"_shard" in join for join in joins if "[parent#" in join} == {True}
    assert ["parent"] not in extract_shuffle_keys(
        "\n ".join(node["simpleString"] for node in plans)
    )
