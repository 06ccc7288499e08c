"""Tests for connected components, neighborhoods and the jobs that use them."""

from collections import defaultdict

import numpy as np
import pytest

from tallygrid.operators.graph import Neighborhoods, connected_components
from tallygrid.operators.outward import fill_from_neighbors
from tallygrid.plans.geography.postal import zip_county_components
from tallygrid.plans.housing.estimates import rent_neighbor_fill
from tests import brute_force
from tests.plan_log import recorded_plans
from tests.support import frame, rows, settings, write_rows


def test_long_chains_and_star_each_form_one_component(spark):
    nodes = np.random.default_rng(2).permutation(3_000) * 2**30
    chains, (hub, *spokes) = np.split(nodes[:2_000], 2), nodes[2_000:].tolist()
    edges = [
        pair for chain in chains for pair in zip(chain.tolist(), chain[1:].tolist())
    ] + [(node, hub) for node in spokes]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        labels = connected_components(
            frame(spark, "a bigint, b bigint", edges), batch_size=400
        ).toPandas()
    assert len(labels) == 3_000
    assert {
        frozenset(members) for _, members in labels.groupby("component").node
    } == set(map(frozenset, np.split(nodes, 3)))


@pytest.mark.parametrize("max_paired", [1, 4, 1_000])
def test_neighbors_are_counted_once_regardless_of_pairing_threshold(spark, max_paired):
    rng = np.random.default_rng(3)
    groups = [
        rng.choice(80, size).tolist() for size in [40, 25, 12, *rng.integers(1, 5, 30)]
    ]
    values = [
        (node, day, int(rng.integers(100)))
        for node in range(85)
        for day in (1, 2)
        if rng.random() < 0.8
    ]
    expected = defaultdict(list)
    for node in range(80):
        neighbors = {
            other for members in groups if node in members for other in members
        } - {node}
        for other, day, value in values:
            if other in neighbors:
                expected[node, day].append(value)

    membership_df = frame(
        spark,
        "zip bigint, fips bigint",
        [(i, node) for i, members in enumerate(groups) for node in members],
    )
    neighborhoods = Neighborhoods.of(membership_df, "fips", "zip", max_paired)
    sums_df = neighborhoods.sums(
        frame(spark, "node bigint, day int, x bigint", values), ["x"], by=["day"]
    )
    assert rows(sums_df) == sorted(
        (*key, len(vals), sum(vals)) for key, vals in expected.items()
    )


def test_skewed_zip_code_is_not_expanded_into_pairs(spark):
    membership_df = spark.range(50_000).selectExpr("1L AS zip", "id AS fips")
    neighborhoods = Neighborhoods.of(membership_df, "fips", "zip")
    assert neighborhoods.pairs.isEmpty()
    sums_df = neighborhoods.sums(
        membership_df.selectExpr("fips AS node", "2 AS x"), ["x"]
    )
    assert rows(sums_df.groupBy("neighbors", "x").count()) == [(49_999, 99_998, 50_000)]


def test_storage_is_linear_with_overlapping_large_and_medium_zip_codes(spark):
    def count_stored_rows(num_counties):
        medium_zip_exprs = [
            f"10 + (id * {step} % {num_counties}) DIV 20 * 2 + {n}"
            for n, step in enumerate((1, 7919))
        ]
        zips_expr = f"array(IF(id % 3 > 0, 1, NULL), IF(id % 3 < 2, 2, NULL), {', '.join(medium_zip_exprs)})"
        membership_df = spark.range(num_counties).selectExpr(
            "id AS fips", f"explode(array_compact({zips_expr})) AS zip"
        )
        neighborhoods = Neighborhoods.of(membership_df, "fips", "zip")
        return sum(df.count() for df in vars(neighborhoods).values())

    small_count = count_stored_rows(2_000)
    large_count = count_stored_rows(4_000)
    assert large_count < 2.2 * small_count and large_count < 20 * 4_000


def test_long_chain_is_filled_in_few_passes(spark):
    chain_df = spark.range(2_000).selectExpr(
        "id AS node", "explode(array(id, id + 1)) AS group"
    )
    with recorded_plans(spark) as plans:
        filled = rows(
            fill_from_neighbors(
                chain_df,
                frame(spark, "node bigint, rent double", [(0, 100), (1_998, 300)]),
                "rent",
            )
        )
    assert (
        filled[998:1_001] == [(998, 998, 100), (999, 999, 200), (1_000, 998, 300)]
        and len(filled) == 2_000
    )
    assert sum(plan_node["nodeName"] == "WriteFiles" for plan_node in plans) < 10


def test_high_degree_county_is_filled_with_mean_of_all_neighbors(spark):
    star_df = spark.range(1, 60_001).selectExpr(
        "explode(array(0L, id)) AS node", "id AS group"
    )
    observed_df = spark.range(1, 60_001).selectExpr(
        "id AS node", "CAST(id AS DOUBLE) AS rent"
    )
    assert rows(
        fill_from_neighbors(star_df, observed_df, "rent").filter("hops > 0")
    ) == [(0, 1, 30_000.5)]


def test_multi_pass_fill_matches_single_task_fill(spark):
    rng = np.random.default_rng(4)
    groups = [
        range(25),
        range(20, 45),
        *[range(n, n + 3) for n in range(44, 60, 2)],
        *rng.choice(45, (9, 3)),
    ]
    groups += [[70, 71], [80, 81], [90]]
    membership_df = frame(
        spark,
        "node bigint, group bigint",
        [(int(n), i) for i, nodes in enumerate(groups) for n in nodes],
    )
    observed_df = frame(
        spark,
        "node bigint, rent double",
        [(0, 64), (1, 128), (22, 512), (70, 1), (90, 2)],
    )
    single_task, multi_pass = (
        np.array(rows(fill_from_neighbors(membership_df, observed_df, "rent", size)))
        for size in (1_000, 22)
    )
    assert len(single_task) == 64 and single_task[:, 1].max() == 9
    np.testing.assert_allclose(multi_pass, single_task, rtol=1e-12)


def test_isolated_counties_form_singleton_components(spark, tmp_path):
    write_rows(
        tmp_path,
        "zip_counties",
        [
            {"zip": 1, "fips": 7},
            {"zip": 1, "fips": 7},
            {"zip": 2, "fips": 7},
            {"zip": 3, "fips": 9},
        ],
    )
    assert rows(zip_county_components(spark, tmp_path)) == [(7, 7, 1, 2), (9, 9, 1, 1)]


def test_rents_propagate_through_chain_and_large_zip_code(spark, tmp_path):
    counties_by_zip = {
        100: [1],
        101: [2, 2],
        1: [1, 3],
        2: [2, 3],
        3: [3, 4],
        4: range(4, 30),
        5: [29, 30],
        6: [50, 51],
    }
    write_rows(
        tmp_path,
        "zip_counties",
        [
            {"zip": zip_code, "fips": fips}
            for zip_code, counties in counties_by_zip.items()
            for fips in counties
        ],
    )
    rents = [
        (100, 1000.0),
        (101, 2000.0),
        (101, 2600.0),
        (6, None),
        (999, 5.0),
        (None, 5.0),
    ]
    write_rows(
        tmp_path,
        "housing_indexes",
        [
            {
                "row_no": i,
                "feed": "rent",
                "zip": zip_code,
                "m2020_05": 1.0,
                "m2020_06": rent,
            }
            for i, (zip_code, rent) in enumerate(rents)
        ],
    )
    result = rent_neighbor_fill(spark, tmp_path).toPandas()
    brute_force.check_rent_neighbor_fill(result, tmp_path)
    assert {(30, 4, 1650), (50, None, None)} <= brute_force.to_row_set(result)
