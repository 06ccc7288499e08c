"""Tests for the join operators, including joins on skewed keys."""

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, spark_partition_id, when

from tallygrid.functions import place_key
from tallygrid.operators import joins
from tallygrid.operators.fuzzy import LONG_TEXT_LENGTH, join_by_edit_distance
from tallygrid.plans.geography.names import resolve_names
from tests.brute_force import edit_distance
from tallygrid.operators.bloom import split_by_bloom_filter
from tests.support import day, frame, rows, settings


@pytest.fixture
def left(spark):
    return frame(spark, "key int, a string", [(1, "one"), (2, "two"), (None, "none")])


@pytest.fixture
def right(spark):
    return frame(spark, "key int, b string", [(2, None), (3, "three")])


def test_each_join_type_returns_expected_keys(left, right):
    assert rows(joins.left_join_measures(left, [right], ["key"]), "key") == [
        (None,),
        (1,),
        (2,),
    ]
    assert rows(joins.attach_dimension(left, right, ["key"]), "key") == [
        (None,),
        (1,),
        (2,),
    ]
    assert rows(joins.require_dimension(left, right, ["key"]), "key") == [(2,)]
    assert rows(joins.inner_join_panels(left, right, ["key"]), "key") == [(2,)]
    assert rows(joins.outer_join_panels(left, right, ["key"]), "key") == [
        (None,),
        (1,),
        (2,),
        (3,),
    ]


def test_align_series_matches_outer_join_followed_by_left_joins(spark):
    a = frame(spark, "key int, day int, a string", [(1, 1, "x"), (1, 2, None)])
    b = frame(spark, "key int, day int, b int", [(1, 2, None), (2, 1, 5)])
    c = frame(spark, "key int, day int, c int", [(1, 1, 7), (2, 1, None), (3, 1, 9)])
    joined = joins.left_join_measures(
        joins.outer_join_panels(a, b, ["key", "day"]), [c], ["key", "day"]
    )
    assert rows(joins.align_series([a, b], [c], ["key"], "day")) == rows(joined)


def test_lookup_distinguishes_missing_key_from_null_value(left, right):
    assert rows(joins.lookup(left, right, ["key"], "b", default=""), "key", "b") == [
        (None, ""),
        (1, ""),
        (2, None),
    ]


def test_crosswalk_expands_rows_and_drops_or_raises_on_unmatched_keys(spark):
    crosswalk = frame(spark, "zip int, county string", [(1, "A"), (1, "B"), (2, "A")])
    rents = frame(spark, "zip int, rent int", [(1, 1000), (2, 2000), (9, 500)])
    expected = [("A", 1000), ("A", 2000), ("B", 1000)]
    assert (
        rows(joins.expand_crosswalk(rents, crosswalk, "zip", "drop"), "county", "rent")
        == expected
    )
    assert (
        rows(
            joins.expand_crosswalk(rents.filter("zip < 9"), crosswalk, "zip"),
            "county",
            "rent",
        )
        == expected
    )
    with pytest.raises(Exception, match="zip 9 is not in the crosswalk"):
        joins.expand_crosswalk(rents, crosswalk, "zip").collect()


def test_scalar_columns_attach_to_every_row_and_are_null_for_empty_table(spark, left):
    constants = frame(spark, "x int, y string", [(7, "seven")])
    assert (
        rows(joins.attach_scalar_columns(left, constants), "x", "y")
        == [(7, "seven")] * 3
    )
    assert (
        rows(joins.attach_scalar_columns(left, constants.limit(0)), "x")
        == [(None,)] * 3
    )


def test_resolve_names_returns_one_row_per_exact_match(spark):
    states = frame(
        spark,
        "abbreviation string, state_name string",
        [("AAA", "Ava"), ("BBB", "Bel")],
    )
    counties = frame(
        spark,
        "fips bigint, county_name string, state string",
        [(1, "Elm", "AAA"), (2, "Elm", "AAA")],
    )
    places = frame(
        spark,
        "a string, b string",
        [("Ava", "Elm"), ("Ava", "elm"), ("Bel", "Elm"), ("Bel", None)],
    )
    resolved = resolve_names(
        places.withColumn("place", place_key("b", "a")), states, counties
    )
    assert rows(resolved, "state", "fips") == [("AAA", 1), ("AAA", 2), ("BBB", None)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_balances_partitions_and_matches_plain_join(spark, how):
    key = when(col("id") < 2_000, -1).when(col("id") >= 4_000, col("id") % 500)
    members = spark.range(6_000).withColumn("key", key)
    groups = spark.range(-2, 800).select(
        floor(col("id") / 2).alias("key"), col("id").alias("value")
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined = joins.join_skewed(members, groups, ["key"], how, rows_per_shard=25)
        with_partition_ids = joined.withColumn("task", spark_partition_id()).toPandas()
        assert rows(joined) == rows(members.join(groups, "key", how))
    assert with_partition_ids.task.value_counts(normalize=True).max() < 0.2


def test_as_of_join_matches_latest_record_on_or_before_date(spark):
    records = frame(
        spark, "id int, known date, rate int", [(1, day(2, 1), 5), (1, day(4, 1), 9)]
    )
    days = frame(
        spark,
        "id int, date date",
        [
            (1, day(1, 31)),
            (1, day(2, 1)),
            (1, day(3, 31)),
            (1, day(9, 1)),
            (2, day(9, 1)),
        ],
    )
    matched = rows(joins.join_as_of(days, records, ["id"], "date", "known"))
    assert [row[-1] for row in matched] == [None, 5, 5, 9, None]


def test_edit_distance_join_matches_brute_force_across_string_lengths(spark):
    rng = np.random.default_rng(8)

    def add_typos(text: str) -> str:
        for _ in range(rng.integers(4)):
            position = rng.integers(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", "a", "z"])
                + text[position + rng.integers(2) :]
            )
        return text

    lengths = [
        0,
        1,
        2,
        3,
        6,
        6,
        9,
        *range(LONG_TEXT_LENGTH - 3, LONG_TEXT_LENGTH + 3),
        70,
    ]
    references = {"".join(rng.choice(list("abcdefgh"), length)) for length in lengths}
    queries = {add_typos(text) for text in sorted(references) for _ in range(25)}
    pairs = join_by_edit_distance(
        frame(
            spark,
            "state string, a string",
            [(state, text) for text in queries for state in "AB"],
        ),
        frame(spark, "state string, b string", [("A", text) for text in references]),
        ["state"],
        ("a", "b"),
    )
    assert rows(pairs) == sorted(
        ("A", a, b, distance)
        for a in queries
        for b in references
        if (distance := edit_distance(a, b)) <= 2
    )


@pytest.mark.parametrize(("max_words", "most_passed"), [(10**6, 1_150), (2, 10_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, max_words, most_passed
):
    keys = spark.range(0, 10_000, 10)
    candidates, rejected = (
        rows(part)
        for part in split_by_bloom_filter(spark.range(10_000), keys, "id", max_words)
    )
    assert set(rows(keys)) <= set(candidates) and len(candidates) <= most_passed
    assert sorted(candidates + rejected) == rows(spark.range(10_000))
