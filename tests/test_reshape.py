"""Tests for projections, filters and reshaping of wide-format feeds."""

import pytest

from tallygrid.functions import History
from tallygrid.operators import reshape
from tallygrid.operators.checks import FeedError, require_unique
from tallygrid.operators.wide import DayArrays, day_columns, month_columns, stack_months
from tests.support import day, frame, rows


def test_conform_keeps_drops_and_renames_columns_by_literal_name(spark):
    df = frame(spark, "`County Name` string, `v1.0` int, extra int", [("Elm", 1, 2)])
    assert reshape.conform(df, drop=["extra"], rename={"v1.0": "value"}).columns == [
        "County Name",
        "value",
    ]
    assert reshape.conform(df, keep=["extra", "v1.0"]).columns == ["extra", "v1.0"]


def test_periods_are_selected_by_prefix(spark):
    df = frame(spark, "zip int, `2019-12` int, `2020-01` int, `2020-02` int", [])
    assert reshape.select_periods(df, ["zip"], "2020").columns == [
        "zip",
        "2020-01",
        "2020-02",
    ]


def test_null_keys_are_kept_only_by_exclude_filter(spark):
    df = frame(spark, "code int", [(None,), (0,), (6000,), (1001,)])
    assert rows(reshape.filter_entities(df, "code", exclude=[6000])) == [
        (None,),
        (0,),
        (1001,),
    ]
    assert rows(reshape.filter_entities(df, "code", exclude=[6000], above=0)) == [
        (1001,)
    ]
    assert rows(reshape.filter_entities(df, "code", include=[0])) == [(0,)]


def test_row_filters(spark):
    df = frame(
        spark,
        "key string, date date",
        [(" CN1", day(2, 14)), ("cn2", day(2, 15)), (None, None)],
    )
    assert rows(reshape.filter_prefix(df, "key", "CN"), "key") == [(" CN1",)]
    assert rows(reshape.since(df, "date", day(2, 15)), "key") == [("cn2",)]
    assert reshape.since(df, "date").count() == 3
    assert reshape.require_values(df, ["key", "date"]).count() == 2


def test_rows_are_split_by_hierarchy_level(spark):
    df = frame(
        spark,
        "state string, county string",
        [(None, None), ("US", None), ("A", "Elm"), (None, "Oak")],
    )
    level_dfs = reshape.split_by_depth(df, ["state", "county"])
    assert [rows(level_df) for level_df in level_dfs] == [
        [(None, None)],
        [("US", None)],
        [("A", "Elm")],
    ]
    assert [subset_df.count() for subset_df in reshape.split_total(df, "state")] == [
        1,
        3,
    ]


def test_description_rows_are_dropped_regardless_of_position(spark):
    df = frame(
        spark, "date string", [("01APR2020",), ("Day of the estimate",), (None,)]
    )
    assert rows(reshape.drop_description_rows(df, "date", "ddMMMyyyy")) == [
        (day(4, 1),)
    ]


def test_melt_keeps_nulls_and_stack_drops_them(spark):
    df = frame(spark, "id int, `2020-01` double, `2020-02` double", [(1, None, 5)])
    assert rows(reshape.melt(df, ["id"], "month", "rent")) == [
        (1, "2020-01", None),
        (1, "2020-02", 5),
    ]
    assert rows(reshape.stack(df, ["id"], "month", "rent")) == [(1, "2020-02", 5)]
    assert rows(stack_months(df, ["id"], "rent")) == [(1, day(2, 29), 5)]


def test_panels_are_unioned_by_name_and_sorted_by_date(spark):
    first_df = frame(
        spark, "state string, date date", [("B", day(1, 1)), ("A", day(1, 2))]
    )
    second_df = frame(
        spark, "date date, cases int, state string", [(day(1, 1), 3, "A")]
    )
    sorted_df = reshape.sort_panel(
        reshape.union_panels([first_df, second_df, second_df]), "date", ["state"]
    )
    assert [(row.state, row.cases) for row in sorted_df.collect()] == [
        ("A", 3),
        ("A", 3),
        ("B", None),
        ("A", None),
    ]


def test_period_columns_are_parsed_from_headers_and_sorted_by_date():
    headers = ["d10_1_20", "state", "3/1/2020", "2/1/20", "2020-01-05", "d2_30_20"]
    assert list(day_columns(headers).values()) == [
        "2020-01-05",
        "2/1/20",
        "3/1/2020",
        "d10_1_20",
    ]
    assert list(month_columns(["m2020_02", "metro", "2020-01", "2020-03-31"])) == [
        day(1, 31),
        day(2, 29),
        day(3, 31),
    ]
    with pytest.raises(FeedError, match="same period"):
        day_columns(["d1_5_20", "1/5/20"])


def test_missing_day_column_emits_no_row_and_preserves_offsets(spark):
    df = frame(
        spark,
        "id int, d3_4_20 bigint, d3_1_20 bigint, d3_2_20 bigint, d2_29_20 bigint",
        [(1, 9, 2, 4, 1)],
    )
    daily_df = DayArrays.pack(df, ["id"], "totals", start=day(3, 1)).by_day()
    changes_df = daily_df.select("date", History.in_array("totals", "day").change(2))
    assert rows(changes_df) == [(day(3, 1), None), (day(3, 2), None), (day(3, 4), 5)]
    with pytest.raises(FeedError, match="no day columns"):
        DayArrays.pack(df, ["id"], "totals", start=day(4, 1))


def test_require_unique_reports_duplicate_key(spark):
    df = frame(spark, "state string, day int", [("A", 1), ("A", 2), ("B", 1)])
    require_unique(df, ["state", "day"], "StateData")
    with pytest.raises(FeedError, match="StateData has 2 rows with state=A"):
        require_unique(df, ["state"], "StateData")
