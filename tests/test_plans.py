"""Tests for physical plan properties that determine how jobs perform on tables too large to broadcast."""

import re

import pytest

from tallygrid.catalog import list_jobs
from tests.plan_log import RecordedPlans, recorded_plans
from tests.support import sample_dir, settings

LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.maxMetadataStringLength": "100000",
    "spark.sql.debug.maxToStringFields": "1000",
}


def get_job_plan(spark, name: str) -> str:
    """Return a job's physical plan as text, with the final operator first."""
    with settings(spark, LARGE_INPUT_CONF):
        return (
            list_jobs()[name](spark, sample_dir("sf0.001"))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )


def record_job_plans(spark, name: str) -> RecordedPlans:
    """Run a job and return the nodes of every plan it executes."""
    with settings(spark, LARGE_INPUT_CONF), recorded_plans(spark) as plans:
        list_jobs()[name](spark, sample_dir("sf0.001")).write.format("noop").mode(
            "overwrite"
        ).save()
    return plans


def get_all_plans_text(spark, name: str) -> str:
    return "\n".join(node["simpleString"] for node in record_job_plans(spark, name))


def extract_shuffle_keys(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r" Exchange hashpartitioning\((.*)\)", plan)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "backlog_dump_spreading",
        "case_spike_outliers",
        "counter_isotonic_fit",
        "counter_monotone_repair",
        "county_daily_increments",
        "county_growth_fit",
        "county_reproduction_number",
        "outbreak_episodes",
    ],
)
def test_county_series_are_not_shuffled_after_explode(spark, name):
    after_explode, _ = re.split(
        r"Generate explode\(\[0,1,2,", get_job_plan(spark, name)
    )
    assert "Exchange" not in after_explode


def test_mobility_deduplication_shuffles_once_by_place(spark):
    def collect_path_to_scan(node: dict) -> list[str]:
        subpath = [
            text for child in node["children"] for text in collect_path_to_scan(child)
        ]
        return (
            [node["simpleString"], *subpath]
            if subpath or RecordedPlans([node]).scans_of("mobility_reports")
            else []
        )

    plans = record_job_plans(spark, "mobility_panels")
    plan = "\n ".join(max(map(collect_path_to_scan, plans), key=len))
    assert extract_shuffle_keys(plan) == [["place"]]
    after_shuffle, before_shuffle = plan.rsplit("Exchange", 1)
    assert "partial_max_by" in after_shuffle and not re.search(
        "Aggregate|Sort", before_shuffle
    )
    [scan] = plans.scans_of("mobility_reports")
    assert "EqualTo(country_region_code,US)" in scan["PushedFilters"]


@pytest.mark.parametrize(
    ("name", "read", "skipped"),
    [
        ("case_panels", "d2_15_20", "d2_14_20"),
        ("facility_summary", "staff_total_deaths", "remarks"),
        ("mobility_change_point", "workplaces", "parks"),
        ("workbook_version_audit", "path", "content"),
    ],
)
def test_unused_columns_are_pruned(spark, name, read, skipped):
    plan = get_all_plans_text(spark, name)
    assert read in plan and skipped not in plan


@pytest.mark.parametrize("name", ["case_panels"])
def test_panels_use_no_forced_broadcasts_or_python_udfs(spark, name):
    assert not re.search("Broadcast|Python|InPandas|InArrow", get_job_plan(spark, name))


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("state_weekly_scorecard", "sub_region_2"),
    ],
)
def test_region_level_filter_is_pushed_down_to_scan(spark, name, column):
    [scan] = record_job_plans(spark, name).scans_of("mobility_reports")
    assert f"IsNull({column})" in scan["PushedFilters"]


@pytest.mark.parametrize(
    "name", ["mobility_feed_validation", "fuzzy_place_matching", "mobility_panels"]
)
def test_state_only_shuffles_have_pre_aggregated_input(spark, name):
    def get_input_node(node: dict) -> dict:
        [child] = node["children"]
        return (
            get_input_node(child)
            if child["nodeName"].startswith("WholeStageCodegen")
            else child
        )

    state_shuffles = [
        node
        for node in record_job_plans(spark, name)
        if extract_shuffle_keys(f" {node['simpleString']}")
        in ([["state"]], [["sub_region_1"]])
    ]
    assert state_shuffles and all(
        "Aggregate" in get_input_node(node)["nodeName"] for node in state_shuffles
    )
