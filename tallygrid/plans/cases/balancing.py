"""Hierarchical reconciliation of new cases and deaths across the county, state and country levels."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from tallygrid.operators.reconcile import reconcile_hierarchy, require_coherent
from tallygrid.plans.cases.panels import build_case_panels
from tallygrid.plans.levels import COUNTRY, START_DATE, Levels, write_levels
from tallygrid.session import run_concurrently
from tallygrid.sources.tables import read_tables
from tallygrid.workspace import stage

BALANCED_COLUMNS = {"new_cases": "balanced_cases", "new_deaths": "balanced_deaths"}


def case_hierarchy_balancing(
    spark: SparkSession,
    data_dir: str,
    *,
    start: dt.date | None = START_DATE,
    out_dir: str | None = None
) -> DataFrame:
    """Reconcile smoothed new cases and deaths so that all three levels sum consistently on every date.

    The panels floor each level independently, and a county with a gap shows 0 for a week, so county sums can differ
    from state totals. This minimizes the squared adjustments weighted by inverse population, so large regions absorb
    most of a discrepancy. Counties without a known state are unchanged. Results may be negative.
    """
    panels = build_case_panels(
        *read_tables(spark, data_dir, "county_counts", "county_population"), start
    )
    return write_levels(
        balance_case_panels(panels).stacked(), out_dir, "case_hierarchy_balancing"
    )


def balance_case_panels(panels: Levels) -> Levels:
    """Return each level's original and balanced new counts. Raise unless the balanced counts add up on every date."""
    parents = [lit(None).cast("string"), lit(COUNTRY), col("state")]
    variance = greatest("population", lit(1)).cast("double").alias("variance")
    levels = [
        panel.select(
            "region", "date", parent.alias("parent"), variance, *BALANCED_COLUMNS
        )
        for panel, parent in zip(panels, parents)
    ]
    balanced = _stage_levels(
        reconcile_hierarchy(
            _stage_levels(levels),
            BALANCED_COLUMNS,
            "region",
            "parent",
            "variance",
            ["date"],
        )
    )
    require_coherent(
        balanced, list(BALANCED_COLUMNS.values()), "region", "parent", ["date"]
    )
    return Levels(*[level.drop("parent", "variance") for level in balanced])


def _stage_levels(levels: list[DataFrame]) -> list[DataFrame]:
    return run_concurrently(levels[0].sparkSession, stage, levels)
