"""Survival analysis of the time to first case in nursing homes."""

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit

from tallygrid.operators.aggregate import keep_last
from tallygrid.operators.reshape import require_values
from tallygrid.operators.survival import CoxFit, fit_cox, estimate_survival_curve
from tallygrid.plans.care.facilities import CONFIRMED, FACILITY_KEY, FACILITY_WEEK_KEY
from tallygrid.sources.sinks import write_report
from tallygrid.sources.tables import read_table
from tallygrid.workspace import resolve_output_folder, stage

log = logging.getLogger(__name__)

COVARIATES = ("beds", "occupancy", "shortage")

# Z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96


def facility_first_case_survival(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Estimate the weekly share of nursing homes that are still case-free, with hazard ratios for three covariates.

    A simple count of facilities with a case would ignore late entry and censoring, so a facility is only at risk
    between its reports. The hazard ratios come from a single Cox model of the first case on log bed count, occupancy
    and staff shortage. They are null if the data cannot identify them. They are also written to `hazard_ratios`
    with their 95% confidence intervals.
    """
    spells = stage(case_free_spells(read_table(spark, data_dir, "facility_reports")))
    ratios = _hazard_ratios_with_intervals(fit_cox(spells, COVARIATES))
    ratios_df = spark.createDataFrame(
        ratios, "factor string, hazard_ratio double, low double, high double"
    ).coalesce(1)
    write_report(
        ratios_df,
        resolve_output_folder(spark, out_dir, "facility_first_case_survival"),
        "hazard_ratios",
    )
    curve = estimate_survival_curve(spells).withColumnsRenamed(
        {"date": "week_ending", "events": "first_cases"}
    )
    return curve.withColumns(
        {
            f"{covariate}_ratio": lit(ratio).cast("double")
            for covariate, ratio, _, _ in ratios
        }
    )


def case_free_spells(reports: DataFrame) -> DataFrame:
    """Build the at-risk intervals between a facility's consecutive reports, up to its first report with a case.

    A correction replaces that week's report, and reports without a case total are ignored. Covariates are taken at
    the `start` of each spell, and spells with missing covariates are dropped.
    """
    measure_columns = [
        CONFIRMED,
        "all_beds",
        "occupied_beds",
        col("staff_shortage").eqNullSafe("Y").alias("short"),
    ]
    valid_reports = require_values(reports, FACILITY_WEEK_KEY).select(
        *FACILITY_WEEK_KEY, "report_no", *measure_columns
    )
    latest_reports = keep_last(valid_reports, FACILITY_WEEK_KEY, "report_no")
    facility_window = Window.partitionBy(FACILITY_KEY).orderBy("week_ending")
    spell_columns = {
        "end": lead("week_ending").over(facility_window),
        "event": lead(CONFIRMED).over(facility_window) > 0,
        "had_case": F.max(CONFIRMED).over(facility_window) > 0,
    }
    spells = require_values(
        require_values(latest_reports, [CONFIRMED]).withColumns(spell_columns),
        ["end", "occupied_beds"],
    )
    return spells.filter(~col("had_case") & (col("all_beds") > 0)).select(
        col("week_ending").alias("start"),
        "end",
        "event",
        F.log("all_beds").alias("beds"),
        (col("occupied_beds") / col("all_beds")).alias("occupancy"),
        col("short").cast("double").alias("shortage"),
    )


def _hazard_ratios_with_intervals(fit: CoxFit | None) -> list[tuple]:
    """Return each covariate with its hazard ratio and the lower and upper 95% confidence bounds."""
    if fit is None:
        log.warning("The reports do not determine the hazard ratios")
        return [(covariate, None, None, None) for covariate in COVARIATES]
    ratios = np.exp(
        fit.coefficients[:, None] + np.outer(fit.standard_errors, [0, -_Z_95, _Z_95])
    )
    return [
        (covariate, *estimates)
        for covariate, estimates in zip(COVARIATES, ratios.tolist())
    ]
