"""Population estimates for the overlaps between postal codes and counties."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallygrid.operators.aggregate import share_of_parent
from tallygrid.operators.checks import require_columns, require_unique
from tallygrid.operators.margins import TOLERANCE, fit_margins
from tallygrid.plans.geography.counties import build_population_dimension
from tallygrid.sources.sinks import quarantine_rows, write_table
from tallygrid.sources.tables import read_tables
from tallygrid.workspace import resolve_output_folder, stage

log = logging.getLogger(__name__)


def weighted_crosswalk(
    spark: SparkSession,
    data_dir: str,
    *,
    zip_totals: str,
    tolerance: float = TOLERANCE,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate the population of each postal code and county overlap from the marginal totals of both.

    The unweighted crosswalk counts a shared postal code in full in each of its counties. Multiplying by `zip_share`
    instead allocates a postal code value to counties without double counting, and `county_share` does the reverse.
    `zip_totals` is the path of a Parquet table with columns `zip` and `zip_total`.

    Writes the result to `weighted_crosswalk`, and connected areas with infeasible totals to `unmet_areas`.
    """
    crosswalk, population = read_tables(
        spark, data_dir, "zip_counties", "county_population"
    )
    county_totals = build_population_dimension(population).withColumnRenamed(
        "county_fips", "fips"
    )
    overlaps, infeasible = fit_overlaps(
        crosswalk, spark.read.parquet(str(zip_totals)), county_totals, tolerance
    )
    out_dir = resolve_output_folder(spark, out_dir, "weighted_crosswalk")
    if num_areas := quarantine_rows(infeasible, out_dir, "unmet_areas").count():
        log.warning(
            "The postal totals of %d linked area(s) cannot be met; see %s/unmet_areas",
            num_areas,
            out_dir,
        )
    return write_table(overlaps, f"{out_dir}/weighted_crosswalk")


def fit_overlaps(
    crosswalk: DataFrame,
    zip_totals: DataFrame,
    county_totals: DataFrame,
    tolerance: float = TOLERANCE,
) -> tuple[DataFrame, DataFrame]:
    """Return `residents` and shares for each pair whose county has a positive `population`, and the infeasible areas.

    County totals are matched exactly, and postal code totals to within `tolerance`. An area where this is infeasible
    is identified by its lowest county code, and its postal codes keep the closest values the fit reached. A postal
    code without a total gets a near-zero population.
    """
    require_columns(zip_totals, ["zip", "zip_total"], "The table of postal totals")
    row_totals = stage(
        zip_totals.select("zip", col("zip_total").cast("double")).dropna().distinct()
    )
    require_unique(row_totals, ["zip"], "The table of postal totals")
    col_totals = stage(
        county_totals.select("fips", "population").filter(col("population") > 0)
    )
    pairs = crosswalk.join(col_totals, "fips", "semi").select(
        col("zip").alias("row"), col("fips").alias("column")
    )

    fit = fit_margins(
        pairs,
        row_totals.toDF("row", "row_total"),
        col_totals.toDF("column", "column_total"),
        tolerance,
    )
    renames = {
        "row": "zip",
        "column": "fips",
        "row_total": "zip_total",
        "column_total": "population",
        "rows": "zips",
    }
    with_shares = share_of_parent(
        fit.cells.withColumnsRenamed(renames | {"value": "residents"}),
        "zip",
        "residents",
    )
    overlaps = with_shares.select(
        "zip",
        "fips",
        "zip_total",
        col("population").cast("bigint"),
        "residents",
        "zip_share",
        (col("residents") / col("population")).alias("county_share"),
    )
    return overlaps, fit.areas.filter(~col("feasible")).drop(
        "feasible"
    ).withColumnsRenamed(renames)
