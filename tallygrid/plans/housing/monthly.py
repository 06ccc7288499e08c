"""The rent and home value feeds reshaped to one row per county and month, dated at month end."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallygrid.operators.aggregate import keep_last
from tallygrid.operators.joins import outer_join_panels, expand_crosswalk
from tallygrid.operators.reshape import select_periods
from tallygrid.operators.wide import is_period_header, month_columns, stack_months
from tallygrid.sources.tables import read_tables


def county_rent_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate postal code rents to counties for all months, with the rent range and the postal code count."""
    rents = aggregate_county_rents(
        *read_tables(spark, data_dir, "housing_indexes", "zip_counties")
    )
    return rents.withColumnRenamed("date", "month_end")


def select_years(indexes: DataFrame, *years: int) -> DataFrame:
    """Prune the month columns to the given years, so that the others are never read."""
    return select_periods(
        indexes,
        _get_label_columns(indexes),
        tuple(f"{prefix}{year}" for year in years for prefix in ("m", "")),
    )


def select_latest_month(indexes: DataFrame) -> DataFrame:
    """Drop all month columns except the latest."""
    return select_periods(
        indexes,
        _get_label_columns(indexes),
        tuple(month_columns(indexes.columns).values())[-1:],
    )


def _get_label_columns(indexes: DataFrame) -> list[str]:
    return [name for name in indexes.columns if not is_period_header(name)]


def filter_rent_rows(indexes: DataFrame) -> DataFrame:
    """Return the rows of the rent feed."""
    return indexes.filter(col("feed") == "rent")


def home_value_fips() -> Column:
    """Return an expression for the county FIPS code of a home value row."""
    return col("state_code_fips") * 1000 + col("municipal_code_fips")


def filter_home_value_rows(indexes: DataFrame) -> DataFrame:
    """Return the home value rows that have a county code, adding it as `fips`."""
    fips = home_value_fips()
    return indexes.filter((col("feed") == "home_value") & fips.isNotNull()).withColumn(
        "fips", fips
    )


def find_unmatched_rents(indexes: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return the rent rows whose postal code has no match in the crosswalk."""
    return filter_rent_rows(indexes).join(crosswalk, "zip", "left_anti")


def aggregate_county_rents(indexes: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Compute each county's `rent_index` as the unweighted mean over its postal codes, each counted in full.

    Duplicate rows on either side of the join count once per occurrence. Both sides are pre-aggregated so that a
    heavily duplicated postal code does not cause join fan-out.
    """
    by_zip = (
        stack_months(filter_rent_rows(indexes), ["zip"], "rent")
        .groupBy("zip", "date")
        .agg(
            F.sum("rent").alias("sum"),
            count("*").alias("cells"),
            F.min("rent").alias("low"),
            F.max("rent").alias("high"),
        )
    )
    pair_counts = crosswalk.groupBy("zip", "fips").agg(count("*").alias("listings"))
    weight = col("listings")
    return (
        expand_crosswalk(by_zip, pair_counts, "zip", on_missing="drop")
        .groupBy("fips", "date")
        .agg(
            (F.sum(weight * col("sum")) / F.sum(weight * col("cells"))).alias(
                "rent_index"
            ),
            F.min("low").alias("lowest_rent"),
            F.max("high").alias("highest_rent"),
            count("*").alias("zips"),
        )
    )


def get_county_home_values(indexes: DataFrame) -> DataFrame:
    """Return each county's monthly `home_value`, deduplicated by keeping the county's last row."""
    rows = filter_home_value_rows(indexes).select(
        "fips", "row_no", *month_columns(indexes.columns).values()
    )
    return stack_months(keep_last(rows, ["fips"], "row_no"), ["fips"], "home_value")


def build_county_months(indexes: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Combine `rent_index` and `home_value` with a full outer join on county and month."""
    rents = aggregate_county_rents(indexes, crosswalk).select(
        "fips", "date", "rent_index"
    )
    return outer_join_panels(rents, get_county_home_values(indexes), ["fips", "date"])
