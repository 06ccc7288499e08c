"""Per-place mobility time series: interpolation, smoothing and change point detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, first, lead, least, struct, unix_date

from tallygrid.operators.resample import resample_daily
from tallygrid.operators.reshape import require_values
from tallygrid.operators.windows import entity_window, cumulative_window
from tallygrid.plans.mobility.reports import (
    PLACE_COLUMNS,
    overall_index,
    read_place_days,
)
from tallygrid.sources.schemas import MOBILITY_MEASURES, WORKPLACES_COLUMN

MIN_SEGMENT_REPORTS = 7


def mobility_gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each place's series to daily frequency, linearly interpolating suppressed or missing measures.

    A measure stays null before its first value, and its last value is forward-filled to the end of the place's series.
    """
    # Sort up front: the sort planned for the windows would also buffer a dated copy of every measure.
    reports = read_place_days(spark, data_dir).sortWithinPartitions(
        *PLACE_COLUMNS, "date"
    )
    daily = resample_daily(
        reports, PLACE_COLUMNS, "date", MOBILITY_MEASURES, observed="reported"
    )
    return daily.select(*PLACE_COLUMNS, "date", "reported", *MOBILITY_MEASURES)


def mobility_calendar_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each place's rolling mean overall index over seven calendar days, and its week-over-week change.

    Unlike the panels' seven-row mean, this window does not stretch across gaps or yield 0 when it contains a null.
    """
    return compute_weekly_means(
        read_place_days(spark, data_dir, overall_index=overall_index())
    )


def compute_weekly_means(daily: DataFrame) -> DataFrame:
    """Compute each place's rolling `weekly_mean` of `overall_index`. `week_change` needs a row exactly seven days earlier."""
    trailing_week_window = entity_window(PLACE_COLUMNS, "day").rangeBetween(-6, 0)
    week_ago_window = entity_window(PLACE_COLUMNS, "day").rangeBetween(-7, -7)
    weekly_means = daily.withColumn("day", unix_date("date")).withColumns(
        {
            "days_used": count("overall_index").over(trailing_week_window).cast("int"),
            "weekly_mean": avg("overall_index").over(trailing_week_window),
        }
    )
    week_change = col("weekly_mean") - first("weekly_mean").over(week_ago_window)
    return weekly_means.select(
        *PLACE_COLUMNS,
        "date",
        "overall_index",
        "days_used",
        "weekly_mean",
        week_change.alias("week_change"),
    )


def mobility_change_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the strongest change point in each place's workplace mobility, as an estimate of its lockdown date."""
    return find_change_points(
        read_place_days(spark, data_dir, value=col(WORKPLACES_COLUMN))
    )


def find_change_points(daily: DataFrame) -> DataFrame:
    """Split each place's `value` series into the two constant segments that minimize the squared error.

    Ties go to the earliest split. Cumulative sums score all candidate splits in one pass.
    """
    full_window = entity_window(PLACE_COLUMNS, "date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidate_splits = require_values(daily, ["value"]).select(
        *PLACE_COLUMNS,
        lead("date").over(entity_window(PLACE_COLUMNS, "date")).alias("change_date"),
        count("*").over(full_window).cast("int").alias("reports"),
        F.sum("value").over(full_window).alias("sum"),
        count("*").over(cumulative_window(PLACE_COLUMNS, "date")).alias("before"),
        F.sum("value")
        .over(cumulative_window(PLACE_COLUMNS, "date"))
        .alias("sum_before"),
    )
    n_before = col("before")
    n_after = col("reports") - col("before")
    # The score is proportional to the split's reduction in squared error. Dividing only once keeps ties exact.
    scaled_mean_diff = col("reports") * col("sum_before") - n_before * col("sum")
    scored_split = struct(
        (-scaled_mean_diff * scaled_mean_diff / (n_before * n_after)).alias("cost"),
        "change_date",
        (col("sum_before") / n_before).alias("mean_before"),
        ((col("sum") - col("sum_before")) / n_after).alias("mean_after"),
    )
    valid_splits = candidate_splits.filter(
        least(n_before, n_after) >= MIN_SEGMENT_REPORTS
    )
    best_splits = valid_splits.groupBy(*PLACE_COLUMNS).agg(
        first("reports").alias("reports"), F.min(scored_split).alias("cut")
    )
    return best_splits.select(
        *PLACE_COLUMNS,
        "reports",
        "cut.change_date",
        "cut.mean_before",
        "cut.mean_after",
    )
