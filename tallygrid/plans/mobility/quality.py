"""Data quality checks for the mobility feed: completeness, timeliness and validity."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_format,
    date_sub,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    lit,
    max_by,
    percentile_approx,
    struct,
    trunc,
    when,
    xxhash64,
)

from tallygrid.functions import place_key
from tallygrid.functions.columns import any_not_null
from tallygrid.operators.joins import (
    attach_scalar_columns,
    left_join_measures,
    join_skewed,
)
from tallygrid.operators.reshape import repartition_by_size, require_values
from tallygrid.operators.windows import entity_window, cumulative_window
from tallygrid.plans.levels import COUNTRY
from tallygrid.plans.mobility.reports import (
    PLACE_COLUMNS,
    overall_index,
    filter_dated_county_reports,
    read_place_days,
    add_report_date,
)
from tallygrid.sources.schemas import MOBILITY_MEASURES
from tallygrid.sources.sinks import write_table
from tallygrid.sources.tables import read_table, read_tables
from tallygrid.workspace import resolve_output_folder, stage

# Default refresh dates for which to reconstruct point-in-time snapshots.
CUTOFFS = tuple(dt.date(2020, month, 1) for month in range(4, 9))

# 2**14 HyperLogLog registers give a standard error of 0.8% in the distinct place count.
SKETCH_BITS = 14

# The quantiles profiled for each delivery, and their accuracy (the inverse of the allowed rank error).
PROFILE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
PROFILE_ACCURACY = 1_000


def mobility_feed_validation(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Assign each mobility report a validation status and count how many times it was delivered.

    Each report is written once, to `checked_reports/outcome=accepted` or `outcome=quarantined`. The
    report count per status is written to `status_counts`.
    """
    out_dir = resolve_output_folder(spark, out_dir, "mobility_feed_validation")
    classified = classify_reports(
        *read_tables(spark, data_dir, "mobility_reports", "state_codes")
    )
    outcome = when(col("status") == "accepted", "accepted").otherwise("quarantined")
    with_outcome = classified.withColumn("outcome", outcome)
    checked_reports = write_table(
        with_outcome, f"{out_dir}/checked_reports", partition_by="outcome"
    )
    status_counts = checked_reports.groupBy("status").agg(
        count("*").alias("reports"), F.sum("copies").alias("copies")
    )
    write_table(status_counts, f"{out_dir}/status_counts")
    return checked_reports.select("report_no", "status", "copies")


def classify_reports(reports: DataFrame, states: DataFrame) -> DataFrame:
    """Deduplicate reports and add the number of `copies`, the parsed `date` and the first `status` that applies.

    A report's duplicates and corrections share its place and date, so one shuffle by place serves all checks.
    """
    is_domestic = col("country_region_code").eqNullSafe(COUNTRY)
    keyed = reports.withColumn("place", place_key(*PLACE_COLUMNS))
    dedup_keys = ["place", "report_date", "report_no"]
    content = any_value(struct(*keyed.drop(*dedup_keys).columns))
    deduplicated = (
        repartition_by_size(keyed, "place")
        .groupBy(*dedup_keys)
        .agg(content.alias("content"), count("*").alias("copies"))
    )

    latest_report_no = F.max(when(is_domestic, col("report_no"))).over(
        Window.partitionBy("place", "report_date")
    )
    with_latest_no = deduplicated.select(*dedup_keys, "content.*", "copies").withColumn(
        "latest_no", latest_report_no
    )
    unknown_state_places = _find_places_with_unknown_state(
        keyed.filter(is_domestic), states
    ).withColumn("is_stateless", lit(True))
    flagged = add_report_date(
        left_join_measures(with_latest_no, [unknown_state_places], ["place"])
    )

    status = (
        when(~is_domestic, "foreign")
        .when(col("date").isNull(), "bad_date")
        .when(col("is_stateless"), "unknown_state")
        .when(col("report_no") < col("latest_no"), "replaced")
        .when(~any_not_null(MOBILITY_MEASURES), "empty")
        .otherwise("accepted")
    )
    return flagged.select(*reports.columns, "date", "copies", status.alias("status"))


def _find_places_with_unknown_state(reports: DataFrame, states: DataFrame) -> DataFrame:
    """Return each subnational `place` whose state is null or not in the lookup."""
    subnational_places = stage(
        reports.filter(any_not_null(PLACE_COLUMNS))
        .select("place", "sub_region_1")
        .distinct()
    )
    unknown_states = (
        subnational_places.select("sub_region_1")
        .distinct()
        .join(states, col("sub_region_1") == col("state_name"), "anti")
    )
    null_state_places = subnational_places.filter(col("sub_region_1").isNull())
    return (
        join_skewed(subnational_places, unknown_states, ["sub_region_1"])
        .unionByName(null_state_places)
        .select("place")
    )


def mobility_point_in_time(
    spark: SparkSession, data_dir: str, *, cutoffs: Sequence[dt.date] = CUTOFFS
) -> DataFrame:
    """Snapshot each place from the reports received before each cutoff date, and count the days revised later.

    All cutoffs are computed as columns of the same two aggregations, so the feed is read and shuffled once.
    """
    reports = filter_dated_county_reports(
        read_table(spark, data_dir, "mobility_reports")
    ).withColumn("index", overall_index())
    daily_aggs = [F.max("report_no").alias("final_report")]
    snapshot_aggs = []
    for i, cutoff in enumerate(cutoffs):
        known_report_no = when(
            col("received_at").cast("date") < lit(cutoff), col("report_no")
        )
        daily_aggs += [
            F.max(known_report_no).alias(f"report_{i}"),
            max_by("index", known_report_no).alias(f"index_{i}"),
        ]
        known_date = when(col(f"report_{i}").isNotNull(), col("date"))
        snapshot_aggs.append(
            struct(
                lit(cutoff).alias("cutoff"),
                count(known_date).alias("known_days"),
                F.max(known_date).alias("latest_date"),
                max_by(f"index_{i}", known_date).alias("overall_index"),
                count_if(col(f"report_{i}") < col("final_report")).alias(
                    "days_revised_later"
                ),
            )
        )
    daily = (
        repartition_by_size(reports, *PLACE_COLUMNS)
        .groupBy(*PLACE_COLUMNS, "date")
        .agg(*daily_aggs)
    )
    places = daily.groupBy(*PLACE_COLUMNS).agg(array(*snapshot_aggs).alias("views"))
    snapshots = places.select(*PLACE_COLUMNS, inline("views")).filter(
        col("known_days") > 0
    )
    return snapshots.select(
        "cutoff",
        *PLACE_COLUMNS,
        "known_days",
        "latest_date",
        "overall_index",
        "days_revised_later",
    )


def mobility_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each date and delay, compute the cumulative share of county places whose first report had arrived.

    This indicates how many of the most recent days a dashboard should mark as incomplete.
    """
    reports = filter_dated_county_reports(
        read_table(spark, data_dir, "mobility_reports")
    )
    delay = datediff(F.min("received_at").cast("date"), "date").alias("delay_days")
    first_arrivals = (
        repartition_by_size(reports, *PLACE_COLUMNS)
        .groupBy(*PLACE_COLUMNS, "date")
        .agg(delay)
    )
    arrival_counts = first_arrivals.groupBy("date", "delay_days").agg(
        count("*").alias("places")
    )
    cumulative_share = F.sum("places").over(
        cumulative_window(["date"], "delay_days")
    ) / F.sum("places").over(Window.partitionBy("date"))
    return arrival_counts.withColumn("share_known", cumulative_share)


def mobility_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each place's runs of days with no usable report. A gap is `ongoing` if no usable report follows it."""
    usable = read_place_days(
        spark, data_dir, usable=any_not_null(MOBILITY_MEASURES)
    ).filter("usable")
    with_next_date = usable.withColumn(
        "next_date", lead("date").over(entity_window(PLACE_COLUMNS, "date"))
    )
    gaps = attach_scalar_columns(
        with_next_date, usable.agg(F.max("date").alias("feed_end"))
    ).withColumns(
        {
            "gap_start": date_add("date", 1),
            "gap_end": coalesce(date_sub("next_date", 1), "feed_end"),
        }
    )
    return gaps.filter(col("gap_start") <= col("gap_end")).select(
        *PLACE_COLUMNS,
        "gap_start",
        "gap_end",
        datediff("gap_end", "date").alias("gap_days"),
        col("next_date").isNull().alias("ongoing"),
    )


def approx_reporting_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting places per country and month. `*` marks totals over a dimension.

    Totals merge the HyperLogLog sketches of the finest-grained groups instead of reading the feed four times.
    """
    reports = read_table(spark, data_dir, "mobility_reports").withColumnRenamed(
        "country_region_code", "country"
    )
    usable = require_values(
        add_report_date(reports), ["country", *PLACE_COLUMNS, "date"]
    ).filter(any_not_null(MOBILITY_MEASURES))
    sketches = usable.groupBy("country", trunc("date", "month").alias("month")).agg(
        count("*").alias("reports"),
        hll_sketch_agg(xxhash64("country", *PLACE_COLUMNS), SKETCH_BITS).alias(
            "sketch"
        ),
    )
    totals = sketches.cube("country", "month").agg(
        F.sum("reports").alias("reports"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("places"),
    )
    return totals.withColumn("month", date_format("month", "yyyy-MM")).fillna(
        "*", ["country", "month"]
    )


def approx_release_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each delivery's null count, range and approximate quantiles per measure, to detect a broken release."""
    profiles = []
    for measure in MOBILITY_MEASURES:
        quantiles = percentile_approx(
            measure, list(PROFILE_QUANTILES.values()), PROFILE_ACCURACY
        )
        profiles.append(
            struct(
                lit(measure).alias("measure"),
                count(measure).alias("filled"),
                (count("*") - count(measure)).alias("missing"),
                F.min(measure).alias("lowest"),
                F.max(measure).alias("highest"),
                *[quantiles[i].alias(name) for i, name in enumerate(PROFILE_QUANTILES)],
            )
        )
    reports = read_table(spark, data_dir, "mobility_reports")
    deliveries = reports.groupBy(col("received_at").cast("date").alias("received_date"))
    return deliveries.agg(array(*profiles).alias("profiles")).select(
        "received_date", inline("profiles")
    )
