"""Nursing home tables updated incrementally from the stream of weekly reports."""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    lit,
    pmod,
    sequence,
)

from tallygrid.functions import week_start
from tallygrid.operators.aggregate import max_per_entity
from tallygrid.operators.impute import fill_constant
from tallygrid.operators.joins import join_skewed
from tallygrid.operators.reshape import require_values, union_panels
from tallygrid.operators.windows import label_runs
from tallygrid.plans.care.facilities import (
    CONFIRMED,
    FACILITY_KEY,
    FACILITY_WEEK_KEY,
    versioned_value,
    summary_aggregates,
    compute_weekly_increases,
)
from tallygrid.plans.testing.panels import (
    INCREASE_COLUMNS,
    add_result_date,
    aggregate_test_results,
)
from tallygrid.sources.files import Folder
from tallygrid.sources.schemas import FACILITY_COUNTERS
from tallygrid.sources.stored import StoredTable, bucket_count
from tallygrid.streaming.batches import (
    process_pending_batches,
    make_latest_record_merger,
    read_stream,
)
from tallygrid.workspace import resolve_output_folder, stage

# Weeks with new cases that are at most this many days apart belong to the same outbreak.
OUTBREAK_GAP_DAYS = 14

# A weekly load updates every facility, so more buckets only help if small corrections arrive between loads.
FACILITY_BUCKETS = 1


def stream_facility_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    facility_buckets: int = FACILITY_BUCKETS,
    out_dir: str | None = None,
) -> DataFrame:
    """Update and return the nursing home totals per state, publishing them after each micro-batch.

    Only one row of peak values is stored per facility. Each facility is attributed entirely to its most recently
    reported state, or to `''` if it never reported one. A micro-batch rewrites only the buckets that contain its
    facilities. The bucket count, `facility_buckets`, is fixed on the first run.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_facility_summary")
    reports_df = read_stream(spark, data_dir, "facility_reports", files_per_batch)
    stream_df = reports_df.select(
        FACILITY_KEY,
        versioned_value("provider_state").alias("named_state"),
        *FACILITY_COUNTERS,
    )
    peaks_folder = Folder(spark, f"{out_dir}/facility_peaks")
    bucket = pmod(
        F.hash(FACILITY_KEY),
        lit(bucket_count(peaks_folder, "facility_buckets", facility_buckets)),
    )
    peaks_table = StoredTable(spark, peaks_folder.path, stream_df.schema, bucket)
    totals_table = StoredTable(
        spark, f"{out_dir}/state_totals", state_totals(stream_df).schema
    )

    def merge_peaks(stored: DataFrame, updates: DataFrame) -> DataFrame:
        return max_per_entity(
            stored.unionByName(updates),
            FACILITY_KEY,
            ["named_state", *FACILITY_COUNTERS],
        )

    def process_batch(batch_df: DataFrame) -> None:
        peaks_table.merge(require_values(batch_df, [FACILITY_KEY]), merge_peaks)
        totals_table.replace(state_totals(peaks_table.read()))

    process_pending_batches(stream_df, out_dir, process_batch)
    return totals_table.read()


def state_totals(peaks_df: DataFrame) -> DataFrame:
    """Aggregate peak values, one row per facility, into summary metrics per state."""
    state = coalesce("named_state.value", lit("")).alias("state")
    return peaks_df.groupBy(state).agg(
        count("*").alias("facilities"), *summary_aggregates()
    )


def stream_facility_outbreaks(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Update and return each facility's outbreaks (runs of weeks with new cases), including ongoing ones.

    A late or corrected report can merge, split or remove outbreaks, so they are recomputed from the stored weekly
    reports for every facility in a micro-batch. Outbreaks are partitioned by start week, and only partitions with
    changes are rewritten.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_facility_outbreaks")
    reports_df = read_stream(spark, data_dir, "facility_reports", files_per_batch)
    stream_df = require_values(reports_df, FACILITY_WEEK_KEY).select(
        *FACILITY_WEEK_KEY, "report_no", CONFIRMED
    )
    reports_table = StoredTable(
        spark, f"{out_dir}/facility_weeks", stream_df.schema, week_start("week_ending")
    )
    schema = f"{FACILITY_KEY} string, first_week date, last_week date, active_weeks int, new_confirmed bigint"
    outbreaks_table = StoredTable(
        spark, f"{out_dir}/outbreaks", schema, week_start("first_week")
    )

    def process_batch(batch_df: DataFrame) -> None:
        reports_table.merge(
            batch_df, make_latest_record_merger(FACILITY_WEEK_KEY, "report_no")
        )
        batch_keys_df = batch_df.select(FACILITY_KEY).distinct()
        recomputed_df = find_outbreaks(
            reports_table.read().join(batch_keys_df, FACILITY_KEY, "left_semi")
        )
        if outbreaks_table.parts:
            existing_df = outbreaks_table.read().join(
                batch_keys_df, FACILITY_KEY, "left_semi"
            )
            outbreaks_table.merge(
                stage(_diff_outbreaks(existing_df, recomputed_df)),
                _apply_outbreak_changes,
            )
        else:
            outbreaks_table.replace(recomputed_df)

    process_pending_batches(stream_df, out_dir, process_batch)
    return outbreaks_table.read()


def _diff_outbreaks(existing_df: DataFrame, recomputed_df: DataFrame) -> DataFrame:
    """Return the outbreaks present on only one side, with `change` set to 1 for inserts and -1 for deletes."""
    union_df = union_panels(
        [
            existing_df.withColumn("change", lit(-1)),
            recomputed_df.withColumn("change", lit(1)),
        ]
    )
    return (
        union_df.groupBy(*existing_df.columns)
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
    )


def _apply_outbreak_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    inserts_df = changes.filter(col("change") > 0).drop("change")
    return stored.join(changes, [FACILITY_KEY, "first_week"], "left_anti").unionByName(
        inserts_df
    )


def find_outbreaks(reports_df: DataFrame) -> DataFrame:
    """Detect outbreaks in a DataFrame with one report per facility and week."""
    active_weeks_df = compute_weekly_increases(reports_df).filter(
        col("new_confirmed") > 0
    )
    return (
        label_runs(
            active_weeks_df,
            [FACILITY_KEY],
            "week_ending",
            OUTBREAK_GAP_DAYS,
            into="first_week",
        )
        .groupBy(FACILITY_KEY, "first_week")
        .agg(
            F.max("week_ending").alias("last_week"),
            count("*").cast("int").alias("active_weeks"),
            F.sum("new_confirmed").alias("new_confirmed"),
        )
    )


def stream_facility_testing_join(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Update and return each facility's weekly reports joined with its state's test results for the same seven days.

    Either side may arrive first and be corrected later, and a stream-stream join cannot retract emitted rows.
    Instead, a single query persists both streams and recomputes the join for the weeks each micro-batch affects.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_facility_testing_join")
    reports_df = require_values(
        read_stream(spark, data_dir, "facility_reports", files_per_batch),
        FACILITY_WEEK_KEY,
    )
    reports_df = reports_df.select(
        *FACILITY_WEEK_KEY, "report_no", "provider_state", CONFIRMED
    )
    results_df = read_stream(spark, data_dir, "testing_daily", files_per_batch).filter(
        col("feed") == "states"
    )
    results_df = require_values(add_result_date(results_df), ["state", "date"]).select(
        "state", "date", "row_no", *INCREASE_COLUMNS
    )

    reports_table = StoredTable(
        spark, f"{out_dir}/facility_weeks", reports_df.schema, week_start("week_ending")
    )
    results_table = StoredTable(
        spark, f"{out_dir}/testing_days", results_df.schema, week_start("date")
    )
    schema = with_weekly_test_results(
        reports_table.read([]), results_table.read([])
    ).schema
    joined_table = StoredTable(
        spark, f"{out_dir}/facility_testing", schema, week_start("week_ending")
    )

    def process_batch(batch_df: DataFrame) -> None:
        new_reports_df = require_values(batch_df, ["report_no"]).select(
            *reports_df.columns
        )
        new_results_df = require_values(batch_df, ["row_no"]).select(
            *results_df.columns
        )
        report_weeks = reports_table.merge(
            new_reports_df, make_latest_record_merger(FACILITY_WEEK_KEY, "report_no")
        )
        result_weeks = results_table.merge(
            new_results_df, make_latest_record_merger(["state", "date"], "row_no")
        )
        # A report's seven-day window may start in the previous calendar week.
        affected = {*report_weeks, *result_weeks, *_shift_weeks(result_weeks, 1)}
        joined_table.replace(
            with_weekly_test_results(
                reports_table.read(affected),
                results_table.read(affected | _shift_weeks(affected, -1)),
            ),
            affected,
        )

    process_pending_batches(
        union_panels([reports_df, results_df]), out_dir, process_batch
    )
    return joined_table.read()


def with_weekly_test_results(reports_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Join each report with its state's test results, aggregated over the seven days ending on `week_ending`.

    Results are pre-aggregated for every possible window end date, so each report joins to one row instead of seven.
    """
    exploded_df = results_df.withColumn(
        "week_ending", explode(sequence("date", date_add("date", 6)))
    )
    join_keys = ["provider_state", "week_ending"]
    weekly_results_df = aggregate_test_results(
        exploded_df.withColumnRenamed("state", "provider_state"), join_keys
    )
    joined_df = fill_constant(
        join_skewed(reports_df, weekly_results_df, join_keys, "left"),
        ["testing_days", "tests"],
    )
    return joined_df.select(
        *FACILITY_WEEK_KEY,
        "provider_state",
        CONFIRMED,
        "testing_days",
        "tests",
        "positivity",
    )


def _shift_weeks(week_starts: Iterable[str], num_weeks: int) -> set[str]:
    return {
        (dt.date.fromisoformat(start) + dt.timedelta(weeks=num_weeks)).isoformat()
        for start in week_starts
    }
