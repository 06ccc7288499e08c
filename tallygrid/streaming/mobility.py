"""Streaming jobs that incrementally maintain mobility tables."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count_if,
    datediff,
    lit,
    pmod,
    when,
    xxhash64,
)

from tallygrid.functions import week_start
from tallygrid.operators.aggregate import keep_last
from tallygrid.operators.reshape import require_values, since, union_panels
from tallygrid.operators.windows import add_rolling_mean
from tallygrid.plans.levels import START_DATE
from tallygrid.plans.mobility.reports import (
    PLACE_COLUMNS,
    filter_domestic_reports,
    overall_index,
    filter_dated_county_reports,
    undated_reports,
)
from tallygrid.sources.files import Folder
from tallygrid.sources.schemas import MOBILITY_MEASURES
from tallygrid.sources.stored import StoredTable, bucket_count
from tallygrid.streaming.batches import (
    process_pending_batches,
    make_latest_record_merger,
    read_stream,
)
from tallygrid.workspace import resolve_output_folder, stage

PLACE_DATE_KEY = [*PLACE_COLUMNS, "date"]

# A report that is received more than this many days after its date is late.
TIMELY_DAYS = 14

SMOOTHING_WINDOW_ROWS = 7


def stream_mobility_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    place_buckets: int = 1,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest domestic report per place and date, at all geographic levels, and return the table.

    Late data is never dropped. Reports with an unparseable date are deduplicated and quarantined in `undated_reports`.
    A late report rewrites only one of its week's `place_buckets` partitions. The bucket count is fixed on the first run.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_mobility_upsert")
    stream = filter_domestic_reports(
        read_stream(spark, data_dir, "mobility_reports", files_per_batch)
    )
    columns = ["report_no", *PLACE_DATE_KEY, *MOBILITY_MEASURES]
    table_folder = Folder(spark, f"{out_dir}/current_reports")
    current_table = StoredTable(
        spark,
        table_folder.path,
        stream.select(*columns).schema,
        _week_bucket_partition(table_folder, place_buckets),
    )
    quarantine_table = StoredTable(
        spark, f"{out_dir}/undated_reports", undated_reports(stream).schema
    )

    def process_batch(batch_df: DataFrame) -> None:
        # Cache only if the table has data, since the merge then scans the batch first to find the affected partitions.
        if current_table.parts:
            batch_df.persist()
        try:
            quarantine_table.merge(undated_reports(batch_df), _merge_distinct)
            current_table.merge(
                require_values(batch_df, ["date"]).select(*columns),
                make_latest_record_merger(PLACE_DATE_KEY, "report_no"),
            )
        finally:
            batch_df.unpersist()

    process_pending_batches(stream, out_dir, process_batch)
    return current_table.read()


def _week_bucket_partition(table_folder: Folder, requested_buckets: int) -> Column:
    """Return a report's partition key: its week, plus a hash bucket of its place if the table has multiple buckets."""
    num_buckets = bucket_count(table_folder, "place_buckets", requested_buckets)
    bucket_cols = (
        [pmod(xxhash64(*PLACE_COLUMNS), lit(num_buckets))] if num_buckets > 1 else []
    )
    return concat_ws("_", week_start("date"), *bucket_cols)


def stream_mobility_weekly(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Update and return county mobility aggregated by state and calendar week, deduplicating redelivered reports.

    Lateness is based on each report's `received_at`, so batching does not affect it. Late reports are
    counted but excluded from the mean, and are written to `late_reports`.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_mobility_weekly")
    stream = filter_dated_county_reports(
        read_stream(spark, data_dir, "mobility_reports", files_per_batch)
    ).select(
        "report_no",
        *PLACE_DATE_KEY,
        overall_index().alias("overall_index"),
        (datediff(col("received_at").cast("date"), "date") > TIMELY_DAYS).alias("late"),
    )
    reports_table = StoredTable(
        spark, f"{out_dir}/reports", stream.schema, week_start("date")
    )
    late_table = StoredTable(
        spark, f"{out_dir}/late_reports", stream.schema, week_start("date")
    )
    totals_table = StoredTable(
        spark,
        f"{out_dir}/weekly_totals",
        weekly_totals(stream).schema,
        col("week_start"),
    )

    def process_batch(batch_df: DataFrame) -> None:
        affected_weeks = reports_table.merge(batch_df, _merge_distinct)
        reports = reports_table.read(affected_weeks)
        late_table.replace(reports.filter("late"), affected_weeks)
        totals_table.replace(weekly_totals(reports), affected_weeks)

    process_pending_batches(stream, out_dir, process_batch)
    return totals_table.read()


def weekly_totals(reports: DataFrame) -> DataFrame:
    """Count timely and late reports per state and week, and average the index of the timely ones."""
    is_timely = ~col("late")
    return reports.groupBy("sub_region_1", week_start("date").alias("week_start")).agg(
        count_if(is_timely).alias("timely_reports"),
        count_if(~is_timely).alias("late_reports"),
        avg(when(is_timely, col("overall_index"))).alias("mean_index"),
    )


def stream_mobility_smoothing(
    spark: SparkSession,
    data_dir: str,
    *,
    start: dt.date | None = START_DATE,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Update and return the rolling mean index of each county-level place. The result matches a full recompute.

    A late or corrected report also affects the next six reported days, regardless of gaps between them. Each batch
    therefore rewrites all weeks from its earliest date onward, and reads earlier weeks only as lookback for the window.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_mobility_smoothing")
    reports = filter_dated_county_reports(
        read_stream(spark, data_dir, "mobility_reports", files_per_batch), start
    )
    stream = reports.select(
        *PLACE_DATE_KEY, "report_no", overall_index().alias("overall_index")
    )
    schema = stream.withColumn("overall_pct_change", lit(0.0)).schema
    series_table = StoredTable(
        spark, f"{out_dir}/smoothed_series", schema, week_start("date")
    )

    def process_batch(batch_df: DataFrame) -> None:
        first_week = batch_df.agg(F.min(week_start("date"))).first()[0]
        if first_week is None:
            return
        prior_weeks = [
            week for week in series_table.parts if week < first_week.isoformat()
        ]
        affected_weeks = [
            week for week in series_table.parts if week not in prior_weeks
        ]
        affected_df = union_panels([series_table.read(affected_weeks), batch_df])
        latest_df = keep_last(
            union_panels(
                [
                    affected_df,
                    _get_lookback_rows(series_table, prior_weeks, affected_df),
                ]
            ),
            PLACE_DATE_KEY,
            "report_no",
        )
        smoothed_df = add_rolling_mean(
            latest_df,
            PLACE_COLUMNS,
            "date",
            "overall_index",
            SMOOTHING_WINDOW_ROWS,
            into="overall_pct_change",
        )
        series_table.replace(since(smoothed_df, "date", first_week), affected_weeks)

    process_pending_batches(stream, out_dir, process_batch)
    return series_table.read().drop("report_no")


def _get_lookback_rows(
    series_table: StoredTable, prior_weeks: list[str], affected_df: DataFrame
) -> DataFrame:
    """Return rows from `prior_weeks` that include the last six rows of every place in `affected_df`.

    The last two weeks cover most places. Older rows are included only for places that are new or have reporting gaps.
    """
    recent_df = series_table.read(prior_weeks[-2:])
    if len(prior_weeks) <= 2:
        return recent_df
    covered_places = (
        recent_df.groupBy(*PLACE_COLUMNS)
        .count()
        .filter(col("count") >= SMOOTHING_WINDOW_ROWS - 1)
    )
    uncovered_places = stage(
        affected_df.select(*PLACE_COLUMNS)
        .distinct()
        .join(covered_places, PLACE_COLUMNS, "left_anti")
    )
    return recent_df.unionByName(
        series_table.read(prior_weeks[:-2]).join(
            uncovered_places, PLACE_COLUMNS, "left_semi"
        )
    )


def _merge_distinct(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Union and deduplicate reports. Redeliveries are exact copies, so comparing whole rows is sufficient."""
    return stored.unionByName(new).distinct()
