"""Daily mobility panels for counties, states and the country, as published for each level."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from tallygrid.functions import pad_code
from tallygrid.operators.aggregate import keep_last
from tallygrid.operators.reshape import (
    at_depth,
    repartition_by_size,
    require_values,
    split_by_depth,
)
from tallygrid.operators.windows import add_rolling_mean
from tallygrid.plans.geography.names import build_place_key, resolve_names
from tallygrid.plans.levels import COUNTRY, START_DATE, Levels, write_levels
from tallygrid.plans.mobility.reports import (
    PLACE_COLUMNS,
    filter_domestic_reports,
    overall_index,
)
from tallygrid.session import with_shuffle_cleanup
from tallygrid.sources.files import read_with_bounded_splits
from tallygrid.sources.schemas import MOBILITY_MEASURES
from tallygrid.sources.sinks import quarantine_rows
from tallygrid.sources.tables import get_added_columns_field, read_tables
from tallygrid.workspace import ZSTD_WRITE_OPTIONS, new_scratch_folder, stage

MOBILITY_COLUMNS = [*MOBILITY_MEASURES, "overall_pct_change"]
SERIES_KEY = ["place", "level"]
UNDATED = "undated"


def mobility_panels(
    spark: SparkSession,
    data_dir: str,
    *,
    start: dt.date | None = START_DATE,
    out_dir: str | None = None
) -> DataFrame:
    """Resolve the worldwide feed to domestic counties, states and the country, and add a smoothed overall index.

    Domestic reports with an unparseable date are deduplicated and quarantined. They share the same scan and write
    by passing through as a separate level, with each report's full JSON content as its place key.
    """
    reports, states, counties = read_tables(
        spark, data_dir, "mobility_reports", "state_codes", "county_codes"
    )
    staged_panels = stage(
        _resolve_regions(
            smooth_place_mobility(reports, start, keep_undated=True), states, counties
        )
    )
    undated = staged_panels.filter(col("level") == UNDATED).select(
        inline(array(from_json("region", reports.schema)))
    )
    quarantine_rows(undated, out_dir, "undated_mobility_reports")
    return write_levels(
        staged_panels.filter(col("level") != UNDATED), out_dir, "mobility_panels"
    )


def build_mobility_panels(
    reports: DataFrame,
    states: DataFrame,
    counties: DataFrame,
    start: dt.date | None = START_DATE,
    materialize: bool = True,
    index_only: bool = False,
) -> Levels:
    """Build the three panels from `smooth_place_mobility`, dropping places whose names match no lookup.

    With `materialize`, the panels are written to scratch storage, so all three come from one scan of the feed. Disable
    it for a job that reads a single level once: this skips the write and filters out other levels before the shuffle.
    """
    resolved = _resolve_regions(
        smooth_place_mobility(reports, start, index_only=index_only), states, counties
    )
    if not materialize:
        return Levels.split(resolved)
    spark = reports.sparkSession
    scratch_dir = new_scratch_folder(reports.sparkSession, "mobility")
    with_shuffle_cleanup(resolved).write.options(**ZSTD_WRITE_OPTIONS).partitionBy(
        "level"
    ).parquet(scratch_dir)
    return Levels.split(read_with_bounded_splits(spark, scratch_dir, resolved.schema))


def build_national_mobility(
    reports: DataFrame, start: dt.date | None = START_DATE
) -> DataFrame:
    """Build only the national panel. It needs no lookup, and the scan skips state and county reports."""
    national_reports, _, _ = split_by_depth(reports, PLACE_COLUMNS)
    smoothed = smooth_place_mobility(national_reports, start)
    return smoothed.select(
        lit(COUNTRY).alias("region"),
        "date",
        *MOBILITY_COLUMNS,
        *get_added_columns_field(smoothed)
    )


def build_state_mobility(
    reports: DataFrame, states: DataFrame, start: dt.date | None = START_DATE
) -> DataFrame:
    """Build only the state panel. The scan skips county reports."""
    _, state_reports, _ = split_by_depth(reports, PLACE_COLUMNS)
    resolved = resolve_names(smooth_place_mobility(state_reports, start), states)
    return resolved.select(
        col("state").alias("region"),
        "date",
        *MOBILITY_COLUMNS,
        *get_added_columns_field(resolved)
    )


def get_latest_by_place(
    reports: DataFrame,
    start: dt.date | None = START_DATE,
    keep_undated: bool = False,
    **metrics: Column
) -> DataFrame:
    """Return the measures and added columns of the latest report for each domestic `place`, `level` and date.

    If given, `metrics` replace those columns. They are computed first, so that only they are shuffled and buffered.
    The result is partitioned by `place`.
    """
    level = coalesce(
        *[
            when(at_depth(PLACE_COLUMNS, depth), name)
            for depth, name in enumerate(Levels._fields)
        ]
    )
    key_exprs = {"place": build_place_key(*PLACE_COLUMNS), "level": level}
    if keep_undated:
        row_json = to_json(
            struct(*reports.columns),
            {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
        )
        undated_keys = {"place": row_json, "level": UNDATED}
        key_exprs = {
            name: when(col("date").isNull(), undated_keys[name]).otherwise(
                key_exprs[name]
            )
            for name in key_exprs
        }
    date_filter = coalesce(col("date") >= (start or dt.date.min), lit(keep_undated))
    keyed = filter_domestic_reports(reports).filter(date_filter).withColumns(key_exprs)
    value_cols = [metric.alias(name) for name, metric in metrics.items()] or [
        *MOBILITY_MEASURES,
        *get_added_columns_field(reports),
    ]
    dedup_keys = [*SERIES_KEY, "date"]
    return keep_last(
        repartition_by_size(
            keyed.select(*dedup_keys, "report_no", *value_cols), "place"
        ),
        dedup_keys,
        "report_no",
    )


def smooth_place_mobility(
    reports: DataFrame,
    start: dt.date | None = START_DATE,
    keep_undated: bool = False,
    index_only: bool = False,
) -> DataFrame:
    """Return `get_latest_by_place` with `overall_pct_change`, the mean overall index over the last seven reported days.

    Until the window has seven rows, states and counties use that day's index and the country uses 0. Each code has
    one name, so smoothing by name is equivalent to smoothing by code, and the lookup reuses the window's shuffle.

    With `index_only`, each report is reduced to its index before that shuffle, dropping measures and added columns.
    """
    if index_only:
        daily = get_latest_by_place(reports, start, keep_undated, index=overall_index())
    else:
        daily = get_latest_by_place(reports, start, keep_undated).withColumn(
            "index", overall_index()
        )
    warmup = when(col("level") != "country", col("index"))
    return add_rolling_mean(
        daily, SERIES_KEY, "date", "index", warmup=warmup, into="overall_pct_change"
    )


def _resolve_regions(
    places: DataFrame, states: DataFrame, counties: DataFrame
) -> DataFrame:
    level = col("level")
    region_code = coalesce(pad_code("fips"), "state")
    region = (
        when(level == "country", COUNTRY)
        .when(level == UNDATED, col("place"))
        .otherwise(region_code)
    )
    resolved = resolve_names(places, states, counties, how="left").withColumn(
        "region", region
    )
    metric_cols = [name for name in MOBILITY_COLUMNS if name in places.columns]
    return require_values(resolved, ["region"]).select(
        "level", "region", "date", *metric_cols, *get_added_columns_field(places)
    )
