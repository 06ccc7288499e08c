"""Testing, hospital, nursing home and county health metrics, aligned to the dates of the published county table."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    lag,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tallygrid.functions import per_capita, positive
from tallygrid.operators.aggregate import keep_first
from tallygrid.operators.checks import require_unique_days
from tallygrid.operators.joins import SERIES_PER_SHARD, attach_dimension, join_skewed
from tallygrid.operators.reshape import require_values
from tallygrid.operators.wide import DayArrays
from tallygrid.operators.windows import entity_window, cumulative_window
from tallygrid.plans.care.facilities import (
    CONFIRMED,
    FACILITY_KEY,
    RESIDENT_DEATHS,
    versioned_value,
)
from tallygrid.plans.care.hospitals import (
    build_hospital_panels,
    parse_hospital_csv,
    normalize_hospital_records,
)
from tallygrid.plans.cases.panels import explode_county_days, get_reporting_counties
from tallygrid.plans.geography.counties import build_population_dimension
from tallygrid.plans.health.workbooks import (
    HEALTH_COLUMNS,
    build_health_table,
    read_selected_sheet_rows,
)
from tallygrid.plans.levels import START_DATE
from tallygrid.plans.testing.panels import build_testing_panels
from tallygrid.session import run_concurrently
from tallygrid.sources.sinks import write_csv
from tallygrid.sources.tables import read_tables
from tallygrid.workspace import resolve_output_folder, stage

TABLE_NAME = "CountyCareData"
RESIDENT_TOTALS = {"resident_cases": CONFIRMED, "resident_deaths": RESIDENT_DEATHS}


def county_care_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    start: dt.date | None = START_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write and return the four feeds the main job omits, with one row per county and date in the case data.

    Each county gets its state's test positivity and bed occupancy, its first row in the health workbooks, and its
    share of the nursing homes' peak totals to date. Missing values stay null. The result overwrites the CSV
    table `CountyCareData` after its key passes a uniqueness check.

    Every feed is joined at one row per county before exploding, so the daily rows are never shuffled.
    """
    counts, population, tests = read_tables(
        spark, data_dir, "county_counts", "county_population", "testing_daily"
    )
    files, state_codes = read_tables(spark, data_dir, "landed_files", "state_codes")
    series = get_reporting_counties(counts, population, start)
    testing_states = build_population_dimension(population).select(
        "county_fips", col("state").alias("testing_state")
    )
    feed_builders = (
        lambda: attach_dimension(series.frame, testing_states, ["county_fips"]),
        lambda: _deduplicate_health_rows(files, state_codes),
        lambda: aggregate_resident_totals(
            *read_tables(spark, data_dir, "facility_reports", "zip_counties"),
            series.dates,
        ),
        lambda: _collect_daily_array(
            build_testing_panels(tests, population).state, "daily_frac_positive", series
        ),
        lambda: _collect_daily_array(
            _compute_bed_occupancy(files), "bed_occupancy", series
        ),
    )
    counties, health, resident_totals, positivity, occupancy = run_concurrently(
        spark, lambda build: stage(build()), feed_builders
    )

    counties = attach_dimension(
        attach_dimension(counties, health, ["region"]), resident_totals, ["county_fips"]
    )
    for join_key, state_df in (("testing_state", positivity), ("state", occupancy)):
        keyed_df = state_df.withColumnRenamed("region", join_key)
        counties = join_skewed(
            stage(counties), keyed_df, [join_key], "left", SERIES_PER_SHARD
        )
    latest_totals = try_element_at(
        F.filter("totals_by_week", lambda week: week["since"] <= col("date")), lit(-1)
    )
    daily_df = explode_county_days(DayArrays(counties, series.dates)).withColumn(
        "latest", latest_totals
    )
    result_df = stage(
        daily_df.select(
            col("region").alias("fips"),
            "date",
            "state",
            per_capita("new_cases", "population").alias("new_cases_per_100k"),
            *[
                get(name, "day").alias(name)
                for name in ("daily_frac_positive", "bed_occupancy")
            ],
            *HEALTH_COLUMNS,
            *[f"latest.{name}" for name in RESIDENT_TOTALS],
        )
    )
    require_unique_days(result_df, ["fips"], "date", TABLE_NAME)
    write_csv(
        result_df,
        f"{resolve_output_folder(spark, out_dir, 'county_care_daily')}/{TABLE_NAME}",
    )
    return result_df


def aggregate_resident_totals(
    reports: DataFrame, crosswalk: DataFrame, dates: tuple[dt.date, ...]
) -> DataFrame:
    """Return each county's cumulative nursing home cases and deaths as a `totals_by_week` array.

    Each entry is effective from its `since` date, which lies within the range of `dates`. A facility contributes its
    running maximum, split evenly among the counties of its last reported ZIP code. Only the increments of those
    maximums are allocated to counties, where a cumulative sum restores the totals.
    """
    week = col("week_ending")
    effective_date = when(week <= lit(dates[-1]), greatest(week, lit(dates[0]))).alias(
        "since"
    )
    weekly_df = (
        require_values(reports, [FACILITY_KEY])
        .groupBy(FACILITY_KEY, effective_date)
        .agg(
            F.max(versioned_value("provider_zip")).alias("named_zip"),
            *[F.max(counter).alias(name) for name, counter in RESIDENT_TOTALS.items()],
        )
    )
    with_zip_df = weekly_df.withColumn(
        "zip", F.max("named_zip").over(Window.partitionBy(FACILITY_KEY))["value"]
    )
    peaks = {
        name: F.max(name).over(cumulative_window([FACILITY_KEY], "since"))
        for name in RESIDENT_TOTALS
    }
    previous_peaks = {
        name: coalesce(lag(name).over(entity_window([FACILITY_KEY], "since")), lit(0))
        for name in RESIDENT_TOTALS
    }
    by_zip = (
        require_values(with_zip_df, ["since", "zip"])
        .withColumns(peaks)
        .withColumns(
            {name: col(name) - previous_peaks[name] for name in RESIDENT_TOTALS}
        )
        .groupBy("zip", "since")
        .agg(*[F.sum(name).alias(name) for name in RESIDENT_TOTALS])
    )

    zip_counties = crosswalk.distinct().withColumnRenamed("fips", "county_fips")
    with_county_count_df = by_zip.join(
        zip_counties.groupBy("zip").agg(count("*").alias("counties")), "zip"
    )
    return (
        join_skewed(
            zip_counties, with_county_count_df, ["zip"], rows_per_shard=SERIES_PER_SHARD
        )
        .groupBy("county_fips", "since")
        .agg(
            *[
                F.sum(col(name) / col("counties")).alias(name)
                for name in RESIDENT_TOTALS
            ]
        )
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window(["county_fips"], "since"))
                for name in RESIDENT_TOTALS
            }
        )
        .groupBy("county_fips")
        .agg(
            sort_array(collect_list(struct("since", *RESIDENT_TOTALS))).alias(
                "totals_by_week"
            )
        )
    )


def _deduplicate_health_rows(files: DataFrame, state_codes: DataFrame) -> DataFrame:
    health_df = build_health_table(read_selected_sheet_rows(files, state_codes)[0])
    keyed_df = health_df.select(
        col("fips").alias("region"),
        struct("state", "sheet_row").alias("order"),
        *HEALTH_COLUMNS,
    )
    return keep_first(keyed_df, ["region"], "order").drop("order")


def _compute_bed_occupancy(files: DataFrame) -> DataFrame:
    estimates = build_hospital_panels(
        normalize_hospital_records(parse_hospital_csv(files))
    ).state
    grouped = require_values(estimates, ["beds_occupied", "beds_total"]).groupBy(
        col("state").alias("region"), "date"
    )
    return grouped.agg(
        (F.sum("beds_occupied") / positive(F.sum("beds_total"))).alias("bed_occupancy")
    )


def _collect_daily_array(
    panel: DataFrame, metric: str, day_arrays: DayArrays
) -> DataFrame:
    """Return one row per `region`, with `metric` collected into a daily array aligned with `day_arrays`."""
    first_date = day_arrays.dates[0]
    last_date = day_arrays.dates[-1]
    values_by_day = map_from_entries(
        collect_list(struct(day_arrays.day_of("date"), metric))
    ).alias("known")
    by_region = (
        panel.filter(col("date").between(first_date, last_date))
        .groupBy("region")
        .agg(values_by_day)
    )
    day_indices = sequence(lit(0), lit((last_date - first_date).days))
    return by_region.select(
        "region", transform(day_indices, lambda day: col("known")[day]).alias(metric)
    )
