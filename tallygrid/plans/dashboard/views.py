"""Additional views of the published metrics."""

import calendar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, weekday, when

from tallygrid.functions import positive, week_end
from tallygrid.operators.aggregate import keep_last
from tallygrid.operators.joins import left_join_measures
from tallygrid.operators.reshape import require_values, union_panels
from tallygrid.plans.care.hospitals import (
    build_hospital_panels,
    parse_hospital_csv,
    normalize_hospital_records,
)
from tallygrid.plans.dashboard.combined import (
    ECONOMY,
    KEY,
    Panels,
    county_observations,
    national_economy,
)
from tallygrid.plans.housing.panels import HOUSING
from tallygrid.plans.mobility.panels import build_state_mobility
from tallygrid.plans.testing.panels import build_testing_panels, aggregate_test_results

DAILY_FAMILIES = ("cases", "mobility", "employment", "housing")
LEGACY_METRICS = (
    "new_deaths",
    "new_deaths_per_100k",
    "unemp_rate",
    "overall_pct_change",
)


def combined_legacy_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four metrics using their legacy definitions, for backward compatibility.

    National new deaths were the total minus its trailing mean. New deaths per 100,000 were null without a
    population. State and national unemployment were fractions and were not used to impute county values.
    Missing county mobility indexes were not imputed.
    """
    panels = Panels(spark, data_dir, compat=True, columns=LEGACY_METRICS)
    return panels.combined().stacked().select("level", *KEY, *LEGACY_METRICS)


def imputation_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the county table's observed, imputed and missing rows per date and imputed measure."""
    panels = Panels(spark, data_dir)
    cases, mobility, employment, housing = panels.build(*DAILY_FAMILIES)
    case_totals = cases.county.select(*KEY, "cases")
    mobility_index = mobility.county.select(*KEY, "overall_pct_change")
    observed = county_observations(
        case_totals,
        mobility_index,
        employment.county,
        housing.county,
        panels.county_tasks,
    )

    # A missing mobility index is always imputed. Other measures are imputed only on dates with a national value.
    impute_conditions = {"overall_pct_change": lit(True)} | {
        name: col(name).isNotNull() for name in ECONOMY
    }
    observed_counts = [count(name).alias(f"own_{name}") for name in impute_conditions]
    daily_counts = observed.groupBy("date").agg(
        count("*").alias("county_rows"), *observed_counts
    )
    measures = [
        struct(
            lit(name).alias("measure"),
            col(f"own_{name}").alias("own_rows"),
            condition.alias("gets_filled"),
        )
        for name, condition in impute_conditions.items()
    ]
    with_national = left_join_measures(
        daily_counts, [national_economy(cases, employment, housing)], ["date"]
    )

    null_count = col("county_rows") - col("own_rows")
    imputed_count = when(col("gets_filled"), null_count).otherwise(0)
    return with_national.select("date", "county_rows", inline(array(*measures))).select(
        "date",
        "measure",
        "county_rows",
        "own_rows",
        imputed_count.alias("filled_rows"),
        (null_count - imputed_count).alias("missing_rows"),
        (imputed_count / col("county_rows")).alias("filled_share"),
    )


def county_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's latest metrics and their dates from every feed, for display on a map. Nothing is imputed."""
    cases, mobility, employment, housing = Panels(spark, data_dir).build(
        *DAILY_FAMILIES
    )

    def get_latest_metrics(
        panel: DataFrame, date_alias: str, *metrics: str
    ) -> DataFrame:
        return keep_last(
            panel.select("region", col("date").alias(date_alias), *metrics),
            ["region"],
            date_alias,
        )

    # Null the date where the total is missing, so the row never ranks as latest but its county still keeps a row.
    county_cases = cases.county.withColumn(
        "date", when(col("cases").isNotNull(), col("date"))
    )
    latest_by_feed = union_panels(
        [
            get_latest_metrics(
                county_cases, "cases_date", "cases", "new_cases_per_100k"
            ),
            get_latest_metrics(mobility.county, "mobility_date", "overall_pct_change"),
            get_latest_metrics(employment.county, "employment_date", "unemp_rate"),
            get_latest_metrics(housing.county, "housing_date", *HOUSING),
        ]
    )
    # Each column comes from exactly one feed, so aggregating merges them in one shuffle instead of three outer joins.
    agg_exprs = [
        F.max(name).alias(name) for name in latest_by_feed.columns if name != "region"
    ]
    return latest_by_feed.groupBy(col("region").alias("fips")).agg(*agg_exprs)


def state_weekly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases, test positivity, hospital occupancy and mobility per state and week ending on Sunday.

    Cases and mobility are that Sunday's smoothed values. Tests and beds are aggregated over the week.
    """
    panels = Panels(spark, data_dir)
    test_results, population, landed_files, reports, states = panels.read(
        "testing_daily",
        "county_population",
        "landed_files",
        "mobility_reports",
        "state_codes",
    )
    key_cols = ["state", "week_ending"]

    def add_state_week_key(panel: DataFrame) -> DataFrame:
        return panel.withColumnRenamed("region", "state").withColumn(
            "week_ending", week_end("date")
        )

    def select_sunday_values(panel: DataFrame, metric: str) -> DataFrame:
        return (
            add_state_week_key(panel)
            .filter(weekday("date") == calendar.SUNDAY.value)
            .select(*key_cols, metric)
        )

    tests = aggregate_test_results(
        add_state_week_key(build_testing_panels(test_results, population).state),
        key_cols,
    ).drop("testing_days")
    hospital_estimates = add_state_week_key(
        build_hospital_panels(
            normalize_hospital_records(parse_hospital_csv(landed_files))
        ).state.distinct()
    )
    beds = (
        require_values(hospital_estimates, ["beds_occupied", "beds_total"])
        .groupBy(*key_cols)
        .agg(
            (F.sum("beds_occupied") / positive(F.sum("beds_total"))).alias(
                "bed_occupancy"
            )
        )
    )
    mobility = select_sunday_values(
        build_state_mobility(reports, states), "overall_pct_change"
    )
    return left_join_measures(
        select_sunday_values(panels.cases.state, "new_cases_per_100k"),
        [tests, beds, mobility],
        key_cols,
    )
