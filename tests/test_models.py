"""Tests for model-fitting and approximate jobs on a small synthetic country with known ground truth."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, lit

from tallygrid.catalog import list_jobs
from tallygrid.operators.nearest import find_nearest_neighbors
from tallygrid.operators.regression import (
    fit_least_squares,
    compute_moments,
    standardize,
)
from tallygrid.plans.care.risk import build_risk_features
from tallygrid.plans.cases.forecast import forecast_weekly_cases
from tallygrid.plans.cases.series import build_county_series
from tallygrid.plans.crossfeed.reopening import estimate_rebound_effects
from tallygrid.plans.housing.analysis import (
    sample_block_draw_counts,
    bootstrap_standard_errors,
)
from tallygrid.plans.housing.estimates import predict_rents
from tallygrid.sources.schemas import MOBILITY_MEASURES, WORKPLACES_COLUMN
from tallygrid.sources.tables import read_table
from tests import brute_force
from tests.support import (
    read_csv_with_pandas,
    day,
    make_day_columns,
    frame,
    rows,
    run_ahead,
    write_rows,
)

FIRST_DAY, DAYS = day(4, 1), 122
NUM_COUNTIES = 150

# Every third county reopens on this date, and its daily cases per 100,000 subsequently rise by this amount.
REOPENING, EXTRA_DAILY_RATE = day(6, 1), 10

MODEL_JOBS = [
    "approx_incidence_breaks",
    "approx_release_profile",
    "approx_reporting_places",
    "case_forecast_backtest",
    "counter_isotonic_fit",
    "county_peer_search",
    "county_profile_clusters",
    "facility_outbreak_risk",
    "fuzzy_place_matching",
    "incidence_demographic_regression",
    "mobility_principal_component",
    "mobility_two_way_effects",
    "rent_imputation_model",
    "reopening_effect_estimate",
    "state_home_value_bootstrap",
]


def inject_nulls(rng, values, null_rate=0.03):
    return [
        None if rng.random() < null_rate else value
        for value in np.asarray(values).tolist()
    ]


def build_counties(rng) -> pd.DataFrame:
    """Generate skewed counties: one state has a third of them and another only one. One FIPS code exceeds 32 bits."""
    states = ["ONE"] + ["BIG"] * 50 + [f"S{i % 12}" for i in range(NUM_COUNTIES - 51)]
    return pd.DataFrame(
        {
            "fips": [2**33, *range(1001, 1000 + NUM_COUNTIES)],
            "state": states,
            "county_name": [
                "".join(rng.choice(list("abc"), 3)) + f"ford {i}"
                for i in range(NUM_COUNTIES)
            ],
            "population": rng.integers(50_000, 400_000, NUM_COUNTIES),
            "wealth": rng.integers(5, size=NUM_COUNTIES)
            + rng.normal(0, 0.1, NUM_COUNTIES),
            "reopens": np.arange(NUM_COUNTIES) % 3 == 0,
        }
    )


def build_census_rows(rng, counties):
    """Yield census rows in five demographic clusters. A fifth of the counties have identical features."""
    for i, county in enumerate(counties.itertuples()):
        features = (
            [60, 20_000, 25, 30, 20, 15]
            + county.wealth * np.array([5, 4_000, -4, -5, -1, 2])
            + rng.normal(0, 1, 6)
        )
        values = (
            [70.0, 28_000.0, 17.0, 20.0, 18.0, 19.0]
            if i % 5 == 1
            else inject_nulls(rng, features, 0.02)
        )
        yield {
            "id": county.fips,
            "total_pop": county.population * (i != 3),
            **dict(zip(brute_force.DEMOGRAPHIC_FEATURES, values)),
        }


def build_count_rows(rng, counties):
    """Yield cumulative counts with nulls, 10x data entry errors and a downward revision. One county is all null."""
    for i, county in enumerate(counties.itertuples()):
        rate = 30 - 3 * county.wealth + 8 * np.sin(np.arange(DAYS) / 15)
        rate += (
            county.reopens
            * EXTRA_DAILY_RATE
            * (np.arange(DAYS) > (REOPENING - FIRST_DAY).days + 6)
        )
        totals = rng.poisson(rate * county.population / 100_000).cumsum() * np.where(
            rng.random(DAYS) < 0.003, 10, 1
        )
        totals[20:] -= 50 * (i % 7 == 0)
        totals[0] = 0
        day_values = make_day_columns(
            FIRST_DAY, inject_nulls(rng, totals, 1 if i == 5 else 0.02)
        )
        yield {
            "row_no": i,
            "feed": "cases",
            "county_fips": county.fips,
            "state": county.state,
            **day_values,
        }


def build_housing_rows(rng, counties):
    for i, county in enumerate(counties.itertuples()):
        value = 100_000 * np.exp(0.3 * county.wealth + rng.normal(0, 0.1))
        rent, value = inject_nulls(
            rng, [3 * value**0.5 * np.exp(rng.normal(0, 0.03)), value], 0.15
        )
        yield {"row_no": 2 * i, "feed": "rent", "zip": i, "m2020_06": rent}
        codes = {
            "state_code_fips": county.fips // 1000,
            "municipal_code_fips": county.fips % 1000,
        }
        yield {"row_no": 2 * i + 1, "feed": "home_value", **codes, "m2020_06": value}


def build_mobility_rows(rng, counties):
    """Yield reports with gaps, then misspelled places, two places sharing no dates with the rest, and invalid rows."""

    def make_report(state, name, date, level):
        measures = (
            inject_nulls(rng, (level + rng.normal(0, 2, 6)).round(), 0.05)
            if level
            else [None] * 6
        )
        place = {
            "country_region_code": "US",
            "sub_region_1": f"State {state}",
            "sub_region_2": name,
        }
        return {
            **place,
            "report_date": str(date),
            **dict(zip(MOBILITY_MEASURES, measures)),
        }

    for county in counties.itertuples():
        for date in pd.date_range(day(5, 1), day(7, 20)).date:
            if rng.random() < 0.7:
                level = (
                    -10 if county.reopens and date >= REOPENING else -40 - county.wealth
                )
                yield make_report(
                    county.state, f"{county.county_name} County", date, level
                )
    for county in counties[:8].itertuples():
        name = county.county_name
        for misspelling in (
            name.upper() + " Parish",
            name[1:],
            name[1] + name[0] + name[2:],
            "é" + name,
            name[3:],
            "County",
            "x" * 900,
        ):
            yield make_report(county.state, misspelling, day(5, 4), -30)
    yield from (
        make_report("BIG", name, day(1, number), number)
        for name in ("Isle", "Rock")
        for number in (1, 2, 3)
    )
    yield from (
        make_report("Unlisted", "Elm", day(5, 4), None),
        make_report("BIG", None, "n/a", 5),
    )


def build_facility_rows(rng):
    """Yield facility reports with autocorrelated outbreaks, missing weeks, null totals and null provider numbers."""
    for facility_id in range(250):
        total, in_outbreak = 0, False
        for week in range(10):
            in_outbreak = rng.random() < (0.75 if in_outbreak else 0.08)
            total += in_outbreak * int(rng.integers(1, 9))
            measures = dict(
                zip(
                    ["residents_total_confirmed", "all_beds"],
                    inject_nulls(rng, [total, 40 + facility_id]),
                )
            )
            if rng.random() < 0.95:
                yield {
                    "provider_number": f"0{facility_id}" if facility_id else None,
                    "week_ending": day(5, 24) + dt.timedelta(weeks=week),
                    **measures,
                }


def number_and_redeliver(reports):
    """Assign sequential report numbers and duplicate the first 40 reports to simulate redelivery."""
    numbered = [{"report_no": i, **report} for i, report in enumerate(reports)]
    return numbered + numbered[:40]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("country")
    rng = np.random.default_rng(5)
    counties = build_counties(rng)
    county_lookup = counties.assign(
        row_no=counties.index, zip=counties.index, county_fips=counties.fips
    )
    reports = number_and_redeliver(build_mobility_rows(rng, counties))
    tables = {
        "state_codes": [
            {"abbreviation": state, "state_name": f"State {state}"}
            for state in counties.state.unique()
        ],
        "county_codes": county_lookup[["fips", "county_name", "state"]].to_dict(
            "records"
        ),
        "county_population": county_lookup[
            ["row_no", "county_fips", "state", "population"]
        ].to_dict("records"),
        "zip_counties": county_lookup[["zip", "fips"]].to_dict("records"),
        "county_demographics": build_census_rows(rng, counties),
        "county_counts": build_count_rows(rng, counties),
        "housing_indexes": build_housing_rows(rng, counties),
        "mobility_reports": [
            {
                **row,
                "received_at": dt.datetime(
                    2020, 8, 1 + (row[WORKPLACES_COLUMN] is None)
                ),
            }
            for row in reports
        ],
        "facility_reports": number_and_redeliver(build_facility_rows(rng)),
    }
    for name, records in tables.items():
        write_rows(directory, name, records)
    return directory


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    def run_job(job: str) -> pd.DataFrame:
        has_out_dir = "out_dir" in (list_jobs()[job].__kwdefaults__ or {})
        return (
            list_jobs()[job](
                spark,
                data_dir,
                **({"out_dir": data_dir / "out"} if has_out_dir else {}),
            )
            .toArrow()
            .to_pandas()
        )

    with run_ahead(request, run_job) as futures:
        yield futures


@pytest.fixture
def result(job, runs):
    return runs[job].result()


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_job_matches_brute_force(job, result, data_dir):
    assert len(result) > 0
    getattr(brute_force, f"check_{job}")(result, data_dir)


@pytest.mark.parametrize("job", ["reopening_effect_estimate"])
def test_recovers_simulated_reopening_effect(result):
    assert len(result) == NUM_COUNTIES / 3 and set(result.rebound_week) == {day(6, 7)}
    assert result.extra_per_100k.mean() == pytest.approx(
        28 * EXTRA_DAILY_RATE, rel=0.05
    )


@pytest.mark.parametrize("job", ["case_forecast_backtest"])
def test_forecast_does_not_leak_data_after_origin(spark, result, data_dir):
    origin = day(6, 26)
    history = build_county_series(
        read_table(spark, data_dir, "county_counts"), "cases", end=origin
    )
    forecast = (
        forecast_weekly_cases(history, [origin]).toPandas().sort_values("county_fips")
    )
    assert forecast.actual_cases.isna().all()
    assert_allclose(
        forecast.predicted_cases,
        result[result.origin_date == origin].sort_values("county_fips").predicted_cases,
    )
    errors = read_csv_with_pandas(data_dir / "out/forecast_errors")
    assert len(errors) == 4 and errors.model_error.sum() < errors.baseline_error.sum()


@pytest.mark.parametrize("job", ["facility_outbreak_risk"])
def test_saved_risk_model_reproduces_scores_without_future_data(
    spark, result, data_dir
):
    week = day(7, 5)
    reports = read_table(spark, data_dir, "facility_reports").filter(
        col("week_ending") <= week
    )
    scored = PipelineModel.load(f"{data_dir}/out/risk_model").transform(
        build_risk_features(reports)
    )
    rescored = scored.select(
        "provider_number",
        "week_ending",
        vector_to_array("probability")[1].alias("again"),
    ).toPandas()
    merged = result[result.week_ending == week].merge(rescored, how="left")
    assert_allclose(merged.risk, merged.again, atol=1e-6)
    [auc] = read_csv_with_pandas(data_dir / "out/risk_model_quality").area_under_roc
    assert auc == pytest.approx(
        brute_force.check_facility_outbreak_risk(result, data_dir)
    )


@pytest.mark.parametrize("job", ["county_profile_clusters"])
def test_clusters_are_deterministic_and_profiled_in_original_units(
    spark, job, result, data_dir
):
    census = brute_force.query(data_dir, "FROM county_demographics").merge(result)
    profiles = read_csv_with_pandas(data_dir / "out/cluster_profiles").sort_values(
        "cluster"
    )
    assert list(profiles.counties) == list(census.groupby("cluster").size())
    assert_allclose(
        profiles[brute_force.DEMOGRAPHIC_FEATURES],
        census.groupby("cluster")[brute_force.DEMOGRAPHIC_FEATURES].mean(),
    )
    assert rows(list_jobs()[job](spark, data_dir), "id", "cluster") == sorted(
        zip(result.id, result.cluster)
    )


def test_rare_profiles_among_many_duplicates_form_separate_clusters(spark, tmp_path):
    levels = [0.0] * 400 + [1.0, 2.0, 50.0, 1e4]
    census = [
        {
            "id": i,
            **dict.fromkeys(brute_force.DEMOGRAPHIC_FEATURES, 0.1),
            "poverty": level,
        }
        for i, level in enumerate(levels)
    ]
    write_rows(tmp_path, "county_demographics", census)
    brute_force.check_county_profile_clusters(
        list_jobs()["county_profile_clusters"](spark, tmp_path).toPandas(), tmp_path
    )


def test_rent_model_fits_five_observations_without_target_leakage(spark):
    schema = (
        "id bigint, observed_rent double, home_value double, "
        "income_per_cap double, total_pop bigint, poverty double, production double"
    )
    others = [
        (i, 500.0 + 100 * i, 1e5 * i, 2e4, 0, None, 9.0 + i) for i in range(1, 5)
    ] + [(9, *[None] * 6)]
    low, high = (
        rows(
            predict_rents(
                frame(spark, schema, [(0, rent, 2e5, None, 7, 3.0, 8.0), *others])
            )
        )
        for rent in (400, 9000)
    )
    assert low[0][2] == pytest.approx(high[0][2]) and low[1][2] != high[1][2]
    assert all(predicted > 0 for _, _, predicted in low + high)


def test_multi_block_bootstrap_matches_standard_error_of_mean(spark):
    values = np.random.default_rng(6).normal(200_000, 30_000, 1_200)
    counties = frame(
        spark,
        "state string, fips bigint, home_value double, population bigint",
        [("BIG", i, value, 10) for i, value in enumerate(np.sort(values))],
    )
    [(_, standard_error)] = rows(bootstrap_standard_errors(counties, block_size=100))
    assert standard_error == pytest.approx(values.std() / len(values) ** 0.5, rel=0.1)


def test_block_draw_counts_follow_multinomial_distribution():
    draws = np.array(
        [sample_block_draw_counts(9, 23, block, 5, 20_000) for block in range(5)]
    )
    probabilities = np.array([5, 5, 4, 5, 4]) / 23
    assert (draws.sum(axis=0) == 23).all()
    assert_allclose(draws.mean(axis=1), 23 * probabilities, rtol=0.02)
    assert_allclose(
        np.cov(draws),
        23 * (np.diag(probabilities) - np.outer(probabilities, probabilities)),
        atol=0.15,
    )


@pytest.mark.parametrize("block_size", [1, 2, 1_000])
def test_bootstrap_matches_reference_for_any_block_size(spark, block_size):
    rng = np.random.default_rng(8)
    values = rng.normal(200_000, 30_000, 90)
    weights = rng.lognormal(8, 1.5, 90).astype(int)
    sample_indices = rng.integers(90, size=(20_000, 90))
    expected = (
        (values * weights)[sample_indices].sum(axis=1)
        / weights[sample_indices].sum(axis=1)
    ).std()
    schema = "state string, fips bigint, home_value double, population bigint"
    counties = frame(spark, schema, zip(["BIG"] * 90, range(90), values, weights))
    assert rows(bootstrap_standard_errors(counties, block_size=block_size)) == [
        ("BIG", pytest.approx(expected, rel=0.1))
    ]


@pytest.mark.parametrize(
    ("seekers", "donors", "share"),
    [(20_000, 30, 1), (20_000, 200, 1), (3_000, 3_000, 0.9)],
)
def test_every_query_point_gets_k_neighbors_regardless_of_query_count(
    spark, seekers, donors, share
):
    points = np.random.default_rng(9).normal(size=(donors + seekers, 6))
    points[:donors] += 1
    df = frame(spark, "id bigint, point array<double>", enumerate(points.tolist()))
    neighbors = (
        find_nearest_neighbors(
            df, 10, seeks=col("id") >= donors, serves=col("id") < donors
        )
        .toArrow()
        .to_pandas()
    )
    kth_distances = np.array(
        [
            np.sort(np.linalg.norm(points[:donors] - point, axis=1))[9]
            for point in points
        ]
    )
    assert len(neighbors) == 10 * seekers and (neighbors.neighbor < donors).all()
    assert (neighbors.distance <= kth_distances[neighbors.id] + 1e-9).mean() >= share


def test_rebound_effects_include_every_rebound_and_count_sustained_increases(
    spark, tmp_path
):
    # Day 28 is Sunday, 5 April, and day 56 is four weeks later.
    totals = {
        1: [10] * 56 + [300] * 15,
        2: [10] * 56 + [300] + [10] * 14,
        3: [10] * 71,
        4: [10] * 71,
        5: [10] * 71,
    }
    counts = [
        {"row_no": n, "feed": "cases", "county_fips": n}
        | make_day_columns(day(3, 8), totals[n])
        for n in totals
    ]
    write_rows(tmp_path, "county_counts", counts)
    features = {
        "population": lit(1_000),
        "poverty": lit(1.0),
        "income_per_cap": lit(1.0),
    }
    series = build_county_series(
        read_table(spark, tmp_path, "county_counts"), "cases"
    ).transform(lambda counties: counties.withColumns(features))
    rebounds = [
        (1, day(4, 5)),
        (2, day(4, 5)),
        (3, day(4, 19)),
        (4, day(4, 26)),
        (6, day(4, 5)),
    ]
    timing = [
        (5, None, day(5, 3)),
        *[(n, week, week - dt.timedelta(7)) for n, week in rebounds],
    ]
    effects = estimate_rebound_effects(
        frame(
            spark, "county_fips bigint, rebound_week date, home_through date", timing
        ),
        series,
    )
    assert rows(
        effects, "fips", "status", "donors", "observed_cases", "extra_cases"
    ) == [
        ("00001", "estimated", 1, 290, 290),
        ("00002", "estimated", 1, 0, 0),
        ("00003", "no_donors", 0, 0, None),
        ("00004", "too_recent", 0, None, None),
        ("00006", "no_figures", 0, None, None),
    ]


def test_finds_neighbors_across_block_boundaries(spark):
    points = np.random.default_rng(7).normal(size=(4_000, 6))
    points[:1_300] = points[0]
    df = frame(spark, "id bigint, point array<double>", enumerate(points.tolist()))
    neighbors = find_nearest_neighbors(df, 5, block_size=128).toPandas()
    kth_distances = np.array(
        [np.sort(np.linalg.norm(points - point, axis=1))[5] for point in points]
    )
    assert (
        len(neighbors) == 5 * len(points) and (neighbors.id != neighbors.neighbor).all()
    )
    assert (neighbors.distance <= kth_distances[neighbors.id] + 1e-9).mean() >= 0.9
    assert rows(
        find_nearest_neighbors(df.filter("id >= 3998"), 5), "id", "neighbor"
    ) == [(3998, 3999), (3999, 3998)]


def test_least_squares_returns_null_for_collinear_features(spark):
    line = [("line", x, x * x, 1 + 2 * x) for x in range(5)]
    records = (
        line
        + [("tied", x, 2 * x, x) for x in range(5)]
        + [("flat", x, x * x, 3) for x in range(5)]
    )
    df = frame(spark, "kind string, a double, b double, y double", records)
    constant, line, collinear = rows(fit_least_squares(df, ["kind"], ["a", "b"], "y"))
    assert (line[2], *line[3], line[4]) == pytest.approx((1, 2, 0, 1), abs=1e-9)
    assert constant[2:] == (3, [0, 0], None) and collinear[2:] == (None, None, None)


def test_constant_column_has_zero_variance_across_partitions(spark):
    df = spark.range(0, 347, numPartitions=7).selectExpr(
        "CAST(id AS DOUBLE) AS x", "1D AS one", "0.7D AS level"
    )
    [summary] = compute_moments(df, [], ["x", "one", "level"]).collect()
    assert summary.covariances[1:] == [[0, 0, 0], [0, 0, 0]]
    assert rows(
        standardize(df, ["one", "level"], "scores").select("scores").distinct()
    ) == [([0, 0],)]
