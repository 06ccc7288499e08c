"""Brute-force reference checks for jobs whose expected result cannot be expressed in SQL.

Each check takes a job's result and its input directory. Inputs are loaded through the shared SQL steps.
"""

import csv
import hashlib
import html
import io
import re
import unicodedata
import zipfile
from collections import defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tallygrid.sources.schemas import MOBILITY_MEASURES
from tallygrid.sqlspec import load_sql
from tests.support import run_duckdb_sql

DEMOGRAPHIC_FEATURES = [
    "white",
    "income_per_cap",
    "poverty",
    "child_poverty",
    "service",
    "production",
]


def query(data_dir: Path | str, sql: str) -> pd.DataFrame:
    """Run SQL in DuckDB, expanding each `{name}` placeholder to the library's SQL statement of that name."""
    return run_duckdb_sql(
        re.sub(r"\{(\w+)\}", lambda match: f"({load_sql(match[1])})", sql), data_dir
    ).to_pandas()


def to_row_set(df: pd.DataFrame) -> set[tuple]:
    """Return the rows as a set of tuples with nulls normalized to None, asserting that there are no duplicates."""
    rows = {
        tuple(None if pd.isna(value) else value for value in row)
        for row in df.itertuples(index=False)
    }
    assert len(rows) == len(df)
    return rows


def edit_distance(a: str, b: str) -> int:
    previous = list(range(len(b) + 1))
    for i, left in enumerate(a, start=1):
        current = [i]
        for j, right in enumerate(b, start=1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (left != right))
            )
        previous = current
    return previous[-1]


def check_fuzzy_place_matching(result, data_dir):
    def normalize(name):
        return re.sub(
            "[^a-z0-9]",
            "",
            re.sub(
                "county|parish|borough", "", unicodedata.normalize("NFKD", name).lower()
            ),
        )

    counties = defaultdict(list)
    for county in query(data_dir, "FROM county_codes").itertuples():
        counties[county.state].append(county)
    places = query(
        data_dir,
        """SELECT DISTINCT sub_region_1, sub_region_2, abbreviation
        FROM mobility_reports JOIN state_codes ON state_name = sub_region_1
        WHERE country_region_code = 'US' AND sub_region_2 IS NOT NULL""",
    )
    expected = set()
    for state_name, name, state in places.itertuples(index=False):
        if all(
            county.county_name != name.replace(" County", "")
            for county in counties[state]
        ):
            candidates = [
                (
                    edit_distance(normalize(name), normalize(county.county_name)),
                    county.fips,
                )
                for county in counties[state]
            ]
            distance, fips = min(
                [pair for pair in candidates if pair[0] <= 2], default=(None, None)
            )
            expected.add(
                (
                    state_name,
                    name,
                    fips,
                    distance,
                    sum(edits == distance for edits, _ in candidates),
                )
            )
    assert to_row_set(result) == expected


def check_rent_neighbor_fill(result, data_dir):
    neighbors = defaultdict(set)
    for fips, neighbor in query(data_dir, "FROM {county_neighbors}").itertuples(
        index=False
    ):
        neighbors[fips].add(neighbor)
    observed = query(
        data_dir, "FROM {county_rent_monthly} WHERE month_end = '2020-06-30'"
    )
    frontier, visited, hops = dict(zip(observed.fips, observed.rent_index)), {}, 0
    while frontier:
        visited |= {fips: (hops, rent) for fips, rent in frontier.items()}
        next_frontier = {
            neighbor for fips in frontier for neighbor in neighbors[fips]
        } - visited.keys()
        frontier, hops = {
            fips: np.mean([frontier[n] for n in neighbors[fips] if n in frontier])
            for fips in next_frontier
        }, hops + 1
    assert sorted(result.fips) == sorted(set(query(data_dir, "FROM zip_counties").fips))
    assert_allclose(
        result[["hops", "rent_index"]],
        [visited.get(fips, (np.nan, np.nan)) for fips in result.fips],
    )


def check_counter_isotonic_fit(result, data_dir):
    """Check the min-max formula: the fit at day k is the max over i <= k of the min over j >= k of the mean of days i to j."""
    totals = query(
        data_dir,
        "SELECT feed, county_fips, date, total FROM {county_totals} WHERE total IS NOT NULL",
    )
    assert to_row_set(result.drop(columns="fitted_total")) == to_row_set(totals)
    for _, series in result.sort_values("date").groupby(["feed", "county_fips"]):
        prefix_sums = np.append(0, series.total.cumsum())
        i, j = np.indices((len(series), len(series)))
        means = np.where(
            i <= j,
            (prefix_sums[j + 1] - prefix_sums[i]) / np.maximum(j + 1 - i, 1),
            np.inf,
        )
        suffix_min = np.minimum.accumulate(means[:, ::-1], axis=1)[:, ::-1]
        assert_allclose(
            series.fitted_total, np.where(i <= j, suffix_min, -np.inf).max(axis=0)
        )


def check_mobility_two_way_effects(result, data_dir):
    """Check against place and date fixed effects fitted by alternating demeaning until convergence."""
    reports = query(data_dir, "FROM {place_days} WHERE workplaces IS NOT NULL")
    values = reports.pivot(
        index=["sub_region_1", "sub_region_2"], columns="date", values="workplaces"
    )
    matrix = values.to_numpy()
    is_observed = values.notna().to_numpy()
    date_effects = np.zeros(matrix.shape[1])
    max_delta = np.inf
    while max_delta > 1e-12:
        place_effects = np.nanmean(matrix - date_effects, axis=1)
        updated = np.nanmean(matrix - place_effects[:, None], axis=0)
        date_effects, max_delta = updated, np.abs(updated - date_effects).max()
    adjusted = []
    for effect, component in zip(date_effects, is_observed.T):
        while (
            expanded := is_observed[:, is_observed[component].any(axis=0)].any(axis=1)
        ).sum() > component.sum():
            component = expanded
        adjusted.append(effect + place_effects[component].mean())
    result = result.sort_values("date")
    assert list(result.date) == list(values.columns) and list(result.places) == list(
        values.count()
    )
    assert_allclose(result.raw_mean, values.mean(), atol=1e-9)
    assert_allclose(result.adjusted_mean, adjusted, atol=1e-7)


def check_mobility_principal_component(result, data_dir):
    reports = query(data_dir, "FROM {place_days}")[list(MOBILITY_MEASURES)].dropna()
    result = result.set_index("measure").loc[list(MOBILITY_MEASURES)]
    _, singular_values, components = np.linalg.svd(
        (reports - reports.mean()) / reports.std(ddof=0), full_matrices=False
    )
    assert list(result.reports) == [len(reports)] * 6
    assert_allclose(result["mean"], reports.mean())
    assert_allclose(result.deviation, reports.std(ddof=0))
    assert_allclose(result.loading, components[0] * np.sign(components[0][4]))
    assert_allclose(
        result.explained_share, singular_values[0] ** 2 / (singular_values**2).sum()
    )


def check_incidence_demographic_regression(result, data_dir):
    county_days = query(
        data_dir,
        """SELECT date, ln(1 + total_per_100k) AS y, 1.0::DOUBLE, poverty, income_per_cap / 1000, service, production
        FROM {county_case_rates} JOIN county_demographics ON id = county_fips WHERE total >= 0""",
    ).dropna()
    expected = {}
    for date, counties in county_days.groupby("date"):
        x = counties.iloc[:, 2:].to_numpy()
        y = counties.y.to_numpy()
        coefficients, _, rank, _ = np.linalg.lstsq(x, y)
        if len(y) >= 20 and y.max() > 0 and rank == 5:
            r_squared = (
                1 - (y - x @ coefficients).var() / y.var()
                if y.min() < y.max()
                else np.nan
            )
            expected[date] = [len(y), *coefficients, r_squared]
    assert sorted(result.date) == sorted(expected)
    assert_allclose(
        result.iloc[:, 1:],
        [expected[date] for date in result.date],
        rtol=1e-7,
        atol=1e-9,
    )


def assert_near_quantile(values: np.ndarray, estimate: float, share: float):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (share + 0.01) * len(values) + 1
    assert (values <= estimate).sum() >= (share - 0.01) * len(values) - 1


def check_approx_incidence_breaks(result, data_dir):
    rates_by_date = (
        query(data_dir, "FROM {county_case_rates} WHERE total IS NOT NULL")
        .groupby("date")
        .total_per_100k
    )
    assert set(result.date) == set(rates_by_date.groups)
    for date, breaks in result.sort_values("percent").groupby("date"):
        rates = rates_by_date.get_group(date).to_numpy()
        assert list(breaks.percent) == [20, 40, 60, 80, 95] and set(
            breaks.counties
        ) == {len(rates)}
        assert breaks.break_per_100k.is_monotonic_increasing
        for percent, estimate in zip(breaks.percent, breaks.break_per_100k):
            assert_near_quantile(rates, estimate, percent / 100)


def check_approx_release_profile(result, data_dir):
    deliveries = query(
        data_dir, "SELECT *, received_at::DATE AS received FROM mobility_reports"
    ).groupby("received")
    keys = {
        (date, measure) for date in deliveries.groups for measure in MOBILITY_MEASURES
    }
    assert to_row_set(result[["received_date", "measure"]]) == keys
    for row in result.itertuples():
        values = deliveries[row.measure].get_group(row.received_date)
        assert (row.filled, row.missing) == (values.count(), values.isna().sum())
        assert_allclose([row.lowest, row.highest], [values.min(), values.max()])
        for estimate, quantile in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            if row.filled:
                assert_near_quantile(values.dropna().to_numpy(), estimate, quantile)
            else:
                assert np.isnan(estimate)


def check_approx_reporting_places(result, data_dir):
    exact = query(
        data_dir,
        """SELECT coalesce(code, '*') AS country, coalesce(period, '*') AS month, count(*) AS reports,
            count(DISTINCT (code, sub_region_1, sub_region_2)) AS true_places
        FROM (SELECT *, country_region_code AS code, strftime(date, '%Y-%m') AS period FROM {dated_reports})
        WHERE code || sub_region_1 || sub_region_2 || period || overall_index IS NOT NULL
        GROUP BY CUBE (code, period)""",
    )
    assert to_row_set(result.drop(columns="places")) == to_row_set(
        exact.drop(columns="true_places")
    )
    joined = result.merge(exact)
    assert (
        (joined.places - joined.true_places).abs()
        <= np.maximum(0.05 * joined.true_places, 2)
    ).all()


def load_standardized_features(data_dir) -> pd.DataFrame:
    features = (
        query(data_dir, "FROM county_demographics ORDER BY id")
        .set_index("id")[DEMOGRAPHIC_FEATURES]
        .dropna()
    )
    return (
        (features - features.mean())
        / features.std(ddof=0).where(features.nunique() > 1)
    ).fillna(0)


def check_county_peer_search(result, data_dir):
    points = load_standardized_features(data_dir)
    k, hits = min(5, len(points) - 1), 0
    assert set(result.id) == set(points.index)
    for county, peers in result.sort_values(["distance", "peer_id"]).groupby("id"):
        distances = np.sqrt(((points - points.loc[county]) ** 2).sum(axis=1)).drop(
            county
        )
        assert list(peers.position) == list(range(1, k + 1)) and peers.peer_id.is_unique
        assert_allclose(peers.distance, distances[peers.peer_id], atol=1e-9)
        hits += (peers.distance <= distances.nsmallest(k).max() + 1e-9).sum()
    assert hits >= 0.9 * len(result)
    return hits / len(result)


def check_county_profile_clusters(result, data_dir):
    points = load_standardized_features(data_dir)
    result = result.sort_values("id")
    assert list(result.id) == list(points.index)
    assert list(result.cluster.unique()) == list(
        range(1, min(5, len(points.drop_duplicates())) + 1)
    )
    centers = points.groupby(result.cluster.to_numpy()).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centers, axis=2)
    assert_allclose(
        result.distance,
        distances[np.arange(len(points)), result.cluster - 1],
        atol=1e-9,
    )
    assert (result.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (result.distance**2).sum() <= (points.to_numpy() ** 2).sum() / 2


def check_state_home_value_bootstrap(result, data_dir):
    states = query(
        data_dir,
        """SELECT county_codes.state, home_value, population
        FROM {county_housing_months} JOIN county_codes USING (fips) JOIN {first_population} ON county_fips = fips
        WHERE month_end = '2020-06-30' AND home_value IS NOT NULL AND population > 0""",
    ).groupby("state")
    assert sorted(result.state) == sorted(states.groups)
    rng = np.random.default_rng(0)
    within_tolerance = []
    for row in result.itertuples():
        values, weights = (
            states.get_group(row.state)[["home_value", "population"]].to_numpy().T
        )
        assert (row.counties, row.home_value) == (
            len(values),
            pytest.approx(np.average(values, weights=weights)),
        )
        if values.min() == values.max():
            assert row.standard_error == 0
        else:
            draws = rng.integers(len(values), size=(10_000, len(values)))
            within_tolerance.append(
                abs(
                    row.standard_error
                    / np.average(values[draws], 1, weights[draws]).std()
                    - 1
                )
                <= 0.15
            )
    assert np.mean(within_tolerance) >= 0.9


def check_case_forecast_backtest(result, data_dir):
    expected = query(
        data_dir,
        """SELECT county_fips, date, lead(cases, 7) OVER (PARTITION BY county_fips ORDER BY date), cases
        FROM (SELECT *, if(weekly_cases < 0, 0, weekly_cases) AS cases FROM {county_case_changes})
        QUALIFY date IN ('2020-06-12', '2020-06-26', '2020-07-10', '2020-07-24')""",
    )
    assert to_row_set(result.drop(columns="predicted_cases")) == to_row_set(expected)
    assert (result.predicted_cases >= 0).all()
    scored = result.dropna()
    model_error, baseline_error = (
        (scored[name] - scored.actual_cases).abs().sum()
        for name in ("predicted_cases", "baseline_cases")
    )
    assert model_error <= 1.25 * baseline_error and not np.allclose(
        scored.predicted_cases, scored.baseline_cases
    )
    return model_error / baseline_error


def check_rent_imputation_model(result, data_dir):
    counties = query(
        data_dir,
        """SELECT id, rent_index FROM county_demographics
        LEFT JOIN {county_rent_monthly} ON fips = id AND month_end = '2020-06-30' ORDER BY id""",
    )
    result = result.sort_values("id")
    assert_allclose(result[["id", "observed_rent"]], counties)
    assert (result.predicted_rent > 0).all()
    labeled = result.dropna()
    model_mae, baseline_mae = (
        (prediction - labeled.observed_rent).abs().mean()
        for prediction in (labeled.predicted_rent, labeled.observed_rent.median())
    )
    assert model_mae <= 0.85 * baseline_mae
    return model_mae / baseline_mae


def check_facility_outbreak_risk(result, data_dir):
    outcomes = query(
        data_dir,
        """WITH weeks AS (FROM {facility_weeks} WHERE residents_total_confirmed IS NOT NULL)
        SELECT a.provider_number, a.week_ending, b.residents_total_confirmed > a.residents_total_confirmed
        FROM weeks AS a JOIN weeks AS b ON a.provider_number = b.provider_number AND b.week_ending = a.week_ending + 7
        WHERE a.week_ending > '2020-06-28'""",
    )
    assert to_row_set(result.drop(columns="risk")) == to_row_set(outcomes)
    assert result.risk.between(0, 1).all()
    roc_auc = (
        np.sign(
            np.subtract.outer(
                *(
                    result.risk[result.rose == label].to_numpy()
                    for label in (True, False)
                )
            )
        ).mean()
        + 1
    ) / 2
    assert roc_auc >= 0.7
    return roc_auc


def check_reopening_effect_estimate(result, data_dir):
    """Check the rebound weeks and internal consistency. Recovery of a known effect is tested separately on synthetic counties."""
    rebounds = query(
        data_dir,
        """WITH weeks AS (
            SELECT region, date_trunc('week', date)::DATE + 6 AS sunday, avg(COLUMNS('^workplaces')) AS moved
            FROM {mobility_panels} WHERE level = 'county' GROUP BY ALL HAVING moved IS NOT NULL
        ), troughs AS (SELECT DISTINCT ON (region) * FROM weeks ORDER BY moved, sunday)
        SELECT region, min(w.sunday) FROM weeks AS w JOIN troughs AS t USING (region)
        WHERE t.moved <= -10 AND w.sunday > t.sunday AND w.moved >= (1 - 1 / 3) * t.moved GROUP BY region""",
    )
    assert to_row_set(result[["fips", "rebound_week"]]) == to_row_set(rebounds)
    assert (
        list(result.donors > 0)
        == list(result.expected_cases >= 0)
        == list(result.status == "estimated")
    )
    assert list(result.observed_cases.isna()) == list(
        result.status.isin(["too_recent", "no_figures"])
    )
    # Counties with the same rebound week share a donor pool, which includes all that rebounded over four weeks later.
    measured = result[result.observed_cases.notna()]
    for week, donors in measured.groupby("rebound_week").donors:
        later_rebound_count = (
            measured.rebound_week > week + pd.Timedelta(weeks=4)
        ).sum()
        assert min(later_rebound_count, 10) <= donors.min() == donors.max() <= 10
    assert_allclose(result.extra_cases, result.observed_cases - result.expected_cases)


def parse_first_sheet(content: bytes) -> dict[tuple[int, int], str | float] | None:
    """Return the first sheet's cells keyed by (row, column), using regexes instead of an XML parser. Columns A-Z only."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        Path(name).name: archive.read(name).decode() for name in archive.namelist()
    }

    def extract_text(markup):
        return html.unescape(re.sub("<[^>]*>", "", markup))

    relationship_id = re.search('<sheet [^>]*r:id="(.*?)"', parts["workbook.xml"])[1]
    sheet = parts[
        re.search(
            rf'Id="{relationship_id}"[^>]*/(\w+\.xml)"', parts["workbook.xml.rels"]
        )[1]
    ]
    shared_strings = [
        extract_text(item)
        for item in re.findall("<si>(.*?)</si>", parts["sharedStrings.xml"])
    ]
    parsers = {
        "": float,
        ' t="s"': lambda index: shared_strings[int(index)],
        ' t="inlineStr"': str,
    }
    cells = re.findall(r'<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', sheet)
    return {
        (int(row), ord(letter) - 64): parsers[cell_type](extract_text(body))
        for letter, row, cell_type, body in cells
    }


def read_landed_sheets(data_dir) -> dict[str, dict]:
    files = query(
        data_dir, "SELECT path, content FROM landed_files WHERE path LIKE '%.xlsx'"
    ).itertuples(index=False)
    return {
        path: cells
        for path, content in files
        if (cells := parse_first_sheet(content)) is not None
    }


def check_workbook_cell_scan(result, data_dir):
    assert to_row_set(result) == {
        (
            path,
            row,
            column,
            cells.get((1, column)),
            *((value, None) if isinstance(value, str) else (None, value)),
        )
        for path, cells in read_landed_sheets(data_dir).items()
        for (row, column), value in cells.items()
        if row > 1
    }


def expected_health_rows(data_dir) -> list[tuple]:
    sheets = read_landed_sheets(data_dir)
    expected = []
    for state in query(
        data_dir, "FROM {workbook_version_audit} JOIN state_codes USING (state_name)"
    ).itertuples():
        cells = sheets.get(state.chosen_path, {})
        records = defaultdict(dict)
        for (row, column), value in cells.items():
            if row > 1:
                records[row][cells.get((1, column))] = value
        for row, record in records.items():
            fips = f"{int(record['FIPS']):05d}" if "FIPS" in record else None
            measures = [
                record.get(header)
                for header in (
                    "Premature Deaths",
                    "Smokers Pct",
                    "Obese Pct",
                    "Uninsured Pct",
                )
            ]
            identifiers = (
                state.abbreviation,
                state.state_name,
                state.wanted_version,
                row,
                fips,
                record.get("County"),
            )
            expected.append(
                (
                    *identifiers,
                    *[
                        None if isinstance(measure, str) else measure
                        for measure in measures
                    ],
                )
            )
    return expected


def check_health_table(result, data_dir):
    assert to_row_set(result) == set(expected_health_rows(data_dir))


def check_care_feed_measures(result, data_dir):
    def split_by_type(cell):
        return (None, cell) if isinstance(cell, str) else (cell, None)

    expected, sheets = set(), read_landed_sheets(data_dir)
    for _, name, version, row, fips, *_ in expected_health_rows(data_dir):
        path = f"health/2020 Wellness Survey {name} Data - v1_{version}.xlsx"
        cells = {
            sheets[path].get((1, column)): cell
            for (cell_row, column), cell in sheets[path].items()
            if cell_row == row
        }
        measures = cells.keys() - {"FIPS", "County", None}
        expected |= {
            ("health", path, row, header, fips, None, *split_by_type(cells[header]))
            for header in measures
        }
    files = query(
        data_dir, "SELECT path, content FROM landed_files WHERE path LIKE 'hospital/%'"
    )
    for path, content in files.itertuples(index=False):
        for record_no, record in enumerate(
            csv.DictReader(io.StringIO(content.decode("utf-8-sig"), newline="")),
            start=1,
        ):
            date = pd.to_datetime(
                record.pop("collection_date"), format="%d%b%Y", errors="coerce"
            )
            state = record.pop("state")
            _ = record.pop("state_name")
            for header, text in record.items() if pd.notna(date) else ():
                cell = float(text) if re.fullmatch(r" *-?\d+(\.\d+)? *", text) else text
                expected.add(
                    (
                        "hospital",
                        path,
                        record_no,
                        header,
                        state or None,
                        date.date(),
                        *split_by_type(cell),
                    )
                )
    for report in run_duckdb_sql(
        "SELECT * EXCLUDE (received_at) FROM facility_reports", data_dir
    ).to_pylist():
        record_no, report_key = report.pop("report_no"), (
            report["provider_number"],
            report.pop("week_ending"),
        )
        measures = [header for header in report if not header.startswith("provider_")]
        expected |= {
            (
                "facility",
                "facility_reports",
                record_no,
                name,
                *report_key,
                *split_by_type(report[name]),
            )
            for name in measures
        }
    assert to_row_set(result) == {
        row for row in expected if row[-2] is not None or row[-1]
    }


def check_county_care_daily(result, data_dir):
    expected = query(
        data_dir,
        """WITH homes AS (
            SELECT provider_number, arg_max(provider_zip, report_no) AS zip FROM facility_reports GROUP BY ALL
        ), weights AS (
            SELECT zip, printf('%05d', fips) AS region, 1 / count(*) OVER (PARTITION BY zip) AS weight
            FROM (SELECT DISTINCT * FROM zip_counties)
        ), days AS (FROM {case_panels} WHERE level = 'county'), figures AS (
            SELECT provider_number, date, max(residents_total_confirmed) AS cases, max(residents_total_deaths) AS deaths
            FROM facility_reports JOIN (SELECT DISTINCT date FROM days) ON week_ending <= date GROUP BY ALL
        ), residents AS (
            SELECT region, date, sum(weight * cases) AS resident_cases, sum(weight * deaths) AS resident_deaths
            FROM figures JOIN homes USING (provider_number) JOIN weights USING (zip) GROUP BY ALL
        ), beds AS (
            SELECT state, date, sum(beds_occupied) / sum(beds_total) AS bed_occupancy FROM {hospital_panels}
            WHERE level = 'state' AND beds_occupied + beds_total IS NOT NULL GROUP BY ALL HAVING sum(beds_total) > 0
        )
        SELECT region AS fips, date, state, new_cases_per_100k, bed_occupancy, resident_cases, resident_deaths
        FROM days LEFT JOIN beds USING (state, date) LEFT JOIN residents USING (region, date)""",
    )
    positivity = query(
        data_dir,
        "SELECT region AS fips, date, daily_frac_positive FROM {testing_panels}",
    )
    sorted_rows = sorted(
        expected_health_rows(data_dir), key=lambda row: (row[0], row[3])
    )
    health = pd.DataFrame(
        [(row[4], *row[6:]) for row in sorted_rows],
        columns=["fips", *result.columns[6:10]],
    )
    expected = expected.merge(positivity, how="left").merge(
        health.drop_duplicates("fips"), how="left"
    )[result.columns]
    pd.testing.assert_frame_equal(
        *(
            df.sort_values(["fips", "date"], ignore_index=True)
            for df in (result, expected)
        ),
        rtol=1e-9,
    )


def check_state_health_profiles(result, data_dir):
    population = (
        query(data_dir, "FROM {first_population} WHERE population > 0")
        .set_index("county_fips")
        .population
    )
    matched_rows = [
        (row[0], int(row[4]), *row[6:])
        for row in expected_health_rows(data_dir)
        if row[4] and int(row[4]) in population
    ]
    counties = (
        pd.DataFrame(matched_rows, columns=["state", "fips", *result.columns[1:]])
        .groupby(["state", "fips"])
        .mean()
    )
    weights = population[counties.index.get_level_values("fips")].to_numpy()
    counties["premature_deaths_per_100k"] *= 100_000 / weights
    weighted_sums, total_weights = (
        df.mul(weights, axis=0).groupby("state").sum()
        for df in (counties, counties.notna())
    )
    pd.testing.assert_frame_equal(
        result.set_index("state").sort_index(), weighted_sums / total_weights
    )


def check_stream_landed_file_ledger(result, data_dir):
    files = query(data_dir, "SELECT path, content FROM landed_files").itertuples(
        index=False
    )
    expected_metadata = {
        (path, path.split("/")[0], len(content), hashlib.sha256(content).hexdigest())
        for path, content in files
    }
    assert (
        to_row_set(result[["path", "feed", "size_bytes", "sha256"]])
        == expected_metadata
    )
    csv_counts = query(
        data_dir, "SELECT path, max(record_no) FROM {landed_csv_fields} GROUP BY path"
    )
    sheet_counts = {
        (path, len({row for row, _ in cells if row > 1}))
        for path, cells in read_landed_sheets(data_dir).items()
    }
    assert to_row_set(csv_counts) | sheet_counts <= to_row_set(
        result[["path", "records"]]
    )
    assert list(result.readable) == list(result.records.notna())
