"""Reference implementations, using dense matrices and plain loops, for jobs that solve sparse or distributed systems.

As in `brute_force`, each check takes a job's result and its input directory.
"""

import math
import re
import unicodedata
from collections import defaultdict
from functools import cache

import numpy as np
import pandas as pd
from numpy.testing import assert_allclose

from tallygrid.sources.schemas import MOBILITY_MEASURES
from tests.brute_force import edit_distance, query, to_row_set


def random_walk_posterior(
    observed: np.ndarray, step_var: float, noise_var: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior means and variances of a random walk by inverting its full precision matrix."""
    diff_matrix = np.diff(np.eye(len(observed)), axis=0)
    covariance = np.linalg.inv(
        diff_matrix.T @ diff_matrix / step_var
        + np.diag(~np.isnan(observed) / noise_var)
    )
    return covariance @ np.nan_to_num(observed) / noise_var, np.diag(covariance)


def random_walk_log_likelihood(
    series: list[np.ndarray], step_var: float, noise_var: float
) -> float:
    """Return twice the log-likelihood, up to a constant, of the differences between consecutive observations."""
    total = 0.0
    for observed in series:
        days = np.flatnonzero(~np.isnan(observed))
        diff_matrix = np.diff(np.eye(len(days)), axis=0)
        covariance = (
            step_var * np.diag(np.diff(days)) + noise_var * diff_matrix @ diff_matrix.T
        )
        differences = np.diff(observed[days])
        total -= np.linalg.slogdet(covariance)[1] + differences @ np.linalg.solve(
            covariance, differences
        )
    return total


def assert_variances_maximize_likelihood(
    series: list[np.ndarray], step_var: float, noise_var: float
) -> None:
    perturbed = [
        (step_var * a, noise_var * b)
        for a, b in [(1.0005, 1), (0.9995, 1), (1, 1.0005), (1, 0.9995)]
    ]
    assert random_walk_log_likelihood(series, step_var, noise_var) > max(
        random_walk_log_likelihood(series, *pair) for pair in perturbed
    )


def check_mobility_tail_nowcast(result, data_dir):
    panel = query(
        data_dir, "SELECT * FROM {mobility_panels} WHERE level = 'county'"
    ).set_index(["region", "date"])
    days = pd.date_range("2020-02-15", "2020-07-31").date
    observed = (
        panel[list(MOBILITY_MEASURES)]
        .mean(axis=1)
        .dropna()
        .unstack()
        .sort_index()
        .reindex(columns=days)
    )
    actual = result.pivot(index="fips", columns="date")
    assert list(actual.index) == list(observed.index) and list(
        actual.observed.columns
    ) == list(days)
    assert_allclose(actual.observed, observed, atol=1e-9)

    [(step_var, noise_var)] = to_row_set(
        result[["step_variance", "noise_variance"]].drop_duplicates()
    )
    assert_variances_maximize_likelihood(list(observed.values), step_var, noise_var)
    expected = np.array(
        [
            random_walk_posterior(series, step_var, noise_var)
            for series in observed.values
        ]
    )
    assert_allclose(
        np.stack([actual.estimate, actual.variance], axis=1),
        expected,
        rtol=1e-7,
        atol=1e-7,
    )


def solve_daily_disaggregation(periods: list[range], means: np.ndarray) -> np.ndarray:
    """Return daily values that minimize squared first differences subject to the period means, using the full KKT system."""
    days = np.arange(periods[0].start, periods[-1].stop)
    diff_matrix = np.diff(np.eye(len(days)), axis=0)
    constraints = np.array([np.isin(days, period) / len(period) for period in periods])
    kkt_matrix = np.block(
        [
            [diff_matrix.T @ diff_matrix, constraints.T],
            [constraints, np.zeros((len(periods), len(periods)))],
        ]
    )
    rhs = np.vstack([np.zeros((len(days), means.shape[1])), means - means[0]])
    return means[0] + np.linalg.solve(kkt_matrix, rhs)[: len(days)]


def check_employment_daily_disaggregation(result, data_dir):
    measures = ["labor_force", "employed", "unemployed", "unemp_rate"]
    accepted_sql = "SELECT *, last_day(month) AS last FROM {employment_report_ingest} WHERE status = 'accepted'"
    records = query(data_dir, f"{accepted_sql} AND year(month) >= 2020 ORDER BY month")
    actual = dict(iter(result.sort_values("date").groupby("fips")))
    assert actual.keys() == set(records.fips)
    for fips, months in records.groupby("fips"):
        periods = [
            range(first.toordinal(), last.toordinal() + 1)
            for first, last in zip(months.month, months["last"])
        ]
        days = [date.toordinal() for date in actual[fips].date]
        assert days == list(range(periods[0].start, periods[-1].stop))
        assert list(actual[fips].reported) == [
            any(day in period for period in periods) for day in days
        ]
        assert_allclose(
            actual[fips][measures],
            solve_daily_disaggregation(periods, months[measures].to_numpy(float)),
            1e-9,
            1e-6,
        )


def check_housing_matrix_completion(result, data_dir):
    cells = query(
        data_dir,
        "SELECT * FROM {county_housing_months} SEMI JOIN county_codes USING (fips)",
    )
    counties = sorted(query(data_dir, "SELECT fips FROM county_codes").fips)
    month_numbers = pd.to_datetime(result.month_end).dt.month
    assert (
        result.held_out
        == (result.observed.notna() & ((result.fips + month_numbers) % 7 == 0))
    ).all()
    assert set(result.measure) == {"rent_index", "home_value"}
    for measure, measure_df in result.groupby("measure"):
        actual = measure_df.pivot(
            index="fips",
            columns="month_end",
            values=["observed", "estimate", "held_out"],
        ).astype(float)
        expected = cells.pivot(index="fips", columns="month_end", values=measure)
        assert list(actual.index) == counties and actual.estimate.shape[1] == 18
        assert_allclose(
            actual.observed,
            expected.reindex(index=counties, columns=actual.observed.columns),
        )
        assert np.linalg.matrix_rank(np.log(actual.estimate), rtol=1e-10) <= 5

        held_out = actual.observed.where(actual.held_out == 1)
        month_means = actual.observed.where(actual.held_out == 0).mean()
        assert (
            np.nanmean(abs(held_out - actual.estimate))
            < np.nanmean(abs(held_out - month_means)) / 5
        )


def min_assignment_cost(options: list[dict], unmatched_cost: int) -> int:
    """Return the minimum cost of assigning each source a distinct target, or none, by exhaustive search.

    `options` holds one mapping of target to cost per source.
    """

    @cache
    def min_cost_from(source_index: int, assigned: frozenset) -> int:
        if source_index == len(options):
            return 0
        remaining_targets = {
            target for costs in options[source_index + 1 :] for target in costs
        }
        choices = [(unmatched_cost, assigned)] + [
            (cost, assigned | {t})
            for t, cost in options[source_index].items()
            if t not in assigned
        ]
        return min(
            cost + min_cost_from(source_index + 1, next_assigned & remaining_targets)
            for cost, next_assigned in choices
        )

    return min_cost_from(0, frozenset())


def find_connected_components(options: list[dict]) -> list[list[dict]]:
    components = []
    for costs in options:
        overlapping = [
            component
            for component in components
            if any(costs.keys() & other.keys() for other in component)
        ]
        merged = [other for component in overlapping for other in component]
        components = [
            *(component for component in components if component not in overlapping),
            [*merged, costs],
        ]
    return components


def check_place_county_assignment(result, data_dir):
    def normalize(name: str) -> str:
        return re.sub(
            "[^a-z0-9]",
            "",
            re.sub(
                "county|parish|borough", "", unicodedata.normalize("NFKD", name).lower()
            ),
        )

    places = query(
        data_dir,
        """SELECT DISTINCT sub_region_1, sub_region_2
        FROM mobility_reports JOIN state_codes ON state_name = sub_region_1
        WHERE country_region_code = 'US' AND sub_region_2 IS NOT NULL""",
    )
    assert (
        to_row_set(result[list(places)]) == to_row_set(places)
        and result.fips.dropna().is_unique
    )
    county_names = defaultdict(dict)
    for row in query(
        data_dir, "FROM county_codes JOIN state_codes ON state = abbreviation"
    ).itertuples():
        county_names[row.state_name][row.fips] = normalize(row.county_name)
    for state, state_df in result.groupby("sub_region_1"):
        names = map(normalize, state_df.sub_region_2)
        distances = [
            {
                fips: edit_distance(name, other)
                for fips, other in county_names[state].items()
            }
            for name in names
        ]
        options = [
            {fips: distance for fips, distance in costs.items() if distance <= 2}
            for costs in distances
        ]
        assert list(state_df.candidates) == list(map(len, options))
        assert list(state_df.distance.fillna(3)) == [
            costs.get(fips, 3) for costs, fips in zip(options, state_df.fips)
        ]
        assert (state_df.distance.isna() == state_df.fips.isna()).all()
        min_cost = sum(
            min_assignment_cost(component, 3)
            for component in find_connected_components(options)
        )
        assert (
            set(state_df.state_cost)
            == {state_df.distance.fillna(3).sum()}
            == {min_cost}
        )


def partial_log_likelihood(spells: list[tuple], coefficients: np.ndarray) -> float:
    """Return the Breslow partial log-likelihood of spells given as (start, end, event, *covariates)."""
    scored = [
        (start, end, event, float(np.dot(covariates, coefficients)))
        for start, end, event, *covariates in spells
    ]

    @cache
    def total_hazard(date) -> float:
        return sum(
            math.exp(score) for start, end, _, score in scored if start < date <= end
        )

    return sum(
        score - math.log(total_hazard(end)) for _, end, event, score in scored if event
    )


def assert_coefficients_maximize_likelihood(
    spells: list[tuple], coefficients: np.ndarray
) -> None:
    perturbations = 1e-5 * np.vstack(
        [np.eye(len(coefficients)), -np.eye(len(coefficients))]
    )
    assert partial_log_likelihood(spells, coefficients) > max(
        partial_log_likelihood(spells, coefficients + p) for p in perturbations
    )


def check_facility_first_case_survival(result, data_dir):
    curve = query(data_dir, "FROM {case_free_curve} ORDER BY week_ending")
    pd.testing.assert_frame_equal(
        result.sort_values("week_ending", ignore_index=True)[list(curve)],
        curve,
        rtol=1e-12,
    )
    [hazard_ratios] = to_row_set(
        result[["beds_ratio", "occupancy_ratio", "shortage_ratio"]].drop_duplicates()
    )
    assert_coefficients_maximize_likelihood(
        list(query(data_dir, "FROM {case_free_spells}").itertuples(False)),
        np.log(hazard_ratios),
    )


def assert_rank_one(cells: pd.DataFrame, row: str, column: str, value: str) -> None:
    """Assert that every value is a row factor times a column factor, deriving the factors along a spanning forest."""
    adjacency, log_factors = defaultdict(list), {}
    for row_key, column_key, log_value in zip(
        cells[row], cells[column], np.log(cells[value])
    ):
        adjacency[row, row_key].append(((column, column_key), log_value))
        adjacency[column, column_key].append(((row, row_key), log_value))
    for root in adjacency:
        stack = [] if root in log_factors else [(root, 0.0)]
        while stack:
            node, log_factor = stack.pop()
            if node not in log_factors:
                stack += [
                    (neighbor, log_value - log_factor)
                    for neighbor, log_value in adjacency[node]
                ]
            assert abs(log_factors.setdefault(node, log_factor) - log_factor) < 1e-8


def check_weighted_crosswalk(result, data_dir):
    pairs = query(
        data_dir,
        """SELECT DISTINCT zip, fips, population FROM zip_counties JOIN {first_population} ON fips = county_fips
        WHERE population > 0""",
    )
    assert to_row_set(result[list(pairs)]) == to_row_set(pairs)
    assert_rank_one(result, "zip", "fips", "residents")
    zip_residents = result.groupby("zip").residents.transform("sum")
    assert_allclose(zip_residents, result.zip_total, rtol=0.005)
    assert_allclose(
        result.groupby("fips").residents.transform("sum"), result.population, rtol=1e-9
    )
    assert_allclose(result.zip_share * zip_residents, result.residents, rtol=1e-9)
    assert_allclose(
        result.county_share * result.population, result.residents, rtol=1e-9
    )
