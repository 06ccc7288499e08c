"""Tests for survival curves against hand-computed values, and the Cox fit against a brute-force likelihood."""

import itertools

import numpy as np
import pytest

from tallygrid.operators.survival import fit_cox
from tallygrid.plans.care.survival import facility_first_case_survival
from tests.dense_solutions import (
    assert_coefficients_maximize_likelihood,
    partial_log_likelihood,
)
from tests.examples.feeds import march, add_row_numbers
from tests.support import frame, rows, write_rows

SCHEMA = "start int, end int, event boolean, size double, flag double"


def test_cox_fit_maximizes_likelihood_with_delayed_entry_and_ties(spark):
    rng, spells = np.random.default_rng(0), []
    for _ in range(800):
        start = int(rng.integers(8))
        size = rng.normal(1e4, 50)
        flag = float(rng.random() < 0.1)
        event = bool(rng.random() < 0.08 * np.exp((size - 1e4) / 100 + 1.5 * flag))
        spells.append((start, start + int(rng.choice([1, 1, 1, 3])), event, size, flag))
    fit = fit_cox(frame(spark, SCHEMA, spells).repartition(3), ["size", "flag"])
    assert_coefficients_maximize_likelihood(spells, fit.coefficients)
    assert (np.abs(fit.coefficients - [0.01, 1.5]) < 3 * fit.standard_errors).all()

    def compute_second_difference(a: np.ndarray, b: np.ndarray) -> float:
        signs = itertools.product([1, -1], repeat=2)
        return sum(
            i * j * partial_log_likelihood(spells, fit.coefficients + i * a + j * b)
            for i, j in signs
        )

    steps = np.diag(fit.standard_errors / 100)
    information_matrix = np.array(
        [
            [-compute_second_difference(a, b) / (4 * a.sum() * b.sum()) for a in steps]
            for b in steps
        ]
    )
    assert fit.standard_errors == pytest.approx(
        np.sqrt(np.diag(np.linalg.inv(information_matrix))), rel=1e-3
    )


@pytest.mark.parametrize(
    "spells",
    [
        [(0, 1, False, n, n % 2) for n in range(6)],
        [(0, 1, n % 3 == 0, n, 2 * n) for n in range(6)],
        [(0, 1, n in (1, 2), n % 4, float(n < 4)) for n in range(8)],
    ],
    ids=["no event", "dependent factors", "a factor that separates"],
)
def test_cox_fit_returns_none_without_unique_finite_optimum(spark, spells):
    assert fit_cox(frame(spark, SCHEMA, spells), ["size", "flag"]) is None


def test_facilities_are_at_risk_only_between_reports(spark, tmp_path):
    totals = {
        "early case": [(1, 0), (8, 2), (15, 0), (22, 0)],
        "silent": [(1, 0), (8, None), (22, 1)],
        "corrected": [(1, 0), (8, 5), (8, 0), (15, 0)],
        "late": [(15, 0), (22, 0)],
        "never free": [(1, 3), (8, 4)],
    }
    columns = (
        "provider_number",
        "week_ending",
        "residents_total_confirmed",
        "all_beds",
        "occupied_beds",
    )
    reports = [
        dict(zip(columns, (facility, march(day), total, 9, 5)))
        for facility in totals
        for day, total in totals[facility]
    ]
    write_rows(tmp_path, "facility_reports", add_row_numbers("report_no", reports))
    assert rows(facility_first_case_survival(spark, tmp_path)) == [
        (march(day), at_risk, cases, pytest.approx(survival_prob), None, None, None)
        for day, at_risk, cases, survival_prob in [
            (8, 3, 1, 2 / 3),
            (15, 2, 0, 2 / 3),
            (22, 2, 1, 1 / 3),
        ]
    ]
