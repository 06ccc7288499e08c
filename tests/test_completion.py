"""Tests for low-rank matrix completion on synthetic data."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col

from tallygrid.operators.completion import fit_low_rank
from tallygrid.operators.sparse_rows import collect_sparse_rows
from tallygrid.plans.housing.completion import impute_measure, housing_matrix_completion
from tallygrid.workspace import stage
from tests.examples.feeds import (
    make_crosswalk_table,
    home_value,
    housing,
    make_lookup_tables,
)
from tests.support import read_csv_with_pandas, day, frame, rows, write_tables


def test_recovers_low_rank_matrix_from_half_its_entries(spark):
    rng = np.random.default_rng(0)
    ground_truth = rng.normal(50, 5, 24) + rng.normal(size=(300, 3)) @ rng.normal(
        size=(3, 24)
    )
    observed_mask = rng.random(ground_truth.shape) < 0.55
    observed_mask[:, 10] = False
    records = [
        (*index, ground_truth[*index]) for index in np.argwhere(observed_mask).tolist()
    ]
    observed_df = frame(spark, "id int, period int, value double", records)
    sparse_df = stage(
        collect_sparse_rows(observed_df, ["id"], col("period"), "value").repartition(2)
    )
    actual = np.array(
        [
            estimates
            for _, estimates in rows(fit_low_rank(sparse_df, 24, 3).complete(sparse_df))
        ]
    )
    ground_truth[:, 10] = (ground_truth[:, 9] + ground_truth[:, 11]) / 2
    assert_allclose(actual, ground_truth, atol=1e-3)


def test_holdout_values_do_not_affect_estimates(spark):
    months = [day(1, 31), day(2, 29), day(3, 31)]

    def compute_estimates(holdout_value: float) -> list[float]:
        records = [
            (fips, end, fips - 3.0 + end.month) for fips in range(12) for end in months
        ]
        perturbed = [
            (fips, end, value if (fips + end.month) % 7 else holdout_value)
            for fips, end, value in records
        ]
        rents_df = frame(spark, "fips bigint, date date, rent double", perturbed)
        imputed_df = impute_measure(
            rents_df, "rent", spark.range(12).toDF("fips"), months, rank=1
        )
        return [
            estimate
            for *_, estimate in rows(imputed_df, "fips", "month_end", "estimate")
        ]

    assert compute_estimates(1e9) == pytest.approx(compute_estimates(-1.0), abs=1e-12)


def test_imputes_missing_counties_and_months_but_not_missing_measures(spark, tmp_path):
    home_values = home_value(1007, m2020_01=300.0, m2020_02=200.0, m2020_03=None)
    write_tables(
        tmp_path,
        make_lookup_tables((1007, "Elm", "AAA"), (1008, "Oak", "AAA"))
        | housing(home_values)
        | make_crosswalk_table(),
    )
    imputed_df = housing_matrix_completion(spark, tmp_path, out_dir=tmp_path)
    assert (
        rows(imputed_df, "measure", "estimate")
        == [("home_value", pytest.approx(200))] * 6 + [("rent_index", None)] * 6
    )
    [errors] = read_csv_with_pandas(tmp_path / "completion_errors").values.tolist()
    assert errors == pytest.approx(["home_value", 1, 100, np.nan], nan_ok=True)
