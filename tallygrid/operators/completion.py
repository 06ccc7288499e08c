"""Low-rank completion of an entity-by-period matrix using alternating least squares.

Each cell is modeled as its period's level plus the dot product of the entity and period factors. There may be any
number of entities but only a few periods, so the two half-steps are distributed differently:

- Given the period factors, each task solves for its entities' factors. These are never stored or shuffled.
- The task accumulates them into each period's normal equations. Spark sums those into one small system per period.

An entity with few observed cells has uncertain factors. Adding their covariance to the equations, as in probabilistic
PCA, keeps such entities from distorting the period factors and sets the ridge penalty without any tuning.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallygrid.operators.sparse_rows import iter_dense_blocks, sum_over_blocks

MAX_PASSES = 50

# Fitting stops when the relative change in residual variance between passes falls below this threshold.
CONVERGENCE_TOLERANCE = 0.01

# Minimum residual variance, as a fraction of the cells' mean square. Keeps the system solvable for noise-free data.
_NOISE_FLOOR = 1e-12


class LowRankModel(NamedTuple):
    """A factor model whose completed matrix has rank at most the number of factors plus one."""

    levels: np.ndarray  # shape (periods,)
    factors: (
        np.ndarray
    )  # shape (periods, factors), scaled so that entity factors have mean 0 and variance 1
    noise_variance: float

    def solve_entities(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's factors and their covariance. NaN marks missing values; all-NaN rows get zero factors."""
        is_observed = ~np.isnan(values)
        gram = np.tensordot(
            is_observed, self.factors[:, :, None] * self.factors[:, None, :], 1
        )
        inverse = np.linalg.inv(
            gram + self.noise_variance * np.eye(self.factors.shape[1])
        )
        entity_factors = np.einsum(
            "ijk,ik->ij", inverse, np.nan_to_num(values - self.levels) @ self.factors
        )
        return entity_factors, self.noise_variance * inverse

    def complete(self, df: DataFrame) -> DataFrame:
        """Replace the nullable `cells` column with `estimates` for all periods."""

        def estimate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for labels, values in iter_dense_blocks(batches, range(len(self.levels))):
                estimates = (
                    self.levels + self.solve_entities(values)[0] @ self.factors.T
                )
                yield labels.append_column("estimates", pa.array(list(estimates)))

        return df.mapInArrow(
            estimate, f"{df.drop('cells').schema.toDDL()}, estimates array<double>"
        )


def fit_low_rank(
    df: DataFrame, num_periods: int, num_factors: int, max_passes: int = MAX_PASSES
) -> LowRankModel | None:
    """Deterministically fit a model to all `cells`, or return None if there are none. Periods are zero-indexed.

    A period without cells is interpolated between its neighbors or, at either end, copied from the nearest one.
    """
    model, variance_floor = _initialize_model(df, num_periods, num_factors)
    for _ in range(max_passes if model else 0):
        previous = model
        model = _solve_periods(
            _build_normal_equations(df, model), model.levels, variance_floor
        )
        if (
            abs(model.noise_variance / previous.noise_variance - 1)
            < CONVERGENCE_TOLERANCE
        ):
            break
    return model


def _initialize_model(
    df: DataFrame, num_periods: int, num_factors: int
) -> tuple[LowRankModel | None, float]:
    """Return an initial model (period means and lowest-frequency cosine factors) and the residual variance floor."""

    def compute_moments(values: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.sum(~np.isnan(values), 0),
                np.nansum(values, 0),
                np.nansum(values**2, 0),
            ]
        )

    counts, sums, sum_squares = sum_over_blocks(df, range(num_periods), compute_moments)
    if not counts.any():
        return None, 0.0
    levels = sums / np.maximum(counts, 1)
    variance_floor = _NOISE_FLOOR * (sum_squares.sum() / counts.sum() or 1)
    variance = max((sum_squares - levels * sums).sum() / counts.sum(), variance_floor)
    cosine_basis = np.cos(
        np.pi
        * np.outer(np.arange(num_periods) + 0.5, np.arange(num_factors))
        / num_periods
    )
    return (
        LowRankModel(
            levels,
            np.sqrt(variance) * cosine_basis,
            max(variance / 1000, variance_floor),
        ),
        variance_floor,
    )


def _build_normal_equations(df: DataFrame, model: LowRankModel) -> np.ndarray:
    """Return, per period, the summed cross-products of the intercept, entity factors and deviations from the level.

    A final matrix holds the cross-products of the intercept and factors over all entities with at least one cell.
    """

    def sum_cross_products(values: np.ndarray) -> np.ndarray:
        entity_factors, covariance = model.solve_entities(values)
        design = np.column_stack([np.ones(len(values)), entity_factors])
        is_observed = ~np.isnan(values)
        products = design[:, :, None] * design[:, None, :]
        products[:, 1:, 1:] += covariance
        deviations = np.nan_to_num(values - model.levels)
        sums = np.zeros(
            (len(model.levels) + 1, design.shape[1] + 1, design.shape[1] + 1)
        )
        sums[:, :-1, :-1] = np.tensordot(
            np.column_stack([is_observed, is_observed.any(axis=1)]).T, products, 1
        )
        sums[:-1, :-1, -1] = deviations.T @ design
        sums[:-1, -1, -1] = (deviations**2).sum(axis=0)
        return sums

    return sum_over_blocks(df, range(len(model.levels)), sum_cross_products)


def _solve_periods(
    equations: np.ndarray, levels: np.ndarray, variance_floor: float
) -> LowRankModel:
    """Solve the normal equations of each observed period, then rescale to keep the entity factors standardized."""
    observed_periods = np.flatnonzero(equations[:-1, 0, 0])
    systems = equations[observed_periods]
    moments = equations[-1, :-1, :-1] / equations[-1, 0, 0]
    coefs = np.linalg.solve(systems[:, :-1, :-1], systems[:, :-1, -1:])[:, :, 0]
    residual_variance = (
        systems[:, -1, -1].sum() - (coefs * systems[:, :-1, -1]).sum()
    ) / systems[:, 0, 0].sum()
    standardized = coefs @ np.linalg.cholesky(moments)
    standardized[:, 0] += levels[observed_periods]
    params = np.column_stack(
        [
            np.interp(np.arange(len(levels)), observed_periods, column)
            for column in standardized.T
        ]
    )
    return LowRankModel(
        params[:, 0], params[:, 1:], max(residual_variance, variance_floor)
    )
