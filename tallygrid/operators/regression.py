"""Linear models fitted from aggregated moments.

Spark aggregates each group to its sufficient statistics in a single pass, regardless of group size. Only
these statistics, one small matrix per group, are passed to Python.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    pandas_udf,
    sqrt,
)

from tallygrid.functions import ratio
from tallygrid.functions.columns import sum_columns, quoted
from tallygrid.operators.joins import attach_scalar_columns

# Features are treated as linearly dependent if their correlation matrix has an eigenvalue below this threshold.
SINGULARITY_TOLERANCE = 1e-12


def standardize(df: DataFrame, cols: Sequence[str], output_col: str) -> DataFrame:
    """Add an array of z-scores for `cols`, using the population standard deviation. Constant columns give 0."""
    stats = df.agg(
        array(*[avg(name) for name in cols]).alias("_means"),
        array(*[sqrt(expr(_covariance_sql(name, name))) for name in cols]).alias(
            "_deviations"
        ),
    )
    z_scores = [
        ratio(col(name) - col("_means")[i], col("_deviations")[i])
        for i, name in enumerate(cols)
    ]
    scaled = attach_scalar_columns(df, stats).withColumn(
        output_col, array(*[coalesce(z, lit(0.0)) for z in z_scores])
    )
    return scaled.drop("_means", "_deviations")


def compute_moments(
    df: DataFrame, group_cols: Sequence[str], cols: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return each group's row count (`rows`), and the `means` and population `covariances` of non-null columns."""
    matrix_rows = [", ".join(_covariance_sql(a, b) for b in cols) for a in cols]
    return df.groupBy(*group_cols).agg(
        count("*").alias("rows"),
        array(*[avg(name) for name in cols]).alias("means"),
        array(*[expr(f"array({row})") for row in matrix_rows]).alias("covariances"),
        *[agg.alias(name) for name, agg in extra_aggs.items()],
    )


def fit_least_squares(
    df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    target: str,
    ridge: float = 0.0,
    **extra_aggs: Column,
) -> DataFrame:
    """Fit a linear regression per group, returning `rows`, `intercept`, `slopes`, `r_squared` and any `extra_aggs`.

    `ridge` is the L2 penalty on the slopes, expressed as an equivalent number of rows. Without it, a group with
    no unique solution gets nulls. `r_squared` is null for a constant target.
    """

    @pandas_udf("intercept double, slopes array<double>, r_squared double")
    def solve(
        counts: pd.Series, means: pd.Series, covariances: pd.Series
    ) -> pd.DataFrame:
        fits = [
            _solve_normal_equations(mean, np.stack(matrix), ridge / max(n, 1))
            for n, mean, matrix in zip(counts, means, covariances)
        ]
        return pd.DataFrame(fits, columns=["intercept", "slopes", "r_squared"])

    moments = compute_moments(df, group_cols, [*features, target], **extra_aggs)
    return moments.withColumn("fit", solve("rows", "means", "covariances")).select(
        *group_cols, "rows", *extra_aggs, "fit.*"
    )


def predict_linear(features: Sequence[str]) -> Column:
    """Return the predicted value for rows that include their model's `intercept` and `slopes` columns."""
    return col("intercept") + sum_columns(
        col("slopes")[i] * col(name) for i, name in enumerate(features)
    )


def _covariance_sql(a: str, b: str) -> str:
    """Return covariance SQL that is exactly 0 for a constant column, avoiding rounding error from merging partial sums.

    The column names are sorted so that Spark computes each pair once for both halves of a symmetric matrix.
    """
    a, b = sorted(map(quoted, (a, b)))
    return f"if(min({a}) = max({a}) OR min({b}) = max({b}), 0, covar_pop({a}, {b}))"


def _solve_normal_equations(
    means: np.ndarray, covariances: np.ndarray, penalty: float
) -> tuple:
    """Solve the normal equations on the correlation scale, where they are best conditioned."""
    if not np.isfinite(covariances).all():
        return None, None, None
    cov_xx = covariances[:-1, :-1]
    cov_xy = covariances[:-1, -1]
    var_y = covariances[-1, -1]
    scale = np.where(np.diag(cov_xx) > 0, np.sqrt(np.diag(cov_xx)), 1.0)
    penalized_corr = cov_xx / np.outer(scale, scale) + penalty * np.eye(len(scale))
    if np.linalg.eigvalsh(penalized_corr)[0] < SINGULARITY_TOLERANCE and not penalty:
        return None, None, None
    slopes = np.linalg.solve(penalized_corr, cov_xy / scale) / scale
    explained_var = 2 * slopes @ cov_xy - slopes @ cov_xx @ slopes
    return (
        means[-1] - slopes @ means[:-1],
        slopes,
        explained_var / var_y if var_y > 0 else None,
    )
