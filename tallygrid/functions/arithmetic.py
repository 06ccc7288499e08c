"""Null-safe arithmetic: undefined results are null rather than an error or infinity."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, covar_pop, lit, stddev_pop, try_divide, when

from tallygrid.functions.columns import ColumnOrName, sum_columns, column


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or null if either operand is null or the denominator is zero."""
    return try_divide(column(numerator), column(denominator))


def positive(value: ColumnOrName) -> Column:
    """Return the value if it is greater than zero, otherwise null."""
    return when(column(value) > 0, column(value))


def floor_at(value: ColumnOrName, lower_bound: float = 0) -> Column:
    """Clamp values to a minimum of `lower_bound`. Unlike `greatest`, this preserves nulls."""
    return when(column(value) < lower_bound, lower_bound).otherwise(column(value))


def per_capita(
    value: ColumnOrName,
    population: ColumnOrName,
    per: float = 100_000,
    default: float | None = 0.0,
) -> Column:
    """Return the rate per `per` residents, or `default` if the population is null or not positive."""
    population_col = column(population)
    return when(
        population_col > 0, float(per) * column(value) / population_col
    ).otherwise(default)


def row_mean(values: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise mean of the non-null values, or null if all are null."""
    columns = [column(value) for value in values]
    non_null_count = sum_columns(value.isNotNull().cast("int") for value in columns)
    return ratio(
        sum_columns(coalesce(value, lit(0)) for value in columns), non_null_count
    )


def total(value: ColumnOrName) -> Column:
    """Aggregate function: return the sum, treating nulls as 0. An all-null group sums to 0."""
    return coalesce(F.sum(value), lit(0))


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: return the Pearson correlation of non-null pairs, or null if either column is constant."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(has_variance, ratio(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
