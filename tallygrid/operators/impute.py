"""Impute missing values from a constant, the entity's mean, or the parent level."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit

from tallygrid.operators.joins import (
    SERIES_PER_SHARD,
    attach_scalar_columns,
    attach_dimension,
    join_skewed,
)


def fill_constant(df: DataFrame, cols: Sequence[str], value: object = 0) -> DataFrame:
    """Replace nulls with a constant."""
    return df.withColumns({name: coalesce(name, lit(value)) for name in cols})


def fill_group_mean(
    df: DataFrame, keys: Sequence[str], col: str, default: float = 0
) -> DataFrame:
    """Replace nulls with the entity's mean, or with `default` if all of its values are null."""
    group_mean = avg(col).over(Window.partitionBy(*keys))
    return df.withColumn(col, coalesce(col, group_mean, lit(default)))


def fill_from_parent(
    df: DataFrame, parent: DataFrame, cols: Sequence[str], on: Sequence[str] = ()
) -> DataFrame:
    """Replace nulls with values from the `parent` row that matches `on`, or from its only row if `on` is empty."""
    fallback = parent.select(
        *on, *[F.col(name).alias(f"_parent_{name}") for name in cols]
    )
    joined = (
        attach_dimension(df, fallback, on)
        if on
        else attach_scalar_columns(df, fallback)
    )
    return joined.withColumns(
        {name: coalesce(name, f"_parent_{name}") for name in cols}
    ).select(*df.columns)


def push_down_rates(
    parent: DataFrame,
    children: DataFrame,
    on: str,
    rate_cols: Sequence[str],
    date_col: str,
) -> DataFrame:
    """Copy a parent's daily rates to each of its children, for feeds that only report at the parent level."""
    return join_skewed(
        children,
        parent.select(on, date_col, *rate_cols),
        [on],
        rows_per_shard=SERIES_PER_SHARD,
    )
