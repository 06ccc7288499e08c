"""Aggregations and rollups. All use partial aggregation before the shuffle, so hot keys do not cause skew.

Rollups drop rows with a null group key, and the sum of an all-null group is 0.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, max_by, min_by, when

from tallygrid.functions import ratio, total
from tallygrid.functions.columns import ColumnOrName, all_of
from tallygrid.operators.joins import join_skewed
from tallygrid.operators.reshape import require_values


def keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the lowest `order`."""
    return _select_one_per_key(df, keys, order, min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by `keys`, keeping the entire row with the highest `order`, including its nulls."""
    return _select_one_per_key(df, keys, order, max_by)


def _select_one_per_key(
    df: DataFrame, keys: Sequence[str], order: str, agg_fn: Callable[[str, str], Column]
) -> DataFrame:
    """Select one row per key. Aggregating per column, not as one struct, lets Spark hash-aggregate numeric rows."""
    return df.groupBy(*keys).agg(
        *[agg_fn(name, order).alias(name) for name in df.columns if name not in keys]
    )


def entity_spans(
    df: DataFrame,
    keys: Sequence[str],
    date: str,
    first_value_cols: Sequence[str] = (),
    **aggs: Column,
) -> DataFrame:
    """Return each entity's `first_date`, `last_date`, `first_value_cols` from its earliest row, and any `aggs`."""
    return df.groupBy(*keys).agg(
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        *[min_by(name, date).alias(name) for name in first_value_cols],
        *[agg.alias(name) for name, agg in aggs.items()],
    )


def rollup_sum(
    df: DataFrame, hierarchy: Sequence[str], date: str | None, measures: Sequence[str]
) -> list[DataFrame]:
    """Sum `measures` at every level of a hierarchy such as (region, state), from grand total to finest grain.

    Each level is aggregated from the one below it, so the input is read once.
    """
    levels = []
    df = require_values(df, hierarchy)
    for depth in range(len(hierarchy), -1, -1):
        group_keys = [*hierarchy[:depth], date] if date else hierarchy[:depth]
        df = df.groupBy(*group_keys).agg(
            *[total(name).alias(name) for name in measures]
        )
        levels.insert(0, df)
    return levels


def rollup_population(
    dim: DataFrame, hierarchy: Sequence[str], weight: str = "population"
) -> list[DataFrame]:
    """Sum a dimension table's `weight` at every level, top level first, including members with no reported data."""
    return rollup_sum(dim, hierarchy, None, [weight])


def rollup_ratio(
    df: DataFrame,
    group_keys: Sequence[str],
    numerator: str,
    denominator: str,
    scale: float = 1,
    output_col: str = "ratio",
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the ratio of two sums per group, along with those sums and the sums of `sum_cols`."""
    # Order the sums as the ratio uses them, so a query on the ratio and a query on its two sums share one shuffle.
    sums = [
        total(name).alias(name)
        for name in dict.fromkeys([numerator, denominator, *sum_cols])
    ]
    return (
        require_values(df, group_keys)
        .groupBy(*group_keys)
        .agg(*sums)
        .withColumn(output_col, ratio(scale * col(numerator), denominator))
    )


def mean_by_key(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the unweighted mean of each measure per key, ignoring nulls."""
    return (
        require_values(df, keys)
        .groupBy(*keys)
        .agg(*[avg(name).alias(name) for name in measures])
    )


def weighted_mean(
    df: DataFrame,
    group_keys: Sequence[str],
    measures: Sequence[str],
    weight: str,
    require_all: bool = False,
) -> DataFrame:
    """Return each measure's weighted mean over its non-null rows, or null if their total weight is zero.

    With `require_all`, a group is dropped unless every measure has a non-null value in it.
    """
    weights = col(weight)
    means = [
        ratio(
            F.sum(weights * col(name)), F.sum(when(col(name).isNotNull(), weights))
        ).alias(name)
        for name in measures
    ]
    keep_group = (
        all_of(count(name) > 0 for name in measures) if require_all else lit(True)
    )
    aggregated_df = (
        require_values(df, group_keys)
        .groupBy(*group_keys)
        .agg(*means, keep_group.alias("_wanted"))
    )
    return aggregated_df.filter("_wanted").drop("_wanted")


def rollup_attributes(
    df: DataFrame,
    hierarchy: Sequence[str],
    weight: str,
    weighted_cols: Sequence[str],
    sum_cols: Sequence[str] = (),
    negated_cols: Sequence[str] = (),
) -> list[DataFrame]:
    """Roll up static attributes to every level of a hierarchy, top level first, followed by the member rows.

    `weighted_cols` are multiplied by `weight`, summed and divided by the weight of the whole group, so a
    null value biases the result toward 0. They are null for members with zero or null weight. `sum_cols`
    are summed, and `negated_cols` have their sign flipped at every level.
    """
    df = df.withColumns({name: 0 - col(name) for name in negated_cols})
    members = df.withColumns(
        {name: when(col(weight) != 0, col(name)) for name in weighted_cols}
    )
    weighted_df = df.withColumns(
        {name: col(name) * col(weight) for name in weighted_cols}
    )
    levels = rollup_sum(
        weighted_df, hierarchy, None, [weight, *weighted_cols, *sum_cols]
    )
    return [
        *[
            level.withColumns({name: ratio(name, weight) for name in weighted_cols})
            for level in levels
        ],
        members,
    ]


def share_of_parent(df: DataFrame, parent: str, weight: str) -> DataFrame:
    """Add `<parent>_<weight>`, the parent's total, and `<parent>_share`, the row's fraction of it."""
    parent_total = f"{parent}_{weight}"
    totals = (
        require_values(df, [parent])
        .groupBy(parent)
        .agg(total(weight).alias(parent_total))
    )
    return join_skewed(df, totals, [parent], "left").withColumn(
        f"{parent}_share", ratio(weight, parent_total)
    )


def max_per_entity(
    df: DataFrame, key: str, measures: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return each entity's maximum of every measure, which may not be its latest value, and any `aggs`."""
    max_aggs = [F.max(name).alias(name) for name in measures]
    extra_aggs = [agg.alias(name) for name, agg in aggs.items()]
    return require_values(df, [key]).groupBy(key).agg(*max_aggs, *extra_aggs)


def count_peaks_above(max_col: str, threshold: float = 0) -> Column:
    """Count the entities whose maximum exceeds `threshold`, as an aggregate over the output of `max_per_entity`."""
    return count_if(col(max_col) > threshold)


def sum_peaks(max_col: ColumnOrName) -> Column:
    """Sum the per-entity maximums, ignoring nulls, as an aggregate over the output of `max_per_entity`."""
    return total(max_col)
