"""Exact ranks, running totals and quantiles within groups of any size.

A plain window function sorts an entire group in one task. Here, a few rows sampled by hash serve as boundaries
that split the sort order into slices. Each slice is sorted independently and offset by the totals of the
preceding slices. The boundaries only affect how work is distributed, never the result.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallygrid.functions.columns import ColumnOrName, quoted
from tallygrid.operators.joins import join_null_safe, join_skewed
from tallygrid.session import get_shuffle_partitions
from tallygrid.workspace import stage

# Average rows per slice, for tables with one row per entity and day, and one row per entity, respectively.
ROWS_PER_SLICE = 250_000
ENTITIES_PER_SLICE = 1_000

# Caps the number of slice boundaries and slice totals, both of which are sent to every task.
MAX_CUTS = 30_000

ROWS_PER_RANGE = 1_000_000


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_cols: Sequence[str],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add the inclusive running total `<weight>_so_far` and group total `<weight>_total` for each non-null weight.

    `order_cols` sort ascending and must uniquely identify a row within its group. With no `group_cols`, the
    whole table is one group. `df` is shuffled once but read up to three times, so it must be deterministic.
    """
    slice_spec = _choose_slice_boundaries(
        df.select(*group_cols, *order_cols), group_cols, rows_per_slice
    )
    slice_window = Window.partitionBy(*group_cols, "_slice").orderBy(*order_cols)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_totals = df.withColumn(
        "_slice", slice_spec.number if slice_spec else lit(0)
    ).withColumns(
        {f"{name}_so_far": F.sum(name).over(running_window) for name in weight_cols}
        | {f"{name}_total": F.sum(name).over(full_window) for name in weight_cols}
    )
    if not slice_spec:
        return local_totals.drop("_slice")

    offsets = _compute_slice_offsets(
        df.filter(slice_spec.applies).withColumn("_slice", slice_spec.number),
        group_cols,
        weight_cols,
    )
    joined = join_null_safe(
        local_totals, broadcast(offsets), [*group_cols, "_slice"], "left"
    )
    adjusted_cols = {}
    for name in weight_cols:
        adjusted_cols[f"{name}_so_far"] = col(f"{name}_so_far") + coalesce(
            f"_before.{name}", lit(0)
        )
        adjusted_cols[f"{name}_total"] = coalesce(f"_all.{name}", f"{name}_total")
    return joined.withColumns(adjusted_cols).drop("_slice", "_before", "_all")


class _SliceSpec(NamedTuple):
    applies: Column  # whether the row's group is split into slices
    number: Column  # the row's slice index; 0 if its group is not split


def _choose_slice_boundaries(
    keys: DataFrame, group_cols: Sequence[str], rows_per_slice: int
) -> _SliceSpec | None:
    """Sample slice boundaries by key hash. Return None if the table is too small for any key to be sampled."""
    key_hash = xxhash64(*keys.columns)
    sampled = (
        keys.filter(pmod(key_hash, rows_per_slice) == 0)
        .orderBy(key_hash)
        .limit(MAX_CUTS)
    )
    group_hash = f"hash({', '.join(['0', *map(quoted, group_cols)])})"
    num_boundaries, boundaries_json, split_group_hashes = sampled.agg(
        count("*"),
        to_json(sort_array(collect_list(struct("*")))),
        collect_set(expr(group_hash)),
    ).first()
    if not num_boundaries:
        return None
    is_split = expr(f"{group_hash} IN ({', '.join(map(str, split_group_hashes))})")
    key = struct(*keys.columns).cast(keys.schema.simpleString())
    boundaries = from_json(lit(boundaries_json), ArrayType(keys.schema))
    return _SliceSpec(
        is_split,
        when(is_split, _search_sorted(key, boundaries, num_boundaries)).otherwise(0),
    )


def _search_sorted(key: Column, boundaries: Column, num_boundaries: int) -> Column:
    """Count the elements of the constant, sorted `boundaries` array that are <= `key`, using binary search."""
    strides = lit([2**power for power in reversed(range(num_boundaries.bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(boundaries, index + stride - 1) <= target, index + stride
            ).otherwise(index)

        return aggregate(strides, lit(0), advance)

    # Wrap the key in a single-element array so it is evaluated once instead of at every step.
    return transform(array(key), binary_search)[0]


def _compute_slice_offsets(
    sliced: DataFrame, group_cols: Sequence[str], weight_cols: Sequence[str]
) -> DataFrame:
    """For each slice, sum the weights over its group's preceding slices (`_before`) and all its slices (`_all`)."""
    slice_totals = sliced.groupBy(*group_cols, "_slice").agg(
        *[F.sum(name).alias(name) for name in weight_cols]
    )
    group_window = Window.partitionBy(*group_cols)
    windows = {
        "_before": group_window.orderBy("_slice").rowsBetween(
            Window.unboundedPreceding, -1
        ),
        "_all": group_window,
    }
    sums = [
        struct(
            *[F.sum(name).over(windows[alias]).alias(name) for name in weight_cols]
        ).alias(alias)
        for alias in windows
    ]
    return slice_totals.select(*group_cols, "_slice", *sums)


def add_running_total_by_range(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_col: str,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Like `add_running_totals` for a single weight, for narrow tables where a few groups hold nearly all rows.

    The data is split into evenly sized range partitions, as many as the row count requires, each sorted by its own
    task. Spark resamples the range bounds every time it runs a plan, so the partitions are staged. The number of
    partition sums is unbounded, so they are in turn accumulated with `add_running_totals`.
    """
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession), df.count() // rows_per_range + 1
    )
    partitioned = stage(
        df.repartitionByRange(num_partitions, *group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    join_keys = ["_range", *group_cols]
    range_sums = stage(
        partitioned.groupBy(*join_keys).agg(F.sum(weight_col).alias("_sum"))
    )
    joined = join_null_safe(
        partitioned,
        add_running_totals(range_sums, group_cols, ["_range"], ["_sum"]),
        join_keys,
    )
    range_window = (
        Window.partitionBy(*join_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = (
        col("_sum_so_far") - col("_sum") + F.sum(weight_col).over(range_window)
    )
    return joined.repartitionById(num_partitions, "_range").select(
        *map(quoted, df.columns),
        running_total.alias(f"{weight_col}_so_far"),
        col("_sum_total").alias(f"{weight_col}_total"),
    )


def add_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`."""
    numbered = add_running_totals(
        df.withColumn("_row", lit(1)), group_cols, order_cols, ["_row"], rows_per_slice
    )
    return numbered.drop("_row").withColumnsRenamed(
        {"_row_so_far": "position", "_row_total": "group_size"}
    )


def assign_blocks(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], size: int
) -> DataFrame:
    """Split each sorted group evenly into blocks of at most `size` rows, adding `block` and `group_size`."""
    num_blocks_sql = f"((group_size + {size - 1}) DIV {size})"
    block = expr(
        f"CAST(position - 1 AS DECIMAL(19, 0)) * {num_blocks_sql} DIV group_size"
    )
    return (
        add_positions(df, group_cols, order_cols)
        .withColumn("block", block)
        .drop("position")
    )


def weighted_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    row_id_col: str,
    probabilities: Mapping[str, Fraction],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return each group's total weight and the lowest value whose cumulative weight share reaches each probability."""
    cumulative = add_running_totals(
        df, group_cols, [value_col, row_id_col], [weight_col], rows_per_slice
    )
    running_weight = col(f"{weight_col}_so_far")
    total_weight = col(f"{weight_col}_total")
    quantiles = [
        F.min(
            when(
                running_weight * p.denominator >= total_weight * p.numerator,
                col(value_col),
            )
        ).alias(name)
        for name, p in probabilities.items()
    ]
    return cumulative.groupBy(*group_cols).agg(
        F.sum(weight_col).alias(weight_col), *quantiles
    )


def add_mean_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    conditions: Sequence[Column],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add `ranks`: for each condition, the rank of the row's value among the group's rows that satisfy it.

    Ties get their mean rank. Equal values are aggregated first, so heavy ties add no cost.
    """
    count_cols = [f"_among_{i}" for i in range(len(conditions))]
    value_counts = df.groupBy(*group_cols, value_col).agg(
        *[count_if(cond).alias(name) for name, cond in zip(count_cols, conditions)]
    )
    ranks = array(*[col(f"{name}_so_far") - (col(name) - 1) / 2 for name in count_cols])
    ranked = add_running_totals(
        value_counts, group_cols, [value_col], count_cols, rows_per_slice
    ).select(*group_cols, value_col, ranks.alias("ranks"))
    return join_skewed(df, ranked, [*group_cols, value_col])


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, numbered by `position`.

    Spark applies the `row_number` limit within each task before the shuffle, so each task shuffles
    at most `k` rows per group, regardless of group size.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("position", position).filter(col("position") <= k)
