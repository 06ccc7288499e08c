"""Joins between panels, dimensions and crosswalks.

Dimensions grow with the data, so they get no broadcast hint: Spark decides from measured sizes.
Panels are never broadcast, because Spark estimates an exploded panel's size from its compact input rows.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    any_value,
    assert_true,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    format_string,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallygrid.functions.columns import all_of, quoted
from tallygrid.operators.reshape import union_panels

# Target members per shard of a skewed key, for joins that give each member one narrow row or a whole series.
ROWS_PER_SHARD = 1_000_000
SERIES_PER_SHARD = 5_000

# Cap the number of salted keys to bound their broadcast. Any remaining key holds under 0.01% of the rows.
MAX_SPLIT_KEYS = 10_000


def left_join_measures(
    base: DataFrame, others: Iterable[DataFrame], on: Sequence[str]
) -> DataFrame:
    """Left join other panels to `base`. They add no rows, and their columns are null for unmatched keys."""
    return reduce(
        lambda joined, other: joined.join(other.hint("merge"), list(on), "left"),
        others,
        base,
    )


def require_dimension(df: DataFrame, dim: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join a dimension, dropping unmatched entities.

    Spark estimates an array as a single value, so it could broadcast a large table of whole series. If one side has
    array columns, this forces a shuffle hash join with the other side as the build side.
    """
    if _has_array_columns(df):
        dim = dim.hint("shuffle_hash")
    elif _has_array_columns(dim):
        df = df.hint("shuffle_hash")
    return df.join(dim, list(on))


def _has_array_columns(df: DataFrame) -> bool:
    return any(isinstance(field.dataType, ArrayType) for field in df.schema)


def attach_dimension(df: DataFrame, dim: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join a dimension, keeping unmatched entities with nulls."""
    return df.join(dim, list(on), "left")


def outer_join_panels(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Full outer join two panels, keeping keys present in either."""
    return left.join(right, list(on), "full")


def inner_join_panels(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two panels, keeping keys present in both."""
    return left.join(right.hint("merge"), list(on))


def align_series(
    bases: Sequence[DataFrame],
    others: Sequence[DataFrame],
    keys: Sequence[str],
    date_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Full outer join `bases`, then left join `others`. Each panel must have one row per key and date.

    Chaining `outer_join_panels` and `left_join_measures` would reshuffle the widening rows after the outer join, and
    again for any per-entity step. Here each panel is shuffled once, by entity only, and the result keeps that
    partitioning. If `num_partitions` is given, a panel already partitioned by `keys` to that count is not shuffled.
    """
    on = [*keys, date_col]
    panels = {f"_panel_{i}": panel for i, panel in enumerate([*bases, *others])}
    if num_partitions:
        panels = {
            name: panel.repartition(num_partitions, *keys)
            for name, panel in panels.items()
        }
    unioned = union_panels(
        panel.select(*on, struct(*panel.drop(*on).columns).alias(name))
        for name, panel in panels.items()
    )
    by_entity = (
        unioned.repartition(num_partitions, *keys)
        if num_partitions
        else unioned.repartition(*keys)
    )
    aligned = by_entity.groupBy(*on).agg(
        *[any_value(name, True).alias(name) for name in panels]
    )
    all_bases_null = all_of(col(name).isNull() for name in list(panels)[: len(bases)])
    return aligned.filter(~all_bases_null).select(
        *on, *[f"{name}.*" for name in panels]
    )


def lookup(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    value_col: str,
    default: object = None,
) -> DataFrame:
    """Look up `value_col` in a dimension. Unmatched keys get `default`; nulls for matched keys are preserved."""
    joined = attach_dimension(
        df, dim.select(*on, value_col, lit(True).alias("_known")), on
    )
    return joined.withColumn(
        value_col, when(col("_known"), col(value_col)).otherwise(default)
    ).drop("_known")


def expand_crosswalk(
    df: DataFrame,
    crosswalk: DataFrame,
    on: str,
    on_missing: Literal["error", "drop"] = "error",
) -> DataFrame:
    """Repeat each row once per matching `crosswalk` row. Unmatched keys fail the job or are dropped, per `on_missing`."""
    if on_missing not in ("error", "drop"):
        raise ValueError(f"on_missing must be 'error' or 'drop', not {on_missing!r}")
    if on_missing == "error":
        crosswalk_keys = (
            crosswalk.select(on).distinct().withColumn("_listed", lit(True))
        )
        message = format_string(f"{on} %s is not in the crosswalk", col(on))
        key_assertion = assert_true(col("_listed").isNotNull(), message).isNull()
        df = (
            attach_dimension(df, crosswalk_keys, [on])
            .filter(key_assertion)
            .drop("_listed")
        )
    return join_skewed(crosswalk, df, [on])


def attach_scalar_columns(df: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row table to every row, using a scalar subquery.

    An empty table yields nulls, and a table with multiple rows fails the job.
    """
    constants = single_row_df.select(struct("*")).scalar()
    return (
        df.withColumn("_constants", constants)
        .select("*", "_constants.*")
        .drop("_constants")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    key_aliases = {name: f"_right_{name}" for name in on}
    join_condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_skewed(
    members: DataFrame,
    groups: DataFrame,
    on: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Perform a salted join on a skewed key, such as a state, that may hold a large share of `members`.

    The members of a hot key are hashed into shards, and only that key's `groups` rows are replicated per shard.
    Adaptive query execution cannot do this when one side is aggregated on the key. It also detects skew from
    input bytes, so it misses joins that fan out narrow rows.
    """
    hot_keys = broadcast(
        members.groupBy(*on)
        .agg(ceil(count("*") / rows_per_shard).alias("_shards"))
        .filter(col("_shards") > 1)
        .orderBy(desc("_shards"), *on)
        .limit(MAX_SPLIT_KEYS)
    )
    num_shards = coalesce("_shards", lit(1))
    salt = pmod(xxhash64(*map(quoted, members.columns)), num_shards)
    salted = join_null_safe(members, hot_keys, on, "left").withColumn("_shard", salt)
    all_salts = explode(sequence(lit(0), num_shards - 1))
    replicated = join_null_safe(groups, hot_keys, on, "left").withColumn(
        "_shard", all_salts
    )
    return (
        salted.drop("_shards")
        .join(replicated.drop("_shards"), [*on, "_shard"], how)
        .drop("_shard")
    )


def join_as_of(
    df: DataFrame,
    records: DataFrame,
    keys: Sequence[str],
    date_col: str,
    valid_from_col: str,
) -> DataFrame:
    """Left join each row to the entity's latest record whose `valid_from_col` is on or before the row's date.

    Each record is valid until the next one, so a row matches at most one record and needs no deduplication.
    """
    key_aliases = {name: f"_right_{name}" for name in keys}
    valid_until = lead(valid_from_col).over(
        Window.partitionBy(*keys).orderBy(valid_from_col)
    )
    intervals = records.withColumn("_until", valid_until).withColumnsRenamed(
        key_aliases
    )
    keys_match = all_of(col(name) == col(alias) for name, alias in key_aliases.items())
    in_interval = (col(date_col) >= col(valid_from_col)) & coalesce(
        col(date_col) < col("_until"), lit(True)
    )
    return df.join(intervals, keys_match & in_interval, "left").drop(
        "_until", *key_aliases.values()
    )
