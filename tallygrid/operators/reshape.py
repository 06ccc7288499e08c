"""Projections, filters and reshaping. Only `sort_panel`, `repartition_full_width` and `repartition_by_size` shuffle."""

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct, trim

from tallygrid.functions import parse_date
from tallygrid.functions.columns import all_of, quoted
from tallygrid.session import (
    get_shuffle_partitions,
    estimate_task_count,
    get_max_unbuffered_partitions,
)
from tallygrid.sources.files import has_large_row_groups, estimate_weighted_bytes


def conform(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select, drop and rename columns. All three arguments refer to the input column names."""
    selected_cols = [
        name for name in (df.columns if keep is None else keep) if name not in drop
    ]
    return df.select(*map(quoted, selected_cols)).toDF(
        *[(rename or {}).get(name, name) for name in selected_cols]
    )


def select_periods(
    df: DataFrame, id_cols: Sequence[str], prefix: str | tuple[str, ...]
) -> DataFrame:
    """Select the ID columns and the period columns starting with `prefix`, so the rest are pruned from the scan."""
    period_cols = [
        name for name in df.columns if name.startswith(prefix) and name not in id_cols
    ]
    return conform(df, keep=[*id_cols, *period_cols])


def filter_entities(
    df: DataFrame,
    col: str,
    include: Iterable | None = None,
    exclude: Iterable = (),
    above: int | None = None,
) -> DataFrame:
    """Filter rows by key. A null key passes `exclude`, but not `include` or `above`."""
    key = F.col(col)
    conditions = [~key.eqNullSafe(value) for value in exclude]
    if include is not None:
        conditions.append(key.isin(list(include)))
    if above is not None:
        conditions.append(key > above)
    return df.filter(all_of(conditions))


def has_prefix(col: str, prefix: str) -> Column:
    """Return whether the trimmed string in `col` starts with `prefix`."""
    return trim(col).startswith(prefix)


def filter_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Keep rows where the trimmed string in `col` starts with `prefix`."""
    return df.filter(has_prefix(col, prefix))


def since(df: DataFrame, date: str, start: dt.date | None = None) -> DataFrame:
    """Keep rows dated on or after `start`, or all rows if `start` is None."""
    return df if start is None else df.filter(F.col(date) >= lit(start))


def require_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `cols`. Unlike `dropna`, this filter is pushed down to the file scan."""
    return df.filter(all_of(F.col(name).isNotNull() for name in cols))


def at_depth(path_cols: Sequence[str], depth: int) -> Column:
    """Return whether exactly the first `depth` columns of a hierarchy path, such as (state, county), are non-null."""
    return all_of(
        F.col(name).isNotNull() if i < depth else F.col(name).isNull()
        for i, name in enumerate(path_cols)
    )


def split_by_depth(df: DataFrame, path_cols: Sequence[str]) -> list[DataFrame]:
    """Split a feed by hierarchy level, top level first. Rows with a null above a non-null level are dropped."""
    return [
        df.filter(at_depth(path_cols, depth)) for depth in range(len(path_cols) + 1)
    ]


def split_total(
    df: DataFrame, col: str, total: str = "US"
) -> tuple[DataFrame, DataFrame]:
    """Split into published total rows and detail rows. Rows with a null key count as detail rows."""
    is_total = F.col(col).eqNullSafe(total)
    return df.filter(is_total), df.filter(~is_total)


def drop_description_rows(df: DataFrame, date: str, fmt: str) -> DataFrame:
    """Parse the string column `date` and drop rows without a valid date, such as column descriptions."""
    return require_values(
        with_columns_no_pushdown(df, {date: parse_date(date, fmt, strict=False)}),
        [date],
    )


def melt(
    df: DataFrame, id_cols: Sequence[str], var_name: str, value_name: str
) -> DataFrame:
    """Unpivot all non-ID columns from wide to long format, keeping null values."""
    return df.unpivot([quoted(name) for name in id_cols], None, var_name, value_name)


def stack(
    df: DataFrame, id_cols: Sequence[str], var_name: str, value_name: str
) -> DataFrame:
    """Unpivot all non-ID columns from wide to long format, dropping null values."""
    return require_values(melt(df, id_cols, var_name, value_name), [value_name])


def sort_panel(df: DataFrame, date: str, keys: Sequence[str] = ()) -> DataFrame:
    """Sort by date and then by key. This is a full shuffle, so use it only when writing."""
    return df.orderBy(date, *keys)


def union_panels(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown for expensive expressions that are filtered on.

    Spark pushes a filter below a projection by inlining the expression at every reference.
    Producing the columns from a single-row generator ensures they are evaluated once per row.
    """
    passthrough_cols = [quoted(name) for name in df.columns if name not in columns]
    computed = struct(*[value.alias(name) for name, value in columns.items()])
    return df.select(*passthrough_cols, inline(array(computed)))


def repartition_full_width(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key across all shuffle partitions, before a step that is expensive relative to its input size.

    Adaptive query execution (AQE) sizes tasks by input bytes, and would give such a step too few tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def repartition_by_size(
    df: DataFrame, *keys: str, growth: int = 1, from_scan: bool = True
) -> DataFrame:
    """Repartition a stored table by key into partitions of bounded size, for steps that keep nearly all its rows.

    Aggregating such rows directly from a scan would hold a whole file split in memory, with almost no map-side
    reduction. Aggregations and windows that include `keys`, and joins on them, need no further shuffle. `growth`
    multiplies the partition count, for rows that are exploded downstream.

    A scan cannot split a row group, and would buffer all of it when shuffling to many partitions. Large row groups
    are therefore first streamed through a shuffle with few partitions, which AQE reads in splits of bounded size.
    Pass `from_scan=False` to skip this for input that has already been repartitioned.
    """
    num_partitions = estimate_task_count(
        df.sparkSession, growth * estimate_weighted_bytes(df)
    )
    max_unbuffered = get_max_unbuffered_partitions(df.sparkSession)
    if from_scan and num_partitions > max_unbuffered > 1 and has_large_row_groups(df):
        df = df.hint("rebalance", max_unbuffered, *map(F.col, keys))
    return df.repartition(num_partitions, *keys)
