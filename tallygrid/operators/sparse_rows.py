"""Represent an entity-by-period matrix as one sparse row per entity, and as small dense blocks within a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct

from tallygrid.functions.columns import ColumnOrName, column

# Target number of cells per dense block. A block may exceed this by up to one row.
BLOCK_CELLS = 250_000


class DenseBlock(NamedTuple):
    """A block of rows: their label columns and a row-by-period matrix with NaN for missing values."""

    labels: pa.RecordBatch
    values: np.ndarray


def collect_sparse_rows(
    df: DataFrame, keys: Sequence[str], period: Column, value: ColumnOrName
) -> DataFrame:
    """Collect each entity's non-null values into a `cells` array. Expects at most one `value` per integer `period`."""
    cell = struct(
        period.cast("int").alias("period"), column(value).cast("double").alias("value")
    )
    return (
        df.filter(column(value).isNotNull())
        .groupBy(*keys)
        .agg(sort_array(collect_list(cell)).alias("cells"))
    )


def iter_dense_blocks(
    batches: Iterable[pa.RecordBatch], periods: range
) -> Iterator[DenseBlock]:
    """Yield `collect_sparse_rows` output as dense blocks of bounded size. Every period must be within `periods`."""
    rows_per_block = BLOCK_CELLS // max(len(periods), 1) + 1
    for batch in batches:
        for start in range(0, len(batch), rows_per_block):
            rows = batch.slice(start, rows_per_block)
            cells = rows["cells"].flatten()
            values = np.full((len(rows), len(periods)), np.nan)
            row_indices = np.repeat(
                np.arange(len(rows)), pc.list_value_length(rows["cells"]).fill_null(0)
            )
            values[row_indices, cells.field("period").to_numpy() - periods.start] = (
                cells.field("value").to_numpy()
            )
            yield DenseBlock(rows.drop_columns("cells"), values)


def sum_over_blocks(
    rows: DataFrame, periods: range, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-shape result of `block_fn` over all dense blocks. Spark merges the per-partition sums."""
    zero_value = block_fn(np.empty((0, len(periods))))

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (block_fn(block.values) for block in iter_dense_blocks(batches, periods)),
            zero_value,
        )
        yield pa.record_batch({"place": np.arange(sums.size), "term": sums.ravel()})

    partial_sums_df = rows.select("cells").mapInArrow(
        sum_partition, "place bigint, term double"
    )
    indices, sums = (
        partial_sums_df.groupBy("place").agg(F.sum("term")).toArrow().columns
    )
    return np.bincount(indices.to_numpy(), sums.to_numpy(), zero_value.size).reshape(
        zero_value.shape
    )


def with_columns[Rows: (pa.RecordBatch, pa.Table)](
    rows: Rows, **columns: np.ndarray | pa.Array
) -> Rows:
    """Return an Arrow record batch or table with the given columns added or replaced."""
    return type(rows).from_pydict(dict(zip(rows.column_names, rows.columns)) | columns)
