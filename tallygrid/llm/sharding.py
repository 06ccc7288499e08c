"""Uniformly random shuffle of a table into shards of exact sizes, using a single exchange.

Sources are the input partitions, and targets are contiguous slot ranges within a shard.

1. The number of rows each source sends to each target is sampled from the multivariate hypergeometric distribution,
   which matches a uniform permutation of the whole table.
2. Each source permutes its rows and assigns them to targets in exactly those counts.
3. The rows are exchanged, and each target permutes the rows it receives.

Target sizes are known in advance, so slots are numbered without a second pass and there are no hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    count,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    xxhash64,
)

from tallygrid.session import get_shuffle_partitions
from tallygrid.workspace import stage_large_rows

SHARDS = 8

# Upper bound on the average compressed size of a target partition.
TARGET_BYTES = 64 << 20

# Number of low bits in `monotonically_increasing_id` that hold the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class CommunicationMatrix:
    """Row counts sent from each source to each target. The row and column sums equal the given sizes.

    The full matrix is never materialized. A source computes its own row by repeatedly bisecting the sources and
    sampling how the target capacity is split between the halves. Each draw has its own deterministic seed, so all
    tasks and task retries agree without coordination.
    """

    source_sizes: np.ndarray
    target_sizes: np.ndarray
    seed: int

    def row(self, source: int) -> np.ndarray:
        """Return the number of rows that `source` sends to each target."""
        low = 0
        high = len(self.source_sizes)
        capacity = self.target_sizes
        while high - low > 1:
            middle = (low + high) // 2
            left_counts = draw_without_replacement(
                capacity, self.source_sizes[low:middle].sum(), self._random(low, high)
            )
            low, high, capacity = (
                (low, middle, left_counts)
                if source < middle
                else (middle, high, capacity - left_counts)
            )
        return capacity

    def targets(self, source: int) -> np.ndarray:
        """Return the target of each row in `source`, by expanding its matrix `row` into target ids and permuting."""
        sorted_targets = np.repeat(
            np.arange(len(self.target_sizes), dtype=np.int32), self.row(source)
        )
        return self._random(source, source + 1).permutation(sorted_targets)

    def _random(self, low: int, high: int) -> np.random.Generator:
        return np.random.default_rng([low, high, self.seed % 2**64])


def draw_without_replacement(
    counts: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample of `size` items, given the `counts` of items per category.

    NumPy's sampler is limited to 10^9 items. Here each item is selected by a Bernoulli trial, and any surplus or
    shortfall is corrected the same way. All items are treated symmetrically, so all subsets of that size are
    equally likely.
    """
    sampled = np.zeros_like(counts)
    while shortfall := size - sampled.sum():
        pool = counts - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def shard_rows(
    df: DataFrame,
    num_shards: int = SHARDS,
    seed: int = 0,
    target_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """Assign each row a `shard` and a contiguous, zero-based `slot` in it. Shard sizes differ by at most one row.

    All permutations are equally likely, and the result is deterministic for a given seed and partitioning. Values
    are never inspected: nulls, empty and very long texts pass through unchanged, and each duplicate row gets its
    own slot. Existing `shard` and `slot` columns are replaced, and all others are preserved. With fewer rows than
    shards, the last shards are empty, and an empty table produces no rows. Each output partition is one target,
    sorted by slot.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}")
    df = df.drop("shard", "slot")
    payload_columns = [f"column_{i}" for i in range(len(df.columns))]
    # Staging fixes each row's source partition and position, so later recomputation cannot change them.
    staged = stage_large_rows(
        df.toDF(*payload_columns).withColumn("serial", monotonically_increasing_id())
    )
    source_sizes, stored_bytes = _collect_source_sizes(staged)

    targets_per_shard = -(
        -max(get_shuffle_partitions(df.sparkSession), stored_bytes // target_bytes + 1)
        // num_shards
    )
    total_rows = int(source_sizes.sum())
    target_sizes = np.concatenate(
        [
            _split_evenly(size, targets_per_shard)
            for size in _split_evenly(total_rows, num_shards)
        ]
    )
    assigned = staged.withColumn(
        "target", _assign_target(CommunicationMatrix(source_sizes, target_sizes, seed))
    )

    shuffle_window = Window.partitionBy("target").orderBy(
        xxhash64(lit(seed), "serial"), "serial"
    )
    shard = expr(f"target DIV {targets_per_shard}").cast("int")
    part = col("target") % targets_per_shard
    shard_size = total_rows // num_shards + (shard < total_rows % num_shards).cast(
        "bigint"
    )
    first_slot = part * call_function(
        "div", shard_size, lit(targets_per_shard)
    ) + least(part, shard_size % targets_per_shard)
    slot = first_slot + row_number().over(shuffle_window) - 1
    sharded = assigned.repartitionById(len(target_sizes), "target").select(
        *payload_columns, shard, slot
    )
    return sharded.toDF(*df.columns, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `shard_rows` to a new folder. Within `shard=<n>`, file name order follows slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        str(path)
    )


def _collect_source_sizes(staged: DataFrame) -> tuple[np.ndarray, int]:
    """Return the row count per source and the total bytes. Collects only one pair of numbers per written file."""
    by_source = staged.groupBy(shiftright("serial", _ROW_BITS).alias("source"))
    stats = by_source.agg(
        count("*").alias("rows"), F.max("_metadata.file_size").alias("bytes")
    ).toArrow()
    sources, row_counts, file_sizes = (column.to_numpy() for column in stats.columns)
    return np.bincount(sources, row_counts).astype(np.int64), int(file_sizes.sum())


def _split_evenly(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)


def _assign_target(matrix: CommunicationMatrix) -> Column:
    """Compute each row's target. Only `serial` and the matrix marginals (one number per task) are sent to Python."""

    @arrow_udf("int")
    def lookup_targets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_targets = lru_cache(1)(matrix.targets)
        for serials in batches:
            sources, positions = np.divmod(serials.to_numpy(), 1 << _ROW_BITS)
            targets = np.empty(len(serials), np.int32)
            for source in np.unique(sources).tolist():
                targets[sources == source] = cached_targets(source)[
                    positions[sources == source]
                ]
            yield pa.array(targets)

    return lookup_targets("serial")
