"""Iterative proportional fitting (IPF) of a sparse table to its row and column totals.

Alternating row and column scaling can need thousands of sweeps on chain-like data, too many to run as Spark jobs.
Instead, the pairs are partitioned into blocks of bounded size, and each task iterates locally on the rows and columns
contained entirely in its block. This is sufficient for an area (a connected component) that fits in one block. For
larger areas, the local step alternates with a distributed step that scales the rows and columns spanning blocks,
whatever their size. Block boundaries shift on every iteration, so rows and columns that spanned one are next scaled
within a block. Every step is a standard IPF scaling, so each cell remains a product of two factors and converges to
the standard solution. Convergence is fast when connected columns have nearby IDs, as county codes do.

Iteration stops for an area once its totals are met or proven infeasible.
"""

import logging
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from tallygrid.operators.graph import label_linked_areas
from tallygrid.operators.ranking import add_positions, add_running_totals
from tallygrid.operators.reshape import union_panels
from tallygrid.operators.sparse_rows import with_columns
from tallygrid.session import get_shuffle_partitions
from tallygrid.workspace import new_scratch_folder, stage

log = logging.getLogger(__name__)

TOLERANCE = 0.005
PAIRS_PER_BLOCK = 250_000

# A task stops after this many sweeps, or once its unshared rows are within this tolerance of their totals.
MAX_SWEEPS = 500
_CONVERGENCE_TOLERANCE = 1e-7

# Replaces missing or non-positive totals, so that every cell remains a product of positive factors.
_EPSILON = 1e-9

# Boundary shift per iteration, as a fraction of the block size. The golden ratio keeps boundaries from repeating.
_CUT_SHIFT = 0.618034

_AXES = ("row", "column")


class MarginFit(NamedTuple):
    """The result of `fit_margins`."""

    cells: DataFrame  # row, column, row_total, column_total, area, value
    areas: DataFrame  # area, rows (count), row_total, column_total, worst_error (maximum over rows), feasible


def fit_margins(
    pairs: DataFrame,
    row_totals: DataFrame,
    column_totals: DataFrame,
    tolerance: float = TOLERANCE,
    pairs_per_block: int = PAIRS_PER_BLOCK,
) -> MarginFit:
    """Fit a `value` for each distinct pair of `row` and bigint `column`, as a row factor times a column factor.

    The totals tables have one row per key, with a `row_total` or `column_total`. Column sums always match their totals.
    Row sums match within the relative `tolerance` in every `feasible` area. Each area is identified by its minimum
    column. Totals with no matching pair are ignored.
    """
    cells, has_split_areas = _initialize_cells(
        pairs, row_totals, column_totals, pairs_per_block
    )
    spark = pairs.sparkSession
    scratch_dir = new_scratch_folder(pairs.sparkSession, "margins")
    for iteration in count(1):
        if has_split_areas:
            cells = _repartition_blocks(
                cells,
                pairs_per_block,
                shift=int(iteration * _CUT_SHIFT * pairs_per_block),
            )
        cells = stage(
            cells.groupBy("block").applyInArrow(_scale_within_block, cells.schema)
        )
        for axis in _AXES if has_split_areas else ():
            cells = stage(_scale_across_blocks(cells, axis))
        areas = _check_convergence(cells, tolerance)
        pending_areas = areas.filter(col("feasible").isNull())
        areas.dropna(subset="feasible").write.mode("append").parquet(
            f"{scratch_dir}/areas"
        )
        finished = cells.join(pending_areas, "area", "anti").select(
            *_AXES, "row_total", "column_total", "area", "value"
        )
        finished.write.mode("append").parquet(f"{scratch_dir}/cells")
        num_pending, max_error = pending_areas.agg(
            F.count("*"), F.max("worst_error")
        ).first()
        if not num_pending:
            return MarginFit(
                spark.read.parquet(f"{scratch_dir}/cells"),
                spark.read.parquet(f"{scratch_dir}/areas"),
            )
        log.info(
            "After %d alternations, %d areas miss a total by up to %.2f%%",
            iteration,
            num_pending,
            100 * max_error,
        )
        cells = cells.join(pending_areas, "area", "semi")


def _initialize_cells(
    pairs: DataFrame, row_totals: DataFrame, column_totals: DataFrame, size: int
) -> tuple[DataFrame, bool]:
    """Return the initial cells and whether any area is split. Small areas get a `block`, large ones a `position`."""
    labeled = label_linked_areas(
        pairs.select(*_AXES).dropna().distinct(), "row", "column"
    )
    initial_cols = {
        f"{axis}_total": greatest(col(f"{axis}_total"), lit(_EPSILON)) for axis in _AXES
    }
    initial_cols |= {f"{axis}_shared": lit(False) for axis in _AXES} | {
        "value": lit(1.0),
        "log_row_factor": lit(0.0),
    }
    cells = stage(
        labeled.join(stage(row_totals), "row", "left")
        .join(stage(column_totals), "column", "left")
        .withColumns(initial_cols)
    )

    large_areas = stage(cells.groupBy("area").count().filter(col("count") > size))
    num_buckets = max(
        get_shuffle_partitions(pairs.sparkSession), cells.count() // size + 1
    )
    unsplit_cells = cells.join(large_areas, "area", "anti").withColumn(
        "block", -1 - pmod(xxhash64("area"), lit(num_buckets))
    )
    if large_areas.isEmpty():
        return unsplit_cells, False
    split_cells = add_positions(
        cells.join(large_areas, "area", "semi"), [], ["area", "column", "row"]
    ).drop("group_size")
    return stage(union_panels([unsplit_cells, split_cells])), True


def _repartition_blocks(cells: DataFrame, size: int, shift: int) -> DataFrame:
    """Reassign the cells of large areas to blocks, and flag the rows and columns that span multiple blocks."""
    assigned = result = cells.withColumn(
        "block", coalesce(expr(f"(position + {shift}) DIV {size}"), "block")
    )
    for axis in _AXES:
        shared_keys = (
            assigned.groupBy(axis)
            .agg((F.min("block") < F.max("block")).alias("shared"))
            .filter("shared")
        )
        joined = result.join(stage(shared_keys), axis, "left")
        result = joined.withColumn(f"{axis}_shared", col("shared").isNotNull()).drop(
            "shared"
        )
    return result


def _scale_within_block(cells: pa.Table) -> pa.Table:
    """Alternately scale the block's unshared rows and columns until convergence or `MAX_SWEEPS`."""
    values, log_factors = (
        cells[name].to_numpy().copy() for name in ("value", "log_row_factor")
    )

    def make_scaler(axis: str) -> tuple[np.ndarray, Callable[[], np.ndarray]]:
        _, first_idx, key_idx = np.unique(
            cells[axis].to_numpy(), return_index=True, return_inverse=True
        )
        totals, is_shared = (
            cells[f"{axis}_{name}"].to_numpy()[first_idx]
            for name in ("total", "shared")
        )
        return key_idx, lambda: np.where(
            is_shared, 1, totals / np.bincount(key_idx, values)
        )

    (row_idx, compute_row_factors), (column_idx, compute_column_factors) = map(
        make_scaler, _AXES
    )
    log_factor_delta = 0
    for _ in range(MAX_SWEEPS):
        factors = compute_row_factors()
        values *= factors[row_idx]
        values *= compute_column_factors()[column_idx]
        log_factor_delta += np.log(factors)
        if np.abs(factors - 1).max() < _CONVERGENCE_TOLERANCE:
            break
    return with_columns(
        cells, value=values, log_row_factor=log_factors + log_factor_delta[row_idx]
    )


def _scale_across_blocks(cells: DataFrame, axis: str) -> DataFrame:
    """Scale all rows or all columns. The factors are staged so that adaptive query execution can split skewed keys."""
    factors = stage(
        cells.groupBy(axis).agg(
            (F.max(f"{axis}_total") / F.sum("value")).alias("factor")
        )
    )
    updates = {"value": col("value") * col("factor")}
    if axis == "row":
        updates["log_row_factor"] = col("log_row_factor") + F.log("factor")
    return cells.join(factors, axis).withColumns(updates).select(*cells.columns)


def _check_convergence(cells: DataFrame, tolerance: float) -> DataFrame:
    """Return the current `MarginFit.areas`. `feasible` is null until an area converges or is proven infeasible."""
    row_sums = cells.groupBy("area", "row").agg(
        F.max("row_total").alias("wanted"), F.sum("value").alias("reached")
    )
    area_stats = row_sums.groupBy("area").agg(
        F.count("*").alias("rows"),
        F.sum("wanted").alias("row_total"),
        F.sum("reached").alias("column_total"),
        F.max(F.abs(col("reached") / col("wanted") - 1)).alias("worst_error"),
    )
    areas = stage(
        area_stats.withColumn("feasible", when(col("worst_error") <= tolerance, True))
    )
    unconverged = areas.filter(col("feasible").isNull())
    if unconverged.isEmpty():
        return areas
    infeasible = _find_infeasible_areas(
        cells.join(unconverged, "area", "semi"), tolerance / 2
    ).withColumn("possible", lit(False))
    classified = areas.join(infeasible, "area", "left").withColumn(
        "feasible", coalesce("feasible", "possible")
    )
    return stage(classified.drop("possible"))


def _find_infeasible_areas(cells: DataFrame, tolerance: float) -> DataFrame:
    """Return the areas where the total of some set of rows exceeds that of all their columns, or vice versa.

    Each sweep raises the factors of rows below their totals and lowers those of rows above them. A violating set
    therefore ends up at one end of the ordering by factor, so it suffices to check running totals from both ends.
    """
    factor = F.max("log_row_factor").alias("factor")
    rows = cells.groupBy("area", "row").agg(
        factor, F.max("row_total").alias("wanted"), lit(0.0).alias("offered")
    )
    columns = cells.groupBy("area", "column").agg(
        factor, lit(0.0), F.max("column_total")
    )
    signed = (
        rows.drop("row")
        .union(columns.drop("column"))
        .withColumn("sign", explode(lit([1, -1])))
    )
    grouped = signed.groupBy(
        "area", "sign", (col("sign") * col("factor")).alias("step")
    )
    amount_cols = ["wanted", "offered"]
    step_totals = stage(grouped.agg(*[F.sum(name).alias(name) for name in amount_cols]))
    cumulative = add_running_totals(
        step_totals, ["area", "sign"], ["step"], amount_cols
    )
    excess = col("sign") * (col("offered_so_far") - col("wanted_so_far"))
    return (
        cumulative.filter(excess > tolerance * col("wanted_so_far"))
        .select("area")
        .distinct()
    )
