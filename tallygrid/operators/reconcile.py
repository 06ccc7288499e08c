"""Hierarchical reconciliation by weighted least squares.

The dense solution requires a matrix with one row per node. On a tree, two passes give the same result:

- Bottom-up: a node's own value and the sum of its children's estimates both estimate the same total. Their
  precision-weighted average gives the node's estimate and its variance.
- Top-down: the residual between a node's reconciled value and that sum is allocated to its children by variance.

The first pass is an aggregation and the second a sharded join, so no task has to collect all children of a parent.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tallygrid.functions.columns import all_of, quoted
from tallygrid.operators.checks import FeedError, is_close
from tallygrid.operators.joins import join_skewed
from tallygrid.operators.reshape import require_values
from tallygrid.workspace import stage


def reconcile_hierarchy(
    levels: Sequence[DataFrame],
    measures: Mapping[str, str],
    node_col: str,
    parent_col: str,
    variance_col: str,
    group_cols: Sequence[str],
) -> list[DataFrame]:
    """Add reconciled values to each level (ordered top first) so that every parent equals the sum of its children.

    `measures` maps each non-null input column to its output column. Within each group, the results minimize the sum
    over all levels of squared adjustment divided by `variance_col`, which must be positive. `parent_col` references
    `node_col` in the level above. A row with no parent is the root of its own tree, and one with no children is a leaf.
    """
    *upper_levels, bottom_level = levels
    estimated = [
        bottom_level.withColumn(
            "_estimate", struct(*measures, col(variance_col).alias("variance"))
        )
    ]
    for level in reversed(upper_levels):
        estimated.insert(
            0,
            stage(
                _combine_child_estimates(
                    level,
                    estimated[0],
                    measures,
                    node_col,
                    parent_col,
                    variance_col,
                    group_cols,
                )
            ),
        )

    reconciled = [
        estimated[0].withColumns(
            {
                output_col: col("_estimate")[name]
                for name, output_col in measures.items()
            }
        )
    ]
    for level in estimated[1:]:
        child_sums = col("_children")
        residuals = [
            ((col(output_col) - child_sums[name]) / child_sums["variance"]).alias(name)
            for name, output_col in measures.items()
        ]
        parent_residuals = reconciled[-1].select(
            col(node_col).alias(parent_col),
            *group_cols,
            struct(*residuals).alias("_gap_per_variance"),
        )
        estimate, residual = col("_estimate"), col("_gap_per_variance")
        adjusted_cols = {
            output_col: estimate[name]
            + coalesce(estimate["variance"] * residual[name], lit(0))
            for name, output_col in measures.items()
        }
        reconciled.append(
            join_skewed(
                level, parent_residuals, [parent_col, *group_cols], "left"
            ).withColumns(adjusted_cols)
        )
    return [
        df.select(*map(quoted, level.columns), *measures.values())
        for df, level in zip(reconciled, levels)
    ]


def _combine_child_estimates(
    level: DataFrame,
    children: DataFrame,
    measures: Mapping[str, str],
    node_col: str,
    parent_col: str,
    variance_col: str,
    group_cols: Sequence[str],
) -> DataFrame:
    """Add each node's summed child estimates (`_children`) and its own `_estimate` given its entire subtree."""
    sums = struct(
        *[F.sum(col("_estimate")[name]).alias(name) for name in [*measures, "variance"]]
    )
    by_parent = require_values(children, [parent_col]).groupBy(
        col(parent_col).alias(node_col), *group_cols
    )
    child_sums = col("_children")
    child_weight = col(variance_col) / (col(variance_col) + child_sums["variance"])
    pooled = [
        coalesce(col(name) + child_weight * (child_sums[name] - col(name)), name).alias(
            name
        )
        for name in measures
    ]
    pooled_variance = coalesce(
        child_weight * child_sums["variance"], variance_col
    ).alias("variance")
    joined = level.join(
        by_parent.agg(sums.alias("_children")), [node_col, *group_cols], "left"
    )
    return joined.withColumn("_estimate", struct(*pooled, pooled_variance))


def require_coherent(
    levels: Sequence[DataFrame],
    measures: Sequence[str],
    node_col: str,
    parent_col: str,
    group_cols: Sequence[str],
) -> None:
    """Raise `FeedError` if any parent differs from the sum of its children, reporting one such parent."""
    for parents, children in pairwise(levels):
        sums = struct(*[F.sum(name).alias(name) for name in measures]).alias("_sums")
        joined = parents.join(
            children.groupBy(col(parent_col).alias(node_col), *group_cols).agg(sums),
            [node_col, *group_cols],
        )
        if row := joined.filter(
            ~all_of(is_close(col("_sums")[name], col(name)) for name in measures)
        ).first():
            key_description = ", ".join(
                f"{name}={row[name]}" for name in [node_col, *group_cols]
            )
            raise FeedError(
                f"The children of {key_description} do not add up to it, but to {row['_sums'].asDict()}"
            )
