"""Operators for graphs whose nodes are linked by shared groups, such as counties that share a postal code."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    lit,
    posexplode,
    sort_array,
    struct,
)

from tallygrid.operators.joins import SERIES_PER_SHARD, join_skewed
from tallygrid.operators.reshape import union_panels
from tallygrid.workspace import checkpoint, stage

# Groups up to this size are self-joined into member pairs. Larger groups are pre-aggregated instead.
MAX_PAIRED_GROUP = 16

EDGES_PER_BATCH = 250_000


def connected_components(
    edges: DataFrame, batch_size: int = EDGES_PER_BATCH
) -> DataFrame:
    """Label each `node` of the bigint edges (`a`, `b`) with a `component` ID, which is one of the component's nodes.

    Each pass contracts every batch of edges to its local roots, and a node that appears in several batches links
    their roots. These links form the next, smaller graph, until it fits in one batch. Sorting by node ID puts most
    of a component in one batch, and choosing roots with a new hash seed per pass shrinks even scattered chains by a
    constant factor, so the number of passes is logarithmic in the length of the longest chain.
    """
    parents_by_pass = []

    def contract(partitioned_edges: DataFrame) -> DataFrame:
        return stage(
            partitioned_edges.mapInArrow(
                partial(_contract_edges, size=batch_size, seed=len(parents_by_pass)),
                "node long, root long",
            )
        )

    while (edge_count := edges.count()) > batch_size:
        local_roots = contract(
            edges.repartitionByRange(
                edge_count // batch_size + 1, "a", "b"
            ).sortWithinPartitions("a", "b")
        )
        parents_by_pass.append(
            local_roots.groupBy("node").agg(F.min("root").alias("component"))
        )
        links = local_roots.join(parents_by_pass[-1], "node").filter(
            col("root") != col("component")
        )
        edges = checkpoint(
            links.select(col("component").alias("a"), col("root").alias("b")).distinct()
        )

    labels = contract(edges.repartition(1)).withColumnRenamed("root", "component")
    for parents in reversed(parents_by_pass):
        merged = join_skewed(
            parents, labels.toDF("component", "merged_into"), ["component"], "left"
        )
        labels = stage(
            merged.select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        )
    return labels


def label_linked_areas(pairs: DataFrame, group: str, node: str) -> DataFrame:
    """Label distinct (`group`, bigint `node`) pairs with an `area`: the lowest node ID in their connected component.

    Every join reads staged tables, which lets adaptive query execution split a skewed group, node or area.
    """
    pairs = stage(pairs)
    group_min_nodes = stage(pairs.groupBy(group).agg(F.min(node).alias("a")))
    star_edges = (
        pairs.join(group_min_nodes, group)
        .select("a", col(node).alias("b"))
        .filter(col("a") < col("b"))
    )
    components = connected_components(stage(star_edges.distinct()))
    area_ids = stage(components.groupBy("component").agg(F.min("node").alias("area")))
    areas = stage(
        components.join(area_ids, "component").select(col("node").alias(node), "area")
    )
    return pairs.join(areas, node, "left").withColumn("area", coalesce("area", node))


def _contract_edges(
    batches: Iterable[pa.RecordBatch], size: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Find the components within each chunk of about `size` edges, using the node with the lowest hash as the root."""
    batches = iter(batches)
    for first_batch in batches:
        chunk = [first_batch]
        while (
            sum(map(len, chunk)) < size
            and (next_batch := next(batches, None)) is not None
        ):
            chunk.append(next_batch)
        endpoints = np.concatenate(
            [batch[name].to_numpy() for name in ("a", "b") for batch in chunk]
        )
        _, first_index, inverse = np.unique(
            pd.util.hash_array(endpoints + seed), return_index=True, return_inverse=True
        )
        nodes, (src, dst) = endpoints[first_index], np.split(inverse, 2)
        yield pa.record_batch(
            {"node": nodes, "root": nodes[find_component_roots(src, dst, len(nodes))]}
        )


def find_component_roots(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    """Return, for each node from 0 to `size` - 1, the lowest node connected to it by the edges (`src`, `dst`)."""
    root = np.arange(size)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


@dataclass(frozen=True)
class Neighborhoods:
    """An index for exact sums over each node's distinct neighbors that avoids self-joining large groups.

    A node's large groups are sorted by descending size, and each contributes only the members not in an earlier one.
    A group's contribution thus depends only on the node's larger groups. Members that share this prefix of groups
    form a cohort (the `crowd` column). Each cohort is aggregated once, and cohorts are paired instead of nodes. The
    largest groups have the fewest cohorts, regardless of which smaller groups their members belong to.
    """

    pairs: DataFrame  # node, neighbor: nodes that share a small group but no large one
    crowds: (
        DataFrame | None
    )  # node, crowd: each prefix of the node's sorted large groups; None if no group is large
    additions: (
        DataFrame | None
    )  # crowd, other_crowd: prefixes that end in the same group and share no other

    @classmethod
    def of(
        cls,
        memberships: DataFrame,
        node: str,
        group: str,
        max_paired: int = MAX_PAIRED_GROUP,
    ) -> Self:
        """Build the index from a table of node-to-group memberships. Duplicate rows are ignored."""
        members = memberships.select(
            col(node).alias("node"), col(group).alias("group")
        ).distinct()
        group_sizes = (
            members.groupBy("group")
            .agg(count("*").alias("size"))
            .filter(col("size") > 1)
        )
        sized_members = checkpoint(join_skewed(members, group_sizes, ["group"]))
        small_groups = sized_members.filter(col("size") <= max_paired).select(
            "group", "node"
        )
        large_groups = sized_members.filter(col("size") > max_paired)
        co_members = small_groups.join(
            small_groups.toDF("group", "neighbor"), "group"
        ).filter(col("node") != col("neighbor"))
        pairs = co_members.select("node", "neighbor").distinct()
        if large_groups.isEmpty():
            return cls(stage(pairs), None, None)

        groups_by_size = sort_array(collect_list(struct("size", "group")), asc=False)[
            "group"
        ]
        node_groups = stage(
            large_groups.groupBy("node").agg(groups_by_size.alias("groups"))
        )
        small_only_pairs = (
            pairs.join(node_groups, "node", "left")
            .join(node_groups.toDF("neighbor", "other_groups"), "neighbor", "left")
            .filter(~coalesce(arrays_overlap("groups", "other_groups"), lit(False)))
        )
        exploded = node_groups.select(
            "node", "groups", posexplode("groups").alias("larger", "group")
        )
        cohorts = exploded.select(
            "node", F.slice("groups", 1, col("larger") + 1).alias("crowd")
        )
        last_groups = checkpoint(
            cohorts.select("crowd", element_at("crowd", -1).alias("group")).distinct()
        )
        cohort_pairs = join_skewed(
            last_groups,
            last_groups.toDF("other_crowd", "group"),
            ["group"],
            rows_per_shard=SERIES_PER_SHARD,
        )
        additions = cohort_pairs.filter(
            F.size(array_intersect("crowd", "other_crowd")) == 1
        ).drop("group")
        return cls(
            stage(small_only_pairs.select("node", "neighbor")),
            cohorts,
            stage(additions),
        )

    def sums(
        self,
        values: DataFrame,
        measures: Sequence[str],
        by: Sequence[str] = (),
        unfold: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Count the `neighbors` that have a row in `values` and sum their measures, per `node` and `by`.

        `unfold` expands compact rows into rows with the `by` and measure columns. It runs after the joins, so they
        shuffle only one row per node. Nodes with no neighbor in `values` are omitted.
        """
        sum_cols = ["neighbors", *measures]

        def expand_with_count(df: DataFrame, key: str) -> DataFrame:
            return unfold(df).select(key, *by, lit(1).alias("neighbors"), *measures)

        def sum_by_key(df: DataFrame, key: str) -> DataFrame:
            return df.groupBy(key, *by).agg(
                *[F.sum(name).alias(name) for name in sum_cols]
            )

        # Without `by`, a high-degree node's rows do not fan out, so adaptive query execution sees its true size.
        join_sharded = partial(join_skewed, rows_per_shard=SERIES_PER_SHARD)
        join = join_sharded if by else DataFrame.join
        terms = [
            expand_with_count(
                join(
                    self.pairs,
                    values.withColumnRenamed("node", "neighbor"),
                    ["neighbor"],
                ),
                "node",
            )
        ]
        if self.crowds is not None:
            cohort_values = values.join(self.crowds, "node")
            cohort_totals = sum_by_key(
                expand_with_count(cohort_values, "crowd"), "crowd"
            ).withColumnRenamed("crowd", "other_crowd")
            contributions = sum_by_key(
                join_sharded(self.additions, cohort_totals, ["other_crowd"]), "crowd"
            )
            # The total for a node's largest group includes the node itself, so subtract its own values.
            own_values = expand_with_count(
                cohort_values.filter(F.size("crowd") == 1), "node"
            )
            terms += [
                join_sharded(self.crowds, contributions, ["crowd"]),
                own_values.withColumns({name: -col(name) for name in sum_cols}),
            ]
        return sum_by_key(union_panels(terms), "node").filter(col("neighbors") > 0)
