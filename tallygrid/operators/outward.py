"""Propagation of known values by breadth-first search (BFS) over nodes connected through shared groups."""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from tallygrid.operators.graph import Neighborhoods, connected_components
from tallygrid.operators.joins import join_skewed
from tallygrid.workspace import checkpoint, new_scratch_folder, stage

# A connected component with up to this many memberships is processed in a single task, regardless of its BFS depth.
MEMBERSHIPS_PER_TASK = 200_000

_FRONTIER_SCHEMA = "node bigint, hops int, value double"


def fill_from_neighbors(
    memberships: DataFrame,
    seeds: DataFrame,
    value_col: str,
    memberships_per_task: int = MEMBERSHIPS_PER_TASK,
) -> DataFrame:
    """Return each `node` reachable from `seeds`, with its `hops` from the nearest seed and its propagated value.

    A non-seed node gets the mean of its neighbors in the previous BFS level. `memberships` maps each `node` to its
    `group`. Small components are processed in one pass. Larger ones take one distributed pass per level, and their
    finished nodes are pruned at doubling intervals so that the remainder can split into small components. Both paths
    give the same result, and the number of hops is unlimited.
    """
    spark = seeds.sparkSession
    scratch_dir = new_scratch_folder(spark, "rings")
    part_paths = (f"{scratch_dir}/part={i}" for i in itertools.count())
    frontier = stage(
        seeds.select("node", lit(0).alias("hops"), col(value_col).alias("value")),
        next(part_paths),
    )
    reader = spark.read.schema(_FRONTIER_SCHEMA)
    pending = checkpoint(memberships.select("node", "group").distinct())
    for num_passes in (2**power for power in itertools.count()):
        components = _get_seeded_components(pending, frontier)
        small_components = components.filter(col("size") <= memberships_per_task)
        bucket = pmod(
            xxhash64("area"),
            lit(math.ceil(small_components.count() / memberships_per_task) or 1),
        )
        stage(
            small_components.groupBy(bucket).applyInPandas(
                _propagate_values, _FRONTIER_SCHEMA
            ),
            next(part_paths),
        )

        large_components = components.filter(col("size") > memberships_per_task).select(
            "node", "group"
        )
        if large_components.isEmpty():
            break
        neighborhoods = Neighborhoods.of(large_components, "node", "group")
        prev_frontier = frontier
        for hops in range(num_passes, 2 * num_passes):
            sums = neighborhoods.sums(frontier, ["value"]).join(
                prev_frontier.union(frontier), "node", "anti"
            )
            means = sums.select(
                "node",
                lit(hops).alias("hops"),
                (col("value") / col("neighbors")).alias("value"),
            )
            prev_frontier = frontier
            frontier = stage(means, next(part_paths))
            if frontier.isEmpty():
                break
        pending = checkpoint(
            large_components.join(
                reader.parquet(scratch_dir).filter(col("hops") < hops), "node", "anti"
            )
        )
    return reader.parquet(scratch_dir).select(
        "node", "hops", col("value").alias(value_col)
    )


def _get_seeded_components(members: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the memberships of each component (`area`) the frontier reaches, with its `size` and frontier values."""
    hubs = members.groupBy("group").agg(F.min("node").alias("hub"))
    edges = join_skewed(members, hubs, ["group"]).filter(col("node") != col("hub"))
    labels = connected_components(
        checkpoint(edges.select("hub", "node").distinct().toDF("a", "b"))
    )
    nodes = stage(labels.join(frontier, "node", "full"))
    labeled = checkpoint(
        members.join(nodes, "node", "left").withColumn(
            "area", coalesce("component", "node")
        )
    )
    sizes = labeled.groupBy("area").agg(
        F.count("*").alias("size"), F.count("hops").alias("seeds")
    )
    active_components = sizes.filter(col("seeds").between(1, col("size") - 1))
    return stage(
        join_skewed(labeled, active_components, ["area"]).drop("component", "seeds")
    )


def _propagate_values(members: pd.DataFrame) -> pd.DataFrame:
    """Run the remaining BFS levels in memory on complete components, starting from the rows with non-null `hops`."""
    groups_by_node = defaultdict(set)
    nodes_by_group = defaultdict(list)
    for node, group in sorted(zip(members["node"], members["group"])):
        groups_by_node[node].add(group)
        nodes_by_group[group].append(node)

    seeds = members.dropna(subset="hops").sort_values("node")
    frontier = dict(zip(seeds["node"], seeds["value"]))
    hops, visited, records = int(seeds["hops"].max()), set(frontier), []
    while frontier:
        sources = defaultdict(list)
        for node, value in frontier.items():
            for group in groups_by_node[node]:
                sources[group].append((value, groups_by_node[node]))
        next_nodes = sorted(
            {node for group in sources for node in nodes_by_group[group]} - visited
        )
        frontier, hops = (
            dict(
                zip(
                    next_nodes,
                    _neighbor_means(
                        [groups_by_node[node] for node in next_nodes], sources
                    ),
                )
            ),
            hops + 1,
        )
        visited.update(frontier)
        records += [(node, hops, mean) for node, mean in frontier.items()]
    return pd.DataFrame(records, columns=["node", "hops", "value"])


def _neighbor_means(
    node_groups: list[set], sources: Mapping[int, list[tuple[float, set]]]
) -> Iterator[float]:
    """Yield the mean of the distinct sources in each node's groups. Each source is a (value, groups) pair.

    As in `Neighborhoods`, groups are processed largest first, and nodes with a common prefix reuse its partial sums.
    """
    prefix_cache = {}
    for groups in node_groups:
        prefix_id, total, count, seen_groups = 0, 0.0, 0, set()
        for _, group in sorted(
            (-len(sources[group]), group) for group in groups if group in sources
        ):
            if (prefix_id, group) not in prefix_cache:
                new_values = [
                    value
                    for value, source_groups in sources[group]
                    if source_groups.isdisjoint(seen_groups)
                ]
                prefix_cache[prefix_id, group] = (
                    len(prefix_cache) + 1,
                    total + sum(new_values),
                    count + len(new_values),
                )
            prefix_id, total, count = prefix_cache[prefix_id, group]
            seen_groups.add(group)
        yield total / count
