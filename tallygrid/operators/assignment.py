"""Minimum-cost assignment over sparse candidate edges, with a small fixed cost for remaining unassigned.

Sources and targets may represent several interchangeable members, so the result is a number of `matches` per edge.
Uses the Hungarian algorithm. Every node has a potential, initially 0, and an edge is tight if its cost equals the
source potential minus the target potential. The matching is maximized along augmenting paths of tight edges, which
may undo earlier matches. The potential of every node still reachable from an unmatched member is then incremented,
and this repeats until it reaches the unmatched cost.

A connected component of bounded size is solved in a single task. Larger components run the same steps as Spark jobs,
searching from all unmatched members at once.
"""

from collections import Counter, defaultdict, deque

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    explode,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from tallygrid.operators.graph import label_linked_areas
from tallygrid.operators.ranking import add_positions, add_running_totals
from tallygrid.operators.reshape import union_panels
from tallygrid.session import get_shuffle_partitions
from tallygrid.workspace import stage

EDGES_PER_TASK = 200_000

_EDGE_KEYS = ["source", "target"]
_MEMBER_COUNT_COLUMNS = {"source": "sources", "target": "targets"}


def solve_min_cost_assignment(
    edges: DataFrame, unmatched_cost: int, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the `source`, `target`, `cost` and number of `matches` of each edge in the minimum-cost assignment.

    Each distinct edge has a string `source` with member count `sources`, a bigint `target` with member count
    `targets`, and an integer `cost` in [0, `unmatched_cost`). Each unassigned source member costs `unmatched_cost`.
    Ties between equal-cost assignments are broken independently of row order and partitioning.
    """
    labeled_edges = stage(label_linked_areas(edges, "source", "target"))
    large_areas = stage(
        labeled_edges.groupBy("area").count().filter(col("count") > edges_per_task)
    )
    num_tasks = max(
        get_shuffle_partitions(edges.sparkSession),
        labeled_edges.count() // edges_per_task + 1,
    )
    small_area_buckets = labeled_edges.join(large_areas, "area", "anti").groupBy(
        pmod(xxhash64("area"), lit(num_tasks))
    )
    schema = "source string, target bigint, cost int, matches bigint"
    solved = small_area_buckets.applyInArrow(
        lambda table: _match_in_task(table, unmatched_cost), schema
    )
    if not large_areas.isEmpty():
        solved = solved.union(
            _match_across_tasks(
                labeled_edges.join(large_areas, "area", "semi"), unmatched_cost
            ).select(*solved.columns)
        )
    return solved.filter(col("matches") > 0)


def assign_members(
    matches: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Join each row of `sources` to its matched row of `targets` and the `cost`, with nulls if it is unmatched.

    Both tables have one row per member, keyed by `source` or `target`. Members are ranked by their remaining
    columns, and the first ones get the lowest-cost matches.
    """
    unit_matches = matches.withColumn(
        "unit", explode(sequence(lit(0), col("matches") - 1))
    )
    ranked_by_side = {}
    for side, other_side, members in (
        ("source", "target", sources),
        ("target", "source", targets),
    ):
        running_totals = add_running_totals(
            matches, [side], ["cost", other_side], ["matches"]
        ).select(*_EDGE_KEYS, "matches_so_far")
        unit_matches = unit_matches.join(running_totals, _EDGE_KEYS).withColumn(
            f"{side}_seat", col("matches_so_far") - col("unit")
        )
        unit_matches = unit_matches.drop("matches_so_far")
        ranked = add_positions(members, [side], members.drop(side).columns)
        ranked_by_side[side] = ranked.withColumnRenamed(
            "position", f"{side}_seat"
        ).drop("group_size")
    matched_targets = unit_matches.join(
        ranked_by_side["target"], ["target", "target_seat"]
    ).drop("target_seat", "unit", "matches")
    return (
        ranked_by_side["source"]
        .join(matched_targets, ["source", "source_seat"], "left")
        .drop("source_seat")
    )


def _match_in_task(table: pa.Table, unmatched_cost: int) -> pa.Table:
    """Solve whole components in memory. Sources are strings and targets are integers, so dict keys cannot collide."""
    table = table.sort_by([(name, "ascending") for name in _EDGE_KEYS])
    sources, targets, costs = (
        table[name].to_pylist() for name in (*_EDGE_KEYS, "cost")
    )
    capacity = dict(zip(sources, table["sources"].to_pylist())) | dict(
        zip(targets, table["targets"].to_pylist())
    )
    matches = [0] * len(costs)
    potential = Counter()
    incident_edges = defaultdict(list)
    for edge, endpoints in enumerate(zip(sources, targets)):
        for node in endpoints:
            incident_edges[node].append(edge)

    def find_augmenting_path(root: str, blocked: set) -> list[int]:
        """Return the edges from a free target back to `root`. If no path exists, add all visited nodes to `blocked`."""
        predecessor, queue = {root: None}, deque([root])
        while queue:
            node = queue.popleft()
            if isinstance(node, int) and capacity[node]:
                path = []
                while predecessor[node]:
                    node, edge = predecessor[node]
                    path.append(edge)
                return path
            for edge in incident_edges[node]:
                source, target = sources[edge], targets[edge]
                is_tight = potential[source] - potential[target] == costs[edge]
                neighbor, is_admissible = (
                    (target, is_tight)
                    if node == source
                    else (source, matches[edge] > 0)
                )
                if (
                    is_admissible
                    and neighbor not in predecessor
                    and neighbor not in blocked
                ):
                    predecessor[neighbor] = node, edge
                    queue.append(neighbor)
        blocked.update(predecessor)
        return []

    for _ in range(unmatched_cost):
        blocked = set()
        for root in dict.fromkeys(sources):
            while (
                capacity[root]
                and root not in blocked
                and (path := find_augmenting_path(root, blocked))
            ):
                sink = targets[path[0]]
                flow = min(
                    capacity[root],
                    capacity[sink],
                    *(matches[edge] for edge in path[1::2]),
                )
                capacity[root], capacity[sink] = (
                    capacity[root] - flow,
                    capacity[sink] - flow,
                )
                for step, edge in enumerate(path):
                    matches[edge] += -flow if step % 2 else flow
        potential.update(blocked)
    return table.select([*_EDGE_KEYS, "cost"]).append_column(
        "matches", pa.array(matches, pa.int64())
    )


def _match_across_tasks(edges: DataFrame, unmatched_cost: int) -> DataFrame:
    """Solve components of any size, tracking each edge's `slack` (reduced cost) instead of node potentials."""
    node_cols = {f"{side}_node": concat(lit(side[0]), side) for side in _EDGE_KEYS}
    edges = stage(
        edges.withColumns(
            node_cols | {"matches": lit(0).cast("bigint"), "slack": col("cost")}
        )
    )
    for _ in range(unmatched_cost):
        visited = _find_augmenting_paths(edges)
        while not visited.filter("is_end").isEmpty():
            edges = stage(_augment_matches(edges, visited.filter("is_end")))
            visited = _find_augmenting_paths(edges)
        for side, delta in (("source", -1), ("target", 1)):
            slack_updates = visited.select(
                col("node").alias(f"{side}_node"), lit(delta).alias("change")
            )
            edges = (
                edges.join(slack_updates, f"{side}_node", "left")
                .withColumn("slack", _apply_change("slack"))
                .drop("change")
            )
        edges = stage(edges)
    return edges


def _find_augmenting_paths(edges: DataFrame) -> DataFrame:
    """Run a breadth-first search from all sources with unmatched members.

    Each visited `node` belongs to one search tree and has its `path` from the root and the bottleneck `amount` of
    that path. `is_end` marks targets with unmatched members; a tree stops growing once it reaches one.
    """

    def get_free_capacity(side: str) -> DataFrame:
        by_node = edges.groupBy(col(f"{side}_node").alias("node"))
        return by_node.agg(
            (F.max(_MEMBER_COUNT_COLUMNS[side]) - F.sum("matches")).alias("free")
        ).filter(col("free") > 0)

    forward_arcs = edges.filter(col("slack") == 0).select(
        "source_node", "target_node", lit(None).cast("bigint")
    )
    reverse_arcs = edges.filter(col("matches") > 0).select(
        "target_node", "source_node", "matches"
    )
    arcs = forward_arcs.union(reverse_arcs).toDF("node", "next", "room")
    sinks = stage(get_free_capacity("target"))
    roots = get_free_capacity("source").withColumnRenamed("free", "amount")
    frontier = stage(roots.withColumn("path", array("node")))
    layers = [frontier.withColumn("is_end", lit(False))]
    while not frontier.isEmpty():
        extended_path = struct(
            array_append("path", col("next")).alias("path"),
            least("amount", "room").alias("amount"),
        )
        candidates = frontier.join(arcs, "node").select(
            col("next").alias("node"), extended_path.alias("way")
        )
        unvisited = candidates.join(union_panels(layers), "node", "anti")
        next_layer = (
            unvisited.groupBy("node")
            .agg(_pick_by_hash("way").alias("way"))
            .join(sinks, "node", "left")
        )
        amount = least("way.amount", "free").alias("amount")
        is_end = col("free").isNotNull().alias("is_end")
        layers.append(stage(next_layer.select("node", "way.path", amount, is_end)))
        with_root = layers[-1].withColumn("root", col("path")[0])
        frontier = with_root.join(with_root.filter("is_end"), "root", "anti")
    return union_panels(layers)


def _augment_matches(edges: DataFrame, sinks: DataFrame) -> DataFrame:
    """Augment the matching along one path per search tree. The trees are node-disjoint, so paths cannot conflict."""
    paths = (
        sinks.withColumn("way", struct("path", "amount"))
        .groupBy(col("path")[0])
        .agg(_pick_by_hash("way").alias("way"))
    )
    steps = paths.select("way.*").withColumn(
        "step", explode(sequence(lit(0), size("path") - 2))
    )
    step = col("step")
    is_reverse = col("step") % 2
    changes = steps.select(
        col("path")[step + is_reverse].alias("source_node"),
        col("path")[step + 1 - is_reverse].alias("target_node"),
        (col("amount") * (1 - 2 * is_reverse)).alias("change"),
    )
    joined = edges.join(changes, ["source_node", "target_node"], "left")
    return joined.withColumn("matches", _apply_change("matches")).drop("change")


def _pick_by_hash(col_name: str) -> Column:
    """Aggregate to the value with the lowest hash, which breaks ties deterministically without favoring one tree."""
    return min_by(col_name, struct(xxhash64(col_name), col_name))


def _apply_change(col_name: str) -> Column:
    return col(col_name) + coalesce("change", lit(0))
