"""Approximate nearest neighbor search in low dimensions, at a fixed cost per point."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    explode_outer,
    expr,
    lit,
    pandas_udf,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
)

from tallygrid.functions.columns import quoted
from tallygrid.operators.joins import join_skewed
from tallygrid.operators.ranking import add_running_totals
from tallygrid.workspace import checkpoint

NUM_PROJECTIONS = 8
POINTS_PER_BLOCK = 512
QUERY_BATCHES_PER_TASK = 200


def find_nearest_neighbors(
    points: DataFrame,
    k: int,
    group_cols: Sequence[str] = (),
    seeks: Column | None = None,
    serves: Column | None = None,
    views: int = NUM_PROJECTIONS,
    block_size: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Return up to `k` neighbors per `id` within its group, with `position` (rank), `neighbor` and exact `distance`.

    `points` has a bigint `id` and a `point` array of standardized values. `seeks` selects the query points
    and `serves` selects the candidate neighbors; by default every point is both.

    Each of the `views` projections rotates the space, sorts the points along a Z-order curve and splits the
    candidates into equal blocks. A query searches the block at its position on the curve by brute force, so it
    always finds `k` neighbors if its group has that many, and the result is exact if the candidates fit in one
    block. Nearby points separated in one projection can share a block in another. Queries are processed in
    batches of bounded size, however many map to the same block. The result is deterministic.
    """
    if block_size < 2 * (k + 1):
        raise ValueError(
            f"Blocks of {block_size} points are too small to offer {k} neighbors"
        )

    @pandas_udf("array<binary>")
    def compute_sort_keys(coordinates: pd.Series) -> pd.Series:
        matrix = np.stack(coordinates)
        return pd.Series(
            map(
                list,
                zip(
                    *[_z_order_keys(matrix, projection) for projection in range(views)]
                ),
            )
        )

    conditions = {
        "seeks": lit(True) if seeks is None else seeks,
        "serves": lit(True) if serves is None else serves,
    }
    flag_cols = [
        condition.cast("int").alias(name) for name, condition in conditions.items()
    ]
    keyed = points.select(
        *group_cols, "id", "point", *flag_cols, compute_sort_keys("point").alias("keys")
    )
    projected = checkpoint(
        keyed.select("*", posexplode_outer("keys").alias("view", "key")).drop("keys")
    )
    matches = _search_query_batches(
        _build_query_batches(projected, [*group_cols, "view"], block_size),
        group_cols,
        k,
    )

    closest = F.slice(sort_array(collect_set(struct("distance", "neighbor"))), 1, k)
    ranked = matches.groupBy(*group_cols, "id").agg(closest.alias("closest"))
    exploded = ranked.select(
        *group_cols, "id", posexplode("closest").alias("index", "match")
    )
    return exploded.select(
        *group_cols,
        "id",
        (col("index") + 1).alias("position"),
        "match.neighbor",
        "match.distance",
    )


def _build_query_batches(
    projected: DataFrame, partition_cols: Sequence[str], size: int
) -> DataFrame:
    """Return one row per query batch (`party`) with its block's candidates (`servers`), each at most `size` points."""
    num_blocks_sql = f"((serves_total + {size - 1}) DIV {size})"
    block = expr(
        f"CAST(greatest(serves_so_far - 1, 0) AS DECIMAL(19, 0)) * {num_blocks_sql} DIV serves_total"
    )
    ranked = add_running_totals(
        projected, partition_cols, ["key", "id"], ["seeks", "serves"]
    ).filter(col("serves_total") > 0)
    index_cols = [
        block.alias("block"),
        expr(f"seeks_so_far DIV {size}").alias("party_no"),
    ]
    assigned = checkpoint(
        ranked.select(*partition_cols, *index_cols, "seeks", "serves", "id", "point")
    )

    point_list = sort_array(collect_list(struct("id", "point")))
    candidates = (
        assigned.filter(col("serves") == 1)
        .groupBy(*partition_cols, "block")
        .agg(point_list.alias("servers"))
    )
    queries = (
        assigned.filter(col("seeks") == 1)
        .groupBy(*partition_cols, "block", "party_no")
        .agg(point_list.alias("party"))
    )
    return join_skewed(
        queries,
        candidates,
        [*partition_cols, "block"],
        rows_per_shard=QUERY_BATCHES_PER_TASK,
    )


def _search_query_batches(
    query_batches: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    """Return the `k` nearest candidates for each query within the block joined to its batch.

    Spark sizes Arrow batches by row count, so the points are exploded to one per row. A Python worker then holds one
    Arrow batch and one query batch with its candidates at a time, instead of thousands of whole blocks.
    """

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_record_batches(batches):
            batch_points = batch["member"]
            num_queries = batch["seekers"][0].as_py()
            matches = _search_block(
                batch_points[:num_queries], batch_points[num_queries:], k
            )
            group_keys = {
                name: pa.repeat(batch[name][0], len(matches)) for name in group_cols
            }
            yield pa.record_batch(
                group_keys
                | {name: matches.field(name) for name in ("id", "neighbor", "distance")}
            )

    with_counts = query_batches.withColumns(
        {"seekers": F.size("party"), "members": F.size("party") + F.size("servers")}
    )
    points = with_counts.select(
        *group_cols,
        "seekers",
        "members",
        explode_outer(concat("party", "servers")).alias("member"),
    )
    group_fields = [
        f"{quoted(name)} {dtype}"
        for name, dtype in query_batches.select(*group_cols).dtypes
    ]
    return points.mapInArrow(
        search_batches,
        ", ".join([*group_fields, "id bigint", "neighbor bigint", "distance double"]),
    )


def _align_record_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup consecutive rows into one record batch per query batch, using the row count in `members`."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) and len(buffer) >= (size := buffer["members"][0].as_py()):
            yield buffer[:size]
            buffer = buffer[size:]


def _z_order_keys(points: np.ndarray, seed: int) -> list[bytes]:
    """Return Z-order sort keys by interleaving the bits of the randomly rotated and shifted coordinates."""
    rng = np.random.default_rng(seed)
    num_dims = points.shape[1]
    rotation, _ = np.linalg.qr(rng.normal(size=(num_dims, num_dims)))
    rotated = (points[:, :, None] * rotation).sum(axis=1)
    normalized = (np.arctan(rotated / 4) / np.pi + 0.5 + rng.uniform(size=num_dims)) / 2
    quantized = (normalized * (2**32 - 1)).astype(">u4")
    bits = np.unpackbits(quantized.view(np.uint8), axis=1).reshape(
        len(points), num_dims, 32
    )
    return [
        key.tobytes()
        for key in np.packbits(bits.transpose(0, 2, 1).reshape(len(points), -1), axis=1)
    ]


def _search_block(
    queries: pa.StructArray, candidates: pa.StructArray, k: int
) -> pa.StructArray:
    (query_ids, query_coords), (candidate_ids, candidate_coords) = (
        (
            points.field("id").to_numpy(),
            points.field("point").flatten().to_numpy().reshape(len(points), -1).T,
        )
        for points in (queries, candidates)
    )
    sq_distances = sum(
        np.subtract.outer(q, c) ** 2 for q, c in zip(query_coords, candidate_coords)
    )
    sq_distances[np.equal.outer(query_ids, candidate_ids)] = np.inf
    nearest_idx = (
        np.argpartition(sq_distances, k, axis=1)[:, :k]
        if len(candidates) > k
        else np.argsort(sq_distances, axis=1)
    )
    distances = np.sqrt(np.take_along_axis(sq_distances, nearest_idx, axis=1)).ravel()
    columns = [
        np.repeat(query_ids, nearest_idx.shape[1]),
        candidate_ids[nearest_idx].ravel(),
        distances,
    ]
    return pa.StructArray.from_arrays(columns, ["id", "neighbor", "distance"]).filter(
        np.isfinite(distances)
    )
