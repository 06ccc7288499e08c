"""Exact top-k inner-product search over an impact-ordered index, using score-at-a-time evaluation.

Each index shard stores one segment (posting list) per dimension and quantized value. A search reads segments in
descending impact order and adds them to score accumulators. The unread segments bound how much any score can still
change. A query terminates early once those bounds narrow its top k to a small candidate set, which is then rescored
exactly with integer arithmetic.

Each task reads a stripe of shards once and streams the queries in blocks from shared storage, so neither side is
shuffled, broadcast or required to fit in memory. A query's k-th best score is carried from shard to shard as a
pruning threshold, which lets it terminate earlier in each one.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    forall,
    lit,
    pmod,
    transform,
    xxhash64,
)

from tallygrid.llm.corpus import resolve_file_system
from tallygrid.llm.words import positions_within_ranges, sizes_to_offsets
from tallygrid.operators.ranking import top_k
from tallygrid.sources.files import Folder
from tallygrid.workspace import new_scratch_folder, stage

IMPACT_SCALE = 64
VECTORS_PER_SHARD = 4096
SHARDS_PER_STRIPE = 16
QUERIES_PER_BLOCK = 512

# A query terminates early once at most this many candidates remain per requested result.
_RESCORED_PER_RESULT = 8
_VALUES_PER_BATCH = 1 << 20
_SCORE_LIMITS = np.iinfo(np.int64)

# Row groups per requested result. The k-th largest group maximum is a lower bound on a shard's k-th best score.
_GROUPS_PER_RESULT = 12

_WIDE = ("ids", "vectors", "impacts")
_NARROW = ("dimensions", "lengths", "postings")
_SHARD_SCHEMA = ", ".join(
    [
        "shard bigint",
        *(f"{name} array<bigint>" for name in _WIDE),
        *(f"{name} array<int>" for name in _NARROW),
    ]
)


def quantize(embeddings: DataFrame, scale: int = IMPACT_SCALE) -> DataFrame:
    """Return each `vec_id` with its `embedding` quantized to the integer `vector` floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Other columns are ignored.
    Components outside the 64-bit range are clamped to that range.
    """
    values = col("embedding").cast("array<double>")
    is_finite = forall(values, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    vector = transform(values, lambda x: floor(x * scale))
    return (
        embeddings.filter(is_finite)
        .select(col("vec_id").cast("bigint"), vector.alias("vector"))
        .dropna()
    )


@dataclass(frozen=True)
class ImpactIndex:
    """An impact-ordered index, stored as a table with one row per shard.

    Input vectors come from `quantize`, and shorter ones are zero-padded. Rows with the same `vec_id` are
    deduplicated to the lexicographically smallest vector. Scores within the 64-bit range are exact, regardless of
    component size. Scores outside it are clamped to that range, both for ranking and in the output.
    """

    shards: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        path: str | None = None,
        shard_size: int = VECTORS_PER_SHARD,
    ) -> Self:
        """Index all vectors. Shards are hash-partitioned by id, so duplicate vectors do not cause skew."""
        sharded = vectors.select(
            _hash_partition_id(math.ceil(vectors.count() / shard_size)).alias("shard"),
            "vec_id",
            "vector",
        )
        return cls(
            stage(
                sharded.groupBy("shard").applyInArrow(_build_shard, _SHARD_SCHEMA), path
            )
        )

    def search(
        self, queries: DataFrame, k: int, block_size: int = QUERIES_PER_BLOCK
    ) -> DataFrame:
        """Return the `rank`, `vec_id` and `score` of up to `k` top-scoring vectors for each `query_id`.

        Ties are broken by ascending id. The indexed vector with the query's own id is excluded.
        An empty index or query table produces no rows.
        """
        query_path = Folder(
            queries.sparkSession, new_scratch_folder(queries.sparkSession, "queries")
        ).full_path
        stage(
            queries.select("vec_id", "vector")
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector")),
            query_path,
        )

        def search_stripes(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shards = (
                Shard.from_row(batch[row : row + 1])
                for batch in batches
                for row in range(len(batch))
            )
            for stripe in batched(shards, SHARDS_PER_STRIPE):
                for block in _read_stored_blocks(query_path, block_size):
                    hits = search_stripe(stripe, *_as_matrix(block), k)
                    yield pa.record_batch(list(hits), ["query_id", "vec_id", "score"])

        hits = self.shards.mapInArrow(
            search_stripes, "query_id bigint, vec_id bigint, score bigint"
        )
        top_hits = top_k(hits, ["query_id"], [desc("score"), "vec_id"], k)
        return top_hits.select(
            "query_id", col("position").alias("rank"), "vec_id", "score"
        )


class _Tier(NamedTuple):
    segments: list[
        tuple[int, int, np.ndarray]
    ]  # (dimension, impact, postings) for each segment
    reach: (
        np.ndarray
    )  # per vector, the maximum score change after this tier for a unit-norm query


@dataclass(frozen=True)
class Shard:
    """Vectors sorted by id, with their non-zero components indexed as segments by descending absolute impact."""

    ids: np.ndarray
    vectors: np.ndarray
    dimensions: np.ndarray  # per segment
    impacts: np.ndarray  # per segment
    lengths: np.ndarray  # per segment
    postings: np.ndarray  # row indices into `vectors`, concatenated across segments
    work: Counter = field(
        default_factory=Counter
    )  # additions performed by searches, for `postings` and `rescoring`

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Self:
        """Build an inverted index from a matrix of integer vectors."""
        rows, dimensions = np.nonzero(vectors)
        impacts = vectors[rows, dimensions]
        order = np.lexsort((impacts, dimensions, -np.abs(impacts)))
        rows = rows[order]
        dimensions = dimensions[order]
        impacts = impacts[order]
        starts = np.flatnonzero(
            np.diff(dimensions, prepend=-1) | np.diff(impacts, prepend=0)
        )
        return cls(
            ids,
            vectors,
            dimensions[starts],
            impacts[starts],
            np.diff(starts, append=len(rows)),
            rows,
        )

    @classmethod
    def from_row(cls, batch: pa.RecordBatch) -> Self:
        """Deserialize a shard from the first row of a record batch."""
        arrays = {name: batch[name][0].values.to_numpy() for name in _WIDE + _NARROW}
        return cls(
            **arrays | {"vectors": arrays["vectors"].reshape(len(arrays["ids"]), -1)}
        )

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | None = None,
    ) -> Iterator[np.ndarray]:
        """Yield rows of query ids, vector ids and scores for the queries that terminate after each impact tier.

        A vector may be omitted if it provably scores below the query's entry in `min_scores`. A vector that all
        remaining queries have ruled out is pruned, and its postings are skipped.
        """
        width = self.vectors.shape[1]
        queries = np.pad(
            queries[:, :width], [(0, 0), (0, max(width - queries.shape[1], 0))]
        )
        min_scores = (
            np.full(len(queries), _SCORE_LIMITS.min)
            if min_scores is None
            else min_scores
        )
        dtype = _accumulator_type(
            np.linalg.norm(queries, axis=1).max(initial=1) * self.norms.max(initial=1)
        )
        sums = np.zeros((len(self.ids), len(queries)), dtype)
        active = np.ones(len(self.ids), bool)
        for tier in self.tiers:
            self._accumulate(sums, tier, np.ascontiguousarray(queries.T, dtype), active)
            candidates = self._possible_members(
                sums, tier, query_ids, queries, min_scores, active, k
            )
            done = (tier is self.tiers[-1]) | (
                candidates.sum(axis=0, dtype=np.int32) <= _RESCORED_PER_RESULT * k
            )
            if done.any():
                yield self._rescore(
                    query_ids[done],
                    queries[done],
                    candidates.compress(done, axis=1),
                    k,
                    dtype,
                )
                query_ids = query_ids[~done]
                queries = queries[~done]
                min_scores = min_scores[~done]
                sums = sums.compress(~done, axis=1)
                candidates = candidates.compress(~done, axis=1)
            if done.all():
                return
            active = candidates.any(axis=1)

    @cached_property
    def norms(self) -> np.ndarray:
        """The L2 norm of each vector."""
        return np.linalg.norm(self.vectors, axis=1)

    @cached_property
    def tiers(self) -> list[_Tier]:
        """The segments grouped into tiers, each of which reduces the unread squared impact to a quarter.

        By the Cauchy-Schwarz inequality, `reach` is the norm of a vector's unread components, plus a margin for
        floating-point error in the bounds.
        """
        num_vectors, width = self.vectors.shape
        energy = np.cumsum(self.lengths * self.impacts.astype(float) ** 2)
        cutoffs = energy.max(initial=0) * (1 - 0.25 ** np.arange(1, 6))
        ends = np.unique([*np.searchsorted(energy, cutoffs), len(energy)])
        offsets = sizes_to_offsets(self.lengths)
        postings = np.split(self.postings.astype(np.intp), offsets[1:-1])
        segments = list(zip(self.dimensions.tolist(), self.impacts.tolist(), postings))
        squares = np.repeat(self.impacts.astype(float) ** 2, self.lengths)
        rounding_margin = self.norms * (width + 16) * np.finfo(np.float32).eps
        tiers = []
        for start, end in zip([0, *ends], ends):
            residual_norms = np.sqrt(
                np.bincount(
                    self.postings[offsets[end] :], squares[offsets[end] :], num_vectors
                )
            )
            tiers.append(
                _Tier(
                    segments[start:end],
                    (residual_norms + rounding_margin).astype(np.float32),
                )
            )
        return tiers

    def _accumulate(
        self, sums: np.ndarray, tier: _Tier, weights: np.ndarray, active: np.ndarray
    ) -> None:
        """Add a tier's segments to `sums`, which has one row per vector and one column per query."""
        all_active, postings_read = active.all(), 0
        for dimension, impact, postings in tier.segments:
            postings = postings if all_active else postings[active[postings]]
            segment_sums = sums.take(postings, axis=0)
            segment_sums += impact * weights[dimension]
            sums[postings] = segment_sums
            postings_read += len(postings)
        self.work["postings"] += postings_read * sums.shape[1]

    def _possible_members(
        self,
        sums: np.ndarray,
        tier: _Tier,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        active: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return a vector-by-query mask of the vectors whose score upper bound still reaches the top-k threshold."""
        bounds = sums.astype(np.result_type(sums, np.float32))
        bounds[~active] = -np.inf
        bounds[
            np.intersect1d(
                self.ids, query_ids, assume_unique=True, return_indices=True
            )[1:]
        ] = -np.inf
        slack = np.outer(
            tier.reach, np.linalg.norm(queries, axis=1).astype(bounds.dtype)
        )
        cutoffs = np.maximum(_kth_largest_lower_bound(bounds - slack, k), min_scores)
        # Scores clamped to the same end of the 64-bit range are tied, so they must not prune each other.
        cutoffs = np.where(
            cutoffs > _SCORE_LIMITS.min,
            np.minimum(cutoffs, _SCORE_LIMITS.max),
            np.finfo(bounds.dtype).min,
        )
        bounds += slack
        return bounds >= cutoffs.astype(bounds.dtype)

    def _rescore(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        candidates: np.ndarray,
        k: int,
        dtype: type,
    ) -> np.ndarray:
        """Return each query's exact top `k` among its candidates, using Python integers if int64 could overflow."""
        vector_idx, query_idx = np.divmod(np.flatnonzero(candidates), len(queries))
        exact_dtype = dtype if np.issubdtype(dtype, np.integer) else object
        queries = queries.astype(exact_dtype)
        vectors = self.vectors.astype(exact_dtype)
        scores = np.zeros(len(query_idx), np.int64)
        batch_size = max(_VALUES_PER_BATCH // queries.shape[1], 1)
        for start in range(0, len(query_idx), batch_size):
            batch = slice(start, start + batch_size)
            products = np.einsum(
                "ij,ij->i",
                queries.take(query_idx[batch], axis=0),
                vectors.take(vector_idx[batch], axis=0),
            )
            scores[batch] = (
                products.clip(_SCORE_LIMITS.min, _SCORE_LIMITS.max)
                if exact_dtype is object
                else products
            )
        self.work["rescoring"] += len(query_idx) * queries.shape[1]
        top_idx = np.lexsort((~scores, query_idx))[
            positions_within_ranges(np.bincount(query_idx, minlength=len(queries))) < k
        ]
        return np.stack(
            [
                query_ids[query_idx[top_idx]],
                self.ids[vector_idx[top_idx]],
                scores[top_idx],
            ]
        )


def search_stripe(
    shards: Sequence[Shard], query_ids: np.ndarray, queries: np.ndarray, k: int
) -> np.ndarray:
    """Return the top `k` across shards as rows of query ids, vector ids and scores. Queries must be sorted by id."""
    top_hits = np.zeros((3, 0), np.int64)
    min_scores = np.full(len(queries), _SCORE_LIMITS.min)
    for shard in shards:
        hits = np.concatenate(
            [top_hits, *shard.search(query_ids, queries, k, min_scores)], axis=1
        )
        hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
        ranks = positions_within_ranges(np.unique(hits[0], return_counts=True)[1])
        top_hits, (kth_query_ids, _, kth_scores) = (
            hits[:, ranks < k],
            hits[:, ranks == k - 1],
        )
        min_scores[np.searchsorted(query_ids, kth_query_ids)] = kth_scores
    return top_hits


def _accumulator_type(max_sum: float) -> type:
    """Return the narrowest integer dtype for sums up to about `max_sum`, or float64 if int64 could overflow."""
    return next(
        (
            dtype
            for dtype in (np.int16, np.int32, np.int64)
            if 1.01 * max_sum < np.iinfo(dtype).max
        ),
        np.float64,
    )


def _kth_largest_lower_bound(bounds: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each column's k-th largest value, ranking only the maximum of each group of rows."""
    if len(bounds) < k:
        return np.full(bounds.shape[1], -np.inf)
    group_size = max(len(bounds) // (_GROUPS_PER_RESULT * k), 1)
    maxima = (
        bounds[: len(bounds) // group_size * group_size]
        .reshape(group_size, len(bounds) // group_size, -1)
        .max(axis=0)
    )
    return np.partition(np.ascontiguousarray(maxima.T), -k, axis=1)[:, -k]


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(max(num_partitions, 1)))


def _read_stored_blocks(folder: str, size: int) -> Iterator[pa.Table]:
    filesystem, base_path = resolve_file_system(folder)
    for file in filesystem.get_file_info(FileSelector(base_path)):
        if file.base_name.startswith("part-"):
            with pq.ParquetFile(file.path, filesystem=filesystem) as parquet_file:
                yield from map(pa.table, parquet_file.iter_batches(size))


def _build_shard(rows: pa.Table) -> pa.Table:
    shard = Shard.of(*_as_matrix(rows))
    int64_columns = {name: [getattr(shard, name).ravel()] for name in _WIDE}
    int32_columns = {name: [getattr(shard, name).astype(np.int32)] for name in _NARROW}
    return pa.table({"shard": rows["shard"][:1], **int64_columns, **int32_columns})


def _as_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order, and their vectors zero-padded to a common width."""
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(rows), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten()
    order = np.lexsort(matrix.T[::-1])
    ids, first_idx = np.unique(rows["vec_id"].to_numpy()[order], return_index=True)
    return ids, matrix[order[first_idx]]
