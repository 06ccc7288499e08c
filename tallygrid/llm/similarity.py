"""Similarity self-join of documents on the Jaccard similarity of their word n-grams.

1. Identical texts are deduplicated to one representative, the lowest `doc_id`.
2. Representatives are shuffled on their MinHash band hashes, and those that share a bucket are candidates. Oversized
   buckets are replaced by finer ones from `prefix_filter`, so that a widely shared passage takes linear work.
3. Candidate pairs are never materialized. Each candidate is assigned a `home` group, keyed by the lowest id in any
   of its buckets, and large groups are hash-partitioned into cells of bounded size. A text is replicated to one tile
   (a pair of cells) for every cell of each group it shares a bucket with. Each candidate pair is therefore compared
   in exactly one tile, no matter how many bands it shares.
4. A task verifies a whole tile on the full n-gram sets, and returns link counts and a spanning forest.

A large cluster of near duplicates would need quadratically many tiles, so the texts of a large group are first
compared with the group's consensus. Those close enough to it (the core) are provably all linked and skip pairwise
comparison with each other.

Every join on a text, bucket, home group or class reads a staged table, so adaptive execution can split skewed keys.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallygrid.llm.corpus import (
    select_texts_with_id,
    seeded_uniform,
    select_rows_by_id,
    split_batches,
    text_digest,
)
from tallygrid.llm.minhash import (
    Banding,
    split_lowercase_words,
    near_consensus,
    compute_overlaps,
)
from tallygrid.llm.prefix_filter import prefix_buckets
from tallygrid.operators.bloom import split_by_bloom_filter
from tallygrid.operators.graph import connected_components, find_component_roots
from tallygrid.operators.ranking import top_k
from tallygrid.workspace import stage, stage_large_rows

GRAM_WORDS = 5
THRESHOLD = 0.8

# Probability of finding a pair exactly at the threshold. It rises steeply above: the miss rate at 0.9 is 1 in 10^10.
RECALL = 0.9999
MAX_HASHES = 192

# Upper bound on the average number of texts per cell. Each text is weighted by ceil(n-grams / _GRAMS_PER_TEXT).
TEXTS_PER_CELL = 512
_GRAMS_PER_TEXT = 512

# A bucket is oversized if this many buckets of its size would exceed a cell's capacity.
_LARGE_BUCKETS_PER_CELL = 4

# Number of texts sampled per home group. The consensus is the set of n-grams found in a majority of them.
_CONSENSUS_SAMPLE_SIZE = 15

_CANDIDATES_PER_FILE = 20_000


class _Tile(NamedTuple):
    ids: np.ndarray
    copies: np.ndarray
    a: np.ndarray  # `a` and `b` are the endpoints of each link, as indices into `ids`
    b: np.ndarray
    similarity: np.ndarray


@dataclass(frozen=True)
class JaccardJoin:
    """The near-duplicate candidates of a corpus, ready for verification.

    Texts are never truncated. They are tokenized on whitespace and compared in lowercase. A text with fewer than n
    words is a single n-gram. A text that is null or has no words has no links. The threshold is inclusive. Rows
    with the same `doc_id` are deduplicated to the text with the lowest SHA-256, and rows with a null id are
    dropped. Other columns are ignored, and an empty table produces empty results.
    """

    members: DataFrame  # doc_id, its `representative`, and the representative's number of exact `copies`
    candidates: DataFrame
    n: int
    threshold: Fraction
    cell_texts: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        n: int = GRAM_WORDS,
        threshold: float = THRESHOLD,
        recall: float = RECALL,
        cell_texts: int = TEXTS_PER_CELL,
    ) -> Self:
        """Find candidates with MinHash LSH. Bands and rows are chosen to reach `recall` at `threshold`."""
        texts = select_texts_with_id(docs)
        signatures = stage(
            _compute_signatures(
                texts, n, Banding.for_recall(threshold, recall, MAX_HASHES)
            )
        )
        representatives = stage(_collapse_exact_duplicates(signatures))
        digest_lookup = representatives.select(
            "digest", col("doc_id").alias("first"), "copies"
        )
        members = signatures.join(digest_lookup, "digest", "left").select(
            "doc_id",
            coalesce("first", "doc_id").alias("representative"),
            coalesce("copies", lit(1)).alias("copies"),
        )
        exact_threshold = Fraction(threshold).limit_denominator()
        candidates = stage_large_rows(
            _find_candidates(
                representatives,
                texts,
                n,
                exact_threshold,
                cell_texts // _LARGE_BUCKETS_PER_CELL,
            )
        )
        return cls(members, candidates, n, exact_threshold, cell_texts)

    def pairs(self) -> DataFrame:
        """Return each linked pair of representatives once, as `doc_id`, the higher `other_id` and `similarity`.

        A large near-duplicate cluster has quadratically many pairs. `classes` counts them without materializing them.
        """
        return self._per_tile(
            self.tiles(),
            _list_links,
            "doc_id bigint, other_id bigint, similarity double",
        )

    def classes(self) -> DataFrame:
        """Return each `doc_id` with `class_id` (its component's lowest id) and `n_links` (similar document count)."""
        cores = self.cores()
        verified = self._per_tile(
            self.tiles(cores),
            _summarize_links,
            "node bigint, root bigint, links bigint",
        )
        summaries = stage(verified.union(self._links_within(cores)))

        edges = summaries.filter(col("node") != col("root")).select(
            col("root").alias("a"), col("node").alias("b")
        )
        link_counts = summaries.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = self._stage(connected_components(edges).join(link_counts, "node"))
        labeled = nodes.join(
            self._stage(
                nodes.groupBy("component").agg(F.min("node").alias("class_id"))
            ),
            "component",
        )
        return self.members.join(
            labeled, col("representative") == col("node"), "left"
        ).select(
            "doc_id",
            coalesce("class_id", "representative").alias("class_id"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        )

    def cores(self) -> DataFrame:
        """Return the `doc_id`, `home` and `copies` of texts close to the consensus of a multi-cell home group."""
        n, threshold = self.n, self.threshold

        def find_core(table: pa.Table) -> pa.Table:
            is_sample = table["votes"].to_numpy()
            is_close = near_consensus(
                table["text"].combine_chunks(), n, is_sample, threshold
            )
            return table.select(["doc_id", "home", "copies"]).filter(
                is_close & ~is_sample
            )

        large_groups = self._stage(
            self._cells_per_home(self.candidates).filter(col("cells") > 1)
        )
        group_members = self.candidates.select("doc_id", "home", "copies", "text").join(
            large_groups, "home"
        )
        sample = top_k(
            group_members,
            ["home"],
            [seeded_uniform(), "doc_id"],
            _CONSENSUS_SAMPLE_SIZE,
        ).drop("position")
        partitioned = group_members.select(
            "*", _hash_block_id().alias("block"), lit(False).alias("votes")
        )
        combined = partitioned.union(
            sample.select("*", _explode_block_ids(), lit(True))
        )
        return stage(
            combined.groupBy("home", "block").applyInArrow(
                find_core, "doc_id long, home long, copies long"
            )
        )

    def _cells_per_home(self, candidates: DataFrame) -> DataFrame:
        total_weight = F.sum(ceil(col("grams") / _GRAMS_PER_TEXT))
        return candidates.groupBy("home").agg(
            ceil(total_weight / self.cell_texts).alias("cells")
        )

    def tiles(self, cores: DataFrame | None = None) -> DataFrame:
        """Return one row per text and tile to verify. Each core is a separate group that skips self-comparison."""
        flagged = self.candidates.withColumn("core", lit(False))
        if cores is not None:
            core_flags = cores.select("doc_id", lit(True).alias("core"))
            flagged = self.candidates.join(core_flags, "doc_id", "left").fillna(
                {"core": False}
            )
        routes = self._plan_visits(flagged.withColumn("home", struct("home", "core")))
        routed = self.candidates.join(routes, "doc_id").select(
            "doc_id", "copies", "text", "cell", inline("meets")
        )
        other_cell = xxhash64("home", "block")
        tile_key = [
            least("cell", other_cell).alias("low_cell"),
            greatest("cell", other_cell).alias("high_cell"),
        ]
        return routed.withColumn("block", _explode_block_ids()).select(
            *tile_key, "cell", "doc_id", "copies", "text"
        )

    def _per_tile(
        self, tiles: DataFrame, to_table: Callable[[_Tile], pa.Table], schema: str
    ) -> DataFrame:
        n, threshold = self.n, self.threshold

        def verify_tile(table: pa.Table) -> pa.Table:
            return to_table(_verify_candidates(table, n, threshold))

        return tiles.groupBy("low_cell", "high_cell").applyInArrow(verify_tile, schema)

    def _plan_visits(self, candidates: DataFrame) -> DataFrame:
        """Return each `doc_id` with its `cell` and `meets`, the home groups to compare with and their cell counts."""
        memberships = candidates.select(
            "doc_id", "home", explode("buckets").alias("bucket")
        )
        member_counts = memberships.groupBy("bucket", "home").agg(
            count("*").alias("present")
        )
        bucket_groups = self._stage(
            member_counts.join(self._stage(self._cells_per_home(candidates)), "home")
        )
        is_own_group = col("own_home") == col("home")
        needs_comparison = ~is_own_group | ((col("present") > 1) & ~col("home.core"))
        doc_groups = memberships.withColumnRenamed("home", "own_home").join(
            bucket_groups, "bucket"
        )
        return doc_groups.groupBy("doc_id").agg(
            collect_set(when(needs_comparison, struct("home", "cells"))).alias("meets"),
            F.max(when(is_own_group, xxhash64("home", _hash_block_id()))).alias("cell"),
        )

    def _links_within(self, cores: DataFrame) -> DataFrame:
        """Derive the `_summarize_links` output for each core without comparing its texts, since all are linked."""
        totals = cores.groupBy("home").agg(
            F.min("doc_id").alias("root"), F.sum("copies").alias("documents")
        )
        return cores.join(self._stage(totals), "home").select(
            "doc_id", "root", col("documents") - col("copies")
        )

    def _stage(self, df: DataFrame) -> DataFrame:
        """Coalesce and stage a narrow table of candidate data, which may be small relative to the shuffle width."""
        return stage(df.coalesce(self._files))

    @cached_property
    def _files(self) -> int:
        return self.candidates.count() // _CANDIDATES_PER_FILE + 1


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per `JaccardJoin` class, with all columns: the lowest id and the text that was compared."""
    return select_rows_by_id(
        docs, JaccardJoin.of(docs).classes().filter(col("doc_id") == col("class_id"))
    )


def _hash_block_id() -> Column:
    return pmod(xxhash64("doc_id"), col("cells"))


def _explode_block_ids() -> Column:
    return explode(sequence(lit(0), col("cells") - 1))


def _compute_signatures(texts: DataFrame, n: int, banding: Banding) -> DataFrame:
    """Return one row per `doc_id` with its text `digest`, n-gram count (`grams`) and `buckets`, one per band."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            gram_hashes, offsets = split_lowercase_words(batch["text"]).gram_hashes(n)
            with_counts = batch.drop_columns("text").append_column(
                "grams", pa.array(np.diff(offsets))
            )
            yield with_counts.append_column(
                "buckets", pa.array(list(banding.band_hashes(gram_hashes, offsets)))
            )

    schema = "doc_id bigint, digest binary, grams bigint, buckets array<bigint>"
    signatures = texts.withColumn("digest", text_digest()).mapInArrow(
        hash_batches, schema
    )
    deduplicated = signatures.groupBy("doc_id").agg(
        F.min(struct("digest", "grams", "buckets")).alias("signature")
    )
    return deduplicated.select("doc_id", "signature.*")


def _collapse_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct text with at least one word, with its lowest `doc_id` and number of `copies`."""
    shared_columns = [any_value(name).alias(name) for name in ("grams", "buckets")]
    by_text = signatures.filter(col("grams") > 0).groupBy("digest")
    return by_text.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *shared_columns
    )


def _find_candidates(
    representatives: DataFrame,
    texts: DataFrame,
    n: int,
    threshold: Fraction,
    max_bucket_size: int,
) -> DataFrame:
    """Return the representatives that share a bucket, with their shared `buckets`, `home` and `text`."""
    banded = stage(
        _filter_shared_buckets(
            representatives.select("doc_id", explode("buckets").alias("bucket"))
        )
    )
    is_oversized = col("members") > max_bucket_size
    candidate_ids = banded.groupBy("doc_id").agg(bool_or(is_oversized).alias("crowded"))
    candidates = stage(
        candidate_ids.join(representatives.drop("buckets", "digest"), "doc_id")
    )
    prefiltered, _ = split_by_bloom_filter(texts, candidates, "doc_id")
    with_text = stage_large_rows(
        top_k(
            prefiltered.join(candidates, "doc_id"), ["doc_id"], [text_digest()], 1
        ).drop("position")
    )

    memberships = banded.filter(~is_oversized)
    if not candidates.filter("crowded").isEmpty():
        memberships = memberships.union(
            _filter_shared_buckets(
                prefix_buckets(with_text.filter("crowded"), n, threshold)
            )
        )
    by_text = memberships.groupBy("doc_id")
    neighbors = stage(
        by_text.agg(
            F.min("lowest").alias("neighbor"), collect_list("bucket").alias("buckets")
        )
    )
    # Use the lowest neighbor's lowest neighbor, so a cluster stays in one group even if its lowest id is peripheral.
    home_lookup = neighbors.select("doc_id", "neighbor").toDF("neighbor", "home")
    return with_text.join(neighbors.join(home_lookup, "neighbor"), "doc_id").drop(
        "crowded", "neighbor"
    )


def _filter_shared_buckets(memberships: DataFrame) -> DataFrame:
    """Keep the (`bucket`, `doc_id`) rows of multi-member buckets, adding the `members` count and `lowest` id."""
    bucket_stats = memberships.groupBy("bucket").agg(
        F.min("doc_id").alias("lowest"), count("*").alias("members")
    )
    return memberships.join(stage(bucket_stats.filter(col("members") > 1)), "bucket")


def _verify_candidates(table: pa.Table, n: int, threshold: Fraction) -> _Tile:
    """Find the links between a tile's two cells, or within the cell if both are the same."""
    table = table.sort_by("doc_id")
    ids, cells, copies = (
        table[name].to_numpy() for name in ("doc_id", "cell", "copies")
    )
    low_cell, high_cell = (table[name][0].as_py() for name in ("low_cell", "high_cell"))
    intersection, union = compute_overlaps(
        table["text"].combine_chunks(), n, cells == low_cell, cells == high_cell
    )
    is_linked = intersection * threshold.denominator >= union * threshold.numerator
    a, b = np.nonzero(np.triu(is_linked, 1) if low_cell == high_cell else is_linked)
    similarity = intersection[a, b] / union[a, b]
    return _Tile(
        ids,
        copies,
        np.flatnonzero(cells == low_cell)[a],
        np.flatnonzero(cells == high_cell)[b],
        similarity,
    )


def _list_links(tile: _Tile) -> pa.Table:
    a, b = tile.ids[tile.a], tile.ids[tile.b]
    return pa.table(
        {
            "doc_id": np.minimum(a, b),
            "other_id": np.maximum(a, b),
            "similarity": tile.similarity,
        }
    )


def _summarize_links(tile: _Tile) -> pa.Table:
    """Return one row per linked text, with the lowest id reachable in the tile and its number of linked documents."""
    num_nodes = len(tile.ids)
    link_counts = np.bincount(tile.a, tile.copies[tile.b], num_nodes) + np.bincount(
        tile.b, tile.copies[tile.a], num_nodes
    )
    roots = tile.ids[find_component_roots(tile.a, tile.b, num_nodes)]
    return pa.table(
        {"node": tile.ids, "root": roots, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)
