"""Fixity (integrity) checks for WARC replicas using Merkle trees.

The leaves are the hashes of the stored records. They are hashed in offset order into byte ranges of a file, then
regions, files, shelves (hash buckets of files) and a single root. A record's branch is determined by its offset,
not its ordinal position, so two trees stay aligned even where corruption has destroyed the record framing.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    sha2,
    shiftright,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from tallygrid.llm.warc import read_warc
from tallygrid.workspace import new_folder_path, stage

# A node at depth d is keyed by the first d of these columns. The root has depth 0, and a record uses all of them.
TREE_LEVELS = ("shelf", "file", "region", "range", "offset")
SHELVES, REGION_BITS, RANGE_BITS = 1024, 24, 16

_RECORDS_PER_TASK = 50_000


@dataclass(frozen=True)
class MerkleTree:
    """A replica's Merkle tree, stored at `path` as one table per depth. Retain it to audit the replica later."""

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls, spark: SparkSession, replica_path: str, path: str | None = None
    ) -> Self:
        """Build the tree, hashing each byte of the WARC files under `replica_path` once. Only digests are shuffled."""
        tree = cls(spark, str(path or new_folder_path(spark, "merkle-tree")))
        leaves = (
            read_warc(spark, replica_path, blocks=False)
            .drop("block")
            .withColumnRenamed("sha256", "digest")
        )
        nodes = leaves.withColumns(
            {
                "shelf": pmod(xxhash64("file"), lit(SHELVES)),
                "region": shiftright("offset", REGION_BITS),
                "range": shiftright("offset", RANGE_BITS),
            }
        )
        nodes = stage(nodes, tree._table(len(TREE_LEVELS)))
        for depth in reversed(range(len(TREE_LEVELS))):
            nodes = stage(
                _build_parent_nodes(nodes, depth + 1).coalesce(tree.width),
                tree._table(depth),
            )
        return tree

    @property
    def root(self) -> str:
        """The hex digest of the whole replica. All empty replicas have the same digest."""
        return self.nodes(0).first()["digest"].hex()

    @cached_property
    def width(self) -> int:
        """The target number of partitions and files per level, independent of the session's shuffle partitions."""
        return self.nodes(len(TREE_LEVELS)).count() // _RECORDS_PER_TASK + 1

    def nodes(self, depth: int) -> DataFrame:
        """Return the nodes at `depth`, each with its `digest`."""
        return self.spark.read.parquet(self._table(depth))

    def _table(self, depth: int) -> str:
        return f"{self.path}/depth-{depth}"


def _build_parent_nodes(children: DataFrame, depth: int) -> DataFrame:
    """Hash each parent's sorted child keys and digests, including the level name for domain separation."""
    *parent_keys, child_key = TREE_LEVELS[:depth]
    children_json = to_json(sort_array(collect_list(struct(child_key, "digest"))))
    return children.groupBy(*parent_keys).agg(
        unhex(sha2(children_json, 256)).alias("digest")
    )


def find_mismatches(trusted: MerkleTree, audited: MerkleTree) -> Iterator[DataFrame]:
    """Yield the mismatched nodes at each depth below the root, with both sides in `trusted` and `audited` structs.

    Only the children of the previous depth's mismatches are compared. Nothing is yielded if the roots match.
    """
    if trusted.root == audited.root:
        return
    mismatches = None
    for depth in range(1, len(TREE_LEVELS) + 1):
        join_keys = list(TREE_LEVELS[:depth])
        sides = []
        for side, tree in {"trusted": trusted, "audited": audited}.items():
            nodes = tree.nodes(depth)
            candidates = (
                nodes
                if mismatches is None
                else nodes.join(
                    mismatches.select(join_keys[:-1]), join_keys[:-1], "semi"
                )
            )
            sides.append(
                candidates.select(
                    *join_keys, struct(*nodes.drop(*join_keys).columns).alias(side)
                )
            )
        joined = (
            sides[0]
            .join(sides[1], join_keys, "full")
            .coalesce(max(trusted.width, audited.width))
        )
        mismatches = stage(
            joined.filter(~col("trusted.digest").eqNullSafe(col("audited.digest")))
        )
        yield mismatches


def locate_corruption(trusted: MerkleTree, audited: MerkleTree) -> DataFrame:
    """Return `file`, `offset`, `length`, `record_id` and `finding` for each difference between the replicas.

    A trusted record is `moved` if its bytes appear elsewhere in the file, `missing` if nothing starts at its offset,
    `replaced` if a different valid record does, and `corrupt` otherwise. Data at an offset absent from the trusted
    replica is `unexpected`, unless it is a moved record. Identical replicas produce no rows.
    """
    mismatches_by_depth = list(find_mismatches(trusted, audited))
    if not mismatches_by_depth:
        empty_df = trusted.nodes(len(TREE_LEVELS)).limit(0)
        return empty_df.select(
            "file",
            "offset",
            "length",
            "record_id",
            lit(None).cast("string").alias("finding"),
        )

    records = flagged = mismatches_by_depth[-1]
    for side, other in (("trusted", "audited"), ("audited", "trusted")):
        other_digests = records.select(
            "file", f"{other}.digest", lit(True).alias(f"{side}_moved")
        ).distinct()
        flagged = flagged.withColumn("digest", col(f"{side}.digest")).join(
            other_digests, ["file", "digest"], "left"
        )
    finding = (
        when(col("trusted").isNull(), when(col("audited_moved").isNull(), "unexpected"))
        .when(col("trusted_moved"), "moved")
        .when(col("audited").isNull(), "missing")
        .when(col("audited.sound"), "replaced")
        .otherwise("corrupt")
    )
    record = coalesce("trusted", "audited")
    record_columns = [record[name].alias(name) for name in ("length", "record_id")]
    return flagged.select(
        "file", "offset", *record_columns, finding.alias("finding")
    ).dropna(subset="finding")
