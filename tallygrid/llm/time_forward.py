"""Build a forest of Merkle trees and generate its inclusion proofs using time-forward processing.

A node is labeled by its level and its index within that level, so children sort before their parent. There are no
lookups between nodes. A sweep processes them in label order, and each reads its inputs from a priority queue:

- In the forward sweep, a node receives its children's digests and sends its own digest to its parent.
- In the backward sweep, a node receives the proof from itself to the root and sends each child that suffix with the
  child's siblings prepended.

The queue is external. Levels are grouped into tiers, and messages for a later tier are stored in that tier's table
in shared storage, which Spark sorts and groups by block. A block is the subtree below one node of the next tier.
Blocks are independent, so tasks sweep them in parallel, each holding its own messages in a small heap.
"""

import hashlib
import heapq
from dataclasses import dataclass
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tallygrid.sources.files import Folder
from tallygrid.workspace import stage

# A digest sent to a parent, with the sender's tree, its index within its level, and that level's node count.
DIGEST_MESSAGE_SCHEMA = "tree string, index bigint, width bigint, digest string"

# For each level from leaf to root, the concatenated digests of the left and right siblings.
PROOF_TYPE = "array<struct<left: string, right: string>>"
_ARROW_PROOF_TYPE = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))

NodeLabel = tuple[int, int]


class TreeShape(NamedTuple):
    """Tree layout in which every `arity` consecutive nodes share a parent. `tier_levels` does not affect digests."""

    arity: int = 8
    tier_levels: int = 3

    @property
    def block_size(self) -> int:
        return self.arity**self.tier_levels

    def height(self, width: int) -> int:
        """Return the number of levels above a level with `width` nodes."""
        return next(levels for levels in range(64) if self.arity**levels >= width)


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees stored as tier tables under `folder`: leaves in tier 0, and one root per tree in the last tier."""

    folder: Folder
    shape: TreeShape

    @classmethod
    def grow(cls, leaves: DataFrame, folder: Folder, shape: TreeShape) -> Self:
        """Build the forest with a forward sweep. `leaves` needs at least the columns of `DIGEST_MESSAGE_SCHEMA`."""

        def hash_block(block: pa.Table) -> pa.Table:
            first_row = block.slice(0, 1).to_pylist()[0]
            parent = {
                "index": first_row["index"] // shape.block_size,
                "width": -(-first_row["width"] // shape.block_size),
            }
            return pa.Table.from_pylist(
                [first_row | parent | {"digest": _sweep_forward(block, shape)[0]}],
                block.schema,
            )

        pending = stage(leaves, f"{folder.path}/tier-0").select(
            *StructType.fromDDL(DIGEST_MESSAGE_SCHEMA).names
        )
        num_levels = shape.height(pending.agg(F.max("width")).first()[0] or 0)
        for tier in range(1, max(-(-num_levels // shape.tier_levels), 1) + 1):
            pending = stage(
                _group_by_block(pending, shape).applyInArrow(
                    hash_block, DIGEST_MESSAGE_SCHEMA
                ),
                f"{folder.path}/tier-{tier}",
            )
        return cls(folder, shape)

    @property
    def leaves(self) -> DataFrame:
        """The input leaves, unchanged."""
        return self._tier(0)

    @property
    def roots(self) -> DataFrame:
        """The root `digest` of each `tree`."""
        return self._tier(self._last_tier).select("tree", "digest")

    def with_proofs(self, leaves: DataFrame, roots: DataFrame) -> DataFrame:
        """Run the backward sweep to add the tree's `root` and an inclusion `proof` to each leaf.

        `leaves` are this forest's leaves, optionally with extra columns. `roots` are its roots with a `proof` column,
        which continues upward from each root and is appended to the proof of every leaf in that tree.
        """
        shape = self.shape

        def add_block_proofs(block: pa.Table, parent_messages: pa.Table) -> pa.Table:
            [message] = parent_messages.to_pylist()
            proofs = pa.array(
                _sweep_backward(block, message["index"], message["proof"], shape),
                _ARROW_PROOF_TYPE,
            )
            return block.append_column(
                "root", pa.repeat(message["root"], len(block))
            ).append_column("proof", proofs)

        def propagate_proofs(nodes: DataFrame, messages: DataFrame) -> DataFrame:
            schema = StructType(
                [*nodes.schema, *StructType.fromDDL(f"root string, proof {PROOF_TYPE}")]
            )
            blocks = _group_by_block(nodes, shape).cogroup(
                messages.groupBy("tree", "index")
            )
            return blocks.applyInArrow(add_block_proofs, schema)

        pending = roots.select(
            "tree",
            lit(0).cast("bigint").alias("index"),
            col("digest").alias("root"),
            "proof",
        )
        for tier in range(self._last_tier - 1, 0, -1):
            pending = stage(
                propagate_proofs(self._tier(tier), pending).select(*pending.columns)
            )
        return propagate_proofs(leaves, pending)

    @property
    def _last_tier(self) -> int:
        return len(self.folder.names()) - 1

    def _tier(self, tier: int) -> DataFrame:
        return self.folder.spark.read.parquet(f"{self.folder.path}/tier-{tier}")


def _group_by_block(messages: DataFrame, shape: TreeShape) -> GroupedData:
    return messages.groupBy("tree", expr(f"index DIV {shape.block_size}"))


def _sweep_forward(
    block: pa.Table, shape: TreeShape
) -> tuple[str, dict[NodeLabel, list[str]]]:
    """Hash one block bottom-up. Return its root digest and the child digests of each internal node."""
    top_level = min(shape.tier_levels, shape.height(block["width"][0].as_py()))
    messages = zip(block["index"].to_pylist(), block["digest"].to_pylist())
    queue = [((1, index // shape.arity), index, digest) for index, digest in messages]
    heapq.heapify(queue)
    child_digests = {}
    while (label := queue[0][0]) < (top_level + 1, 0):
        children = child_digests[label] = []
        while queue and queue[0][0] == label:
            children.append(heapq.heappop(queue)[2])
        level, index = label
        digest = hashlib.sha256("".join(children).encode()).hexdigest()
        heapq.heappush(queue, ((level + 1, index // shape.arity), index, digest))
    return queue[0][2], child_digests


def _sweep_backward(
    block: pa.Table, block_index: int, suffix: list[dict], shape: TreeShape
) -> list[list[dict]]:
    """Sweep one block top-down and return the proof for each row. Labels are negated to get max-heap ordering.

    Recomputing sibling digests with a forward sweep is cheaper than storing and shuffling the internal nodes.
    """
    _, child_digests = _sweep_forward(block, shape)
    top_level, _ = max(child_digests, default=(0, 0))
    queue = [(-top_level, -block_index, suffix)]
    while queue[0][0] < 0:
        level, index, suffix = heapq.heappop(queue)
        children = child_digests[-level, -index]
        for position in range(len(children)):
            siblings = {
                "left": "".join(children[:position]),
                "right": "".join(children[position + 1 :]),
            }
            heapq.heappush(
                queue, (level + 1, index * shape.arity - position, [siblings, *suffix])
            )
    proofs = {-index: proof for _, index, proof in queue}
    return [proofs[index] for index in block["index"].to_pylist()]
