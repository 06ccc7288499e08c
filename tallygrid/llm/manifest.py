"""A Merkle manifest of a corpus: a single root digest and an inclusion proof for each document.

Each language has its own tree, whose leaves are its documents ordered by id. The roots of these trees (subroots)
are the leaves of a top-level tree. Both levels are hashed by `time_forward`. Texts are read once and never
shuffled, and a language of any size is distributed across tasks.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    transform,
)

from tallygrid.functions.columns import ColumnOrName, column
from tallygrid.llm.time_forward import PROOF_TYPE, MerkleForest, TreeShape
from tallygrid.operators.joins import join_null_safe
from tallygrid.operators.ranking import add_positions, add_running_total_by_range
from tallygrid.sources.files import Folder
from tallygrid.workspace import new_folder_path, stage

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_METADATA_FILE = "manifest.json"


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Return the hex SHA-256 of a row's fields, each encoded as `<byte length>:<text>`, or as `-` if null."""
    texts = [col(name).cast("string") for name in fields]
    encoded = [
        coalesce(concat(octet_length(text), lit(":"), text), lit("-")) for text in texts
    ]
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(
    leaf: ColumnOrName, proof: ColumnOrName = "proof"
) -> Column:
    """Recompute the Merkle root from a leaf digest and its proof, without reading the manifest."""
    return aggregate(
        proof,
        column(leaf),
        lambda acc, step: sha2(concat(step["left"], acc, step["right"]), 256),
    )


def proof_digest(proof: ColumnOrName = "proof") -> Column:
    """Return the SHA-256 of all sibling digests in a proof, concatenated level by level from left to right."""
    return sha2(
        array_join(
            transform(proof, lambda step: concat(step["left"], step["right"])), ""
        ),
        256,
    )


@dataclass(frozen=True)
class Manifest:
    """A manifest stored under `folder`. Publish its `root`, and keep the folder for later proofs and audits.

    Null and empty values hash differently in every field, and texts are never truncated. Languages are sorted in
    byte order, nulls first. Null ids sort first within their language. Rows with duplicate ids each get a leaf,
    ordered by digest. A single leaf is its own subroot, and a single subroot is the root. Columns not listed in
    `fields` are ignored. An empty table has no root and no proofs.
    """

    folder: Folder
    root: str | None
    fields: Sequence[str]
    shape: TreeShape

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        fields: Sequence[str] = LEAF_FIELDS,
        shape: TreeShape = TreeShape(),
    ) -> Self:
        """Build a manifest in a new folder. The metadata file is written last and serves as the completion marker."""
        folder = Folder(
            docs.sparkSession, path or new_folder_path(docs.sparkSession, "manifest")
        )
        hashed = docs.select(
            col("lang").alias("tree"), "doc_id", leaf_digest(fields).alias("digest")
        )
        # The serial number is a tiebreaker that lets any number of duplicate rows spread across range partitions.
        numbered = stage(
            hashed.withColumns(
                {"serial": monotonically_increasing_id(), "leaves": lit(1)}
            )
        )
        ranked = add_running_total_by_range(
            numbered, ["tree"], ["doc_id", "digest", "serial"], "leaves"
        )
        leaves = ranked.select(
            "tree",
            *_index_and_width_columns("leaves_so_far", "leaves_total"),
            "digest",
            "doc_id"
        )
        language_forest = MerkleForest.grow(leaves, folder / "languages", shape)

        subroots = add_positions(
            language_forest.roots.withColumnRenamed("tree", "lang"), [], ["lang"]
        )
        leaves = subroots.select(
            lit("").alias("tree"),
            *_index_and_width_columns("position", "group_size"),
            "digest",
            "lang"
        )
        root_row = MerkleForest.grow(leaves, folder / "top", shape).roots.first()
        folder.create_text(
            _METADATA_FILE,
            json.dumps(
                {"root": root_row and root_row.digest, "fields": fields, "shape": shape}
            ),
        )
        return cls.open(docs.sparkSession, folder.path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load an existing manifest from `path`."""
        folder = Folder(spark, path)
        metadata = json.loads(folder.read_text(_METADATA_FILE))
        return cls(
            folder, metadata["root"], metadata["fields"], TreeShape(*metadata["shape"])
        )

    def proofs(self) -> DataFrame:
        """Return each document's `doc_id`, `lang`, `leaf` digest, language `subroot`, `root` and `proof`."""
        return self._with_proofs(self._forest("languages").leaves)

    def audit(self, docs: DataFrame) -> DataFrame:
        """Return `proofs` with a `folded_root` recomputed from each document's row in `docs`, and a `verified` flag.

        `folded_root` is null for documents missing from `docs`. For duplicate ids in `docs`, an unchanged row is used
        if there is one, otherwise the row with the lowest digest. A row only verifies its own id, even if `fields`
        excludes the id. Use `strangers` to find ids that are not in the manifest.
        """
        digests = stage(
            docs.select("doc_id", leaf_digest(self.fields).alias("digest")).distinct()
        )
        fallback_digests = stage(
            digests.groupBy("doc_id").agg(F.min("digest").alias("other"))
        )
        leaves = self._forest("languages").leaves
        matched = join_null_safe(
            leaves,
            digests.withColumn("same", col("digest")),
            ["doc_id", "digest"],
            "left",
        )
        candidates = join_null_safe(matched, fallback_digests, ["doc_id"], "left")
        proofs = self._with_proofs(
            candidates.select(
                *leaves.columns, coalesce("same", "other").alias("claim")
            ),
            "claim",
        )
        recomputed = proofs.withColumn(
            "folded_root", compute_root_from_proof("claim")
        ).drop("claim")
        return recomputed.withColumn(
            "verified", col("folded_root").eqNullSafe(col("root"))
        )

    def strangers(self, docs: DataFrame) -> DataFrame:
        """Return the distinct `doc_id` values in `docs` that are not in the manifest."""
        return (
            docs.select("doc_id")
            .distinct()
            .subtract(self._forest("languages").leaves.select("doc_id").distinct())
        )

    def _with_proofs(self, leaves: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Attach proofs to `leaves`. Proofs are large, so join other columns first and list them in `passthrough_cols`."""
        top_forest = self._forest("top")
        subroots = top_forest.with_proofs(
            top_forest.leaves,
            top_forest.roots.withColumn("proof", array().cast(PROOF_TYPE)),
        )
        proof_suffixes = subroots.select(col("lang").alias("tree"), "digest", "proof")
        proofs = self._forest("languages").with_proofs(leaves, proof_suffixes)
        renamed = proofs.withColumnsRenamed(
            {"tree": "lang", "digest": "leaf", "root": "subroot"}
        )
        root = lit(self.root).cast("string").alias("root")
        return renamed.select(
            "doc_id", "lang", "leaf", "subroot", root, "proof", *passthrough_cols
        )

    def _forest(self, name: str) -> MerkleForest:
        return MerkleForest(self.folder / name, self.shape)


def _index_and_width_columns(position: str, size: str) -> list[Column]:
    return [(col(position) - 1).alias("index"), col(size).alias("width")]
