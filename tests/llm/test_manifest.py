"""Test the Merkle manifest against an in-memory reference tree built level by level. All documents are synthetic."""

import hashlib
from itertools import batched

import pytest
from pyspark.sql.functions import col, lit

from tallygrid.llm.manifest import Manifest, compute_root_from_proof, proof_digest
from tallygrid.llm.time_forward import TreeShape
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import frame, rows

CONFLICTING_COLUMNS = (
    "tree",
    "index",
    "width",
    "digest",
    "serial",
    "leaves",
    "root",
    "proof",
    "claim",
    "position",
)


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def compute_leaf_hash(row: tuple) -> str:
    return sha256_hex(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[str]]:
    """Return the root hash and the concatenated sibling hashes on each leaf's path to the root."""
    siblings, span = [""] * len(nodes), 1
    while len(nodes) > 1:
        groups = list(batched(nodes, arity))
        for leaf in range(len(siblings)):
            group_index, offset = divmod(leaf // span, arity)
            siblings[leaf] += "".join(
                groups[group_index][:offset] + groups[group_index][offset + 1 :]
            )
        nodes = [sha256_hex("".join(group)) for group in groups]
        span = span * arity
    return nodes[0], siblings


def build_reference_manifest(docs: list[tuple], arity: int = 8) -> list[tuple]:
    """Return sorted (leaf, subroot, root, proof digest) tuples, one per row."""
    trees = []
    for lang in sorted(
        {row[2] for row in docs},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    ):
        leaves = [
            leaf
            for *_, leaf in sorted(
                (r[0] is not None, r[0] or 0, compute_leaf_hash(r))
                for r in docs
                if r[2] == lang
            )
        ]
        trees.append((leaves, *build_reference_merkle_tree(leaves, arity)))
    root, subroot_proofs = build_reference_merkle_tree(
        [subroot for _, subroot, _ in trees], arity
    )
    return sorted(
        (leaf, subroot, root, sha256_hex(leaf_proof + subroot_proof))
        for (leaves, subroot, siblings), subroot_proof in zip(trees, subroot_proofs)
        for leaf, leaf_proof in zip(leaves, siblings)
    )


def table(spark, docs: list[tuple]):
    schema = "doc_id bigint, source string, lang string, n_chars bigint, text string"
    return frame(spark, schema, docs).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )


def corpus(counts_by_lang: dict) -> list[tuple]:
    langs = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    return [
        ((n * 7919) % 10_007 - 50, "web", lang, n, f"Text {n}")
        for n, lang in enumerate(langs)
    ]


EDGE_CASE_ROWS = [
    (20_000 + n, None, "en", None, text) for n, text in enumerate(EDGE_CASE_TEXTS)
]
EDGE_CASE_ROWS += [
    (None, None, None, None, None),
    (None, "", "", 0, ""),
    (3, "b", "en", 1, "-"),
]
EDGE_CASE_ROWS += [(3, "a", "en", 1, "x")] * 40
DOC_COUNTS_BY_LANGUAGE = {
    "en": 4_100,
    "de": 512,
    "é": 513,
    None: 8,
    "Z": 9,
    "\U0001f642": 1,
    "￿": 64,
} | dict.fromkeys("abc", 2)


@pytest.mark.parametrize(
    ("docs", "shape"),
    [
        (corpus(DOC_COUNTS_BY_LANGUAGE) + EDGE_CASE_ROWS, TreeShape()),
        (corpus({"en": 17, "de": 4, "es": 5, "fr": 1, "it": 2}), TreeShape(2, 2)),
        (corpus({"en": 1}), TreeShape()),
    ],
)
def test_digests_and_proofs_match_reference_tree(spark, docs, shape):
    proofs = Manifest.build(table(spark, docs), shape=shape).proofs()
    actual = rows(
        proofs.select(
            "leaf", "subroot", "root", proof_digest(), compute_root_from_proof("leaf")
        )
    )
    assert [row[:4] for row in actual] == build_reference_manifest(docs, shape.arity)
    assert all(recomputed_root == root for _, _, root, _, recomputed_root in actual)


def test_reopened_manifest_detects_changed_missing_and_added_documents(spark, tmp_path):
    docs = [(n, "web", "en" if n % 2 else None, n, "Same") for n in range(30)] + [
        (7, "web", "en", 7, "Twin")
    ]
    original = Manifest.build(table(spark, docs), tmp_path / "manifest")
    manifest = Manifest.open(spark, tmp_path / "manifest")
    assert manifest.root == original.root == build_reference_manifest(docs)[0][2]

    modified_df = table(
        spark,
        [
            (0, "web", None, 0, "same"),
            (1, "web", "de", 1, "Same"),
            *docs[3:],
            (99, *docs[0][1:]),
        ],
    )
    audit = rows(
        manifest.audit(modified_df).select(
            "verified", "doc_id", col("folded_root").isNull()
        )
    )
    assert audit[:3] == [(False, 0, False), (False, 1, False), (False, 2, True)]
    assert audit[3:] == sorted((True, doc[0], False) for doc in docs[3:])
    assert rows(manifest.strangers(modified_df)) == [(99,)]


def test_empty_table_has_no_root(spark):
    manifest = Manifest.build(table(spark, []))
    assert (
        manifest.root is None
        and rows(manifest.audit(table(spark, corpus({"en": 2})))) == []
    )


def test_text_only_manifest_audits_each_document_once_by_id(spark):
    def make_docs_df(*texts: str):
        return table(spark, [(n, "web", "en", 1, text) for n, text in enumerate(texts)])

    manifest = Manifest.build(make_docs_df("a", "a", "b", "c", "a"), fields=["text"])
    audit = manifest.audit(make_docs_df("a", "a", "c", "b"))
    assert rows(audit, "doc_id", "verified") == [
        (0, True),
        (1, True),
        (2, False),
        (3, False),
        (4, False),
    ]
    assert rows(audit.filter("folded_root IS NULL"), "doc_id") == [(4,)]
