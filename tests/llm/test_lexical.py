"""Test BM25 ranking with document trees against a brute-force reference."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallygrid.llm.document_tree import (
    TopKHits,
    DocumentTree,
    Query,
    compute_length_norms,
)
from tallygrid.llm.lexical import BLOCKS_PER_PASS, rank_documents, split_terms
from tallygrid.llm.queries import benchmark_matches
from tallygrid.sqlspec import load_sql
from tests.llm.support import EDGE_CASE_TEXTS, run_corpus_sql, documents, generate_text
from tests.plan_log import recorded_plans
from tests.support import assert_tables_equal, frame, rows, sample_dir


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_top_k(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    vectors = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if doc_id is not None and extract_terms(text)
    ]
    num_docs = len(vectors)
    total_length = sum(vector.total() for _, vector in vectors)
    doc_freqs = Counter(term for _, vector in vectors for term in vector)
    results = []
    for item_id, text in items:
        scores = []
        for doc_id, tf in vectors:
            length_norm, score = 25 + 75 * tf.total() * num_docs // total_length, 0
            for term in extract_terms(text):
                idf = math.floor(
                    1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
                )
                score += idf * (10**9 * tf[term] // (1000 * tf[term] + 8 * length_norm))
            scores.append((-score, doc_id))
        top_k = sorted(pair for pair in scores if pair[0] < 0)[:k]
        results += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def make_items_df(spark, items: list[tuple]):
    return frame(spark, "item_id bigint, text string", items).withColumns(
        {"block": lit("x"), "size": lit("x")}
    )


@given(st.lists(st.text()))
def test_split_terms_matches_reference_regex(texts):
    terms, lengths = split_terms(pa.array(["skipped", *texts])[1:])
    assert terms.to_pylist() == [term for text in texts for term in extract_terms(text)]
    assert lengths.tolist() == [len(extract_terms(text)) for text in texts]


@pytest.mark.parametrize("limits", [{}, {"block_bytes": 700, "tree_cells": 3_000}])
def test_rankings_match_brute_force(spark, limits):
    docs = [(n, generate_text(n, 5 + n % 90)) for n in range(300)] + [
        (1000 - n, generate_text(7, 12).upper()) for n in range(150)
    ]
    docs += [
        *enumerate(EDGE_CASE_TEXTS, 2000),
        (None, generate_text(7, 12)),
        (-(2**63), generate_text(7, 12)),
        (5, "ab a"),
        (5, "ab a"),
    ]
    items = [(n, generate_text(n, 12)) for n in range(15)] + [
        (20, "AB ab a"),
        (21, None),
        (22, "?!"),
        (23, "unheard"),
    ]
    items += [(24, "Naïve ÄRGER Ärger 🙂🙂 12")]
    items_df = make_items_df(
        spark, [*items, (None, "ta"), (20, "later in byte order"), items[0]]
    )
    assert rows(
        rank_documents(documents(spark, docs), items_df, 5, **limits)
    ) == brute_force_top_k(docs, items, 5)


def test_item_blocks_share_corpus_scans(spark, tmp_path):
    docs = [(n, generate_text(n, 5 + n % 40)) for n in range(120)]
    items = [(n, generate_text(n, 4)) for n in range(BLOCKS_PER_PASS)] + [
        (-1, None),
        (100, "unheard"),
        (101, generate_text(9, 9)),
    ]
    documents(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    with recorded_plans(spark) as plans:
        actual = rows(
            rank_documents(
                docs_df, make_items_df(spark, items), 3, block_bytes=16, tree_cells=200
            )
        )
    assert actual == brute_force_top_k(docs, items, 3)
    item_bytes = sum(len(text or "") + 16 for _, text in items)
    assert (
        1
        < len(plans.scans_of("documents"))
        <= math.ceil(item_bytes / (16 * BLOCKS_PER_PASS))
        < 5
    )


def test_term_in_every_document_scores_zero_in_large_corpus(spark):
    docs = [(n, "common rare" if n == 9 else "common") for n in range(600)]
    items = [(1, "common"), (2, "common rare")]
    actual = rows(rank_documents(documents(spark, docs), make_items_df(spark, items)))
    assert actual == brute_force_top_k(docs, items, 10) and [
        row[:3] for row in actual
    ] == [(2, 1, 9)]


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, None)])]
)
def test_empty_or_null_input_returns_no_rows(spark, docs, items):
    ranked_df = rank_documents(documents(spark, docs), make_items_df(spark, items))
    assert ranked_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert rows(ranked_df) == []


def build_document_tree(vectors: list[list[int]], vocabulary_size: int) -> DocumentTree:
    doc_indices = np.repeat(np.arange(len(vectors)), list(map(len, vectors)))
    norms = compute_length_norms(
        np.bincount(doc_indices), len(vectors), len(doc_indices)
    )
    terms = np.concatenate(vectors)
    return DocumentTree(
        np.arange(len(vectors)),
        norms,
        doc_indices,
        terms,
        np.ones_like(terms),
        vocabulary_size,
    )


def test_score_bounds_prune_most_of_tree():
    rng = random.Random(0)
    topics = [range(20 + 30 * topic, 50 + 30 * topic) for topic in range(20)]
    vectors = [[n % 20, *rng.sample(topics[n % 20], 8)] for n in range(4_000)]
    top_k = TopKHits(3)
    bounds_computed = build_document_tree(vectors, 620).search(
        Query(np.array(vectors[77]), np.full(9, 1000)), top_k
    )
    ids_by_overlap = sorted(
        range(4_000), key=lambda n: -len({*vectors[n]} & {*vectors[77]})
    )
    assert sorted(doc_id for doc_id, _ in top_k.found()) == sorted(ids_by_overlap[:3])
    assert bounds_computed < len(vectors) / 15


def test_benchmark_query_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    expected = run_corpus_sql(load_sql("benchmark_matches"), data_dir)
    assert_tables_equal(benchmark_matches(spark, data_dir).toArrow(), expected)
