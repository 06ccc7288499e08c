"""Test the n-gram Jaccard similarity join against brute-force pairwise comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygrid.llm.corpus import read_corpus
from tallygrid.llm.minhash import (
    Banding,
    split_lowercase_words,
    near_consensus,
    compute_overlaps,
)
from tallygrid.llm.queries import near_duplicate_classes
from tallygrid.llm.similarity import JaccardJoin, drop_near_duplicates
from tallygrid.sqlspec import load_sql
from tests.llm.support import EDGE_CASE_TEXTS, run_corpus_sql, documents, generate_text
from tests.support import assert_tables_equal, rows, sample_dir


def word_ngrams(text, n=5):
    words = (text or "").lower().split()
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_similar_pairs(records):
    ngrams = {doc_id: word_ngrams(text) for doc_id, text in records}
    overlaps = (
        (a, b, len(ngrams[a] & ngrams[b]))
        for a, b in itertools.combinations(sorted(ngrams), 2)
    )
    scored_pairs = (
        (a, b, overlap / (len(ngrams[a]) + len(ngrams[b]) - overlap))
        for a, b, overlap in overlaps
        if overlap
    )
    return [pair for pair in scored_pairs if pair[2] >= 0.8]


def brute_force_clusters(records):
    cluster_ids, degrees = {doc_id: doc_id for doc_id, _ in records}, {
        doc_id: 0 for doc_id, _ in records
    }
    for a, b, _ in brute_force_similar_pairs(records):
        degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
        low, high = sorted([cluster_ids[a], cluster_ids[b]])
        if low != high:
            cluster_ids = {
                doc_id: low if label == high else label
                for doc_id, label in cluster_ids.items()
            }
    return sorted(
        (doc_id, cluster_ids[doc_id], degrees[doc_id]) for doc_id in cluster_ids
    )


def make_numbered_words(start, count):
    return " ".join(f"w{n}" for n in range(start, start + count))


def add_typos(text, num_typos, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_typos):
        words[rng.randrange(len(words))] = f"slip{rng.randrange(10**6)}"
    return " ".join(words)


def test_banding_parameters_meet_target_recall():
    strict, loose = (Banding.for_recall(0.8, recall, 192) for recall in (0.9999, 0.9))
    assert strict == (31, 6) and loose.rows > strict.rows
    assert strict.recall(0.8) >= 0.9999 > Banding(30, 6).recall(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 8)


def test_band_collision_rate_matches_theoretical_probability():
    texts = [
        make_numbered_words(1_000 * pair + shift, 94)
        for pair in range(600)
        for shift in (0, 10)
    ]
    hashes = Banding(31, 6).band_hashes(
        *split_lowercase_words(pa.array(texts)).gram_hashes(5)
    )
    collisions = hashes[0::2] == hashes[1::2]
    assert (
        collisions.mean() == pytest.approx(0.8**6, abs=0.015)
        and collisions.any(axis=1).all()
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("aAb  ", max_size=30), st.booleans(), st.booleans()),
        min_size=1,
        max_size=6,
    )
)
def test_overlaps_are_exact(records):
    texts, left_mask, right_mask = zip(*records)
    intersection_sizes, union_sizes = compute_overlaps(
        pa.array(texts), 2, np.array(left_mask), np.array(right_mask)
    )
    for (i, a), (j, b) in itertools.product(
        enumerate(np.flatnonzero(left_mask)), enumerate(np.flatnonzero(right_mask))
    ):
        if a != b:
            left_ngrams = word_ngrams(texts[a], 2)
            right_ngrams = word_ngrams(texts[b], 2)
            assert (intersection_sizes[i, j], union_sizes[i, j]) == (
                len(left_ngrams & right_ngrams),
                len(left_ngrams | right_ngrams),
            )


@pytest.fixture(scope="module")
def mixed_corpus():
    base = generate_text(1, 200)
    passage = generate_text(2, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[add_typos(base, n % 7, n) for n in range(160)],
        *[f"{passage} {generate_text(100 + n, 10 + n)}" for n in range(60)],
        *[make_numbered_words(8 * n, 104) for n in range(25)],
        make_numbered_words(5_000, 8),
        make_numbered_words(5_000, 9).upper(),
        make_numbered_words(6_000, 7),
        make_numbered_words(6_000, 8),
    ]
    return list(zip(random.Random(0).sample(range(-50, 1_000), len(texts)), texts))


@pytest.mark.parametrize("cell_texts", [16, 512])
def test_clusters_and_degrees_are_exact_regardless_of_cell_size(
    spark, mixed_corpus, cell_texts
):
    docs = documents(
        spark, [*mixed_corpus, mixed_corpus[30], (None, mixed_corpus[30][1])]
    )
    assert rows(
        JaccardJoin.of(docs, cell_texts=cell_texts).classes()
    ) == brute_force_clusters(mixed_corpus)


def test_pairs_and_members_cover_each_similar_pair_once(spark, mixed_corpus):
    join = JaccardJoin.of(documents(spark, mixed_corpus), cell_texts=32)
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(mixed_corpus, key=lambda row: -row[0])
    }
    expected = sorted(
        (doc_id, min_id_by_text[text] if word_ngrams(text) else doc_id)
        for doc_id, text in mixed_corpus
    )
    assert rows(join.members, "doc_id", "representative") == expected
    assert rows(join.pairs()) == brute_force_similar_pairs(
        [(doc_id, text) for text, doc_id in min_id_by_text.items()]
    )


def test_join_scales_linearly_and_finds_near_duplicates_despite_shared_passage(spark):
    def count_texts_to_verify(size: int) -> int:
        records = [
            (
                n,
                f"{make_numbered_words(0, 150)} {make_numbered_words(1_000 + 100 * n, 75 if n % 2 else 25)}",
            )
            for n in range(size)
        ]
        near_duplicates = [(-n - 1, f"{text} and more") for n, text in records[::5]]
        join = JaccardJoin.of(documents(spark, records + near_duplicates))
        assert rows(join.pairs(), "other_id", "doc_id") == [
            (n, -n - 1) for n in range(0, size, 5)
        ]
        return join.tiles().count()

    assert [count_texts_to_verify(size) for size in (4_000, 8_000)] == pytest.approx(
        [1_600, 3_200], rel=0.01
    )


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(spark):
    base = make_numbered_words(0, 120).split()
    near_duplicates = [
        (n, " ".join([*base[: n % 120], f"slip{n}", *base[n % 120 + 1 :]]))
        for n in range(6_000)
    ]
    join = JaccardJoin.of(
        documents(
            spark, [*near_duplicates, (-1, near_duplicates[7][1]), (-2, "Unrelated.")]
        ),
        cell_texts=64,
    )
    assert join.cores().count() > 5_990
    assert rows(join.classes()) == [
        (-2, -2, 0),
        *[(n, -1, 6_000) for n in range(-1, 6_000)],
    ]


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 39), max_size=5), min_size=3, max_size=8))
def test_texts_near_consensus_are_pairwise_similar(diffs):
    word_sets = [set(range(30)) ^ diff for diff in diffs]
    texts = pa.array([" ".join(map(str, words)) for words in word_sets])
    core = itertools.compress(
        word_sets,
        near_consensus(texts, 1, np.arange(len(word_sets)) < 3, Fraction(4, 5)),
    )
    assert all(
        5 * len(a & b) >= 4 * len(a | b) for a, b in itertools.combinations(core, 2)
    )


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text(3, 300)
    docs = documents(
        spark,
        [
            (5, text),
            (2, add_typos(text, 1, 1)),
            (2, add_typos(text, 1, 1)),
            (9, "x"),
            (7, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and rows(
        deduplicated_df, "doc_id", "digest"
    ) == [(2, "mine"), (7, "mine"), (9, "mine")]
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_sample_clusters_match_brute_force(spark):
    records = rows(read_corpus(spark, sample_dir("sf0.001")), "doc_id", "text")
    assert rows(
        near_duplicate_classes(spark, sample_dir("sf0.001"))
    ) == brute_force_clusters(records)


def test_larger_sample_clusters_match_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    expected = run_corpus_sql(load_sql("near_duplicate_classes"), data_dir)
    assert_tables_equal(near_duplicate_classes(spark, data_dir).toArrow(), expected)


def test_deduplication_keeps_compared_text_when_id_has_multiple_texts(spark):
    # "b" has a lower SHA-256 than "z", so it represents document 1, which is therefore not a duplicate of document 2.
    deduplicated_df = drop_near_duplicates(
        documents(spark, [(1, "b"), (1, "z"), (2, "z")])
    )
    assert rows(deduplicated_df, "doc_id", "text") == [(1, "b"), (2, "z")]
