"""Test top-k vector search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tallygrid.llm.queries import nearest_embeddings
from tallygrid.llm.search import ImpactIndex, Shard, quantize, search_stripe
from tallygrid.sqlspec import load_sql
from tests.llm.support import run_corpus_sql, get_physical_plan
from tests.support import assert_tables_equal, frame, rows, sample_dir

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, score string"


def clamped_dot_product(query, vector):
    return min(max(sum(a * b for a, b in zip(query, vector)), -(2**63)), 2**63 - 1)


def brute_force_top_k(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = [
            (-clamped_dot_product(vectors[query_id], v), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return sorted(results)


def search_shard(matrix, k):
    ids = np.arange(len(matrix))
    return sorted(
        map(
            tuple,
            np.concatenate(
                list(Shard.of(ids, matrix).search(ids, matrix, k)), axis=1
            ).T.tolist(),
        )
    )


@settings(deadline=None, max_examples=400)
@given(
    st.data(),
    st.sampled_from([1, 40, 10**4, 10**8, 2**32, 2**63 - 1]),
    st.integers(1, 4),
)
def test_shard_search_is_exact_for_ties_zeros_and_values_beyond_single_precision(
    data, max_value, k
):
    shape = data.draw(st.tuples(st.integers(1, 50), st.integers(1, 5)))
    matrix = data.draw(
        arrays(np.int64, shape, elements=st.integers(-max_value, max_value))
    )
    expected = brute_force_top_k(
        dict(enumerate(matrix.tolist())), range(len(matrix)), k
    )
    assert search_shard(matrix, k) == sorted(
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    )
    ids = np.arange(len(matrix))
    stripe = [
        Shard.of(ids[offset::3], matrix[offset::3]) for offset in reversed(ids[:3])
    ]
    assert search_stripe(stripe, ids, matrix, k).T.tolist() == [
        [query_id, vec_id, score] for query_id, _, vec_id, score in expected
    ]


def test_pruning_skips_most_work_on_clustered_vectors():
    rng = np.random.default_rng(0)
    ids = np.arange(4_000)
    matrix = np.repeat(rng.laplace(0, 8, (100, 64)), 40, axis=0).astype(
        int
    ) + rng.integers(-1, 2, (4_000, 64))
    stripe = [Shard.of(ids[offset::8], matrix[offset::8]) for offset in range(8)]
    actual = search_stripe(stripe, ids[::400], matrix[::400], 10)
    expected = brute_force_top_k(
        dict(enumerate(matrix.tolist())), ids[::400].tolist(), 10
    )
    assert actual.T.tolist() == [
        [query_id, vec_id, score] for query_id, _, vec_id, score in expected
    ]
    brute_force_cost = 10 * stripe[0].vectors.size
    assert (
        stripe[-1].work.total()
        < brute_force_cost / 3
        < stripe[0].work.total()
        < brute_force_cost
    )


def test_search_terminates_before_low_impact_tiers_for_well_separated_clusters():
    rng = np.random.default_rng(0)
    matrix = np.repeat(rng.normal(0, 12, (100, 64)), 6, axis=0).astype(
        int
    ) + rng.integers(-1, 2, (600, 64))
    shard = Shard.of(np.arange(600), matrix)
    assert (np.diff(np.abs(shard.impacts)) <= 0).all()
    for tier in shard.tiers[2:]:
        tier.segments[:] = [None]
    actual = np.concatenate(list(shard.search(np.arange(20), matrix[:20], 5)), axis=1)
    expected = brute_force_top_k(dict(enumerate(matrix.tolist())), range(20), 5)
    assert sorted(map(tuple, actual.T.tolist())) == sorted(
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    )


def test_search_is_exact_across_shards_and_blocks_with_skew_and_edge_cases(spark):
    rng = np.random.default_rng(3)
    embeddings = {
        n: rng.normal(0, 0.1, 6).astype(np.float32).tolist() for n in range(-5, 200)
    }
    embeddings |= dict.fromkeys(range(200, 300), embeddings[0]) | {
        300: [],
        301: [0.0] * 6,
        302: [0.5],
        303: [-0.001] * 9,
    }
    invalid_rows = [
        (400, None),
        (401, [1.0, None]),
        (402, [math.nan]),
        (403, [-math.inf]),
        (None, [1.0]),
    ]
    records = [
        (n, vector, "mine")
        for n, vector in [*embeddings.items(), *invalid_rows, (7, embeddings[7])]
    ]
    vectors = quantize(frame(spark, EMBEDDING_SCHEMA, records))
    neighbors_df = ImpactIndex.build(vectors, shard_size=90).search(
        vectors, 4, block_size=140
    )
    quantized = {
        n: [math.floor(64 * x) for x in vector] for n, vector in embeddings.items()
    }
    assert rows(neighbors_df) == brute_force_top_k(quantized, quantized, 4)
    assert "Broadcast" not in get_physical_plan(
        neighbors_df
    ) and "Cartesian" not in get_physical_plan(neighbors_df)


@pytest.mark.parametrize(
    ("size", "expected"), [(0, []), (1, []), (2, [(0, 1, 1, 4096), (1, 1, 0, 4096)])]
)
def test_search_handles_fewer_than_k_vectors(spark, size, expected):
    vectors = quantize(
        frame(spark, EMBEDDING_SCHEMA, [(n, [1.0], None) for n in range(size)])
    )
    assert rows(ImpactIndex.build(vectors).search(vectors, 20)) == expected


def test_large_scores_are_exact_within_int64_and_clamped_on_overflow(spark):
    embeddings = [
        [2.0**40, 0],
        [0, 1],
        [0.5, -1],
        [2.0**40, 2.0**40],
        [2.0**40, -(2.0**40)],
        [1e30, 0],
        [-1e30, 1],
        [0, 0],
    ]
    vectors = quantize(
        frame(
            spark,
            EMBEDDING_SCHEMA,
            [(n, [*map(float, v)], None) for n, v in enumerate(embeddings)],
        )
    )
    quantized = {
        n: [clamped_dot_product([1], [math.floor(64 * x)]) for x in vector]
        for n, vector in enumerate(embeddings)
    }
    index = ImpactIndex.build(vectors, shard_size=3)
    for k in (2, 7):
        assert rows(index.search(vectors, k)) == brute_force_top_k(
            quantized, quantized, k
        )


def test_nearest_embeddings_match_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    expected = run_corpus_sql(load_sql("nearest_embeddings"), data_dir)
    assert_tables_equal(nearest_embeddings(spark, data_dir).toArrow(), expected)
