"""Test the quality classifier's class prior estimation, held-out accuracy and edge cases."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, translate, when

from tallygrid.llm.corpus import in_fold, read_corpus
from tallygrid.llm.lexicon import Lexicon
from tallygrid.llm.quality import (
    fit_quality_model,
    filter_by_quality_score,
    fit_positive_unlabelled,
)
from tallygrid.llm.queries import (
    QUALITY_HOLDOUT_FOLD,
    train_quality_model,
    quality_scores,
)
from tallygrid.llm.text_statistics import STATISTICS, compute_text_statistics
from tallygrid.llm.words import split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
)
from tests.support import frame, rows, sample_dir


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_learns_prior_and_decision_boundary_without_negative_labels(prior):
    rng = np.random.default_rng(1)
    is_positive = rng.random(4_000) < prior
    unlabelled = rng.normal(size=(4_000, 3)) + np.outer(~is_positive, [4, 3, 0])
    model = fit_positive_unlabelled(rng.normal(size=(1_500, 3)), unlabelled)
    assert model.prior == pytest.approx(prior, abs=0.05)
    assert ((unlabelled @ model.weights + model.bias > 0) == is_positive).mean() > 0.96


def test_all_positive_corpus_is_retained():
    rng = np.random.default_rng(2)
    unlabelled = rng.normal(size=(2_000, 5))
    model = fit_positive_unlabelled(unlabelled[:700], unlabelled)
    assert (unlabelled @ model.weights + model.bias > 1).mean() > 0.99


def test_text_statistics_match_hand_computed_values():
    values, word_counts = compute_text_statistics(
        pa.array(["go go go go NOW!! 12", ""])
    )
    stats = dict(zip(STATISTICS, values[0], strict=True))
    assert word_counts.tolist() == [6, 0] and np.isfinite(values).all()
    assert [
        stats[name] * 40 for name in ("lower_case", "upper_case", "digits", "blanks")
    ] == [8, 3, 2, 5]
    assert [
        stats[name] * 8
        for name in ("doubled_words", "commonest_word", "repeated_triples")
    ] == [3, 3, 1]
    assert [
        stats[name] * 8
        for name in ("shouted_words", "cluttered_words", "letterless_words")
    ] == [1, 1, 1]


def test_held_out_documents_are_classified_accurately(spark):
    data_dir = sample_dir("sf0.01")
    scores = (
        quality_scores(spark, data_dir)
        .join(read_corpus(spark, data_dir, "labels"), "doc_id", "left")
        .toPandas()
    )
    assert len(scores) == read_corpus(spark, data_dir).count()
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.7)).all()
    )
    pass_rates = scores[scores.held_out].groupby("quality").predicted.mean()
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.1


def test_held_out_prose_with_permuted_letters_is_rejected(spark):
    docs, labels = (
        read_corpus(spark, sample_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    high_quality_df = docs.join(labels, "doc_id").filter(
        in_fold(*QUALITY_HOLDOUT_FOLD) & expr("quality = 1 AND n_chars > 150")
    )
    gibberish = translate(
        "text", "abcdefghijklmnopqrstuvwxyz", "qwertyuiopasdfghjklzxcvbnm"
    )
    scores = [
        score
        for (score,) in rows(
            high_quality_df.select(train_quality_model(docs, labels).score(gibberish))
        )
    ]
    assert len(scores) > 50 and max(scores) < 0.7


def test_novelty_matches_brute_force(spark):
    def extract_words_and_trigrams(text: str) -> list[list]:
        words = [
            bytes(b for b in word.encode() if b > 127 or chr(b).isalpha())
            for word in text.lower().split()
        ]
        return [
            words,
            [
                (b" " + word + b" ")[i : i + 3]
                for word in words
                for i in range(len(word))
            ],
        ]

    trusted = [generate_text(n, 30) for n in range(5)]
    texts = [generate_text(0, 30), generate_text(9, 30), "Qx-42 é, TA 7", ""]
    lexicon = Lexicon.of(documents(spark, [*enumerate(trusted), (0, trusted[0])]))
    actual = lexicon.novelty(
        split_words(pa.array(texts)), np.array([text in trusted for text in texts])
    )
    for text, oov_rates in zip(texts, actual):
        vocabularies = extract_words_and_trigrams(
            " ".join(other for other in trusted if other != text)
        )
        for oov_rate, terms, vocabulary, smoothing in zip(
            oov_rates, extract_words_and_trigrams(text), vocabularies, (5, 20)
        ):
            assert oov_rate == sum(term not in vocabulary for term in terms) / (
                len(terms) + smoothing
            )


def test_fitted_model_has_lower_unregularized_risk_than_perturbed_models():
    def compute_risk(weights: np.ndarray, bias: float) -> float:
        def compute_mean_score(sample: np.ndarray) -> float:
            return sum(
                1 / (1 + math.exp(-bias - sum(row * weights))) for row in sample
            ) / len(sample)

        return model.prior * (1 - compute_mean_score(positives)) + max(
            0,
            compute_mean_score(unlabelled)
            - model.prior * compute_mean_score(positives),
        )

    rng = np.random.default_rng(3)
    positives = rng.normal(size=(500, 2))
    unlabelled = rng.normal(size=(900, 2)) + [[0, 0], [0, 0], [4, 0]] * 300
    model = fit_positive_unlabelled(positives, unlabelled)
    perturbed_params = [(model.weights, model.bias + shift) for shift in (-8, 8)] + [
        (model.weights[::-1], model.bias)
    ]
    assert compute_risk(model.weights, model.bias) < min(
        0.05, *(compute_risk(*params) for params in perturbed_params)
    )


def test_training_ignores_held_out_and_negative_labels(spark):
    docs, labels = (
        read_corpus(spark, sample_dir("sf0.001"), name)
        for name in ("documents", "labels")
    )
    modified_labels = labels.withColumn(
        "quality", when(in_fold(*QUALITY_HOLDOUT_FOLD) != (col("quality") == 1), 1)
    )
    assert (
        train_quality_model(docs, labels).weights
        == train_quality_model(docs.repartition(5), modified_labels).weights
    ).all()


def test_rejects_low_quality_text_even_at_end_of_long_document_and_scores_edge_cases(
    spark,
):
    high_quality = [(n, generate_text(n, 80)) for n in range(150)]
    low_quality = [
        (200 + n, generate_text(n, 80).upper().replace(" ", "!! ")) for n in range(50)
    ]
    edge_cases = [(300 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs = documents(
        spark,
        [
            *high_quality,
            *low_quality,
            *edge_cases,
            high_quality[0],
            (None, generate_text(999, 80)),
        ],
    )
    model = fit_quality_model(
        docs, frame(spark, "doc_id bigint", [(None,), (0,), *[(n,) for n in range(70)]])
    )

    filtered_df = filter_by_quality_score(docs, model)
    assert filtered_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        filtered_df
    )
    assert [n for (n,) in rows(filtered_df, "doc_id") if n is None or n < 300] == [
        None,
        0,
        *range(150),
    ]
    scores = [
        score
        for _, score in rows(
            documents(spark, edge_cases).select("doc_id", model.score())
        )
    ]
    assert scores[:4] == [0, 0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert (
        filter_by_quality_score(
            documents(spark, [(1, generate_text(1, 5_000) + low_quality[0][1] * 600)]),
            model,
        ).count()
        == 0
    )


@pytest.mark.parametrize("records", [[], [(1, "Some words."), (2, None)]])
def test_keeps_all_texts_with_words_when_no_documents_are_trusted(spark, records):
    docs = documents(spark, records)
    assert (
        rows(
            filter_by_quality_score(docs, fit_quality_model(docs, docs.limit(0))),
            "doc_id",
            "text",
        )
        == records[:1]
    )
