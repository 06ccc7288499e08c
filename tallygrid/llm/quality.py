"""A positive-unlabelled (PU) quality classifier, trained on trusted and unlabelled documents with no negative labels.

Unlabelled text is a mixture of positives (good) and negatives (bad). Given the class prior, the risk on negatives is
the risk on the mixture minus the positives' contribution, and training keeps that estimate non-negative (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

The features are surface statistics of a text and its novelty against a lexicon of the trusted documents. A corpus may
contain no well-formed gibberish, so the unlabelled sample is augmented with letter-permuted copies of a few texts.
"""

import logging
import random
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    when,
)

from tallygrid.functions.columns import ColumnOrName
from tallygrid.llm.corpus import (
    select_id_and_text,
    map_slices,
    sample_ids,
    split_batches,
    sanitize_text,
)
from tallygrid.llm.lexicon import NOVELTY_FEATURES, Lexicon
from tallygrid.llm.text_statistics import STATISTICS, compute_text_statistics
from tallygrid.llm.words import split_words
from tallygrid.workspace import stage

log = logging.getLogger(__name__)

FEATURES = (*STATISTICS, *NOVELTY_FEATURES)
MIN_QUALITY_SCORE = 0.7
MAX_EXAMPLES = 20_000

_PERMUTE_EVERY = 16
_STEPS, _STEP_SIZE, _WEIGHT_DECAY = 600, 0.1, 1e-4


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over `FEATURES`. `prior` is the estimated fraction of positives in the unlabelled sample."""

    weights: np.ndarray
    bias: float
    prior: float
    lexicon: Lexicon = field(default_factory=Lexicon.empty)

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the quality score of the full text, from 0 to 1. Null texts and texts with no words score 0."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features, word_counts = _extract_features(texts, self.lexicon)
            return pa.array(
                _sigmoid((features * self.weights).sum(axis=1) + self.bias)
                * (word_counts > 0)
            )

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return map_slices(score_batch, texts)

        return quality(sanitize_text(text))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows whose full text scores at least `min_score`, keeping all columns. Requires no shuffle.

    Rows are scored independently, so duplicates, null ids, other column names and empty input need no special handling.
    """
    return docs.filter(model.score() >= min_score)


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit a model using `docs` as unlabelled examples and those whose `doc_id` is in `trusted` as positives.

    At most `max_examples` documents are sampled from each set, and only hashes and features leave the executors. Rows
    with a null id or no words are ignored, and examples are deduplicated by id. If there are no positives, the model
    accepts every text that contains a word.
    """
    texts = select_id_and_text(docs)
    positive_ids = sample_ids(
        texts.join(trusted.select("doc_id"), "doc_id", "semi"), max_examples
    )
    sampled_ids = positive_ids.withColumn("good", lit(True)).union(
        sample_ids(texts, max_examples).select("*", lit(False))
    )
    flagged_ids = stage(
        sampled_ids.withColumn(
            "in_lexicon", bool_or("good").over(Window.partitionBy("doc_id"))
        )
    )
    examples = texts.join(broadcast(flagged_ids), "doc_id")
    lexicon = Lexicon.of(examples.filter("good"))
    positive, unlabelled = _collect_training_features(examples, lexicon)
    if not len(positive) or not len(unlabelled):
        log.warning(
            "No trusted document to learn quality from; every text with a word is accepted."
        )
        return QualityModel(np.zeros(len(FEATURES)), np.inf, 1.0)
    return replace(fit_positive_unlabelled(positive, unlabelled), lexicon=lexicon)


def permute_letters(text: str, seed: int) -> str:
    """Apply a random substitution cipher to the ASCII letters, producing gibberish with the same surface form."""
    shuffled = "".join(random.Random(seed).sample(string.ascii_lowercase, 26))
    return text.translate(
        str.maketrans(string.ascii_letters, shuffled + shuffled.upper())
    )


def _extract_features(
    texts: pa.Array, lexicon: Lexicon, is_member: np.ndarray | bool = False
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    statistics, word_counts = compute_text_statistics(texts, words)
    return np.column_stack([statistics, lexicon.novelty(words, is_member)]), word_counts


def _collect_training_features(
    examples: DataFrame, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the positive and unlabelled feature matrices in one pass. The latter includes the permuted copies."""

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows = zip(
                *(batch[name].to_pylist() for name in ("text", "doc_id", "permuted"))
            )
            texts = pa.array(
                [
                    permute_letters(text, seed) if permuted else text
                    for text, seed, permuted in rows
                ]
            )
            features, word_counts = _extract_features(
                texts, lexicon, batch["in_lexicon"].to_numpy(zero_copy_only=False)
            )
            yield batch.select(key_cols).append_column(
                "x", pa.array(list(features))
            ).filter(word_counts > 0)

    key_cols = ["doc_id", "good", "permuted"]
    should_augment = ~col("good") & (pmod(F.hash("doc_id"), lit(_PERMUTE_EVERY)) == 0)
    augmented = examples.withColumn(
        "permuted",
        explode(when(should_augment, lit([False, True])).otherwise(lit([False]))),
    )
    featurized = augmented.mapInArrow(
        featurize_batches,
        "doc_id bigint, good boolean, permuted boolean, x array<double>",
    )
    table = (
        featurized.groupBy(*key_cols)
        .agg(F.min("x").alias("x"))
        .toArrow()
        .sort_by([(name, "ascending") for name in key_cols])
    )
    matrix = table["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    is_positive = table["good"].to_numpy()
    return matrix[is_positive], matrix[~is_positive]


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray
) -> QualityModel:
    """Fit a model to two feature matrices by minimizing the non-negative PU risk under the sigmoid loss."""
    center = unlabelled.mean(axis=0)
    scale = unlabelled.std(axis=0) + 0.05
    positive, unlabelled = (
        np.column_stack([(rows - center) / scale, np.ones(len(rows))])
        for rows in (positive, unlabelled)
    )
    prior = estimate_prior(positive, unlabelled)

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_score, positive_grad = _mean_score_and_gradient(positive, weights)
        unlabelled_score, unlabelled_grad = _mean_score_and_gradient(
            unlabelled, weights
        )
        negative_risk = unlabelled_score - prior * positive_score
        negative_grad = unlabelled_grad - prior * positive_grad
        # An estimated risk below zero can only come from overfitting, so take a gradient ascent step on it instead.
        return (
            negative_grad - prior * positive_grad
            if negative_risk >= 0
            else -negative_grad
        )

    *weights, bias = _minimize_with_adam(gradient, positive.shape[1])
    return QualityModel(
        np.array(weights) / scale, bias - np.dot(weights, center / scale), prior
    )


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives among the unlabelled rows by best bin estimation (Garg et al., 2021).

    A positive-versus-unlabelled classifier scores both sets using two-fold cross-fitting. Above a threshold that no
    negative reaches, the fraction of unlabelled rows equals the prior times the fraction of positive rows. The
    threshold with the lowest upper confidence bound on that ratio is used.
    """
    if min(len(positive), len(unlabelled)) < 2:
        return 1.0
    fold_weights = [
        _fit_balanced_logistic(positive[1 - fold :: 2], unlabelled[1 - fold :: 2])
        for fold in (0, 1)
    ]
    positive_scores, unlabelled_scores = (
        np.sort(np.concatenate([rows[fold::2] @ fold_weights[fold] for fold in (0, 1)]))
        for rows in (positive, unlabelled)
    )
    positive_tail = 1 - np.searchsorted(positive_scores, positive_scores) / len(
        positive
    )
    unlabelled_tail = 1 - np.searchsorted(unlabelled_scores, positive_scores) / len(
        unlabelled
    )
    margin = sum(
        np.sqrt(np.log(40) / (2 * len(rows))) for rows in (positive, unlabelled)
    )
    best_index = np.argmin((unlabelled_tail + margin) / positive_tail)
    return float(min(unlabelled_tail[best_index] / positive_tail[best_index], 1))


def _fit_balanced_logistic(positive: np.ndarray, negative: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with balanced class weights and return its coefficients."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        return _sigmoid(negative @ weights) @ negative / len(negative) - _sigmoid(
            -(positive @ weights)
        ) @ positive / len(positive)

    return _minimize_with_adam(gradient, positive.shape[1])


def _mean_score_and_gradient(
    features: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean score over all rows and its gradient with respect to `weights`."""
    scores = _sigmoid(features @ weights)
    return scores.mean(), (scores * (1 - scores)) @ features / len(features)


def _minimize_with_adam(
    gradient: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Run Adam from zero-initialized weights, with weight decay and a learning rate that decays linearly to zero."""
    weights, first_moment, second_moment = np.zeros((3, size))
    for step in range(1, _STEPS + 1):
        grad = gradient(weights) + _WEIGHT_DECAY * weights
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _STEP_SIZE * (1 - step / _STEPS) * direction
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
