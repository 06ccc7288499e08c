"""Language identification using a linear softmax classifier over averaged embeddings of hashed subwords.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Its probabilities are
calibrated on held-out documents, so a confidence threshold bounds the expected error.
"""

import itertools
import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, create_map, lit

from tallygrid.functions.columns import ColumnOrName
from tallygrid.llm.corpus import (
    seeded_uniform,
    map_slices,
    slice_rows_by_size,
    split_batches,
    sanitize_text,
)
from tallygrid.llm.words import GOLDEN_GAMMA, range_sums, split_words, sizes_to_offsets
from tallygrid.operators.checks import FeedError
from tallygrid.operators.ranking import top_k
from tallygrid.operators.reshape import require_values

log = logging.getLogger(__name__)

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.65
MAX_EXAMPLES = 3_000

BUCKET_BITS = 17
DIMENSIONS = 16
LONGEST_SUBWORD = 4
_NO_SUBWORD = 1 << BUCKET_BITS
_EPOCHS, _MIN_STEPS, _STEP_SIZE = 8, 8_000, 0.5
_CALIBRATION_STRIDE = 5
_WORD_BYTES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one embedding per hash bucket, a softmax layer and two calibration parameters."""

    languages: Sequence[str]
    embeddings: np.ndarray  # one row per bucket, plus a final all-zero padding row
    output: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 0.0  # subword count at which a text's logits are halved

    def probabilities(
        self, mean_embeddings: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        """Return calibrated language probabilities from each text's mean embedding and subword count."""
        shrinkage = subword_counts / np.maximum(subword_counts + self.half_trust, 1)
        return _softmax(
            mean_embeddings.astype(float)
            @ self.output
            * (self.sharpness * shrinkage)[:, None]
        )

    def predict(self, text: ColumnOrName = "text") -> Column:
        """Return a struct column with the most likely `lang` for the full text and its probability as `score`.

        Ties resolve to the first language in sort order. The result is `und` with score 0 if the text is null or
        has no letters, or if the model has no languages.
        """

        @arrow_udf("lang string, score double")
        def language(texts: pa.Array) -> pa.Array:
            return map_slices(self._predict, texts)

        return language(sanitize_text(text))

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts)
        embedding_sums = np.zeros((len(words.distinct), DIMENSIONS), np.float32)
        subword_counts, letter_counts = np.zeros((2, len(words.distinct)), np.int64)
        for rows in slice_rows_by_size(
            pc.binary_length(words.distinct), _WORD_BYTES_PER_BATCH
        ):
            subwords = _extract_subwords(words.distinct[rows])
            embedding_sums[rows] = range_sums(
                sum(self.embeddings.take(row, axis=0) for row in subwords.buckets),
                subwords.bounds,
            )
            subword_counts[rows], letter_counts[rows] = (
                subwords.counts,
                subwords.letters,
            )

        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = words.totals(letter_counts) > 0
            sizes = words.totals(subword_counts)[has_letters]
            probs = self.probabilities(
                words.totals(embedding_sums)[has_letters] / sizes[:, None], sizes
            )
            predictions[has_letters], scores[has_letters] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return pa.StructArray.from_arrays(
            [labels.take(predictions), scores], ["lang", "score"]
        )


def filter_by_language_confidence(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Keep rows whose predicted language scores at least `min_confidence`, preserving duplicates and all columns.

    This drops texts that have no letters, use an unknown script, or are too short or mixed to classify. A model
    with no languages cannot classify anything, so it keeps every row. Each full text is scored independently,
    without a shuffle, so null IDs, other column names and empty input need no special handling.
    """
    return (
        docs.filter(model.predict()["score"] >= min_confidence)
        if model.languages
        else docs
    )


class _Subwords(NamedTuple):
    buckets: (
        np.ndarray
    )  # hash bucket of each subword, indexed by n-gram length and start position
    bounds: np.ndarray  # offsets that delimit each word's positions
    counts: np.ndarray
    letters: np.ndarray


def _extract_subwords(words: pa.Array) -> _Subwords:
    """Hash the lowercase character n-grams of each word. Word boundaries and ASCII non-letters are encoded as 0."""
    lowercased = pc.utf8_lower(words)
    offsets = sizes_to_offsets(pc.utf8_length(lowercased).to_numpy() + 2)
    padded = (
        "".join(f" {word} " for word in lowercased.to_pylist()) + " " * LONGEST_SUBWORD
    )
    codes = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    size = offsets[-1]
    is_letter = np.char.isalpha(codes.view("<U1"))
    is_word_char = is_letter | (codes > 127)
    codes = (codes * is_word_char).astype(np.uint64)

    buckets = np.empty((LONGEST_SUBWORD, size), np.int32)
    hashes = np.zeros(size, np.uint64)
    within_word = np.ones(size, bool)
    for shift in range(LONGEST_SUBWORD):
        hashes = (hashes + codes[shift : shift + size] + np.uint64(1)) * GOLDEN_GAMMA
        if shift >= 2:
            within_word &= is_word_char[shift - 1 : shift - 1 + size]
        is_valid = (
            within_word
            if shift >= 2
            else is_word_char[:size] | is_word_char[shift : shift + size]
        )
        buckets[shift] = np.where(
            is_valid, hashes >> np.uint64(64 - BUCKET_BITS), _NO_SUBWORD
        )
    counts = range_sums((buckets != _NO_SUBWORD).sum(axis=0), offsets)
    return _Subwords(
        buckets, offsets, counts, range_sums(is_letter[:size].astype(np.int64), offsets)
    )


class _Example(NamedTuple):
    language: int
    buckets: np.ndarray
    counts: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
) -> LanguageModel:
    """Fit a model on the `text` and `lang` of at most `max_examples` full documents, sampled by `doc_id`.

    The sample is stratified with an equal quota per language, so rare languages are represented. Only per-bucket
    counts are collected to the driver. Rows with no ID, no language or no letters are ignored. A fifth of the
    sample is held out for calibration.
    """
    valid_docs = require_values(labelled_docs, ["doc_id", "lang"])
    docs = valid_docs.select(
        "doc_id", col("lang").cast("string"), sanitize_text().alias("text")
    )
    sample = docs.join(
        broadcast(_sample_per_language(docs, max_examples)), ["doc_id", "lang"], "semi"
    )
    bags = sample.mapInArrow(
        _build_subword_bags,
        "doc_id bigint, lang string, bag struct<buckets: array<int>, counts: array<int>>",
    )
    deduplicated = (
        bags.groupBy("lang", "doc_id")
        .agg(F.min("bag").alias("bag"))
        .select("lang", "doc_id", "bag.*")
    )
    model = _train_and_calibrate(deduplicated.toArrow(), seed)
    pa.default_memory_pool().release_unused()
    return model


def _train_and_calibrate(bags: pa.Table, seed: int) -> LanguageModel:
    """Train and calibrate a model on zero-copy views of the subword bags, ordered by `doc_id`."""
    languages = sorted(bags["lang"].unique().to_pylist())
    rng = np.random.default_rng(seed)
    output_weights = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, len(languages)))
    model = LanguageModel(
        languages, np.zeros((_NO_SUBWORD + 1, DIMENSIONS), np.float32), output_weights
    )
    if not languages:
        log.warning("No labelled document to learn languages from.")
        return model

    training_set, calibration_set = [], []
    id_order = np.argsort(bags["doc_id"].to_numpy())
    labels = bags["lang"].to_numpy()[id_order]
    for lang_index, lang in enumerate(languages):
        for position, row in enumerate(id_order[labels == lang], start=1):
            example = _Example(
                lang_index,
                *(bags[name][row].values.to_numpy() for name in ("buckets", "counts")),
            )
            (
                training_set if position % _CALIBRATION_STRIDE else calibration_set
            ).append(example)
    _train(model, training_set, rng)
    return _calibrate(model, calibration_set) if calibration_set else model


def _sample_per_language(docs: DataFrame, max_examples: int) -> DataFrame:
    lang_counts = dict(docs.groupBy("lang").count().limit(max_examples + 1).collect())
    if len(lang_counts) > max_examples:
        raise FeedError(
            f"There are more languages than the {max_examples} examples allowed"
        )
    quota = max_examples // max(len(lang_counts), 1)
    fractions = create_map(
        *[
            lit(x)
            for lang, count in lang_counts.items()
            for x in (lang, 2 * quota / count)
        ]
    )
    sampled = docs.select("doc_id", "lang").filter(
        seeded_uniform() < fractions.cast("map<string, double>")[col("lang")]
    )
    return top_k(sampled, ["lang"], [seeded_uniform(), "doc_id"], quota).drop(
        "position"
    )


def _build_subword_bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each text's subwords per hash bucket, skipping texts with no letters."""
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        subwords = _extract_subwords(words.distinct)
        by_position = subwords.buckets.T.ravel()
        per_word = pa.ListArray.from_arrays(
            sizes_to_offsets(subwords.counts), by_position[by_position != _NO_SUBWORD]
        )
        buckets, counts = zip(
            *(
                np.unique(doc_buckets.values, return_counts=True)
                for doc_buckets in words.spell(per_word)
            )
        )
        list_arrays = [
            pa.array(values, pa.list_(pa.int32())) for values in (buckets, counts)
        ]
        columns = {"doc_id": batch["doc_id"].cast(pa.int64()), "lang": batch["lang"]}
        bags = pa.record_batch(
            columns
            | {"bag": pa.StructArray.from_arrays(list_arrays, ["buckets", "counts"])}
        )
        yield bags.filter(words.totals(subwords.letters) > 0)


def _train(
    model: LanguageModel, examples: list[_Example], rng: np.random.Generator
) -> None:
    """Train in place with SGD on the cross-entropy loss, one document per step, using AdaGrad per bucket.

    Each step averages a new, often small, random sample of the document's subwords, which makes the model robust
    to short texts. Embeddings are initialized to zero, so unseen subwords do not favor any language.
    """
    embeddings = model.embeddings
    output_weights = model.output
    squared_grads = np.full(len(embeddings), 1e-6)
    num_steps = max(_EPOCHS * len(examples), _MIN_STEPS)
    for step, example_index in enumerate(rng.permutation(num_steps) % len(examples)):
        label, buckets, counts = examples[example_index]
        cumulative_counts = np.cumsum(counts)
        draws = rng.integers(cumulative_counts[-1], size=int(2 ** rng.uniform(3, 8)))
        sampled, sample_counts = np.unique(
            buckets[np.searchsorted(cumulative_counts, draws, "right")],
            return_counts=True,
        )
        weights = sample_counts / len(draws)
        mean_embedding = weights @ embeddings[sampled]
        error = _softmax(mean_embedding @ output_weights)
        error[label] -= 1
        gradient = output_weights @ error
        squared_grads[sampled] += weights**2 * (gradient @ gradient)
        embeddings[sampled] -= np.outer(
            _STEP_SIZE * weights / np.sqrt(squared_grads[sampled]), gradient
        )
        output_weights -= (
            0.1 * _STEP_SIZE * (1 - step / num_steps) * np.outer(mean_embedding, error)
        )


def _calibrate(model: LanguageModel, examples: list[_Example]) -> LanguageModel:
    """Grid-search the logit scaling that minimizes cross-entropy on held-out documents.

    Targets are smoothed as in Platt scaling, so that an error-free sample does not make the model overconfident.
    """
    sizes = np.array([example.counts.sum() for example in examples])
    means = (
        np.array(
            [example.counts @ model.embeddings[example.buckets] for example in examples]
        )
        / sizes[:, None]
    )
    smoothing = 1 / (len(examples) + 2)
    num_classes = len(model.languages)
    targets = (
        np.eye(num_classes)[[example.language for example in examples]]
        * (1 - smoothing)
        + smoothing / num_classes
    )
    grid = itertools.product(np.geomspace(0.1, 10, 41), (0, 4, 8, 16, 32, 64, 128))
    candidates = (
        replace(model, sharpness=sharpness, half_trust=half_trust)
        for sharpness, half_trust in grid
    )
    return min(
        candidates,
        key=lambda candidate: -(
            targets * np.log(candidate.probabilities(means, sizes) + 1e-300)
        ).sum(),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
