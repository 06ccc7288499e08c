"""A lexicon of hashed words and letter trigrams from trusted documents, used to compute text novelty features."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.corpus import split_batches
from tallygrid.llm.words import (
    GOLDEN_GAMMA,
    Words,
    hash_strings,
    range_sums,
    split_words,
    utf8_bytes,
)

NOVELTY_FEATURES = ("strange_words", "strange_triples")

BUCKET_BITS = 20

# Added to the word and trigram counts in each denominator, so that very short texts do not get extreme ratios.
_SMOOTHING = (5, 20)


@dataclass(frozen=True)
class Lexicon:
    """Document frequency among trusted documents, capped at 2, per `NOVELTY_FEATURES` entry and hash bucket."""

    users: np.ndarray

    @classmethod
    def empty(cls) -> Self:
        """Return an empty lexicon, in which every word and trigram is out of vocabulary."""
        return cls(np.zeros((len(NOVELTY_FEATURES), 1 << BUCKET_BITS), np.uint8))

    @classmethod
    def of(cls, docs: DataFrame) -> Self:
        """Build a lexicon from `docs`. Rows sharing an id count once, and only one row per bucket is collected."""

        def compute_id_ranges(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # The min and max id distinguish one document from several. The max is tracked as the min of ~id.
            minima = np.full(
                (2, len(NOVELTY_FEATURES), 1 << BUCKET_BITS), np.iinfo(np.int64).max
            )
            for batch in split_batches(batches):
                words = split_words(batch["text"])
                ids = batch["doc_id"].to_numpy()[words.owners]
                hashed = _hash_to_buckets(words.distinct)
                for min_ids, values in zip(minima, (ids, ~ids)):
                    word_minima = np.full(len(words.distinct), np.iinfo(np.int64).max)
                    np.minimum.at(word_minima, words.index, values)
                    for feature_minima, (buckets, bounds) in zip(min_ids, hashed):
                        np.minimum.at(
                            feature_minima,
                            buckets,
                            np.repeat(word_minima, np.diff(bounds)),
                        )
            min_ids = minima[0].ravel()
            max_ids = ~minima[1].ravel()
            used = np.flatnonzero(min_ids <= max_ids)
            yield pa.record_batch(
                {
                    "bucket": used.astype(np.int32),
                    "lowest": min_ids[used],
                    "highest": max_ids[used],
                }
            )

        id_ranges = docs.select("doc_id", "text").mapInArrow(
            compute_id_ranges, "bucket int, lowest bigint, highest bigint"
        )
        buckets, is_shared = (
            id_ranges.groupBy("bucket")
            .agg(F.min("lowest") < F.max("highest"))
            .toArrow()
            .columns
        )
        lexicon = cls.empty()
        lexicon.users.flat[buckets.to_numpy()] = 1 + is_shared.to_numpy()
        return lexicon

    def novelty(self, words: Words, is_member: np.ndarray | bool = False) -> np.ndarray:
        """Return each text's out-of-vocabulary rates for words and trigrams.

        Where `is_member` is true, the text's own contribution to the lexicon is excluded (leave-one-out).
        """
        oov_rates = []
        for doc_freq, (buckets, bounds), smoothing in zip(
            self.users, _hash_to_buckets(words.distinct), _SMOOTHING
        ):
            unseen, rare = (
                words.totals(
                    range_sums((doc_freq[buckets] <= n).astype(np.int32), bounds)
                )
                for n in (0, 1)
            )
            oov_rates.append(
                np.where(is_member, rare, unseen)
                / (words.totals(np.diff(bounds)) + smoothing)
            )
        return np.column_stack(oov_rates)


def _hash_to_buckets(words: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hash the words' lowercased letters, returning bucket ids and per-word offsets for each novelty feature."""
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"[\x00-`{-\x7f]+", "")
    data, offsets = utf8_bytes(letters)
    prev_bytes = np.pad(data, (1, 1))
    next_bytes = np.pad(data, (0, 1))
    prev_bytes[offsets], next_bytes[offsets] = 0, 0
    trigrams = (
        prev_bytes[:-2].astype(np.uint64) << 16
        | data.astype(np.uint64) << 8
        | next_bytes[1:]
    )
    hashes = [
        (hash_strings(letters), np.arange(len(words) + 1)),
        (trigrams * GOLDEN_GAMMA, offsets),
    ]
    return [
        ((values >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), bounds)
        for values, bounds in hashes
    ]
