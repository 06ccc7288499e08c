"""MinHash LSH banding over word n-grams, and exact overlap counts for n-gram sets."""

import math
from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallygrid.llm.words import Words, mix64, split_words

_GRAMS_PER_BATCH = 1024
_COLUMNS_PER_BATCH = 4096


def split_lowercase_words(texts: pa.Array) -> Words:
    """Split texts on whitespace into the lowercase words used to build n-grams."""
    words = split_words(texts)
    lowercased = pc.utf8_lower(words.distinct).dictionary_encode()
    return Words(
        lowercased.dictionary, lowercased.indices.to_numpy()[words.index], words.bounds
    )


class Banding(NamedTuple):
    """LSH parameters for a signature of `bands` * `rows` MinHashes. Texts that match on a full band are candidates."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Self:
        """Choose the longest bands, and so the fewest false positives, that achieve `recall` at `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this Jaccard similarity share at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(self, ngram_hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a signed 64-bit hash per text and band. `bounds` delimits each text's slice of `ngram_hashes`."""
        salts = mix64(np.arange(math.prod(self), dtype=np.uint64))
        # The n-gram hashes are already well mixed, so multiplying by an odd number is a sufficient permutation.
        multipliers = (salts.astype(np.uint32) | 1)[:, None]
        values = ngram_hashes.astype(np.uint32) | 1
        signatures = np.full(
            (len(bounds) - 1, len(salts)), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, start, end in zip(signatures, bounds, bounds[1:]):
            for i in range(start, end, _GRAMS_PER_BATCH):
                np.minimum(
                    signature,
                    (multipliers * values[i : min(i + _GRAMS_PER_BATCH, end)]).min(
                        axis=1
                    ),
                    out=signature,
                )
        return mix64(signatures ^ salts).reshape(-1, *self).sum(axis=2).view(np.int64)


def compute_overlaps(
    texts: pa.Array, n: int, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise n-gram intersection and union sizes between the texts in masks `left` and `right`.

    N-grams are compared word by word, not by hash. Only n-grams present on both sides are included in the product
    of the two incidence matrices.
    """
    text_ids, ngram_ids = _build_ngram_sets(split_lowercase_words(texts), n)
    doc_freqs = [
        np.bincount(ngram_ids, mask[text_ids]) for mask in (left, right, left | right)
    ]
    is_shared = (doc_freqs[0] > 0) & (doc_freqs[1] > 0) & (doc_freqs[2] > 1)
    rows = text_ids[is_shared[ngram_ids]]
    columns = (np.cumsum(is_shared) - 1)[ngram_ids[is_shared[ngram_ids]]]

    intersections = np.zeros((left.sum(), right.sum()), np.int64)
    num_columns = np.count_nonzero(is_shared)
    for start in range(0, num_columns, _COLUMNS_PER_BATCH):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_BATCH]))
        incidence = np.zeros(
            (len(texts), min(_COLUMNS_PER_BATCH, num_columns - start)), np.float32
        )
        incidence[rows[batch], columns[batch] - start] = 1
        intersections += (incidence[left] @ incidence[right].T).astype(np.int64)
    sizes = np.bincount(text_ids, minlength=len(texts))
    return intersections, np.add.outer(sizes[left], sizes[right]) - intersections


def near_consensus(
    texts: pa.Array, n: int, voter_mask: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the texts close enough to the consensus C that any two of them meet the Jaccard threshold t.

    C is the set of n-grams found in a majority of the texts in `voter_mask`. If two texts lack m and m' of C's
    n-grams and have e and e' extra ones, their intersection is at least |C| - m - m' and their union at most
    |C| + e + e'. That ratio is at least t whenever m + t * e <= (1 - t) * |C| / 2 for each text.
    """
    text_ids, ngram_ids = _build_ngram_sets(split_lowercase_words(texts), n)
    consensus = 2 * np.bincount(ngram_ids, voter_mask[text_ids]) > voter_mask.sum()
    matched, extra = (
        np.bincount(text_ids[mask], minlength=len(texts))
        for mask in (consensus[ngram_ids], ~consensus[ngram_ids])
    )
    numerator, denominator = threshold.as_integer_ratio()
    return (
        2 * (denominator * (consensus.sum() - matched) + numerator * extra)
        <= (denominator - numerator) * consensus.sum()
    )


def _build_ngram_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram id) pairs as two arrays, sorted by n-gram id."""
    padded, starts, bounds = words.gram_starts(words.index + 1, n)
    ngrams = np.lib.stride_tricks.sliding_window_view(padded, n)[starts]
    ngram_bytes = pa.Array.from_buffers(
        pa.binary(n * ngrams.itemsize),
        len(ngrams),
        [None, pa.py_buffer(ngrams.ravel())],
    )
    num_texts = len(bounds) - 1
    ngram_ids = ngram_bytes.dictionary_encode().indices.to_numpy().astype(np.int64)
    pairs = np.sort(
        ngram_ids * num_texts + np.repeat(np.arange(num_texts), np.diff(bounds))
    )
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], num_texts)[::-1]
