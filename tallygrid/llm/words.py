"""Split batches of texts into words within a task, so that expensive work runs once per distinct word."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_ONE_BYTE_SPACES = [ord(char) for char in WHITE_SPACE if char.isascii()]
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:]) for char in WHITE_SPACE if not char.isascii()
]

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

WORD_CACHE_BYTES = 32 << 20


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts."""

    distinct: pa.Array  # dictionary of unique words
    index: np.ndarray  # index into `distinct` for each word, in text order
    bounds: np.ndarray  # offsets: text i contains the words in bounds[i]:bounds[i + 1]

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, given per distinct word, over the words of each text."""
        return range_sums(values[self.index], self.bounds)

    def gram_hashes(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of every word n-gram, and the offsets of each text's n-grams. See `gram_starts`."""
        padded, starts, offsets = self.gram_starts(
            hash_strings(self.distinct)[self.index], n
        )
        hashes = padded[: len(padded) - n + 1].copy()
        for shift in range(1, n):
            hashes *= GOLDEN_GAMMA
            hashes += padded[shift : shift + len(hashes)]
        return mix64(hashes[starts]), offsets

    def gram_starts(
        self, codes: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word `codes` zero-padded after each text, the n-gram starts in them, and per-text n-gram offsets.

        A text with fewer than `n` words yields one zero-padded n-gram. A text with no words yields none.
        """
        text_starts = self.bounds + n * np.arange(len(self.bounds))
        padded = np.zeros(text_starts[-1], codes.dtype)
        padded[np.arange(len(codes)) + n * self.owners] = codes
        ngram_counts = np.maximum(self.counts - n + 1, self.counts > 0)
        return (
            padded,
            np.repeat(text_starts[:-1], ngram_counts)
            + positions_within_ranges(ngram_counts),
            sizes_to_offsets(ngram_counts),
        )

    def spell(self, lists: pa.ListArray) -> pa.ListArray:
        """Concatenate `lists`, given per distinct word, over the words of each text."""
        per_word = lists.take(self.index)
        return pa.ListArray.from_arrays(
            per_word.offsets.take(self.bounds), per_word.values
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on whitespace."""
    # Append a sentinel: Arrow reads one character past trailing whitespace and fails to split if it finds stray bytes.
    parts = pc.utf8_split_whitespace(
        pa.concat_arrays([texts, pa.array(["."], texts.type)])
    )[: len(texts)]
    flat_parts = parts.flatten()
    non_empty = pc.binary_length(flat_parts).to_numpy() > 0
    encoded = flat_parts.filter(non_empty).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(non_empty)[parts.offsets.to_numpy()],
    )


def split_before_spaces(texts: pa.Array) -> Words:
    """Split texts into words that keep their leading whitespace, so concatenating them restores the text.

    Splits before each space that follows a non-whitespace character. No match of the byte-level split pattern
    crosses or looks past such a boundary, so the words can be tokenized independently.
    """
    data, offsets = utf8_bytes(texts)
    space_positions = np.flatnonzero(data[1:] == ord(" ")) + 1
    prev_byte = data[space_positions - 1]
    prev_two_bytes = (
        data[np.maximum(space_positions - 2, 0)].astype(np.uint16) << 8 | prev_byte
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        space_positions[
            ~np.isin(prev_byte, _ONE_BYTE_SPACES)
            & ~np.isin(prev_two_bytes, _MULTIBYTE_SPACE_SUFFIXES)
        ]
    ] = True
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    encoded = words.dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(word_offsets, offsets),
    )


class WordCache:
    """Memoizes `compute` per word, clearing the cache when it exceeds `limit` bytes."""

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], limit: int = WORD_CACHE_BYTES
    ):
        self._compute, self._limit = compute, limit
        self._words = pa.array([], pa.large_string())
        self._values = compute([])

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._values.nbytes > self._limit:
            self._words, self._values = self._words[:0], self._values[:0]
        # The hash table is rebuilt for every batch, so build it on the batch's words, which are the smaller side.
        batch_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        new_values = self._compute(new_words.to_numpy(zero_copy_only=False).tolist())
        self._values = pa.concat_arrays([self._values, new_values])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._values.take(cache_indices)


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets of its values."""
    binary = strings.cast(pa.large_binary())
    if not len(binary):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each string by summing the hashes of its (position, byte) pairs."""
    data, offsets = utf8_bytes(strings)
    codes = (positions_within_ranges(np.diff(offsets)) << 8 | data).astype(np.uint64)
    return mix64(range_sums(mix64(codes + np.uint64(seed << 48)), offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values, using the SplitMix64 constants."""
    mixed = (values + np.uint64(1)) * GOLDEN_GAMMA
    mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> np.uint64(31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive range, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_ranges(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its range, for consecutive ranges of the given sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` over the consecutive ranges defined by `offsets`. An empty range sums to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums
