"""Language-independent text statistics: character classes, word shapes and repetition."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallygrid.llm.words import Words, range_sums, split_words, utf8_bytes

# Byte classes, each measured as a fraction of a text's bytes. Non-ASCII bytes make up the remainder.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "blanks": " \t",
    "line_ends": "\r\n",
    "stops": ".,",
    "other_punctuation": "!?;:'\"()-",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}

# Word shape patterns, each measured as a fraction of a text's words.
WORD_SHAPES = {
    "plain_words": r"^\pL[\p{Ll}\p{Lo}\pM]*\pP?$",
    "short_words": r"^\pL{1,3}$",
    "shouted_words": r"^\p{Lu}\p{Lu}",
    "letterless_words": r"^\PL+$",
    "cluttered_words": r"[\pP\pS][\pP\pS]$",
}

STATISTICS = (
    *BYTE_CLASSES,
    *WORD_SHAPES,
    "doubled_words",
    "commonest_word",
    "repeated_triples",
    "word_length",
    "brevity",
)

# Smoothing terms added to the denominator of each ratio, so that very short texts do not produce extreme values.
_SMOOTHING_WORDS, _SMOOTHING_BYTES = 2, 20


def compute_text_statistics(
    texts: pa.Array, words: Words | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of `STATISTICS` and a word count for each full text. Pass `words` to avoid tokenizing again."""
    words = words or split_words(texts)
    shape_matches = [
        pc.match_substring_regex(words.distinct, pattern).cast(pa.int32())
        for pattern in WORD_SHAPES.values()
    ]
    counts = [
        *(words.totals(matches.to_numpy()) for matches in shape_matches),
        *_count_repetitions(words),
    ]
    word_ratios = np.column_stack(counts) / (words.counts + _SMOOTHING_WORDS)[:, None]
    mean_word_length = words.totals(
        pc.utf8_length(words.distinct).to_numpy()
    ) / np.maximum(words.counts, 1)
    columns = [
        _byte_class_ratios(texts),
        word_ratios,
        np.log1p(mean_word_length),
        1 / np.sqrt(1 + words.counts),
    ]
    return np.column_stack(columns), words.counts


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    class_mask = np.array(
        [
            [chr(byte) in chars for chars in BYTE_CLASSES.values()]
            for byte in range(256)
        ],
        float,
    )
    counts = [
        np.bincount(data[start:end], minlength=256) @ class_mask
        for start, end in zip(offsets, offsets[1:])
    ]
    return np.array(counts) / (np.diff(offsets) + _SMOOTHING_BYTES)[:, None]


def _count_repetitions(words: Words) -> list[np.ndarray]:
    """Count consecutive duplicate words, repeats of the most frequent word, and repeated trigrams in each text."""
    text_idx = words.owners
    vocab_size = max(len(words.distinct), 1)
    text_word_keys = text_idx * vocab_size + words.index
    consecutive_repeats = range_sums(
        (np.diff(text_word_keys, prepend=-1) == 0).astype(np.int32), words.bounds
    )

    unique_keys, frequencies = np.unique(text_word_keys, return_counts=True)
    top_word_repeats = np.zeros(len(words.counts), np.int64)
    np.maximum.at(top_word_repeats, unique_keys // vocab_size, frequencies - 1)

    trigrams, offsets = words.gram_hashes(3)
    trigram_repeats = [
        np.count_nonzero(np.diff(np.sort(trigrams[start:end])) == 0)
        for start, end in zip(offsets, offsets[1:])
    ]
    return [consecutive_repeats, top_word_repeats, np.array(trigram_repeats)]
