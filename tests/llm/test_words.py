"""Test word splitting, hashing and caching."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import strategies as st

from tallygrid.llm.bpe import SPLIT_PATTERN
from tallygrid.llm.corpus import slice_rows_by_size, sample_ids
from tallygrid.llm.words import (
    WHITE_SPACE,
    WordCache,
    split_before_spaces,
    hash_strings,
    split_words,
)
from tests.support import rows

TEXTS = st.lists(
    st.text(st.sampled_from([*WHITE_SPACE, *"   ab's1é.\x1c©"])), min_size=1, max_size=6
)


def group_words_by_text(words):
    flat_words = words.distinct.take(words.index).to_pylist()
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@given(TEXTS)
def test_split_before_spaces_preserves_pre_tokens(texts):
    for text, words in zip(
        texts,
        group_words_by_text(split_before_spaces(pa.array(["skipped", *texts])[1:])),
        strict=True,
    ):
        assert [
            match for word in words for match in regex.findall(SPLIT_PATTERN, word)
        ] == regex.findall(SPLIT_PATTERN, text)


@given(TEXTS)
def test_split_words_matches_str_split(texts):
    assert group_words_by_text(split_words(pa.array(texts))) == [
        text.split() for text in texts
    ]


def test_split_words_ignores_trailing_buffer_bytes():
    # The buffer deliberately contains an invalid UTF-8 byte past the last offset.
    offsets = pa.array([0, 4], pa.int32()).buffers()[1]
    texts = pa.StringArray.from_buffers(1, offsets, pa.py_buffer(b"a b \xff"))
    assert group_words_by_text(split_words(texts)) == [["a", "b"]]


def test_whitespace_constant_matches_regex_whitespace_class():
    assert (
        "".join(regex.findall(r"\s", "".join(map(chr, range(0x110000))))) == WHITE_SPACE
    )


def test_ngrams_hash_consistently_and_do_not_span_texts():
    hashes, bounds = split_words(
        pa.array(["a b c d", "", "b c d", "a b", "b a"])
    ).gram_hashes(3)
    assert bounds.tolist() == [0, 2, 2, 3, 4, 5]
    assert hashes[1] == hashes[2] and len(set(hashes)) == 4


def test_hashes_are_sensitive_to_order_and_length():
    assert (
        len(set(hash_strings(pa.array(["", "\0", "\0\0", "ab", "ba", "a", "ab\0"]))))
        == 7
    )


def test_cache_computes_each_word_once_until_full():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int64())

    cache = WordCache(compute_lengths, limit=100)
    for words in (["a", "bb"], ["bb", "c" * 200, "a"], ["a"]):
        assert cache(pa.array(words, pa.large_string())).to_pylist() == list(
            map(len, words)
        )
    assert cache_misses == ["a", "bb", "c" * 200, "a"]


def test_slices_cover_all_rows_without_splitting_any():
    assert slice_rows_by_size(pa.array([4, 4, 30, None, 1]), 10) == [
        slice(0, 3),
        slice(3, 5),
    ]
    assert slice_rows_by_size(pa.array(np.zeros(0, int))) == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    ids = spark.range(5_000).toDF("doc_id")
    sampled_ids = rows(sample_ids(ids, 100))
    assert len(sampled_ids) == 100 and sampled_ids == rows(
        sample_ids(ids.repartition(7), 100)
    )
