"""Tests for byte-level BPE, using tiktoken as the reference, and for the underlying perfect hash table."""

import hashlib
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygrid.llm.bpe import ByteVocabulary, decode_ids, encode_documents
from tallygrid.llm.corpus import read_corpus, resolve_tokenizer_path
from tallygrid.llm.perfect_hash import MISSING, PerfectHash
from tallygrid.llm.queries import BYTE_RANKS_FILE, byte_pair_round_trip
from tests.llm.support import EDGE_CASE_TEXTS, documents, get_physical_plan
from tests.support import frame, rows, sample_dir

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary.read(resolve_tokenizer_path(BYTE_RANKS_FILE))


def make_reference_encoder(vocabulary):
    encoding = tiktoken.Encoding(
        "t",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def encode(vocabulary):
    return make_reference_encoder(vocabulary)


@settings(deadline=None)
@given(
    st.sets(st.binary(max_size=4), min_size=1, max_size=60),
    st.lists(st.binary(max_size=4)),
)
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(keys, extra_keys):
    values = {key: n for n, key in enumerate(keys)}
    table = PerfectHash(values)
    assert sorted(table.slots(pa.array(list(keys), pa.binary()))) == list(
        range(len(keys))
    )
    lookup_keys = [*keys, *extra_keys]
    assert table.lookup(pa.array(lookup_keys, pa.binary())).tolist() == [
        values.get(key, MISSING) for key in lookup_keys
    ]


@settings(max_examples=300, deadline=None)
@given(
    text=st.text(st.characters(exclude_categories=["Cs", "Cn"])) | st.text("aeth 's\n1")
)
def test_token_ids_match_tiktoken_for_arbitrary_text(vocabulary, encode, text):
    pre_tokens = vocabulary.pre_tokens([text])
    assert pre_tokens.spell(
        vocabulary.encode_pre_tokens(pre_tokens.distinct.to_pylist())
    )[0].as_py() == encode(text)


def test_pre_tokenization_matches_tiktoken_for_all_letters_digits_and_whitespace(
    vocabulary, encode
):
    characters = regex.findall(
        r"[\p{L}\p{N}\s]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # An apostrophe is grouped with a preceding symbol, but starts a contraction after a letter or digit.
    texts = [f"{character}'s" for character in characters]
    pre_tokens = vocabulary.pre_tokens(texts)
    actual_ids = pre_tokens.spell(
        vocabulary.encode_pre_tokens(pre_tokens.distinct.to_pylist())
    ).to_pylist()
    assert [text for text, ids in zip(texts, actual_ids) if ids != encode(text)] == []


def test_equal_ranks_merge_leftmost_first_and_exact_matches_skip_merging():
    small_vocab = ByteVocabulary(SINGLE_BYTE_VOCAB | {b"aa": 256, b"xyz": 257})
    assert small_vocab.encode_pre_tokens(["aaa", "xyz", "xyzx"]).to_pylist() == [
        [256, 97],
        [257],
        [120, 121, 122, 120],
    ]
    with pytest.raises(ValueError, match="256 bytes"):
        ByteVocabulary({b"a": 0})


def test_edge_case_rows_round_trip_without_shuffle(spark, vocabulary, encode):
    records = [
        (None, "no id"),
        *sorted([*enumerate(EDGE_CASE_TEXTS), (4, "a")], key=lambda row: row[0]),
    ]
    encoded_df = encode_documents(documents(spark, records), vocabulary).withColumn(
        "back", decode_ids("ids", vocabulary)
    )
    assert rows(encoded_df) == [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in records
    ]
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert (
        encode_documents(documents(spark, []), vocabulary)
        .select(decode_ids("ids", vocabulary))
        .collect()
        == []
    )


def test_custom_split_pattern_can_match_across_words(spark):
    line_vocab = ByteVocabulary(
        SINGLE_BYTE_VOCAB | {b"a ": 256, b"a b": 257}, pattern=r"[^\n]+|\n"
    )
    encoded_df = encode_documents(documents(spark, [(1, "a b a\na b")]), line_vocab)
    assert (
        rows(encoded_df)
        == [(1, make_reference_encoder(line_vocab)("a b a\na b"))]
        == [(1, [257, 32, 97, 10, 257])]
    )


def test_invalid_token_ids_decode_to_null(spark):
    ids_df = frame(
        spark,
        "n int, ids array<int>",
        enumerate([[0xC3], [], None, [65, None], [65, 256], [-1]]),
    )
    decoded_df = ids_df.select(
        "n", decode_ids("ids", ByteVocabulary(SINGLE_BYTE_VOCAB))
    )
    assert [value for _, value in rows(decoded_df)] == [
        b"\xc3",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_sample_corpus_digests_match_tiktoken(spark, encode):
    def compute_digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert rows(byte_pair_round_trip(spark, sample_dir("sf0.001"))) == [
        (
            doc_id,
            len(encode(text)),
            compute_digest(",".join(map(str, encode(text)))),
            compute_digest(text),
        )
        for doc_id, text in rows(
            read_corpus(spark, sample_dir("sf0.001")), "doc_id", "text"
        )
    ]
