"""Test WordPiece token counts against naive greedy matching and the tokenizers library."""

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tallygrid.llm.corpus import read_corpus, resolve_tokenizer_path
from tallygrid.llm.queries import (
    PACKING_TOKENIZER_FILE,
    WORD_PIECES_FILE,
    word_piece_counts,
)
from tallygrid.llm.token_counts import (
    WORD_PATTERN,
    PieceAutomaton,
    count_tokens,
    read_word_pieces,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, get_physical_plan
from tests.support import rows, sample_dir

WORD_PIECE_SETS = st.sets(st.text("abc", min_size=1, max_size=5), max_size=12)


def count_tokens_greedily(word, initial_pieces, continuation_pieces):
    count = 0
    max_length = max(map(len, initial_pieces | continuation_pieces), default=0)
    while word:
        vocabulary = continuation_pieces if count else initial_pieces
        match_length = max(
            (n for n in range(1, max_length + 1) if word[:n] in vocabulary), default=0
        )
        if not match_length:
            return 0
        count, word = count + 1, word[match_length:]
    return count


@settings(max_examples=500, deadline=None)
@given(
    WORD_PIECE_SETS, WORD_PIECE_SETS, st.lists(st.text("abc", max_size=12), max_size=10)
)
def test_automaton_counts_match_greedy_reference(
    initial_pieces, continuation_pieces, words
):
    automaton = PieceAutomaton(initial_pieces, continuation_pieces)
    for word in [
        *words,
        *(
            prefix + suffix
            for prefix in initial_pieces
            for suffix in continuation_pieces
        ),
    ]:
        assert automaton.count(word) == count_tokens_greedily(
            word, initial_pieces, continuation_pieces
        )


def test_failure_transition_can_emit_multiple_tokens():
    automaton = PieceAutomaton.from_pieces(
        ["a", "abcdx", "##b", "##c", "##cdy", "##dz"]
    )
    assert [
        automaton.count(word) for word in ("abcdz", "abcdx", "abcdy", "abcd", "b")
    ] == [4, 1, 3, 0, 0]


def test_counts_tokens_in_edge_case_rows_without_shuffle(spark):
    initial_pieces, continuation_pieces = {"a", "ab", "x", "it", "'", "#"}, {
        "x",
        "xxx",
        "b",
    }
    records = [*enumerate(EDGE_CASE_TEXTS), (4, "a"), (None, "ab#ab")]
    expected = []
    for doc_id, text in records:
        counts = [
            count_tokens_greedily(word, initial_pieces, continuation_pieces)
            for word in regex.findall(WORD_PATTERN, text or "")
        ]
        expected.append(
            (doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0))
        )
    counts_df = count_tokens(
        documents(spark, records), PieceAutomaton(initial_pieces, continuation_pieces)
    )
    assert rows(counts_df) == [(None, 3, 3, 0), *sorted(expected[:-1])]
    assert "Exchange" not in get_physical_plan(counts_df)
    assert count_tokens(documents(spark, []), PieceAutomaton([], [])).count() == 0


def test_sample_counts_match_reference_word_piece_model(spark):
    pieces = ["[UNK]", *read_word_pieces(resolve_tokenizer_path(WORD_PIECES_FILE))]
    model = models.WordPiece(
        {piece: n for n, piece in enumerate(pieces)}, max_input_chars_per_word=10_000
    )
    expected = []
    for doc_id, text in rows(
        read_corpus(spark, sample_dir("sf0.001")), "doc_id", "text"
    ):
        words = regex.findall(WORD_PATTERN, text)
        ids = [token.id for word in words for token in model.tokenize(word)]
        expected.append((doc_id, len(words), len(ids), ids.count(0)))
    assert rows(word_piece_counts(spark, sample_dir("sf0.001"))) == expected


def test_reads_vocabulary_from_text_and_json_files(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##able\n")
    Tokenizer(models.WordPiece({"un": 0, "##able": 1})).save(
        str(tmp_path / "vocab.json")
    )
    assert (
        read_word_pieces(tmp_path / "vocab.txt")
        == read_word_pieces(tmp_path / "vocab.json")
        == ["un", "##able"]
    )
    with pytest.raises(ValueError, match="not a word-piece"):
        read_word_pieces(resolve_tokenizer_path(PACKING_TOKENIZER_FILE))
