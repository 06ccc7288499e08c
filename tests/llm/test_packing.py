"""Test Hilbert curve ordering, tokenization and sequence packing."""

import itertools
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallygrid.llm.corpus import read_corpus, resolve_tokenizer_path
from tallygrid.llm.hilbert import hilbert_keys
from tallygrid.llm.packing import ID_TYPE, assemble_sequences, pack_documents
from tallygrid.llm.queries import PACKING_TOKENIZER_FILE, packed_pieces
from tallygrid.llm.tokenizing import TokenizerFile
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import rows, sample_dir


def make_reference_encoder(name):
    reference_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def tokenizer():
    return TokenizerFile(resolve_tokenizer_path(PACKING_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encoders(tokenizer):
    return tokenizer.encoder(), make_reference_encoder(PACKING_TOKENIZER_FILE)


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 3)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@settings(max_examples=300, deadline=None)
@given(
    text=st.text(st.characters(exclude_categories=["Cs", "Cn"])) | st.text("aeth 's\n1")
)
def test_rank_based_encoding_matches_reference_tokenizer(encoders, text):
    encode, reference_encode = encoders
    assert encode(pa.array([text])).to_pylist() == [reference_encode(text)]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text("aeth 's\n1é.\x1c\x85\xa0\u2003\u3000"), max_size=8))
def test_batch_encoding_matches_per_text_encoding(encoders, texts):
    encode, reference_encode = encoders
    assert encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(reference_encode, texts)
    )


def test_encodes_over_a_million_consecutive_spaces(encoders):
    encode, reference_encode = encoders
    text = "a" + " " * 1_100_000 + "b"
    assert encode(pa.array([text])).to_pylist() == [reference_encode(text)]


def test_other_tokenizer_types_fall_back_to_tokenizers_library():
    texts = ["Mixed CASE  text", ""]
    actual = TokenizerFile(resolve_tokenizer_path("word_bpe_49k.json")).encoder()(
        pa.array(texts)
    )
    assert actual.to_pylist() == list(
        map(make_reference_encoder("word_bpe_49k.json"), texts)
    )


def assert_contiguous(pieces, sequence_length):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length


def test_packs_each_token_once_with_edge_cases_and_duplicate_texts(
    spark, tokenizer, encoders
):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        *[
            (100 + n, "The same text." if n % 2 else generate_text(n, n))
            for n in range(90)
        ],
    ]
    docs = documents(spark, [*records, (None, "no id")])
    pieces = pack_documents(docs, tokenizer, length=64, documents_per_range=7).collect()
    assert_contiguous(pieces, 64)

    token_ids_by_doc = defaultdict(list)
    for piece in sorted(pieces):
        assert piece.start == len(token_ids_by_doc[piece.doc_id])
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, ID_TYPE).tolist()
    assert token_ids_by_doc == {
        doc_id: [*encoders[1](text), 1] for doc_id, text in records
    }
    assert sorted(pieces) == sorted(
        pack_documents(docs.repartition(5), tokenizer, length=64).collect()
    )


def test_packing_keeps_duplicate_rows_and_handles_empty_input(spark, tokenizer):
    pieces = pack_documents(
        documents(spark, [(1, "a")] * 9), tokenizer, length=4, documents_per_range=2
    ).collect()
    assert_contiguous(pieces, 4)
    assert len(pieces) == 9
    assert pack_documents(documents(spark, []), tokenizer).count() == 0


def test_hilbert_order_clusters_similar_documents(spark, tokenizer):
    topics = ["ta ne ri so", "sch ü ber keit", "ción ez ño que"]
    docs = documents(
        spark, [(n, generate_text(n, 200, topics[n % 3])) for n in range(150)]
    )
    ordered_ids = [
        doc_id
        for *_, doc_id in rows(
            pack_documents(docs, tokenizer, length=10**6), "offset", "doc_id"
        )
    ]
    assert np.mean([a % 3 == b % 3 for a, b in itertools.pairwise(ordered_ids)]) > 0.9


@pytest.mark.parametrize(
    ("words", "last"), [(11, [257, 257, 257, 1]), (10, [257, 257, 1, 9, 9, 9, 9, 9])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer, words, last
):
    pieces = pack_documents(documents(spark, [(1, " a" * words)]), tokenizer, length=8)
    sequences = rows(assemble_sequences(pieces, length=8, pad_id=9))
    assert [
        (np.frombuffer(ids, ID_TYPE).tolist(), offsets) for _, ids, offsets in sequences
    ] == [([257] * 8, [0]), (last, [0])]


def test_sample_checksums_match_reference_tokenizer(spark, encoders):
    data_dir = sample_dir("sf0.001")
    token_ids_by_doc = {
        doc_id: [*encoders[1](text), 1]
        for doc_id, text in rows(read_corpus(spark, data_dir), "doc_id", "text")
    }
    pieces = packed_pieces(spark, data_dir).collect()
    assert_contiguous(pieces, 2048)
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in pieces:
        expected_ids = np.array(
            token_ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length],
            "<u4",
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_ids.tobytes()),
            len(token_ids_by_doc[piece.doc_id]),
        )
