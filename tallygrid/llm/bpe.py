"""Byte-level BPE encoding and decoding with a two-tier lookup.

Pre-tokens that exactly match a vocabulary token are resolved with a minimal perfect hash. The rest are merged
from their bytes, lowest rank first, using a heap over a linked list, in O(n log n) for any pre-token length.
"""

import base64
import heapq
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tallygrid.functions.columns import ColumnOrName
from tallygrid.llm.corpus import select_id_and_text, slice_rows_by_size, split_batches
from tallygrid.llm.perfect_hash import MISSING, PerfectHash
from tallygrid.llm.words import WordCache, Words, split_before_spaces, sizes_to_offsets

# Pre-tokenization regex for GPT-2-style vocabularies. Each match is a pre-token.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Ranges of letters and digits added after Unicode 16. tiktoken still treats these as unassigned.
_NEWER_CHARACTERS = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    "\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f"
)
_UNASSIGNED = "\uffff"

_MERGED_SENTINEL = -1
_IDS_PER_SLICE = 1 << 20


class ByteVocabulary:
    """Byte-level BPE vocabulary. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks, self.pattern = dict(ranks), pattern
        self._whole_tokens = PerfectHash(self.ranks)
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a vocabulary from a rank file with one Base64-encoded token and its rank per line."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in lines}, pattern
        )

    def pre_tokens(self, texts: list[str]) -> Words:
        """Pre-tokenize each text with the split pattern, using the Unicode 16 letter and digit classes."""
        pattern = regex.compile(self.pattern)
        newer_chars_regex = f"[{_NEWER_CHARACTERS}]"
        matches = list(map(pattern.findall, texts))
        for i in np.flatnonzero(
            pc.match_substring_regex(
                pa.array(texts, pa.large_string()), newer_chars_regex
            )
        ):
            masked_text = regex.sub(newer_chars_regex, _UNASSIGNED, texts[i])
            matches[i] = [
                texts[i][match.start() : match.end()]
                for match in pattern.finditer(masked_text)
            ]
        encoded = pa.array(
            [match for text_matches in matches for match in text_matches],
            pa.large_string(),
        ).dictionary_encode()
        return Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            sizes_to_offsets(list(map(len, matches))),
        )

    def encode_pre_tokens(self, pre_tokens: list[str]) -> pa.ListArray:
        """Encode each pre-token by direct vocabulary lookup, falling back to BPE merges of its bytes."""
        ranks = self._whole_tokens.lookup(
            pa.array(pre_tokens, pa.large_string())
        ).tolist()
        ids = [
            self.merge(text.encode()) if rank == MISSING else [rank]
            for text, rank in zip(pre_tokens, ranks)
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def merge(self, data: bytes) -> list[int]:
        """Repeatedly merge the lowest-ranked adjacent pair, leftmost on ties, and return the resulting token ids.

        Segments form a doubly linked list indexed by start offset. Each heap entry stores a pair's start, middle
        and end offsets, and becomes stale once a merge changes any of those boundaries.
        """
        get_rank, size = self.ranks.get, len(data)
        next_start = list(range(1, size + 1))
        prev_start = list(range(-1, size))
        heap = [
            (rank, i, i + 1, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if next_start[start] != middle or next_start[middle] != end:
                continue
            next_start[start], next_start[middle], prev_start[end] = (
                end,
                _MERGED_SENTINEL,
                start,
            )
            if start and (rank := get_rank(data[prev_start[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_start[start], start, end))
            if (
                end < size
                and (rank := get_rank(data[start : next_start[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, end, next_start[end]))
        return [
            get_rank(data[start:end])
            for start, end in enumerate(next_start)
            if end != _MERGED_SENTINEL
        ]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it is null or contains a null or unknown id.

        The result is binary because a token sequence may end in the middle of a multi-byte character.
        """
        ranks = id_lists.flatten().fill_null(MISSING).to_numpy()
        token_bytes = self._tokens.take(
            pa.array(ranks, mask=(ranks < 0) | (ranks >= len(self._tokens)))
        )
        offsets = sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
        )


def encode_documents(
    docs: DataFrame, vocabulary: ByteVocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize each document without a shuffle, returning its `doc_id` and token `ids`.

    With `round_trip`, the same task also decodes the ids into a binary `decoded` column.
    Special token strings are encoded as ordinary text. Null and empty texts produce no ids, and there is no
    length limit on texts or pre-tokens. Duplicate rows and null document ids pass through, other columns
    are ignored, and empty input returns no rows.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_token_cache = WordCache(vocabulary.encode_pre_tokens)

        def encode_texts(texts: list[str]) -> pa.ListArray:
            pre_tokens = vocabulary.pre_tokens(texts)
            return pre_tokens.spell(pre_token_cache(pre_tokens.distinct))

        word_cache = WordCache(encode_texts)
        for batch in split_batches(batches):
            # Only the default pattern is known never to match across words, so only it can run once per distinct word.
            if vocabulary.pattern == SPLIT_PATTERN:
                words = split_before_spaces(batch["text"])
                ids = words.spell(word_cache(words.distinct))
            else:
                ids = encode_texts(batch["text"].to_pylist())
            decoded = {"decoded": vocabulary.decode(ids)} if round_trip else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    return select_id_and_text(docs).mapInArrow(
        encode_batches,
        "doc_id bigint, ids array<int>" + ", decoded binary" * round_trip,
    )


def decode_ids(ids: ColumnOrName, vocabulary: ByteVocabulary) -> Column:
    """Apply `ByteVocabulary.decode` to a column of token id arrays."""

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        slices = slice_rows_by_size(id_lists.value_lengths(), _IDS_PER_SLICE)
        return pa.concat_arrays(
            [vocabulary.decode(id_lists[row_slice]) for row_slice in slices]
        )

    return decode(ids)
