"""Encode batches of whole texts as token ids using a `tokenizers` JSON file."""

import itertools
import json
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tallygrid.llm.bpe import SPLIT_PATTERN
from tallygrid.llm.words import (
    WHITE_SPACE,
    WordCache,
    split_before_spaces,
    sizes_to_offsets,
)

# Bytes that a byte-level vocabulary maps to themselves. The rest map, in order, to code points starting at U+0100.
_VISIBLE_BYTES = [
    *range(ord("!"), ord("~") + 1),
    *range(ord("¡"), ord("¬") + 1),
    *range(ord("®"), ord("ÿ") + 1),
]

# tiktoken's regex engine overflows its stack on about a million consecutive spaces.
_MAX_RANKED_WORD_LENGTH = 10_000

_ID_LIST_TYPE = pa.list_(pa.int32())


class TokenizerFile:
    """A serializable tokenizer definition for use on executors. Special token strings are encoded as ordinary text.

    A plain byte-level BPE is encoded from its merge ranks, once per distinct word, which produces the same ids
    several times faster. Any other tokenizer falls back to the `tokenizers` library.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._ranks = _extract_bpe_ranks(self._definition)

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Build a function that encodes texts as token ids. Build it once per task."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_with_tokenizer(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        if self._ranks is None:
            return lambda texts: pa.array(
                map(encode_with_tokenizer, texts.to_pylist()), _ID_LIST_TYPE
            )

        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

        def encode_word(word: str) -> list[int]:
            return (
                encoding.encode_ordinary(word)
                if len(word) <= _MAX_RANKED_WORD_LENGTH
                else encode_with_tokenizer(word)
            )

        token_id_cache = WordCache(
            _make_bulk_encoder(encoding, self._ranks, encode_word)
        )

        def encode(texts: pa.Array) -> pa.ListArray:
            words = split_before_spaces(texts)
            return words.spell(token_id_cache(words.distinct))

        return encode


def _make_bulk_encoder(
    encoding: tiktoken.Encoding,
    ranks: dict[bytes, int],
    encode_word: Callable[[str], list[int]],
) -> Callable[[list[str]], pa.ListArray]:
    """Build a function that encodes words from `split_before_spaces` as token ids, most of them in a single call.

    Words that start with a space and do not end in whitespace can be concatenated in any order, since they split
    again at the same boundaries. Token byte lengths then locate the end of each word. All other words fall back to
    `encode_word`.
    """
    token_sizes = np.zeros(encoding.n_vocab, np.int64)
    token_sizes[list(ranks.values())] = list(map(len, ranks))

    def encode(words: list[str]) -> pa.ListArray:
        word_array = pa.array(words, pa.large_string())
        sizes = pc.binary_length(word_array).to_numpy()
        trimmed_sizes = pc.binary_length(
            pc.utf8_rtrim(word_array, WHITE_SPACE)
        ).to_numpy()
        batchable = (
            np.asarray(pc.starts_with(word_array, " "))
            & (trimmed_sizes == sizes)
            & (sizes <= _MAX_RANKED_WORD_LENGTH)
        )

        ids = np.array(
            encoding.encode_ordinary("".join(itertools.compress(words, batchable))),
            np.int32,
        )
        offsets = np.searchsorted(
            sizes_to_offsets(token_sizes[ids]), sizes_to_offsets(sizes[batchable])
        )
        fallback_ids = pa.array(
            [encode_word(words[i]) for i in np.flatnonzero(~batchable)], _ID_LIST_TYPE
        )
        indices = (
            np.where(
                batchable, np.cumsum(batchable), batchable.sum() + np.cumsum(~batchable)
            )
            - 1
        )
        return pa.concat_arrays(
            [pa.ListArray.from_arrays(offsets, ids), fallback_ids]
        ).take(indices)

    return encode


def _extract_bpe_ranks(definition: str) -> dict[bytes, int] | None:
    """Return the BPE ranks, or None unless merging by rank after the standard split is equivalent to the merge list."""
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard_split = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    unsupported = any(
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    unsupported = (
        unsupported
        or config["normalizer"]
        or not all(token["special"] for token in config["added_tokens"])
    )
    if model.get("type") != "BPE" or not is_standard_split or unsupported:
        return None

    remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(remapped_bytes)
    }
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokenize = Tokenizer.from_str(definition).model.tokenize
    vocab = model["vocab"]
    in_merge_order = all(
        vocab[earlier] < vocab[later] for earlier, later in zip(merged, merged[1:])
    )
    if (
        not in_merge_order
        or not char_to_byte.keys() <= vocab.keys()
        or any(len(tokenize(token)) != 1 for token in merged)
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged]
    }
