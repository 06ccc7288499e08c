"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

Implements LinMaxMatch (Song et al., "Fast WordPiece Tokenization", 2021), storing only the length of each node's
list of failure pops.
"""

import json
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from tallygrid.llm.corpus import select_id_and_text, split_batches
from tallygrid.llm.words import (
    WordCache,
    split_before_spaces,
    range_sums,
    sizes_to_offsets,
)

# A word is a single punctuation mark or ASCII symbol, or a run of any other non-whitespace characters.
_PUNCTUATION = r"\p{P}$+<=>^`|~"
WORD_PATTERN = rf"[{_PUNCTUATION}]|[^\s{_PUNCTUATION}]+"

COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

_WORD_START, _WORD_INSIDE, _NOWHERE = 0, 1, -1
_CODE_POINT_BITS = 21


class PieceAutomaton:
    """A WordPiece trie with two roots, one for word-initial pieces and one for continuation pieces.

    When the next character has no edge, greedy matching would emit some tokens and backtrack over the remainder.
    Each node precomputes the number of tokens emitted (`pops`) and the node the remainder leads to (`failure`), so
    no character is read twice.
    """

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = set()
        for root, pieces in (
            (_WORD_START, initial_pieces),
            (_WORD_INSIDE, continuation_pieces),
        ):
            for piece in filter(None, pieces):
                node = root
                for char in piece:
                    if char not in children[node]:
                        children[node][char] = len(children)
                        children.append({})
                    node = children[node][char]
                terminal_nodes.add(node)
        self.edges = {
            node << _CODE_POINT_BITS | ord(char): child
            for node, edges in enumerate(children)
            for char, child in edges.items()
        }
        self.failure, self.pops = _build_failure_links(children, terminal_nodes)

    @classmethod
    def from_pieces(cls, pieces: Iterable[str], prefix: str = "##") -> Self:
        """Build the automaton from a vocabulary in which `prefix` marks continuation pieces."""
        pieces = list(pieces)
        continuation_pieces = [
            piece.removeprefix(prefix) for piece in pieces if piece.startswith(prefix)
        ]
        return cls(
            [piece for piece in pieces if not piece.startswith(prefix)],
            continuation_pieces,
        )

    def count(self, word: str) -> int:
        """Return the word's piece count under longest-match-first, or 0 if it cannot be tokenized."""
        edges = self.edges
        failure = self.failure
        pops = self.pops
        node, n_tokens = _WORD_START, 0
        for code_point in map(ord, word):
            while (child := edges.get(node << _CODE_POINT_BITS | code_point)) is None:
                node, n_tokens = failure[node], n_tokens + pops[node]
                if node == _NOWHERE:
                    return 0
            node = child
        while node > _WORD_INSIDE:
            node, n_tokens = failure[node], n_tokens + pops[node]
        return n_tokens if node == _WORD_INSIDE else 0


def _build_failure_links(
    children: list[dict[str, int]], terminal_nodes: set[int]
) -> tuple[list[int], list[int]]:
    """Compute each node's failure link and pop count breadth-first, since links always point to shallower nodes."""
    failure = [_NOWHERE] * len(children)
    pops = [0] * len(children)
    queue = deque([_WORD_START, _WORD_INSIDE])
    while queue:
        parent = queue.popleft()
        for char, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failure[node], pops[node] = _WORD_INSIDE, 1
                continue
            fallback = failure[parent]
            pop_count = pops[parent]
            while fallback != _NOWHERE and char not in children[fallback]:
                fallback, pop_count = failure[fallback], pop_count + pops[fallback]
            if fallback != _NOWHERE:
                failure[node], pops[node] = children[fallback][char], pop_count
    return failure, pops


def read_word_pieces(path: str | Path) -> list[str]:
    """Load a vocabulary from a text file, WordPiece `.json` or `.model`, with `##` marking continuation pieces.

    A SentencePiece `.model` marks word-initial pieces instead, so it is converted. Its single-character pieces may
    also start a word, and its control and byte pieces are excluded.
    """
    path = Path(path)
    if path.suffix == ".model":
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        pieces = [
            model.id_to_piece(i)
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        continuations = [piece for piece in pieces if "▁" not in piece]
        initial = [
            piece[1:] for piece in pieces if piece.rfind("▁") == 0 and len(piece) > 1
        ]
        return sorted(
            {
                *initial,
                *(piece for piece in continuations if len(piece) == 1),
                *(f"##{p}" for p in continuations),
            }
        )
    if path.suffix == ".json":
        model = json.loads(path.read_text(encoding="utf-8"))["model"]
        if model.get("continuing_subword_prefix") != "##":
            raise ValueError(f"{path} is not a word-piece vocabulary")
        return list(model["vocab"])
    return path.read_text(encoding="utf-8").split()


def count_tokens(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for each row, without a shuffle.

    Words are the matches of `WORD_PATTERN`, with no length limit or case folding. A word that cannot be tokenized
    is unknown and counts as one token. Null and empty texts have counts of 0. Duplicate rows and null ids pass
    through, other columns are ignored, and empty input returns no rows.
    """

    def count_segments(segments: list[str]) -> pa.StructArray:
        words = list(map(regex.compile(WORD_PATTERN).findall, segments))
        piece_counts = np.array(
            [automaton.count(word) for matches in words for word in matches], np.int64
        )
        offsets = sizes_to_offsets(list(map(len, words)))
        per_word = (
            np.ones_like(piece_counts),
            np.maximum(piece_counts, 1),
            (piece_counts == 0).astype(np.int64),
        )
        return pa.StructArray.from_arrays(
            [range_sums(values, offsets) for values in per_word], COUNT_COLUMNS
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_cache = WordCache(count_segments)
        for batch in split_batches(batches):
            words = split_before_spaces(batch["text"])
            counts = count_cache(words.distinct)
            totals = {
                name: words.totals(counts.field(name).to_numpy())
                for name in COUNT_COLUMNS
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **totals})

    return select_id_and_text(docs).mapInArrow(
        count_partition,
        "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint",
    )
