"""An FP-tree over the term vectors of one task's documents, with branch-and-bound top-k search."""

import heapq
import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Integer BM25 parameters: k1 = 0.8 in tenths, and b = 0.75 in percent. A term's TF component is at most one million.
K1_TENTHS, B_PERCENT = 8, 75

# Number of nodes whose upper bounds are computed in one vectorized operation.
_NODES_PER_BATCH = 128


class Query(NamedTuple):
    """An item's distinct terms as frequency ranks, each weighted by its IDF times its count in the item."""

    terms: np.ndarray
    weights: np.ndarray


class TopKHits:
    """A min-heap of an item's top-k hits, stored as `(score, ~doc_id)` so that larger tuples rank higher."""

    def __init__(self, k: int):
        self.heap = [(0, math.inf)] * k

    def found(self) -> list[tuple[int, int]]:
        """Return the `doc_id` and score of each hit."""
        return [(~tiebreaker, score) for score, tiebreaker in self.heap if score]


def compute_length_norms(
    lengths: np.ndarray, num_docs: int, total_terms: int
) -> np.ndarray:
    """Return each document's length norm, 1 - b + b * length / mean length, in percent. Python ints avoid overflow."""
    return np.array(
        [
            100 - B_PERCENT + B_PERCENT * n * num_docs // total_terms
            for n in lengths.tolist()
        ],
        np.int64,
    )


class DocumentTree:
    """A trie of document terms, most frequent first, so that documents with the same common terms share a prefix.

    Non-branching paths are compressed. Nodes are numbered with the leaves (documents) first and the root last.
    Each node stores its subtree's maximum count per term, minimum length norm and minimum ID. Scores increase with
    counts and decrease with the norm, so these give an upper bound for the subtree and the exact score for a leaf.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        norms: np.ndarray,
        doc_indices: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
        vocabulary_size: int,
    ):
        """Build the tree from postings, given as parallel arrays: `doc_indices`, `terms` (frequency ranks), `counts`."""
        self._documents = len(doc_ids)
        path_docs, path_terms = np.divmod(
            np.sort(doc_indices.astype(np.int64) * vocabulary_size + terms),
            vocabulary_size,
        )
        paths = np.split(
            path_terms.astype(">u4"),
            np.searchsorted(path_docs, np.arange(1, len(doc_ids))),
        )
        self._children = _build_inner_nodes(paths)

        num_nodes = self._documents + len(self._children)
        self._counts = np.zeros(
            (num_nodes, vocabulary_size), np.min_scalar_type(counts.max())
        )
        self._counts[doc_indices, terms] = counts
        self._lowest = np.zeros((num_nodes, 2), np.int64)
        self._lowest[: self._documents] = np.column_stack([norms, doc_ids])
        for node, children in enumerate(self._children, self._documents):
            self._counts[node] = self._counts[children].max(axis=0)
            self._lowest[node] = self._lowest[children].min(axis=0)

    def search(self, query: Query, top_hits: TopKHits) -> int:
        """Update `top_hits` in place with higher-ranking documents and return the number of nodes evaluated.

        The search is depth-first, highest bound first. A subtree is pruned if its upper bound is below the worst
        hit, or ties with it and the subtree has only higher IDs. Hits from earlier trees thus improve pruning.
        """
        stack = []
        frontier = [len(self._counts) - 1]
        num_evaluated = 0
        while frontier:
            stack += sorted(zip(*self._bounds(np.array(frontier), query), frontier))
            num_evaluated = num_evaluated + len(frontier)
            frontier = []
            while stack and len(frontier) < _NODES_PER_BATCH:
                bound, tiebreaker, node = stack.pop()
                if (bound, tiebreaker) <= top_hits.heap[0]:
                    continue
                if node < self._documents:
                    heapq.heapreplace(top_hits.heap, (bound, tiebreaker))
                else:
                    frontier += self._children[node - self._documents]
        return num_evaluated

    def _bounds(self, nodes: np.ndarray, query: Query) -> tuple[list[int], list[int]]:
        counts = self._counts[nodes[:, None], query.terms].astype(np.int64)
        norms, ids = self._lowest[nodes].T
        tf_scores = (
            1_000_000_000 * counts // (1000 * counts + K1_TENTHS * norms[:, None])
        )
        return (tf_scores @ query.weights).tolist(), (~ids).tolist()


def _build_inner_nodes(paths: list[np.ndarray]) -> list[list[int]]:
    """Return the children of each inner node in the compressed trie of big-endian `paths`, in post-order."""
    order = sorted(range(len(paths)), key=lambda doc_index: paths[doc_index].tobytes())
    prefix_lengths = [
        _common_prefix_length(paths[a], paths[b]) for a, b in pairwise(order)
    ]
    inner_nodes, stack = [], [(0, [])]
    for node, depth in zip(order, [*prefix_lengths, 0]):
        while stack[-1][0] > depth:
            inner_nodes.append([*stack.pop()[1], node])
            node = len(paths) + len(inner_nodes) - 1
        if stack[-1][0] < depth:
            stack.append((depth, []))
        stack[-1][1].append(node)
    return [*inner_nodes, stack[0][1]]


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    mismatches = np.flatnonzero(a[: len(b)] != b[: len(a)])
    return int(mismatches[0]) if len(mismatches) else min(len(a), len(b))
