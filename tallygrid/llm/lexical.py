"""Exact BM25 ranking of a corpus against a table of query items, using integer arithmetic.

Items are split into blocks of bounded size, and each pass over the corpus handles a bounded number of blocks:

1. Each document is reduced to its length and its counts of the query terms. These sparse vectors are staged and
   used to compute corpus-wide document frequencies.
2. For each block, a task restricts its vectors to the block's terms, orders the terms by document frequency, builds
   `DocumentTree`s of bounded size, and searches each tree for every item. A task emits at most k documents per
   item, and only those are shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    octet_length,
    size,
)

from tallygrid.llm.corpus import select_texts_with_id, split_batches, sanitize_text
from tallygrid.llm.document_tree import (
    TopKHits,
    DocumentTree,
    Query,
    compute_length_norms,
)
from tallygrid.llm.words import range_sums, sizes_to_offsets, utf8_bytes
from tallygrid.operators.ranking import add_running_totals, top_k
from tallygrid.workspace import new_scratch_folder, stage

DEFAULT_TOP_K = 10

# Maximum bytes of item text per block, excluding its last item. Limits the number of terms in a tree.
BLOCK_BYTES = 128 << 10
_BYTES_PER_ITEM = 16

# Blocks per pass over the corpus. Limits the data collected to the driver or sent to every task.
BLOCKS_PER_PASS = 32

# Size of one tree, measured as documents times terms. Limits memory use per task.
TREE_CELLS = 16 << 20

# Lookup table from each byte to its normalized value, or 0 for delimiters. Non-ASCII bytes are part of terms.
_TERM_BYTES = np.array(
    [
        code if code > 127 else ord(chr(code).lower()) * chr(code).isalnum()
        for code in range(256)
    ],
    np.uint8,
)


class _CorpusStatistics(NamedTuple):
    documents: int  # number of documents with at least one term
    all_terms: int
    frequencies: np.ndarray  # document frequency of each term in the pass's vocabulary


class _QueryBlock(NamedTuple):
    terms: np.ndarray  # indices into the pass's vocabulary, most frequent first
    queries: dict[int, Query]  # keyed by `item_id`


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = DEFAULT_TOP_K,
    block_bytes: int = BLOCK_BYTES,
    tree_cells: int = TREE_CELLS,
) -> DataFrame:
    """Return the top `k` documents with a positive `score` for each `item_id`'s `text`, with `rank` starting at 1.

    The full text is tokenized into runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    Query terms are weighted by their count in the item. Ties are broken by ascending `doc_id`. A text that is null
    or has no terms matches nothing and is excluded from the corpus statistics. Duplicate document rows count as
    separate documents, while items are deduplicated by `item_id`, keeping the first text in byte order. Rows with
    a null ID and any other columns are ignored. If either input is empty, the result is empty.
    """
    if min(k, tree_cells) < 1:
        raise ValueError(
            f"k and tree_cells must be at least 1, not {k} and {tree_cells}"
        )
    texts = select_texts_with_id(docs)
    blocks = _assign_blocks(items, block_bytes)
    output_path = new_scratch_folder(docs.sparkSession, "hits")
    pass_col = expr(f"block DIV {BLOCKS_PER_PASS}")
    for pass_id in blocks.agg(collect_set(pass_col)).first()[0] or [0]:
        pass_items = blocks.filter(pass_col == pass_id).toArrow()
        _search_blocks(texts, pass_items, k, tree_cells).write.mode("append").parquet(
            output_path
        )
    return docs.sparkSession.read.parquet(output_path)


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning all terms in order and the number of terms per text."""
    data, offsets = utf8_bytes(texts)
    normalized = np.append(_TERM_BYTES[data], np.uint8(0))
    in_term = normalized > 0
    prev_in_term = np.roll(in_term, 1)
    prev_in_term[offsets] = False
    is_term_start = in_term & ~prev_in_term
    term_bytes = normalized[in_term]
    term_offsets = np.append(np.flatnonzero(is_term_start[in_term]), len(term_bytes))
    terms = pa.Array.from_buffers(
        pa.large_binary(),
        len(term_offsets) - 1,
        [None, pa.py_buffer(term_offsets), pa.py_buffer(term_bytes)],
    )
    return terms, np.diff(np.searchsorted(np.flatnonzero(is_term_start), offsets))


def _assign_blocks(items: DataFrame, block_bytes: int) -> DataFrame:
    valid_items = items.select(
        col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).dropna(subset="item_id")
    deduplicated = valid_items.groupBy("item_id").agg(F.min("text").alias("text"))
    with_totals = add_running_totals(
        deduplicated.withColumn("size", octet_length("text") + _BYTES_PER_ITEM),
        [],
        ["item_id"],
        ["size"],
    )
    return stage(
        with_totals.select(
            "item_id",
            "text",
            expr(f"(size_so_far - size) DIV {block_bytes}").alias("block"),
        )
    )


def _search_blocks(
    texts: DataFrame, items: pa.Table, k: int, tree_cells: int
) -> DataFrame:
    vocabulary = pc.unique(split_terms(items["text"].combine_chunks())[0])

    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **_build_term_vectors(batch["text"], vocabulary),
                }
            )

    vectors = stage(
        texts.mapInArrow(
            vectorize,
            "doc_id bigint, length bigint, terms array<int>, counts array<int>",
        )
    )
    statistics = _collect_corpus_statistics(vectors, len(vocabulary))
    items_by_block = (
        items.filter(pc.equal(items["block"], block_id))
        for block_id in pc.unique(items["block"])
    )
    blocks = [
        _build_query_block(block_items, vocabulary, statistics)
        for block_items in items_by_block
    ]
    max_block_terms = max((len(block.terms) for block in blocks), default=0)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_hits = {
            item_id: TopKHits(k) for block in blocks for item_id in block.queries
        }
        for batch in _rebatch(batches, max_block_terms + 1, tree_cells):
            for block in blocks:
                if tree := _build_document_tree(batch, statistics, block.terms):
                    for item_id, query in block.queries.items():
                        tree.search(query, top_hits[item_id])
                del tree
        results = [
            (item_id, *hit)
            for item_id, item_hits in top_hits.items()
            for hit in item_hits.found()
        ]
        yield pa.record_batch(
            list(np.array(results, np.int64).reshape(-1, 3).T),
            ["item_id", "doc_id", "score"],
        )

    hits = vectors.filter(size("terms") > 0).mapInArrow(
        search_partition, "item_id bigint, doc_id bigint, score bigint"
    )
    ranked = top_k(hits, ["item_id"], [desc("score"), "doc_id"], k)
    return ranked.select("item_id", col("position").alias("rank"), "doc_id", "score")


def _build_term_vectors(texts: pa.Array, vocabulary: pa.Array) -> dict[str, pa.Array]:
    """Return each text's `length` in terms, its distinct `terms` as vocabulary indices, and their `counts`."""
    terms, lengths = split_terms(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    postings = (np.repeat(np.arange(len(texts)), lengths) << 32 | term_ids)[
        term_ids >= 0
    ]
    unique_postings, counts = np.unique(postings, return_counts=True)
    offsets = sizes_to_offsets(
        np.bincount(unique_postings >> 32, minlength=len(texts))
    ).astype(np.int32)
    values = {
        "terms": unique_postings.astype(np.int32),
        "counts": counts.astype(np.int32),
    }
    return {"length": pa.array(lengths)} | {
        name: pa.ListArray.from_arrays(offsets, values[name]) for name in values
    }


def _collect_corpus_statistics(
    vectors: DataFrame, vocabulary_size: int
) -> _CorpusStatistics:
    num_docs, total_terms = vectors.agg(
        count_if(col("length") > 0), F.sum("length")
    ).first()
    doc_counts = (
        vectors.select(explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    doc_frequencies = np.zeros(vocabulary_size, np.int64)
    doc_frequencies[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()
    return _CorpusStatistics(num_docs, total_terms or 0, doc_frequencies)


def _build_query_block(
    items: pa.Table, vocabulary: pa.Array, statistics: _CorpusStatistics
) -> _QueryBlock:
    vectors = _build_term_vectors(items["text"].combine_chunks(), vocabulary)
    unique_terms = np.unique(vectors["terms"].flatten().to_numpy())
    terms = unique_terms[
        np.argsort(-statistics.frequencies[unique_terms], kind="stable")
    ]
    idf_ratios = [
        (2 * statistics.documents + 2) / (2 * freq + 1)
        for freq in statistics.frequencies[terms].tolist()
    ]
    idf = np.array(
        [math.floor(1000 * math.log(ratio)) for ratio in idf_ratios], np.int64
    )
    ranks = _build_term_rank_lookup(terms, len(vocabulary))
    item_vectors = zip(
        *(vectors[name].to_numpy(zero_copy_only=False) for name in ("terms", "counts"))
    )
    queries = [
        Query(ranks[term_ids], idf[ranks[term_ids]] * counts)
        for term_ids, counts in item_vectors
    ]
    return _QueryBlock(terms, dict(zip(items["item_id"].to_pylist(), queries)))


def _build_term_rank_lookup(terms: np.ndarray, vocabulary_size: int) -> np.ndarray:
    """Map each vocabulary term to its index in `terms`, or -1 if absent."""
    ranks = np.full(vocabulary_size, -1, np.int32)
    ranks[terms] = np.arange(len(terms))
    return ranks


def _build_document_tree(
    batch: pa.RecordBatch, statistics: _CorpusStatistics, terms: np.ndarray
) -> DocumentTree | None:
    """Build a tree of the documents that contain any of `terms`, or return None if there are none."""
    ranks = _build_term_rank_lookup(terms, len(statistics.frequencies))[
        batch["terms"].flatten().to_numpy()
    ]
    in_block = ranks >= 0
    num_matches = range_sums(
        in_block.astype(np.int32),
        sizes_to_offsets(pc.list_value_length(batch["terms"]).to_numpy()),
    )
    if not num_matches.any():
        return None
    ids, lengths = (
        batch[name].to_numpy()[num_matches > 0] for name in ("doc_id", "length")
    )
    norms = compute_length_norms(lengths, statistics.documents, statistics.all_terms)
    doc_indices = np.repeat(np.arange(len(ids)), num_matches[num_matches > 0])
    counts = batch["counts"].flatten().to_numpy()
    return DocumentTree(
        ids, norms, doc_indices, ranks[in_block], counts[in_block], len(terms)
    )


def _rebatch(
    batches: Iterable[pa.RecordBatch], min_row_cells: int, batch_cells: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches that fill `batch_cells`, except the last. A row uses max(terms, `min_row_cells`)."""
    pending, remaining = [], batch_cells
    for batch in batches:
        offsets = sizes_to_offsets(
            np.maximum(pc.list_value_length(batch["terms"]).to_numpy(), min_row_cells)
        )
        while offsets[-1] >= remaining:
            end = int(np.searchsorted(offsets, remaining))
            yield pa.concat_batches([*pending, batch[:end]])
            pending = []
            batch = batch[end:]
            offsets = offsets[end:] - offsets[end]
            remaining = batch_cells
        pending = [*pending, batch]
        remaining = remaining - offsets[-1]
    if remaining < batch_cells:
        yield pa.concat_batches(pending)
