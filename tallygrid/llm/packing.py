"""Pack documents into training sequences so that similar documents are adjacent.

Each document's hashed token counts are projected to a few dimensions and mapped onto a Hilbert curve. The corpus
is range-sorted by Hilbert key and split into full sequences, so only the last one needs padding. The sort shuffles
only keys and lengths, so its partitions stay balanced regardless of skew in document size.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from tallygrid.llm.corpus import select_texts_with_id, split_batches
from tallygrid.llm.hilbert import hilbert_keys
from tallygrid.llm.tokenizing import TokenizerFile
from tallygrid.llm.words import GOLDEN_GAMMA
from tallygrid.operators.ranking import ROWS_PER_RANGE, add_running_total_by_range
from tallygrid.workspace import stage, stage_large_rows

SEQUENCE_LENGTH = 2048
END_ID = 1

BUCKET_BITS = 10
CURVE_DIMENSIONS = 4
CURVE_BITS = 15

# Token ids are stored as little-endian uint32, so a data loader can memory-map them without parsing.
ID_TYPE = np.dtype("<u4")


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    documents_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the ids into pieces that fill sequences of `length` tokens.

    Returns one row per piece: `doc_id`, its `start` in the document, its `length`, the document's `doc_tokens`, its
    `sequence_id` and `offset` in that sequence, its `ids` as `ID_TYPE`, and the document's `curve_key`. Sequences
    are numbered consecutively from 0, regardless of partitioning. Ties on the key are broken by `doc_id`, which also
    spreads duplicate texts across range partitions. A null or empty text yields only the end token. Duplicate rows
    are each packed, rows with a null id are dropped, and other columns are ignored. A long text spans as many
    sequences as it needs, and an empty table yields no pieces.
    """
    encoded = _tokenize(select_texts_with_id(docs), tokenizer, end_id)
    tokenized = stage_large_rows(
        encoded.withColumn("serial", monotonically_increasing_id())
    )
    sort_cols = ["curve_key", "doc_id", "doc_tokens", "serial"]
    end_offsets = add_running_total_by_range(
        tokenized.select(*sort_cols), [], sort_cols, "doc_tokens", documents_per_range
    )
    with_offsets = tokenized.join(
        stage(end_offsets.select("serial", "doc_tokens_so_far")), "serial"
    )
    doc_end = col("doc_tokens_so_far")
    doc_start = doc_end - col("doc_tokens")
    sequence_start = col("sequence_id") * length
    sequence_ids = sequence(
        *(
            call_function("div", position, lit(length))
            for position in (doc_start, doc_end - 1)
        )
    )
    piece_start = greatest(doc_start, sequence_start)
    piece_end = least(doc_end, sequence_start + length)
    bytes_per_id = ID_TYPE.itemsize
    return with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        (piece_start - doc_start).alias("start"),
        (piece_end - piece_start).alias("length"),
        "doc_tokens",
        "sequence_id",
        (piece_start - sequence_start).alias("offset"),
        substring(
            "ids",
            (piece_start - doc_start) * bytes_per_id + 1,
            (piece_end - piece_start) * bytes_per_id,
        ).alias("ids"),
        "curve_key",
    )


def assemble_sequences(
    pieces: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with its `ids` and the start `offsets` of its pieces.

    A sequence is padded to `length` unless its own length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    grouped = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("tokens")
    )
    concatenated = aggregate(
        col("pieces.ids"), lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(
        concatenated,
        length * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    ids = when(bit_count("tokens") == 1, concatenated).otherwise(padded)
    return grouped.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets")
    )


def _tokenize(docs: DataFrame, tokenizer: TokenizerFile, end_id: int) -> DataFrame:
    projection = np.random.default_rng(0).normal(
        size=(1 << BUCKET_BITS, CURVE_DIMENSIONS)
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        for batch in split_batches(batches):
            token_ids = [
                np.append(ids.values, end_id).astype(ID_TYPE)
                for ids in encode(batch["text"])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "curve_key": _compute_hilbert_keys(token_ids, projection),
                    "doc_tokens": list(map(len, token_ids)),
                    "ids": [ids.tobytes() for ids in token_ids],
                }
            )

    return docs.mapInArrow(
        tokenize_batches,
        "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary",
    )


def _compute_hilbert_keys(
    token_ids: list[np.ndarray], projection: np.ndarray
) -> np.ndarray:
    """Compute each document's Hilbert key from the square roots of its relative token frequencies per hash bucket."""
    points = np.empty((len(token_ids), CURVE_DIMENSIONS))
    for point, ids in zip(points, token_ids):
        buckets = (ids * GOLDEN_GAMMA >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        point[:] = (
            np.sqrt(np.bincount(buckets, minlength=len(projection)) / len(ids))
            @ projection
        )
    # A unit vector projects to standard normal coordinates, which this sigmoid maps roughly uniformly onto (0, 1).
    normalized = 1 / (1 + np.exp(-1.7 * points))
    return hilbert_keys(
        (normalized * ((1 << CURVE_BITS) - 1)).astype(np.int64), CURVE_BITS
    )
