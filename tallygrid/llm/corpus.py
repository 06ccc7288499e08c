"""Shared utilities for corpus operators: input loading, holdout folds and bounded training samples."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)

from tallygrid.functions.columns import ColumnOrName, quoted
from tallygrid.operators.bloom import split_by_bloom_filter
from tallygrid.operators.ranking import top_k
from tallygrid.sources.tables import table_path
from tallygrid.workspace import stage

# Bytes of text a task processes at a time. This bounds array sizes regardless of Spark's batch size.
SLICE_BYTES = 4 << 20


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def resolve_file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and a path within it."""
    scheme, _, location = path.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), location
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path in `tokenizer_dir` (default `$TOKENIZER_DIR`). Executors never read it."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(tokenizer_dir, name)


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitized `text`, so other input columns cannot collide with an operator's own."""
    return docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply `select_id_and_text` and drop null ids, for operators whose output references other documents."""
    return select_id_and_text(docs).filter(col("doc_id").isNotNull())


def text_digest(text: ColumnOrName = "text") -> Column:
    """Return the 32-byte SHA-256 digest of a text. Duplicate ids are resolved by keeping the lowest digest."""
    return unhex(sha2(text, 256))


def select_rows_by_id(
    docs: DataFrame, selected_ids: DataFrame, **extra_keys: Column
) -> DataFrame:
    """Return one full row of `docs` per selected `doc_id`, keeping the lowest `text_digest` among duplicates.

    `extra_keys` distinguish documents that share an id, and `selected_ids` must have columns with the same names.
    Most rows are selected and have a unique id, so they bypass the shuffle.
    """
    join_keys = ["doc_id", *extra_keys]
    docs = docs.filter(col("doc_id").isNotNull())
    selected_ids = stage(selected_ids.select(*join_keys))
    id_counts = (
        docs.groupBy("doc_id")
        .count()
        .join(
            selected_ids.select("doc_id", lit(True).alias("chosen")), "doc_id", "left"
        )
    )
    ids_to_check = stage(
        id_counts.filter((col("count") > 1) | col("chosen").isNull()).select("doc_id")
    )
    row_struct = struct(*map(quoted, docs.columns)).alias("row")
    splits = split_by_bloom_filter(
        docs.select("doc_id", row_struct), ids_to_check, "doc_id"
    )
    candidate_df, passthrough_df = (split.select("row.*") for split in splits)

    keyed_df = candidate_df.select(
        "doc_id", *[expr.alias(name) for name, expr in extra_keys.items()], row_struct
    )
    matched_df = keyed_df.join(selected_ids, join_keys, "semi")
    return passthrough_df.union(
        top_k(
            matched_df, join_keys, [text_digest(sanitize_text("row.text"))], 1
        ).select("row.*")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return true if a document is in `fold`, assigned by the CRC-32 of its decimal id modulo `num_folds`."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def seeded_uniform(seed: int = 0) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) for each document."""
    return shiftrightunsigned(xxhash64("doc_id", lit(seed)), 11) / float(1 << 53)


def sample_ids(df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Uniformly sample up to `size` distinct `doc_id` values, downsampling before the single-task limit."""
    ids = df.select("doc_id").dropna()
    candidate_ids = ids.filter(
        seeded_uniform(seed) < 2 * size / max(ids.count(), 1)
    ).distinct()
    return candidate_ids.orderBy(seeded_uniform(seed), "doc_id").limit(size)


def slice_rows_by_size(sizes: pa.Array, target_size: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous row slices whose sizes each sum to roughly `target_size`."""
    sizes = sizes.fill_null(0).to_numpy()
    starts = np.unique((np.cumsum(sizes) - sizes) // target_size, return_index=True)[
        1
    ].tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(sizes)])]


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds a bounded amount of `text`."""
    for batch in batches:
        for row_slice in slice_rows_by_size(pc.binary_length(batch["text"])):
            yield batch[row_slice]


def map_slices(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply `func` to size-bounded slices of `texts` and concatenate the results."""
    return pa.concat_arrays(
        [
            func(texts[row_slice])
            for row_slice in slice_rows_by_size(pc.binary_length(texts))
        ]
    )
