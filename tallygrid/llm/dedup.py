"""Exact deduplication using an extendible hash index persisted on shared storage.

A directory maps the leading bits of a text's hash to a bucket, which is a key range. A bucket over capacity splits
on one more bit, and the directory doubles when the local depth exceeds the global depth. A skewed bucket that
splitting cannot shrink, because a single text dominates it, gets overflow pages. The task that processes a page
chains the entries of each key and compares their bytes, so a hash collision never merges different texts.

The index grows incrementally in layers, each an immutable folder. A new layer stores only the new texts, the chains
that gain a document and the buckets that split. No other entries are rewritten.
"""

import itertools
import json
import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    broadcast,
    col,
    explode,
    length,
    lit,
    pmod,
    shiftright,
    translate,
    xxhash64,
)

from tallygrid.llm.corpus import (
    SLICE_BYTES,
    select_texts_with_id,
    select_rows_by_id,
    split_batches,
    sanitize_text,
)
from tallygrid.llm.words import sizes_to_offsets
from tallygrid.operators.bloom import split_by_bloom_filter
from tallygrid.operators.reshape import union_panels
from tallygrid.sources.files import Folder
from tallygrid.workspace import new_scratch_folder, stage, stage_large_rows

BUCKET_BYTES = 2 << 20
KEY_BITS = 63

# Caps the size of the directory, which is broadcast to every task. A corpus too large for it gets larger buckets.
MAX_DEPTH = 20

# Extra splits allowed per bucket beyond the depth that uniformly distributed keys would need.
_EXTRA_DEPTH = 2
_ID_BYTES = 8

# IDs that differ only in this many low bits form a run, which always maps to one page. Page assignment is
# therefore independent of batch boundaries, and a retried task sends each document to the same partition.
_RUN_BITS = 12

_SLOT_SCHEMA = "slot bigint, local_depth bigint, bucket bigint, pages bigint"
_PREVIOUS_LAYERS_FILE = "earlier_layers.json"


@dataclass(frozen=True)
class HashDirectory:
    """Maps each of the 2^depth slots to its bucket's local depth, the number of leading bits its keys share."""

    local_depths: np.ndarray

    @property
    def depth(self) -> int:
        """The global depth: the number of leading key bits that determine the slot."""
        return len(self.local_depths).bit_length() - 1

    @property
    def prefixes(self) -> np.ndarray:
        """The key prefix of each slot's bucket."""
        return np.arange(len(self.local_depths)) >> (self.depth - self.local_depths)

    def loads(self, histogram: np.ndarray) -> np.ndarray:
        """Return each slot's bucket size in bytes, given a histogram of bytes per `MAX_DEPTH`-bit prefix."""
        cumulative_bytes = sizes_to_offsets(histogram)
        suffix_bits = MAX_DEPTH - self.local_depths
        return (
            cumulative_bytes[(self.prefixes + 1) << suffix_bits]
            - cumulative_bytes[self.prefixes << suffix_bits]
        )

    def split(self, histogram: np.ndarray, capacity: int, max_depth: int) -> Self:
        """Return a directory with every bucket split until it fits `capacity` or reaches `max_depth`."""
        directory = self
        while (
            needs_split := (directory.loads(histogram) > capacity)
            & (directory.local_depths < max_depth)
        ).any():
            depths = directory.local_depths + needs_split
            directory = type(self)(
                np.repeat(depths, 2) if depths.max() > directory.depth else depths
            )
        return directory


@dataclass(frozen=True)
class TextIndex:
    """An index stored at `path` as a `directory` table and an `entries` table of text bytes and document IDs.

    Texts are compared in full, regardless of length, after lowercasing A to Z. Null is treated as an empty string.
    Every row is counted, including duplicates, except rows with a null `doc_id`. Other columns are ignored, and
    empty input produces an empty index. `key_bits` truncates the hash and does not affect results.
    """

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = KEY_BITS,
    ) -> Self:
        """Build an index of the documents in a new folder, by default under the shared scratch folder."""
        return cls._write(
            _build_entries(docs, key_bits),
            HashDirectory(np.zeros(1, np.int64)),
            path,
            bucket_bytes,
            key_bits,
        )

    def extend(
        self, docs: DataFrame, path: str | None = None, bucket_bytes: int = BUCKET_BYTES
    ) -> Self:
        """Return a new index that adds `docs` as a layer. This index is unchanged, and its folders must be retained.

        Existing texts are scanned, but only those in a chain that grows or a bucket that splits are shuffled and
        rewritten. A bucket splits about once each time the corpus doubles.
        """
        key_bits = self._key_bits
        existing = self._layered_entries()
        extended = type(self)(
            self.spark, str(path or new_scratch_folder(self.spark, "text-index"))
        )
        added = _build_entries(docs, key_bits)
        directory = extended._write_directory(
            added.union(existing.select(*added.columns)), self.directory, bucket_bytes
        )

        added_keys = stage(added.select("key").distinct())
        candidates, _ = split_by_bloom_filter(
            extended._by_bucket(existing, "semi"), added_keys, "key"
        )
        matched = candidates.join(added_keys, "key", "semi")
        to_rewrite = matched.unionByName(extended._by_bucket(existing, "anti"))
        extended._write_entries(
            added.union(to_rewrite.select(*added.columns)), directory
        )

        replaced = matched.select("layer", "key").distinct()
        stage(
            (
                replaced.union(self._table("replaced"))
                if self.earlier_layers
                else replaced
            ),
            f"{extended.path}/replaced",
        )
        extended._folder.create_text(
            _PREVIOUS_LAYERS_FILE,
            json.dumps([*self.earlier_layers, self._folder.full_path]),
        )
        extended._folder.create_text("key_bits", str(key_bits))
        return extended

    def compact(
        self, path: str | None = None, bucket_bytes: int = BUCKET_BYTES
    ) -> Self:
        """Compact all layers into an equivalent index in a new, self-contained folder."""
        entries = self.entries.drop("bucket", "page", "overflows")
        return self._write(entries, self.directory, path, bucket_bytes, self._key_bits)

    @property
    def entries(self) -> DataFrame:
        """One row per page and distinct text. All entries for a key come from the same layer."""
        return self._layered_entries().drop("layer")

    @property
    def earlier_layers(self) -> list[str]:
        """The paths of the indexes that this one extends, oldest first."""
        folder = self._folder
        return (
            json.loads(folder.read_text(_PREVIOUS_LAYERS_FILE))
            if _PREVIOUS_LAYERS_FILE in folder.names()
            else []
        )

    @property
    def directory(self) -> HashDirectory:
        """The hash directory, loaded from storage."""
        slots = self._slots.select("slot", "local_depth").toArrow()
        return HashDirectory(slots.sort_by("slot")["local_depth"].to_numpy())

    def groups(self) -> DataFrame:
        """Return each row's `doc_id`, `keep_id` (the largest ID with the same text), `group_size`, `kept` and `text`."""
        entries = self.entries.withColumn("keep_id", array_max("doc_ids"))
        overflow = entries.filter("overflows").withColumnRenamed(
            "keep_id", "page_keeper"
        )

        # Pre-aggregate so the task merging overflow pages gets one ID per page and text, however many duplicates exist.
        summaries = overflow.withColumns(
            {"page": lit(0), "doc_ids": array("page_keeper")}
        ).drop("page_keeper")
        page_max_id = explode(array_distinct("doc_ids")).alias("page_keeper")
        merged = _partition_by_page(summaries).select(
            "key", page_max_id, array_max("doc_ids").alias("keep_id"), "copies"
        )
        overflow_groups = (
            overflow.drop("copies")
            .join(merged, ["key", "page_keeper"])
            .drop("page_keeper")
        )

        all_groups = entries.filter(~col("overflows")).unionByName(overflow_groups)
        return all_groups.withColumn("doc_id", explode("doc_ids")).select(
            "doc_id",
            "keep_id",
            col("copies").alias("group_size"),
            (col("doc_id") == col("keep_id")).alias("kept"),
            col("text").cast("string"),
        )

    @classmethod
    def _write(
        cls,
        entries: DataFrame,
        base_directory: HashDirectory,
        path: str | None,
        bucket_bytes: int,
        key_bits: int,
    ) -> Self:
        index = cls(
            entries.sparkSession,
            str(path or new_scratch_folder(entries.sparkSession, "text-index")),
        )
        index._write_entries(
            entries, index._write_directory(entries, base_directory, bucket_bytes)
        )
        index._folder.create_text("key_bits", str(key_bits))
        return index

    def _write_directory(
        self, entries: DataFrame, base_directory: HashDirectory, bucket_bytes: int
    ) -> HashDirectory:
        histogram = _compute_prefix_histogram(entries)
        capacity = max(bucket_bytes, int(histogram.sum()) >> (MAX_DEPTH - _EXTRA_DEPTH))
        uniform_depth = math.ceil(math.log2(max(histogram.sum() / capacity, 1)))
        directory = base_directory.split(
            histogram, capacity, min(uniform_depth + _EXTRA_DEPTH, MAX_DEPTH)
        )
        slots = {
            "slot": np.arange(len(directory.local_depths)),
            "local_depth": directory.local_depths,
            "bucket": 1 << directory.local_depths | directory.prefixes,
            "pages": np.maximum(-(-directory.loads(histogram) // capacity), 1),
        }
        self.spark.createDataFrame(pa.table(slots)).write.parquet(
            f"{self.path}/directory"
        )
        return directory

    def _write_entries(self, entries: DataFrame, directory: HashDirectory) -> None:
        slot = shiftright("key", KEY_BITS - directory.depth)
        page = pmod(
            xxhash64(shiftright(array_max("doc_ids"), _RUN_BITS)), col("pages")
        ).alias("page")
        bucketed = entries.withColumn("slot", slot).join(broadcast(self._slots), "slot")
        paged = bucketed.select(
            "bucket", page, (col("pages") > 1).alias("overflows"), *entries.columns
        )
        stage_large_rows(_partition_by_page(paged), f"{self.path}/entries")

    def _layered_entries(self) -> DataFrame:
        """Return the live entries with their `layer`. A Bloom filter avoids shuffling texts that were not replaced."""
        *previous, current = (
            self.spark.read.parquet(f"{folder}/entries").withColumn("layer", lit(layer))
            for layer, folder in enumerate([*self.earlier_layers, self.path])
        )
        if not previous:
            return current
        replaced = self._table("replaced")
        unsplit = self._by_bucket(union_panels(previous), "semi")
        candidates, unchanged = split_by_bloom_filter(unsplit, replaced, "key")
        return current.unionByName(unchanged).unionByName(
            candidates.join(replaced, ["layer", "key"], "anti")
        )

    def _by_bucket(self, entries: DataFrame, how: str) -> DataFrame:
        """Filter to entries whose bucket is still in this directory (`semi`) or has been split (`anti`)."""
        return entries.join(broadcast(self._slots.select("bucket")), "bucket", how)

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    @property
    def _slots(self) -> DataFrame:
        return self.spark.read.schema(_SLOT_SCHEMA).parquet(f"{self.path}/directory")

    @property
    def _key_bits(self) -> int:
        return int(self._folder.read_text("key_bits"))

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest ID and all its columns. `TextIndex` defines equality.

    Different texts that share an ID are handled independently, so each distinct text is retained exactly once.
    """
    retained = (
        TextIndex.build(docs)
        .groups()
        .filter("kept")
        .withColumn("text_hash", xxhash64("text"))
    )
    lowercase_text = translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return select_rows_by_id(docs, retained, text_hash=xxhash64(lowercase_text))


def _build_entries(docs: DataFrame, key_bits: int) -> DataFrame:
    schema = "key bigint, text binary, doc_ids array<bigint>, copies bigint"
    return select_texts_with_id(docs).mapInArrow(
        partial(_combine_duplicates, key_bits=key_bits), schema
    )


def _combine_duplicates(
    batches: Iterable[pa.RecordBatch], key_bits: int
) -> Iterator[pa.RecordBatch]:
    """Combine rows map-side into one entry per batch, distinct text and ID run, to avoid shuffling every duplicate."""
    for batch in split_batches(batches):
        texts = pc.ascii_lower(batch["text"]).cast(pa.binary())
        rows = pa.table(
            {
                "text": texts,
                "run": pc.shift_right(batch["doc_id"], _RUN_BITS),
                "id": batch["doc_id"],
            }
        )
        entries = rows.group_by(["text", "run"], use_threads=False).aggregate(
            [("id", "list"), ("id", "count")]
        )
        hashes = (
            xxhash.xxh3_64_intdigest(text.as_buffer()) for text in entries["text"]
        )
        keys = [value >> (64 - key_bits) << (KEY_BITS - key_bits) for value in hashes]
        columns = {
            "key": keys,
            "text": entries["text"],
            "doc_ids": entries["id_list"],
            "copies": entries["id_count"],
        }
        yield from pa.table(columns).to_batches()


def _compute_prefix_histogram(entries: DataFrame) -> np.ndarray:
    """Return a fixed-size histogram of entry bytes per `MAX_DEPTH`-bit key prefix."""
    entry_bytes = length("text") + _ID_BYTES * col("copies")
    totals = (
        entries.groupBy(shiftright("key", KEY_BITS - MAX_DEPTH))
        .agg(F.sum(entry_bytes))
        .toArrow()
    )
    histogram = np.zeros(1 << MAX_DEPTH, np.int64)
    histogram[totals[0].to_numpy()] = totals[1].to_numpy()
    return histogram


def _partition_by_page(entries: DataFrame) -> DataFrame:
    """Repartition by page, sort by key and merge entries with identical text."""
    partitioned = entries.repartition("bucket", "page").sortWithinPartitions(
        "bucket", "page", "key"
    )
    return partitioned.mapInArrow(
        _merge_chains, ", ".join(f"{name} {dtype}" for name, dtype in entries.dtypes)
    )


def _merge_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sorted entries with identical text, holding only the current key's collision chain in memory."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    rows = (
        row
        for batch in split_batches(itertools.chain([first_batch], batches))
        for row in batch.to_pylist()
    )
    buffer, buffer_bytes = [], 0
    for _, key_rows in itertools.groupby(rows, itemgetter("bucket", "page", "key")):
        chain = []
        for row in key_rows:
            if existing := next(
                (entry for entry in chain if entry["text"] == row["text"]), None
            ):
                existing["doc_ids"] += row["doc_ids"]
                existing["copies"] += row["copies"]
            else:
                chain.append(row)
        buffer += chain
        buffer_bytes += sum(
            len(entry["text"]) + _ID_BYTES * len(entry["doc_ids"]) for entry in chain
        )
        if buffer_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, first_batch.schema)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, first_batch.schema)
