"""Read and write WARC files (ISO 28500), either uncompressed or with one gzip member per record.

Tasks stream files through Arrow filesystems, so memory use depends on record size rather than file size.
"""

import base64
import datetime as dt
import gzip
import hashlib
import itertools
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallygrid.llm.corpus import (
    SLICE_BYTES,
    resolve_file_system,
    split_batches,
    sanitize_text,
)
from tallygrid.llm.warc_records import BLANK_LINE, WarcReader
from tallygrid.sources.files import Folder
from tallygrid.workspace import stage

FILE_BYTES = 1 << 30

_ROWS_PER_BATCH = 10_000
_WARC_NAME_PATTERN = re.compile(r"[^._].*\.warc(\.gz)?")

_CATALOG_SCHEMA = (
    "page_id bigint, file string, offset bigint, length bigint, record_id string"
)
_RECORD_SCHEMA = (
    "file string, offset bigint, length bigint, sha256 binary, sound boolean, "
    "record_id string, url string, block binary"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: dt.datetime,
    target_file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write each page's `html` as a resource record to `.warc.gz` files under a new `folder`, without a shuffle.

    Returns the catalog: each `page_id` with its `file`, `offset`, `length` and `record_id`. Every row becomes a
    record, including duplicates. Null HTML becomes an empty block and a null `url` becomes `about:blank`. Page size
    is unlimited, other columns are ignored, and empty input leaves an empty folder. Each file is written to a
    temporary path and renamed once complete, so a retried task overwrites its own output.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    root = target.full_path
    date = f"{captured_at.astimezone(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"
    fs, base_path = resolve_file_system(root)
    fs.create_dir(base_path)
    schema = to_arrow_schema(StructType.fromDDL(_CATALOG_SCHEMA))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        (fs, base_path), task_context = resolve_file_system(root), TaskContext.get()
        rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
        for file_index, first_row in enumerate(rows):
            name = f"pages-{task_context.partitionId():06d}-{file_index:04d}.warc.gz"
            temp_path = f"{base_path}/.{name}.{task_context.taskAttemptId()}"
            offset = 0
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=SLICE_BYTES
            ) as file:
                for page in itertools.chain([first_row], rows):
                    record_id, member = _build_resource_record(
                        page["url"], page["text"].encode(), date, f"{name}@{offset}"
                    )
                    file.write(member)
                    yield page["page_id"], name, offset, len(member), record_id
                    if (offset := offset + len(member)) >= target_file_bytes:
                        break
            fs.move(temp_path, f"{base_path}/{name}")

    columns = [
        col("page_id").cast("bigint"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").alias("text"),
    ]
    return stage(
        pages.select(*columns).mapInArrow(
            lambda batches: _rows_to_batches(write_partition(batches), schema),
            _CATALOG_SCHEMA,
        )
    )


def _build_resource_record(
    url: str, block: bytes, date: str, location: str
) -> tuple[str, bytes]:
    """Return a record's id and gzip member. Both are deterministic across task attempts."""
    digest = base64.b32encode(hashlib.sha256(block).digest()).decode()
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {digest} {location}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) or "about:blank",
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header_bytes = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    ).encode()
    return headers["WARC-Record-ID"], gzip.compress(
        header_bytes + BLANK_LINE + block + BLANK_LINE, 6, mtime=0
    )


def list_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each WARC `file` under `folder`, in partitions balanced by file size. File contents are not read."""
    root = Folder(spark, folder).full_path
    listing = spark.read.load(
        str(folder),
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    files_df = listing.select(substr("path", lit(len(root) + 2)).alias("file"))
    # Spark lists zero-byte files but returns no rows for them, so add them separately.
    fs, base_path = resolve_file_system(root)
    file_infos = fs.get_file_info(FileSelector(base_path, recursive=True))
    empty_files = [
        [info.path[len(base_path) + 1 :]]
        for info in file_infos
        if info.size == 0 and _WARC_NAME_PATTERN.fullmatch(info.base_name)
    ]
    return (
        files_df.union(spark.createDataFrame(empty_files, "file string"))
        if empty_files
        else files_df
    )


def read_warc(spark: SparkSession, folder: str, blocks: bool = True) -> DataFrame:
    """Read the WARC files under `folder` as records covering every byte. Each file is read by a single task.

    Each row has the `file`, `offset`, `length` and `sha256` of the stored bytes, plus the record's `record_id`, `url`
    and, if `blocks` is set, `block`. `sound` is true if the framing, gzip checksum and block digest are valid.
    Unparseable bytes up to the next record become one row with `sound` false and no id, so corruption never fails the
    scan. An empty file yields one such row, as does a gzip member containing multiple records, since those records
    have no offsets of their own.
    """
    root = Folder(spark, folder).full_path
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        fs, base_path = resolve_file_system(root)
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            with fs.open_input_file(f"{base_path}/{name}") as file:
                reader = WarcReader(
                    file, compressed=name.endswith(".gz"), keep_blocks=blocks
                )
                for start, end, record in reader.records():
                    yield name, start, end - start, reader.sha256(start, end), *record

    return list_warc_files(spark, folder).mapInArrow(
        lambda batches: _rows_to_batches(read_partition(batches), schema),
        _RECORD_SCHEMA,
    )


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches bounded by size and row count."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) for value in row if isinstance(value, str | bytes)
        )
        if buffer_size >= SLICE_BYTES or len(buffer) >= _ROWS_PER_BATCH:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
