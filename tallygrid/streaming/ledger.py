"""An append-only ledger of downloaded files."""

import csv

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    octet_length,
    sha2,
    substring_index,
    when,
)

from tallygrid.sources.landed import split_csv
from tallygrid.sources.workbooks import WORKBOOK_ERRORS, read_sheet
from tallygrid.streaming.batches import read_stream
from tallygrid.workspace import resolve_output_folder


def stream_landed_file_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Register each landed file once, with its size, checksum and record count, and return the ledger.

    The ledger is append-only, so Spark's file sink provides exactly-once writes across restarts, and streaming state
    deduplicates by path. The `ledger/readable=false` partition is the quarantine: its rows also keep the raw file content.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_landed_file_ledger")
    entries_df = build_ledger_entries(
        read_stream(spark, data_dir, "landed_files", files_per_batch)
    ).dropDuplicates(["path"])
    writer = entries_df.writeStream.partitionBy("readable").option(
        "checkpointLocation", f"{out_dir}/progress"
    )
    writer.trigger(availableNow=True).start(
        f"{out_dir}/ledger", format="parquet"
    ).awaitTermination()
    return (
        spark.read.schema(entries_df.schema)
        .parquet(f"{out_dir}/ledger")
        .drop("content")
    )


def build_ledger_entries(files_df: DataFrame) -> DataFrame:
    """Build one row of metadata per file. `content` is kept only for files that are not `readable`."""

    @arrow_udf("bigint")
    def count_records_udf(paths: pa.Array, contents: pa.Array) -> pa.Array:
        counts = [
            count_records(path.as_py(), content.as_py())
            for path, content in zip(paths, contents)
        ]
        return pa.array(counts, pa.int64())

    return files_df.withColumn("records", count_records_udf("path", "content")).select(
        "path",
        substring_index("path", "/", 1).alias("feed"),
        octet_length("content").cast("bigint").alias("size_bytes"),
        sha2("content", 256).alias("sha256"),
        "records",
        when(col("records").isNull(), col("content")).alias("content"),
        col("records").isNotNull().alias("readable"),
    )


def count_records(path: str, content: bytes) -> int | None:
    """Count the records in a CSV file or a workbook's first sheet, excluding the header. Return None if unreadable."""
    try:
        if content and path.endswith(".csv"):
            return max(sum(1 for _ in split_csv(content, errors="strict")) - 1, 0)
        if path.endswith(".xlsx"):
            return sum(row_number > 1 for row_number in read_sheet(content))
    except (UnicodeDecodeError, csv.Error, *WORKBOOK_ERRORS):
        return None
    return None
