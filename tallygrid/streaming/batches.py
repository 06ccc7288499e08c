"""Read an input table as a stream and process it in micro-batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallygrid.operators.aggregate import keep_last
from tallygrid.sources.tables import as_declared, table_path

# Approximate micro-batch size when processing a backlog, so that a restart reprocesses at most this much input.
BYTES_PER_BATCH = 256 * 2**30


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's declared columns as a stream. Raises `FeedError` if one is missing or has an incompatible type."""
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    # The file source accepts a single file only through a glob; the braces form one that matches just this table.
    stream_df = (
        spark.readStream.schema(schema)
        .options(**rate_limit)
        .parquet(table_path(data_dir, f"{{{name}}}"))
    )
    return as_declared(stream_df, name)


def process_pending_batches(
    stream_df: DataFrame, out_dir: str, process_batch: Callable[[DataFrame], None]
) -> None:
    """Process every micro-batch that is not yet committed to the checkpoint at `<out_dir>/progress`."""
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    writer.option("checkpointLocation", f"{out_dir}/progress").trigger(
        availableNow=True
    ).start().awaitTermination()


def make_latest_record_merger(
    keys: Sequence[str], order_col: str
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a `StoredTable.merge` function that keeps the row with the highest `order_col` per key, even for late data."""
    return lambda stored, updates: keep_last(
        stored.unionByName(updates), keys, order_col
    )
