"""Output writers: CSV for end users and dashboards, Parquet for downstream jobs."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tallygrid.functions.columns import quoted
from tallygrid.session import run_concurrently
from tallygrid.sources.files import stored_bytes
from tallygrid.workspace import resolve_output_folder

log = logging.getLogger(__name__)

# Standard CSV: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maximum Parquet input size that is published as uncompressed CSV by default. The CSV is about ten times larger.
MAX_UNCOMPRESSED_CSV_BYTES = 32 << 20


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    _create_overwrite_writer(df, partition_by).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(quoted, df.columns))
    )


def write_csv(
    df: DataFrame, path: str, partition_by: str | None = None, compression: str = "none"
) -> None:
    """Overwrite the CSV table at `path`. Each part file has a header, and nulls are written as empty fields."""
    _create_overwrite_writer(df, partition_by).options(
        **CSV_DIALECT, compression=compression
    ).csv(path)


def _create_overwrite_writer(
    df: DataFrame, partition_by: str | None
) -> DataFrameWriter:
    """Create a writer that forces static partition overwrite, so no stale partitions remain regardless of session config."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(partition_by) if partition_by else writer


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by `write_csv`, failing on any malformed record."""
    return (
        spark.read.options(**CSV_DIALECT, multiLine=True, mode="FAILFAST")
        .schema(schema)
        .csv(path)
    )


def write_csv_tables(
    tables: Mapping[str, DataFrame],
    destinations: Iterable[str],
    compression: str | None = None,
) -> None:
    """Overwrite each named CSV table in every destination. With multiple destinations, callers should stage the tables first.

    `compression` is `gzip` or `none`. It defaults to `gzip` if the total input size exceeds `MAX_UNCOMPRESSED_CSV_BYTES`.
    """
    dfs_by_path = {
        f"{destination}/{name}": df
        for destination in destinations
        for name, df in tables.items()
    }
    if dfs_by_path:
        spark = next(iter(tables.values())).sparkSession
        codec = compression or (
            "gzip"
            if sum(map(stored_bytes, tables.values())) > MAX_UNCOMPRESSED_CSV_BYTES
            else "none"
        )
        run_concurrently(
            spark,
            lambda path: write_csv(dfs_by_path[path], path, compression=codec),
            dfs_by_path,
        )


def quarantine_rows(
    rejected_df: DataFrame, out_dir: str | None, name: str
) -> DataFrame:
    """Write rejected rows to `<out_dir>/<name>`, or to the shared folder if `out_dir` is None, and return them."""
    return write_table(
        rejected_df,
        f"{resolve_output_folder(rejected_df.sparkSession, out_dir, name)}/{name}",
    )


def write_report(summary_df: DataFrame, out_dir: str, name: str) -> None:
    """Write a small job summary, such as model error metrics, as the CSV table `<out_dir>/<name>`."""
    write_csv(summary_df, f"{out_dir}/{name}")
    log.info("%s reported in %s/%s", name, out_dir, name)
