"""Directory listing, small text file I/O and size estimation on any file system Spark is configured for."""

import uuid
from contextlib import closing
from typing import Self

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallygrid.session import (
    bind_to_session,
    clone_session,
    estimate_split_count,
    estimate_effective_size,
)

# Each file size lookup costs one request on an object store.
MAX_FILES_FOR_SIZE_ESTIMATE = 256

# Each Parquet footer read costs several requests.
MAX_FOOTER_SAMPLE_FILES = 32

# A single task can process a row group of up to this many splits, which is cheaper than an extra shuffle.
SPLITS_PER_ROW_GROUP = 2


class Folder:
    """A folder on a local file system, distributed file system or object store. Bulk data I/O is left to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._location(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path}/{name}")

    @property
    def full_path(self) -> str:
        """The fully qualified path, including the scheme, as Spark reports it for files."""
        return self._system.makeQualified(self._location(self.path)).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        hadoop_path = self._location(self.path)
        if not self._system.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(hadoop_path)
        )

    def size(self) -> int:
        """Return the size in bytes of the folder or file at this path, or 0 if it does not exist."""
        hadoop_path = self._location(self.path)
        return (
            self._system.getContentSummary(hadoop_path).getLength()
            if self._system.exists(hadoop_path)
            else 0
        )

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location(self.path), True)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._system.open(self._location(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._location(self.path, f".draft-{uuid.uuid4().hex}")
        target_path = self._location(self.path, name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another run")


def stored_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of `df`, estimated from a sample if there are many."""
    paths = df.inputFiles()
    sizes = [file.getLength() for file in _sample_files(df.sparkSession, paths)]
    return sum(sizes) * len(paths) // len(sizes) if sizes else 0


def estimate_weighted_bytes(df: DataFrame) -> int:
    """Return `stored_bytes`, scaled up if sampled Parquet footers show more rows than the file sizes suggest."""
    spark = df.sparkSession
    files = _sample_files(spark, df.inputFiles(), MAX_FOOTER_SAMPLE_FILES)
    size = sum(file.getLength() for file in files)
    effective_size = sum(_read_file_stats(spark, file)[0] for file in files)
    return stored_bytes(df) * effective_size // size if size else stored_bytes(df)


def has_large_row_groups(df: DataFrame) -> bool:
    """Return whether `df` reads Parquet row groups much larger than a split. Samples the files if there are many."""
    stats = (
        _read_file_stats(df.sparkSession, file)
        for file in _sample_files(df.sparkSession, df.inputFiles())
    )
    return any(
        estimate_split_count(size // num_groups) > SPLITS_PER_ROW_GROUP
        for size, num_groups in stats
        if num_groups
    )


def _sample_files(
    spark: SparkSession, paths: list[str], max_files: int = MAX_FILES_FOR_SIZE_ESTIMATE
) -> list[JavaObject]:
    """Return an evenly spaced sample of at most `max_files` files."""
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    uri_cls = spark._jvm.java.net.URI
    to_input_file = spark._jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath
    hadoop_conf = spark._jsc.hadoopConfiguration()
    return [
        to_input_file(path_cls(uri_cls(path)), hadoop_conf)
        for path in sorted(paths)[:: len(paths) // max_files + 1]
    ]


def _read_file_stats(spark: SparkSession, file: JavaObject) -> tuple[int, int]:
    """Return a file's effective size (see `estimate_effective_size`) and row group count.

    If the Parquet footer is unreadable, return the file size and zero row groups. The scan decides whether that is an error.
    """
    try:
        with closing(
            spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.open(file)
        ) as reader:
            return estimate_effective_size(
                file.getLength(), reader.getRecordCount()
            ), len(reader.getRowGroups())
    except Py4JJavaError:
        return file.getLength(), 0


def read_with_bounded_splits(
    spark: SparkSession, path: str, schema: StructType | None = None, **options: object
) -> DataFrame:
    """Read a Parquet table of daily metrics, limiting the bytes and rows per split as far as its row groups allow.

    A map task in a shuffle with over 200 partitions buffers all its rows and spills those that do not fit. Spark's default
    splits reach 128 MB, which for this data is gigabytes in memory. A scan keeps the split settings of its original session.
    """
    df = spark.read.load(path, "parquet", schema, **options)
    num_splits = estimate_split_count(estimate_weighted_bytes(df))
    conf_key = "spark.sql.files.minPartitionNum"
    default_splits = spark.conf.get(conf_key, None) or spark.conf.get(
        "spark.sql.leafNodeDefaultParallelism", None
    )
    default_splits = int(default_splits or spark.sparkContext.defaultParallelism)
    if num_splits <= default_splits and num_splits == estimate_split_count(
        stored_bytes(df)
    ):
        return df
    # Spark uses `openCostInBytes` as the minimum split size, and that many bytes can hold millions of rows.
    scan_session = clone_session(
        spark,
        {
            conf_key: str(max(num_splits, default_splits)),
            "spark.sql.files.openCostInBytes": "1",
        },
    )
    return bind_to_session(
        spark, scan_session.read.load(path, "parquet", df.schema, **options)
    )
