"""Shared storage for intermediate results, so that they survive executor loss."""

import atexit
import logging
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallygrid.sources.files import Folder

log = logging.getLogger(__name__)

# Parquet options for tables with a row per entity and day.
ZSTD_WRITE_OPTIONS = {"compression": "zstd"}

# One list of callbacks per active `tidy` block, innermost last. Each callback returns folders to delete on exit.
_cleanup_stack: list[list[Callable[[], Iterable[str]]]] = []


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="tallygrid-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a `new_folder_path` for an intermediate result, registered for cleanup by the enclosing `tidy` block."""
    folder = new_folder_path(spark, prefix)
    register_cleanup(lambda: [folder])
    return folder


def register_cleanup(get_folders: Callable[[], Iterable[str]]) -> None:
    """Register a callback that returns newly created folders to delete when the enclosing `tidy` block, if any, exits."""
    if _cleanup_stack:
        _cleanup_stack[-1].append(get_folders)


@contextmanager
def tidy(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables staged in the block and the stored partitions that it both wrote and superseded.

    Pre-existing data and job outputs are never deleted. Write results before the block exits, because
    they may read staged tables. Cleanup applies to jobs on all threads.
    """
    _cleanup_stack.append([])
    try:
        yield
    finally:
        for get_folders in _cleanup_stack.pop():
            for folder in get_folders():
                Folder(spark, folder).remove()


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> str:
    """Return a job's output folder: `out_dir` if given, otherwise a new path in the shared folder."""
    folder = str(out_dir).rstrip("/") if out_dir else new_folder_path(spark, job_name)
    log.info("%s writes to %s", job_name, folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder, so that several steps can read it without recomputing it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(
    df: DataFrame, path: str | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write `df` as Parquet to a new folder and read it back.

    Unlike a checkpoint, this gives the optimizer accurate size statistics and allows column pruning, which
    suits iterative algorithms.
    """
    path = path or new_scratch_folder(df.sparkSession, "staged")
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_large_rows(df: DataFrame, path: str | None = None) -> DataFrame:
    """Stage rows that hold whole documents, using stronger compression and small row groups to limit memory use."""
    options = {
        "compression": "zstd",
        "parquet.block.size": str(16 << 20),
        "parquet.enable.dictionary": "false",
    }
    return stage(df, path, options)
