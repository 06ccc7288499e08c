"""Run a pipeline of checkpointed stages so that an interrupted run can resume where it stopped."""

import hashlib
import logging
from collections.abc import Callable, Iterable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from tallygrid.sources.files import Folder
from tallygrid.workspace import stage_large_rows

log = logging.getLogger(__name__)


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a fingerprint that changes when a file under `paths` is added, removed or rewritten. Reads only metadata."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return str(
        files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def run_stages(
    df: DataFrame,
    fingerprint: str,
    stages: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]],
    path: str,
) -> DataFrame:
    """Apply named stages in order. Each is checkpointed as Parquet to `<path>/<name>` and read back by the next.

    A finished stage writes a marker under `<path>/completed` that identifies its input and output folder. The stage is
    skipped while that input is unchanged, which for the first stage means the same `fingerprint`. Nothing is ever
    deleted: if an interrupted or stale attempt occupies a stage's folder, the next attempt uses `<name>-2`, and so on.
    """
    folder = Folder(df.sparkSession, path)
    marker_folder = folder / "completed"
    lineage = fingerprint
    for name, transform in stages:
        marker = f"{name}-{hashlib.sha256(lineage.encode()).hexdigest()[:16]}"
        if marker not in marker_folder.names():
            candidates = (
                f"{name}-{attempt}" if attempt > 1 else name for attempt in count(1)
            )
            unused_name = next(
                candidate for candidate in candidates if candidate not in folder.names()
            )
            stage_large_rows(transform(df), f"{folder.path}/{unused_name}")
            marker_folder.create_text(marker, unused_name)
        output_name = marker_folder.read_text(marker)
        log.info("The stage %s is complete in %s/%s", name, folder.path, output_name)
        df = df.sparkSession.read.parquet(f"{folder.path}/{output_name}")
        lineage = f"{lineage}/{output_name}"
    return df
