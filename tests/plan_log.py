"""Capture query plans from Spark's event log, including those executed before a checkpoint or a write."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

_SQL_EVENTS = "org.apache.spark.sql.execution.ui"
_EXCLUDED_EVENTS = [
    *(
        f"SparkListener{name}"
        for name in (
            "TaskStart",
            "TaskEnd",
            "StageSubmitted",
            "StageCompleted",
            "JobStart",
        )
    ),
    f"{_SQL_EVENTS}.SparkListenerSQLAdaptiveExecutionUpdate",
    f"{_SQL_EVENTS}.SparkListenerSQLAdaptiveSQLMetricUpdates",
    f"{_SQL_EVENTS}.SparkListenerDriverAccumUpdates",
]


def event_log_settings(log_dir: Path) -> dict[str, str]:
    """Return the Spark config for a minimal event log in `log_dir`, containing mostly query start events."""
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(_EXCLUDED_EVENTS),
        "spark.sql.maxMetadataStringLength": "1000",
    }


class RecordedPlans(list):
    """A flat list of recorded plan nodes, each with its `nodeName`, `simpleString`, `metadata` and `children`."""

    def scans_of(self, table_name: str) -> list[dict]:
        """Return the metadata of each scan of an input table."""
        return [
            node["metadata"]
            for node in self
            if f"/{table_name}.parquet" in node["metadata"].get("Location", "")
        ]


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[RecordedPlans]:
    """Record the plans executed by this thread and its child threads. The list is populated when the block exits."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    nodes = RecordedPlans()
    [log_path] = Path(sc.getConf().get("spark.eventLog.dir")).glob("local-*")
    start_offset = log_path.stat().st_size
    sc.addJobTag(job_tag)
    try:
        yield nodes
    finally:
        sc.removeJobTag(job_tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        events = [
            json.loads(line)
            for line in log_file
            if job_tag.encode() in line and line.endswith(b"\n")
        ]
    stack = [
        event["sparkPlanInfo"]
        for event in events
        if event["Event"].endswith("SQLExecutionStart")
    ]
    while stack:
        nodes.append(stack.pop())
        stack += nodes[-1]["children"]
