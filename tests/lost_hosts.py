"""Simulate the shuffle file loss caused by a cluster host failure in a local Spark session."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession


def simulate_shuffle_file_loss(spark: SparkSession) -> None:
    """Report the only host as lost, forcing the DAG scheduler to recompute every shuffle that is still needed."""
    sc = spark.sparkContext._jsc.sc()
    host = sc.env().blockManager().blockManagerId().host()
    sc.dagScheduler().workerRemoved("local", host, "a loss made up for the test")


@contextmanager
def losing_shuffle_files(
    spark: SparkSession, every_seconds: float = 1.0
) -> Iterator[None]:
    """Periodically simulate shuffle file loss within the context. Each loss waits for a new job to allow progress."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    stop_event = threading.Event()

    def inject_failures() -> None:
        last_job_count = scheduler.numTotalJobs()
        while not stop_event.wait(every_seconds):
            if scheduler.numTotalJobs() > last_job_count:
                simulate_shuffle_file_loss(spark)
                last_job_count = scheduler.numTotalJobs()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
            future.result()
