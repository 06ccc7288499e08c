"""Spark session setup and tuning for these jobs. The settings do not affect results."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Many stages explode one compact row into hundreds, so even small inputs are worth splitting.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "512k",
    # Sketches are aggregated per day. Above the default of 128 groups, a task would fall back to sorting all its rows.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # One refresh generates more classes than the default cache of 100 holds, so many would be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# On-disk bytes that one task aggregates or sorts. Daily metrics take about fifty times as much in memory.
BYTES_PER_TASK = 4 << 20
MAX_TASKS = 20_000

# A row's memory footprint does not depend on how well it compresses, so tasks are also sized by row count.
ROWS_PER_TASK = 1 << 19

# A task that only writes its rows to a shuffle buffers them once, so its input can be this many times larger.
SPLIT_FACTOR = 4


def get_session(
    app_name: str = "tallygrid", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `SETTINGS`, overridden by `settings`. Other configuration is left to spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a copy of the session with `settings` applied, leaving the original unchanged."""
    inherited_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    session = spark.newSession()
    for key, value in {**inherited_conf, **settings}.items():
        session.conf.set(key, value)
    return session


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind `df` to another session. This works because a union belongs to the session of its left operand."""
    return spark.range(0).select().limit(0).unionByName(df, allowMissingColumns=True)


def with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Return `df` configured so that Spark deletes its shuffle files after the write, not at a later garbage collection."""
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    return bind_to_session(clone_session(df.sparkSession, settings), df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_unbuffered_partitions(spark: SparkSession) -> int:
    """Return the maximum partition count for a streaming shuffle write. Above it, a task buffers its rows first."""
    return int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))


def estimate_effective_size(size: int, rows: int) -> int:
    """Return the byte count used to size tasks: the on-disk `size`, or more if the `rows` are highly compressed."""
    return max(size, rows * BYTES_PER_TASK // ROWS_PER_TASK)


def estimate_task_count(spark: SparkSession, size: int) -> int:
    """Estimate the task count for `size` on-disk bytes, so that a larger table gets more tasks instead of larger ones.

    A small table still uses all cores. An unknown size, passed as 0, gets the session's shuffle partition count.
    """
    shuffle_partitions = get_shuffle_partitions(spark)
    min_tasks = (
        min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        if size
        else shuffle_partitions
    )
    return min(
        max(size // BYTES_PER_TASK + 1, min_tasks), max(shuffle_partitions, MAX_TASKS)
    )


def estimate_split_count(size: int) -> int:
    """Estimate the number of scan tasks for `size` on-disk bytes, so that each can buffer its rows until the shuffle."""
    return size // (SPLIT_FACTOR * BYTES_PER_TASK) + 1


def run_concurrently[Item, Result](
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `work` on a few independent items in a thread pool, so that small Spark jobs do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]
