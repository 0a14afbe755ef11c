"""SparkSession setup and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_THREADS = 16

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A full load compiles several hundred generated classes, many of which are reused across tables.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every Column costs more than running a small load.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("fundarium").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


class BackgroundJobs:
    """Runs Spark jobs in a thread pool. On exit, waits for all jobs and then raises the first error, if any."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._threads = ThreadPoolExecutor(_MAX_THREADS)
        self._started: list[Future] = []

    def start(self, job: Callable[..., Result], *args: object) -> Future[Result]:
        future = self._threads.submit(
            inheritable_thread_target(self._spark)(job), *args
        )
        self._started.append(future)
        return future

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        self._threads.shutdown()
        if exc_type is None:
            for future in self._started:
                future.result()


def parallel_map(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``job`` to the items concurrently so small tables don't leave cores idle. Results are in input order."""
    with BackgroundJobs(spark) as pool:
        futures = [pool.start(job, item) for item in items]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run the jobs concurrently and return their results in input order."""
    return parallel_map(spark, lambda job: job(), jobs)
