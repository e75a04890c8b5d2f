"""SparkSession configuration and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# These settings only affect performance, never results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Also the minimum split size. The default 4 MB of compressed text takes seconds to parse.
    "spark.sql.files.openCostInBytes": "512k",
    # A refresh overflows the default codegen cache of 100 classes, and with artifact isolation the
    # compiler makes a remote call for every class lookup.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Every sort and aggregation in a task allocates a full memory page, up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset to take it from ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply a Spark action to every item concurrently and return the results in order.

    A small dimension table underutilises the cluster, so it is written alongside the large fact
    tables. The threads inherit the caller's job group and tags, and the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument actions with ``map_concurrently`` and return the results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
