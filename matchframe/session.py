"""SparkSession setup for the CLI, and concurrent execution of independent steps.

Jobs produce the same results on any session; these settings only tune them for large datasets.
"""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile longer methods, so skipping whole-stage codegen is much faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state holds a row per game, player or page, which outgrows the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "matchframe",
    master: str | None = None,
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, applying recommended settings that are not already configured."""
    builder = SparkSession.builder.appName(app_name).config(map=dict(config or {}))
    spark = (builder.master(master) if master else builder).getOrCreate()
    submitted_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        if not submitted_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply `func` to each item in a thread pool so the resulting Spark jobs can run concurrently."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
