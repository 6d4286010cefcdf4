"""Tuning settings, read from the Spark session so they can be set with `--conf`.

They control how work is divided among tasks and batches.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default value."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Keys with more rows than this are split across tasks before a running total or salted join.
MIN_SLICE_ROWS = Setting("spark.matchframe.minSliceRows", 100_000)

# Join keys that produce more row pairs than this are split across tasks.
MIN_CELL_PAIRS = Setting("spark.matchframe.minCellPairs", 100_000)

# Maximum measured, uncompressed size at which a summary table is broadcast.
BROADCAST_BYTES = Setting("spark.matchframe.broadcastBytes", 32 * 1024**2)

# Chunk size in bytes for bundling wide rows before a shuffle. Post-shuffle groups are about the same size.
BUNDLE_BYTES = Setting("spark.matchframe.bundleBytes", 48 * 1024**2)

# Maximum bytes of new files per streaming micro-batch.
STREAM_BATCH_BYTES = Setting("spark.matchframe.streamBatchBytes", 64 * 1024**3)

# Approximate maximum rows per bucket in a stream's stored table. A batch reads only the affected buckets.
BUCKET_ROWS = Setting("spark.matchframe.bucketRows", 100_000)

# Maximum rows per exported CSV file, since the file may not be splittable.
CSV_FILE_ROWS = Setting("spark.matchframe.csvFileRows", 100_000)

# Row count above which the normalized box-score export is compressed.
PLAIN_CSV_ROWS = Setting("spark.matchframe.plainCsvRows", 1_000_000)


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for an expensive stage."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(int(shuffle_partitions), spark.sparkContext.defaultParallelism)


@contextmanager
def overridden(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a built-in Spark session setting for the duration of the `with` block."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def with_isolated_conf(df: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Return `df` bound to a copy of its session with `overrides` applied, leaving other queries unaffected."""
    spark = df.sparkSession
    view_name = f"matchframe_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(overrides)
    ).items() - isolated_session.conf.getAll.items():
        # The session conf may include application-level settings, which are shared and read-only.
        with suppress(AnalysisException):
            isolated_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
