"""Read and write Parquet tables: inputs, job outputs and intermediate results."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchframe import settings
from matchframe.functions.sql import quoted
from matchframe.operators.columns import require_columns
from matchframe.schemas import INPUT_TABLE_SCHEMAS, Schema, to_ddl
from matchframe.sources.folders import exists, create_scratch_folder, temporary_folder
from matchframe.sources.staging import staged

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Use fast, effective compression, and check page size from the first row because a single row can be large.
_SCRATCH_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.page.size.row.check.min": "1",
}
# For large, high-cardinality results: slower compression with a larger window.
_COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "6",
    "parquet.page.size": str(2**22),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a single file or a folder, and validate that it has all required columns."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    require_columns(df, INPUT_TABLE_SCHEMAS[name], name)
    return df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, split_backlog: bool = True
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive.

    If `split_backlog` is false, all pending files form a single micro-batch, regardless of size.
    """
    # The file source accepts a single file only as a glob, and does not fail when a glob matches nothing.
    if not exists(spark, f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(f"{data_dir} has no table {name}.parquet")
    reader = spark.readStream.schema(to_ddl(INPUT_TABLE_SCHEMAS[name]))
    if split_backlog:
        reader = reader.option(
            "maxBytesPerTrigger", settings.STREAM_BATCH_BYTES.value(spark)
        )
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def write_table(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    compact: bool = False,
) -> DataFrame:
    """Write `rows` as the table in `folder` and return a DataFrame that reads it back.

    An existing table stays readable until the new one is complete; see `staging`. `compact` trades write
    time for smaller files.
    """
    with staged(rows.sparkSession, folder) as staging_path:
        rows.write.mode("append").options(
            **(_COMPACT_WRITE_OPTIONS if compact else {})
        ).partitionBy(*partition_by).parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and persist them to shared scratch storage, so they survive executor loss."""
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `materialize` whose tables are deleted when the `with` block exits.

    A table's shuffle files are cleaned up as soon as it is written, so a long pipeline only needs
    enough disk space for its largest step.
    """
    table_ids = count()

    def store(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{next(table_ids)}"
        with settings.overridden(spark, _SHUFFLE_CLEANUP_KEY, "true"):
            rows.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    with temporary_folder(spark) as folder:
        yield store


def compute_content_digest(rows: DataFrame) -> str:
    """Return a digest of the rows that is independent of row order and storage layout."""
    columns = list(map(quoted, rows.columns))
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = (
        f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in columns)})"
    )
    row_count, hash_sum = rows.selectExpr(
        "count(*)", f"sum(CAST({row_hash} AS decimal(28)))"
    ).first()
    return f"{row_count}:{hash_sum}"


def compute_file_metadata_digest(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a digest that changes when an input table's files are added, removed or rewritten. Opens no files."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(f"{data_dir}/{name}.parquet")
    )
    return compute_content_digest(files.drop("content"))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a single-partition DataFrame from a few Python tuples, such as fitted parameters."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
