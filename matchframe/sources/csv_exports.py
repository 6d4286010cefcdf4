"""Lossless reading and writing of CSV exports, stored as folders of files with headers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchframe import settings
from matchframe.functions.dates import EXACT_TIMESTAMP_FORMATS
from matchframe.functions.sql import quote_columns, quoted
from matchframe.operators.columns import require_columns
from matchframe.operators.running import add_row_numbers
from matchframe.schemas import Schema, to_ddl
from matchframe.sources.staging import resolve_readable_path, staged
from matchframe.sources.tables import materialize

ROW_INDEX = "row_index"

# Escape quotes by doubling them (RFC 4180), and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(df: DataFrame, folder: str, compressed: bool = False) -> None:
    """Write `df` to `folder` as CSV. The previous export stays readable until the new one is complete.

    Files that are `compressed` or may contain multiline values are not splittable, so each file is
    limited to `settings.CSV_FILE_ROWS` rows.
    """
    file_options = {
        "maxRecordsPerFile": settings.CSV_FILE_ROWS.value(df.sparkSession),
        **(_GZIP_OPTIONS if compressed else {}),
    }
    with staged(df.sparkSession, folder) as staging_path:
        df.write.mode("append").options(
            **_CSV_OPTIONS, **EXACT_TIMESTAMP_FORMATS, **file_options
        ).csv(staging_path)


def write_indexed_csv(
    df: DataFrame, folder: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Export `columns` with a leading zero-based row index ordered by `order_by`, and return the exported rows.

    Reading the files in name order yields rows in ascending index order.
    """
    indexed_df = materialize(
        add_row_numbers(df, [], order_by, ROW_INDEX).select(ROW_INDEX, *columns)
    )
    write_csv(indexed_df.orderBy(ROW_INDEX), folder)
    return indexed_df


def has_line_breaks(df: DataFrame) -> bool:
    """Return whether any string column contains a line break."""
    string_columns = quote_columns(
        name for name, data_type in df.dtypes if data_type == "string"
    )
    return (
        bool(string_columns)
        and not df.filter(rf"concat_ws('', {string_columns}) RLIKE r'[\r\n]'").isEmpty()
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV files with a common header, inferring the schema if none is given.

    Dots in column names become underscores, and empty strings become null. Pass `line_breaks=False`
    if there are no multiline values; only then are files splittable. For files with differing headers
    or malformed lines, see `matchframe.sources.raw_csv`.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=line_breaks, inferSchema=schema is None
    )
    df = reader.csv(
        resolve_readable_path(spark, path), schema=to_ddl(schema) if schema else None
    )
    return df.toDF(*(name.replace(".", "_") for name in df.columns))


def read_csv_columns(
    spark: SparkSession, path: str, required_schema: Schema
) -> DataFrame:
    """Read the columns in `required_schema` from an export by header name, ignoring any others."""
    header_df = spark.read.options(**_CSV_OPTIONS).csv(
        resolve_readable_path(spark, path)
    )
    require_columns(header_df, required_schema, path)
    file_schema = {
        name: required_schema.get(name, "string") for name in header_df.columns
    }
    return read_csv(spark, path, file_schema).selectExpr(*map(quoted, required_schema))
