"""Ingest box scores from raw CSV files with inconsistent headers.

Files are read from the `stat_files` table in `data_dir` or, if `files_dir` is given, from the
`*.csv` files in that directory.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from matchframe.functions.numbers import parse_bigint, parse_double
from matchframe.operators.columns import union_sources
from matchframe.operators.grouping import aggregate
from matchframe.operators.joins import join_lookup
from matchframe.operators.running import add_row_numbers
from matchframe.operators.scaling import minmax_scale
from matchframe.schemas import BOX_SCORE_SCHEMA, INPUT_TABLE_SCHEMAS, SCALED_COLUMNS
from matchframe.sources import raw_csv
from matchframe.sources.csv_exports import write_csv
from matchframe.sources.folders import resolve_output_folder
from matchframe.sources.runs import RunLog
from matchframe.sources.tables import materialize, read_table, write_table

log = logging.getLogger(__name__)

_LINE_KEYS = ("file_name", "line_no")

# Ordered from narrowest to widest: each type can hold every value of the preceding types.
_WIDENING_TYPES = ("empty", "bigint", "double", "string")


def csv_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Parse each file using its own header and combine them into one typed box-score table.

    Returns one row per valid line. Lines with unclosed quotes or the wrong number of fields are
    quarantined in `broken_lines` with their file name and line number.
    """
    output_path = resolve_output_folder(spark, output_dir, "csv_scan")
    return _quarantine_malformed_lines(
        raw_csv.parse_files(
            _read_stat_files(spark, data_dir, files_dir), BOX_SCORE_SCHEMA
        ),
        output_path,
    )


def load_stat_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Incrementally append new files to the box scores and return the full table.

    Each file becomes a `source`, and its valid lines get the next available row numbers, ordered by
    file name and line number. Each load commits only its own rows, file names and `broken_lines` to a
    new directory under `loads`; `box_scores` itself is not rewritten. Files that were already loaded
    or exist as a source are skipped, so the load is idempotent and a rerun writes nothing.
    """
    run_log = RunLog(
        spark, f"{resolve_output_folder(spark, output_dir, 'load_stat_files')}/loads"
    )

    def read_box_scores() -> DataFrame:
        appended_rows = run_log.table("box_scores", INPUT_TABLE_SCHEMAS["box_scores"])
        return union_sources([read_table(spark, data_dir, "box_scores"), appended_rows])

    sources = materialize(
        aggregate(read_box_scores(), ["source"], {"last_row_no": "max(row_no)"})
    )
    loaded_files = (
        run_log.table("files", {"file_name": "string"})
        .union(sources.select("source"))
        .distinct()
    )
    new_files = _read_stat_files(spark, data_dir, files_dir, passed_over=loaded_files)
    if not new_files.isEmpty():
        (next_row_no,) = sources.selectExpr("coalesce(max(last_row_no) + 1, 0)").first()
        with run_log.new_run() as (_, run_dir):
            lines = add_row_numbers(
                _quarantine_malformed_lines(
                    raw_csv.parse_files(new_files, BOX_SCORE_SCHEMA), run_dir
                ),
                [],
                _LINE_KEYS,
                "place",
            )
            new_rows = lines.selectExpr(
                f"place + {next_row_no} AS row_no",
                "file_name AS source",
                *BOX_SCORE_SCHEMA,
            )
            write_table(new_rows, f"{run_dir}/box_scores")
            write_table(new_files.select("file_name").distinct(), f"{run_dir}/files")
    return read_box_scores()


def normalize_stat_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Zero-fill and min-max scale each file independently, and export their union.

    Columns missing from a file stay null for that file instead of being zero-filled; they are logged
    and listed in `absent_columns`. Also writes `broken_lines` and the `normalized_csv` export.
    """
    output_path = resolve_output_folder(spark, output_dir, "normalize_stat_files")
    files = _read_stat_files(spark, data_dir, files_dir)
    _log_missing_columns(files, output_path)
    zero_filled = raw_csv.parse_files(
        files,
        BOX_SCORE_SCHEMA | dict.fromkeys(SCALED_COLUMNS, "double"),
        fill_zero=True,
    )
    normalized = minmax_scale(
        _quarantine_malformed_lines(zero_filled, output_path),
        SCALED_COLUMNS,
        by=["file_name"],
    )
    write_csv(normalized.select(*BOX_SCORE_SCHEMA), f"{output_path}/normalized_csv")
    return normalized


def infer_csv_types(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Infer each file's column types to expose schema mismatches before the files are combined.

    Returns one row per file and header field, with the narrowest type ('empty', 'bigint', 'double' or
    'string') that fits all valid lines, and the counts of non-empty and empty values in those lines.
    """
    files = _read_stat_files(spark, data_dir, files_dir)
    headers = raw_csv.extract_headers(files).selectExpr(
        "file_name", "posexplode(header) AS (position, column_name)"
    )
    fields = raw_csv.split_lines(raw_csv.add_header_column(files)).selectExpr(
        "file_name", "posexplode_outer(fields) AS (position, field)"
    )
    type_rank_expr = f"""
        CASE WHEN field = '' THEN 0 WHEN {parse_bigint('field')} IS NOT NULL THEN 1
             WHEN {parse_double('field')} IS NOT NULL THEN 2 ELSE 3 END"""
    column_keys = ["file_name", "position"]
    column_stats = aggregate(
        fields,
        column_keys,
        {
            "width": f"max({type_rank_expr})",
            "filled": "count_if(field <> '')",
            "empty": "count_if(field = '')",
        },
    )
    return headers.join(column_stats, column_keys, "left").selectExpr(
        *headers.columns,
        f"array{_WIDENING_TYPES}[coalesce(width, 0)] AS inferred_type",
        "coalesce(filled, 0) AS filled",
        "coalesce(empty, 0) AS empty",
    )


def _read_stat_files(
    spark: SparkSession,
    data_dir: str,
    files_dir: str | None,
    passed_over: DataFrame | None = None,
) -> DataFrame:
    if files_dir:
        return raw_csv.read_chunks(spark, files_dir, passed_over)
    files = raw_csv.files_to_chunks(read_table(spark, data_dir, "stat_files"))
    return (
        files
        if passed_over is None
        else join_lookup(files, passed_over, ["file_name"], "left_anti")
    )


def _quarantine_malformed_lines(parsed_lines: DataFrame, output_path: str) -> DataFrame:
    """Quarantine malformed lines and return the valid ones, materializing first so parsing runs only once."""
    lines = materialize(parsed_lines)
    malformed_lines = lines.filter("broken_line IS NOT NULL").selectExpr(
        *_LINE_KEYS, "broken_line AS line"
    )
    write_table(malformed_lines, f"{output_path}/broken_lines")
    return lines.filter("broken_line IS NULL").drop("broken_line")


def _log_missing_columns(files: DataFrame, output_path: str) -> None:
    missing_columns = raw_csv.extract_headers(files).selectExpr(
        "file_name",
        f"explode({raw_csv.missing_columns_expr(SCALED_COLUMNS)}) AS column_name",
    )
    report = write_table(missing_columns, f"{output_path}/absent_columns")
    summary = aggregate(
        report, ["column_name"], {"files": "count(*)", "example": "min(file_name)"}
    )
    for column, file_count, example_file in sorted(summary.take(len(SCALED_COLUMNS))):
        log.warning(
            "Column %s is absent from %d files, such as %s",
            column,
            file_count,
            example_file,
        )
