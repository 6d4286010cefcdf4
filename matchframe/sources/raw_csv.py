"""Parse third-party CSV exports with per-file headers and possibly malformed lines.

Spark's CSV reader applies one header to all files and does not expose line numbers, so these
functions operate on file *chunks*: `file_name`, `content` (starting with the file's header) and
`skipped_lines` (the number of lines in preceding chunks). Multiline fields are not supported.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from matchframe.functions.numbers import parse_id, parse_double
from matchframe.operators.columns import alias_exprs, derive
from matchframe.operators.grouping import aggregate
from matchframe.operators.joins import join_lookup
from matchframe.operators.running import add_row_numbers
from matchframe.schemas import Schema
from matchframe.sources.tables import materialize

_LINES_PER_CHUNK = 10_000

# CSV headers use dots for nested fields, as in `game.id`, whereas table columns use underscores.
_FLAT_HEADER_EXPR = "transform(header, written -> replace(written, '.', '_'))"

# Matches one field and its trailing comma. Possessive quantifiers avoid stack overflows on long fields.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'


def files_to_chunks(files: DataFrame) -> DataFrame:
    """Convert `(file_name, content)` rows to one chunk per file."""
    return files.selectExpr("file_name", "content", "0L AS skipped_lines")


def read_chunks(
    spark: SparkSession, path: str, excluded_files: DataFrame | None = None
) -> DataFrame:
    """Read the CSV files under `path` in bounded chunks, skipping any `file_name` in `excluded_files`.

    Files are read line by line, and large files are split across tasks.
    """
    lines = spark.read.text(path, lineSep="\n", pathGlobFilter="*.csv").selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS place",
        "value",
    )
    if excluded_files is not None:
        lines = join_lookup(lines, excluded_files, ["file_name"], "left_anti")
    numbered = materialize(
        add_row_numbers(
            materialize(lines), ["file_name"], ["file_block_start", "place"], "number"
        )
    )
    offset_expr = f"greatest(number - 1, 0) DIV {_LINES_PER_CHUNK} * {_LINES_PER_CHUNK} AS skipped_lines"
    bodies = aggregate(
        numbered.selectExpr("*", offset_expr),
        ["file_name", "skipped_lines"],
        {
            "body": "sort_array(collect_list(IF(number > 0, struct(number, value), NULL)))"
        },
    )
    with_header = join_lookup(
        bodies,
        numbered.filter("number = 0").select("file_name", "value"),
        ["file_name"],
    )
    return with_header.selectExpr(
        "file_name",
        r"concat_ws('\n', value, body.value, '') AS content",
        "skipped_lines",
    )


def _split_fields(line: str) -> str:
    """Build SQL that splits a line into unquoted fields, or yields null if its quoting is malformed."""
    raw_fields = f"regexp_extract_all({line} || ',', r'{_FIELD_PATTERN}', 1)"
    unquoted = (
        """IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return f"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN regexp_count({line}, '"') % 2 = 0 AND array_join({raw_fields}, ',') = {line}
             THEN transform({raw_fields}, f -> {unquoted}) END"""


def add_header_column(chunks: DataFrame) -> DataFrame:
    """Add a `header` column with the fields of each file's first line. Empty files are dropped."""
    first_line = r"regexp_extract(content, r'^([^\n]*?)(?:\r?\n|\z)', 1)"
    return (
        chunks.filter("content <> ''")
        .selectExpr("*", f"{first_line} AS _first_line")
        .selectExpr(
            "* EXCEPT (_first_line)", f"{_split_fields('_first_line')} AS header"
        )
    )


def extract_headers(chunks: DataFrame) -> DataFrame:
    """Return the `file_name` and `header` of each non-empty file."""
    return add_header_column(chunks.filter("skipped_lines = 0")).select(
        "file_name", "header"
    )


def _sql_array_literal(names: Iterable[str]) -> str:
    return f"array({', '.join(map(repr, names))})"


def missing_columns_expr(columns: Iterable[str]) -> str:
    """Build SQL that lists the `columns` missing from a file's `header`."""
    return f"array_except({_sql_array_literal(columns)}, {_FLAT_HEADER_EXPR})"


def _column_indices_expr(columns: Iterable[str]) -> str:
    """Build SQL for each column's zero-based index in `header`, or -1 if it is missing."""
    return f"transform({_sql_array_literal(columns)}, name -> int(array_position({_FLAT_HEADER_EXPR}, name)) - 1)"


def split_lines(chunks_with_header: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per non-empty data line, with `file_name`, `line_no`, `line` and `fields`.

    `line_no` starts at 1 on the header. `fields` is null if the line has malformed quoting or its
    field count differs from the header's. `keep` lists additional input columns to pass through.
    """
    lines = (
        chunks_with_header.selectExpr("*", "size(header) AS _width")
        .selectExpr(
            "* EXCEPT (content)",
            r"posexplode(split(content, r'\r?\n')) AS (_index, line)",
        )
        .filter("_index > 0 AND line <> ''")
        .selectExpr(
            "file_name",
            "skipped_lines + _index + 1 AS line_no",
            "line",
            "_width",
            *keep,
        )
        # File sizes can be heavily skewed, so repartition the lines before parsing.
        .repartition("file_name", "line_no")
    )
    return lines.selectExpr("*", f"{_split_fields('line')} AS _fields").selectExpr(
        "file_name",
        "line_no",
        "line",
        "IF(size(_fields) = _width, _fields, NULL) AS fields",
        *keep,
    )


def parse_files(
    chunks: DataFrame, schema: Schema, fill_zero: bool = False
) -> DataFrame:
    """Parse each file into the columns of `schema`, using the file's own header.

    Missing columns are null and extra columns are ignored. Empty fields and unparseable numbers are
    also null, or 0 in double columns when `fill_zero` is set. `broken_line` holds the raw text of a
    malformed line and is null for all other rows.
    """
    field = "get(fields, at)"
    parse_exprs = {
        "string": f"nullif({field}, '')",
        "bigint": parse_id(field),
        "double": f"coalesce({parse_double(field)}, IF({fill_zero} AND at >= 0, 0D, NULL))",
    }
    # Parse with one `transform` per type; one expression per column would be too large to compile.
    columns_by_type = {
        dtype: [name for name in schema if schema[name] == dtype]
        for dtype in parse_exprs
        if dtype in schema.values()
    }
    index_exprs = {
        f"_{dtype}_places": _column_indices_expr(columns)
        for dtype, columns in columns_by_type.items()
    }
    value_exprs = {
        f"_{dtype}_values": f"transform(_{dtype}_places, at -> {parse_exprs[dtype]})"
        for dtype in columns_by_type
    }
    lines = derive(
        split_lines(derive(add_header_column(chunks), index_exprs), list(index_exprs)),
        value_exprs,
    )
    return lines.selectExpr(
        "file_name",
        "line_no",
        "IF(fields IS NULL, line, NULL) AS broken_line",
        *alias_exprs(
            {
                name: f"get(_{dtype}_values, {columns_by_type[dtype].index(name)})"
                for name, dtype in schema.items()
            }
        ),
    )
