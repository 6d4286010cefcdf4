"""Publish a job's output as an input table for downstream jobs."""

from pyspark.sql import DataFrame

from matchframe.functions.dates import format_utc_timestamp
from matchframe.functions.sql import key_hash, quoted, string
from matchframe.operators.columns import alias_exprs, derive, require_columns
from matchframe.operators.grouping import get_latest_rows
from matchframe.operators.running import add_row_numbers
from matchframe.schemas import INPUT_TABLE_SCHEMAS
from matchframe.sources.folders import exists
from matchframe.sources.tables import materialize, write_table

# Columns that define the load order of a job's rows, most significant first.
_LOAD_ORDER = (
    "row_index",
    "file_name",
    "line_no",
    "crawl_id",
    "page",
    "fetch_id",
    "pos",
    "id",
)


def publish(
    df: DataFrame, data_dir: str, table: str, source: str = "feed"
) -> DataFrame:
    """Write `df` as an input table that does not yet exist in `data_dir`, and return that table.

    Columns are cast to the table's schema, and extra columns are dropped. A missing required `row_no`
    is assigned in load order, falling back to id. A missing required `source` is taken from `file_name`,
    falling back to the `source` argument. Per-season team records are deduplicated to each team's latest.
    """
    schema = INPUT_TABLE_SCHEMAS[table]
    path = f"{data_dir}/{table}.parquet"
    if exists(df.sparkSession, path):
        raise FileExistsError(
            f"{path} exists already, and input tables are never replaced"
        )
    default_exprs = {
        "source": "file_name" if "file_name" in df.columns else string(source),
        "abbreviation": "string(NULL)",
    }
    df = derive(
        df,
        {
            name: expr
            for name, expr in default_exprs.items()
            if name in schema and name not in df.columns
        },
    )
    require_columns(
        df,
        [name for name in schema if name != "row_no"],
        f"A result to be stored as {table}",
    )
    df = materialize(df)
    if table == "teams" and "season" in df.columns:
        df = get_latest_rows(df, ["team_id"], ["season"])
    if "row_no" in schema and "row_no" not in df.columns:
        order_by = [name for name in _LOAD_ORDER if name in df.columns]
        df = add_row_numbers(
            derive(df, {"_tiebreak": key_hash(df.columns)}),
            [],
            [*order_by, "_tiebreak"],
            "row_no",
        )
    source_types = dict(df.dtypes)
    cast_exprs = {
        name: _cast_expr(quoted(name), source_types[name], dtype)
        for name, dtype in schema.items()
    }
    return write_table(df.selectExpr(*alias_exprs(cast_exprs)), path)


def _cast_expr(expr: str, source_type: str, target_type: str) -> str:
    return (
        format_utc_timestamp(expr)
        if (source_type, target_type) == ("timestamp", "string")
        else f"try_cast({expr} AS {target_type})"
    )
