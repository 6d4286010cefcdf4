"""Casting of loosely typed box score columns to doubles and timestamps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchframe.functions.dates import parse_timestamp
from matchframe.functions.numbers import finite_or_null, parse_double
from matchframe.functions.sql import quoted
from matchframe.operators.columns import derive, require_columns
from matchframe.schemas import SCALED_COLUMNS


def numeric_cast_exprs(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Map each column to a SQL expression that casts it to a finite double or null."""
    require_columns(df, columns, "The table")
    dtypes = dict(df.dtypes)
    return {
        name: (
            parse_double(quoted(name))
            if dtypes[name] == "string"
            else finite_or_null(f"double({quoted(name)})")
        )
        for name in columns
    }


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double. Unparseable strings, NaN and infinities become null."""
    return derive(df, numeric_cast_exprs(df, columns))


def fill_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double, filling missing or invalid values with 0."""
    cast_exprs = numeric_cast_exprs(df, columns)
    return derive(
        df, {name: f"coalesce({expr}, 0D)" for name, expr in cast_exprs.items()}
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every double column; string columns are unchanged."""
    return coerce_numeric(df, [name for name, dtype in df.dtypes if dtype == "double"])


def drop_missing_target(df: DataFrame, target_column: str) -> DataFrame:
    """Add `target_column` as the double column `target`, dropping rows where it is missing or invalid."""
    cast_expr = numeric_cast_exprs(df, [target_column])[target_column]
    return derive(df, {"target": cast_expr}).filter(
        f"{quoted(target_column)} IS NOT NULL AND target IS NOT NULL"
    )


def cast_box_scores(box_scores: DataFrame) -> DataFrame:
    """Cast every box score statistic to double and `game_date` to timestamp."""
    cast_exprs = numeric_cast_exprs(box_scores, SCALED_COLUMNS)
    return derive(box_scores, {**cast_exprs, "game_date": parse_timestamp("game_date")})
