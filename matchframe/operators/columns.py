"""Operators that add, validate, flatten and unpivot columns. None of them triggers a shuffle."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from matchframe.functions.sql import quoted


def alias_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Convert a name-to-SQL mapping into aliased expressions for `selectExpr`."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def derive(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Apply SQL expressions like `withColumns`, replacing existing columns in place and appending new ones."""
    return rows.selectExpr(
        *alias_exprs({name: quoted(name) for name in rows.columns} | {**expressions})
    )


def derive_apart(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Apply `derive` in a separate generated method, for dozens of expressions after other wide steps.

    Whole-stage codegen would emit one method for a scan, its joins and these expressions. The JVM does
    not JIT-compile methods over 8,000 bytes, and an interpreted stage is about eight times slower.
    A no-op generator that yields each row once forces Spark to start a new method.
    """
    return derive(rows.selectExpr("*", "inline(array(struct()))"), expressions)


def require_columns(
    rows: DataFrame, required_columns: Iterable[str], table_name: str
) -> None:
    """Raise a `ValueError` listing any required columns missing from the table."""
    existing_columns = set(rows.columns)
    if missing_columns := [
        name for name in required_columns if name not in existing_columns
    ]:
        raise ValueError(f"{table_name} lacks the columns {', '.join(missing_columns)}")


def _leaf_paths(schema: StructType, levels: int | None) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType) and levels != 0:
            for path in _leaf_paths(
                field.dataType, None if levels is None else levels - 1
            ):
                yield field.name, *path
        else:
            yield (field.name,)


def flatten(rows: DataFrame, levels: int | None = None) -> DataFrame:
    """Flatten struct columns, preserving column order: `game.id` becomes `game_id`.

    `levels` limits the depth, which is unlimited by default. Arrays are unchanged, and a null struct yields nulls.
    """
    paths = _leaf_paths(rows.schema, levels)
    return rows.selectExpr(
        *(
            f"{'.'.join(map(quoted, path))} AS {quoted('_'.join(path))}"
            for path in paths
        )
    )


def flatten_with_unique_names(
    rows: DataFrame, column: str, declared_schema: StructType
) -> DataFrame:
    """Fully flatten a struct of externally defined fields like `flatten`, resolving name collisions.

    Names can collide because Spark is case-insensitive and both `team.id` and `team_id` flatten to
    `team_id`. The other columns take priority, followed by the leaves in `declared_schema`. Remaining
    duplicates get the suffixes `_2`, `_3` and so on, in field order.
    """
    schema = rows.schema[column].dataType
    declared_paths = set(_leaf_paths(declared_schema, None))
    other_columns = [name for name in rows.columns if name != column]
    paths = list(_leaf_paths(schema, None))
    ranked_paths = sorted(paths, key=lambda path: path not in declared_paths)
    aliases = dict(
        zip(
            ranked_paths,
            _make_unique_names(
                ["_".join(path) for path in ranked_paths], other_columns
            ),
        )
    )
    deduplicated_schema = _deduplicate_field_names(schema)
    leaves = (
        ".".join(map(quoted, [column, *path]))
        for path in _leaf_paths(deduplicated_schema, None)
    )
    renamed = rows.withColumn(column, rows[column].cast(deduplicated_schema))
    return renamed.selectExpr(
        *map(quoted, other_columns),
        *alias_exprs(dict(zip(map(aliases.get, paths), leaves))),
    )


def _make_unique_names(names: Sequence[str], reserved: Sequence[str] = ()) -> list[str]:
    used = {name.lower() for name in reserved}
    requested = {name.lower() for name in names}
    unique_names = []
    for name in names:
        if name.lower() in used:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used | requested
            )
        used.add(name.lower())
        unique_names.append(name)
    return unique_names


def _deduplicate_field_names(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_deduplicate_field_names(data_type.elementType))
    if isinstance(data_type, StructType):
        field_types = [_deduplicate_field_names(field.dataType) for field in data_type]
        return StructType(
            list(map(StructField, _make_unique_names(data_type.names), field_types))
        )
    return data_type


def unpivot(
    rows: DataFrame,
    id_columns: Sequence[str],
    label_column: str,
    labels: Iterable[str],
    value_exprs: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Unpivot each row into one row per label, using the expressions from `value_exprs(label)`."""
    structs = (
        ", ".join(alias_exprs({label_column: f"'{label}'", **value_exprs(label)}))
        for label in labels
    )
    elements = ", ".join(f"struct({fields})" for fields in structs)
    return rows.selectExpr(*map(quoted, id_columns), f"inline(array({elements}))")


def union_sources(dataframes: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dataframes
    )
