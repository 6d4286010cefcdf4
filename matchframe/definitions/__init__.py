"""Reference SQL definitions of job results, run in DuckDB against the same tables.

Each job's definition is a `.sql` file with the job's name, next to its module. Definitions favor
clarity over performance, using self-joins and unpartitioned windows, and are meant for validating
results on small datasets. The files support three kinds of macro:

* the name of a `.sql` file in this package, used as a table;
* `{FEATURES: avg(#) AS avg_#}`, which repeats an expression for each column in a list;
* `read_number(x)`, `read_wall_time(x)` and `read_instant(x)`, which parse a string column `x`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from matchframe import schemas

_SHARED_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*.sql"))
}

_HOUR_MINUTE_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
_TIMEZONE_PATTERN = f"(Z| UTC|[+-]{_HOUR_MINUTE_PATTERN})"
_TIMESTAMP_PATTERN = rf"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ]{_HOUR_MINUTE_PATTERN}:[0-5][0-9](\.[0-9]{{1,6}})?{_TIMEZONE_PATTERN}?)?"
_LOCAL_TIMESTAMP_SQL = f"""CASE WHEN regexp_full_match(#, '{_TIMESTAMP_PATTERN}') AND # NOT LIKE '0000%'
    THEN TRY_CAST(regexp_replace(#, '{_TIMEZONE_PATTERN}$', '') AS TIMESTAMP) END"""
_UTC_OFFSET_SQL = f"coalesce(TRY_CAST(ltrim(regexp_extract(#, '[+-]{_HOUR_MINUTE_PATTERN}$'), '+') || ':00' AS INTERVAL), INTERVAL 0 HOUR)"
_PARSER_MACROS = {
    "number": r"""CASE WHEN regexp_full_match(#, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST(# AS DOUBLE)) THEN TRY_CAST(# AS DOUBLE) END""",
    "wall_time": _LOCAL_TIMESTAMP_SQL,
    "instant": f"({_LOCAL_TIMESTAMP_SQL} - {_UTC_OFFSET_SQL})",
}


def get_sql_definition(job: Callable) -> str | None:
    """Return a standalone reference query for a job, or None if it has no SQL definition."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return build_standalone_query(path.read_text()) if path.exists() else None


def build_standalone_query(query: str) -> str:
    """Inline the query's shared tables as CTEs and expand all macros."""
    ctes = [
        f"{name} AS (\n{sql})" for name, sql in _resolve_shared_tables(query).items()
    ]
    return _expand_macros(
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query
    )


def _resolve_shared_tables(query: str) -> dict[str, str]:
    """Return the SQL of each shared table the query depends on, in dependency order."""
    tables = {}
    for name, path in _SHARED_SQL_FILES.items():
        if re.search(rf"(FROM|JOIN) {name}\b", query):
            tables |= _resolve_shared_tables(path.read_text()) | {
                name: path.read_text()
            }
    return tables


def _expand_macros(query: str) -> str:
    def expand_columns(match: re.Match) -> str:
        return ", ".join(
            match[2].replace("#", name) for name in getattr(schemas, match[1])
        )

    expanded = re.sub(r"\{([A-Z_]+): ([^{}]*)\}", expand_columns, query)
    return re.sub(
        r"read_(\w+)\(([\w.]+)\)",
        lambda match: _PARSER_MACROS[match[1]].replace("#", match[2]),
        expanded,
    )
