"""Helpers for building SQL identifiers, literals and common expressions."""

from collections.abc import Iterable, Mapping, Sequence


def quoted(name: str) -> str:
    """Quote a column name so it is safe in an expression, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def quote_columns(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, names))


def string(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float | None) -> str:
    """Return a SQL double literal that round-trips exactly."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def key_hash(keys: Sequence[str]) -> str:
    """Hash key columns of any type to a single bigint, or return 0 if there are no keys."""
    return f"xxhash64({quote_columns(keys)})" if keys else "0L"


def lookup_or_default(value: str, mapping: Mapping[int, int], default: int) -> str:
    """Look up `value` in `mapping`, falling back to `default`. The IN check skips the map scan for missing keys."""
    keys = ", ".join(f"{key}L" for key in mapping)
    entries = ", ".join(
        f"{key}L, {mapped_value}" for key, mapped_value in mapping.items()
    )
    return (
        f"IF({value} IN ({keys}), map({entries})[{value}], {default})"
        if mapping
        else str(default)
    )


def null_as_false(condition: str) -> str:
    """Return the condition with null coalesced to false."""
    return f"coalesce({condition}, false)"


def to_int_flag(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def text_or_empty(value: str) -> str:
    """Cast a value to string, replacing null with an empty string."""
    return f"coalesce(CAST({value} AS STRING), '')"
