"""Numeric parsing and scaling. Missing numbers are represented as null throughout the library."""

# Spark's casts also accept "1d", "nan" and "inf", so strings are validated against these patterns first.
_DECIMAL_PATTERN = r"^ *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"
_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
_DIGITS_PATTERN = r"^[0-9]++\z"
_MINUTES_SECONDS_PATTERN = r"^[0-9]++:[0-9]{2}\z"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def parse_double(text: str) -> str:
    """Parse a decimal string such as ' 7 ', '12.5' or '1e1' as a double, or null if invalid."""
    return f"IF({text} RLIKE r'{_DECIMAL_PATTERN}', {finite_or_null(f'try_cast({text} AS DOUBLE)')}, NULL)"


def parse_bigint(text: str) -> str:
    """Parse digits with an optional sign and surrounding spaces as a bigint, or null if invalid or out of range."""
    return f"IF({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS BIGINT), NULL)"


def parse_id(text: str) -> str:
    """Parse a digits-only string as a bigint, or null if invalid."""
    return f"IF({text} RLIKE r'{_DIGITS_PATTERN}', try_cast({text} AS BIGINT), NULL)"


def is_minutes_seconds(text: str) -> str:
    """Check whether a string is a minutes:seconds duration, such as '34:12'."""
    return f"({text} RLIKE r'{_MINUTES_SECONDS_PATTERN}')"


def min_max_scale(value: str, min_value: str, max_value: str) -> str:
    """Scale a value so `min_value` maps to 0 and `max_value` to 1. A constant column yields 0, even for nulls."""
    # Halving is exact and prevents overflow when subtracting two finite numbers.
    value, min_value, max_value = (
        f"0.5D * {term}" for term in (value, min_value, max_value)
    )
    return f"IF({min_value} = {max_value}, 0D, ({value} - {min_value}) / ({max_value} - {min_value}))"
