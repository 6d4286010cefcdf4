"""Date and timestamp parsing.

A valid string is a calendar date, `YYYY-MM-DD`, optionally followed by a time, fractional seconds
and a time zone: `Z`, ` UTC` or an offset of under 24 hours. Anything else parses to null. Spark's
casts validate date and time values but accept many more formats, so strings are matched against
these patterns first.
"""

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(?:Z| UTC|[+-](?:[01]\d|2[0-3]):[0-5]\d)"

# CSV and JSON writer options that preserve microsecond precision.
EXACT_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def wall_time(text: str) -> str:
    """Parse a string as a local `timestamp_ntz`, discarding any time zone without converting."""
    return f"try_cast({_strip_timezone(text)} AS TIMESTAMP_NTZ)"


def parse_timestamp(text: str) -> str:
    """Parse a string as a timestamp. The time defaults to midnight and the time zone to UTC."""
    # Spark only supports offsets up to 18 hours, so subtract the offset from the local time instead.
    utc_text = (
        f"{_strip_timezone(text)} || IF(octet_length({text}) = 10, 'T00:00:00Z', 'Z')"
    )
    offset = f"IF(substring({text}, -6, 1) IN ('+', '-') AND octet_length({text}) > 10, right({text}, 6), NULL)"
    offset_minutes = (
        f"coalesce(bigint(try_cast({offset} AS INTERVAL HOUR TO MINUTE)), 0)"
    )
    return f"timestamp_micros(unix_micros(try_cast({utc_text} AS TIMESTAMP_LTZ)) - 60000000 * {offset_minutes})"


def to_utc_ntz(timestamp: str) -> str:
    """Convert a timestamp to a `timestamp_ntz` in UTC."""
    return f"(TIMESTAMP_NTZ'1970-01-01' + unix_micros({timestamp}) * INTERVAL '0.000001' SECOND)"


def format_utc_timestamp(timestamp: str) -> str:
    """Format a timestamp as a UTC string that `parse_timestamp` accepts."""
    return f"string({to_utc_ntz(timestamp)}) || 'Z'"


def _strip_timezone(text: str) -> str:
    """Extract the date and time without the time zone, or null if the format is invalid."""
    return rf"regexp_substr({text}, r'^{_DATE_PATTERN}(?:{_TIME_PATTERN}(?={_TIMEZONE_PATTERN}?\z)|\z)')"


def utc_year(timestamp: str) -> str:
    """Extract the UTC calendar year of a timestamp."""
    return f"year(date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400))))"
