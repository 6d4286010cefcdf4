"""Season calendar expressions. All timestamp arguments are local times (`timestamp_ntz`)."""

from collections.abc import Iterable

from matchframe.functions.sql import to_int_flag

# The regular season ends on April 15, and games after June belong to the next season.
SEASON_END_MONTH = 4
SEASON_END_DAY = 15
LAST_PLAYOFF_MONTH = 6
DAYS_PER_YEAR = 365


def season_year(local_ts: str) -> str:
    """Return the calendar year, which the game features use as the season."""
    return f"year({local_ts})"


def regular_season_end(local_ts: str) -> str:
    """Return the regular season end date for the season a game belongs to."""
    year = (
        f"year({local_ts}) + {to_int_flag(f'month({local_ts}) > {LAST_PLAYOFF_MONTH}')}"
    )
    return f"make_date({year}, {SEASON_END_MONTH}, {SEASON_END_DAY})"


def is_playoff(local_ts: str, months: Iterable[int]) -> str:
    """Return 1 if the timestamp falls in one of `months`, otherwise 0."""
    return to_int_flag(f"month({local_ts}) IN ({', '.join(map(str, months))})")


def days_remaining(local_ts: str, end_date: str) -> str:
    """Return the days until the start of `end_date`, rounded down, so noon on that date gives -1."""
    game_date = f"CAST({local_ts} AS DATE)"
    is_after_midnight = to_int_flag(f"{local_ts} > CAST({game_date} AS TIMESTAMP_NTZ)")
    return f"bigint(datediff({end_date}, {game_date}) - {is_after_midnight})"


def late_season_weight(days_left: str) -> str:
    """Return a weight that is 0 until a year before the season ends, 1 at the end, and above 1 afterwards."""
    return f"IF({days_left} > {DAYS_PER_YEAR}, 0D, 1 - {days_left} / {DAYS_PER_YEAR})"
