"""Expressions for game outcomes and win rates."""

from matchframe.functions.sql import to_int_flag, null_as_false

PLAYOFF_HUNT_THRESHOLD = 0.5


def is_winning_score(score: str, opponent_score: str) -> str:
    """Check whether `score` is strictly higher than the opponent's. Ties and null scores are not wins."""
    return null_as_false(f"{score} > {opponent_score}")


def compute_win_rate(wins: str, games: str) -> str:
    """Return wins divided by games, or null if no games were played."""
    return f"try_divide({wins}, {games})"


def in_playoff_hunt(win_rate: str, threshold: float = PLAYOFF_HUNT_THRESHOLD) -> str:
    """Return 1 if the win rate is at least `threshold`, otherwise 0."""
    return to_int_flag(f"{win_rate} >= {threshold}")
