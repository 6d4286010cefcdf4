"""Tokenization of user-entered player names."""


def name_token(name: str, index: int) -> str:
    """Return the whitespace-delimited token at zero-based `index`, or null if out of range."""
    return rf"get(regexp_extract_all({name}, r'\S+', 0), {index})"


def is_single_token(name: str) -> str:
    """Check whether a stored name is a single token, and so could match a token of a user-entered name."""
    return rf"coalesce({name} RLIKE r'^\S++\z', false)"
