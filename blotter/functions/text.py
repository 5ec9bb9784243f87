"""Text helpers for ids and addresses."""

from __future__ import annotations


def strip_first_char_sql(e: str) -> str:
    """Drop the first character, whatever it is ('E007' gives '007', 'E' gives '')."""
    return f"substring({e}, 2)"


def clean_spaces_sql(e: str) -> str:
    """Trim white space at both ends and collapse inner runs to one space; empty gives NULL.

    Case and accents are kept.
    """
    cleaned = f"trim(regexp_replace({e}, '\\\\s+', ' '))"
    return f"nullif({cleaned}, '')"
