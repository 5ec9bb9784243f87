"""Code tables of the feeds and the builders that decode them.

Decoding is an exact, case-sensitive match: no trimming or case folding.
Each decode is a SQL ``CASE`` expression, so it runs in generated code.
"""

from __future__ import annotations

from collections.abc import Mapping

# Austin clearance status codes.
CLEARANCE_STATUS = {"C": "Arrested", "O": "Exception", "N": "Not cleared"}

# Los Angeles victim sex codes.
VICTIM_SEX = {"F": "Female", "M": "Male", "X": "Unknown"}

# Los Angeles victim descent codes.
VICTIM_DESCENT = {
    "A": "Other Asian",
    "B": "Black",
    "C": "Chinese",
    "D": "Cambodian",
    "F": "Filipino",
    "G": "Guamanian",
    "H": "Hispanic/Latin/Mexican",
    "I": "American Indian/Alaskan Native",
    "J": "Japanese",
    "K": "Korean",
    "L": "Laotian",
    "O": "Other",
    "P": "Pacific Islander",
    "S": "Samoan",
    "U": "Hawaiian",
    "V": "Vietnamese",
    "W": "White",
    "X": "Unknown",
    "Z": "Asian Indian",
}

# San Diego dispatch priority labels.
PRIORITY_LABELS = {
    0: "Dispatch Immediately",
    1: "Dispatch Immediately",
    2: "Dispatch as quickly as possible",
    3: "Dispatch as quickly as possible",
    4: "Dispatch when no higher priority calls are waiting",
    9: "Calls that are formatted for the Telephone Report Unit",
}

UNKNOWN = "Unknown"


def sql_literal(value) -> str:
    """A Python string or number as a Spark SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def decode_sql(e: str, mapping: Mapping, default: str | None = None) -> str:
    """SQL mapping values of ``e`` through ``mapping``; anything else (and NULL) gives ``default``."""
    branches = " ".join(f"WHEN {e} = {sql_literal(k)} THEN {sql_literal(v)}" for k, v in mapping.items())
    otherwise = f" ELSE {sql_literal(default)}" if default is not None else ""
    return f"CASE {branches}{otherwise} END"


def unknown_code_sql(e: str, mapping: Mapping) -> str:
    """SQL that is true for a non-NULL value the mapping does not list."""
    listed = ", ".join(sql_literal(k) for k in mapping)
    return f"({e} IS NOT NULL AND {e} NOT IN ({listed}))"


def clearance_sql(e: str) -> str:
    """C Arrested, O Exception, N Not cleared, otherwise NULL."""
    return decode_sql(e, CLEARANCE_STATUS)


def victim_sex_sql(e: str) -> str:
    """F Female, M Male; X, NULL and anything else give Unknown."""
    return decode_sql(e, VICTIM_SEX, UNKNOWN)


def victim_descent_sql(e: str) -> str:
    """Descent letter to its label; NULL and unlisted letters give Unknown."""
    return decode_sql(e, VICTIM_DESCENT, UNKNOWN)


def priority_sql(e: str) -> str:
    """Dispatch priority number to its label, otherwise NULL."""
    return decode_sql(e, PRIORITY_LABELS)
