"""Numeric conversions with NULL for values that do not fit."""

from __future__ import annotations

DECIMAL_COORD = "DECIMAL(38,9)"


def truncate_to_int_sql(e: str) -> str:
    """Double truncated toward zero to int (521.9 gives 521); NaN or overflow gives NULL."""
    return f"TRY_CAST({e} AS INT)"


def digits_to_bigint_sql(e: str) -> str:
    """Text of plain digits read as base-10 bigint; anything else, or overflow, gives NULL."""
    return f"CASE WHEN {e} RLIKE '^[0-9]+\\\\z' THEN TRY_CAST({e} AS BIGINT) END"


def decimal_sql(e: str, type_name: str = DECIMAL_COORD) -> str:
    """Double to a fixed-scale decimal, rounding its shortest text form half-up."""
    return f"TRY_CAST({e} AS {type_name})"
