"""Strict date and time parsing for the feeds' text columns.

The feeds write dates as text. A value must match its format exactly (two
digit month, day and hour, four digit year); anything else becomes NULL
instead of failing the job or being guessed at. Each check is one regular
expression plus fixed-position substrings, so it runs inside whole-stage
code generation and does not depend on the session's parser policy or
time zone: results are wall-clock ``timestamp_ntz`` values or dates.

Every builder takes a Spark SQL expression (usually a column name) and
returns Spark SQL text, so a whole projection is handed to the planner in
one ``selectExpr`` call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns are SQL text; \\z is the very end, where $ would let a final line break pass.
# 'MM/dd/yyyy hh:mm:ss AM|PM': hour 01-12, minutes and seconds 00-59.
TIMESTAMP_12H_PATTERN = "^[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)\\\\z"
# 'MM/dd/yyyy'
DATE_MDY_PATTERN = "^[0-9]{2}/[0-9]{2}/[0-9]{4}\\\\z"
# 'yyyy-MM-ddTHH:mm:ss.SSS', the API's ISO form.
ISO_TIMESTAMP_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}\\\\z"


def _int(e: str, pos: int, length: int) -> str:
    return f"TRY_CAST(substring({e}, {pos}, {length}) AS INT)"


def timestamp_12h(e: str) -> str:
    """'MM/dd/yyyy hh:mm:ss AM|PM' to a wall-clock timestamp; 12 AM is hour 0."""
    hour = f"({_int(e, 12, 2)} % 12 + IF(substring({e}, 21, 2) = 'PM', 12, 0))"
    value = (
        f"try_make_timestamp_ntz({_int(e, 7, 4)}, {_int(e, 1, 2)}, {_int(e, 4, 2)}, "
        f"{hour}, {_int(e, 15, 2)}, {_int(e, 18, 2)})"
    )
    return f"CASE WHEN {e} RLIKE '{TIMESTAMP_12H_PATTERN}' THEN {value} END"


def date_mdy(e: str) -> str:
    """'MM/dd/yyyy' to a date; impossible dates give NULL."""
    value = f"try_make_timestamp_ntz({_int(e, 7, 4)}, {_int(e, 1, 2)}, {_int(e, 4, 2)}, 0, 0, 0)"
    return f"CASE WHEN {e} RLIKE '{DATE_MDY_PATTERN}' THEN CAST({value} AS DATE) END"


def date_of_timestamp_12h(e: str) -> str:
    """Calendar date of a 12-hour timestamp text; date-only or malformed text gives NULL."""
    return f"CAST({timestamp_12h(e)} AS DATE)"


def date_plus_hhmm(d: str, hhmm: str) -> str:
    """Timestamp from a date plus 'HHmm' text: hour from characters 1-2, minute from 3-4.

    Text that is not four leading digits forming a valid time ('930', '45',
    '2400', NULL) gives NULL; text is never padded.
    """
    hour, minute = _int(hhmm, 1, 2), _int(hhmm, 3, 2)
    value = f"make_timestamp_ntz(year({d}), month({d}), day({d}), {hour}, {minute}, 0)"
    return (
        f"CASE WHEN {d} IS NOT NULL AND {hhmm} RLIKE '^[0-9]{{4}}' "
        f"AND {hour} <= 23 AND {minute} <= 59 THEN {value} END"
    )


def iso_timestamp(e: str) -> str:
    """The API's 'yyyy-MM-ddTHH:mm:ss.SSS' text to a wall-clock timestamp."""
    seconds = f"TRY_CAST(substring({e}, 18, 6) AS DECIMAL(8,6))"
    value = (
        f"try_make_timestamp_ntz({_int(e, 1, 4)}, {_int(e, 6, 2)}, {_int(e, 9, 2)}, "
        f"{_int(e, 12, 2)}, {_int(e, 15, 2)}, {seconds})"
    )
    return f"CASE WHEN {e} RLIKE '{ISO_TIMESTAMP_PATTERN}' THEN {value} END"


def iso_date(e: str) -> str:
    """Calendar date of the API's ISO timestamp text."""
    return f"CAST({iso_timestamp(e)} AS DATE)"


def calendar_date(e: str) -> str:
    """Calendar date of a wall-clock timestamp."""
    return f"CAST(CAST({e} AS TIMESTAMP_NTZ) AS DATE)"


def month_start_sql(e: str) -> str:
    """First day of the month of a date."""
    return f"trunc({e}, 'month')"


def month_start(d: Column) -> Column:
    """First day of the month of a date column."""
    return F.trunc(d, "month")
