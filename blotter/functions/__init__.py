"""Column expressions shared by the feeds, marts and analytics.

All but ``month_start`` return Spark SQL text for ``selectExpr``.
"""

from blotter.functions.codes import (
    CLEARANCE_STATUS,
    PRIORITY_LABELS,
    VICTIM_DESCENT,
    VICTIM_SEX,
    clearance_sql,
    decode_sql,
    priority_sql,
    sql_literal,
    unknown_code_sql,
    victim_descent_sql,
    victim_sex_sql,
)
from blotter.functions.datetimes import (
    calendar_date,
    date_mdy,
    date_of_timestamp_12h,
    date_plus_hhmm,
    iso_date,
    iso_timestamp,
    month_start,
    month_start_sql,
    timestamp_12h,
)
from blotter.functions.numbers import (
    decimal_sql,
    digits_to_bigint_sql,
    truncate_to_int_sql,
)
from blotter.functions.text import clean_spaces_sql, strip_first_char_sql

__all__ = [name for name in dir() if not name.startswith("_")]
