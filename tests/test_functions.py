"""Scalar functions on hand-picked values (all made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest

from blotter import functions as fn


def _eval(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.selectExpr(expr).collect()]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("01/02/2020 12:05:00 AM", dt.datetime(2020, 1, 2, 0, 5)),
        ("01/02/2020 12:05:00 PM", dt.datetime(2020, 1, 2, 12, 5)),
        ("12/31/2019 11:59:59 PM", dt.datetime(2019, 12, 31, 23, 59, 59)),
        ("02/29/2020 01:00:00 AM", dt.datetime(2020, 2, 29, 1, 0)),
        ("03/08/2020 02:30:00 AM", dt.datetime(2020, 3, 8, 2, 30)),
        ("02/29/2019 01:00:00 AM", None),
        ("1/2/2020 1:05:00 PM", None),
        ("01/02/2020 13:05:00 PM", None),
        ("01/02/2020 00:05:00 AM", None),
        ("01/02/2020 12:05:00 am", None),
        ("01/02/2020 12:05:00 AM ", None),
        ("01/02/2020", None),
        ("", None),
        ("bad", None),
        (None, None),
    ],
)
def test_timestamp_12h(spark, text, expected):
    assert _eval(spark, fn.timestamp_12h("x"), [text]) == [expected]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("01/02/2020", dt.date(2020, 1, 2)),
        ("02/29/2024", dt.date(2024, 2, 29)),
        ("02/30/2024", None),
        ("13/01/2020", None),
        ("1/2/2020", None),
        ("01/02/2020 12:00:00 AM", None),
        ("00/00/0000", None),
        ("N/A", None),
    ],
)
def test_date_mdy(spark, text, expected):
    assert _eval(spark, fn.date_mdy("x"), [text]) == [expected]


def test_date_of_timestamp_and_hhmm(spark):
    df = spark.createDataFrame(
        [("01/02/2020 03:00:00 PM", "0005"), ("01/02/2020 12:00:00 AM", "930"), ("01/02/2020 12:00:00 AM", "2400"),
         ("01/02/2020 12:00:00 AM", "2359"), ("01/02/2020 12:00:00 AM", "12345"), ("01/02/2020", "1200"),
         ("01/02/2020 12:00:00 AM", None), ("01/02/2020 12:00:00 AM", "12:3")],
        "d string, t string",
    )
    day = fn.date_of_timestamp_12h("d")
    rows = df.selectExpr(f"{day} AS day", f"{fn.date_plus_hhmm(day, 't')} AS ts").collect()
    assert [r.ts for r in rows] == [
        dt.datetime(2020, 1, 2, 0, 5), None, None, dt.datetime(2020, 1, 2, 23, 59),
        dt.datetime(2020, 1, 2, 12, 34), None, None, None,
    ]
    assert rows[5].day is None and rows[0].day == dt.date(2020, 1, 2)


def test_iso_parsing(spark):
    values = ["2022-01-02T13:39:00.000", "2022-02-30T00:00:00.000", "2022-01-02 13:39:00", "2022-01-02T24:00:00.000", None]
    assert _eval(spark, fn.iso_timestamp("x"), values) == [dt.datetime(2022, 1, 2, 13, 39), None, None, None, None]
    assert _eval(spark, fn.iso_date("x"), values[:1]) == [dt.date(2022, 1, 2)]


def test_decodes(spark):
    assert _eval(spark, fn.clearance_sql("x"), ["C", "O", "N", "c", "9", "N ", None]) == [
        "Arrested", "Exception", "Not cleared", None, None, None, None,
    ]
    assert _eval(spark, fn.victim_sex_sql("x"), ["F", "M", "X", "H", "-", None]) == [
        "Female", "Male", "Unknown", "Unknown", "Unknown", "Unknown",
    ]
    assert _eval(spark, fn.victim_descent_sql("x"), ["H", "Z", "z", None]) == [
        "Hispanic/Latin/Mexican", "Asian Indian", "Unknown", "Unknown",
    ]
    assert _eval(spark, fn.priority_sql("x"), [0, 1, 2, 3, 4, 5, 9, None], "int") == [
        "Dispatch Immediately", "Dispatch Immediately", "Dispatch as quickly as possible",
        "Dispatch as quickly as possible", "Dispatch when no higher priority calls are waiting", None,
        "Calls that are formatted for the Telephone Report Unit", None,
    ]


def test_numbers_and_ids(spark):
    assert _eval(spark, fn.truncate_to_int_sql("x"), [521.9, -2.5, 111.0, float("nan"), 1e12, None], "double") == [
        521, -2, 111, None, None, None,
    ]
    rest = fn.strip_first_char_sql("x")
    ids = ["E007", "P15000000001", "EX1", "E", "E 12", "E+12", "E99999999999999999999", None]
    assert _eval(spark, fn.digits_to_bigint_sql(rest), ids) == [7, 15000000001, None, None, None, None, None, None]
    assert _eval(spark, fn.strip_first_char_sql("x"), ["E007", "E", None]) == ["007", "", None]
    assert _eval(spark, fn.decimal_sql("x"), [34.0522, 0.0, 85.83], "double") == [
        Decimal("34.052200000"), Decimal("0E-9"), Decimal("85.830000000"),
    ]


def test_clean_spaces(spark):
    values = ["  100   MAIN\tST ", "Café\n Ñandú", "   ", "", None, "A"]
    assert _eval(spark, fn.clean_spaces_sql("x"), values) == ["100 MAIN ST", "Café Ñandú", None, None, None, "A"]


def test_a_final_line_break_is_no_match(spark):
    from blotter.functions.datetimes import date_mdy, iso_timestamp, timestamp_12h
    from blotter.functions.numbers import digits_to_bigint_sql

    values = ("01/02/2020 01:05:00 PM", "01/02/2020", "2020-01-02T10:00:00.000", "7")
    builders = (timestamp_12h, date_mdy, iso_timestamp, digits_to_bigint_sql)
    for end, missing in (("", False), ("\n", True)):
        row = spark.createDataFrame([tuple(v + end for v in values)], "a string, b string, c string, d string")
        got = row.selectExpr(*[build(name) for build, name in zip(builders, "abcd")]).first()
        assert [v is None for v in got] == [missing] * 4


def test_pages_that_end_in_a_line_break_are_valid(spark):
    from blotter.sources.api_pages import with_validity

    # Made-up bodies: the last three are cut off.
    bodies = ['[{"a": "1"}]', '[{"a": "1"}]\n', "[]\r\n ", "[ ]", '[{"a": "1"}', '[{"a": "1"},', '[{"a": "x]']
    pages = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "page_id long, body string")
    assert [r.is_valid for r in with_validity(pages).orderBy("page_id").collect()] == [True] * 4 + [False] * 3


def test_grid_cells_round_down_exactly(spark):
    from blotter.operators.reports import grid_density

    rows = spark.sql("SELECT CAST('34.059999999' AS DECIMAL(38,9)) AS latitude, CAST('-118.250000001' AS DECIMAL(38,9)) AS longtitude")
    assert [(str(r.cell_lat), str(r.cell_lon)) for r in grid_density(rows).collect()] == [("34.05", "-118.26")]
