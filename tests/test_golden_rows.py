"""Hand-written feed rows with known normalized and staged values.

All rows here are made up for the tests; they exercise the parsing,
decoding and join rules on the edge cases the real feeds contain.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Row

from blotter.operators import marts, normalize, staging
from blotter.sources.feeds import AUSTIN_SCHEMA, LA_SCHEMA, SD_SCHEMA


def _frame(spark, schema, rows):
    names = schema.names
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


def test_austin_golden_rows(spark):
    rows = [
        {"Incident_Number": 20205000001, "Occurred_Date_Time": "01/02/2020 12:05:00 AM", "Occurred_Date": "01/02/2020", "Clearance_Status": "C"},
        {"Incident_Number": 20205000002, "Occurred_Date_Time": "02/29/2020 12:00:00 PM", "Occurred_Date": "02/29/2020", "Clearance_Status": "O"},
        {"Incident_Number": 20205000002, "Occurred_Date_Time": "03/08/2020 02:30:00 AM", "Occurred_Date": "03/07/2020", "Clearance_Status": "N"},
        {"Incident_Number": 20205000004, "Occurred_Date_Time": "1/2/2020 1:05:00 PM", "Occurred_Date": "01/02/2020", "Clearance_Status": "c"},
        {"Incident_Number": None, "Occurred_Date_Time": "bad", "Occurred_Date": None, "Clearance_Status": None},
        {"Incident_Number": 20205000006, "Occurred_Date_Time": "02/30/2020 01:00:00 AM", "Occurred_Date": "13/01/2020", "Clearance_Status": "N "},
        {"Incident_Number": 20205000007, "Occurred_Date_Time": "", "Occurred_Date": "01/02/2020 00:00", "Census_Tract": 85.83},
    ]
    staged = staging.stage_austin(normalize.normalize_austin(_frame(spark, AUSTIN_SCHEMA, rows)))
    got = [(r.incident_num, r.crime_datetime, r.crime_date, r.clearance_status) for r in staged.collect()]
    assert got == [
        (20205000001, dt.datetime(2020, 1, 2, 0, 5), dt.date(2020, 1, 2), "Arrested"),
        (20205000002, dt.datetime(2020, 2, 29, 12, 0), dt.date(2020, 2, 29), "Exception"),
        (20205000002, dt.datetime(2020, 3, 8, 2, 30), dt.date(2020, 3, 7), "Not cleared"),
        (20205000004, None, dt.date(2020, 1, 2), None),
        (None, None, None, None),
        (20205000006, None, None, None),
        (20205000007, None, None, None),
    ]
    assert staged.schema["incident_num"].dataType.simpleString() == "bigint"
    assert staged.collect()[-1].census_tract == Decimal("85.830000000")


def test_la_golden_rows(spark):
    rows = [
        {"DR_NO": 200100001, "DATE_OCC": "01/02/2020 12:00:00 AM", "TIME_OCC": "2130", "Vict_Sex": "F", "Vict_Descent": "K", "LAT": 34.0522},
        {"DR_NO": 200100002, "DATE_OCC": "01/02/2020 03:00:00 PM", "TIME_OCC": "0005", "Vict_Sex": "M", "Vict_Descent": "W", "LAT": 0.0},
        {"DR_NO": 200100003, "DATE_OCC": "02/01/2020 12:00:00 AM", "TIME_OCC": "930", "Vict_Sex": "H", "Vict_Descent": "-"},
        {"DR_NO": 200100004, "DATE_OCC": "02/01/2020 12:00:00 AM", "TIME_OCC": "2400", "Vict_Sex": None, "Vict_Descent": None},
        {"DR_NO": 200100005, "DATE_OCC": "02/01/2020", "TIME_OCC": "12345", "Vict_Sex": "X", "Vict_Descent": "Z"},
        {"DR_NO": 200100006, "DATE_OCC": "02/01/2020 12:00:00 AM", "TIME_OCC": "12345", "Vict_Sex": "f", "Vict_Descent": "z"},
    ]
    staged = staging.stage_la(normalize.normalize_la(_frame(spark, LA_SCHEMA, rows)))
    got = [(r.crime_datetime, r.crime_date, r.vict_sex, r.vict_descent, r.latitude) for r in staged.collect()]
    assert got == [
        (dt.datetime(2020, 1, 2, 21, 30), dt.date(2020, 1, 2), "Female", "Korean", Decimal("34.052200000")),
        (dt.datetime(2020, 1, 2, 0, 5), dt.date(2020, 1, 2), "Male", "White", Decimal("0E-9")),
        (None, dt.date(2020, 2, 1), "Unknown", "Unknown", None),
        (None, dt.date(2020, 2, 1), "Unknown", "Unknown", None),
        (None, None, "Unknown", "Asian Indian", None),
        (dt.datetime(2020, 2, 1, 12, 34), dt.date(2020, 2, 1), "Unknown", "Unknown", None),
    ]


def _sd_rows():
    when = dt.datetime(2020, 1, 2, 23, 59, 59)
    return [
        {"incident_num": "E20010000001", "date_time": when, "call_type": "459A", "disposition": "A", "beat": 111.0, "priority": 1.0},
        {"incident_num": "P20010000002", "date_time": when, "call_type": "415", "disposition": "K", "beat": 521.9, "priority": 3.0},
        {"incident_num": "E007", "date_time": when, "call_type": "FP", "disposition": "R", "beat": 112.0, "priority": 5.0},
        {"incident_num": "E20010000004", "date_time": when, "call_type": "ZZZ", "disposition": "A", "beat": 111.0, "priority": None},
        {"incident_num": "E20010000005", "date_time": when, "call_type": "T", "disposition": None, "beat": 111.0, "priority": 0.0},
        {"incident_num": "E20010000006", "date_time": when, "call_type": "T", "disposition": "A", "beat": 999.0, "priority": 2.0},
        {"incident_num": "EX1", "date_time": when, "call_type": "T", "disposition": "CAN", "beat": 111.0, "priority": None},
    ]


def _lookups(spark):
    call_types = spark.createDataFrame(
        [("459A", "ALARM"), ("415", "NOISE"), ("415", "NOISE"), ("FP", "PURSUIT"), ("FP", "WARRANT"), ("T", "STOP"), ("11-6", "SHOTS")],
        "call_type string, description string",
    )
    dispositions = spark.createDataFrame(
        [("A", "ARRESTED"), ("K", "NO REPORT"), ("CAN", "CANCELLED"), ("R", "REPORTED")], "dispo_code string, description string"
    )
    beats = spark.createDataFrame([(111, "North"), (112, "South"), (521, "Center")], "beat bigint, neighborhood string")
    return call_types, dispositions, beats


def test_sd_golden_rows_and_fact_fan_out(spark):
    staged = staging.stage_sd(normalize.normalize_sd(_frame(spark, SD_SCHEMA, _sd_rows())))
    got = [(r.incident_num, r.beat, r.priority_description) for r in staged.collect()]
    assert got == [
        (20010000001, 111, "Dispatch Immediately"),
        (20010000002, 521, "Dispatch as quickly as possible"),
        (7, 112, None),
        (20010000004, 111, None),
        (20010000005, 111, "Dispatch Immediately"),
        (20010000006, 999, "Dispatch as quickly as possible"),
        (None, 111, None),
    ]
    call_types, dispositions, beats = _lookups(spark)
    fact = marts.fact_sd(staged, marts.dim_call_types(call_types), dispositions, marts.dim_areas(beats))
    per_call = {}
    for r in fact.collect():
        per_call[r.incident_num] = per_call.get(r.incident_num, 0) + 1
    assert per_call == {20010000001: 1, 20010000002: 2, 7: 2, None: 1}
    assert len(fact.columns) == 19

    distinct = marts.fact_sd(
        staged, marts.one_description_per_call_type(call_types), dispositions, marts.dim_areas(beats)
    )
    assert sorted((r.incident_num, r.crime_description) for r in distinct.collect() if r.incident_num == 7) == [(7, "PURSUIT")]
    keep_all = marts.fact_sd(staged, marts.dim_call_types(call_types), dispositions, marts.dim_areas(beats), how="left")
    assert keep_all.count() == 1 + 2 + 2 + 1 + 1 + 1 + 1


def test_unified_fact_counts(spark):
    austin = staging.stage_austin(
        normalize.normalize_austin(_frame(spark, AUSTIN_SCHEMA, [{"Incident_Number": 1, "Zip_Code": 78701, "Highest_Offense_Code": 600}]))
    )
    la = staging.stage_la(normalize.normalize_la(_frame(spark, LA_SCHEMA, [{"DR_NO": 2, "Crm_Cd": 510, "AREA": 3}])))
    staged_sd = staging.stage_sd(normalize.normalize_sd(_frame(spark, SD_SCHEMA, _sd_rows())))
    call_types, dispositions, beats = _lookups(spark)
    sd_fact = marts.fact_sd(staged_sd, marts.dim_call_types(call_types), dispositions, marts.dim_areas(beats))
    fact = marts.fact_incidents(austin, la, sd_fact)
    rows = fact.collect()
    assert len(rows) == 1 + 1 + 6
    assert fact.columns == list(marts.FACT_COLUMNS)
    a = [r for r in rows if r.city == "Austin"][0]
    assert a == Row(incident_num=1, city="Austin", crime_datetime=None, crime_date=None, crime_code="600",
                    crime_description=None, area_code=78701, area_name="", status=None)
