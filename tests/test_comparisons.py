import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.operators import comparisons as operators
from blotter.plans import comparisons
from tests.conftest import assert_same, rows_of

CASES = [
    ("final_count_estimate", comparisons.FINAL_COUNT_ESTIMATE_SQL),
    ("near_repeats", comparisons.NEAR_REPEATS_SQL),
    ("comparable_crime_types", comparisons.COMPARABLE_CRIME_TYPES_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_comparison_matches_sql(spark, which, name, sql, request):
    root = request.getfixturevalue(which)
    assert_same(getattr(comparisons, name)(spark, root), root, sql)


def test_counts_grow_as_past_months_did(spark):
    day = dt.date
    # January: 2 reports at once and 2 a month later; February: 3 at once, so 6 are to be expected.
    reports = [(day(2023, 1, 5), day(2023, 1, 6))] * 2 + [(day(2023, 1, 5), day(2023, 2, 1))] * 2
    reports += [(day(2023, 2, 5), day(2023, 2, 6))] * 3 + [(day(2023, 2, 5), day(2023, 3, 1)), (day(2023, 2, 5), day(2023, 1, 1)), (None, None)]
    df = spark.createDataFrame(reports, "crime_date date, report_date date")
    got = rows_of(operators.final_count_estimate({"A": df}, "2023-02-28"))
    assert got == [("A", day(2023, 1, 1), 4, 4.0, 1.0), ("A", day(2023, 2, 1), 3, 6.0, 0.5)]


def test_near_repeats_need_another_incident_on_another_day(spark):
    day = dt.date
    # Made-up incidents around one corner; 0.005 degrees of latitude are 556 metres.
    rows = [
        (1, 7, day(2020, 1, 1), 34.0, -118.0),
        (1, 7, day(2020, 1, 9), 34.0, -118.0),  # another row of the same incident
        (2, 8, day(2020, 1, 1), 34.0, -118.0),
        (3, 8, day(2020, 1, 1), 34.0, -118.0),  # same day
        (4, 8, day(2020, 1, 31), 34.005, -118.0),
        (5, 8, day(2020, 3, 2), 34.0, -118.0),  # 31 days after
        (6, 8, day(2020, 1, 2), 34.02, -118.0),  # too far
        (7, 9, day(2020, 1, 2), 0.0, 0.0),
        (None, 8, day(2020, 1, 5), 34.0, -118.0),
    ]
    df = spark.createDataFrame(rows, "incident_num long, crime_code int, crime_date date, latitude double, longtitude double")
    assert rows_of(operators.near_repeats(df)) == [(7, 1, 0, 0.0), (8, 5, 1, 0.2)]
    assert rows_of(operators.near_repeats(df, days=31))[1] == (8, 5, 2, 0.4)
    assert rows_of(operators.near_repeats(df, metres=3000))[1] == (8, 5, 2, 0.4)


def test_near_repeats_meet_in_few_cells(spark):
    points = spark.range(4000).select(F.size(operators._cells(F.col("id") + 0.5, 100.0)).alias("n"))
    # Three directions multiply: 1.5 cells each make 3.4 copies of an incident, two would make 8.
    assert points.agg(F.avg("n")).first()[0] <= 1.5
