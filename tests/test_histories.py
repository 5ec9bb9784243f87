import datetime as dt

import pytest

from blotter.operators import histories
from blotter.plans import histories as jobs
from blotter.plans.model import IncidentModel
from tests.conftest import assert_same, rows_of


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.clearance_curve, jobs.CLEARANCE_CURVE_SQL), (jobs.report_history, jobs.REPORT_HISTORY_SQL)], ids=["curve", "history"])
def test_job_matches_sql(spark, which, job, sql, request):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def day(text):
    return dt.date.fromisoformat(text)


def test_open_cases_lower_the_curve_only_while_followed(spark):
    # Made-up reports of one offense: cleared after 2 and 10 days, one open for 5 days, one cleared after the given day.
    rows = [
        (1, None, day("2023-01-03"), 7, "Arrested", day("2023-01-03"), day("2023-01-01")),
        (2, None, day("2023-01-03"), 7, "Exception", day("2023-01-11"), day("2023-01-01")),
        (3, None, day("2023-01-16"), 7, None, None, day("2023-01-15")),
        (4, None, day("2023-01-03"), 7, "Arrested", day("2023-02-01"), day("2023-01-01")),
        (5, None, day("2023-01-03"), 7, "Arrested", day("2022-12-01"), day("2023-01-01")),
        (6, None, day("2023-03-01"), 7, "Arrested", day("2023-01-02"), day("2023-01-01")),
    ]
    reports = spark.createDataFrame(
        rows, "incident_num long, report_datetime timestamp_ntz, report_date date, crime_code long, clearance_status string, clearance_date date, crime_date date"
    )
    got = rows_of(histories.clearance_curve(reports, "2023-01-20"))
    assert got == sorted([(7, 2, 4, 1, 0.25), (7, 10, 2, 1, 0.625)], key=str)


def test_history_gives_each_report_once_on_any_day(spark, odd):
    """What a day shows equals the latest version among the rows reported up to it."""
    model = IncidentModel.at(spark, odd)
    austin, la = model.staged_austin(), model.staged_la()
    history = histories.report_history(austin, la).persist()
    for at in ("2015-06-30", "2021-12-31", "2030-01-01"):
        known = histories.reports_on(history, at)
        until = histories.report_history(*(df.where(df.report_date <= at) for df in (austin, la)))
        assert rows_of(known) == rows_of(until.where("valid_to IS NULL").drop("valid_from", "valid_to"))
        assert known.count() == known.select("city", "incident_num").distinct().count()
