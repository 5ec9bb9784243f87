import pytest

from blotter.plans import dashboard
from blotter.plans.model import IncidentModel
from blotter.plans import layers
from tests.conftest import assert_same

CASES = [
    ("monthly_counts", dashboard.MONTHLY_COUNTS_SQL),
    ("daily_counts", dashboard.DAILY_COUNTS_SQL),
    ("yearly_trend", dashboard.YEARLY_TREND_SQL),
    ("city_comparison", dashboard.CITY_COMPARISON_SQL),
    ("top_areas", dashboard.TOP_AREAS_SQL),
    ("seasonal_profile", dashboard.SEASONAL_PROFILE_SQL),
    ("same_month_last_year", dashboard.SAME_MONTH_LAST_YEAR_SQL),
    ("rolling_30d_counts", dashboard.ROLLING_30D_COUNTS_SQL),
    ("hour_weekday_profile", dashboard.HOUR_WEEKDAY_PROFILE_SQL),
    ("top_crime_types", dashboard.TOP_CRIME_TYPES_SQL),
    ("crime_type_correlation", dashboard.CRIME_TYPE_CORRELATION_SQL),
    ("area_anomalies", dashboard.AREA_ANOMALIES_SQL),
    ("crime_rate_per_capita", dashboard.CRIME_RATE_PER_CAPITA_SQL),
    ("dashboard_cube", dashboard.DASHBOARD_CUBE_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_dashboard_matches_sql(spark, which, name, sql, request):
    root = request.getfixturevalue(which)
    assert_same(getattr(dashboard, name)(spark, root), root, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fact_incidents_matches_sql(spark, which, request):
    root = request.getfixturevalue(which)
    assert_same(IncidentModel.at(spark, root).fact_incidents(), root, layers.FACT_INCIDENTS_SQL)


def test_monthly_counts_sum_law(spark, sf001):
    fact = IncidentModel.at(spark, sf001).fact_incidents()
    dated = fact.where("crime_date IS NOT NULL").count()
    total = dashboard.monthly_counts(spark, sf001).groupBy().sum("incidents").collect()[0][0]
    assert total == dated


def test_monthly_counts_range(spark, sf001):
    ranged = dashboard.monthly_counts(spark, sf001, "2020-01-15", "2020-03-10").collect()
    months = {r.crime_month.isoformat() for r in ranged}
    assert months <= {"2020-01-01", "2020-02-01", "2020-03-01"}
    fact = IncidentModel.at(spark, sf001).fact_incidents()
    assert sum(r.incidents for r in ranged) == fact.where(
        "crime_date BETWEEN DATE'2020-01-15' AND DATE'2020-03-10'"
    ).count()


def test_shares_sum_to_one(spark, sf001):
    rows = dashboard.seasonal_profile(spark, sf001).groupBy("city").sum("share").collect()
    assert all(abs(r[1] - 1.0) < 1e-9 for r in rows)
