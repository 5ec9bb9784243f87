import pytest

from blotter.plans import city_reports
from tests.conftest import assert_same, rows_of, sql_rows

CASES = [
    ("clearance_rates", city_reports.CLEARANCE_RATES_SQL),
    ("clearance_by_category", city_reports.CLEARANCE_BY_CATEGORY_SQL),
    ("family_violence_share", city_reports.FAMILY_VIOLENCE_SHARE_SQL),
    ("la_part_mix", city_reports.LA_PART_MIX_SQL),
    ("report_delay_stats", city_reports.REPORT_DELAY_STATS_SQL),
    ("late_reports", city_reports.LATE_REPORTS_SQL),
    ("incremental_extract", city_reports.INCREMENTAL_EXTRACT_SQL),
    ("victim_profile", city_reports.VICTIM_PROFILE_SQL),
    ("mocode_frequency", city_reports.MOCODE_FREQUENCY_SQL),
    ("la_offense_codes", city_reports.LA_OFFENSE_CODES_SQL),
    ("weapon_by_area", city_reports.WEAPON_BY_AREA_SQL),
    ("priority_mix", city_reports.PRIORITY_MIX_SQL),
    ("disposition_mix", city_reports.DISPOSITION_MIX_SQL),
    ("la_grid_density", city_reports.LA_GRID_DENSITY_SQL),
    ("top_addresses", city_reports.TOP_ADDRESSES_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, which, name, sql, request):
    root = request.getfixturevalue(which)
    assert_same(getattr(city_reports, name)(spark, root), root, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_addresses_within_five_percent(spark, which, request):
    root = request.getfixturevalue(which)
    exact = {
        (r[0], r[1]): (r[2], r[3])
        for r in sql_rows(
            root,
            "SELECT city, CAST(year(crime_date) AS INTEGER), COUNT(*), COUNT(DISTINCT address) "
            f"FROM {city_reports._ADDRESSES} x WHERE address IS NOT NULL AND crime_date IS NOT NULL GROUP BY 1, 2",
        )
    }
    got = rows_of(city_reports.approx_distinct_addresses(spark, root))
    assert len(got) == len(exact)
    for city, year, rows, approx in got:
        exact_rows, distinct = exact[(city, year)]
        assert rows == exact_rows
        assert abs(approx - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_top_addresses_bounds(spark, which, request):
    root = request.getfixturevalue(which)
    counts = sql_rows(
        root, f"SELECT city, address, COUNT(*) FROM {city_reports._ADDRESSES} x WHERE address IS NOT NULL GROUP BY 1, 2"
    )
    totals = {}
    for city, _, n in counts:
        totals[city] = totals.get(city, 0) + n
    true = {(city, addr): n for city, addr, n in counts}
    got = {(r[0], r[1]): r[2] for r in rows_of(city_reports.approx_top_addresses(spark, root))}
    for (city, addr), n in true.items():
        if n >= 0.001 * totals[city]:
            assert (city, addr) in got
    for (city, addr), est in got.items():
        assert true[(city, addr)] >= 0.0005 * totals[city]
        assert abs(est - true[(city, addr)]) <= 0.0005 * totals[city]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clearance_time_quantiles_rank_bounds(spark, which, request):
    root = request.getfixturevalue(which)
    from blotter.plans.layers import STAGED_AUSTIN_SQL

    days = sql_rows(
        root,
        "SELECT CAST(year(crime_date) AS INTEGER), CAST(date_diff('day', crime_date, clearance_date) AS INTEGER) "
        f"FROM ({STAGED_AUSTIN_SQL}) a WHERE clearance_status IN ('Arrested', 'Exception') "
        "AND crime_date IS NOT NULL AND clearance_date IS NOT NULL AND clearance_date >= crime_date",
    )
    by_year = {}
    for year, d in days:
        by_year.setdefault(year, []).append(d)
    got = rows_of(city_reports.clearance_time_quantiles(spark, root))
    assert {r[0] for r in got} == set(by_year)
    for year, rows, p50, p90, p99 in got:
        values = sorted(by_year[year])
        assert rows == len(values)
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (year, q, v)
            target = q * len(values)
            assert min(abs(p - target) for p in positions) <= max(0.01 * len(values), 1)
