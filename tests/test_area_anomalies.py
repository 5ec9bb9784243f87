"""Area anomalies against a brute-force zero-filled computation on made-up fact rows."""

import datetime as dt

import numpy as np
import pandas as pd

from blotter.operators import trends
from tests.conftest import rows_of


def _month(i):
    return dt.date(2015 + i // 12, i % 12 + 1, 1)


def _brute_force(rows):
    df = pd.DataFrame(rows, columns=["city", "area_code", "crime_date"])
    df["m"] = df["crime_date"].map(lambda d: dt.date(d.year, d.month, 1))
    out = []
    for city, part in df.groupby("city"):
        part = part.dropna(subset=["area_code"])
        if part.empty:
            continue
        first, last = part["m"].min(), part["m"].max()
        span = pd.date_range(first, last, freq="MS").date
        for area, rows_a in part.groupby("area_code"):
            counts = rows_a.groupby("m").size()
            series = np.array([counts.get(m, 0) for m in span], dtype=float)
            mean, sd = series.mean(), series.std()
            if sd == 0:
                continue
            for m, n in zip(span, series):
                z = (n - mean) / sd
                if abs(z) >= 3:
                    out.append((city, int(area), m, int(n), round(mean, 6), round(z, 6)))
    return sorted(out)


def test_area_anomalies_matches_brute_force(spark):
    # Made-up incidents: area 1 has ten incidents in each of 100 months and none in one month of the
    # city's span, so that empty month is an outlier; area 2 has one spike; area 3 is constant.
    rows = []
    for i in range(101):
        if i != 50:
            rows += [("X", 1, _month(i))] * 10
        rows += [("X", 3, _month(i))]
    rows += [("X", 2, _month(7))] * 40 + [("X", 2, _month(8))]
    rows += [("X", None, dt.date(2010, 1, 1)), ("Z", None, _month(0)), ("Y", 5, _month(3)), ("Y", 5, _month(3))]
    fact = spark.createDataFrame(rows, "city string, area_code bigint, crime_date date")
    got = [(c, a, m, n, round(mean, 6), round(z, 6)) for c, a, m, n, mean, z in rows_of(trends.area_anomalies(fact))]
    want = _brute_force(rows)
    assert sorted(got) == want
    assert any(n == 0 for _, _, _, n, _, _ in want)
