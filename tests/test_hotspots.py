import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from blotter.operators.hotspots import deal, emerging_hotspots
from blotter.plans.model import IncidentModel

AS_OF = dt.date(2023, 4, 1)
SCHEMA = "incident_num long, crime_date date, latitude double, longtitude double"


def km(a, b):
    (lat, lon), (lat_2, lon_2) = (tuple(map(math.radians, p)) for p in (a, b))
    chord = math.sin((lat_2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat_2) * math.sin((lon_2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(chord))


def ratio(o, e, n):
    return 0.0 if o <= e else o * math.log(o / e) + ((n - o) * math.log((n - o) / (n - e)) if o < n else 0)


def by_hand(rows, shuffles):
    """Every circle over every incident; chances by shuffling the list of dates."""
    points = sorted({r for r in map(tuple, rows) if None not in r and (r[2], r[3]) != (0, 0) and 0 <= (AS_OF - r[1]).days < 365})
    n = len(points)
    ages = np.array([(AS_OF - p[1]).days for p in points])
    cells = sorted({(math.floor(round(p[2] * 100, 6)), math.floor(round(p[3] * 100, 6))) for p in points})
    circles = {(y, x, r): [km(((y + 0.5) / 100, (x + 0.5) / 100), p[2:]) <= r for p in points] for y, x in cells for r in (1, 2, 3)}
    best = defaultdict(lambda: (0,))
    for (y, x, r), inside in circles.items():
        for days in (7, 14, 28):
            observed, expected = int(sum(inside & (ages < days))), sum(inside) * int(sum(ages < days)) / n
            best[y, x] = max(best[y, x], (ratio(observed, expected, n), -r, -days, observed, expected))
    matrix, rng, highest = np.array(list(circles.values()), float), np.random.default_rng(1), []
    for _ in range(shuffles):
        mixed = rng.permutation(ages)
        top = 0
        for days in (7, 14, 28):
            expected = matrix.sum(axis=1) * sum(ages < days) / n
            observed = matrix @ (mixed < days)
            top = max(top, *(ratio(o, e, n) for o, e in set(zip(observed.tolist(), expected.tolist()))))
        highest.append(top)
    return {cell: (*b, np.mean(np.array(highest) >= b[0] - 1e-9)) for cell, b in best.items() if b[0] >= 1}


def found(df):
    return {(round(r.cell_lat * 100), round(r.cell_lon * 100)): (r.score, -r.radius_km, -r.days, r.observed, r.expected, r.p_value) for r in df.collect()}


@pytest.mark.parametrize("planted", [0, 5, 9])
def test_scan_equals_trying_every_circle(spark, odd, planted):
    incidents = IncidentModel.at(spark, odd).normalized_la().select("incident_num", "crime_date", "latitude", "longtitude")
    # Made-up incidents of the last week, close to each other on both sides of a tile's edge.
    series = [(-k, AS_OF - dt.timedelta(k % 7), 34.0 + (k % 3 - 1) / 500, -118.3 + k / 1000) for k in range(planted)]
    incidents = incidents.union(spark.createDataFrame([*series, *series, (1, None, 34.0, -118.3), (2, AS_OF, 0.0, 0.0)], SCHEMA))
    want = by_hand(incidents.collect(), 800)
    got = found(emerging_hotspots(incidents, "2023-04-01"))
    assert got.keys() == want.keys()
    for cell, row in want.items():
        assert got[cell][1:4] == row[1:4]
        assert got[cell][0] == pytest.approx(row[0]) and got[cell][4] == pytest.approx(row[4])
        assert got[cell][5] == pytest.approx(row[5], abs=0.08)
    if planted == 9:
        assert min(row[5] for row in got.values()) <= 0.01


def test_no_incidents(spark):
    assert emerging_hotspots(spark.createDataFrame([(1, None, 34.0, -118.3)], SCHEMA), "2023-04-01").collect() == []


def test_dates_are_dealt_evenly():
    """Groups get their size in every shuffle, all dates are given out, and each group its share of every age."""
    ages = np.repeat(np.array([[3], [5], [2], [30]]), 20000, axis=1)
    sizes = [1, 12, 0, 20, 7]
    dealt = np.array(list(deal(np.random.default_rng(3), sizes, ages)))
    assert (dealt.sum(axis=1) == np.array(sizes)[:, None]).all()
    assert (dealt.sum(axis=0) == ages).all()
    assert np.allclose(dealt.mean(axis=2), np.outer(sizes, [3, 5, 2, 30]) / 40, atol=0.05)
