import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from blotter.operators.patterns import address_spellings, best_periods, seasonless
from blotter.operators.reports import incident_addresses
from blotter.plans import dashboard
from blotter.plans import patterns as jobs
from blotter.plans.model import IncidentModel
from blotter.sources.feeds import IncidentSources
from tests.conftest import _norm, rows_of


@pytest.mark.parametrize("which, share", [("sf001", 0.005), ("odd", 0.02)])
def test_code_sets_equal_those_by_counting_all(spark, which, share, request):
    root = request.getfixturevalue(which)
    reports = [set(r.Mocodes.split(" ")) - {""} for r in IncidentSources(spark, root).la().select("Mocodes").collect() if r.Mocodes]
    reports = [codes for codes in reports if codes]
    alone = Counter(code for codes in reports for code in codes)
    n, want = len(reports), {}
    for size in range(2, max(map(len, reports)) + 1):
        sets = Counter(s for codes in reports for s in itertools.combinations(sorted(codes), size))
        want |= {s: k for s, k in sets.items() if k >= share * n}
    rows = [(" ".join(s), len(s), k, k / n, k / n / math.prod(alone[code] / n for code in s)) for s, k in want.items()]
    assert rows_of(jobs.mocode_patterns(spark, root, share)) == sorted((tuple(map(_norm, r)) for r in rows), key=lambda r: r[0])
    assert rows


def every_cut(n, shortest):
    """All ways to cut a series of n months into periods of at least so many."""
    yield [0]
    for last in range(shortest, n - shortest + 1):
        for before in every_cut(last, shortest):
            yield [*before, last]


@pytest.mark.parametrize("seed", range(30))
def test_best_periods_of_all(seed):
    rng = random.Random(seed)
    n = rng.randrange(2, 13)
    values = seasonless([rng.choice([3, 4, 20]) if seed % 3 else 5 for _ in range(n)])
    charge = math.log(n) * sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1)

    def cost(cuts):
        parts = [values[s:e] for s, e in zip(cuts, [*cuts[1:], n])]
        return sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts) + type(values[0])(charge) * len(parts)

    want = min(every_cut(n, 3), key=lambda cuts: (cost(cuts), len(cuts), cuts)) if n >= 6 else [0]
    assert best_periods(values, 3) == want


def test_trend_breaks_cover_each_series(spark, sf001):
    monthly = dashboard.monthly_counts(spark, sf001).groupBy("city").agg(F.min("crime_month"), F.max("crime_month")).collect()
    found = defaultdict(list)
    for r in jobs.trend_breaks(spark, sf001).orderBy("city", "first_month").collect():
        found[r.city].append(r)
    for city, first, last in monthly:
        periods = found[city]
        assert (periods[0].first_month, periods[-1].last_month, periods[0].change_ratio) == (first, last, None)
        for a, b in zip(periods, periods[1:]):
            assert (a.last_month + dt.timedelta(days=31)).replace(day=1) == b.first_month
            assert b.change_ratio == pytest.approx(b.monthly_mean / a.monthly_mean - 1)


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character makes two words equal."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_spellings(counts):
    """Every address compared with every other of its city."""
    by_length = defaultdict(list)
    for (city, address), n in counts.items():
        by_length[city, address.count(" ")].append((address, address.split(" "), n))
    out = []
    for (city, _), places in by_length.items():
        for address, words, n in places:
            alike = []
            for other, its, m in places:
                if m > n and sum(x != y for x, y in zip(words, its)) == 1:
                    x, y = next((x, y) for x, y in zip(words, its) if x != y)
                    if min(len(x), len(y)) >= 5 and not any(ch.isdigit() for ch in x + y) and one_edit(x, y):
                        alike.append((-m, other))
            if alike:
                out.append((city, address, n, min(alike)[1], -min(alike)[0]))
    return sorted(out)


def test_spellings_equal_comparing_all_pairs(spark, odd):
    model = IncidentModel.at(spark, odd)
    addresses = incident_addresses(model.normalized_austin(), model.normalized_la(), model.normalized_sd()).where("address IS NOT NULL")
    counts = Counter((r.city, r.address.upper()) for r in addresses.select("city", "address").collect())
    assert sorted(map(tuple, jobs.address_spellings(spark, odd).collect())) == plain_spellings(counts)


def test_spellings_of_chosen_addresses(spark):
    texts = ["10 MAPLE ST"] * 3 + ["10 MAPEL ST", "10 MAPL ST", "10 Mapple ST", "10 MAPLES ST", "10 MAPLES ST", "11 MAPLE ST", "10 MÀPLE ST", "MAPLE 10 ST", "10 OAK ST", "10 OAT ST"]
    df = spark.createDataFrame([("X", t) for t in [*texts, None]], "city string, address string")
    got = sorted(map(tuple, address_spellings(df).collect()))
    assert got == plain_spellings(Counter(("X", t.upper()) for t in texts))
    assert [r[1] for r in got] == ["10 MAPLES ST", "10 MAPPLE ST", "10 MÀPLE ST"]
