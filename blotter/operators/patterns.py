"""Patterns in reports: codes that go together, lasting changes of a city's level, and misspelled addresses."""

from __future__ import annotations

import math
from fractions import Fraction

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

c = F.col

# A lasting change holds for a year at least, so that one season doesn't count as one.
SHORTEST_PERIOD = 12


def codes_of(mocodes: Column) -> Column:
    """The different codes of a space-separated list."""
    return F.array_distinct(F.filter(F.split(F.coalesce(mocodes, F.lit("")), " +"), lambda code: code != ""))


def mocode_patterns(raw_la: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Sets of modus operandi codes that at least ``min_share`` of all reports with codes have together.

    Frequent sets are grown by FP-growth, which splits the work by code, so a
    very common code is no bottleneck. ``lift`` compares a set's share with
    the product of its codes' own shares: above 1, they go together more
    often than by chance.
    """
    rows = raw_la.select(codes_of(c("Mocodes")).alias("items")).where(F.size("items") > 0)
    found = FPGrowth(itemsCol="items", minSupport=min_share).fit(rows).freqItemsets.checkpoint()
    # How many codes can be frequent depends on the codes per report, not on the number of reports.
    single = found.where(F.size("items") == 1).select(c("items")[0].alias("code"), c("freq").alias("code_reports"))
    sets = found.where(F.size("items") > 1).select(F.array_join(F.array_sort("items"), " ").alias("mocodes"), "freq", F.explode("items").alias("code"))
    n = rows.select(F.count(F.lit(1))).scalar()
    shares = sets.join(single, "code").groupBy("mocodes", "freq").agg(F.count(F.lit(1)).cast("int").alias("codes"), F.product(c("code_reports") / n).alias("by_chance"))
    share = c("freq") / n
    return shares.select("mocodes", "codes", c("freq").alias("reports"), share.alias("share"), (share / c("by_chance")).alias("lift"))


def seasonless(counts: list[int]) -> list[Fraction]:
    """Monthly counts without the usual differences between calendar months."""
    by_month = [Fraction(sum(counts[m::12]), len(counts[m::12])) for m in range(min(12, len(counts)))]
    mean = Fraction(sum(counts), len(counts))
    return [n - by_month[k % 12] + mean for k, n in enumerate(counts)]


def best_periods(values: list[Fraction], shortest: int = SHORTEST_PERIOD) -> list[int]:
    """Where to cut a series into periods of steady level; the first cut is 0.

    Looks for the least sum of squared deviations from the periods' means
    plus a charge for each period. The charge grows with the series' usual
    change from month to month, so noise isn't taken for a change. Sums are
    exact, so a tie is a tie: it goes to fewer periods, then to earlier cuts.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    steps = [(b - a) ** 2 for a, b in zip(values, values[1:])]
    charge = Fraction(math.log(n)) * sum(steps) / len(steps)
    sums, squares = [Fraction(0)], [Fraction(0)]
    for v in values:
        sums.append(sums[-1] + v)
        squares.append(squares[-1] + v * v)
    best: list[tuple | None] = [(Fraction(0), 0, [])] + [None] * n
    for end in range(shortest, n + 1):
        options = []
        for start in [0, *range(shortest, end - shortest + 1)]:
            if (before := best[start]) is not None:
                deviation = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
                options.append((before[0] + deviation + charge, before[1] + 1, [*before[2], start]))
        best[end] = min(options)
    return best[n][2]


def trend_breaks(monthly: DataFrame) -> DataFrame:
    """Periods of steady level in each city's monthly counts (``city``, ``crime_month``, ``incidents``, zero-filled).

    A city has a few hundred months at most, so each is searched in one task.
    """

    def periods(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("crime_month")
        values = seasonless([int(n) for n in months["incidents"]])
        cuts = best_periods(values)
        rows, before = [], None
        for start, end in zip(cuts, [*cuts[1:], len(values)]):
            mean = sum(values[start:end]) / (end - start)
            change = float((mean - before) / before) if before is not None and before > 0 else None
            rows.append((months["city"].iloc[0], months["crime_month"].iloc[start], months["crime_month"].iloc[end - 1], float(mean), change))
            before = mean
        return pd.DataFrame(rows, columns=["city", "first_month", "last_month", "monthly_mean", "change_ratio"])

    return monthly.groupBy("city").applyInPandas(periods, "city string, first_month date, last_month date, monthly_mean double, change_ratio double")


def address_spellings(addresses: DataFrame) -> DataFrame:
    """Addresses that are probably misspelled, with the likely right spelling.

    ``addresses`` has ``city`` and cleaned ``address`` text, one row per
    incident. Two addresses are alike if they differ in one word only, that
    word has no digits and five characters or more in both, and one inserted,
    deleted or replaced character makes them equal. The alike address with
    most incidents is the likely one.

    Alike words have a spelling in common once a character is left out of
    each, or of the longer one. Addresses meet on such a spelling together
    with all their other words, so only near ones are compared.
    """
    counts = addresses.where(c("address").isNotNull()).groupBy("city", F.upper("address").alias("address")).agg(F.count(F.lit(1)).alias("incidents"))
    words = counts.withColumn("words", F.split("address", " ")).select("*", F.posexplode("words").alias("at", "word"))
    eligible = words.where((F.length("word") >= 5) & ~c("word").rlike(r"\p{Nd}"))
    positions = F.sequence(F.lit(1), F.length("word"))
    left_out = F.transform(positions, lambda k: F.concat(F.substring("word", F.lit(1), k - 1), F.substring("word", k + 1, F.length("word"))))
    others = F.concat(F.slice("words", F.lit(1), c("at")), F.array(F.lit("")), F.slice("words", c("at") + 2, F.size("words")))
    spellings = F.explode(F.array_distinct(F.concat(F.array("word"), left_out)))
    keyed = eligible.select("city", "address", "incidents", "word", "at", F.array_join(others, " ").alias("others"), spellings.alias("spelling"))
    a, b = keyed.alias("a"), keyed.alias("b")
    meets = [c(f"a.{k}") == c(f"b.{k}") for k in ("city", "at", "others", "spelling")]
    alike = a.join(b, [*meets, c("a.incidents") < c("b.incidents"), F.levenshtein("a.word", "b.word") == 1])
    best = F.min(F.struct((-c("b.incidents")).alias("rank"), c("b.address").alias("address")))
    found = alike.groupBy("a.city", "a.address", "a.incidents").agg(best.alias("best"))
    return found.select("city", "address", "incidents", c("best.address").alias("likely_address"), (-c("best.rank")).alias("likely_incidents"))
