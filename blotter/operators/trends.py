"""Dashboard aggregations over the unified incident fact.

Every function takes fact rows (see :func:`blotter.operators.marts.fact_incidents`)
and counts rows, so repeated reports and calls doubled by a repeated lookup
key count each time. Grouping keys always include ``city``: codes and areas
mean different things per city. Aggregations combine partially before
their shuffle, so a hot city, month or area costs no more than any other
group; window functions only run over the small aggregated tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import month_start
from blotter.operators.ranking import top_k

c = F.col


def _dated(fact: DataFrame) -> DataFrame:
    return fact.where(c("crime_date").isNotNull())


def daily_counts(fact: DataFrame) -> DataFrame:
    """Incidents per city and day having rows."""
    return _dated(fact).groupBy("city", "crime_date").agg(F.count(F.lit(1)).alias("incidents"))


def monthly_counts(fact: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """Incidents per city and calendar month, optionally within an inclusive crime-date range."""
    rows = _dated(fact)
    if start is not None:
        rows = rows.where(c("crime_date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(c("crime_date") <= F.lit(end).cast("date"))
    return rows.groupBy("city", month_start(c("crime_date")).alias("crime_month")).agg(
        F.count(F.lit(1)).alias("incidents")
    )


def yearly_trend(fact: DataFrame) -> DataFrame:
    """Incidents per city and year with the change on the previous calendar year.

    A missing previous year gives NULL change, never a comparison with an
    older year.
    """
    yearly = _dated(fact).groupBy("city", F.year("crime_date").alias("year")).agg(F.count(F.lit(1)).alias("incidents"))
    w = Window.partitionBy("city").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_incidents = F.lag("incidents").over(w)
    with_prev = yearly.select(
        "city",
        "year",
        "incidents",
        F.when(prev_year == c("year") - 1, prev_incidents).alias("previous"),
    )
    return with_prev.select(
        "city",
        "year",
        "incidents",
        (c("incidents") - c("previous")).alias("change"),
        F.try_divide((c("incidents") - c("previous")).cast("double"), c("previous")).alias("change_ratio"),
    )


def _column_name(city: str) -> str:
    return city.strip().lower().replace(" ", "_")


def city_comparison(fact: DataFrame, cities: tuple[str, ...] = ("Austin", "Los Angeles")) -> DataFrame:
    """Monthly counts of the chosen cities side by side, 0 where a city has none."""
    chosen = _dated(fact).where(c("city").isin(list(cities)))
    counts = [
        F.count(F.when(c("city") == city, F.lit(1))).alias(_column_name(city)) for city in cities
    ]
    return chosen.groupBy(month_start(c("crime_date")).alias("crime_month")).agg(*counts)


def top_areas(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest areas per city; ties go to the lower area code.

    Rows with NULL ``crime_date`` count; rows with NULL ``area_code`` do not.
    """
    per_area = (
        fact.where(c("area_code").isNotNull())
        .groupBy("city", "area_code")
        .agg(F.count(F.lit(1)).alias("incidents"), F.min("area_name").alias("area_name"))
    )
    # Areas per city come from a bounded list (ZIP codes, police areas, beats).
    ranked = top_k(per_area, ["city"], [c("incidents").desc(), c("area_code").asc()], k, ["area_code"], buckets=None)
    return ranked.select("city", "area_code", "area_name", "incidents", "rank")


def seasonal_profile(fact: DataFrame) -> DataFrame:
    """Each calendar month's share of a city's dated incidents, pooled over all years."""
    per_month = _dated(fact).groupBy("city", F.month("crime_date").alias("month_of_year")).agg(
        F.count(F.lit(1)).alias("incidents")
    )
    total = F.sum("incidents").over(Window.partitionBy("city"))
    return per_month.select("city", "month_of_year", "incidents", (c("incidents") / total).alias("share"))


def zero_filled_months(monthly: DataFrame) -> DataFrame:
    """Monthly counts with every month from each city's first to last month, 0 where missing.

    Each month is followed by the empty ones before the next month with rows.
    """
    following = F.lead("crime_month").over(Window.partitionBy("city").orderBy("crime_month"))
    last = F.coalesce(F.add_months(c("following"), -1), c("crime_month"))
    months = F.explode(F.sequence(c("crime_month"), last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    filled = monthly.withColumn("following", following).select("city", "crime_month", "incidents", months)
    count = F.when(c("month") == c("crime_month"), c("incidents")).otherwise(F.lit(0))
    return filled.select("city", c("month").alias("crime_month"), count.alias("incidents"))


def crime_type_correlation(fact: DataFrame, k: int = 5) -> DataFrame:
    """Pearson correlation of zero-filled monthly counts between each pair of a city's top ``k`` codes.

    Codes rank by rows, ties to the smaller code. Each code's series covers
    every month from the city's first to its last dated month, 0 where the
    code has no rows; a constant series gives NULL.

    The zero-filled series are never built: with ``N`` months in the span,
    r = (N Sxy - Sx Sy) / sqrt((N Sxx - Sx^2)(N Syy - Sy^2)), where the sums
    run over months with rows (zero months add nothing) and are exact
    decimals; ``Sxy`` only needs months in which both codes have rows.
    """
    dated = _dated(fact).select("city", "crime_code", month_start(c("crime_date")).alias("crime_month"))
    monthly = dated.groupBy("city", "crime_code", "crime_month").agg(F.count(F.lit(1)).cast("decimal(38,0)").alias("n"))
    # Codes and months come from bounded lists, so windows over the monthly counts stay small.
    city, code = Window.partitionBy("city"), Window.partitionBy("city", "crime_code")
    months = F.months_between(F.max("crime_month").over(city), F.min("crime_month").over(city)).cast("int") + 1
    sums = monthly.select("*", months.alias("months"), F.sum("n").over(code).alias("S"), F.sum(c("n") * c("n")).over(code).alias("Q"))
    rank = F.dense_rank().over(city.orderBy(c("S").desc(), "crime_code"))
    top = sums.where("crime_code IS NOT NULL").withColumn("rank", rank).where(c("rank") <= k)

    # One column for each rank, then one row for each city with the sums of all pairs of ranks.
    def of(rank: int, column: str):
        return F.when(c("rank") == rank, c(column))

    ranks = range(1, k + 1)
    known = [F.max(F.when(c("rank") == i, F.struct("crime_code", "S", "Q"))).alias(f"code{i}") for i in ranks]
    wide = top.groupBy("city", "crime_month").agg(F.max("months").cast("decimal(38,0)").alias("months"), *known, *[F.max(of(i, "n")).alias(f"n{i}") for i in ranks])
    pairs = [(i, j) for i in ranks for j in ranks if i < j]
    products = [F.coalesce(F.sum(c(f"n{i}") * c(f"n{j}")), F.lit(0)).cast("decimal(38,0)").alias(f"xy{i}_{j}") for i, j in pairs]
    cities = wide.groupBy("city").agg(F.max("months").alias("months"), *[F.max(f"code{i}").alias(f"code{i}") for i in ranks], *products)
    entries = [F.struct(c(f"code{i}").alias("x"), c(f"code{j}").alias("y"), c(f"xy{i}_{j}").alias("Sxy")) for i, j in pairs]
    joined = cities.select("city", "months", F.explode(F.array(*entries)).alias("p")).where("p.x IS NOT NULL AND p.y IS NOT NULL")
    vx = c("months") * c("p.x.Q") - c("p.x.S") * c("p.x.S")
    vy = c("months") * c("p.y.Q") - c("p.y.S") * c("p.y.S")
    cov = c("months") * c("p.Sxy") - c("p.x.S") * c("p.y.S")
    r = F.when((vx > 0) & (vy > 0), cov.cast("double") / F.sqrt(vx.cast("double") * vy.cast("double")))
    codes = (c("p.x.crime_code"), c("p.y.crime_code"))
    return joined.select("city", F.least(*codes).alias("code_a"), F.greatest(*codes).alias("code_b"), r.alias("r"))


def rate_per_capita(fact: DataFrame, population: DataFrame) -> DataFrame:
    """Incidents per 100,000 residents per city and year.

    ``population`` has ``city``, ``year`` and ``population``; the largest of
    several values counts. City-years without a usable value stay, with a
    NULL rate.
    """
    yearly = _dated(fact).groupBy("city", F.year("crime_date").alias("year")).agg(F.count(F.lit(1)).alias("incidents"))
    residents = population.groupBy("city", "year").agg(F.max("population").alias("population"))
    rate = F.when(c("population") > 0, c("incidents") * 100_000.0 / c("population"))
    return yearly.join(residents, ["city", "year"], "left").select("city", "year", "incidents", "population", rate.alias("incidents_per_100k"))


def dashboard_cube(fact: DataFrame) -> DataFrame:
    """Monthly incidents per city in total, by area, by crime code and by both, told apart by ``level``.

    The three coarser levels are summed from the finest one, so the fact is
    aggregated once. A NULL code is a group of its own at levels that use it.
    """
    keys = ["city", "crime_month", "area_code", "crime_code"]
    finest = _dated(fact).withColumn("crime_month", month_start(c("crime_date"))).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    levels = [("total", False, False), ("area", True, False), ("crime", False, True), ("area_crime", True, True)]
    entries = [
        F.struct(F.lit(name).alias("level"), (c("area_code") if area else F.lit(None).cast("bigint")).alias("area"), (c("crime_code") if crime else F.lit(None).cast("string")).alias("crime"))
        for name, area, crime in levels
    ]
    rows = finest.select("city", "crime_month", "n", F.inline(F.array(*entries)))
    summed = rows.groupBy("city", "crime_month", "level", "area", "crime").agg(F.sum("n").alias("incidents"))
    return summed.withColumnsRenamed({"area": "area_code", "crime": "crime_code"})


def same_month_last_year(fact: DataFrame) -> DataFrame:
    """Monthly incidents per city next to the same month one year earlier."""
    monthly = monthly_counts(fact)
    number = F.year("crime_month") * 12 + F.month("crime_month")
    year_before = Window.partitionBy("city").orderBy(number).rangeBetween(-12, -12)
    joined = monthly.withColumn("last_year", F.max("incidents").over(year_before))
    return joined.select("*", (c("incidents") - c("last_year")).alias("change"))


def rolling_30d_counts(fact: DataFrame) -> DataFrame:
    """Daily incidents per city, every day from its first to last date, with a trailing 30-day total."""
    daily = daily_counts(fact)
    # Each day is followed by the empty ones before the next day with rows.
    following = F.lead("crime_date").over(Window.partitionBy("city").orderBy("crime_date"))
    last = F.coalesce(F.date_sub(c("following"), 1), c("crime_date"))
    days = daily.withColumn("following", following).select("city", "incidents", "crime_date", F.explode(F.sequence("crime_date", last)).alias("day"))
    count = F.when(c("day") == c("crime_date"), c("incidents")).otherwise(F.lit(0))
    filled = days.select("city", c("day").alias("crime_date"), count.alias("incidents"))
    w = Window.partitionBy("city").orderBy(F.unix_date(c("crime_date"))).rangeBetween(-29, 0)
    return filled.select("city", "crime_date", "incidents", F.sum("incidents").over(w).alias("rolling_30d"))


def hour_weekday_profile(fact: DataFrame) -> DataFrame:
    """Incidents per city, day of week (1 = Sunday) and hour of day."""
    return (
        fact.where(c("crime_datetime").isNotNull())
        .groupBy(
            "city",
            F.dayofweek("crime_datetime").alias("day_of_week"),
            F.hour("crime_datetime").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("incidents"))
    )


def top_crime_types(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent crime codes per city and year; ties to the smaller code."""
    per_code = (
        _dated(fact)
        .where(c("crime_code").isNotNull())
        .groupBy("city", F.year("crime_date").alias("year"), "crime_code")
        .agg(F.count(F.lit(1)).alias("incidents"), F.min("crime_description").alias("crime_description"))
    )
    ranked = top_k(
        per_code, ["city", "year"], [c("incidents").desc(), c("crime_code").asc()], k, ["crime_code"], buckets=None
    )
    return ranked.select("city", "year", "crime_code", "crime_description", "incidents", "rank")


def area_anomalies(fact: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Area-months whose count lies ``threshold`` or more population deviations from the area's monthly mean.

    Rows without a date or area don't count. Each area's series spans its
    city's first to last month with rows, zero-filled; areas with a constant
    series give no rows.

    With ``N`` months in the city's span and ``S``, ``Q`` the sum and sum of
    squares of an area's non-zero months, mean = S / N and
    N * sd = sqrt(N * Q - S^2), so a month with count ``n`` is flagged when
    (N * n - S)^2 >= threshold^2 * (N * Q - S^2), compared exactly in
    decimals. Months without rows are made only for areas whose empty month
    is itself flagged, from the gaps between months with rows. All windows
    run over the monthly counts of one pass.
    """
    dated = _dated(fact).where("area_code IS NOT NULL").select("city", "area_code", month_start(c("crime_date")).alias("crime_month"))
    monthly = dated.groupBy("city", "area_code", "crime_month").agg(F.count(F.lit(1)).alias("incidents"))
    city, area = Window.partitionBy("city"), Window.partitionBy("city", "area_code")
    n = c("incidents").cast("decimal(38,0)")
    sums = monthly.select(
        "*",
        F.min("crime_month").over(city).alias("first"),
        F.max("crime_month").over(city).alias("last"),
        F.sum(n).over(area).alias("S"),
        F.sum(n * n).over(area).alias("Q"),
        F.lag("crime_month").over(area.orderBy("crime_month")).alias("before"),
        F.lead("crime_month").over(area.orderBy("crime_month")).alias("after"),
    )
    sums = sums.withColumn("N", (F.months_between("last", "first").cast("int") + 1).cast("decimal(38,0)"))
    sums = sums.withColumn("spread", c("N") * c("Q") - c("S") * c("S")).where(c("spread") > 0)
    limit = F.lit(threshold * threshold).cast("decimal(38,6)")
    none = F.array().cast("array<date>")

    def months(start, end):
        """Months from ``start`` to before ``end``, if empty months are flagged."""
        wanted = (c("S") * c("S") >= limit * c("spread")) & (start < end)
        return F.when(wanted, F.sequence(start, F.add_months(end, -1), F.expr("INTERVAL 1 MONTH"))).otherwise(none)

    leading = F.when(c("before").isNull(), months(c("first"), c("crime_month"))).otherwise(none)
    trailing = months(F.add_months("crime_month", 1), F.coalesce(c("after"), F.add_months("last", 1)))
    own = F.array(F.struct(c("crime_month").alias("month"), c("incidents").alias("count")))
    empty = F.transform(F.concat(leading, trailing), lambda m: F.struct(m.alias("month"), F.lit(0).cast("bigint").alias("count")))
    rows = sums.select("city", "area_code", "S", "N", "spread", F.inline(F.concat(own, empty)))
    deviation = c("N") * c("count").cast("decimal(38,0)") - c("S")
    return rows.where(deviation * deviation >= limit * c("spread")).select(
        "city",
        "area_code",
        c("month").alias("crime_month"),
        c("count").alias("incidents"),
        (c("S").cast("double") / c("N").cast("double")).alias("mean"),
        (deviation.cast("double") / F.sqrt(c("spread").cast("double"))).alias("z"),
    )
