"""Reports that look across reports: late arrivals, repeats nearby and offenses of two cities side by side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

c = F.col

EARTH_RADIUS_M = 6_371_000.0
# Runs of anything but letters and digits separate the words of a description.
BETWEEN_WORDS = r"[^\p{L}\p{Nd}]+"
MIN_LIKENESS = 0.5


def _month_number(d: str) -> Column:
    return F.year(d) * 12 + F.month(d)


def final_count_estimate(reports: dict[str, DataFrame], as_of: str = "2023-03-01") -> DataFrame:
    """Incidents per city and month known at ``as_of``, and how many there will be once late reports are in.

    Reports of past months show by which factor a month's count still grows
    from each lag (in months) to the next. A month's estimate is its count
    times the factors of the lags that it hasn't reached yet. Reports after
    the month of ``as_of``, and those dated before their crime, don't count.

    One aggregation of the reports; all else runs over counts per month and lag.
    """
    now = F.lit(as_of).cast("date")
    parts = [df.select(F.lit(city).alias("city"), "crime_date", "report_date") for city, df in reports.items()]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionAll(part)
    lag = _month_number("report_date") - _month_number("crime_date")
    age = F.year(now) * 12 + F.month(now) - _month_number("crime_date")
    counts = rows.select("city", age.alias("age"), lag.alias("lag")).where("lag BETWEEN 0 AND age").groupBy("city", "age", "lag").agg(F.count(F.lit(1)).alias("n"))

    # A month's reports of one lag are known from that lag on, and tell about growth until the month's own age.
    def event(at: Column, known: Column, reported: Column, arriving: Column) -> Column:
        return F.struct(at.alias("lag"), known.alias("known"), reported.alias("reported"), arriving.alias("arriving"))

    none = F.lit(0).cast("long")
    events = F.array(event(c("lag"), c("n"), none, none), event(c("age"), -c("n"), c("n"), none), event(c("lag") - 1, none, none, c("n")))
    per_lag = counts.select("city", F.explode(events).alias("e")).groupBy("city", "e.lag").agg(
        F.sum("e.known").alias("known"), F.sum("e.reported").alias("reported"), F.sum("e.arriving").alias("arriving")
    )
    # Lags come from a calendar of months, so a window per city stays small.
    city = Window.partitionBy("city")
    known = per_lag.where("lag >= 0").withColumn("known", F.sum("known").over(city.orderBy("lag")))
    growth = known.withColumn("growth", F.when(c("known") > 0, 1 + c("arriving") / c("known")).otherwise(1.0))
    ahead = growth.withColumn("ahead", F.product("growth").over(city.orderBy(c("lag").desc())))
    estimated = c("reported") * c("ahead")
    month = F.add_months(F.trunc(now, "month"), -c("lag"))
    return ahead.where("reported > 0").select(
        "city", month.alias("crime_month"), "reported", estimated.alias("estimated"), (c("reported") / estimated).alias("completeness")
    )


def _cells(value: Column, reach: float) -> Column:
    """The one or two cells of width ``4 * reach`` that lie within ``reach`` of a value: one for half of all values."""
    return F.sequence(F.floor((value - reach) / (4 * reach)), F.floor((value + reach) / (4 * reach)))


def near_repeats(incidents: DataFrame, days: int = 30, metres: float = 1000.0) -> DataFrame:
    """Per crime code, how many incidents follow another one of the code nearby within ``days``.

    Incidents without a date, a code or known coordinates are left out;
    repeated rows count once. Incidents of one place, day and code are first
    combined into a spot that keeps its least and greatest number, which is
    enough to tell whether some other incident happened there. Spots meet in
    cells of a grid in space and time, so only neighbours are compared, and
    their number is bounded by the addresses of an area, not by the rows. The
    narrow distinct rows are checkpointed, so the feed is read once.
    """
    where = ["crime_code", "crime_date", "latitude", "longtitude"]
    placed = incidents.where("NOT (latitude = 0 AND longtitude = 0)").dropna(subset=where)
    rows = placed.select("incident_num", *where).distinct().checkpoint()
    lat, lon = F.radians("latitude"), F.radians("longtitude")
    spots = rows.groupBy(*where).agg(F.min("incident_num").alias("least"), F.max("incident_num").alias("greatest")).withColumns(
        {
            "day": F.datediff("crime_date", F.lit("1970-01-01").cast("date")),
            "x": EARTH_RADIUS_M * F.cos(lat) * F.cos(lon),
            "y": EARTH_RADIUS_M * F.cos(lat) * F.sin(lon),
            "z": EARTH_RADIUS_M * F.sin(lat),
        }
    )
    # A straight line is never longer than the way on the surface; a millimetre more makes up for rounding.
    reach, span = metres + 0.001, max(days, 1)
    earlier = spots.select("*", F.floor(c("day") / span).alias("ct"), *[F.floor(c(a) / (4 * reach)).alias(f"c{a}") for a in "xyz"])
    later = spots.withColumn("ct", F.explode(F.sequence(F.floor((c("day") - span) / span), F.floor((c("day") - 1) / span))))
    for axis in "xyz":
        later = later.withColumn(f"c{axis}", F.explode(_cells(c(axis), reach)))
    a, b = later.alias("a"), earlier.alias("b")
    same_cell = [c(f"a.{k}") == c(f"b.{k}") for k in ("crime_code", "ct", "cx", "cy", "cz")]
    half = F.pow(F.sin(F.radians(c("a.latitude") - c("b.latitude")) / 2), 2) + F.cos(F.radians("a.latitude")) * F.cos(
        F.radians("b.latitude")
    ) * F.pow(F.sin(F.radians(c("a.longtitude") - c("b.longtitude")) / 2), 2)
    distance = 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    near = (c("a.day") - c("b.day")).between(1, days) & (distance <= metres)
    met = a.join(b, [*same_cell, near]).groupBy(*[c(f"a.{k}") for k in where])
    followed = met.agg(F.min("b.least").alias("least"), F.max("b.greatest").alias("greatest"))
    follows = F.coalesce((c("least") != c("incident_num")) | (c("greatest") != c("incident_num")), F.lit(False))
    per_incident = rows.join(followed, where, "left").groupBy("crime_code", "incident_num").agg(F.max(follows).alias("follows"))
    counted = per_incident.groupBy("crime_code").agg(F.count("incident_num").alias("incidents"), F.count_if("follows").alias("near_repeats"))
    return counted.withColumn("share", F.try_divide(c("near_repeats").cast("double"), c("incidents")))


def comparable_crime_types(austin: DataFrame, la: DataFrame) -> DataFrame:
    """Incidents of both cities per offense and year, matched by the words of their descriptions.

    An offense is the set of words in its description. Each Los Angeles
    offense counts under the Austin one that shares most of their words, if
    that is half of them or more, and under its own name otherwise.

    The reports are counted once; the matching runs over the saved counts,
    whose number is that of the offenses and years.
    """
    both = [df.select(F.lit(city).alias("city"), "crime_description", F.year("crime_date").alias("year")) for city, df in (("Austin", austin), ("Los Angeles", la))]
    described = both[0].unionAll(both[1]).dropna().groupBy("city", "crime_description", "year").agg(F.count(F.lit(1)).alias("n"))
    words = F.array_sort(F.array_distinct(F.array_remove(F.split(F.lower("crime_description"), BETWEEN_WORDS), "")))
    counts = described.withColumn("type", F.array_join(words, " ")).where("type != ''").groupBy("city", "type", "year").agg(F.sum("n").alias("n")).checkpoint()

    def words_of(city: str, name: str) -> DataFrame:
        types = counts.where(c("city") == city).select(c("type").alias(name)).distinct()
        return types.select(name, F.explode(F.split(name, " ")).alias("word"), F.size(F.split(name, " ")).alias(f"{name}_words"))

    shared = words_of("Los Angeles", "type").join(words_of("Austin", "other"), "word").groupBy("type", "other", "type_words", "other_words").count()
    likeness = c("count") / (c("type_words") + c("other_words") - c("count"))
    best = shared.where(likeness >= MIN_LIKENESS).groupBy("type").agg(F.min(F.struct((-likeness).alias("rank"), "other"))["other"].alias("match"))
    named = counts.join(best.withColumn("city", F.lit("Los Angeles")), ["city", "type"], "left")

    def incidents(city: str) -> Column:
        return F.sum(F.when(c("city") == city, c("n")).otherwise(0))

    return named.groupBy(F.coalesce("match", "type").alias("crime_type"), "year").agg(
        incidents("Austin").alias("austin_incidents"), incidents("Los Angeles").alias("la_incidents")
    )
