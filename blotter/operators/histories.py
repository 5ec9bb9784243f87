"""Reports over time: how long cases stay open, and what was known of a report on any past day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.versions import VERSION_ORDER

c = F.col

CLEARED = ("Arrested", "Exception")
STATE = ("crime_date", "crime_code", "status")


def clearance_curve(reports: DataFrame, as_of: dt.date | str = "2023-04-01") -> DataFrame:
    """Per offense, the share of reports cleared within so many days, as known on ``as_of``.

    Open cases count for as long as they have been followed (the
    product-limit estimate): leaving them out would make clearance look
    quicker and more common than it is. ``reports`` are staged Austin rows;
    a report counts once, in its latest version up to ``as_of``.

    Rows: ``crime_code``, ``days`` (with at least one report cleared after
    exactly so many), ``at_risk`` (reports cleared or followed for at least
    so long), ``cleared`` and ``cleared_share``.
    """
    day = F.lit(as_of).cast("date")
    version = F.max(F.struct(*VERSION_ORDER, "crime_date")).alias("v")
    latest = reports.where(c("incident_num").isNotNull() & (c("report_date") <= day)).groupBy("incident_num").agg(version).select("v.*")
    known = latest.where(c("crime_date") <= day).select(
        "crime_code",
        F.datediff(day, "crime_date").alias("followed"),
        F.coalesce(c("clearance_status").isin(*CLEARED), F.lit(False)).alias("is_cleared"),
        F.datediff("clearance_date", "crime_date").alias("took"),
    )
    # A clearance that was not known yet on that day leaves the case open.
    ends = F.when(c("is_cleared") & (c("took") <= c("followed")), c("took")).otherwise(c("followed"))
    usable = known.where(~c("is_cleared") | (c("took") >= 0))
    by_day = usable.groupBy("crime_code", ends.alias("days")).agg(
        F.count(F.lit(1)).alias("ended"), F.count_if(c("is_cleared") & (c("took") <= c("followed"))).alias("cleared")
    )
    # At most one row per offense and day is left here, however many reports there are.
    code = Window.partitionBy("crime_code")
    counted = by_day.withColumn("at_risk", F.sum("ended").over(code.orderBy(c("days").desc()))).where("cleared > 0")
    left_open = F.product(1 - c("cleared") / c("at_risk")).over(code.orderBy("days"))
    return counted.select("crime_code", "days", "at_risk", "cleared", (1 - left_open).alias("cleared_share"))


def report_history(austin: DataFrame, la: DataFrame) -> DataFrame:
    """Every state of each report with the days it held: ``valid_from`` up to, not including, ``valid_to``.

    ``austin`` and ``la`` are staged rows. A state is crime date, crime code
    and status. Of several versions reported on a day the latest counts, ties
    going to greater values. The state that still holds has no ``valid_to``.
    """
    columns = ["incident_num", "report_date"]
    timed = austin.select(F.lit("Austin").alias("city"), *columns, "report_datetime", c("clearance_status").alias("status"), "crime_code", "crime_date")
    untimed = la.select(
        F.lit("Los Angeles").alias("city"), *columns, F.lit(None).cast("timestamp_ntz").alias("report_datetime"), c("status_description").alias("status"), "crime_code", "crime_date"
    )
    state = F.max(F.struct("report_datetime", "status", "crime_code", "crime_date")).alias("v")
    daily = timed.unionByName(untimed).dropna(subset=columns).groupBy("city", *columns).agg(state)
    states = daily.select("city", "incident_num", c("report_date").alias("valid_from"), F.struct(*[c(f"v.{n}").alias(n) for n in STATE]).alias("state"))
    # One row per report and day is left here.
    report = Window.partitionBy("city", "incident_num").orderBy("valid_from")
    changed = states.withColumn("before", F.lag("state").over(report)).where(~c("state").eqNullSafe(c("before")))
    return changed.select("city", "incident_num", "valid_from", F.lead("valid_from").over(report).alias("valid_to"), "state.*")


def reports_on(history: DataFrame, day: dt.date | str) -> DataFrame:
    """The reports as they were known at the end of ``day``, each once."""
    at = F.lit(day).cast("date")
    return history.where((c("valid_from") <= at) & (c("valid_to").isNull() | (c("valid_to") > at))).drop("valid_from", "valid_to")
