"""City-level reports over normalized or staged rows.

Each report is one or two aggregations; shares are taken with window sums
over the already aggregated (small) tables, never over raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import clean_spaces_sql
from blotter.operators.joins import broadcast_if_small
from blotter.operators.ranking import top_k

c = F.col


def clearance_rates(staged_austin: DataFrame) -> DataFrame:
    """Yearly clearance outcome counts and the share cleared by arrest or exception."""
    status = c("clearance_status")
    yearly = (
        staged_austin.where(c("crime_date").isNotNull())
        .groupBy(F.year("crime_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count_if(status == "Arrested").alias("arrested"),
            F.count_if(status == "Exception").alias("exception"),
            F.count_if(status == "Not cleared").alias("not_cleared"),
            F.count_if(status.isNull()).alias("unknown"),
        )
    )
    return yearly.withColumn("clearance_rate", (c("arrested") + c("exception")) / c("reports"))


def clearance_by_category(staged_austin: DataFrame) -> DataFrame:
    """Clearance outcomes per offense category and year: which kinds of offense get solved.

    Rows with NULL crime date are skipped; a NULL category is its own group.
    ``cleared`` counts arrests and exceptions; ``clearance_rate`` divides it
    by all reports of the group, unknown outcomes included.
    """
    status = c("clearance_status")
    groups = (
        staged_austin.where(c("crime_date").isNotNull())
        .groupBy(F.year("crime_date").alias("year"), "category_description")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count_if(status.isin("Arrested", "Exception")).alias("cleared"),
            F.count_if(status == "Not cleared").alias("not_cleared"),
            F.count_if(status.isNull()).alias("unknown"),
        )
    )
    return groups.withColumn("clearance_rate", c("cleared") / c("reports"))


def family_violence_share(normalized_austin: DataFrame) -> DataFrame:
    """Share of the first city's reports flagged as family violence, per year of crime date.

    ``flagged`` counts 'Y'; ``unflagged`` counts 'N'; other values and NULL
    count only in ``reports``.
    """
    fv = c("family_violence")
    yearly = (
        normalized_austin.where(c("crime_date").isNotNull())
        .groupBy(F.year("crime_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("reports"), F.count_if(fv == "Y").alias("flagged"), F.count_if(fv == "N").alias("unflagged"))
    )
    return yearly.withColumn("flagged_share", c("flagged") / c("reports"))


def part_mix(normalized_la: DataFrame) -> DataFrame:
    """Los Angeles reports per year of crime date and crime part (1 serious, 2 other), with the year's share."""
    groups = (
        normalized_la.where(c("crime_date").isNotNull())
        .groupBy(F.year("crime_date").alias("year"), "part_1_2")
        .agg(F.count(F.lit(1)).alias("reports"))
    )
    return groups.withColumn("share", c("reports") / F.sum("reports").over(Window.partitionBy("year")))


def clearance_time_quantiles(staged_austin: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days to clearance per year.

    ``percentile_approx`` keeps a mergeable sketch per task, so memory stays
    bounded however many reports a year holds; its rank error is
    ``1 / accuracy`` of the rows.
    """
    cleared = staged_austin.where(
        c("clearance_status").isin("Arrested", "Exception")
        & c("crime_date").isNotNull()
        & c("clearance_date").isNotNull()
        & (c("clearance_date") >= c("crime_date"))
    ).select(F.year("crime_date").alias("year"), F.datediff("clearance_date", "crime_date").alias("days"))
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    per_year = cleared.groupBy("year").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return per_year.select(
        "year",
        "rows",
        c("q")[0].cast("int").alias("p50"),
        c("q")[1].cast("int").alias("p90"),
        c("q")[2].cast("int").alias("p99"),
    )


def _city_dates(parts: dict[str, DataFrame]) -> DataFrame:
    frames = [
        df.where(c("crime_date").isNotNull() & c("report_date").isNotNull()).select(
            F.lit(city).alias("city"), "crime_date", "report_date"
        )
        for city, df in parts.items()
    ]
    return reduce(DataFrame.unionByName, frames)


def report_delay_stats(parts: dict[str, DataFrame]) -> DataFrame:
    """Days from occurrence to report per city: counts, mean, exact p50 and p90, maximum.

    The percentiles are exact: delays are counted per distinct value (a few
    thousand at most), then a running total over those counts finds the
    smallest delay covering 50 % and 90 % of the rows.
    """
    delays = _city_dates(parts).select("city", F.datediff("report_date", "crime_date").alias("delay"))
    per_delay = delays.groupBy("city", "delay").agg(F.count(F.lit(1)).alias("n"))
    w_city = Window.partitionBy("city")
    running = per_delay.select(
        "city",
        "delay",
        "n",
        F.sum("n").over(w_city.orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("n").over(w_city).alias("total"),
    )
    return running.groupBy("city").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(c("delay") < 0, c("n")).otherwise(0)).alias("negative_rows"),
        (F.sum(c("delay") * c("n")) / F.sum("n")).alias("mean_days"),
        F.min(F.when(c("cum") >= 0.5 * c("total"), c("delay"))).cast("int").alias("p50_days"),
        F.min(F.when(c("cum") >= 0.9 * c("total"), c("delay"))).cast("int").alias("p90_days"),
        F.max("delay").cast("int").alias("max_days"),
        F.sum(F.when(c("delay") > 365, c("n")).otherwise(0)).alias("over_365"),
    )


def late_reports(parts: dict[str, DataFrame], days: int = 30) -> DataFrame:
    """Per city and report month: rows, rows reported more than ``days`` after the offense, and their share."""
    rows = _city_dates(parts)
    monthly = rows.groupBy("city", F.trunc("report_date", "month").alias("report_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.datediff("report_date", "crime_date") > days).alias("late_rows"),
    )
    return monthly.withColumn("late_share", c("late_rows") / c("rows"))


def victim_profile(normalized_la: DataFrame) -> DataFrame:
    """Reports by decoded victim sex, descent and age band, with each group's share of all rows."""
    age = c("vict_age")
    band = (
        F.when(age.isNull() | (age <= 0), "unknown")
        .when(age < 18, "1-17")
        .when(age < 30, "18-29")
        .when(age < 45, "30-44")
        .when(age < 65, "45-64")
        .otherwise("65+")
    )
    groups = normalized_la.groupBy("vict_sex", "vict_descent", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("incidents")
    )
    # The grand total is a scalar subquery over the same aggregate (its shuffle is reused).
    total = groups.select(F.sum("incidents")).scalar()
    return groups.withColumn("share", c("incidents") / total)


def mocode_frequency(raw_la: DataFrame) -> DataFrame:
    """How many reports carry each modus operandi code, and their share of reports with any code.

    Each row contributes its distinct tokens plus one NULL marker when it
    has any token; the marker's count, read back as a scalar subquery over
    the same aggregate, is the denominator, so no separate pass or join is
    needed.
    """
    tokens = F.array_distinct(F.filter(F.split(F.coalesce(c("Mocodes"), F.lit("")), " +"), lambda t: t != ""))
    marked = F.when(F.size(tokens) > 0, F.concat(tokens, F.array(F.lit(None).cast("string"))))
    counts = raw_la.select(F.explode(marked).alias("mocode")).groupBy("mocode").agg(
        F.count(F.lit(1)).alias("reports"), F.max(c("mocode").isNotNull()).alias("is_code")
    )
    # Filters on the flag stay above the aggregate, so both readers share it.
    total = counts.where(~c("is_code")).select(F.max("reports")).scalar()
    return counts.where("is_code").select("mocode", "reports", (c("reports") / total).alias("share"))


def la_offense_codes(raw_la: DataFrame) -> DataFrame:
    """One row per report and filled offense-code slot (1 to 4)."""
    return raw_la.selectExpr(
        "DR_NO AS incident_num",
        "stack(4, 1, Crm_Cd_1, 2, Crm_Cd_2, 3, Crm_Cd_3, 4, Crm_Cd_4) AS (slot, crime_code)",
    ).where(c("crime_code").isNotNull())


def weapon_by_area(normalized_la: DataFrame) -> DataFrame:
    """Weapon use per area with each weapon's share of all the area's reports."""
    per_pair = normalized_la.groupBy("area_code", "weapon_used_code").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.min("area_name").alias("pair_area_name"),
        F.min("weapon_description").alias("weapon_description"),
    )
    area = Window.partitionBy("area_code")
    return per_pair.select(
        "area_code",
        "weapon_used_code",
        F.min("pair_area_name").over(area).alias("area_name"),
        "weapon_description",
        "incidents",
        (c("incidents") / F.sum("incidents").over(area)).alias("area_share"),
    ).where(c("weapon_used_code").isNotNull())


def priority_mix(staged_sd: DataFrame) -> DataFrame:
    """Calls per beat and priority label, with the share within the beat."""
    groups = staged_sd.groupBy("beat", "priority_description").agg(F.count(F.lit(1)).alias("calls"))
    return groups.withColumn("share", c("calls") / F.sum("calls").over(Window.partitionBy("beat")))


def disposition_mix(staged_sd: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Calls per year and disposition code with its description and share of the year.

    The lookup is joined after aggregating, so only one row per year and
    code meets it; its key is unique, so nothing is multiplied.
    """
    groups = staged_sd.groupBy(F.year("crime_date").alias("year"), "disposition").agg(F.count(F.lit(1)).alias("calls"))
    shares = groups.withColumn("share", c("calls") / F.sum("calls").over(Window.partitionBy("year")))
    lookup = dispositions.groupBy("dispo_code").agg(F.min("description").alias("description"))
    joined = shares.join(broadcast_if_small(lookup), shares["disposition"] == lookup["dispo_code"], "left")
    return joined.select("year", "disposition", "description", "calls", "share")


def grid_density(staged_la: DataFrame) -> DataFrame:
    """Incidents per 0.01-degree cell, coordinates rounded toward negative infinity."""
    located = staged_la.where(
        c("latitude").isNotNull() & c("longtitude").isNotNull() & ~((c("latitude") == 0) & (c("longtitude") == 0))
    )
    return located.groupBy(
        F.expr("CAST(FLOOR(latitude, 2) AS DECIMAL(10,2))").alias("cell_lat"),
        F.expr("CAST(FLOOR(longtitude, 2) AS DECIMAL(10,2))").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("incidents"))


SD_ADDRESS_SQL = clean_spaces_sql(
    "concat_ws(' ', CAST(address_number_primary AS STRING), address_dir_primary, address_road_primary, address_sfx_primary)"
)


def incident_addresses(austin: DataFrame, la: DataFrame, sd: DataFrame) -> DataFrame:
    """Cleaned address text and crime date of every normalized row of the three cities.

    Austin uses ``address``, Los Angeles ``location`` and San Diego its
    number, direction, road and suffix joined by spaces (NULL parts
    skipped). White space is trimmed and collapsed; empty text is NULL.
    """
    return reduce(
        DataFrame.unionByName,
        [
            austin.selectExpr("'Austin' AS city", f"{clean_spaces_sql('address')} AS address", "crime_date"),
            la.selectExpr("'Los Angeles' AS city", f"{clean_spaces_sql('location')} AS address", "crime_date"),
            sd.selectExpr("'San Diego' AS city", f"{SD_ADDRESS_SQL} AS address", "crime_date"),
        ],
    )


def top_addresses(addresses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` addresses with most rows per city; ties to the smaller text."""
    counts = (
        addresses.where(c("address").isNotNull()).groupBy("city", "address").agg(F.count(F.lit(1)).alias("incidents"))
    )
    ranked = top_k(counts, ["city"], [c("incidents").desc(), c("address").asc()], k, ["address"])
    return ranked.select("city", "address", "incidents", "rank")


def approx_distinct_addresses(addresses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct-address estimate per city and year of crime date.

    The sketch is a few kilobytes per group whatever the number of rows.
    """
    rows = addresses.where(c("address").isNotNull() & c("crime_date").isNotNull())
    return rows.groupBy("city", F.year("crime_date").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("address", rsd).alias("approx_addresses")
    )


def approx_top_addresses(addresses: DataFrame, share: float = 0.001, max_items: int = 16384) -> DataFrame:
    """Heavy-hitter addresses per city from a mergeable frequent-items sketch.

    Each task keeps a sketch of at most ``max_items`` counters; merged
    estimates are within about 3.5 / ``max_items`` of the city's total
    rows. Items estimated at or above three quarters of ``share`` are kept:
    with that error every address at ``share`` or more is reported and none
    below half of it.
    """
    limit = int(2 / share)
    per_city = (
        addresses.where(c("address").isNotNull())
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.expr(f"approx_top_k(address, {limit}, {max_items})").alias("top"),
        )
    )
    items = per_city.select("city", "total", F.inline("top"))
    return items.where(c("count") >= 0.75 * share * c("total")).select(
        "city", c("item").alias("address"), c("count").alias("estimated_incidents")
    )


def incremental_extract(parts: dict[str, DataFrame], cutoff) -> DataFrame:
    """Report rows reported strictly after ``cutoff`` (NULL report dates excluded)."""
    frames = [
        df.where(c("report_date") > F.lit(cutoff).cast("date")).select(
            F.lit(city).alias("city"),
            "incident_num",
            "report_date",
            "crime_date",
            c("crime_code").cast("string").alias("crime_code"),
        )
        for city, df in parts.items()
    ]
    return reduce(DataFrame.unionByName, frames)
