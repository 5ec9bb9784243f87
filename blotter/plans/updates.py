"""Daily update: merge downloaded reports into the stored ones and correct the dashboard's monthly counts.

Two catalog tables hold the state. The report table has one row per report,
in buckets by report number; the count table has one partition per month. An
update reads and rewrites only the buckets and months that it changes, so its
cost follows the size of the download, not that of the history.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import clearance_sql, month_start
from blotter.operators.versions import VERSION_ORDER
from blotter.plans.layers import NORMALIZED_AUSTIN_SQL
from blotter.plans.model import IncidentModel
from blotter.plans.sources_jobs import JSON_COLUMNS_SQL, VALID_PAGES_SQL
from blotter.session import run_dir, scratch_database
from blotter.sources import api_pages
from blotter.sources.feeds import IncidentSources
from blotter.sources.sinks import replace_partitions

c = F.col

# The greatest of a report's versions counts. Published ones were never fetched, so any downloaded one is greater.
FETCHED = ("fetched_at", "page_id", "position")
ORDER = (*FETCHED, *VERSION_ORDER, "crime_date", "zip_code")
GROUP = ("crime_month", "area_code", "clearance_status")


def published_versions(normalized: DataFrame) -> DataFrame:
    """Normalized Austin rows as versions to merge."""
    never = [F.lit(None).cast(kind).alias(name) for name, kind in zip(FETCHED, ("timestamp_ntz", "long", "int"))]
    return normalized.select("incident_num", *never, *ORDER[len(FETCHED) :])


def downloaded_versions(pages: DataFrame) -> DataFrame:
    """The records of all valid API pages as versions to merge."""
    return api_pages.all_records_as_feed(pages).selectExpr(
        "Incident_Number AS incident_num", "CAST(fetched_at AS TIMESTAMP_NTZ) AS fetched_at", "page_id", "position",
        "Report_Date_Time AS report_datetime", f"{clearance_sql('Clearance_Status')} AS clearance_status", "Highest_Offense_Code AS crime_code",
        "Clearance_Date AS clearance_date", "Occurred_Date AS crime_date", "Zip_Code AS zip_code",
    )


def _group(version: str) -> Column:
    """Where a version counts on the dashboard; NULL if it has no crime date."""
    date = c(f"{version}.crime_date")
    return F.when(date.isNotNull(), F.struct(month_start(date).alias("crime_month"), c(f"{version}.zip_code").cast("long").alias("area_code"), c(f"{version}.clearance_status")))


@dataclass(frozen=True)
class ReportStore:
    """The stored reports and their monthly counts: two catalog tables with their files below ``location``."""

    spark: SparkSession
    reports: str
    counts: str
    location: str
    buckets: int = 64

    def merge(self, versions: DataFrame) -> None:
        """Merge versions of reports (``incident_num`` and the columns of ``ORDER``) and correct the counts.

        The result doesn't depend on the order of merges, and merging a batch
        again changes nothing. Counts are repointed before reports: an update
        that stops midway finds the same changes when it is run again.
        """
        bucket = F.pmod(F.xxhash64("incident_num"), F.lit(self.buckets)).cast("int")
        incoming = versions.where(c("incident_num").isNotNull()).groupBy("incident_num").agg(F.max(F.struct(*ORDER)).alias("new"))
        incoming = incoming.withColumn("bucket", bucket).persist(StorageLevel.MEMORY_AND_DISK)
        touched = sorted(r[0] for r in incoming.select("bucket").distinct().collect())
        stored = self._stored(incoming)
        old = stored.where(c("bucket").isin(touched)).select("incident_num", "bucket", F.struct(*ORDER).alias("old"))
        joined = old.join(incoming, ["incident_num", "bucket"], "full_outer")
        merged = joined.select("incident_num", "bucket", "old", F.greatest("old", "new").alias("now")).persist(StorageLevel.MEMORY_AND_DISK)
        moved = merged.select(_group("old").alias("a"), _group("now").alias("b")).where(~c("a").eqNullSafe(c("b")))
        months = [r[0] for r in moved.select(F.explode(F.array("a.crime_month", "b.crime_month")).alias("m")).where("m IS NOT NULL").distinct().collect()]
        current = merged.select("incident_num", "now.*", "bucket")
        if months:
            self._count(current.unionByName(stored.where(~c("bucket").isin(touched))), sorted(months))
        if touched:
            replace_partitions(current, self.reports, "bucket", touched, self._fresh("reports"))
        merged.unpersist()
        incoming.unpersist()

    def _fresh(self, name: str) -> str:
        return f"{self.location}/{name}-{uuid.uuid4().hex[:12]}"

    def _stored(self, like: DataFrame) -> DataFrame:
        if self.spark.catalog.tableExists(self.reports):
            return self.spark.table(self.reports)
        return like.select("incident_num", "new.*", "bucket").limit(0)

    def _count(self, reports: DataFrame, months: list) -> None:
        """Count the reports of these months anew."""
        month = month_start(c("crime_date"))
        first, last = (F.lit(m).cast("date") for m in (months[0], months[-1]))
        # The range lets the files' statistics rule out what is older.
        dated = reports.where((c("crime_date") >= first) & (c("crime_date") < F.add_months(last, 1)) & month.isin(months))
        groups = dated.groupBy(c("zip_code").cast("long").alias("area_code"), "clearance_status", month.alias("crime_month"))
        counted = groups.agg(F.count(F.lit(1)).alias("reports")).select("area_code", "clearance_status", "reports", "crime_month")
        replace_partitions(counted, self.counts, "crime_month", months, self._fresh("counts"))

    def monthly_counts(self) -> DataFrame:
        """Reports per month, area and clearance status."""
        return self.spark.table(self.counts).select(*GROUP, "reports")


def update_from_pages(store: ReportStore, pages: DataFrame, quarantine: str) -> None:
    """Merge newly downloaded API pages; those with broken bodies are added to the table ``quarantine``."""
    api_pages.invalid_pages(pages).write.mode("append").saveAsTable(quarantine)
    store.merge(downloaded_versions(pages))


def daily_update(spark: SparkSession, root: str) -> DataFrame:
    """Monthly Austin counts after the published reports were corrected by all downloaded pages."""
    database = scratch_database(spark, "daily_update")
    store = ReportStore(spark, f"{database}.reports", f"{database}.monthly_counts", run_dir(spark, "daily_update"))
    store.merge(published_versions(IncidentModel.at(spark, root).normalized_austin()))
    update_from_pages(store, IncidentSources(spark, root).api_pages(), f"{database}.quarantined_pages")
    return store.monthly_counts()


# Expected-result SQL over the input tables, as DuckDB reads them.

DAILY_UPDATE_SQL = f"""
WITH valid AS ({VALID_PAGES_SQL}
), records AS (
  SELECT page_id, fetched_at, unnest(CAST(body AS JSON[])) AS r, generate_subscripts(CAST(body AS JSON[]), 1) AS position FROM valid
), downloaded AS (SELECT page_id, fetched_at, position, {JSON_COLUMNS_SQL} FROM records
), versions AS (
  SELECT Incident_Number AS incident_num, fetched_at, page_id, position, Report_Date_Time AS report_datetime,
         CASE Clearance_Status WHEN 'C' THEN 'Arrested' WHEN 'O' THEN 'Exception' WHEN 'N' THEN 'Not cleared' END AS clearance_status,
         Highest_Offense_Code AS crime_code, Clearance_Date AS clearance_date, Occurred_Date AS crime_date, Zip_Code AS zip_code
  FROM downloaded
  UNION ALL
  SELECT incident_num, NULL, NULL, NULL, report_datetime, clearance_status, crime_code, clearance_date, crime_date, zip_code
  FROM ({NORMALIZED_AUSTIN_SQL}) a
), winners AS (
  SELECT * FROM versions WHERE incident_num IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY incident_num ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in ORDER)}) = 1
)
SELECT CAST(date_trunc('month', crime_date) AS DATE) AS crime_month, CAST(zip_code AS BIGINT) AS area_code, clearance_status, COUNT(*) AS reports
FROM winners WHERE crime_date IS NOT NULL GROUP BY ALL
"""
