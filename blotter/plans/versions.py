"""Version jobs: latest report version, key-based upsert into a table, snapshot differences."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import versions
from blotter.plans.layers import NORMALIZED_AUSTIN_SQL, NORMALIZED_LA_SQL
from blotter.plans.model import IncidentModel
from blotter.session import run_dir, scratch_database
from blotter.sources.sinks import replace_partitions

UPSERT_COLUMNS = ["report_datetime", "crime_code", "clearance_status", "clearance_date"]


def latest_report_version(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each Austin report number, with its version count."""
    latest = versions.latest_versions(IncidentModel.at(spark, root).normalized_austin())
    return latest.select("incident_num", *UPSERT_COLUMNS, "versions")


def upsert_table(
    spark: SparkSession, table: str, batch: DataFrame, key: str, columns: list[str], location_root: str, buckets: int = 64
) -> DataFrame:
    """Merge ``batch`` (one row per key) into catalog table ``table`` by ``key``; return the new contents.

    Matched keys take the batch's values and unmatched keys of both sides
    stay. ``source`` tells the batch's rows ('incoming') from the others
    ('existing'). Applying the same batch twice gives the same rows.

    The table has a partition for each bucket of keys. A merge reads and
    rewrites only those that the batch has keys of, in a new folder under
    ``location_root``, and then points the partitions at it, so a merge that
    fails is simply run again. ``buckets`` is fixed once the table exists.
    """
    merge = uuid.uuid4().hex[:12]
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    incoming = batch.select(key, *columns, F.lit(merge).alias("merge"), bucket.alias("bucket")).persist(StorageLevel.MEMORY_AND_DISK)
    touched = sorted(r[0] for r in incoming.select("bucket").distinct().collect())
    merged = incoming
    if spark.catalog.tableExists(table):
        stored = spark.table(table).where(F.col("bucket").isin(touched))
        merged = stored.join(incoming, key, "left_anti").unionByName(incoming)
    replace_partitions(merged, table, "bucket", touched, f"{location_root.rstrip('/')}/merge-{merge}")
    incoming.unpersist()
    source = F.when(F.col("merge") == merge, "incoming").otherwise("existing")
    return spark.table(table).select(key, *columns, source.alias("source"))


def upsert_austin_snapshot(spark: SparkSession, root: str, cutoff: str = "2023-04-01") -> DataFrame:
    """Split Austin reports at ``cutoff`` into an existing table and an incoming batch, and merge them.

    Rows with NULL report date or report number are left out; each side
    keeps the latest version of each number.
    """
    rows = IncidentModel.at(spark, root).normalized_austin().where(
        F.col("report_date").isNotNull() & F.col("incident_num").isNotNull()
    )
    boundary = F.lit(cutoff).cast("date")
    existing = versions.latest_versions(rows.where(F.col("report_date") <= boundary)).drop("versions")
    incoming = versions.latest_versions(rows.where(F.col("report_date") > boundary)).drop("versions")
    table = f"{scratch_database(spark, 'upsert')}.austin_reports_current"
    location = run_dir(spark, "upsert_versions")
    upsert_table(spark, table, existing, "incident_num", UPSERT_COLUMNS, location)
    return upsert_table(spark, table, incoming, "incident_num", UPSERT_COLUMNS, location)


def snapshot_diff(spark: SparkSession, root: str, cutoff: str = "2024-06-30") -> DataFrame:
    """Compare an older snapshot of LA reports (reported by ``cutoff`` or undated) with all reports."""
    rows = IncidentModel.at(spark, root).normalized_la()
    old = rows.where(F.col("report_date").isNull() | (F.col("report_date") <= F.lit(cutoff).cast("date")))
    return versions.snapshot_diff(old, rows)


# Expected-result SQL over the input tables, as DuckDB reads them.

_LATEST_ORDER = (
    "report_datetime DESC NULLS LAST, clearance_status DESC NULLS LAST, "
    "crime_code DESC NULLS LAST, clearance_date DESC NULLS LAST"
)

LATEST_REPORT_VERSION_SQL = f"""
WITH r AS (
  SELECT incident_num, report_datetime, crime_code, clearance_status, clearance_date,
         row_number() OVER (PARTITION BY incident_num ORDER BY {_LATEST_ORDER}) AS pick,
         COUNT(*) OVER (PARTITION BY incident_num) AS versions
  FROM ({NORMALIZED_AUSTIN_SQL}) a WHERE incident_num IS NOT NULL)
SELECT incident_num, report_datetime, crime_code, clearance_status, clearance_date, versions FROM r WHERE pick = 1
"""

LATEST_VERSION_COLUMNS_SQL = f"""
SELECT incident_num, report_datetime, clearance_status, crime_code, clearance_date FROM ({LATEST_REPORT_VERSION_SQL}) v
"""

UPSERT_AUSTIN_SNAPSHOT_SQL = f"""
WITH a AS (SELECT * FROM ({NORMALIZED_AUSTIN_SQL}) n WHERE report_date IS NOT NULL AND incident_num IS NOT NULL),
sides AS (
  SELECT *, CASE WHEN report_date <= DATE '2023-04-01' THEN 'existing' ELSE 'incoming' END AS source FROM a),
latest AS (
  SELECT incident_num, report_datetime, crime_code, clearance_status, clearance_date, source,
         row_number() OVER (PARTITION BY incident_num, source ORDER BY {_LATEST_ORDER}) AS pick
  FROM sides),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY incident_num ORDER BY source DESC) AS side_pick
  FROM latest WHERE pick = 1)
SELECT incident_num, report_datetime, crime_code, clearance_status, clearance_date, source FROM ranked WHERE side_pick = 1
"""

SNAPSHOT_DIFF_SQL = f"""
WITH n AS ({NORMALIZED_LA_SQL}),
o AS (SELECT DISTINCT * FROM n WHERE report_date IS NULL OR report_date <= DATE '2024-06-30'),
a AS (SELECT DISTINCT * FROM n),
oc AS (SELECT incident_num, COUNT(*) AS k FROM o GROUP BY 1),
ac AS (SELECT incident_num, COUNT(*) AS k FROM a GROUP BY 1),
d AS (
  SELECT incident_num FROM (SELECT * FROM a EXCEPT SELECT * FROM o) x
  UNION
  SELECT incident_num FROM (SELECT * FROM o EXCEPT SELECT * FROM a) y)
SELECT d.incident_num,
       CASE WHEN oc.k IS NULL THEN 'added' WHEN ac.k IS NULL THEN 'removed' ELSE 'changed' END AS change,
       COALESCE(oc.k, 0) AS old_versions, COALESCE(ac.k, 0) AS new_versions
FROM d LEFT JOIN oc ON oc.incident_num = d.incident_num LEFT JOIN ac ON ac.incident_num = d.incident_num
"""
