"""Quality jobs over a folder of input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import quality
from blotter.plans.layers import (
    FACT_INCIDENTS_SQL,
    NORMALIZED_AUSTIN_SQL,
    NORMALIZED_LA_SQL,
    NORMALIZED_SD_SQL,
    STAGED_AUSTIN_SQL,
    STAGED_LA_SQL,
    STAGED_SD_SQL,
)
from blotter.plans.model import IncidentModel
from blotter.session import scratch_database
from blotter.sources.feeds import AUSTIN, FILE_NAME, LOS_ANGELES, SAN_DIEGO, IncidentSources

STAGED_MODELS = ("stage_austin", "stage_la", "stage_sd")


def _staged(model: IncidentModel) -> dict[str, DataFrame]:
    return {
        "stage_austin": model.staged_austin(),
        "stage_la": model.staged_la(),
        "stage_sd": model.staged_sd(),
    }


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated incident numbers in each staging view, one row per repeated key."""
    parts = [
        quality.duplicate_keys(df).select(F.lit(name).alias("model"), "incident_num", "occurrences")
        for name, df in _staged(IncidentModel.at(spark, root)).items()
    ]
    return reduce(DataFrame.unionByName, parts)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a NULL incident number in each staging view; always three rows."""
    parts = [
        quality.null_key_rows(df).select(F.lit(name).alias("model"), "null_rows")
        for name, df in _staged(IncidentModel.at(spark, root)).items()
    ]
    return reduce(DataFrame.unionByName, parts)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The six warn-only key checks on the staging views."""
    return quality.quality_report(_staged(IncidentModel.at(spark, root)))


def check_freshness(spark: SparkSession, root: str, as_of: str = "2025-01-01 00:00:00", max_age_hours: float = 6.0) -> DataFrame:
    """Whether each city's newest loaded record is older than ``max_age_hours`` at ``as_of``."""
    model = IncidentModel.at(spark, root)
    newest = {
        "Austin": model.normalized_austin().select("report_datetime"),
        "Los Angeles": model.normalized_la().select(F.col("report_date").cast("timestamp_ntz")),
        "San Diego": model.normalized_sd().select("crime_datetime"),
    }
    return quality.freshness(newest, as_of, max_age_hours)


def parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine raw values that fail to parse; the failures are written to a table and read back.

    The normalized rows themselves keep NULL in place of these values.
    """
    sources = IncidentSources(spark, root)
    failures = reduce(
        DataFrame.unionByName,
        [
            quality.parse_failures_austin(sources.austin()),
            quality.parse_failures_la(sources.la()),
            quality.parse_failures_sd(sources.sd()),
        ],
    )
    table = f"{scratch_database(spark, 'quarantine')}.parse_failures"
    failures.write.mode("overwrite").saveAsTable(table)
    return spark.table(table)


def unknown_codes(spark: SparkSession, root: str) -> DataFrame:
    sources = IncidentSources(spark, root)
    return quality.unknown_codes(sources.austin(), sources.la(), sources.sd())


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs and exact distinct values of every raw feed column."""
    sources = IncidentSources(spark, root)
    parts = [
        quality.column_profile(sources.austin(), "austin_reports"),
        quality.column_profile(sources.la(), "la_reports"),
        quality.column_profile(sources.sd(), "sd_calls"),
    ]
    return reduce(DataFrame.unionByName, parts)


def lookup_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    sources = IncidentSources(spark, root)
    return quality.lookup_duplicate_keys(
        {
            "beats": (sources.beats(), "beat", "neighborhood"),
            "call_types": (sources.call_types(), "call_type", "description"),
            "dispositions": (sources.dispositions(), "dispo_code", "description"),
        }
    )


def sd_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    return quality.id_collisions(IncidentSources(spark, root).sd())


def cross_city_id_overlap(spark: SparkSession, root: str) -> DataFrame:
    return quality.cross_city_ids(IncidentModel.at(spark, root).fact_incidents())


def sd_unmatched_calls(spark: SparkSession, root: str) -> DataFrame:
    """San Diego calls that the fact's inner lookup joins drop, with the lookups they miss."""
    sources = IncidentSources(spark, root)
    calls = sources.sd().selectExpr(
        "incident_num", "call_type", "disposition", "CAST(TRY_CAST(beat AS INT) AS BIGINT) AS beat"
    )
    model = IncidentModel(sources)
    return quality.unmatched_calls(calls, model.dim_call_types(), model.dim_dispositions(), model.dim_areas())


# Expected-result SQL over the input tables, as DuckDB reads them.

_STAGED = {
    "stage_austin": f"({STAGED_AUSTIN_SQL})",
    "stage_la": f"({STAGED_LA_SQL})",
    "stage_sd": f"({STAGED_SD_SQL})",
}

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS model, incident_num, COUNT(*) AS occurrences FROM {sql} s "
    "WHERE incident_num IS NOT NULL GROUP BY incident_num HAVING COUNT(*) > 1"
    for m, sql in _STAGED.items()
)

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS model, COUNT(*) FILTER (WHERE incident_num IS NULL) AS null_rows FROM {sql} s"
    for m, sql in _STAGED.items()
)

QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"""
SELECT '{m}' AS model, 'unique' AS "check", 'incident_num' AS "column", COUNT(*) AS failures, 'warn' AS severity,
       CASE WHEN COUNT(*) = 0 THEN 'pass' ELSE 'warn' END AS status
FROM (SELECT incident_num FROM {sql} s WHERE incident_num IS NOT NULL GROUP BY incident_num HAVING COUNT(*) > 1) d
UNION ALL
SELECT '{m}', 'not_null', 'incident_num', COUNT(*) FILTER (WHERE incident_num IS NULL), 'warn',
       CASE WHEN COUNT(*) FILTER (WHERE incident_num IS NULL) = 0 THEN 'pass' ELSE 'warn' END
FROM {sql} s2
"""
    for m, sql in _STAGED.items()
)

UNKNOWN_CODES_SQL = """
SELECT 'Austin' AS city, 'Clearance_Status' AS field, Clearance_Status AS raw_value, COUNT(*) AS rows
FROM austin_reports WHERE Clearance_Status IS NOT NULL AND Clearance_Status NOT IN ('C', 'O', 'N') GROUP BY 3
UNION ALL
SELECT 'Los Angeles', 'Vict_Sex', Vict_Sex, COUNT(*) FROM la_reports
WHERE Vict_Sex IS NOT NULL AND Vict_Sex NOT IN ('F', 'M', 'X') GROUP BY 3
UNION ALL
SELECT 'Los Angeles', 'Vict_Descent', Vict_Descent, COUNT(*) FROM la_reports
WHERE Vict_Descent IS NOT NULL
  AND Vict_Descent NOT IN ('A','B','C','D','F','G','H','I','J','K','L','O','P','S','U','V','W','X','Z') GROUP BY 3
UNION ALL
SELECT 'San Diego', 'priority', CAST(TRY_CAST(trunc(priority) AS INTEGER) AS VARCHAR), COUNT(*) FROM sd_calls
WHERE TRY_CAST(trunc(priority) AS INTEGER) IS NOT NULL AND TRY_CAST(trunc(priority) AS INTEGER) NOT IN (0, 1, 2, 3, 4, 9)
GROUP BY 3
"""

LOOKUP_DUPLICATE_KEYS_SQL = """
SELECT 'beats' AS lookup, CAST(beat AS VARCHAR) AS key, COUNT(*) AS copies, COUNT(DISTINCT neighborhood) AS descriptions
FROM beat_codes GROUP BY beat HAVING COUNT(*) > 1
UNION ALL
SELECT 'call_types', call_type, COUNT(*), COUNT(DISTINCT description) FROM call_type_codes
GROUP BY call_type HAVING COUNT(*) > 1
UNION ALL
SELECT 'dispositions', dispo_code, COUNT(*), COUNT(DISTINCT description) FROM dispo_codes
GROUP BY dispo_code HAVING COUNT(*) > 1
"""

SD_ID_COLLISIONS_SQL = """
WITH ids AS (
  SELECT CASE WHEN regexp_full_match(substr(incident_num, 2), '[0-9]+') THEN TRY_CAST(substr(incident_num, 2) AS BIGINT) END AS n,
         incident_num AS raw_id
  FROM sd_calls)
SELECT n AS incident_num, list_sort(list(DISTINCT raw_id)) AS raw_ids, COUNT(*) AS rows
FROM ids WHERE n IS NOT NULL GROUP BY n HAVING COUNT(DISTINCT raw_id) >= 2
"""

CROSS_CITY_ID_OVERLAP_SQL = f"""
SELECT incident_num, list_sort(list(DISTINCT city)) AS cities, COUNT(*) AS rows
FROM ({FACT_INCIDENTS_SQL}) f WHERE incident_num IS NOT NULL
GROUP BY incident_num HAVING COUNT(DISTINCT city) >= 2
"""

SD_UNMATCHED_CALLS_SQL = """
WITH c AS (
  SELECT incident_num, call_type, disposition, CAST(TRY_CAST(trunc(beat) AS INTEGER) AS BIGINT) AS beat,
         call_type IN (SELECT call_type FROM call_type_codes) AS has_type,
         disposition IN (SELECT dispo_code FROM dispo_codes) AS has_dispo,
         CAST(TRY_CAST(trunc(beat) AS INTEGER) AS BIGINT) IN (SELECT beat FROM beat_codes) AS has_beat
  FROM sd_calls),
m AS (
  SELECT incident_num, call_type, disposition, beat,
         concat_ws(',', CASE WHEN has_type IS NOT TRUE THEN 'call_type' END,
                        CASE WHEN has_dispo IS NOT TRUE THEN 'disposition' END,
                        CASE WHEN has_beat IS NOT TRUE THEN 'beat' END) AS missing
  FROM c)
SELECT * FROM m WHERE missing <> ''
"""

CHECK_FRESHNESS_SQL = f"""
WITH n AS (
  SELECT 'Austin' AS city, max(report_datetime) AS newest FROM ({NORMALIZED_AUSTIN_SQL}) a
  UNION ALL SELECT 'Los Angeles', CAST(max(report_date) AS TIMESTAMP) FROM ({NORMALIZED_LA_SQL}) l
  UNION ALL SELECT 'San Diego', max(crime_datetime) FROM ({NORMALIZED_SD_SQL}) s)
SELECT city, newest, newest IS NULL OR newest < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 6 HOUR AS is_stale FROM n
"""


def _column_profile_sql(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, COUNT(*) AS rows, "
        f"COUNT(*) - COUNT({name}) AS nulls, COUNT(DISTINCT {name}) AS distinct_values FROM {table}"
        for name in columns
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _column_profile_sql(spec.table, spec.schema.names + ([FILE_NAME] if spec.tracks_file else []))
    for spec in (AUSTIN, LOS_ANGELES, SAN_DIEGO)
)

_TS12 = "'[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)'"
_MDY = "'[0-9]{2}/[0-9]{2}/[0-9]{4}'"


def _bad_ts12(c: str) -> str:
    return f"{c} IS NOT NULL AND (NOT regexp_full_match({c}, {_TS12}) OR try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') IS NULL)"


def _bad_mdy(c: str) -> str:
    return f"{c} IS NOT NULL AND (NOT regexp_full_match({c}, {_MDY}) OR try_strptime({c}, '%m/%d/%Y') IS NULL)"


PARSE_FAILURES_SQL = (
    " UNION ALL ".join(
        f"SELECT 'Austin' AS city, '{field}' AS field, CAST(Incident_Number AS VARCHAR) AS record_key, "
        f"{field} AS raw_value FROM austin_reports WHERE {bad(field)}"
        for field, bad in (
            ("Occurred_Date_Time", _bad_ts12),
            ("Occurred_Date", _bad_mdy),
            ("Report_Date_Time", _bad_ts12),
            ("Report_Date", _bad_mdy),
            ("Clearance_Date", _bad_mdy),
        )
    )
    + " UNION ALL "
    + " UNION ALL ".join(
        f"SELECT 'Los Angeles', '{field}', CAST(DR_NO AS VARCHAR), {field} FROM la_reports WHERE {_bad_ts12(field)}"
        for field in ("DATE_OCC", "Date_Rptd")
    )
    + f"""
UNION ALL
SELECT 'Los Angeles', 'TIME_OCC', CAST(incident_num AS VARCHAR), TIME_OCC
FROM (SELECT n.*, r.TIME_OCC FROM ({NORMALIZED_LA_SQL}) n POSITIONAL JOIN la_reports r) x
WHERE TIME_OCC IS NOT NULL AND crime_date IS NOT NULL AND crime_datetime IS NULL
UNION ALL
SELECT 'San Diego', 'incident_num', incident_num, incident_num FROM sd_calls
WHERE incident_num IS NOT NULL
  AND (NOT regexp_full_match(substr(incident_num, 2), '[0-9]+') OR TRY_CAST(substr(incident_num, 2) AS BIGINT) IS NULL)
"""
)
