"""Jobs that return one layer of the pipeline: normalized, staged, dimensions and facts.

Each job takes the folder holding the input tables. The SQL constants
state the same layers in plain ANSI-style SQL over the input tables (as
DuckDB reads them); tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import normalize, staging
from blotter.plans.model import IncidentModel
from blotter.session import scratch_database
from blotter.sources.feeds import AUSTIN, LOS_ANGELES, SAN_DIEGO, FeedSpec, IncidentSources
from blotter.sources.sinks import write_clustered_table, write_table


def normalize_austin(spark: SparkSession, root: str) -> DataFrame:
    return IncidentModel.at(spark, root).normalized_austin()


def normalize_la(spark: SparkSession, root: str) -> DataFrame:
    return IncidentModel.at(spark, root).normalized_la()


def normalize_sd(spark: SparkSession, root: str) -> DataFrame:
    return IncidentModel.at(spark, root).normalized_sd()


def _published_view(spark: SparkSession, root: str, feed: FeedSpec, name: str, normalized: list[str]) -> DataFrame:
    """Publish a staging model as a catalog view straight over the feed's files, and read it back."""
    view = f"{scratch_database(spark, name)}.{name}"
    path = IncidentSources(spark, root).path(feed.table)
    staging.create_staging_view(spark, view, f"(SELECT {', '.join(normalized)} FROM parquet.`{path}`)", name)
    return spark.table(view)


def stage_austin(spark: SparkSession, root: str) -> DataFrame:
    return _published_view(spark, root, AUSTIN, "stage_austin", normalize.AUSTIN_SQL)


def stage_la(spark: SparkSession, root: str) -> DataFrame:
    return _published_view(spark, root, LOS_ANGELES, "stage_la", normalize.LA_SQL)


def stage_sd(spark: SparkSession, root: str) -> DataFrame:
    return _published_view(spark, root, SAN_DIEGO, "stage_sd", normalize.SD_SQL)


def dev_limit(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The test-run cut of each staging view: at most ``n`` repeatable rows per city."""
    model = IncidentModel.at(spark, root)
    parts = [
        ("Austin", model.staged_austin()),
        ("Los Angeles", model.staged_la()),
        ("San Diego", model.staged_sd()),
    ]
    result = None
    for city, staged in parts:
        cut = staging.dev_limit(staged, n).select(F.lit(city).alias("city"), "incident_num", "crime_date")
        result = cut if result is None else result.unionByName(cut)
    return result


def fact_sd_distinct(spark: SparkSession, root: str) -> DataFrame:
    """San Diego call fact with one description per call type."""
    return IncidentModel.at(spark, root).fact_sd(one_description_per_type=True)


def fact_sd_keep_all(spark: SparkSession, root: str) -> DataFrame:
    """San Diego call fact keeping calls whose codes are missing from a lookup."""
    return IncidentModel.at(spark, root).fact_sd(how="left")


# Expected-result SQL, one statement per layer, over the input tables by name.

NORMALIZED_AUSTIN_SQL = """
SELECT
  Incident_Number AS incident_num,
  CASE WHEN regexp_full_match(Occurred_Date_Time, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
       THEN try_strptime(Occurred_Date_Time, '%m/%d/%Y %I:%M:%S %p') END AS crime_datetime,
  CASE WHEN regexp_full_match(Occurred_Date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
       THEN CAST(try_strptime(Occurred_Date, '%m/%d/%Y') AS DATE) END AS crime_date,
  CASE WHEN regexp_full_match(Report_Date_Time, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
       THEN try_strptime(Report_Date_Time, '%m/%d/%Y %I:%M:%S %p') END AS report_datetime,
  CASE WHEN regexp_full_match(Report_Date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
       THEN CAST(try_strptime(Report_Date, '%m/%d/%Y') AS DATE) END AS report_date,
  Highest_Offense_Code AS crime_code,
  Highest_Offense_Description AS crime_description,
  Family_Violence AS family_violence,
  Location_Type AS location_type,
  Address AS address,
  Zip_Code AS zip_code,
  Council_District AS council_district,
  APD_Sector AS apd_sector,
  APD_District AS apd_district,
  PRA AS pra,
  Census_Tract AS census_tract,
  CASE Clearance_Status WHEN 'C' THEN 'Arrested' WHEN 'O' THEN 'Exception' WHEN 'N' THEN 'Not cleared' END AS clearance_status,
  CASE WHEN regexp_full_match(Clearance_Date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
       THEN CAST(try_strptime(Clearance_Date, '%m/%d/%Y') AS DATE) END AS clearance_date,
  UCR_Category AS ucr_category,
  Category_Description AS category_description
FROM austin_reports
"""

NORMALIZED_LA_SQL = """
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(DATE_OCC, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
         THEN CAST(try_strptime(DATE_OCC, '%m/%d/%Y %I:%M:%S %p') AS DATE) END AS occ_date,
    CASE WHEN regexp_full_match(Date_Rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
         THEN CAST(try_strptime(Date_Rptd, '%m/%d/%Y %I:%M:%S %p') AS DATE) END AS rpt_date,
    CASE WHEN regexp_matches(TIME_OCC, '^[0-9]{4}') THEN CAST(substr(TIME_OCC, 1, 2) AS INTEGER) END AS hh,
    CASE WHEN regexp_matches(TIME_OCC, '^[0-9]{4}') THEN CAST(substr(TIME_OCC, 3, 2) AS INTEGER) END AS mi
  FROM la_reports
)
SELECT
  DR_NO AS incident_num,
  CASE WHEN occ_date IS NOT NULL AND hh <= 23 AND mi <= 59
       THEN make_timestamp(year(occ_date), month(occ_date), day(occ_date), hh, mi, 0) END AS crime_datetime,
  occ_date AS crime_date,
  rpt_date AS report_date,
  Crm_Cd AS crime_code,
  Crm_Cd_Desc AS crime_description,
  AREA AS area_code,
  AREA_NAME AS area_name,
  Rpt_Dist_No AS rpt_dist_num,
  Part_1_2 AS part_1_2,
  Mocodes AS mocodes,
  Vict_Age AS vict_age,
  CASE Vict_Sex WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'Unknown' END AS vict_sex,
  CASE Vict_Descent
    WHEN 'A' THEN 'Other Asian' WHEN 'B' THEN 'Black' WHEN 'C' THEN 'Chinese' WHEN 'D' THEN 'Cambodian'
    WHEN 'F' THEN 'Filipino' WHEN 'G' THEN 'Guamanian' WHEN 'H' THEN 'Hispanic/Latin/Mexican'
    WHEN 'I' THEN 'American Indian/Alaskan Native' WHEN 'J' THEN 'Japanese' WHEN 'K' THEN 'Korean'
    WHEN 'L' THEN 'Laotian' WHEN 'O' THEN 'Other' WHEN 'P' THEN 'Pacific Islander' WHEN 'S' THEN 'Samoan'
    WHEN 'U' THEN 'Hawaiian' WHEN 'V' THEN 'Vietnamese' WHEN 'W' THEN 'White' WHEN 'X' THEN 'Unknown'
    WHEN 'Z' THEN 'Asian Indian' ELSE 'Unknown' END AS vict_descent,
  Premis_Cd AS premis_code,
  Premis_Desc AS premis_description,
  Weapon_Used_Cd AS weapon_used_code,
  Weapon_Desc AS weapon_description,
  Status AS status,
  Status_Desc AS status_description,
  Crm_Cd_1 AS crime_code_1,
  Crm_Cd_2 AS crime_code_2,
  Crm_Cd_3 AS crime_code_3,
  Crm_Cd_4 AS crime_code_4,
  LOCATION AS location,
  Cross_Street AS cross_street,
  LAT AS latitude,
  LON AS longtitude
FROM parsed
"""

NORMALIZED_SD_SQL = """
SELECT
  substr(incident_num, 2) AS incident_num,
  CAST(date_time AS TIMESTAMP) AS crime_datetime,
  CAST(date_time AS DATE) AS crime_date,
  day_of_week,
  address_number_primary,
  address_dir_primary,
  address_road_primary,
  address_sfx_primary,
  address_dir_intersecting,
  address_road_intersecting,
  address_sfx_intersecting,
  call_type,
  disposition,
  TRY_CAST(trunc(beat) AS INTEGER) AS beat,
  TRY_CAST(trunc(priority) AS INTEGER) AS priority
FROM sd_calls
"""

STAGED_SD_SQL = f"""
SELECT
  CASE WHEN regexp_full_match(incident_num, '[0-9]+') THEN TRY_CAST(incident_num AS BIGINT) END AS incident_num,
  crime_datetime, crime_date,
  CAST(day_of_week AS BIGINT) AS day_of_week,
  CAST(address_number_primary AS BIGINT) AS address_number_primary,
  address_dir_primary, address_road_primary, address_sfx_primary,
  address_dir_intersecting, address_road_intersecting, address_sfx_intersecting,
  call_type, disposition,
  CAST(beat AS BIGINT) AS beat,
  CAST(priority AS BIGINT) AS priority,
  CASE WHEN priority IN (0, 1) THEN 'Dispatch Immediately'
       WHEN priority IN (2, 3) THEN 'Dispatch as quickly as possible'
       WHEN priority = 4 THEN 'Dispatch when no higher priority calls are waiting'
       WHEN priority = 9 THEN 'Calls that are formatted for the Telephone Report Unit' END AS priority_description
FROM ({NORMALIZED_SD_SQL}) n
"""

FACT_SD_SQL = f"""
SELECT
  s.incident_num, s.crime_datetime, s.crime_date, s.day_of_week, s.address_number_primary,
  s.address_dir_primary, s.address_road_primary, s.address_sfx_primary,
  s.address_dir_intersecting, s.address_road_intersecting, s.address_sfx_intersecting,
  s.call_type AS crime_code, ct.description AS crime_description,
  s.disposition AS status, d.description AS status_description,
  s.beat AS area_code, b.neighborhood AS area_name,
  s.priority, s.priority_description
FROM ({STAGED_SD_SQL}) s
JOIN call_type_codes ct ON s.call_type = ct.call_type
JOIN dispo_codes d ON s.disposition = d.dispo_code
JOIN beat_codes b ON s.beat = b.beat
"""

FACT_INCIDENTS_SQL = f"""
SELECT CAST(incident_num AS BIGINT) AS incident_num, 'Austin' AS city, crime_datetime, crime_date,
       CAST(crime_code AS VARCHAR) AS crime_code, crime_description,
       CAST(zip_code AS BIGINT) AS area_code, '' AS area_name, clearance_status AS status
FROM ({NORMALIZED_AUSTIN_SQL}) a
UNION ALL
SELECT CAST(incident_num AS BIGINT), 'Los Angeles', crime_datetime, crime_date,
       CAST(crime_code AS VARCHAR), crime_description,
       CAST(area_code AS BIGINT), area_name, status_description
FROM ({NORMALIZED_LA_SQL}) l
UNION ALL
SELECT incident_num, 'San Diego', crime_datetime, crime_date,
       crime_code, crime_description, area_code, area_name, status_description
FROM ({FACT_SD_SQL}) s
"""


def _written(
    spark: SparkSession, job: str, df: DataFrame, clustered_by: tuple[str, ...] = (), tiebreak: tuple[str, ...] = ()
) -> DataFrame:
    """Write ``df`` as a catalog table in a fresh namespace under the shared folder and read it back."""
    table = f"{scratch_database(spark, job)}.{job}"
    if clustered_by:
        write_clustered_table(df, table, clustered_by, tiebreak)
    else:
        write_table(df, table)
    return spark.table(table)


def dim_areas(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, "dim_areas", IncidentModel.at(spark, root).dim_areas())


def dim_call_types(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, "dim_call_types", IncidentModel.at(spark, root).dim_call_types())


def dim_dispositions(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, "dim_dispositions", IncidentModel.at(spark, root).dim_dispositions())


def fact_sd(spark: SparkSession, root: str) -> DataFrame:
    """San Diego call fact, written as a table and read back."""
    return _written(spark, "fact_sd", IncidentModel.at(spark, root).fact_sd())


def fact_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Unified fact, written as a table clustered by city and crime date, read back."""
    return _written(
        spark, "fact_incidents", IncidentModel.at(spark, root).fact_incidents(), ("city", "crime_date"), ("incident_num",)
    )

STAGED_AUSTIN_SQL = f"""
SELECT CAST(incident_num AS BIGINT) AS incident_num, crime_datetime, crime_date, report_datetime, report_date,
       CAST(crime_code AS BIGINT) AS crime_code, crime_description, family_violence, location_type, address,
       CAST(zip_code AS BIGINT) AS zip_code, CAST(council_district AS BIGINT) AS council_district,
       apd_sector, apd_district, CAST(pra AS BIGINT) AS pra, TRY_CAST(census_tract AS DECIMAL(38,9)) AS census_tract,
       clearance_status, clearance_date, ucr_category, category_description
FROM ({NORMALIZED_AUSTIN_SQL}) n
"""

STAGED_LA_SQL = f"""
SELECT CAST(incident_num AS BIGINT) AS incident_num, crime_datetime, crime_date, report_date,
       CAST(crime_code AS BIGINT) AS crime_code, crime_description, CAST(area_code AS BIGINT) AS area_code, area_name,
       CAST(rpt_dist_num AS BIGINT) AS rpt_dist_num, CAST(part_1_2 AS BIGINT) AS part_1_2, mocodes,
       CAST(vict_age AS BIGINT) AS vict_age, vict_sex, vict_descent, CAST(premis_code AS BIGINT) AS premis_code,
       premis_description, CAST(weapon_used_code AS BIGINT) AS weapon_used_code, weapon_description, status,
       status_description, CAST(crime_code_1 AS BIGINT) AS crime_code_1, CAST(crime_code_2 AS BIGINT) AS crime_code_2,
       CAST(crime_code_3 AS BIGINT) AS crime_code_3, CAST(crime_code_4 AS BIGINT) AS crime_code_4, location,
       cross_street, TRY_CAST(latitude AS DECIMAL(38,9)) AS latitude, TRY_CAST(longtitude AS DECIMAL(38,9)) AS longtitude
FROM ({NORMALIZED_LA_SQL}) n
"""

_SD_FACT_SELECT = """
  s.incident_num, s.crime_datetime, s.crime_date, s.day_of_week, s.address_number_primary,
  s.address_dir_primary, s.address_road_primary, s.address_sfx_primary,
  s.address_dir_intersecting, s.address_road_intersecting, s.address_sfx_intersecting,
  s.call_type AS crime_code, ct.description AS crime_description,
  s.disposition AS status, d.description AS status_description,
  s.beat AS area_code, b.neighborhood AS area_name,
  s.priority, s.priority_description
"""

FACT_SD_DISTINCT_SQL = f"""
SELECT {_SD_FACT_SELECT}
FROM ({STAGED_SD_SQL}) s
JOIN (SELECT call_type, min(description) AS description FROM call_type_codes GROUP BY call_type) ct
  ON s.call_type = ct.call_type
JOIN dispo_codes d ON s.disposition = d.dispo_code
JOIN beat_codes b ON s.beat = b.beat
"""

FACT_SD_KEEP_ALL_SQL = f"""
SELECT {_SD_FACT_SELECT}
FROM ({STAGED_SD_SQL}) s
LEFT JOIN call_type_codes ct ON s.call_type = ct.call_type
LEFT JOIN dispo_codes d ON s.disposition = d.dispo_code
LEFT JOIN beat_codes b ON s.beat = b.beat
"""

DIM_AREAS_SQL = "SELECT CAST(beat AS BIGINT) AS area_code, neighborhood AS area_name FROM beat_codes"
DIM_CALL_TYPES_SQL = "SELECT call_type, description FROM call_type_codes"
DIM_DISPOSITIONS_SQL = "SELECT dispo_code, description FROM dispo_codes"
