"""City report jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import reports
from blotter.plans.layers import (
    NORMALIZED_AUSTIN_SQL,
    NORMALIZED_LA_SQL,
    NORMALIZED_SD_SQL,
    STAGED_AUSTIN_SQL,
    STAGED_LA_SQL,
    STAGED_SD_SQL,
)
from blotter.plans.model import IncidentModel


def clearance_rates(spark: SparkSession, root: str) -> DataFrame:
    return reports.clearance_rates(IncidentModel.at(spark, root).staged_austin())


def clearance_by_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.clearance_by_category(IncidentModel.at(spark, root).staged_austin())


def family_violence_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.family_violence_share(IncidentModel.at(spark, root).normalized_austin())


def la_part_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.part_mix(IncidentModel.at(spark, root).normalized_la())


def clearance_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.clearance_time_quantiles(IncidentModel.at(spark, root).staged_austin())


def _reports_of_two(model: IncidentModel) -> dict[str, DataFrame]:
    return {"Austin": model.normalized_austin(), "Los Angeles": model.normalized_la()}


def report_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_delay_stats(_reports_of_two(IncidentModel.at(spark, root)))


def late_reports(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    return reports.late_reports(_reports_of_two(IncidentModel.at(spark, root)), days)


def incremental_extract(spark: SparkSession, root: str, cutoff: str = "2023-04-01") -> DataFrame:
    return reports.incremental_extract(_reports_of_two(IncidentModel.at(spark, root)), cutoff)


def victim_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.victim_profile(IncidentModel.at(spark, root).normalized_la())


def mocode_frequency(spark: SparkSession, root: str) -> DataFrame:
    return reports.mocode_frequency(IncidentModel.at(spark, root).sources.la())


def la_offense_codes(spark: SparkSession, root: str) -> DataFrame:
    return reports.la_offense_codes(IncidentModel.at(spark, root).sources.la())


def weapon_by_area(spark: SparkSession, root: str) -> DataFrame:
    return reports.weapon_by_area(IncidentModel.at(spark, root).normalized_la())


def priority_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.priority_mix(IncidentModel.at(spark, root).staged_sd())


def disposition_mix(spark: SparkSession, root: str) -> DataFrame:
    model = IncidentModel.at(spark, root)
    return reports.disposition_mix(model.staged_sd(), model.dim_dispositions())


def la_grid_density(spark: SparkSession, root: str) -> DataFrame:
    return reports.grid_density(IncidentModel.at(spark, root).staged_la())


def _addresses(spark: SparkSession, root: str) -> DataFrame:
    model = IncidentModel.at(spark, root)
    return reports.incident_addresses(model.normalized_austin(), model.normalized_la(), model.normalized_sd())


def top_addresses(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.top_addresses(_addresses(spark, root), k)


def approx_distinct_addresses(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_addresses(_addresses(spark, root))


def approx_top_addresses(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_top_addresses(_addresses(spark, root))


# Expected-result SQL over the input tables, as DuckDB reads them.

CLEARANCE_RATES_SQL = f"""
SELECT CAST(year(crime_date) AS INTEGER) AS year, COUNT(*) AS reports,
       COUNT(*) FILTER (WHERE clearance_status = 'Arrested') AS arrested,
       COUNT(*) FILTER (WHERE clearance_status = 'Exception') AS exception,
       COUNT(*) FILTER (WHERE clearance_status = 'Not cleared') AS not_cleared,
       COUNT(*) FILTER (WHERE clearance_status IS NULL) AS unknown,
       CAST(COUNT(*) FILTER (WHERE clearance_status IN ('Arrested', 'Exception')) AS DOUBLE) / COUNT(*) AS clearance_rate
FROM ({STAGED_AUSTIN_SQL}) a WHERE crime_date IS NOT NULL GROUP BY 1
"""

CLEARANCE_BY_CATEGORY_SQL = f"""
SELECT CAST(year(crime_date) AS INTEGER) AS year, category_description, COUNT(*) AS reports,
       COUNT(*) FILTER (WHERE clearance_status IN ('Arrested', 'Exception')) AS cleared,
       COUNT(*) FILTER (WHERE clearance_status = 'Not cleared') AS not_cleared,
       COUNT(*) FILTER (WHERE clearance_status IS NULL) AS unknown,
       CAST(COUNT(*) FILTER (WHERE clearance_status IN ('Arrested', 'Exception')) AS DOUBLE) / COUNT(*) AS clearance_rate
FROM ({STAGED_AUSTIN_SQL}) a WHERE crime_date IS NOT NULL GROUP BY 1, 2
"""

FAMILY_VIOLENCE_SHARE_SQL = f"""
SELECT CAST(year(crime_date) AS INTEGER) AS year, COUNT(*) AS reports,
       COUNT(*) FILTER (WHERE family_violence = 'Y') AS flagged,
       COUNT(*) FILTER (WHERE family_violence = 'N') AS unflagged,
       CAST(COUNT(*) FILTER (WHERE family_violence = 'Y') AS DOUBLE) / COUNT(*) AS flagged_share
FROM ({NORMALIZED_AUSTIN_SQL}) a WHERE crime_date IS NOT NULL GROUP BY 1
"""

LA_PART_MIX_SQL = f"""
SELECT CAST(year(crime_date) AS INTEGER) AS year, part_1_2, COUNT(*) AS reports,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY CAST(year(crime_date) AS INTEGER)) AS share
FROM ({NORMALIZED_LA_SQL}) l WHERE crime_date IS NOT NULL GROUP BY 1, 2
"""

_TWO_CITIES = f"""
(SELECT 'Austin' AS city, crime_date, report_date FROM ({NORMALIZED_AUSTIN_SQL}) a
   WHERE crime_date IS NOT NULL AND report_date IS NOT NULL
 UNION ALL
 SELECT 'Los Angeles', crime_date, report_date FROM ({NORMALIZED_LA_SQL}) l
   WHERE crime_date IS NOT NULL AND report_date IS NOT NULL)
"""

REPORT_DELAY_STATS_SQL = f"""
WITH d AS (SELECT city, CAST(date_diff('day', crime_date, report_date) AS INTEGER) AS delay FROM {_TWO_CITIES} t)
SELECT city, COUNT(*) AS rows, COUNT(*) FILTER (WHERE delay < 0) AS negative_rows, AVG(delay) AS mean_days,
       CAST(quantile_disc(delay, 0.5) AS INTEGER) AS p50_days, CAST(quantile_disc(delay, 0.9) AS INTEGER) AS p90_days,
       max(delay) AS max_days, COUNT(*) FILTER (WHERE delay > 365) AS over_365
FROM d GROUP BY city
"""

LATE_REPORTS_SQL = f"""
SELECT city, CAST(date_trunc('month', report_date) AS DATE) AS report_month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE date_diff('day', crime_date, report_date) > 30) AS late_rows,
       CAST(COUNT(*) FILTER (WHERE date_diff('day', crime_date, report_date) > 30) AS DOUBLE) / COUNT(*) AS late_share
FROM {_TWO_CITIES} t GROUP BY 1, 2
"""

INCREMENTAL_EXTRACT_SQL = f"""
SELECT 'Austin' AS city, incident_num, report_date, crime_date, CAST(crime_code AS VARCHAR) AS crime_code
FROM ({NORMALIZED_AUSTIN_SQL}) a WHERE report_date > DATE '2023-04-01'
UNION ALL
SELECT 'Los Angeles', incident_num, report_date, crime_date, CAST(crime_code AS VARCHAR)
FROM ({NORMALIZED_LA_SQL}) l WHERE report_date > DATE '2023-04-01'
"""

VICTIM_PROFILE_SQL = f"""
WITH b AS (
  SELECT vict_sex, vict_descent,
         CASE WHEN vict_age IS NULL OR vict_age <= 0 THEN 'unknown' WHEN vict_age < 18 THEN '1-17'
              WHEN vict_age < 30 THEN '18-29' WHEN vict_age < 45 THEN '30-44' WHEN vict_age < 65 THEN '45-64'
              ELSE '65+' END AS age_band
  FROM ({NORMALIZED_LA_SQL}) l)
SELECT vict_sex, vict_descent, age_band, COUNT(*) AS incidents,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM b GROUP BY 1, 2, 3
"""

MOCODE_FREQUENCY_SQL = """
WITH t AS (
  SELECT list_distinct(list_filter(string_split_regex(COALESCE(Mocodes, ''), ' +'), lambda x: x <> '')) AS codes
  FROM la_reports),
withcodes AS (SELECT codes FROM t WHERE len(codes) > 0),
e AS (SELECT unnest(codes) AS mocode FROM withcodes)
SELECT mocode, COUNT(*) AS reports, COUNT(*) / (SELECT CAST(COUNT(*) AS DOUBLE) FROM withcodes) AS share
FROM e GROUP BY mocode
"""

LA_OFFENSE_CODES_SQL = """
SELECT DR_NO AS incident_num, 1 AS slot, Crm_Cd_1 AS crime_code FROM la_reports WHERE Crm_Cd_1 IS NOT NULL
UNION ALL SELECT DR_NO, 2, Crm_Cd_2 FROM la_reports WHERE Crm_Cd_2 IS NOT NULL
UNION ALL SELECT DR_NO, 3, Crm_Cd_3 FROM la_reports WHERE Crm_Cd_3 IS NOT NULL
UNION ALL SELECT DR_NO, 4, Crm_Cd_4 FROM la_reports WHERE Crm_Cd_4 IS NOT NULL
"""

WEAPON_BY_AREA_SQL = f"""
WITH l AS ({NORMALIZED_LA_SQL}),
area AS (SELECT area_code, min(area_name) AS area_name, COUNT(*) AS n FROM l GROUP BY area_code)
SELECT l.area_code, l.weapon_used_code, a.area_name, min(l.weapon_description) AS weapon_description,
       COUNT(*) AS incidents, COUNT(*) / max(a.n) AS area_share
FROM l JOIN area a ON a.area_code = l.area_code
WHERE l.weapon_used_code IS NOT NULL GROUP BY 1, 2, 3
"""

PRIORITY_MIX_SQL = f"""
SELECT beat, priority_description, COUNT(*) AS calls, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY beat) AS share
FROM ({STAGED_SD_SQL}) s GROUP BY 1, 2
"""

DISPOSITION_MIX_SQL = f"""
WITH g AS (
  SELECT CAST(year(crime_date) AS INTEGER) AS year, disposition, COUNT(*) AS calls
  FROM ({STAGED_SD_SQL}) s GROUP BY 1, 2)
SELECT g.year, g.disposition, d.description, g.calls, g.calls / SUM(g.calls) OVER (PARTITION BY g.year) AS share
FROM g LEFT JOIN dispo_codes d ON d.dispo_code = g.disposition
"""

LA_GRID_DENSITY_SQL = f"""
SELECT CAST(floor(latitude * 100) / 100 AS DECIMAL(10,2)) AS cell_lat,
       CAST(floor(longtitude * 100) / 100 AS DECIMAL(10,2)) AS cell_lon, COUNT(*) AS incidents
FROM ({STAGED_LA_SQL}) l
WHERE latitude IS NOT NULL AND longtitude IS NOT NULL AND NOT (latitude = 0 AND longtitude = 0)
GROUP BY 1, 2
"""

_ADDRESSES = f"""
(SELECT 'Austin' AS city, NULLIF(trim(regexp_replace(address, '\\s+', ' ', 'g')), '') AS address, crime_date
   FROM ({NORMALIZED_AUSTIN_SQL}) a
 UNION ALL
 SELECT 'Los Angeles', NULLIF(trim(regexp_replace(location, '\\s+', ' ', 'g')), ''), crime_date
   FROM ({NORMALIZED_LA_SQL}) l
 UNION ALL
 SELECT 'San Diego', NULLIF(trim(regexp_replace(concat_ws(' ', CAST(address_number_primary AS VARCHAR),
          address_dir_primary, address_road_primary, address_sfx_primary), '\\s+', ' ', 'g')), ''), crime_date
   FROM ({NORMALIZED_SD_SQL}) s)
"""

TOP_ADDRESSES_SQL = f"""
WITH c AS (SELECT city, address, COUNT(*) AS incidents FROM {_ADDRESSES} x WHERE address IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY incidents DESC, address) AS rank FROM c)
SELECT city, address, incidents, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
"""
