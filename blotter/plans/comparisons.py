"""Jobs that look across reports: expected final counts, near repeats and offenses of two cities side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import comparisons
from blotter.plans.layers import NORMALIZED_AUSTIN_SQL, NORMALIZED_LA_SQL, STAGED_AUSTIN_SQL, STAGED_LA_SQL
from blotter.plans.model import IncidentModel


def final_count_estimate(spark: SparkSession, root: str, as_of: str = "2023-03-01") -> DataFrame:
    """Counts of recent months as they will be once late reports are in, so reporting lag doesn't look like falling crime."""
    model = IncidentModel.at(spark, root)
    return comparisons.final_count_estimate({"Austin": model.normalized_austin(), "Los Angeles": model.normalized_la()}, as_of)


def near_repeats(spark: SparkSession, root: str, days: int = 30, metres: float = 1000.0) -> DataFrame:
    """How often a Los Angeles incident follows a like one nearby, to show where extra patrols could prevent repeats."""
    return comparisons.near_repeats(IncidentModel.at(spark, root).normalized_la(), days, metres)


def comparable_crime_types(spark: SparkSession, root: str) -> DataFrame:
    """Austin and Los Angeles offense by offense, although their codes differ."""
    model = IncidentModel.at(spark, root)
    return comparisons.comparable_crime_types(model.staged_austin(), model.staged_la())


# Expected-result SQL over the input tables, as DuckDB reads them.

FINAL_COUNT_ESTIMATE_SQL = f"""
WITH dated AS (
  SELECT 'Austin' AS city, crime_date, report_date FROM ({NORMALIZED_AUSTIN_SQL}) a
  UNION ALL SELECT 'Los Angeles', crime_date, report_date FROM ({NORMALIZED_LA_SQL}) l
), lags AS (
  SELECT city, year(crime_date) * 12 + month(crime_date) AS m,
         year(report_date) * 12 + month(report_date) - year(crime_date) * 12 - month(crime_date) AS lag
  FROM dated WHERE crime_date IS NOT NULL AND report_date IS NOT NULL
), used AS (SELECT *, 2023 * 12 + 3 AS now FROM lags WHERE lag >= 0 AND m + lag <= 2023 * 12 + 3
), months AS (SELECT city, m, now, COUNT(*) AS reported FROM used GROUP BY ALL
), steps AS (SELECT city, m, now, unnest(range(0, now - m)) AS l FROM months
), known AS (
  SELECT s.city, s.l, COUNT(*) FILTER (u.lag <= s.l) AS before, COUNT(*) FILTER (u.lag <= s.l + 1) AS after
  FROM steps s JOIN used u ON s.city = u.city AND s.m = u.m GROUP BY ALL
), growth AS (SELECT city, l, CASE WHEN before = 0 THEN 1.0 ELSE after / before END AS f FROM known)
SELECT m.city, make_date(CAST((m.m - 1) // 12 AS BIGINT), CAST((m.m - 1) % 12 + 1 AS BIGINT), 1) AS crime_month, m.reported,
       m.reported * COALESCE(product(g.f), 1.0) AS estimated, 1 / COALESCE(product(g.f), 1.0) AS completeness
FROM months m LEFT JOIN growth g ON m.city = g.city AND g.l >= m.now - m.m
GROUP BY m.city, m.m, m.reported
"""

NEAR_REPEATS_SQL = f"""
WITH used AS (
  SELECT DISTINCT incident_num, crime_code, crime_date, radians(latitude) AS lat, radians(longtitude) AS lon
  FROM ({NORMALIZED_LA_SQL}) n
  WHERE crime_date IS NOT NULL AND crime_code IS NOT NULL AND latitude IS NOT NULL AND longtitude IS NOT NULL
    AND NOT (latitude = 0 AND longtitude = 0)
), repeats AS (
  SELECT DISTINCT a.crime_code, a.incident_num FROM used a JOIN used b
  ON a.crime_code = b.crime_code AND a.incident_num <> b.incident_num AND a.crime_date - b.crime_date BETWEEN 1 AND 30
  WHERE 2 * 6371000 * asin(sqrt(least(1, pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) <= 1000
)
SELECT u.crime_code, COUNT(DISTINCT u.incident_num) AS incidents, COUNT(DISTINCT r.incident_num) AS near_repeats,
       COUNT(DISTINCT r.incident_num) / COUNT(DISTINCT u.incident_num) AS share
FROM used u LEFT JOIN repeats r ON u.crime_code = r.crime_code AND u.incident_num = r.incident_num
GROUP BY u.crime_code
"""

COMPARABLE_CRIME_TYPES_SQL = rf"""
WITH described AS (
  SELECT 'A' AS city, crime_description, crime_date FROM ({STAGED_AUSTIN_SQL}) a
  UNION ALL SELECT 'L', crime_description, crime_date FROM ({STAGED_LA_SQL}) l
), typed AS (
  SELECT city, year(crime_date) AS year, list_sort(list_distinct(regexp_extract_all(lower(crime_description), '[\p{{L}}\p{{Nd}}]+'))) AS words
  FROM described WHERE crime_date IS NOT NULL
), used AS (SELECT *, array_to_string(words, ' ') AS type FROM typed WHERE len(words) > 0
), pairs AS (
  SELECT l.type, a.type AS other, len(list_intersect(l.words, a.words)) AS n, len(l.words) + len(a.words) AS total
  FROM (SELECT DISTINCT type, words FROM used WHERE city = 'L') l, (SELECT DISTINCT type, words FROM used WHERE city = 'A') a
), best AS (
  SELECT type, other FROM pairs WHERE n / (total - n) >= 0.5
  QUALIFY row_number() OVER (PARTITION BY type ORDER BY n / (total - n) DESC, other) = 1
)
SELECT COALESCE(b.other, u.type) AS crime_type, u.year, COUNT(*) FILTER (u.city = 'A') AS austin_incidents, COUNT(*) FILTER (u.city = 'L') AS la_incidents
FROM used u LEFT JOIN best b ON u.city = 'L' AND u.type = b.type
GROUP BY 1, 2
"""
