"""Dashboard jobs: each reads the input tables under ``root`` and returns a DataFrame.

All of them build the unified fact lazily from the feeds and lookups, so
Catalyst prunes every raw column the answer does not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import trends
from blotter.plans.layers import FACT_INCIDENTS_SQL
from blotter.plans.model import IncidentModel
from blotter.session import scratch_database
from blotter.sources.sinks import write_table


def crime_rate_per_capita(spark: SparkSession, root: str) -> DataFrame:
    model = IncidentModel.at(spark, root)
    return trends.rate_per_capita(model.fact_incidents(), model.sources.table("city_population"))


def dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's pre-aggregated counts, written as a table and read back."""
    table = f"{scratch_database(spark, 'dashboard')}.dashboard_cube"
    write_table(trends.dashboard_cube(IncidentModel.at(spark, root).fact_incidents()), table)
    return spark.table(table)


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return trends.daily_counts(IncidentModel.at(spark, root).fact_incidents())


def monthly_counts(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return trends.monthly_counts(IncidentModel.at(spark, root).fact_incidents(), start, end)


def yearly_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.yearly_trend(IncidentModel.at(spark, root).fact_incidents())


def city_comparison(spark: SparkSession, root: str, cities=("Austin", "Los Angeles")) -> DataFrame:
    return trends.city_comparison(IncidentModel.at(spark, root).fact_incidents(), tuple(cities))


def top_areas(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return trends.top_areas(IncidentModel.at(spark, root).fact_incidents(), k)


def seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    return trends.seasonal_profile(IncidentModel.at(spark, root).fact_incidents())


def crime_type_correlation(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return trends.crime_type_correlation(IncidentModel.at(spark, root).fact_incidents(), k)


def same_month_last_year(spark: SparkSession, root: str) -> DataFrame:
    return trends.same_month_last_year(IncidentModel.at(spark, root).fact_incidents())


def rolling_30d_counts(spark: SparkSession, root: str) -> DataFrame:
    return trends.rolling_30d_counts(IncidentModel.at(spark, root).fact_incidents())


def hour_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    return trends.hour_weekday_profile(IncidentModel.at(spark, root).fact_incidents())


def top_crime_types(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return trends.top_crime_types(IncidentModel.at(spark, root).fact_incidents(), k)


def area_anomalies(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    return trends.area_anomalies(IncidentModel.at(spark, root).fact_incidents(), threshold)


# Expected-result SQL over the input tables, as DuckDB reads them.

MONTHLY_COUNTS_SQL = f"""
SELECT city, CAST(date_trunc('month', crime_date) AS DATE) AS crime_month, COUNT(*) AS incidents
FROM ({FACT_INCIDENTS_SQL}) f
WHERE crime_date IS NOT NULL
GROUP BY 1, 2
"""

_DATED = f"(SELECT * FROM ({FACT_INCIDENTS_SQL}) f WHERE crime_date IS NOT NULL)"

DAILY_COUNTS_SQL = f"""
SELECT city, crime_date, COUNT(*) AS incidents FROM {_DATED} d GROUP BY 1, 2
"""

YEARLY_TREND_SQL = f"""
WITH y AS (SELECT city, CAST(year(crime_date) AS INTEGER) AS year, COUNT(*) AS incidents FROM {_DATED} d GROUP BY 1, 2)
SELECT a.city, a.year, a.incidents, a.incidents - b.incidents AS change,
       CAST(a.incidents - b.incidents AS DOUBLE) / b.incidents AS change_ratio
FROM y a LEFT JOIN y b ON a.city = b.city AND b.year = a.year - 1
"""

CITY_COMPARISON_SQL = f"""
SELECT CAST(date_trunc('month', crime_date) AS DATE) AS crime_month,
       COUNT(*) FILTER (WHERE city = 'Austin') AS austin,
       COUNT(*) FILTER (WHERE city = 'Los Angeles') AS los_angeles
FROM {_DATED} d WHERE city IN ('Austin', 'Los Angeles') GROUP BY 1
"""

TOP_AREAS_SQL = f"""
WITH a AS (
  SELECT city, area_code, min(area_name) AS area_name, COUNT(*) AS incidents
  FROM ({FACT_INCIDENTS_SQL}) f WHERE area_code IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY incidents DESC, area_code) AS rank FROM a)
SELECT city, area_code, area_name, incidents, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
"""

SEASONAL_PROFILE_SQL = f"""
WITH m AS (SELECT city, CAST(month(crime_date) AS INTEGER) AS month_of_year, COUNT(*) AS incidents FROM {_DATED} d GROUP BY 1, 2)
SELECT city, month_of_year, incidents, incidents / SUM(incidents) OVER (PARTITION BY city) AS share FROM m
"""

SAME_MONTH_LAST_YEAR_SQL = f"""
WITH m AS ({MONTHLY_COUNTS_SQL})
SELECT a.city, a.crime_month, a.incidents, b.incidents AS last_year, a.incidents - b.incidents AS change
FROM m a LEFT JOIN m b ON a.city = b.city AND b.crime_month = CAST(a.crime_month - INTERVAL 1 YEAR AS DATE)
"""

ROLLING_30D_COUNTS_SQL = f"""
WITH d AS ({DAILY_COUNTS_SQL}),
b AS (SELECT city, min(crime_date) AS lo, max(crime_date) AS hi FROM d GROUP BY city),
days AS (SELECT city, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS crime_date FROM b),
filled AS (
  SELECT days.city, days.crime_date, COALESCE(d.incidents, 0) AS incidents
  FROM days LEFT JOIN d ON d.city = days.city AND d.crime_date = days.crime_date)
SELECT city, crime_date, incidents,
       CAST(SUM(incidents) OVER (PARTITION BY city ORDER BY crime_date
            RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_30d
FROM filled
"""

HOUR_WEEKDAY_PROFILE_SQL = f"""
SELECT city, CAST(dayofweek(crime_datetime) + 1 AS INTEGER) AS day_of_week, CAST(hour(crime_datetime) AS INTEGER) AS hour,
       COUNT(*) AS incidents
FROM ({FACT_INCIDENTS_SQL}) f WHERE crime_datetime IS NOT NULL GROUP BY 1, 2, 3
"""

TOP_CRIME_TYPES_SQL = f"""
WITH c AS (
  SELECT city, CAST(year(crime_date) AS INTEGER) AS year, crime_code, min(crime_description) AS crime_description,
         COUNT(*) AS incidents
  FROM {_DATED} d WHERE crime_code IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY city, year ORDER BY incidents DESC, crime_code) AS rank FROM c)
SELECT city, year, crime_code, crime_description, incidents, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 5
"""

CRIME_TYPE_CORRELATION_SQL = f"""
WITH f AS (SELECT city, crime_code, CAST(date_trunc('month', crime_date) AS DATE) AS m FROM {_DATED} d),
span AS (SELECT city, CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM f GROUP BY city),
codes AS (SELECT city, crime_code, COUNT(*) AS n FROM f WHERE crime_code IS NOT NULL GROUP BY 1, 2),
top AS (SELECT city, crime_code FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY n DESC, crime_code) AS r FROM codes) WHERE r <= 5),
cnt AS (SELECT city, crime_code, m, COUNT(*) AS n FROM f GROUP BY 1, 2, 3),
series AS (
  SELECT s.city, t.crime_code, s.m, CAST(COALESCE(c.n, 0) AS DOUBLE) AS x
  FROM span s JOIN top t ON t.city = s.city
  LEFT JOIN cnt c ON c.city = s.city AND c.crime_code = t.crime_code AND c.m = s.m)
SELECT a.city, a.crime_code AS code_a, b.crime_code AS code_b,
       CASE WHEN stddev_pop(a.x) > 0 AND stddev_pop(b.x) > 0
            THEN covar_pop(a.x, b.x) / (stddev_pop(a.x) * stddev_pop(b.x)) END AS r
FROM series a JOIN series b ON a.city = b.city AND a.m = b.m AND a.crime_code < b.crime_code
GROUP BY 1, 2, 3
"""

AREA_ANOMALIES_SQL = f"""
WITH f AS (SELECT city, area_code, CAST(date_trunc('month', crime_date) AS DATE) AS m FROM {_DATED} d WHERE area_code IS NOT NULL),
span AS (SELECT city, CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM f GROUP BY city),
areas AS (SELECT DISTINCT city, area_code FROM f WHERE area_code IS NOT NULL),
cnt AS (SELECT city, area_code, m, COUNT(*) AS n FROM f WHERE area_code IS NOT NULL GROUP BY 1, 2, 3),
filled AS (
  SELECT a.city, a.area_code, s.m AS crime_month, COALESCE(c.n, 0) AS incidents
  FROM areas a JOIN span s ON s.city = a.city
  LEFT JOIN cnt c ON c.city = a.city AND c.area_code = a.area_code AND c.m = s.m),
scored AS (
  SELECT *, AVG(incidents) OVER (PARTITION BY city, area_code) AS mean,
         stddev_pop(incidents) OVER (PARTITION BY city, area_code) AS sd FROM filled)
SELECT city, area_code, crime_month, incidents, mean, (incidents - mean) / sd AS z
FROM scored WHERE sd > 0 AND abs((incidents - mean) / sd) >= 3
"""

CRIME_RATE_PER_CAPITA_SQL = f"""
WITH y AS (SELECT city, CAST(year(crime_date) AS INTEGER) AS year, COUNT(*) AS incidents FROM {_DATED} d GROUP BY 1, 2),
p AS (SELECT city, year, MAX(population) AS population FROM city_population GROUP BY 1, 2)
SELECT y.city, y.year, incidents, population, CASE WHEN population > 0 THEN incidents * 100000.0 / population END AS incidents_per_100k
FROM y LEFT JOIN p ON p.city = y.city AND p.year = y.year
"""

DASHBOARD_CUBE_SQL = f"""
SELECT city, CAST(date_trunc('month', crime_date) AS DATE) AS crime_month,
       CASE GROUPING(area_code, crime_code) WHEN 0 THEN 'area_crime' WHEN 1 THEN 'area' WHEN 2 THEN 'crime' ELSE 'total' END AS level,
       area_code, crime_code, COUNT(*) AS incidents
FROM {_DATED} d
GROUP BY GROUPING SETS ((1, 2), (1, 2, area_code), (1, 2, crime_code), (1, 2, area_code, crime_code))
"""
