"""Jobs on how reports develop: time to clearance, and the table of all past states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import histories
from blotter.plans.layers import STAGED_AUSTIN_SQL, STAGED_LA_SQL
from blotter.plans.model import IncidentModel
from blotter.session import scratch_database
from blotter.sources.sinks import write_clustered_table


def clearance_curve(spark: SparkSession, root: str, as_of: str = "2023-04-01") -> DataFrame:
    """Share of Austin reports cleared within so many days per offense, open cases counted fairly."""
    return histories.clearance_curve(IncidentModel.at(spark, root).staged_austin(), as_of)


def write_report_history(model: IncidentModel, table: str) -> None:
    """Rebuild catalog table ``table`` with all states of Austin and Los Angeles reports.

    Read it with :func:`blotter.operators.histories.reports_on` to see the
    reports as they were known on a day. Files hold ranges of days, so days
    long ago skip the states that came later.
    """
    history = histories.report_history(model.staged_austin(), model.staged_la())
    write_clustered_table(history, table, ("city", "valid_from"), ("incident_num",))


def report_history(spark: SparkSession, root: str) -> DataFrame:
    """All states of Austin and Los Angeles reports, written as a table and read back."""
    table = f"{scratch_database(spark, 'report_history')}.report_history"
    write_report_history(IncidentModel.at(spark, root), table)
    return spark.table(table)


# Expected-result SQL over the input tables, as DuckDB reads them.

CLEARANCE_CURVE_SQL = f"""
WITH picked AS (
  SELECT * FROM ({STAGED_AUSTIN_SQL}) a WHERE incident_num IS NOT NULL AND report_date <= DATE '2023-04-01'
  QUALIFY row_number() OVER (PARTITION BY incident_num ORDER BY report_datetime DESC NULLS LAST, clearance_status DESC NULLS LAST,
    crime_code DESC NULLS LAST, clearance_date DESC NULLS LAST, crime_date DESC NULLS LAST) = 1
), known AS (
  SELECT crime_code, DATE '2023-04-01' - crime_date AS followed, clearance_date - crime_date AS took,
         COALESCE(clearance_status IN ('Arrested', 'Exception'), false) AS is_cleared
  FROM picked WHERE crime_date <= DATE '2023-04-01'
), cases AS (
  SELECT crime_code, is_cleared AND took <= followed AS done, CASE WHEN is_cleared AND took <= followed THEN took ELSE followed END AS days
  FROM known WHERE NOT is_cleared OR took >= 0
), steps AS (SELECT crime_code, days, COUNT(*) AS cleared FROM cases WHERE done GROUP BY ALL
), counted AS (
  SELECT s.*, (SELECT COUNT(*) FROM cases x WHERE x.crime_code = s.crime_code AND x.days >= s.days) AS at_risk FROM steps s
)
SELECT crime_code, CAST(days AS INTEGER) AS days, at_risk, cleared,
       1 - product(1 - cleared / at_risk) OVER (PARTITION BY crime_code ORDER BY days) AS cleared_share
FROM counted
"""

REPORT_HISTORY_SQL = f"""
WITH versions AS (
  SELECT 'Austin' AS city, incident_num, report_date, report_datetime, clearance_status AS status, crime_code, crime_date FROM ({STAGED_AUSTIN_SQL}) a
  UNION ALL SELECT 'Los Angeles', incident_num, report_date, NULL, status_description, crime_code, crime_date FROM ({STAGED_LA_SQL}) l
), daily AS (
  SELECT * FROM versions WHERE incident_num IS NOT NULL AND report_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city, incident_num, report_date ORDER BY report_datetime DESC NULLS LAST, status DESC NULLS LAST,
    crime_code DESC NULLS LAST, crime_date DESC NULLS LAST) = 1
), marked AS (
  SELECT *, lag(report_date) OVER r AS earlier, lag(status) OVER r AS s, lag(crime_code) OVER r AS k, lag(crime_date) OVER r AS d
  FROM daily WINDOW r AS (PARTITION BY city, incident_num ORDER BY report_date)
), changes AS (
  SELECT * FROM marked WHERE earlier IS NULL OR status IS DISTINCT FROM s OR crime_code IS DISTINCT FROM k OR crime_date IS DISTINCT FROM d
)
SELECT city, incident_num, report_date AS valid_from, lead(report_date) OVER (PARTITION BY city, incident_num ORDER BY report_date) AS valid_to,
       crime_date, crime_code, status
FROM changes
"""
