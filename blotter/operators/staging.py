"""Typed staging layer over the normalized city tables.

Staging only widens types: 64-bit integers everywhere, fixed-scale
decimals for the census tract and coordinates, a numeric San Diego id and
the priority label. Each column is a Spark SQL expression, so the same
definition yields a DataFrame (``selectExpr``) and a catalog view
(``CREATE VIEW ... AS SELECT``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.codes import priority_sql
from blotter.functions.numbers import digits_to_bigint_sql
from blotter.operators.sampling import first_n
from blotter.sources.sinks import publish_view

DECIMAL = "DECIMAL(38,9)"


def _big(name: str) -> str:
    return f"CAST({name} AS BIGINT) AS {name}"


def _dec(name: str) -> str:
    return f"TRY_CAST({name} AS {DECIMAL}) AS {name}"


STAGE_AUSTIN_SQL = [
    _big("incident_num"),
    "crime_datetime",
    "crime_date",
    "report_datetime",
    "report_date",
    _big("crime_code"),
    "crime_description",
    "family_violence",
    "location_type",
    "address",
    _big("zip_code"),
    _big("council_district"),
    "apd_sector",
    "apd_district",
    _big("pra"),
    _dec("census_tract"),
    "clearance_status",
    "clearance_date",
    "ucr_category",
    "category_description",
]

STAGE_LA_SQL = [
    _big("incident_num"),
    "crime_datetime",
    "crime_date",
    "report_date",
    _big("crime_code"),
    "crime_description",
    _big("area_code"),
    "area_name",
    _big("rpt_dist_num"),
    _big("part_1_2"),
    "mocodes",
    _big("vict_age"),
    "vict_sex",
    "vict_descent",
    _big("premis_code"),
    "premis_description",
    _big("weapon_used_code"),
    "weapon_description",
    "status",
    "status_description",
    _big("crime_code_1"),
    _big("crime_code_2"),
    _big("crime_code_3"),
    _big("crime_code_4"),
    "location",
    "cross_street",
    _dec("latitude"),
    _dec("longtitude"),
]

STAGE_SD_SQL = [
    f"{digits_to_bigint_sql('incident_num')} AS incident_num",
    "crime_datetime",
    "crime_date",
    _big("day_of_week"),
    _big("address_number_primary"),
    "address_dir_primary",
    "address_road_primary",
    "address_sfx_primary",
    "address_dir_intersecting",
    "address_road_intersecting",
    "address_sfx_intersecting",
    "call_type",
    "disposition",
    _big("beat"),
    _big("priority"),
    f"{priority_sql('priority')} AS priority_description",
]

STAGE_SQL = {"stage_austin": STAGE_AUSTIN_SQL, "stage_la": STAGE_LA_SQL, "stage_sd": STAGE_SD_SQL}


def stage_austin(normalized: DataFrame) -> DataFrame:
    """Austin staging columns from normalized Austin rows."""
    return normalized.selectExpr(*STAGE_AUSTIN_SQL)


def stage_la(normalized: DataFrame) -> DataFrame:
    """Los Angeles staging columns from normalized LA rows."""
    return normalized.selectExpr(*STAGE_LA_SQL)


def stage_sd(normalized: DataFrame) -> DataFrame:
    """San Diego staging columns from normalized SD rows."""
    return normalized.selectExpr(*STAGE_SD_SQL)


def create_staging_view(spark: SparkSession, view: str, source_table: str, model: str, limit: int | None = None) -> None:
    """Publish a staging model as a catalog view over a normalized table.

    ``limit`` reproduces the test-run cut: the view then returns at most
    that many rows, those that :func:`dev_limit` takes, so repeated reads agree.
    """
    rows = f"SELECT {', '.join(STAGE_SQL[model])} FROM {source_table}"
    if limit is not None:
        columns = spark.sql(f"{rows} LIMIT 0").columns
        rows = f"SELECT * FROM ({rows}) ORDER BY xxhash64({', '.join(columns)}), {', '.join(columns)} LIMIT {int(limit)}"
    publish_view(spark, view, rows)


def dev_limit(staged: DataFrame, n: int = 100) -> DataFrame:
    """Cut a staging DataFrame to at most ``n`` rows, the same rows for the same input and ``n``."""
    return first_n(staged, n)
