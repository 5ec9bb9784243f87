"""Dimensions and facts: the San Diego call fact and the unified incident fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import DEFAULT_BROADCAST_MAX_ROWS, broadcast_small

c = F.col

FACT_COLUMNS = (
    "incident_num",
    "city",
    "crime_datetime",
    "crime_date",
    "crime_code",
    "crime_description",
    "area_code",
    "area_name",
    "status",
)

SD_FACT_COLUMNS = (
    "incident_num",
    "crime_datetime",
    "crime_date",
    "day_of_week",
    "address_number_primary",
    "address_dir_primary",
    "address_road_primary",
    "address_sfx_primary",
    "address_dir_intersecting",
    "address_road_intersecting",
    "address_sfx_intersecting",
    "crime_code",
    "crime_description",
    "status",
    "status_description",
    "area_code",
    "area_name",
    "priority",
    "priority_description",
)


def dim_areas(beats: DataFrame) -> DataFrame:
    """Beat list as the area dimension: ``area_code``, ``area_name``."""
    return beats.selectExpr("CAST(beat AS BIGINT) AS area_code", "neighborhood AS area_name")


def dim_call_types(call_types: DataFrame) -> DataFrame:
    """Call-type dimension, every listed row kept (repeated keys included)."""
    return call_types.selectExpr("CAST(call_type AS STRING) AS call_type", "description")


def dim_dispositions(dispositions: DataFrame) -> DataFrame:
    """Disposition dimension: ``dispo_code``, ``description``."""
    return dispositions.selectExpr("CAST(dispo_code AS STRING) AS dispo_code", "description")


def one_description_per_call_type(call_types: DataFrame) -> DataFrame:
    """The smallest description of each call type, so a repeated key matches once."""
    return call_types.groupBy("call_type").agg(F.min("description").alias("description"))


def fact_sd(
    staged_calls: DataFrame,
    call_types: DataFrame,
    dispositions: DataFrame,
    areas: DataFrame,
    how: str = "inner",
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """San Diego call fact, 19 columns: staged calls joined to the three lookups.

    Matching is exact. With ``how='inner'`` a call missing from any lookup
    is dropped and a call type listed twice doubles the call; ``how='left'``
    keeps every call with NULL descriptions. ``call_types`` is the call-type
    dimension as given (pass :func:`one_description_per_call_type` of it to
    stop repeated keys multiplying calls). Each lookup is broadcast after a
    size check, so the calls are never shuffled.
    """
    ct, dispo, area = broadcast_small(
        [
            call_types.selectExpr("call_type AS ct_key", "description AS crime_description"),
            dispositions.selectExpr("dispo_code AS dispo_key", "description AS status_description"),
            areas.selectExpr("area_code AS area_key", "area_name"),
        ],
        broadcast_max_rows,
    )
    joined = (
        staged_calls.join(ct, staged_calls["call_type"] == ct["ct_key"], how)
        .join(dispo, c("disposition") == c("dispo_key"), how)
        .join(area, c("beat") == c("area_key"), how)
    )
    return joined.selectExpr(
        *SD_FACT_COLUMNS[:11],
        "call_type AS crime_code",
        "crime_description",
        "disposition AS status",
        "status_description",
        "beat AS area_code",
        "area_name",
        "priority",
        "priority_description",
    )


def conform_austin(staged: DataFrame) -> DataFrame:
    """Austin staging rows in the nine fact columns; ``area_name`` is empty text."""
    return staged.selectExpr(
        "incident_num",
        "'Austin' AS city",
        "crime_datetime",
        "crime_date",
        "CAST(crime_code AS STRING) AS crime_code",
        "crime_description",
        "CAST(zip_code AS BIGINT) AS area_code",
        "'' AS area_name",
        "clearance_status AS status",
    )


def conform_la(staged: DataFrame) -> DataFrame:
    """Los Angeles staging rows in the nine fact columns; status is its description."""
    return staged.selectExpr(
        "incident_num",
        "'Los Angeles' AS city",
        "crime_datetime",
        "crime_date",
        "CAST(crime_code AS STRING) AS crime_code",
        "crime_description",
        "CAST(area_code AS BIGINT) AS area_code",
        "area_name",
        "status_description AS status",
    )


def conform_sd(sd_fact: DataFrame) -> DataFrame:
    """San Diego call-fact rows in the nine fact columns; status is the disposition description."""
    return sd_fact.selectExpr(
        "incident_num",
        "'San Diego' AS city",
        "crime_datetime",
        "crime_date",
        "crime_code",
        "crime_description",
        "area_code",
        "area_name",
        "status_description AS status",
    )


def fact_incidents(staged_austin: DataFrame, staged_la: DataFrame, sd_fact: DataFrame) -> DataFrame:
    """Unified incident fact: the three conformed parts stacked, duplicates kept.

    The stack is a narrow union, so downstream aggregations combine
    partially in each branch's tasks before any shuffle.
    """
    parts = [conform_austin(staged_austin), conform_la(staged_la), conform_sd(sd_fact)]
    return reduce(DataFrame.unionByName, parts)
