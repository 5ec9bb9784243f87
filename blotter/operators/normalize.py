"""Per-city normalization: rename, parse and decode in one projection.

Each function is a pure ``DataFrame -> DataFrame`` projection with no
action, so it runs the same in batch and streaming plans and Catalyst
collapses it with whatever follows. One row comes out per input row. The
projections are Spark SQL expressions handed over in a single
``selectExpr`` call, which keeps plan construction cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.functions import (
    calendar_date,
    clearance_sql,
    date_mdy,
    date_of_timestamp_12h,
    date_plus_hhmm,
    strip_first_char_sql,
    timestamp_12h,
    truncate_to_int_sql,
    victim_descent_sql,
    victim_sex_sql,
)


def _as(expr: str, name: str) -> str:
    return f"{expr} AS {name}"


def _renames(pairs: list[tuple[str, str]]) -> list[str]:
    return [f"`{src}` AS {dst}" for src, dst in pairs]


AUSTIN_SQL = [
    _as("Incident_Number", "incident_num"),
    _as(timestamp_12h("Occurred_Date_Time"), "crime_datetime"),
    _as(date_mdy("Occurred_Date"), "crime_date"),
    _as(timestamp_12h("Report_Date_Time"), "report_datetime"),
    _as(date_mdy("Report_Date"), "report_date"),
    *_renames(
        [
            ("Highest_Offense_Code", "crime_code"),
            ("Highest_Offense_Description", "crime_description"),
            ("Family_Violence", "family_violence"),
            ("Location_Type", "location_type"),
            ("Address", "address"),
            ("Zip_Code", "zip_code"),
            ("Council_District", "council_district"),
            ("APD_Sector", "apd_sector"),
            ("APD_District", "apd_district"),
            ("PRA", "pra"),
            ("Census_Tract", "census_tract"),
        ]
    ),
    _as(clearance_sql("Clearance_Status"), "clearance_status"),
    _as(date_mdy("Clearance_Date"), "clearance_date"),
    *_renames([("UCR_Category", "ucr_category"), ("Category_Description", "category_description")]),
]

LA_SQL = [
    _as("DR_NO", "incident_num"),
    _as(date_plus_hhmm(date_of_timestamp_12h("DATE_OCC"), "TIME_OCC"), "crime_datetime"),
    _as(date_of_timestamp_12h("DATE_OCC"), "crime_date"),
    _as(date_of_timestamp_12h("Date_Rptd"), "report_date"),
    *_renames(
        [
            ("Crm_Cd", "crime_code"),
            ("Crm_Cd_Desc", "crime_description"),
            ("AREA", "area_code"),
            ("AREA_NAME", "area_name"),
            ("Rpt_Dist_No", "rpt_dist_num"),
            ("Part_1_2", "part_1_2"),
            ("Mocodes", "mocodes"),
            ("Vict_Age", "vict_age"),
        ]
    ),
    _as(victim_sex_sql("Vict_Sex"), "vict_sex"),
    _as(victim_descent_sql("Vict_Descent"), "vict_descent"),
    *_renames(
        [
            ("Premis_Cd", "premis_code"),
            ("Premis_Desc", "premis_description"),
            ("Weapon_Used_Cd", "weapon_used_code"),
            ("Weapon_Desc", "weapon_description"),
            ("Status", "status"),
            ("Status_Desc", "status_description"),
            ("Crm_Cd_1", "crime_code_1"),
            ("Crm_Cd_2", "crime_code_2"),
            ("Crm_Cd_3", "crime_code_3"),
            ("Crm_Cd_4", "crime_code_4"),
            ("LOCATION", "location"),
            ("Cross_Street", "cross_street"),
            ("LAT", "latitude"),
            ("LON", "longtitude"),
        ]
    ),
]

SD_ADDRESS_COLUMNS = (
    "address_number_primary",
    "address_dir_primary",
    "address_road_primary",
    "address_sfx_primary",
    "address_dir_intersecting",
    "address_road_intersecting",
    "address_sfx_intersecting",
)

SD_SQL = [
    _as(strip_first_char_sql("incident_num"), "incident_num"),
    _as("CAST(date_time AS TIMESTAMP_NTZ)", "crime_datetime"),
    _as(calendar_date("date_time"), "crime_date"),
    "day_of_week",
    *SD_ADDRESS_COLUMNS,
    "call_type",
    "disposition",
    _as(truncate_to_int_sql("beat"), "beat"),
    _as(truncate_to_int_sql("priority"), "priority"),
]


def normalize_austin(raw: DataFrame) -> DataFrame:
    """Austin reports, 27 raw columns to 20.

    Timestamps and dates parse strictly (malformed text gives NULL);
    clearance codes decode; time-only fields, coordinates and the location
    pair are dropped. The occurrence date and timestamp are parsed from
    their own columns and may disagree.
    """
    return raw.selectExpr(*AUSTIN_SQL)


def normalize_la(raw: DataFrame) -> DataFrame:
    """Los Angeles reports, 28 columns renamed; dates parsed, timestamp built, victims decoded.

    The occurrence timestamp is the occurrence date at the 'HHmm' time;
    the time part of ``DATE_OCC`` itself is ignored.
    """
    return raw.selectExpr(*LA_SQL)


def normalize_sd(raw: DataFrame) -> DataFrame:
    """San Diego calls: id without its first character, call date added, beat and priority truncated to int.

    ``beat`` and ``priority`` may already be integers (landed data); the
    truncation is then a no-op.
    """
    return raw.selectExpr(*SD_SQL)
