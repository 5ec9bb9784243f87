"""Saved pages of the Austin report API, read as feed rows.

Each stored page holds a JSON array of up to ``page_limit`` records whose
field names and value forms differ from the CSV feed. Pages whose body is
not a complete JSON array (cut off mid-transfer) are quarantined; a page
offset fetched more than once counts only its latest valid fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import iso_date, iso_timestamp

RECORDS_SCHEMA = "array<map<string,string>>"

# API field name -> (feed column, target type), in output order.
AUSTIN_API_FIELDS = [
    ("incident_report_number", "Incident_Number", "bigint"),
    ("crime_type", "Highest_Offense_Description", "string"),
    ("ucr_code", "Highest_Offense_Code", "int"),
    ("family_violence", "Family_Violence", "string"),
    ("occ_date_time", "Occurred_Date_Time", "timestamp"),
    ("occ_date", "Occurred_Date", "date"),
    ("rep_date_time", "Report_Date_Time", "timestamp"),
    ("rep_date", "Report_Date", "date"),
    ("location_type", "Location_Type", "string"),
    ("address", "Address", "string"),
    ("zip_code", "Zip_Code", "int"),
    ("council_district", "Council_District", "int"),
    ("sector", "APD_Sector", "string"),
    ("district", "APD_District", "string"),
    ("clearance_status", "Clearance_Status", "string"),
    ("clearance_date", "Clearance_Date", "date"),
    ("latitude", "Latitude", "double"),
    ("longitude", "Longitude", "double"),
]


def _convert(value: str, target: str) -> str:
    if target == "string":
        return value
    if target == "timestamp":
        return iso_timestamp(value)
    if target == "date":
        return iso_date(value)
    return f"TRY_CAST({value} AS {target.upper()})"


def with_validity(pages: DataFrame) -> DataFrame:
    """Add ``records`` (the parsed array) and ``is_valid`` (body is a complete JSON array)."""
    parsed = F.from_json(F.col("body"), RECORDS_SCHEMA)
    return pages.withColumn("records", parsed).withColumn(
        "is_valid", F.col("records").isNotNull() & F.col("body").rlike(r"\]\s*\z")
    )


def invalid_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is not a complete JSON array, for quarantine."""
    return with_validity(pages).where(~F.col("is_valid")).drop("records", "is_valid")


def latest_valid_pages(pages: DataFrame) -> DataFrame:
    """The latest valid fetch of each page offset (ties to the larger page id), with parsed records."""
    valid = with_validity(pages).where(F.col("is_valid"))
    w = Window.partitionBy("page_offset").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return valid.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def _feed_columns(fields) -> list[str]:
    return [f"{_convert(f"r['{api}']", target)} AS {column}" for api, column, target in fields]


def records_as_feed(pages: DataFrame, fields=AUSTIN_API_FIELDS) -> DataFrame:
    """One row per record of each counted page: ``page_id`` then the mapped feed columns."""
    records = latest_valid_pages(pages).select("page_id", F.explode("records").alias("r"))
    return records.selectExpr("page_id", *_feed_columns(fields))


def all_records_as_feed(pages: DataFrame, fields=AUSTIN_API_FIELDS) -> DataFrame:
    """One row per record of every valid page: when and where it was read, then the mapped feed columns.

    ``fetched_at``, ``page_id`` and ``position`` (on the page) order the
    versions of a report, so pages can be merged in any order.
    """
    valid = with_validity(pages).where("is_valid")
    records = valid.select("fetched_at", "page_id", F.posexplode("records").alias("position", "r"))
    return records.selectExpr("fetched_at", "page_id", "position", *_feed_columns(fields))
