"""Raw feed schemas and readers.

Each city's feed is read with a fixed schema: CSV binds columns by position
and never infers types, so a header with odd names (``X-coordinate``,
``Part_1-2``) still lands in the right column. Columnar extracts of the same
feeds are read by name and cast to the same schema, so both kinds of input
give identical DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


AUSTIN_SCHEMA = _schema(
    ("Incident_Number", L),
    ("Highest_Offense_Description", S),
    ("Highest_Offense_Code", I),
    ("Family_Violence", S),
    ("Occurred_Date_Time", S),
    ("Occurred_Date", S),
    ("Occurred_Time", S),
    ("Report_Date_Time", S),
    ("Report_Date", S),
    ("Report_Time", S),
    ("Location_Type", S),
    ("Address", S),
    ("Zip_Code", I),
    ("Council_District", I),
    ("APD_Sector", S),
    ("APD_District", S),
    ("PRA", I),
    ("Census_Tract", D),
    ("Clearance_Status", S),
    ("Clearance_Date", S),
    ("UCR_Category", S),
    ("Category_Description", S),
    ("X_coordinate", I),
    ("Y_coordinate", I),
    ("Latitude", D),
    ("Longitude", D),
    ("Location", S),
)

LA_SCHEMA = _schema(
    ("DR_NO", L),
    ("Date_Rptd", S),
    ("DATE_OCC", S),
    ("TIME_OCC", S),
    ("AREA", I),
    ("AREA_NAME", S),
    ("Rpt_Dist_No", I),
    ("Part_1_2", I),
    ("Crm_Cd", I),
    ("Crm_Cd_Desc", S),
    ("Mocodes", S),
    ("Vict_Age", I),
    ("Vict_Sex", S),
    ("Vict_Descent", S),
    ("Premis_Cd", I),
    ("Premis_Desc", S),
    ("Weapon_Used_Cd", I),
    ("Weapon_Desc", S),
    ("Status", S),
    ("Status_Desc", S),
    ("Crm_Cd_1", I),
    ("Crm_Cd_2", I),
    ("Crm_Cd_3", I),
    ("Crm_Cd_4", I),
    ("LOCATION", S),
    ("Cross_Street", S),
    ("LAT", D),
    ("LON", D),
)

SD_SCHEMA = _schema(
    ("incident_num", S),
    ("date_time", T.TimestampNTZType()),
    ("day_of_week", I),
    ("address_number_primary", I),
    ("address_dir_primary", S),
    ("address_road_primary", S),
    ("address_sfx_primary", S),
    ("address_dir_intersecting", S),
    ("address_road_intersecting", S),
    ("address_sfx_intersecting", S),
    ("call_type", S),
    ("disposition", S),
    ("beat", D),
    ("priority", D),
)

FILE_NAME = "file_name"

# San Diego lookup lists: codes stay text so '05' keeps its leading zero.
BEATS_SCHEMA = _schema(("beat", L), ("neighborhood", S))
CALL_TYPES_SCHEMA = _schema(("call_type", S), ("description", S))
DISPOSITIONS_SCHEMA = _schema(("dispo_code", S), ("description", S))


@dataclass(frozen=True)
class FeedSpec:
    """A city's raw feed: its table name, fixed schema and whether rows carry their file name."""

    city: str
    table: str
    schema: T.StructType
    tracks_file: bool


AUSTIN = FeedSpec("Austin", "austin_reports", AUSTIN_SCHEMA, tracks_file=False)
LOS_ANGELES = FeedSpec("Los Angeles", "la_reports", LA_SCHEMA, tracks_file=True)
SAN_DIEGO = FeedSpec("San Diego", "sd_calls", SD_SCHEMA, tracks_file=True)
FEEDS = {spec.table: spec for spec in (AUSTIN, LOS_ANGELES, SAN_DIEGO)}


def _is_csv(path: str | list[str], fmt: str | None) -> bool:
    if fmt:
        return fmt == "csv"
    first = path[0] if isinstance(path, list) else path
    return first.rstrip("/").lower().endswith(".csv")


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType, **options) -> DataFrame:
    """Read CSV files with a header line and a fixed schema, binding columns by position.

    A glob or a list of paths reads several same-shaped files as one table.
    Inside quotes, commas are text and a doubled quote is one quote. Files
    with line breaks inside quotes need the option ``multiLine=True``, which
    reads each file in one task.
    """
    reader = spark.read.schema(schema).option("header", True).option("enforceSchema", True).option("escape", '"')
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_feed(
    spark: SparkSession,
    path: str | list[str],
    spec: FeedSpec,
    fmt: str | None = None,
    with_file_name: bool | None = None,
    **csv_options,
) -> DataFrame:
    """Read one city's feed with its fixed schema.

    CSV input (``fmt='csv'`` or a ``.csv`` path) is bound by position and,
    for feeds that span several files, tagged with the source file's name.
    Columnar extracts are read by column name with the same schema (plus
    their stored ``file_name`` column), so no footer has to be inspected
    to plan the read.
    """
    keep_file = spec.tracks_file if with_file_name is None else with_file_name
    if _is_csv(path, fmt):
        df = read_csv(spark, path, spec.schema, **csv_options)
        if keep_file:
            return df.select(*spec.schema.names, F.col("_metadata.file_name").alias(FILE_NAME))
        return df
    fields = list(spec.schema.fields) + ([T.StructField(FILE_NAME, S, True)] if keep_file else [])
    return spark.read.schema(T.StructType(fields)).parquet(*(path if isinstance(path, list) else [path]))


class IncidentSources:
    """The input tables of the pipeline, found as ``<root>/<table>.parquet``.

    ``root`` is any folder or object-store prefix holding the feeds, the
    three San Diego lookups and the saved Austin API pages.
    """

    LOOKUPS = ("beat_codes", "call_type_codes", "dispo_codes")

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix

    def path(self, table: str) -> str:
        return f"{self.root}/{table}{self.suffix}"

    def feed(self, spec: FeedSpec) -> DataFrame:
        return read_feed(self.spark, self.path(spec.table), spec)

    def austin(self) -> DataFrame:
        return self.feed(AUSTIN)

    def la(self) -> DataFrame:
        return self.feed(LOS_ANGELES)

    def sd(self) -> DataFrame:
        return self.feed(SAN_DIEGO)

    def table(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(self.path(name))

    def beats(self) -> DataFrame:
        return self.table("beat_codes", BEATS_SCHEMA)

    def call_types(self) -> DataFrame:
        return self.table("call_type_codes", CALL_TYPES_SCHEMA)

    def dispositions(self) -> DataFrame:
        return self.table("dispo_codes", DISPOSITIONS_SCHEMA)

    def api_pages(self) -> DataFrame:
        return self.table("austin_api_pages")
