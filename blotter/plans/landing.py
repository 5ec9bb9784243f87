"""Landing: raw feeds to columnar files, unchanged.

Nothing is parsed, trimmed, filtered or deduplicated. Austin and Los
Angeles land as one folder each; San Diego lands one folder per source
year, and a reload replaces only the years it carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import truncate_to_int_sql
from blotter.session import run_dir
from blotter.sources.feeds import AUSTIN, LOS_ANGELES, SAN_DIEGO, FeedSpec, IncidentSources, read_feed
from blotter.sources.sinks import write_parquet

LANDING_FILES = 24
SD_FILES_PER_YEAR = 4
SOURCE_YEAR = "source_year"


def land_feed(
    spark: SparkSession,
    spec: FeedSpec,
    input_path: str | list[str],
    landing_path: str,
    num_files: int | None = LANDING_FILES,
    fmt: str | None = None,
    **csv_options,
) -> None:
    """Read one feed with its fixed schema and replace ``landing_path`` with its raw columns.

    ``num_files`` keeps the landed layout fixed (24 files by default); at
    very large inputs pass ``None`` to let adaptive execution size the
    files instead.
    """
    raw = read_feed(spark, input_path, spec, fmt=fmt, with_file_name=False, **csv_options)
    write_parquet(raw, landing_path, num_files)


def land_austin(spark: SparkSession, input_path, landing_path: str, num_files: int | None = LANDING_FILES, fmt=None, **csv_options) -> None:
    """Land the Austin report feed (27 columns)."""
    land_feed(spark, AUSTIN, input_path, landing_path, num_files, fmt, **csv_options)


def land_la(spark: SparkSession, input_path, landing_path: str, num_files: int | None = LANDING_FILES, fmt=None, **csv_options) -> None:
    """Land the Los Angeles feed; a glob or list reads its source files as one table (28 columns)."""
    land_feed(spark, LOS_ANGELES, input_path, landing_path, num_files, fmt, **csv_options)


def sd_landing_rows(raw_calls: DataFrame) -> DataFrame:
    """San Diego calls as landed: beat and priority truncated to int, plus the file's four-digit year."""
    columns = [
        f"{truncate_to_int_sql(name)} AS {name}" if name in ("beat", "priority") else name
        for name in SAN_DIEGO.schema.names
    ]
    year = "regexp_extract(file_name, '([0-9]{4})', 1)"
    return raw_calls.selectExpr(*columns, f"CAST(nullif({year}, '') AS INT) AS {SOURCE_YEAR}")


def land_sd(
    spark: SparkSession,
    input_path,
    landing_root: str,
    years: list[int] | None = None,
    files_per_year: int = SD_FILES_PER_YEAR,
    fmt=None,
    replace_all: bool = False,
    **csv_options,
) -> list[int | None]:
    """Land San Diego calls into ``<landing_root>/source_year=<year>``, one folder per source year.

    Only the folders of the years written are replaced; with ``replace_all``
    the whole landing area is, so a year that left the feed is gone. ``years``
    restricts the load to those source years. Rows whose file name has no
    year land in the default partition (NULL). Returns the years written.

    One narrow pass finds the years; then all of them are written in one
    pass, ``files_per_year`` files each.
    """
    rows = sd_landing_rows(read_feed(spark, input_path, SAN_DIEGO, fmt=fmt, with_file_name=True, **csv_options))
    year = F.col(SOURCE_YEAR)
    if years is not None:
        rows = rows.where(year.isin(years))
    found = sorted((r[SOURCE_YEAR] for r in rows.select(SOURCE_YEAR).distinct().collect()), key=lambda y: (y is not None, y))
    # Each year has its own range of tasks, and every task writes one file.
    place = F.coalesce(F.array_position(F.array(*[F.lit(y).cast("int") for y in found]), year), F.lit(1)) - 1
    task = place * files_per_year + F.pmod(F.xxhash64("incident_num", "date_time"), F.lit(files_per_year))
    (
        rows.repartitionById(max(1, len(found) * files_per_year), task.cast("int"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .partitionBy(SOURCE_YEAR)
        .parquet(landing_root)
    )
    return found


def read_landed_sd(spark: SparkSession, landing_root: str) -> DataFrame:
    """All landed San Diego years as one table, with ``source_year`` from the folder names."""
    return spark.read.parquet(landing_root)


# Jobs over a folder of input tables: land into a fresh folder under the
# shared work area and return what was landed, read back.


def land_austin_job(spark: SparkSession, root: str) -> DataFrame:
    target = run_dir(spark, "land_austin")
    land_austin(spark, IncidentSources(spark, root).path(AUSTIN.table), target)
    return spark.read.parquet(target)


def land_la_job(spark: SparkSession, root: str) -> DataFrame:
    target = run_dir(spark, "land_la")
    land_la(spark, IncidentSources(spark, root).path(LOS_ANGELES.table), target)
    return spark.read.parquet(target)


def land_sd_job(spark: SparkSession, root: str) -> DataFrame:
    target = run_dir(spark, "land_sd")
    land_sd(spark, IncidentSources(spark, root).path(SAN_DIEGO.table), target)
    return read_landed_sd(spark, target)


def reload_sd_year(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Land every source year, then reload one; return landed rows per source year."""
    target = run_dir(spark, "reload_sd_year")
    source = IncidentSources(spark, root).path(SAN_DIEGO.table)
    land_sd(spark, source, target)
    land_sd(spark, source, target, years=[year])
    return read_landed_sd(spark, target).groupBy(SOURCE_YEAR).agg(F.count(F.lit(1)).alias("rows"))


# Expected-result SQL over the input tables, as DuckDB reads them.

LANDED_AUSTIN_SQL = "SELECT * FROM austin_reports"

LANDED_LA_SQL = "SELECT * EXCLUDE (file_name) FROM la_reports"

LANDED_SD_SQL = """
SELECT * EXCLUDE (beat, priority, file_name) REPLACE (CAST(date_time AS TIMESTAMP) AS date_time),
       TRY_CAST(trunc(beat) AS INTEGER) AS beat, TRY_CAST(trunc(priority) AS INTEGER) AS priority,
       CAST(NULLIF(regexp_extract(file_name, '([0-9]{4})', 1), '') AS INTEGER) AS source_year
FROM sd_calls
"""

RELOAD_SD_YEAR_SQL = """
SELECT CAST(NULLIF(regexp_extract(file_name, '([0-9]{4})', 1), '') AS INTEGER) AS source_year, COUNT(*) AS rows
FROM sd_calls GROUP BY 1
"""
