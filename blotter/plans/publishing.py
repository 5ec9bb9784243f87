"""Publishing: landed feeds to normalized, month-partitioned city tables, and the daily full refresh."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import normalize
from blotter.plans import landing
from blotter.plans.concurrency import run_all
from blotter.plans.layers import NORMALIZED_AUSTIN_SQL, NORMALIZED_LA_SQL, NORMALIZED_SD_SQL
from blotter.session import run_dir
from blotter.sources.feeds import AUSTIN, LOS_ANGELES, SAN_DIEGO, IncidentSources
from blotter.sources.sinks import read_month_partitioned, write_month_partitioned

NORMALIZERS = {
    AUSTIN.city: normalize.normalize_austin,
    LOS_ANGELES.city: normalize.normalize_la,
    SAN_DIEGO.city: normalize.normalize_sd,
}


def publish_city(spark: SparkSession, city: str, landed: DataFrame, table_path: str, table: str | None = None) -> None:
    """Normalize a city's landed rows and replace its month-partitioned table."""
    normalized = NORMALIZERS[city](landed)
    write_month_partitioned(normalized, table_path, "crime_date", tiebreak=("incident_num",), table=table)


def read_published(spark: SparkSession, table_path: str, start=None, end=None) -> DataFrame:
    """A published city table, without its month column; a date range reads only overlapping months."""
    return read_month_partitioned(spark, table_path, start, end)


@dataclass(frozen=True)
class CityTargets:
    """Where one city's feed comes from and where its landed and published data go."""

    city: str
    input_path: str | list[str]
    landing_path: str
    table_path: str
    input_format: str | None = None
    landing_files: int | None = landing.LANDING_FILES
    files_per_year: int = landing.SD_FILES_PER_YEAR
    csv_options: dict = field(default_factory=dict)


def full_refresh(spark: SparkSession, targets: list[CityTargets]) -> DataFrame:
    """Land every feed, then publish every city; every write replaces its target.

    Returns one row per written dataset (city, layer, rows). Rerunning, or
    rerunning after a failure midway, leaves the same datasets as a single
    clean run because each step overwrites its whole target. The three
    landings run concurrently, then the three publications.
    """
    def land(t: CityTargets):
        if t.city == SAN_DIEGO.city:
            return lambda: landing.land_sd(spark, t.input_path, t.landing_path, None, t.files_per_year, t.input_format, replace_all=True, **t.csv_options)
        if t.city == AUSTIN.city:
            return lambda: landing.land_austin(spark, t.input_path, t.landing_path, t.landing_files, t.input_format, **t.csv_options)
        return lambda: landing.land_la(spark, t.input_path, t.landing_path, t.landing_files, t.input_format, **t.csv_options)

    def landed(t: CityTargets) -> DataFrame:
        if t.city == SAN_DIEGO.city:
            return landing.read_landed_sd(spark, t.landing_path)
        return spark.read.parquet(t.landing_path)

    def publish(t: CityTargets):
        return lambda: publish_city(spark, t.city, landed(t).drop(landing.SOURCE_YEAR), t.table_path)

    def count(t: CityTargets):
        return lambda: [
            (t.city, "landing", landed(t).count()),
            (t.city, "normalized", spark.read.parquet(t.table_path).count()),
        ]

    run_all([land(t) for t in targets])
    run_all([publish(t) for t in targets])
    counts = [row for rows in run_all([count(t) for t in targets]) for row in rows]
    return spark.createDataFrame(counts, "city string, layer string, rows bigint")


def _targets(spark: SparkSession, root: str, job: str) -> list[CityTargets]:
    sources = IncidentSources(spark, root)
    base = run_dir(spark, job)
    return [
        CityTargets(spec.city, sources.path(spec.table), f"{base}/landing/{spec.table}", f"{base}/normalized/{spec.table}")
        for spec in (AUSTIN, LOS_ANGELES, SAN_DIEGO)
    ]


def full_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of the three cities into a fresh folder under the shared work area."""
    return full_refresh(spark, _targets(spark, root, "full_refresh"))


def _publish_job(spark: SparkSession, root: str, city: str, table: str) -> DataFrame:
    sources = IncidentSources(spark, root)
    path = f"{run_dir(spark, 'publish')}/{table}"
    spec = {s.city: s for s in (AUSTIN, LOS_ANGELES, SAN_DIEGO)}[city]
    publish_city(spark, city, sources.feed(spec), path)
    return read_published(spark, path)


def publish_austin_job(spark: SparkSession, root: str) -> DataFrame:
    return _publish_job(spark, root, AUSTIN.city, AUSTIN.table)


def publish_la_job(spark: SparkSession, root: str) -> DataFrame:
    return _publish_job(spark, root, LOS_ANGELES.city, LOS_ANGELES.table)


def publish_sd_job(spark: SparkSession, root: str) -> DataFrame:
    return _publish_job(spark, root, SAN_DIEGO.city, SAN_DIEGO.table)


def published_date_range(spark: SparkSession, root: str, start="2020-01-01", end="2020-12-31") -> DataFrame:
    """Publish the three cities, then read them back for an inclusive crime-date range.

    The range becomes a filter on the month partition column, so only the
    overlapping month folders are read.
    """
    sources = IncidentSources(spark, root)
    base = run_dir(spark, "published_date_range")
    specs = (AUSTIN, LOS_ANGELES, SAN_DIEGO)

    def publish(spec):
        return lambda: publish_city(spark, spec.city, sources.feed(spec), f"{base}/{spec.table}")

    run_all([publish(spec) for spec in specs])
    parts = []
    for spec in specs:
        rows = read_published(spark, f"{base}/{spec.table}", start, end)
        parts.append(
            rows.select(
                F.lit(spec.city).alias("city"),
                F.col("incident_num").cast("string").alias("incident_num"),
                "crime_datetime",
                "crime_date",
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Expected-result SQL over the input tables, as DuckDB reads them.

FULL_REFRESH_SQL = """
SELECT 'Austin' AS city, 'landing' AS layer, COUNT(*) AS rows FROM austin_reports
UNION ALL SELECT 'Austin', 'normalized', COUNT(*) FROM austin_reports
UNION ALL SELECT 'Los Angeles', 'landing', COUNT(*) FROM la_reports
UNION ALL SELECT 'Los Angeles', 'normalized', COUNT(*) FROM la_reports
UNION ALL SELECT 'San Diego', 'landing', COUNT(*) FROM sd_calls
UNION ALL SELECT 'San Diego', 'normalized', COUNT(*) FROM sd_calls
"""

PUBLISHED_DATE_RANGE_SQL = f"""
SELECT 'Austin' AS city, CAST(incident_num AS VARCHAR) AS incident_num, crime_datetime, crime_date
FROM ({NORMALIZED_AUSTIN_SQL}) a WHERE crime_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
UNION ALL
SELECT 'Los Angeles', CAST(incident_num AS VARCHAR), crime_datetime, crime_date
FROM ({NORMALIZED_LA_SQL}) l WHERE crime_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
UNION ALL
SELECT 'San Diego', incident_num, crime_datetime, crime_date
FROM ({NORMALIZED_SD_SQL}) s WHERE crime_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
"""
