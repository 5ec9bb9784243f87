"""Build every mart object into one catalog namespace and report the key checks.

Order: normalized city tables (month-partitioned) and the three dimensions
(written concurrently), the staging views over the normalized tables, the San Diego call fact and
the unified fact (clustered by city and crime date). The key checks run on
the staging views at warn severity: a failure is reported in the returned
rows and never stops or changes the build. Every object is replaced, so
building twice gives the same objects and the same report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import marts, quality, staging
from blotter.plans.concurrency import run_all
from blotter.plans.model import IncidentModel
from blotter.session import run_dir
from blotter.sources.feeds import IncidentSources
from blotter.sources.sinks import create_database, write_clustered_table, write_month_partitioned, write_table

NORMALIZED_TABLES = {
    "stage_austin": "normalized_austin",
    "stage_la": "normalized_la",
    "stage_sd": "normalized_sd",
}


def build_marts(
    spark: SparkSession,
    sources: IncidentSources,
    target_db: str,
    location: str,
    limit: int | None = None,
) -> DataFrame:
    """Build the marts of ``sources`` into ``target_db`` stored at ``location``; return the check report.

    ``limit`` makes a test run: each staging view returns at most that
    many repeatable rows.
    """
    create_database(spark, target_db, location)
    model = IncidentModel(sources)
    normalized = {
        "normalized_austin": model.normalized_austin(),
        "normalized_la": model.normalized_la(),
        "normalized_sd": model.normalized_sd(),
    }
    def publish(table: str, df: DataFrame):
        return lambda: write_month_partitioned(
            df, f"{location}/{table}", tiebreak=("incident_num",), table=f"{target_db}.{table}"
        )

    def dimension(name: str, df: DataFrame):
        return lambda: write_table(df, f"{target_db}.{name}")

    run_all(
        [publish(table, df) for table, df in normalized.items()]
        + [
            dimension("dim_areas", model.dim_areas()),
            dimension("dim_call_types", model.dim_call_types()),
            dimension("dim_dispositions", model.dim_dispositions()),
        ]
    )

    for view, table in NORMALIZED_TABLES.items():
        staging.create_staging_view(spark, f"{target_db}.{view}", f"{target_db}.{table}", view, limit)

    staged = {view: spark.table(f"{target_db}.{view}") for view in NORMALIZED_TABLES}
    sd_fact = marts.fact_sd(
        staged["stage_sd"],
        spark.table(f"{target_db}.dim_call_types"),
        spark.table(f"{target_db}.dim_dispositions"),
        spark.table(f"{target_db}.dim_areas"),
    )
    write_table(sd_fact, f"{target_db}.fact_sd")
    fact = marts.fact_incidents(staged["stage_austin"], staged["stage_la"], spark.table(f"{target_db}.fact_sd"))
    write_clustered_table(fact, f"{target_db}.fact_incidents", ("city", "crime_date"), ("incident_num",))

    return quality.quality_report(staged)


def build_marts_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the marts of the tables under ``root`` into a fresh namespace under the shared folder."""
    location = run_dir(spark, "marts")
    name = "marts_" + location.rsplit("-", 1)[-1]
    return build_marts(spark, IncidentSources(spark, root), name, location)
