"""The whole load from downloaded CSV exports: landed files, published city tables and the unified fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import audits, marts, staging
from blotter.plans.concurrency import run_all
from blotter.plans.publishing import publish_city, read_published
from blotter.session import run_dir, scratch_database
from blotter.sources.csv_documents import read_documents
from blotter.sources.feeds import AUSTIN, LOS_ANGELES, SAN_DIEGO, FeedSpec, IncidentSources
from blotter.sources.sinks import write_clustered_table, write_parquet


def load_exports(spark: SparkSession, exports: DataFrame, lookups: IncidentSources, location: str, table: str) -> None:
    """Build the catalog table ``table`` with the unified incident fact of ``exports``.

    ``exports`` holds one CSV document per row: ``city`` and ``body``. Every
    record counts, repeats included. Each city's records land as Parquet
    under ``<location>/landing`` and are published by month of crime date
    under ``<location>/normalized``; the three cities run concurrently.
    """

    def load(spec: FeedSpec):
        def run() -> None:
            landed = f"{location}/landing/{spec.table}"
            write_parquet(read_documents(exports.where(F.col("city") == spec.city), spec.schema), landed)
            publish_city(spark, spec.city, spark.read.schema(spec.schema).parquet(landed), f"{location}/normalized/{spec.table}")

        return run

    specs = (AUSTIN, LOS_ANGELES, SAN_DIEGO)
    run_all([load(spec) for spec in specs])
    austin, la, calls = (read_published(spark, f"{location}/normalized/{spec.table}") for spec in specs)
    sd_fact = marts.fact_sd(
        staging.stage_sd(calls),
        marts.dim_call_types(lookups.call_types()),
        marts.dim_dispositions(lookups.dispositions()),
        marts.dim_areas(lookups.beats()),
    )
    fact = marts.fact_incidents(staging.stage_austin(austin), staging.stage_la(la), sd_fact)
    write_clustered_table(fact, table, ("city", "crime_date"), ("incident_num",))


def csv_to_fact(spark: SparkSession, root: str) -> DataFrame:
    """The unified incident fact of the downloaded CSV exports under ``root``, written as a table and read back."""
    sources = IncidentSources(spark, root)
    table = f"{scratch_database(spark, 'csv_to_fact')}.fact_incidents"
    load_exports(spark, sources.table("feed_csv_files"), sources, run_dir(spark, "csv_to_fact"), table)
    return spark.table(table)


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """What became of every record of the CSV exports under ``root``, file by file, on the way into the fact."""
    sources = IncidentSources(spark, root)
    return audits.load_audit(
        sources.table("feed_csv_files"),
        marts.dim_call_types(sources.call_types()),
        marts.dim_dispositions(sources.dispositions()),
        marts.dim_areas(sources.beats()),
    )
