"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit the pipeline at any scale: adaptive execution re-plans
# joins and coalesces small shuffle partitions at run time, and the skew
# handling splits oversized join partitions (one ZIP code, one LA area and
# one call type each hold a tenth of their city's rows). Shuffles start
# fine-grained (2048 partitions) and are coalesced to about 256 MB each
# after their map side runs; range-partitioned writes cannot be split later,
# so the starting count must be generous. Streaming state (report numbers
# already seen) lives in RocksDB on local disk rather than on the heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2048",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "blotter", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Written tables that cut lineage, landing and output folders of the
    registered jobs live below it, so every executor can reach them.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for the cluster")
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/blotter/{job}-{uuid.uuid4().hex[:12]}"


def scratch_database(spark: SparkSession, job: str) -> str:
    """Create a fresh catalog namespace stored under the shared folder; return its name."""
    name = f"blotter_{job}_{uuid.uuid4().hex[:8]}"
    location = run_dir(spark, job)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name
