"""Structured Streaming jobs over arriving feed files.

Every job keeps its progress in a checkpoint folder, so it can be stopped
and restarted at any point without losing or repeating rows:

* append jobs write through Spark's file sink, whose commit log makes each
  micro-batch's files visible exactly once;
* aggregate jobs run in complete mode and write their (small) result anew
  on every micro-batch, which is idempotent when a batch is replayed.

``run_to_end`` processes every file available now and stops, the
incremental form of the daily reload. The transformations are the batch
ones (normalization, staging, lookup joins), so a stream over all files
equals the batch job over the same input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions import month_start, truncate_to_int_sql
from blotter.operators import marts, normalize, staging, versions
from blotter.operators.episodes import call_episodes
from blotter.operators.reports import SD_ADDRESS_SQL
from blotter.sources.feeds import AUSTIN, LOS_ANGELES, SAN_DIEGO, IncidentSources
from blotter.sources.sinks import replace_partitions
from blotter.streaming.sources import read_feed_stream


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now query has processed everything, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_files(df: DataFrame, output_path: str, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Start an available-now append of ``df`` to Parquet files at ``output_path``."""
    writer = df.writeStream.format("parquet").option("path", output_path).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.outputMode("append").trigger(availableNow=True).start()


def rewrite_table_each_batch(df: DataFrame, table: str, location_root: str, checkpoint: str) -> StreamingQuery:
    """Start an available-now complete-mode query that replaces catalog table ``table`` with the full result per batch.

    Each batch writes a new folder under ``location_root`` and then repoints
    the table, so readers always find a whole result.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        path = _version_path(location_root, epoch_id)
        batch.write.parquet(path)
        spark = batch.sparkSession
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, path=path, source="parquet")

    return (
        df.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _version_path(location_root: str, epoch_id: int) -> str:
    return f"{location_root.rstrip('/')}/epoch-{epoch_id}-{uuid.uuid4().hex[:8]}"


def stream_ingest(spark: SparkSession, source_dir: str, output_path: str, checkpoint: str, fmt: str = "csv", file_glob: str | None = None) -> None:
    """Normalize newly arrived San Diego call files, each exactly once, into an append-only table."""
    calls = read_feed_stream(spark, source_dir, SAN_DIEGO, fmt, file_glob)
    run_to_end(append_to_files(normalize.normalize_sd(calls), output_path, checkpoint))


def stream_fact_sd(
    spark: SparkSession,
    source_dir: str,
    lookups: IncidentSources,
    output_path: str,
    checkpoint: str,
    fmt: str = "csv",
    file_glob: str | None = None,
) -> None:
    """Append the San Diego call fact of arriving calls, joined to the static lookups."""
    calls = read_feed_stream(spark, source_dir, SAN_DIEGO, fmt, file_glob)
    staged = staging.stage_sd(normalize.normalize_sd(calls))
    fact = marts.fact_sd(
        staged,
        marts.dim_call_types(lookups.call_types()),
        marts.dim_dispositions(lookups.dispositions()),
        marts.dim_areas(lookups.beats()),
    )
    run_to_end(append_to_files(fact, output_path, checkpoint))


def stream_dedupe_reports(
    spark: SparkSession, source_dir: str, output_path: str, checkpoint: str, fmt: str = "csv", file_glob: str | None = None
) -> None:
    """Append the first arriving version of each Austin report number; later repeats are dropped.

    The state holds every number seen (it cannot expire, since a repeat may
    come at any time); a RocksDB state store keeps it on local disk with
    checkpointed snapshots.
    """
    reports = normalize.normalize_austin(read_feed_stream(spark, source_dir, AUSTIN, fmt, file_glob))
    first = (
        reports.where(F.col("incident_num").isNotNull())
        .select("incident_num", "report_datetime", "crime_code", "clearance_status")
        .dropDuplicates(["incident_num"])
    )
    run_to_end(append_to_files(first, output_path, checkpoint))


def stream_hourly_windows(
    spark: SparkSession, source_dir: str, table: str, location_root: str, checkpoint: str, fmt: str = "csv", file_glob: str | None = None
) -> None:
    """Keep calls per one-hour event-time window up to date; late calls still count.

    No watermark is set, so no call is dropped for lateness; the state is
    one counter per hour that has calls.
    """
    calls = read_feed_stream(spark, source_dir, SAN_DIEGO, fmt, file_glob)
    windows = calls.groupBy(F.window("date_time", "1 hour")).agg(F.count(F.lit(1)).alias("calls"))
    result = windows.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "calls"
    )
    run_to_end(rewrite_table_each_batch(result, table, location_root, checkpoint))


def stream_monthly_counts(
    spark: SparkSession,
    sources: dict[str, tuple[str, str | None]],
    lookups: IncidentSources,
    table: str,
    location_root: str,
    checkpoint: str,
    fmt: str = "csv",
) -> None:
    """Keep incidents per city and month up to date from the three arriving feeds.

    ``sources`` maps each feed table name to (folder, file glob). Rows of
    any age update their month: there is no watermark, and the state is
    one counter per city and month.
    """
    streams = {}
    for spec in (AUSTIN, LOS_ANGELES, SAN_DIEGO):
        folder, glob = sources[spec.table]
        streams[spec.table] = read_feed_stream(spark, folder, spec, fmt, glob)
    austin, la, sd = streams[AUSTIN.table], streams[LOS_ANGELES.table], streams[SAN_DIEGO.table]
    sd_fact = marts.fact_sd(
        staging.stage_sd(normalize.normalize_sd(sd)),
        marts.dim_call_types(lookups.call_types()),
        marts.dim_dispositions(lookups.dispositions()),
        marts.dim_areas(lookups.beats()),
    )
    fact = marts.fact_incidents(
        staging.stage_austin(normalize.normalize_austin(austin)), staging.stage_la(normalize.normalize_la(la)), sd_fact
    )
    counts = (
        fact.where(F.col("crime_date").isNotNull())
        .groupBy("city", month_start(F.col("crime_date")).alias("crime_month"))
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    run_to_end(rewrite_table_each_batch(counts, table, location_root, checkpoint))


def stream_upsert_reports(
    spark: SparkSession,
    source_dir: str,
    table: str,
    location_root: str,
    checkpoint: str,
    fmt: str = "csv",
    file_glob: str | None = None,
    buckets: int = 64,
) -> None:
    """Keep catalog table ``table`` holding the latest version of every Austin report number.

    Each micro-batch of arriving rows is merged with the table: the merged
    version of a number is the greatest of its stored version and the
    batch's versions (same order as ``latest_report_version``), so
    corrections win, stale re-sends do not, and replaying a batch after a
    restart changes nothing.

    The table is partitioned by ``bucket``, a hash of the report number. A
    batch reads and rewrites only the buckets it has numbers of: they are
    written to a new folder, and then each partition is repointed. ``buckets``
    is fixed once the table exists.
    """
    columns = list(versions.VERSION_ORDER)
    reports = normalize.normalize_austin(read_feed_stream(spark, source_dir, AUSTIN, fmt, file_glob))
    keyed = reports.where(F.col("incident_num").isNotNull()).select("incident_num", *columns)
    bucket = F.pmod(F.xxhash64("incident_num"), F.lit(buckets)).cast("int")

    def merge(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        incoming = versions.latest_versions(batch).drop("versions").persist()
        touched = sorted(r[0] for r in incoming.select(bucket).distinct().collect())
        if touched:
            path = _version_path(location_root, epoch_id)
            if not session.catalog.tableExists(table):
                schema = incoming.withColumn("bucket", bucket).schema.toDDL()
                session.sql(f"CREATE TABLE {table} ({schema}) USING parquet PARTITIONED BY (bucket) LOCATION '{path}'")
            stored = session.table(table).where(F.col("bucket").isin(touched)).drop("bucket")
            merged = versions.latest_versions(stored.unionByName(incoming)).drop("versions").withColumn("bucket", bucket)
            merged.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(path)
            for b in touched:
                session.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (bucket={b}) LOCATION '{path}/bucket={b}'")
                session.sql(f"ALTER TABLE {table} PARTITION (bucket={b}) SET LOCATION '{path}/bucket={b}'")
            session.catalog.refreshTable(table)
        incoming.unpersist()

    query = keyed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_to_end(query)


def stream_call_episodes(
    spark: SparkSession,
    source_dir: str,
    table: str,
    location_root: str,
    checkpoint: str,
    gap_minutes: int = 30,
    fmt: str = "csv",
    file_glob: str | None = None,
    buckets: int = 64,
) -> None:
    """Keep catalog table ``table`` holding the episodes of San Diego calls (see :func:`blotter.operators.episodes.call_episodes`).

    A late call can extend an episode or join two, so the different calls are
    kept in the table ``<table>_calls`` and none is dropped. Both tables have
    a partition for each bucket of beats and call types; a batch rewrites
    those that it has calls of, and replaying one changes nothing.
    """
    calls = read_feed_stream(spark, source_dir, SAN_DIEGO, fmt, file_glob)
    placed = calls.selectExpr("incident_num", "date_time", "call_type", f"{truncate_to_int_sql('beat')} AS beat").dropna(subset=["beat", "call_type"])
    bucket = F.pmod(F.xxhash64("beat", "call_type"), F.lit(buckets)).cast("int")

    def merge(batch: DataFrame, epoch_id: int) -> None:
        session, stored = batch.sparkSession, f"{table}_calls"
        incoming = batch.withColumn("bucket", bucket)
        touched = sorted(r[0] for r in incoming.select("bucket").distinct().collect())
        if not touched:
            return
        if session.catalog.tableExists(stored):
            incoming = incoming.unionByName(session.table(stored).where(F.col("bucket").isin(touched)))
        known = incoming.distinct().persist()
        path = _version_path(location_root, epoch_id)
        replace_partitions(known, stored, "bucket", touched, f"{path}/calls")
        episodes = call_episodes(known, gap_minutes).withColumn("bucket", bucket)
        replace_partitions(episodes, table, "bucket", touched, f"{path}/episodes")
        known.unpersist()

    query = placed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_to_end(query)


def calls_with_earlier(calls: DataFrame, hours: int) -> DataFrame:
    """Each of ``calls`` (``address``, ``incident_num``, ``call_time``) with the others of its address up to ``hours`` before.

    Calls meet by address and stretch of time, so a busy address's calls of
    many years aren't compared with each new one.
    """
    # Hours by the clock, with one more on both sides for clock changes. Stretches are so long that few calls reach into two of them.
    hour, length = F.datediff("call_time", F.lit("1970-01-01")) * 24 + F.hour("call_time"), 7 * (int(hours) + 3)
    reached = F.sequence(F.floor((hour - 1) / length), F.floor((hour + int(hours) + 1) / length))
    earlier = calls.select(
        F.col("address").alias("place"),
        F.col("incident_num").alias("earlier_incident_num"),
        F.col("call_time").alias("earlier_time"),
        F.explode(reached).alias("reached"),
    )
    later = calls.withColumn("stretch", F.floor(hour / length))
    near = F.expr(
        "address = place AND stretch = reached AND incident_num != earlier_incident_num AND earlier_time < call_time "
        f"AND earlier_time >= call_time - INTERVAL {int(hours)} HOURS"
    )
    return later.join(earlier, near).select("address", "incident_num", "call_time", "earlier_incident_num", "earlier_time")


def stream_repeat_calls(
    spark: SparkSession,
    source_dir: str,
    output_path: str,
    checkpoint: str,
    hours: int = 24,
    latest: str | None = None,
    fmt: str = "csv",
    file_glob: str | None = None,
) -> None:
    """Append every pair of San Diego calls at one address that came within ``hours`` of each other.

    Each call meets the others of its address in the state, whichever comes
    first, so neither order nor batches matter, and a repeated row adds no
    pair. By default the state keeps all calls and no pair is ever lost.
    ``latest`` (such as ``"3 days"``) bounds it: calls that arrive later than
    that after newer ones are left out, and calls too old to match go.
    """
    calls = read_feed_stream(spark, source_dir, SAN_DIEGO, fmt, file_glob)
    placed = calls.selectExpr("incident_num", "date_time AS call_time", f"{SD_ADDRESS_SQL} AS address").where("address IS NOT NULL")
    if latest:
        # Watermarks need instants; the session's time zone (UTC by default) is used both ways.
        placed = placed.withColumn("call_time", F.col("call_time").cast("timestamp_ltz")).withWatermark("call_time", latest)
    once = placed.dropDuplicates(["address", "incident_num", "call_time"])
    times = {name: F.col(name).cast("timestamp_ntz") for name in ("call_time", "earlier_time")}
    pairs = calls_with_earlier(once, hours).withColumns(times)
    run_to_end(append_to_files(pairs, output_path, checkpoint))
