"""Accounts of a load: what became of the records of each exported file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators import normalize, quality
from blotter.operators.joins import broadcast_small
from blotter.sources.csv_documents import field_values, record_fields, untyped_fields
from blotter.sources.feeds import AUSTIN, LOS_ANGELES, SAN_DIEGO, FeedSpec

c = F.col

MEASURES = ("records", "malformed", "lost_values", "dropped", "added", "fact_rows")


def _audited_records(exports: DataFrame, spec: FeedSpec, checks: list[tuple[str, str, str]]) -> DataFrame:
    """A city's records with their raw columns, ``malformed`` and ``lost_values``."""
    records = record_fields(exports.where(c("city") == spec.city), keep=("city", "file_name"))
    typed = records.select("*", *field_values(spec.schema))
    malformed = (F.size("fields") != len(spec.schema)).cast("int")
    lost = untyped_fields(spec.schema) + F.expr(quality.unparsed_values_sql(checks))
    return typed.select("city", "file_name", malformed.alias("malformed"), lost.alias("lost_values"), *spec.schema.names)


def _call_fact_rows(calls: DataFrame, call_types: DataFrame, dispositions: DataFrame, areas: DataFrame) -> DataFrame:
    """Audited calls with ``fact_rows``: how often the call fact's lookup joins return each."""
    keyed = calls.selectExpr("city", "file_name", "malformed", "lost_values", *normalize.SD_SQL)
    lookups = [(call_types, "call_type", "call_type"), (dispositions, "dispo_code", "disposition"), (areas, "area_code", "beat")]
    copies = [df.groupBy(c(key).alias(f"{key}_listed")).agg(F.count(F.lit(1)).alias(f"{key}_copies")) for df, key, _ in lookups]
    for listed, (_, key, column) in zip(broadcast_small(copies), lookups):
        keyed = keyed.join(listed, c(column) == c(f"{key}_listed"), "left")
    found = [F.coalesce(f"{key}_copies", F.lit(0)) for _, key, _ in lookups]
    return keyed.select("city", "file_name", "malformed", "lost_values", (found[0] * found[1] * found[2]).alias("fact_rows"))


def load_audit(exports: DataFrame, call_types: DataFrame, dispositions: DataFrame, areas: DataFrame) -> DataFrame:
    """Account for every record of the CSV documents in ``exports`` (``city``, ``file_name``, ``body``), per file.

    ``malformed`` records have more or fewer fields than their city's
    columns. ``lost_values`` are fields with text that the load turns into
    NULL. A record is ``dropped`` if the fact has no row of it; rows beyond
    its first are ``added``. So records - dropped + added = fact_rows. A file
    without records, or of an unknown city, has zeros.

    Records are counted where they are read; only sums per file are shuffled.
    """
    one = F.lit(1).cast("bigint").alias("fact_rows")
    columns = ("city", "file_name", "malformed", "lost_values")
    counted = [
        _audited_records(exports, AUSTIN, quality.austin_parse_checks()).select(*columns, one),
        _audited_records(exports, LOS_ANGELES, quality.la_parse_checks()).select(*columns, one),
        _call_fact_rows(_audited_records(exports, SAN_DIEGO, quality.sd_parse_checks()), call_types, dispositions, areas),
    ]
    records = reduce(DataFrame.unionByName, counted).select(
        *columns,
        "fact_rows",
        F.lit(1).alias("records"),
        (c("fact_rows") == 0).cast("int").alias("dropped"),
        F.greatest(c("fact_rows") - 1, F.lit(0)).alias("added"),
    )
    files = exports.select("city", "file_name", *[F.lit(0).alias(m) for m in MEASURES])
    return records.unionByName(files).groupBy("city", "file_name").agg(*[F.sum(m).alias(m) for m in MEASURES])
