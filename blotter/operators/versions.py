"""Report versions: latest version per key and snapshot differences.

A report number can arrive several times: exact repeats and corrected
versions with a later report time or another clearance. The latest version
is chosen with one ``max`` over a struct whose field order is the
tie-break order (NULL sorts lowest in every field), so it is a plain
aggregation with map-side combining: a number with millions of versions
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

c = F.col

VERSION_ORDER = ("report_datetime", "clearance_status", "crime_code", "clearance_date")


def latest_versions(rows: DataFrame, key: str = "incident_num", order: tuple[str, ...] = VERSION_ORDER) -> DataFrame:
    """One row per non-NULL key: the ``order`` columns of its greatest version, plus ``versions``."""
    picked = (
        rows.where(c(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(*order)).alias("v"), F.count(F.lit(1)).alias("versions"))
    )
    return picked.select(key, *[c("v")[name].alias(name) for name in order], "versions")


def snapshot_diff(old: DataFrame, new: DataFrame, key: str = "incident_num") -> DataFrame:
    """Keys whose sets of distinct rows differ between two snapshots.

    Rows are grouped over all columns (NULL equals NULL) with a bit per
    side, then counted per key: ``change`` is 'added' (absent from old),
    'removed' (absent from new) or 'changed', with ``old_versions`` and
    ``new_versions`` the sizes of the two sets.
    """
    columns = old.columns
    tagged = old.select(*columns, F.lit(1).alias("_side")).unionByName(new.select(*columns, F.lit(2).alias("_side")))
    per_row = tagged.groupBy(*columns).agg(F.bit_or("_side").alias("sides"))
    per_key = per_row.groupBy(key).agg(
        F.count_if((c("sides").bitwiseAND(1)) != 0).alias("old_versions"),
        F.count_if((c("sides").bitwiseAND(2)) != 0).alias("new_versions"),
        F.count_if(c("sides") != 3).alias("_differ"),
    )
    change = (
        F.when(c("old_versions") == 0, F.lit("added"))
        .when(c("new_versions") == 0, F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return per_key.where(c("_differ") > 0).select(key, change.alias("change"), "old_versions", "new_versions")
