"""Exact top-k per group without ranking a whole group in one task.

A window ranked over every row of a group sorts the group in a single
task; for a city with millions of distinct addresses that task becomes the
bottleneck. ``top_k`` first ranks within (group, hash bucket) partitions,
keeps at most ``k`` rows from each, and ranks the survivors per group. The
overall top ``k`` of a group is always among the top ``k`` of its buckets,
so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def top_k(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    bucket_by: list[str],
    rank_name: str = "rank",
    buckets: int | None = DEFAULT_BUCKETS,
) -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (which must be a total order), with the rank column added.

    ``buckets=None`` ranks each group in one window: right when a group's
    rows come from a bounded domain (crime codes, areas), whose size does
    not grow with the data.
    """
    if not buckets:
        ranked = df.withColumn(rank_name, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
        return ranked.where(F.col(rank_name) <= k)
    bucket = F.pmod(F.xxhash64(*bucket_by), F.lit(buckets))
    local = Window.partitionBy(*group_cols, bucket).orderBy(*order)
    candidates = df.withColumn("_local_rank", F.row_number().over(local)).where(F.col("_local_rank") <= k)
    overall = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = candidates.drop("_local_rank").withColumn(rank_name, F.row_number().over(overall))
    return ranked.where(F.col(rank_name) <= k)
