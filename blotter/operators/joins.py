"""Joins against small lookup lists.

A lookup is broadcast only after its size is checked: the check reads at
most ``max_rows + 1`` rows of each lookup, all lookups in one small job.
Beyond the bound the join is left to the planner (a shuffled sort-merge
join, re-planned and skew-split by adaptive execution), so a lookup that
unexpectedly grows never overloads the driver or the executors' memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 64 bytes per row of a two-column code list: far below any
# executor's broadcast budget.
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000


def rows_within(dfs: list[DataFrame], max_rows: int) -> list[bool]:
    """For each DataFrame, whether it has at most ``max_rows`` rows (one job for all)."""
    tagged = [df.limit(max_rows + 1).selectExpr(f"{i} AS part") for i, df in enumerate(dfs)]
    counts = {r["part"]: r["n"] for r in reduce(DataFrame.unionAll, tagged).groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [counts.get(i, 0) <= max_rows for i in range(len(dfs))]


def broadcast_small(dfs: list[DataFrame], max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> list[DataFrame]:
    """Mark each DataFrame for broadcast when its size check passes; leave the others unchanged."""
    return [F.broadcast(df) if ok else df for df, ok in zip(dfs, rows_within(dfs, max_rows))]


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows; otherwise return it unchanged."""
    return broadcast_small([df], max_rows)[0]
