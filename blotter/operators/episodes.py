"""Episodes: calls about one event, told by their nearness in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

c = F.col
PLACE = ("beat", "call_type")


def _numbered(df: DataFrame, keys: tuple[str, ...], start: str, end: str, gap: Column, name: str) -> DataFrame:
    """Number the runs of rows that follow each other within ``gap``, in order of ``start``."""
    ordered = Window.partitionBy(*keys).orderBy(start)
    follows = F.coalesce(c(start) - F.lag(end).over(ordered) <= gap, F.lit(False))
    return df.withColumn("_opens", F.when(follows, 0).otherwise(1)).withColumn(name, F.sum("_opens").over(ordered)).drop("_opens")


def call_episodes(calls: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Calls of one beat and type, each at most ``gap_minutes`` after the one before, as one row.

    ``calls`` has ``beat``, ``call_type``, ``date_time`` and ``incident_num``;
    an episode's ``calls`` are its different numbers. Runs are found within
    each day first, so a busy beat is searched in many tasks; what is left to
    join across midnight is a few runs a day.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    daily = (*PLACE, "day")
    local = _numbered(calls.withColumn("day", F.to_date("date_time")), daily, "date_time", "date_time", gap, "run")
    runs = local.groupBy(*daily, "run").agg(F.min("date_time").alias("first"), F.max("date_time").alias("last"))
    episodes = _numbered(runs, PLACE, "first", "last", gap, "episode").select(*daily, "run", "episode")
    return (
        local.join(episodes, [*daily, "run"])
        .groupBy(*PLACE, "episode")
        .agg(F.min("date_time").alias("episode_start"), F.max("date_time").alias("episode_end"), F.count_distinct("incident_num").alias("calls"))
        .drop("episode")
    )
