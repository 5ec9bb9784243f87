"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back: cuts lineage, survives lost executors."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sorted_join(df: DataFrame, other: DataFrame, on: str | Column, how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the corpus, never by broadcast.

    Tables just read from Parquet look small, and what is exploded from them
    does too, so Spark would build one of them whole in the driver's memory.
    """
    return df.join(other.hint("merge"), on, how)


def _pull_to_minimum(links: DataFrame) -> DataFrame:
    """Tie every neighbour above a node to the least node around it."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return sorted_join(both, least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _fold_below(links: DataFrame) -> DataFrame:
    """Tie a node and all its lower neighbours to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = sorted_join(links, least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionAll(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least reachable node) for every node that has a link to a lower one.

    ``links`` has the integer columns ``a`` and ``b``, in any order, with
    repeats and self-links allowed; rows with a NULL are no links. Nodes
    missing from the result are components of their own, or the least of
    theirs. Two steps alternate until each component is a star around its
    least node; the number of rounds grows with the logarithm of the number
    of nodes. A node with very many links costs one partial minimum per task.
    """
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = saved(ordered, "links")
    while not sorted_join(stars, stars.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() or not _one_parent(stars):
        stars = saved(_fold_below(_pull_to_minimum(stars)), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _one_parent(links: DataFrame) -> bool:
    return links.groupBy("a").count().where("count > 1").isEmpty()
