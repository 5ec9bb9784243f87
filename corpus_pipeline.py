"""From raw documents to token ids: five stages, each over all that the one before kept.

Quality rules, near-duplicate removal, benchmark decontamination, masking of
secrets, encoding. Each stage is written as Parquet in the cluster's shared
folder, so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.components import saved, sorted_join
from blotter.llm.decontamination import find_leaks
from blotter.llm.fertility import judge_fertility
from blotter.llm.piece_encoding import encode_pieces
from blotter.llm.queries import byte_vocabulary, piece_model, table
from blotter.llm.secret_scan import corpus_findings, mask_secrets, train
from blotter.llm.simhash import near_duplicates


def judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` as ``judge`` leaves it, which adds or filters by columns of its own.

    Other columns than id and text have no names that ``judge`` could take for its own.
    """
    names = [c if c in ("doc_id", "text") else f"column {k}" for k, c in enumerate(docs.columns)]
    return judge(docs.toDF(*names)).select(*[F.col(f"`{name}`").alias(c) for name, c in zip(names, docs.columns)])


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules on repeats and tokeniser fertility."""
    return judged(docs, lambda d: judge_fertility(d, byte_vocabulary()).where("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near duplicates.

    Repeated rows with the same id and text become one. A document without an
    id can't be told from others of its group, so all of them are kept.
    """
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    kept = sorted_join(docs, first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.select(*docs.columns).unionAll(docs.where("doc_id is null"))


def keep_unseen_in_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return judged(docs, lambda d: find_leaks(d, table(spark, sf_dir, "benchmark")).where(F.size("leaks") == 0))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets masked and their length counted anew."""
    masked = judged(docs, lambda d: mask_secrets(d, train(*corpus_findings(d))))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    encoded = encode_pieces(docs, piece_model())
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"), exact.alias("decodes_exactly"))


STAGES = [
    ("quality rules", keep_good_prose),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_unseen_in_benchmark),
    ("secrets", hide_secrets),
    ("encoding", encode),
]


def written_stages(spark: SparkSession, sf_dir: str) -> Iterator[tuple[str, DataFrame]]:
    """The documents table and what each stage makes of it, by name."""
    docs = table(spark, sf_dir, "documents")
    yield "documents", docs
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        yield name, docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    *_, (_, docs) = written_stages(spark, sf_dir)
    return docs


def report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each stage keeps per language and source, to see what a filter costs.

    ``rows`` and ``characters`` are those after the stage, ``kept`` is the
    share of the documents table's rows. Encoding has no characters left but
    ``tokens``. A language or source that a stage drops in whole has no row.
    """

    def counted(at: int, name: str, docs: DataFrame) -> DataFrame:
        characters, tokens = (F.sum(c).cast("long") if c in docs.columns else F.lit(None).cast("long") for c in ("n_chars", "n_tokens"))
        sums = [F.count(F.lit(1)).alias("rows"), characters.alias("characters"), tokens.alias("tokens")]
        return docs.groupBy("lang", "source").agg(*sums).select(F.lit(at).alias("step"), F.lit(name).alias("stage"), "*")

    counts = reduce(DataFrame.unionAll, [counted(at, *stage) for at, stage in enumerate(written_stages(spark, sf_dir))])
    # One row for each stage, language and source is left.
    first = F.first("rows").over(Window.partitionBy("lang", "source").orderBy("step"))
    return counts.withColumn("kept", F.col("rows") / first)
