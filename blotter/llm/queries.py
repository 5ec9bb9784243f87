"""Jobs over the text tables: each reads whole tables and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.backoff_lm import score_likelihood
from blotter.llm.decontamination import find_leaks
from blotter.llm.fertility import judge_fertility
from blotter.llm.licences import find_licences, known_licences
from blotter.llm.passage_quality import learn_quality, score_quality
from blotter.llm.piece_encoding import encode_pieces
from blotter.llm.simhash import near_duplicates
from blotter.llm.token_alignment import Aligner
from blotter.llm.token_counts import count_tokens
from blotter.llm.url_rules import judge_urls


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """The file of a public tokenizer."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_model() -> str:
    """The SentencePiece model among the public tokenizers."""
    return vocabulary("piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their token ids and of the text decoded from them."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, piece_model()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def byte_vocabulary() -> str:
    """The byte-level vocabulary for many languages among the public tokenizers."""
    return vocabulary("byte_bpe_multi_50k.tiktoken")


def fertility_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts, tokeniser fertility and the verdict of the quality rules for all documents."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return judge_fertility(docs, byte_vocabulary()).drop("text")


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by its URL."""
    return judge_urls(table(spark, sf_dir, "pages").select("page_id", "url")).drop("url")


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents; a quarter of the labels is held out from learning, for evaluation."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scorer = learn_quality(docs, table(spark, sf_dir, "labels").where(~held_out))
    scored = score_quality(docs, scorer)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def licences_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence texts and notices of all documents."""
    return find_licences(table(spark, sf_dir, "documents"), known_licences(spark))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages that occur in each document, with up to a tenth of their characters edited."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", (F.size("leaks") > 0).alias("leaked"), F.col("leaks.item_id").alias("item_ids"), F.col("leaks.edits").alias("edits"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, named by its least document."""
    groups = near_duplicates(table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def likelihood_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document's words are, given all other documents."""
    return score_likelihood(table(spark, sf_dir, "documents"))


def counted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of all documents, and which don't fit a context of 2,048 tokens."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, vocabulary("word_bpe_49k.json")).drop("text")


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how usual its links are in the whole corpus."""
    aligner = Aligner(vocabulary("byte_bpe_50k.json"), piece_model())
    tokens = aligner.encode(table(spark, sf_dir, "documents").select("doc_id", "text"))
    aligned = aligner.align(tokens).withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(""))
    rated = aligner.rate(tokens, aligner.count_links(tokens))
    return aligned.join(rated, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
