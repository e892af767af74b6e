"""Prepares a document corpus for training, stage by stage.

Toxic documents go, one document of each group of near duplicates stays,
documents that hold benchmark passages go, secrets are replaced, and the rest is
encoded. Each stage is a function of ``(spark, docs, root)``, where ``root`` holds
the corpus tables, and works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm import bpe, decontaminate, secrets, simhash, toxicity
from kpiloom.llm.queries import tokenizer_path
from kpiloom.llm.rows import fold
from kpiloom.session import fresh_dir, join_path, output_root
from kpiloom.sources.sinks import write_parquet
from kpiloom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity is below one half. The labels' held-out fifth stays unused."""
    machine = toxicity.fit_toxicity(docs, read_table(spark, root, "labels").where(fold("doc_id", 5) != 0))
    return docs.where(toxicity.toxicity_score(F.col("text"), machine) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group whose fingerprints differ in at most three bits."""
    return simhash.keep_first_copies(docs, shingle_words=3, radius=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontaminate.without_passages(docs, read_table(spark, root, "benchmark"))


def replace_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars`` counted anew."""
    return docs.withColumn("text", secrets.redacted(F.col("text"))).withColumn(
        "n_chars", F.when(F.col("text").isNotNull(), F.char_length("text")).otherwise(F.col("n_chars")).cast("long"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document: (doc_id, lang, source, n_tokens, ids)."""
    done = docs.select("doc_id", "lang", "source", bpe.encode_decode(F.col("text"), tokenizer_path()).alias("t"))
    return done.select("doc_id", "lang", "source", F.size("t.ids").cast("long").alias("n_tokens"), F.col("t.ids").alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", replace_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``; each stage's result is written and read by the next."""
    out, docs = fresh_dir(output_root(spark), "corpus"), read_table(spark, root, "documents")
    for name, stage in STAGES:
        write_parquet(stage(spark, docs, root), join_path(out, name))
        docs = spark.read.parquet(join_path(out, name))
    return docs
