"""Reports of the corpus operators over the tables of a corpus folder.

Each function takes ``(spark, root)``, runs one operator over a whole table and
derives the columns that are compared between runs and systems.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import durable, fresh_dir, join_path, output_root
from ..sources.tables import read_table
from . import bpe, codebooks, decontaminate, language, licenses, main_text, outliers, resample, secrets, sharding, simhash, token_files, toxicity
from .rows import fold


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and its group of at most three differing bits."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, radius=3)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned without the held-out fifth of the labelled documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    learned = read_table(spark, root, "labels").where(fold("doc_id", 5) != 0)
    machine = toxicity.fit_toxicity(docs, learned)
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), toxicity.toxicity_score(F.col("text"), machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_shards(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Every document's shard and place by a slot map that evens out the shards' bytes."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    maps = fresh_dir(output_root(spark), "slot-map")
    sharding.save_map(spark, sharding.first_map(sharding.slot_bytes(docs), shards), maps)
    placed = sharding.place(docs, sharding.read_map(spark, maps))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that every document names: exact phrases, and all with the ones found by their statements."""
    found = licenses.find_licenses(read_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["exact"])

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda s: s["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda s: s["start"])).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["covered"])), F.lit(0.0)).alias("score"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", main_text.page_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether fixed limits and its language and source's usual values keep it."""
    judged = outliers.judge_by_group(outliers.text_statistics(read_table(spark, root, "documents")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & ~F.col("outlier")).alias("kept"), "distance")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = read_table(spark, root, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", number("assign"), number("access"), number("hex"), F.sha2(places(F.filter("found", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
                        places(F.col("found")).alias("spans"))


def language_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned without the held-out quarter of the documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    chain = language.fit_languages(docs.where(fold("doc_id", 4) != 2))
    found = docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), language.text_language(F.col("text"), chain).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def tokenizer_path() -> str:
    """The vocabulary that the reports use, in the folder that the environment names."""
    return join_path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text that they decode to."""
    done = read_table(spark, root, "documents").select("doc_id", bpe.encode_decode(F.col("text"), tokenizer_path()).alias("t"))
    return done.select("doc_id", F.size("t.ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("t.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("t.decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that stands in a document, with its place and the edits it has there."""
    return decontaminate.benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Place, number and checksum of every document's ids, read back from newly written token files."""
    folder = fresh_dir(output_root(spark), "tokens")
    token_files.write_token_files(read_table(spark, root, "documents"), tokenizer_path(), folder, end_id=2)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every usable vector, with the error of all vectors of its label."""
    codes, books = codebooks.compress(read_table(spark, root, "embeddings"))
    codes = durable(codes)
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks.books_digest(books)).alias("codebooks_sha256"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark, with ranks for the tenth that is drawn by it."""
    return resample.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).drop("n_words")
