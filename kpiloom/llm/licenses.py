"""License statements in texts by diagonal voting.

Every run of K words of a text is hashed and joined to the places where the same
run stands in license templates. A match votes for the diagonal "place in text
minus place in template": a statement quoted in full puts all its votes on one
diagonal, and words put in or left out spread them over neighbouring ones, which
are merged. The words of every match are compared with the template's, so equal
hashes of other words count for nothing. A merged span counts if these words cover
enough of its template without being much longer.

Short phrases must match in full. All work is DataFrame expressions; only matches
and one row for each text leave the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 3
#: Phrases that name a license wherever their words follow each other.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
#: Sentences by which licenses are usually granted or named; small changes are allowed.
STATEMENTS = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl", "licensed under the gnu general public license version"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
)
#: Words by which a statement may shift, the part of it that must be there, and how much longer it may be.
SHIFT, COVERED, STRETCH = 4, 0.6, 1.5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def license_words(text: Column) -> Column:
    """Words of a text: runs of ASCII letters, digits and all characters beyond ASCII, A-Z lower-cased."""
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.filter(F.split(plain, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _runs(words: Column) -> Column:
    """All runs of K words with their hashes; a shorter text has one run, which matches no template."""
    def run(i: Column) -> Column:
        of = [F.get(words, i + j) for j in range(K)]
        return F.struct(F.xxhash64(*of).alias("hash"), F.concat_ws(" ", *of).alias("words"))

    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - K, F.lit(0))), run)


def _templates(spark: SparkSession, phrases, statements) -> DataFrame:
    """(template, label, exact, n_runs, at, hash, expected words) for every run of every template."""
    rows = [(i, label, text, exact) for i, (label, text, exact) in enumerate(
        [(a, b, True) for a, b in phrases] + [(a, b, False) for a, b in statements])]
    t = spark.createDataFrame(rows, "template int, label string, text string, exact boolean")
    t = t.withColumn("words", license_words(F.col("text"))).withColumn("runs", _runs(F.col("words")))
    return t.select("template", "label", "exact", F.size("runs").alias("n_runs"), F.posexplode("runs").alias("at", "run")).select(
        "*", "run.hash", F.col("run.words").alias("expected")).drop("run")


def find_licenses(docs: DataFrame, phrases=PHRASES, statements=STATEMENTS) -> DataFrame:
    """License statements of every document.

    Returns doc_id, n_words, and ``spans``: structs (start, end, label, exact, covered)
    in words from 0, end exclusive, sorted. Phrases and statements need at least K
    words. Null and empty texts have no words and no spans; repeated rows come
    back repeated.
    """
    key = F.xxhash64("doc_id", "text").alias("row")
    # The template list is a short constant, so it is sent to every task.
    templates = F.broadcast(_templates(docs.sparkSession, phrases, statements))
    runs = docs.select(key, license_words(F.col("text")).alias("words")).select(
        "row", F.size("words").alias("n_words"), _runs(F.col("words")).alias("runs")).select(
        "row", "n_words", F.posexplode_outer("runs").alias("place", "run")).select("row", "n_words", "place", "run.hash", "run.words")
    same = (runs.hash == templates.hash) & (runs.words == templates.expected)
    votes = runs.join(templates, same, "left").where(F.col("template").isNotNull() | (F.col("place") == 0)).select(
        "row", "n_words", "template", "label", "exact", "n_runs", "at", "place", (F.col("place") - F.col("at")).alias("diagonal"))
    lines = votes.groupBy("row", "n_words", "template", "label", "exact", "n_runs", "diagonal").agg(
        F.collect_set("at").alias("at"), F.min("place").alias("first"), F.max("place").alias("last"))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    jump = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > SHIFT)
    group = F.sum(F.coalesce(jump, F.lit(True)).cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    merged = lines.withColumn("group", group).groupBy("row", "n_words", "template", "label", "exact", "n_runs", "group").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("at")))).alias("covered"),
        F.min("first").cast("long").alias("start"), (F.max("last") + K).cast("long").alias("end"))
    share = F.col("covered") / F.col("n_runs")
    good = F.when(F.col("exact"), F.col("covered") == F.col("n_runs")).otherwise(
        (share >= COVERED) & (F.col("end") - F.col("start") <= STRETCH * (F.col("n_runs") + K - 1)))
    span = F.when(good, F.struct("start", "end", "label", "exact", share.alias("covered")))
    found = merged.groupBy("row").agg(F.max("n_words").cast("long").alias("n_words"), F.sort_array(F.collect_list(span)).alias("spans"))
    return docs.select("doc_id", key).join(found, "row").select("doc_id", "n_words", "spans")
