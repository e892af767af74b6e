"""Finding the pages to process: topic keywords, page references and manifest backfill.

Overview documents mention topic keywords next to page references such as
'p. 12'. These jobs tag pages with topics, mine the references, build each
backfill target's page list per topic and add the manifest entries that a
target report still lacks.

The topic list is a small dimension table. It is collected once and inlined into the page scan as a literal array, so tagging a page is
a projection over that page alone: no join, no shuffle of page text.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as T
from ..functions.arrays import explode_rows, where_computed
from . import structure as S

def topic_rows(topics: DataFrame) -> list:
    """The topic list in order. It is a definition written by people, so it does not grow with the corpus."""
    rows = topics.select("topic_idx", "table_name", "pillar", "category", "notes", "keywords").collect()
    return sorted(rows, key=lambda r: (r["topic_idx"], r["table_name"]))


TOPIC_SCHEMA = (
    "array<struct<topic_idx:int,table_name:string,pillar:string,category:string,notes:string,keywords:array<string>>>"
)


def topics_literal(rows: list) -> Column:
    """The topic rows as one constant array of structs.

    The rows travel as a single JSON string literal; ``from_json`` over a
    literal is folded into a constant by the optimizer, which keeps the plan
    small however many topics and keywords there are.
    """
    payload = [
        {
            "topic_idx": r["topic_idx"],
            "table_name": r["table_name"],
            "pillar": r["pillar"],
            "category": r["category"],
            "notes": r["notes"],
            "keywords": list(r["keywords"] or []),
        }
        for r in rows
    ]
    return F.from_json(F.lit(json.dumps(payload)), TOPIC_SCHEMA)


def with_lower(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_low``, the lower-cased text, as its own column.

    Lambdas of higher-order functions evaluate outer expressions once per
    element, so the lower-cased text is computed once here and referenced by
    name (twice, so that the optimizer keeps it materialized).
    """
    return df.withColumn("_low", F.lower(F.col(text)))


def page_tags(low: Column, topics: Column) -> Column:
    """Topics with at least one keyword in the lower-cased text ``low``, with their count of distinct keywords found."""
    hits = F.transform(
        topics,
        lambda t: F.struct(
            t["table_name"].alias("table_name"),
            F.size(F.filter(F.array_distinct(t["keywords"]), lambda k: low.contains(k))).alias("n_keywords"),
        ),
    )
    return F.when(low.isNotNull(), F.filter(hits, lambda h: h["n_keywords"] > 0))


def topic_tagging(page_texts: DataFrame, topics: DataFrame) -> DataFrame:
    """One row per distinct (pdf_path, page, table_name) whose page text holds a keyword of the topic."""
    lit = topics_literal(topic_rows(topics))
    pages = with_lower(page_texts.where(F.col("text").isNotNull() & (F.col("text") != "")))
    tags = explode_rows(pages, ["pdf_path", "page"], page_tags(F.col("_low"), lit), "t")
    # Repeated page rows are copies and give identical tags; only the small tag rows are de-duplicated.
    return tags.select("pdf_path", "page", F.col("t.table_name").alias("table_name"),
                       F.col("t.n_keywords").cast("int").alias("n_keywords")).distinct()


def with_refs(df: DataFrame, low: str = "_low") -> DataFrame:
    """Add ``_refs``, every page reference of the lower-cased text in order, as its own column."""
    refs = F.transform(F.regexp_extract_all(F.col(low), F.lit(T.PAGE_REFERENCE), 1), lambda x: x.cast("int"))
    return df.withColumn("_refs", refs)


def page_refs(refs: Column) -> Column:
    """Distinct referenced pages with their mention counts, from the ``_refs`` column."""
    return F.when(refs.isNotNull(), F.transform(
        F.array_distinct(refs),
        lambda r: F.struct(r.alias("ref_page"), F.size(F.filter(refs, lambda x: x == r)).alias("n_mentions")),
    ))


def page_reference_mining(page_texts: DataFrame) -> DataFrame:
    """One row per distinct (pdf_path, page, ref_page) with the number of mentions on the page."""
    pages = with_refs(with_lower(page_texts.where(F.col("text").isNotNull())))
    refs = explode_rows(pages, ["pdf_path", "page"], page_refs(F.col("_refs")), "r")
    return refs.select("pdf_path", "page", F.col("r.ref_page").alias("ref_page"),
                       F.col("r.n_mentions").cast("int").alias("n_mentions")).distinct()


def catalogued_targets(targets: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct targets with a flag telling whether their overview document is catalogued."""
    t = targets.select("year", "pdf_path", "overview_path").distinct()
    docs = files.select(F.col("pdf_path").alias("_doc")).distinct().withColumn("overview_found", F.lit(True))
    j = t.join(docs, t.overview_path == docs._doc, "left")
    return j.select("year", "pdf_path", "overview_path", F.coalesce("overview_found", F.lit(False)).alias("overview_found"))


def overview_hits(targets: DataFrame, files: DataFrame, page_texts: DataFrame, topics: DataFrame) -> DataFrame:
    """Per catalogued overview page: its topic tags and whether it carries references, with the referenced pages."""
    lit = topics_literal(topic_rows(topics))
    ov = catalogued_targets(targets, files).where("overview_found").select(F.col("overview_path").alias("pdf_path")).distinct()
    # The list of overviews is short, so no page text is shuffled to find theirs.
    pages = page_texts.where(F.col("text").isNotNull() & (F.col("text") != "")).join(F.broadcast(ov), "pdf_path", "left_semi")
    pages = with_refs(with_lower(pages))
    per_page = pages.select(
        "pdf_path", "page",
        F.transform(page_tags(F.col("_low"), lit), lambda h: h["table_name"]).alias("topics"),
        F.array_distinct(F.col("_refs")).alias("refs"),
    )
    per_page = where_computed(per_page, F.size("topics") > 0).distinct()
    return per_page


def topic_page_index(targets: DataFrame, files: DataFrame, page_texts: DataFrame, topics: DataFrame) -> DataFrame:
    """For each target with a catalogued overview and each topic, the referenced report pages ('?' if none)."""
    rows = topic_rows(topics)
    hits = overview_hits(targets, files, page_texts, topics)
    per_topic = explode_rows(hits, ["pdf_path", "refs"], "topics", "table_name")
    pairs = explode_rows(per_topic, [F.col("pdf_path").alias("overview_path"), "table_name"], "refs", "ref_page").distinct()
    t = catalogued_targets(targets, files).where("overview_found")
    tt = t.select("year", "pdf_path", "overview_path", F.explode(topics_literal(rows)).alias("t")).select(
        "year", "pdf_path", "overview_path", F.col("t.table_name").alias("table_name"), F.col("t.topic_idx").alias("topic_idx")
    )
    j = tt.join(pairs, ["overview_path", "table_name"], "left")
    agg = j.groupBy("year", "pdf_path", "overview_path", "table_name", "topic_idx").agg(
        F.sort_array(F.collect_set("ref_page")).alias("refs")
    )
    pages = F.when(F.size("refs") > 0, F.array_join(F.transform("refs", lambda x: x.cast("string")), ";")).otherwise(F.lit("?"))
    return agg.select("year", "pdf_path", "overview_path", "table_name", pages.alias("pages"), "topic_idx")


def due_targets(entries: DataFrame, targets: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct targets that no manifest line names with exactly that year and pdf_path."""
    t = catalogued_targets(targets, files)
    have = entries.select("year", "pdf_path").distinct()
    return t.join(have, ["year", "pdf_path"], "left_anti")


def manifest_backfill(
    entries: DataFrame, targets: DataFrame, files: DataFrame, page_texts: DataFrame, topics: DataFrame
) -> DataFrame:
    """New manifest entries: one per topic for each due target, pages from its overview or '?'."""
    rows = topic_rows(topics)
    due = due_targets(entries, targets, files)
    per_topic = due.select("year", "pdf_path", "overview_path", "overview_found",
                           F.explode(topics_literal(rows)).alias("t"))
    index = topic_page_index(due.drop("overview_found"), files, page_texts, topics).select(
        "year", "pdf_path", "table_name", F.col("pages").alias("_pages")
    )
    j = per_topic.select("*", F.col("t.table_name").alias("table_name")).join(index, ["year", "pdf_path", "table_name"], "left")
    return j.select(
        "year", "pdf_path",
        F.when(F.col("overview_found"), F.coalesce("_pages", F.lit("?"))).otherwise(F.lit("?")).alias("pages"),
        "table_name",
        F.col("t.pillar").alias("pillar"),
        F.col("t.category").alias("category"),
        F.col("t.notes").alias("notes"),
        F.col("t.topic_idx").alias("topic_idx"),
        "overview_path",
        "overview_found",
    )


def keyword_hit_stats(page_texts: DataFrame, topics: DataFrame, targets: DataFrame) -> DataFrame:
    """Per (table_name, keyword): matching pages, documents and overview pages.

    Counting goes in stages that each pre-aggregate map-side, so a keyword that
    matches most pages, or one document holding most pages, never lands whole
    in one task.
    """
    rows = topic_rows(topics)
    pairs = [(r["table_name"], k) for r in rows for k in (r["keywords"] or [])]
    kw = F.from_json(F.lit(json.dumps([{"table_name": t, "keyword": k} for t, k in pairs])),
                     "array<struct<table_name:string,keyword:string>>")
    pages = with_lower(page_texts.where(F.col("text").isNotNull()))
    low = F.col("_low")
    hits = explode_rows(pages, ["pdf_path", "page"], F.when(low.isNotNull(), F.filter(kw, lambda x: low.contains(x["keyword"]))), "k")
    hits = hits.select("pdf_path", "page", F.col("k.table_name").alias("table_name"), F.col("k.keyword").alias("keyword")).distinct()
    ov = targets.where(F.col("overview_path").isNotNull()).select(F.col("overview_path").alias("pdf_path")).distinct()
    ov = ov.withColumn("is_ov", F.lit(1))
    hits = hits.join(ov, "pdf_path", "left")
    per_doc = hits.groupBy("table_name", "keyword", "pdf_path").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("is_ov", F.lit(0))).alias("n_ov")
    )
    per_kw = per_doc.groupBy("table_name", "keyword").agg(
        F.sum("n").alias("n_pages"), F.count(F.lit(1)).alias("n_documents"), F.sum("n_ov").alias("n_overview_pages")
    )
    spark = page_texts.sparkSession
    all_kw = spark.createDataFrame(pairs, "table_name string, keyword string").distinct()
    out = all_kw.join(per_kw, ["table_name", "keyword"], "left")
    return out.select(
        "table_name", "keyword",
        F.coalesce("n_pages", F.lit(0)).cast("long").alias("n_pages"),
        F.coalesce("n_documents", F.lit(0)).cast("long").alias("n_documents"),
        F.coalesce("n_overview_pages", F.lit(0)).cast("long").alias("n_overview_pages"),
    )


def unknown_page_proposals(gated: DataFrame, topics: DataFrame, grids: DataFrame) -> DataFrame:
    """Report pages for entries whose pages are unknown, ranked by the row labels that hold a keyword of the entry's topic.

    ``gated`` holds entries with their gate status. Only grids of documents with
    such entries are parsed.
    """
    wanted = gated.where(F.col("status") == "pages_unknown").select("year", "pdf_path", "table_name").distinct()
    words = topics.where(F.col("keywords").isNotNull()).groupBy("table_name").agg(
        F.array_distinct(F.flatten(F.collect_list("keywords"))).alias("keywords"))
    asked = wanted.select("pdf_path", "table_name").distinct().join(words, "table_name")
    own = grids.join(asked.select("pdf_path").distinct(), "pdf_path", "left_semi")
    labels = S.explode_pairs(S.parsed_grids(own), ["pdf_path", "page"]).select("pdf_path", "page", "label").distinct()
    hits = labels.withColumn("low", F.lower("label")).join(asked, "pdf_path").where(
        F.exists("keywords", lambda k: F.contains(F.col("low"), k)))
    pages = hits.groupBy("pdf_path", "table_name", "page").agg(F.count(F.lit(1)).alias("n_labels"))
    order = Window.partitionBy("year", "pdf_path", "table_name").orderBy(F.desc("n_labels"), "page")
    return wanted.join(pages, ["pdf_path", "table_name"]).select(
        "year", "pdf_path", "table_name", "page", "n_labels", F.row_number().over(order).cast("long").alias("rank"))
