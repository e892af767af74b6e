"""Profiles of the raw inputs: page text, detector grids and detector failures.

Per-document counts are computed in two steps (first per (document, page) or
per grid, then per document) so that every shuffle carries pre-aggregated
rows; a document holding a large share of all pages never sends its raw rows
to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from ..functions.times import lag_seconds
from . import measures as M
from . import structure as S


def page_text_quality(files: DataFrame, page_texts: DataFrame) -> DataFrame:
    """Per catalogued document: rows, distinct pages, null/blank pages, missing and out-of-range pages, longest text."""
    per_page = page_texts.groupBy("pdf_path", "page").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("text").isNull().cast("int")).alias("is_null"),
        F.max((F.col("text").isNotNull() & (T.strip_ws(F.col("text")) == "")).cast("int")).alias("is_blank"),
        F.max(F.char_length("text")).alias("chars"),
    )
    docs = files.select("pdf_path", "page_count")
    j = per_page.join(docs, "pdf_path", "inner")
    in_range = (F.col("page") >= 1) & (F.col("page") <= F.col("page_count"))
    per_doc = j.groupBy("pdf_path").agg(
        F.sum("rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_pages"),
        F.sum("is_null").alias("n_null"),
        F.sum("is_blank").alias("n_blank"),
        F.sum(in_range.cast("int")).alias("n_in_range"),
        F.sum((~in_range).cast("int")).alias("n_oor"),
        F.max("chars").alias("max_chars"),
    )
    out = docs.join(per_doc, "pdf_path", "left")
    has_count = F.col("page_count").isNotNull()
    return out.select(
        "pdf_path",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_pages", F.lit(0)).cast("long").alias("n_pages"),
        F.coalesce("n_null", F.lit(0)).cast("long").alias("n_null"),
        F.coalesce("n_blank", F.lit(0)).cast("long").alias("n_blank"),
        F.when(has_count, F.greatest(F.col("page_count") - F.coalesce("n_in_range", F.lit(0)), F.lit(0))).cast("long").alias("n_missing"),
        F.when(has_count, F.coalesce("n_oor", F.lit(0))).cast("long").alias("n_out_of_range"),
        F.coalesce("max_chars", F.lit(0)).cast("long").alias("max_chars"),
    )


def grid_shape_profile(grids: DataFrame) -> DataFrame:
    """Per engine: grid counts by shape, mean pruned size and largest raw size."""
    g = S.distinct_grids(grids, ["grid_id", "engine", "grid"])
    g = g.select(
        "grid_id", "engine", "grid",
        F.coalesce(F.size("grid"), F.lit(0)).alias("raw_rows"),
        F.aggregate(F.coalesce("grid", F.array().cast("array<array<string>>")), F.lit(0),
                    lambda acc, r: F.greatest(acc, F.coalesce(F.size(r), F.lit(0)))).alias("raw_cols"),
        F.size(F.array_distinct(F.transform(F.coalesce("grid", F.array().cast("array<array<string>>")),
                                            lambda r: F.coalesce(F.size(r), F.lit(0))))).alias("n_lengths"),
        S.clean_grid(F.col("grid")).alias("cleaned"),
    )
    p = S.parse_tables(g)
    empty = F.col("raw_rows") == 0
    flags = p.select(
        "engine",
        empty.cast("int").alias("e"),
        (~empty & (F.col("n_rows") == 0)).cast("int").alias("b"),
        (F.col("body_rows") >= 1).cast("int").alias("wb"),
        (F.col("n_lengths") > 1).cast("int").alias("rg"),
        F.when(F.col("n_rows") > 0, F.col("n_rows")).alias("nr"),
        F.when(F.col("n_rows") > 0, F.col("n_cols")).alias("nc"),
        "raw_rows", "raw_cols",
    )
    return flags.groupBy("engine").agg(
        F.count(F.lit(1)).alias("n_grids"),
        F.sum("e").cast("long").alias("n_empty"),
        F.sum("b").cast("long").alias("n_blank"),
        F.sum("wb").cast("long").alias("n_with_body"),
        F.sum("rg").cast("long").alias("n_ragged"),
        F.avg("nr").alias("avg_rows"),
        F.avg("nc").alias("avg_cols"),
        F.max("raw_rows").cast("int").alias("max_rows"),
        F.max("raw_cols").cast("int").alias("max_cols"),
    )


def redelivered_grids(grids: DataFrame) -> DataFrame:
    """grid_ids delivered two or more times, with whether all copies are identical."""
    again = grids.groupBy("grid_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("pdf_path").alias("pdf_path"), F.min("page").alias("page"),
        F.min("engine").alias("engine"), F.min("table_seq").alias("table_seq")).where(F.col("copies") >= 2)
    versions = grids.join(again.select("grid_id"), "grid_id").distinct().groupBy("grid_id").agg(F.count(F.lit(1)).alias("versions"))
    return again.join(versions, "grid_id").select(
        "grid_id", F.col("copies").cast("long"), "pdf_path", "page", "engine", "table_seq", (F.col("versions") == 1).alias("identical"))


def cross_engine_agreement(grids: DataFrame) -> DataFrame:
    """Per page with both lattice and stream grids: cell multisets of each engine and their overlap."""
    g = S.distinct_grids(grids, ["grid_id", "pdf_path", "page", "engine", "grid"]).where(
        F.col("engine").isin("lattice", "stream"))
    n_grids = g.groupBy("pdf_path", "page").agg(
        F.sum((F.col("engine") == "lattice").cast("long")).alias("n_lattice"),
        F.sum((F.col("engine") == "stream").cast("long")).alias("n_stream"),
    ).where((F.col("n_lattice") > 0) & (F.col("n_stream") > 0))
    cells = g.select("pdf_path", "page", "engine", F.explode("grid").alias("r")).select(
        "pdf_path", "page", "engine", F.explode("r").alias("c")
    ).select("pdf_path", "page", "engine", T.clean(F.col("c")).alias("c")).where(F.col("c") != "")
    per_cell = cells.groupBy("pdf_path", "page", "c").agg(
        F.sum((F.col("engine") == "lattice").cast("long")).alias("nl"),
        F.sum((F.col("engine") == "stream").cast("long")).alias("ns"),
    )
    per_page = per_cell.groupBy("pdf_path", "page").agg(
        F.sum("nl").alias("n_lattice_cells"), F.sum("ns").alias("n_stream_cells"),
        F.sum(F.least("nl", "ns")).alias("n_common"),
        F.sum((F.col("nl") != F.col("ns")).cast("int")).alias("n_diff"),
    )
    out = n_grids.join(per_page, ["pdf_path", "page"], "left")
    return out.select(
        "pdf_path", "page", "n_lattice", "n_stream",
        F.coalesce("n_lattice_cells", F.lit(0)).cast("long").alias("n_lattice_cells"),
        F.coalesce("n_stream_cells", F.lit(0)).cast("long").alias("n_stream_cells"),
        F.coalesce("n_common", F.lit(0)).cast("long").alias("n_common"),
        (F.coalesce("n_diff", F.lit(0)) == 0).alias("agree"),
    )


def late_grid_report(grids: DataFrame) -> DataFrame:
    """Per engine and extraction day: grids, late grids (over 24 hours) and the largest lag in seconds."""
    g = S.distinct_grids(grids, ["grid_id", "engine", "extracted_at", "received_at"])
    g = g.select("engine", F.to_date("extracted_at").alias("day"), lag_seconds("received_at", "extracted_at").alias("lag"))
    return g.groupBy("engine", "day").agg(
        F.count(F.lit(1)).alias("n_grids"),
        F.sum((F.col("lag") > 24 * 3600).cast("long")).alias("n_late"),
        F.max(F.floor("lag")).cast("long").alias("max_lag_seconds"),
    )


def number_format_profile(grids: DataFrame) -> DataFrame:
    """Per document and number style: value cells and how many of them read as numbers."""
    parsed = S.parsed_grids(grids)
    pairs = S.explode_pairs(parsed.withColumnRenamed("pdf_path", "doc"), ["grid_id", "doc"])
    tok = F.col("_token")
    m = F.col("_mark")
    style = (
        F.when(tok.isNull(), F.lit("none"))
        .when(m.contains(",") & m.contains("."), F.lit("both"))
        .when(m.contains(","), F.lit("comma"))
        .when(m.contains("."), F.lit("dot"))
        .when(m.rlike(T.WS), F.lit("spaced"))
        .otherwise(F.lit("plain"))
    )
    read = M.with_number(pairs).withColumn("_mark", T.strip_ws(tok))
    cells = read.select(F.col("doc").alias("pdf_path"), style.alias("style"), F.col("value_num").isNotNull().cast("long").alias("ok"))
    return cells.groupBy("pdf_path", "style").agg(F.count(F.lit(1)).alias("n_cells"), F.sum("ok").alias("n_numeric"))


def header_label_catalogue(grids: DataFrame) -> DataFrame:
    """Distinct collapsed headers with how often they occur, their unit and the scope they imply."""
    body = S.header_collapse(grids)
    cols = body.select("grid_id", "col_idx", "header").distinct()
    g = cols.groupBy("header").agg(F.count(F.lit(1)).alias("n_columns"), F.countDistinct("grid_id").alias("n_grids"))
    base, unit = T.split_label_unit(F.col("header"))
    step = g.select("header", F.col("n_columns").cast("long"), F.col("n_grids").cast("long"),
                    base.alias("base"), unit.alias("unit"))
    return step.select("*", T.scope_of(F.col("base"), F.lit(None).cast("string")).alias("scope"))


def extractor_failure_summary(failures: DataFrame) -> DataFrame:
    """Failures per engine and first message line."""
    reason = T.strip_ws(F.substring_index(F.col("message"), "\n", 1))
    f = failures.select("engine", reason.alias("reason"), "pdf_path", "pages", "failed_at")
    base = f.groupBy("engine", "reason").agg(
        F.count(F.lit(1)).alias("n_failures"), F.min("failed_at").alias("first_at"), F.max("failed_at").alias("last_at"))
    docs = f.select("engine", "reason", "pdf_path").distinct().groupBy("engine", "reason").agg(
        F.count(F.lit(1)).alias("n_documents"))
    blocks = f.select("engine", "reason", "pdf_path", "pages").distinct().groupBy("engine", "reason").agg(
        F.count(F.lit(1)).alias("n_blocks"))
    out = base.join(docs, ["engine", "reason"]).join(blocks, ["engine", "reason"])
    return out.select("engine", "reason", F.col("n_failures").cast("long"), F.col("n_documents").cast("long"),
                      F.col("n_blocks").cast("long"), "first_at", "last_at")


def unclaimed_tables(grids: DataFrame, work: DataFrame) -> DataFrame:
    """Per document: usable grids on pages that no ready manifest entry asks for."""
    from ..functions.arrays import where_computed

    parsed = S.parsed_grids(grids)
    usable = where_computed(parsed, F.col("body_rows") >= 1).select("grid_id", "pdf_path", "page", "engine")
    claimed = work.where(F.col("page").isNotNull()).select("pdf_path", "page").distinct()
    un = usable.join(claimed, ["pdf_path", "page"], "left_anti")
    per_page = un.groupBy("pdf_path", "page", "engine").agg(F.count(F.lit(1)).alias("n"))
    g = per_page.groupBy("pdf_path").agg(
        F.sum("n").alias("n_grids"), F.countDistinct("page").alias("n_pages"), F.countDistinct("engine").alias("n_engines"))
    return g.select("pdf_path", F.col("n_grids").cast("long"), F.col("n_pages").cast("long"), F.col("n_engines").cast("long"))
