"""Manifest jobs: reading, gating and expanding the extraction manifest.

The manifest says which pages of which document hold which topic's table.
These jobs validate it, mark entries whose document is missing or whose
pages are unknown, and expand page specs such as ``4-6;8`` into one work row
per entry, block and page.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as T
from ..session import durable

MANIFEST_COLUMNS = ["year", "pdf_path", "pages", "table_name", "pillar", "category", "notes"]


class ManifestError(ValueError):
    """The manifest lacks a required column."""


def manifest_scan(manifest: DataFrame) -> DataFrame:
    """Validate the manifest and return its lines as strings, null turned into ''.

    Fails when a required column is absent. Extra columns are dropped; values
    are kept exactly (no trimming, no case change).
    """
    missing = [c for c in MANIFEST_COLUMNS if c not in manifest.columns]
    if missing:
        raise ManifestError(f"manifest is missing required columns: {missing}")
    if "entry_id" not in manifest.columns:
        raise ManifestError("manifest is missing its line identity column: entry_id")
    return manifest.select(
        F.col("entry_id").cast("long").alias("entry_id"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in MANIFEST_COLUMNS],
    )


def read_manifest_csv(spark, path: str) -> DataFrame:
    """Read a manifest CSV (header row, quoted fields that may span lines) as strings.

    ``entry_id`` numbers the lines in file order, which defines manifest order.
    Use :func:`manifest_scan` on the result to validate it.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )
    return raw.withColumn("entry_id", F.monotonically_increasing_id())


def document_catalog(files: DataFrame) -> DataFrame:
    """The documents that exist, with size and page count."""
    return files.select("pdf_path", "size_bytes", "page_count")


def manifest_gate(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Status of each entry: 'missing_document', else 'pages_unknown', else 'ready'.

    The document must be catalogued under exactly the same path string.
    """
    docs = files.select(F.col("pdf_path").alias("_doc")).distinct().withColumn("_found", F.lit(True))
    joined = entries.join(docs, entries.pdf_path == docs._doc, "left")
    pages = T.strip_ws(F.col("pages"))
    status = (
        F.when(F.col("_found").isNull(), F.lit("missing_document"))
        .when((F.col("pages") == "") | (pages == "?"), F.lit("pages_unknown"))
        .otherwise(F.lit("ready"))
    )
    return joined.select(*entries.columns, status.alias("status"))


def _blocks(pages: Column) -> Column:
    """Trimmed non-empty blocks of a page spec."""
    return F.filter(F.transform(F.split(pages, ";"), lambda b: T.strip_ws(b)), lambda b: b != "")


def _pieces(block: Column) -> Column:
    """Trimmed non-empty pieces of a block."""
    return F.filter(F.transform(F.split(block, ","), lambda p: T.strip_ws(p)), lambda p: p != "")


SINGLE_PAGE = r"^[0-9]+$"
PAGE_RANGE = r"^[0-9]+-[0-9]+$"


#: Pages that one expression lists at once.
PAGES_AT_ONCE = 4096


def _piece_span(piece: Column) -> Column:
    """First and last page of one piece: a page number or an inclusive range in either order; else null."""
    ends = F.transform(F.split(piece, "-"), lambda x: x.try_cast("int").cast("long"))
    valid = (piece.rlike(SINGLE_PAGE) | piece.rlike(PAGE_RANGE)) & F.forall(ends, lambda x: x.isNotNull())
    return F.when(valid, F.struct(F.array_min(ends).alias("first"), F.array_max(ends).alias("last")))


def block_spans(gated: DataFrame) -> DataFrame:
    """The pages of every block of a ready entry as ranges ``first`` to ``last`` that don't overlap within the block.

    A block without a valid page keeps one row with a null range. Entry metadata
    travels with each row, so later steps need no join back to the manifest.
    """
    ready = gated.where(F.col("status") == "ready")
    extra = [c for c in ("year", "table_name", "pillar", "category", "notes") if c in ready.columns]
    blocks = ready.select("entry_id", "pdf_path", *extra, F.posexplode(_blocks(F.col("pages"))).alias("block_idx", "block"))
    spans = F.filter(F.transform(_pieces(F.col("block")), _piece_span), lambda s: s.isNotNull())
    rows = blocks.select("entry_id", F.col("block_idx").cast("int"), "block", "pdf_path", *extra, F.explode_outer(spans).alias("span"))
    before = Window.partitionBy("entry_id", "block_idx").orderBy("span.first", "span.last").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_seen", F.max("span.last").over(before))
    first = F.greatest(F.col("span.first"), F.col("_seen") + 1)
    rows = rows.select("entry_id", "block_idx", "block", "pdf_path", first.alias("first"), F.col("span.last").alias("last"), *extra)
    return rows.where(F.col("first").isNull() | (F.col("first") <= F.col("last")))


def range_pages(spans: DataFrame) -> DataFrame:
    """One row per ``page`` of each range, with the other columns. Very long ranges are listed in parts."""
    others = [c for c in spans.columns if c not in ("first", "last")]
    parts = spans.select(*others, "last", F.explode_outer(F.sequence("first", "last", F.lit(PAGES_AT_ONCE).cast("long"))).alias("_from"))
    pages = F.sequence("_from", F.least(F.col("_from") + PAGES_AT_ONCE - 1, F.col("last")))
    return parts.select(*others, F.explode_outer(pages).alias("page")).withColumn("page", F.col("page").cast("int"))


def page_work_list(gated: DataFrame) -> DataFrame:
    """One work row per ready entry, block and page; a block without a valid page keeps one row with null page.

    This lists every page that is asked for, even those that no document has.
    Jobs that only look for pages they hold use :func:`work_among`.
    """
    return range_pages(block_spans(gated))


def clipped(spans: DataFrame, held: DataFrame) -> DataFrame:
    """``spans`` cut to the first and last page that ``held`` (pdf_path, page) has of each document, without those beyond."""
    ends = held.groupBy("pdf_path").agg(F.min("page").alias("_low"), F.max("page").alias("_high"))
    cut = spans.where(F.col("first").isNotNull()).join(ends, "pdf_path").withColumns({"first": F.greatest("first", "_low"), "last": F.least("last", "_high")})
    return cut.where(F.col("first") <= F.col("last")).select(*spans.columns)


def work_among(spans: DataFrame, *tables: DataFrame) -> DataFrame:
    """One work row per entry, block and page, within the first and last page that ``tables`` hold of each document.

    So a range such as '1-2147483647' costs no more than the document is long.
    """
    held = reduce(DataFrame.unionByName, [t.select("pdf_path", "page") for t in tables])
    return range_pages(clipped(spans, held))


def page_spec_audit(entries: DataFrame) -> DataFrame:
    """Every page-spec piece that page expansion drops silently (not a page, range or '?')."""
    blocks = entries.select(
        "entry_id", F.posexplode(_blocks(F.col("pages"))).alias("block_idx", "block")
    )
    pieces = blocks.select(
        "entry_id", F.col("block_idx").cast("int").alias("block_idx"), "block",
        F.posexplode(_pieces(F.col("block"))).alias("piece_idx", "piece"),
    )
    valid = F.col("piece").rlike(SINGLE_PAGE) | F.col("piece").rlike(PAGE_RANGE) | (F.col("piece") == "?")
    return pieces.where(~valid).select(
        "entry_id", "block_idx", F.col("piece_idx").cast("int").alias("piece_idx"), "block", "piece"
    )


def manifest_repeat_lines(entries: DataFrame) -> DataFrame:
    """Lines that repeat an earlier line in all seven columns, with the first line and group size."""
    groups = entries.groupBy(*MANIFEST_COLUMNS).agg(
        F.min("entry_id").alias("first_entry_id"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") > 1)
    joined = entries.join(groups, MANIFEST_COLUMNS, "inner")
    return joined.where(F.col("entry_id") > F.col("first_entry_id")).select("entry_id", "first_entry_id", "copies")


def _repaired_pages(pages: Column, page_count: Column) -> Column:
    """A page spec whose pieces have the forms that page expansion reads, where what was meant is clear."""
    def piece(p: Column) -> Column:
        first = F.regexp_extract(p, "^([0-9]+)-end$", 1)
        to_end = F.concat(first, F.lit("-"), page_count.cast("string"))
        spaced = f"^([0-9]+){T.WS}*-{T.WS}*([0-9]+)$"
        return (F.when(p.rlike(spaced), F.regexp_replace(p, spaced, "$1-$2"))
                .when(p.rlike(r"^p\. [0-9]+$"), F.substring(p, 4, 1 << 30))
                .when((first != "") & (page_count >= first.try_cast("decimal(38,0)")), to_end)
                .otherwise(p))

    blocks = F.transform(_blocks(pages), lambda b: F.array_join(F.transform(_pieces(b), piece), ","))
    return F.array_join(F.filter(blocks, lambda b: b != ""), ";")


def manifest_repair(entries: DataFrame, topics: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mend mistyped lines and take out repeated ones: ``(kept, removed)``.

    Years lose outer white space. A path that isn't catalogued becomes the only
    catalogued one that differs from it in case or a leading './', if there is
    just one. Pillar and category follow the line's topic. Page pieces such as
    '4 - 6', 'p. 12' and '7-end' are rewritten as '4-6', '12' and '7-<last page>'.

    ``kept`` has the mended lines with ``changed``; of lines that are now equal the
    one with the smallest entry_id is kept. ``removed`` has the others, mended,
    with the line each one repeats as ``same_as``.
    """
    def loosely(path: Column) -> Column:
        return F.regexp_replace(F.lower(path), r"^\./", "")

    catalogue = files.groupBy("pdf_path").agg(F.max("page_count").alias("page_count"))
    alone = catalogue.groupBy(loosely(F.col("pdf_path")).alias("_loose")).agg(F.min("pdf_path").alias("_path"), F.count(F.lit(1)).alias("_n"))
    known = catalogue.select(F.col("pdf_path").alias("_exact"))
    lines = entries.join(known, entries.pdf_path == known._exact, "left").withColumn(
        "_loose", F.when(F.col("_exact").isNull(), loosely(F.col("pdf_path")))).join(alone.where("_n = 1").drop("_n"), "_loose", "left")
    lines = lines.withColumn("_new_path", F.coalesce("_exact", "_path", "pdf_path"))
    lines = lines.join(catalogue.withColumnRenamed("pdf_path", "_new_path"), "_new_path", "left")
    topic = topics.groupBy("table_name").agg(F.min(F.struct("topic_idx", "pillar", "category")).alias("_topic"))
    lines = lines.join(topic, "table_name", "left")
    mended = {
        "year": T.strip_ws(F.col("year")), "pdf_path": F.col("_new_path"), "pages": _repaired_pages(F.col("pages"), F.col("page_count")),
        "table_name": F.col("table_name"),
        **{c: F.when(F.col("_topic").isNull(), F.col(c)).otherwise(F.coalesce(f"_topic.{c}", F.lit(""))) for c in ("pillar", "category")},
        "notes": F.col("notes")}
    changed = F.exists(F.array(*[mended[c] != F.col(c) for c in MANIFEST_COLUMNS]), lambda x: x)
    lines = durable(lines.select("entry_id", *[mended[c].alias(c) for c in MANIFEST_COLUMNS], changed.alias("changed")))
    first = lines.groupBy(*MANIFEST_COLUMNS).agg(F.min(F.struct("entry_id", "changed")).alias("_first"))
    kept = first.select("_first.entry_id", *MANIFEST_COLUMNS, "_first.changed")
    removed = lines.join(first, MANIFEST_COLUMNS).where(F.col("entry_id") > F.col("_first.entry_id")).select(
        "entry_id", *MANIFEST_COLUMNS, F.col("_first.entry_id").alias("same_as"))
    return kept, removed


def page_select(work: DataFrame, page_texts: DataFrame) -> DataFrame:
    """Text of every distinct (pdf_path, page) the work list asks for, when it is neither null nor empty."""
    wanted = work.where(F.col("page").isNotNull()).select("pdf_path", "page").distinct()
    pages = page_texts.where(F.col("text").isNotNull() & (F.col("text") != "")).select("pdf_path", "page", "text")
    return pages.join(wanted, ["pdf_path", "page"], "left_semi").distinct()
