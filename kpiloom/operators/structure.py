"""Recovering table structure from raw detector grids and page text.

A detector delivers each table as one row holding the whole grid
(``array<array<string>>``). Because a table fits on a page, every per-table
step (cleaning, dropping blank rows and columns, finding the header depth,
collapsing multi-row headers, choosing the label column and unpivoting) is an
array expression evaluated inside that one row. No step needs a shuffle or a
window keyed by table, and a corpus of millions of differently shaped tables
is still a single projection. The long forms the reports need are produced by
exploding the arrays at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from ..functions.arrays import explode_rows, posexplode_rows, where_computed



def _empty(kind: str) -> Column:
    """An empty array literal of the given element type."""
    return F.array().cast(kind)


GRID_COLUMNS = ["grid_id", "pdf_path", "page", "engine", "table_seq", "grid"]


def distinct_grids(grids: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per grid_id.

    Detectors re-deliver exact copies of a grid (equal in every column), so a
    ``distinct`` over the needed columns keeps one copy. It plans as a hash
    aggregate that drops copies map-side before the shuffle.
    """
    return grids.select(*(columns or GRID_COLUMNS)).distinct()


def distinct_pages(page_texts: DataFrame) -> DataFrame:
    """One row per (pdf_path, page) with non-empty text; repeated page rows are copies."""
    return (
        page_texts.select("pdf_path", "page", "text")
        .where(F.col("text").isNotNull() & (F.col("text") != ""))
        .distinct()
    )


def _upto(n: Column) -> Column:
    """[0, 1, ..., n-1], empty when n <= 0."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(_empty("array<int>"))


def clean_grid(grid: Column) -> Column:
    """Clean every cell of a grid; a null grid becomes empty."""
    return F.transform(
        F.coalesce(grid, F.array().cast("array<array<string>>")),
        lambda r: F.transform(F.coalesce(r, _empty("array<string>")), lambda c: T.clean_cell(c)),
    )


def text_grid(text: Column) -> Column:
    """Read page text as a grid of cleaned pieces.

    Lines are split at line breaks; a line is split into pieces at runs of two
    or more white-space characters. Pieces are cleaned, blank pieces dropped
    and lines without pieces dropped, so rows are left-aligned.

    Gaps become line breaks first, which no line holds: a split at one
    character needs no pattern, and one at a pattern compiles it for every line.
    """
    lines = F.split(F.coalesce(text, F.lit("")), T.LINE_BREAKS)
    rows = F.transform(
        lines,
        lambda line: F.filter(
            F.transform(F.split(F.regexp_replace(line, T.WS + "{2,}", "\n"), "\n"), lambda p: T.clean_cell(p)),
            lambda p: p != "",
        ),
    )
    return F.filter(rows, lambda r: F.size(r) > 0)


def text_pieces(text: Column) -> Column:
    """The grid that :func:`text_grid` reads, with its pieces as they stand in the text."""
    rows = F.transform(F.split(F.coalesce(text, F.lit("")), T.LINE_BREAKS),
                       lambda line: F.filter(F.split(line, T.WS + "{2,}"), lambda p: T.clean(p) != ""))
    return F.filter(rows, lambda r: F.size(r) > 0)


def _pruned_rows(df: DataFrame, g: Column) -> DataFrame:
    """Add ``kept_rows``, ``kept_cols`` and ``pruned`` of the cleaned grid ``g``."""
    stage1 = df.withColumn(
        "_row_ok", F.transform(g, lambda r: F.exists(r, lambda c: c != ""))
    ).withColumn(
        "_width", F.aggregate(g, F.lit(0), lambda acc, r: F.greatest(acc, F.size(r)))
    )
    stage2 = stage1.withColumn(
        "kept_rows",
        F.filter(_upto(F.size(g)), lambda i: F.get(F.col("_row_ok"), i)),
    ).withColumn(
        "kept_cols",
        F.filter(
            _upto(F.col("_width")),
            lambda j: F.exists(g, lambda r: F.coalesce(F.get(r, j), F.lit("")) != ""),
        ),
    )
    return stage2.withColumn(
        "pruned",
        F.transform(
            F.col("kept_rows"),
            lambda i: F.transform(
                F.col("kept_cols"), lambda j: F.coalesce(F.get(F.get(g, i), j), F.lit(""))
            ),
        ),
    ).drop("_row_ok", "_width")


def _dense_rows(df: DataFrame, g: Column) -> DataFrame:
    """What :func:`_pruned_rows` adds, for a grid whose rows only have to be filled up to the longest."""
    width = F.col("_width")
    filled = F.transform(g, lambda r: F.when(F.size(r) < width, F.concat(r, F.array_repeat(F.lit(""), width - F.size(r)))).otherwise(r))
    return df.withColumn("_width", F.coalesce(F.array_max(F.transform(g, lambda r: F.size(r))), F.lit(0))).withColumns(
        {"kept_rows": _upto(F.size(g)), "kept_cols": _upto(width), "pruned": filled}).drop("_width")


def parse_tables(df: DataFrame, cleaned: str = "cleaned", dense: bool = False) -> DataFrame:
    """Add the recovered structure of each cleaned grid as columns.

    Adds ``pruned`` (rectangular rows and columns without all-blank ones),
    ``n_rows``, ``n_cols``, ``kept_cols`` (original column positions),
    ``kept_rows`` (original row positions), ``header_rows``, ``body_rows``,
    ``headers`` (one label per pruned column), ``body``, ``label_col`` and
    ``label_score``. Each stage is its own projection so that Catalyst keeps
    the intermediate arrays instead of recomputing them. ``dense`` tells that
    no row is empty and no cell blank, so that nothing has to be looked for and dropped.
    """
    g = F.col(cleaned)
    stage3 = _dense_rows(df, g) if dense else _pruned_rows(df, g)
    p = F.col("pruned")
    stage4 = stage3.withColumn("n_rows", F.size("kept_rows")).withColumn("n_cols", F.size("kept_cols"))

    def row_qualifies(i: Column) -> Column:
        r = F.get(p, i)
        n_num = F.size(F.filter(r, lambda c: T.is_header_numeric(c)))
        n_all = F.size(F.filter(r, lambda c: c != ""))
        return (n_all >= 2) & (n_num >= F.greatest(F.lit(2), n_all - n_num))

    n = F.col("n_rows")
    first_q = F.get(F.filter(_upto(F.least(F.lit(5), n)), row_qualifies), 0)
    stage5 = stage4.withColumn(
        "header_rows", F.when(first_q.isNotNull(), F.greatest(F.lit(1), first_q)).otherwise(F.least(F.lit(5), n))
    ).withColumn("body_rows", n - F.col("header_rows"))

    h = F.col("header_rows")

    def header_label(j: Column) -> Column:
        pieces = F.filter(F.transform(F.slice(p, 1, h), lambda r: F.get(r, j)), lambda x: x != "")
        label = T.clean(F.array_join(F.array_distinct(pieces), " "))
        return F.when(label == "", F.concat(F.lit("column_"), (j + 1).cast("string"))).otherwise(label)

    has_body = F.col("body_rows") >= 1
    stage6 = stage5.withColumn(
        "headers", F.when(has_body, F.transform(_upto(F.col("n_cols")), header_label)).otherwise(_empty("array<string>"))
    ).withColumn(
        "body", F.when(has_body, F.slice(p, h + 1, F.col("body_rows"))).otherwise(F.array().cast("array<array<string>>"))
    )
    body = F.col("body")

    def column_score(j: Column) -> Column:
        score = F.size(F.filter(body, lambda r: (F.get(r, j) != "") & ~T.is_label_numeric(F.get(r, j))))
        return F.struct(score.cast("long").alias("score"), (-j).alias("neg_col"))

    candidates = F.filter(_upto(F.col("n_cols")), lambda j: F.exists(body, lambda r: F.get(r, j) != ""))
    best = F.array_max(F.transform(candidates, column_score))
    stage7 = stage6.withColumn("_best", best).withColumn(
        "label_col", (-F.col("_best.neg_col")).cast("int")
    ).withColumn("label_score", F.col("_best.score")).drop("_best")
    return stage7


def unpivot_array(df: DataFrame) -> DataFrame:
    """Add ``pairs``: one struct per label and non-blank value cell of the body.

    A row's label is its cell in the label column; rows with a blank label are
    skipped. Every other column is a value column, or the label column itself
    when the table has a single column.
    """
    lc = F.col("label_col")
    all_cols = _upto(F.col("n_cols"))
    value_cols = F.when(F.col("n_cols") == 1, F.array(lc)).otherwise(F.filter(all_cols, lambda j: j != lc))
    df = df.withColumn("_value_cols", value_cols)

    def row_pairs(r: Column, b: Column) -> Column:
        label = F.get(r, lc)
        pairs = F.transform(
            F.filter(F.col("_value_cols"), lambda j: F.get(r, j) != ""),
            lambda j: F.struct(
                b.alias("row_idx"),
                j.alias("col_idx"),
                label.alias("label"),
                F.get(F.col("headers"), j).alias("header"),
                F.get(r, j).alias("text"),
            ),
        )
        return F.when(label != "", pairs)

    pairs = F.flatten(F.filter(F.transform(F.col("body"), row_pairs), lambda x: x.isNotNull()))
    return df.withColumn("pairs", F.when(F.col("label_col").isNotNull(), pairs)).drop("_value_cols")


def parsed_grids(grids: DataFrame, dedup: bool = True) -> DataFrame:
    """Distinct grids with their recovered structure and unpivoted pairs."""
    g = distinct_grids(grids) if dedup else grids
    g = g.select("grid_id", "pdf_path", "page", "engine", "table_seq", clean_grid(F.col("grid")).alias("cleaned"))
    return unpivot_array(parse_tables(g))


def parsed_text_tables(page_texts: DataFrame) -> DataFrame:
    """Page-text tables (one per page) with their recovered structure and pairs.

    Repeated page rows are copies, so one row per (pdf_path, page) is kept.
    Pages with null or empty text give no table.
    """
    pages = distinct_pages(page_texts)
    t = pages.select("pdf_path", "page", text_grid(F.col("text")).alias("cleaned"))
    return unpivot_array(parse_tables(t, dense=True))


# ---------------------------------------------------------------- long forms


def grid_to_cells(grids: DataFrame) -> DataFrame:
    """One row per element of each distinct grid with its 0-based position; text unchanged."""
    g = distinct_grids(grids, ["grid_id", "grid"]).select("grid_id", F.posexplode("grid").alias("row_idx", "row"))
    return g.select(
        "grid_id", F.col("row_idx").cast("int").alias("row_idx"), F.posexplode("row").alias("col_idx", "text")
    ).select("grid_id", "row_idx", F.col("col_idx").cast("int").alias("col_idx"), "text")


def clean_cells(grids: DataFrame) -> DataFrame:
    """Every cell of every distinct grid with its cleaned text."""
    cells = grid_to_cells(grids)
    return cells.select("grid_id", "row_idx", "col_idx", T.clean(F.col("text")).alias("text"))


def prune_blank(grids: DataFrame) -> DataFrame:
    """Non-blank cells of each grid renumbered after dropping all-blank rows and columns."""
    p = parsed_structure(grids)
    rows = posexplode_rows(p, ["grid_id", "n_rows", "n_cols"], "pruned", "row_idx", "row")
    cells = rows.select("grid_id", "n_rows", "n_cols", "row_idx", F.posexplode("row").alias("col_idx", "text"))
    return cells.where(F.col("text") != "").select(
        "grid_id", "row_idx", F.col("col_idx").cast("int").alias("col_idx"), "text",
        F.col("n_rows").cast("int").alias("n_rows"), F.col("n_cols").cast("int").alias("n_cols"),
    )


def parsed_structure(grids: DataFrame) -> DataFrame:
    g = distinct_grids(grids, ["grid_id", "grid"]).select("grid_id", clean_grid(F.col("grid")).alias("cleaned"))
    return parse_tables(g)


def header_depth(grids: DataFrame) -> DataFrame:
    """Header rows and body rows of each grid that has a non-blank cell."""
    p = where_computed(parsed_structure(grids), F.col("n_rows") > 0)
    return p.select(
        "grid_id",
        F.col("n_rows").cast("int").alias("n_rows"),
        F.col("header_rows").cast("int").alias("header_rows"),
        F.col("body_rows").cast("int").alias("body_rows"),
    )


def body_cells(parsed: DataFrame, key_cols: list[str]) -> DataFrame:
    """Long form of the body: one row per non-blank body cell with its column header."""
    rows = posexplode_rows(parsed, [*key_cols, "headers"], "body", "row_idx", "row")
    cells = rows.select(*key_cols, "headers", "row_idx", F.posexplode("row").alias("col_idx", "text"))
    return cells.where(F.col("text") != "").select(
        *key_cols,
        "row_idx",
        F.col("col_idx").cast("int").alias("col_idx"),
        F.get(F.col("headers"), F.col("col_idx")).alias("header"),
        "text",
    )


def header_collapse(grids: DataFrame) -> DataFrame:
    """Body cells of every grid with a body, each with its collapsed column header."""
    return body_cells(parsed_structure(grids), ["grid_id"])


def label_column(grids: DataFrame) -> DataFrame:
    """The label column of each grid with a body and its score."""
    p = where_computed(parsed_structure(grids), F.col("body_rows") >= 1)
    return p.select("grid_id", F.col("label_col").cast("int").alias("label_col"), F.col("label_score").alias("score"))


def explode_pairs(parsed: DataFrame, key_cols: list[str]) -> DataFrame:
    """One row per unpivoted pair of each parsed table."""
    return explode_rows(parsed, key_cols, "pairs", "p").select(
        *key_cols,
        F.col("p.row_idx").cast("int").alias("row_idx"),
        F.col("p.col_idx").cast("int").alias("col_idx"),
        F.col("p.label").alias("label"),
        F.col("p.header").alias("header"),
        F.col("p.text").alias("text"),
    )


def unpivot_cells(grids: DataFrame) -> DataFrame:
    """One row per KPI label and non-blank value cell of every distinct grid."""
    return explode_pairs(parsed_grids(grids), ["grid_id"])


def text_to_cells(page_texts: DataFrame) -> DataFrame:
    """Page text read as a table: one row per kept piece with its line and piece number."""
    pages = distinct_pages(page_texts)
    rows = posexplode_rows(pages.select("pdf_path", "page", text_grid(F.col("text")).alias("g")),
                           ["pdf_path", "page"], "g", "row_idx", "row")
    return rows.select("pdf_path", "page", "row_idx", F.posexplode("row").alias("col_idx", "text")).select("pdf_path", "page", "row_idx", F.col("col_idx").cast("int").alias("col_idx"), "text")
