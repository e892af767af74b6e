"""Choosing, per manifest block, which detector's tables to use.

Engines are tried in priority order: ruled-line grids ('lattice'), white-space
grids ('stream'), then tables read from page text ('text'). A detector that
failed on a block (a row in the failure table for exactly that document, block
and engine) finds nothing there. The first engine with at least one usable
table (one with a body after header recovery) supplies every table of the
block, on every page of the block.

Every grid and page is parsed once: the parsed tables are frames of their own,
which a run writes, and the choice reads only their narrow key columns. Page
text is parsed only for the pages of blocks that no detector solved, which
mirrors the short circuit of running later engines only when earlier ones fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.arrays import where_computed

GRID_ENGINES = ("lattice", "stream")
CANDIDATE = ["entry_id", "block_idx", "block", "pdf_path", "page", "engine", "table_seq", "grid_id", "body_rows"]


def usable_tables(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Parsed tables that have a body: their keys, body_rows, headers, body and pairs."""
    return where_computed(parsed, F.col("body_rows") >= 1).select(
        *keys, F.col("body_rows").cast("int").alias("body_rows"), "headers", "body", "pairs"
    )


def failed_blocks(failures: DataFrame) -> DataFrame:
    """Distinct (pdf_path, block, engine) on which a detector failed."""
    return failures.select("pdf_path", F.col("pages").alias("block"), "engine").distinct()


def grid_candidates(work: DataFrame, grid_tables: DataFrame, failures: DataFrame) -> DataFrame:
    """Usable detector grids on the pages of each block, minus blocks where that detector failed."""
    w = work.where(F.col("page").isNotNull()).select("entry_id", "block_idx", "block", "pdf_path", "page")
    u = grid_tables.where(F.col("engine").isin(*GRID_ENGINES)).select(
        "grid_id", "pdf_path", "page", "engine", "table_seq", "body_rows")
    cand = w.join(u, ["pdf_path", "page"], "inner")
    cand = cand.join(failed_blocks(failures), ["pdf_path", "block", "engine"], "left_anti")
    return cand.select(*CANDIDATE, F.when(F.col("engine") == "lattice", 0).otherwise(1).alias("priority"))


def unsolved_work(work: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pages of the blocks for which no detector has a candidate."""
    solved = candidates.select("entry_id", "block_idx").distinct()
    return work.where(F.col("page").isNotNull()).join(solved, ["entry_id", "block_idx"], "left_anti")


def text_candidates(unsolved: DataFrame, text_tables: DataFrame) -> DataFrame:
    """Usable page-text tables on the pages of unsolved blocks."""
    usable = text_tables.select(
        "pdf_path", "page", "body_rows", F.lit("text").alias("engine"), F.lit(1).alias("table_seq"), F.lit(None).cast("long").alias("grid_id"))
    found = unsolved.select("entry_id", "block_idx", "block", "pdf_path", "page").join(usable, ["pdf_path", "page"], "inner")
    return found.select(*CANDIDATE, F.lit(2).alias("priority"))


def choose(candidates: DataFrame) -> DataFrame:
    """Keep the tables of the best engine per block and number them by page, then table_seq."""
    blk = Window.partitionBy("entry_id", "block_idx")
    ordered = blk.orderBy("page", "table_seq", "grid_id")
    best = candidates.withColumn("_best", F.min("priority").over(blk)).where(F.col("priority") == F.col("_best"))
    return best.withColumn("table_idx", F.row_number().over(ordered).cast("int")).drop("_best", "priority")
