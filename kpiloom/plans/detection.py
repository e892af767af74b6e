"""Running table detectors one after the other, each only where the earlier ones found no table.

A detector is a named function from page blocks to tables. It gets the blocks that
are still unsolved, as (pdf_path, block, first, last) with one row for each range of
a block's pages, and returns (pdf_path, block, page, table_seq, grid, error): the
tables it found, or rows with an error for blocks on which it failed. What a
detector returns is written before anything else looks at it, so it works on every
block once, and solved blocks never reach the next one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import cascade as C
from ..operators import manifest as MF
from ..operators import structure as S
from ..operators.extract import Detector as PageDetector
from ..operators.extract import document_extract
from ..session import durable, join_path
from ..sources.sinks import write_parquet

BLOCK = ["pdf_path", "block"]
FOUND = [*BLOCK, "page", "table_seq", "grid", "error"]


@dataclass(frozen=True)
class BlockDetector:
    name: str
    detect: Callable[[DataFrame], DataFrame]


def replayed(engine: str, grids: DataFrame, failures: DataFrame) -> BlockDetector:
    """A detector that returns the stored grids of ``engine``, and fails on the blocks where that engine is known to have failed."""
    def detect(blocks: DataFrame) -> DataFrame:
        own = S.distinct_grids(grids.where(F.col("engine") == engine))
        failed = failures.where(F.col("engine") == engine).groupBy("pdf_path", F.col("pages").alias("block")).agg(F.min("message").alias("error"))
        asked = MF.range_pages(MF.clipped(blocks.join(failed, BLOCK, "left_anti"), own))
        tables = asked.join(own, ["pdf_path", "page"]).withColumn("error", F.lit(None).cast("string")).select(*FOUND)
        return tables.unionByName(blocks.select(*BLOCK).distinct().join(failed, BLOCK), allowMissingColumns=True)

    return BlockDetector(engine, detect)


def page_text_tables(page_texts: DataFrame) -> BlockDetector:
    """A detector that reads the text of each page as a table."""
    def detect(blocks: DataFrame) -> DataFrame:
        pages = S.distinct_pages(page_texts)
        return MF.range_pages(MF.clipped(blocks, pages)).join(pages, ["pdf_path", "page"]).select(
            *BLOCK, "page", F.lit(1).alias("table_seq"), S.text_pieces(F.col("text")).alias("grid"), F.lit(None).cast("string").alias("error"))

    return BlockDetector("text", detect)


def called(name: str, detector: PageDetector, documents: DataFrame) -> BlockDetector:
    """A detector that calls a Python function on the bytes of each page of ``documents``, see :mod:`kpiloom.operators.extract`.

    A block fails if the function does on any of its pages.
    """
    def detect(blocks: DataFrame) -> DataFrame:
        found = durable(document_extract(documents, blocks, detector, name))
        whole = found.where(F.col("page").isNull()).select("pdf_path", "error")
        by_page = found.where(F.col("page").isNotNull())
        tables = MF.range_pages(MF.clipped(blocks, by_page)).join(by_page, ["pdf_path", "page"]).select(*FOUND)
        return tables.unionByName(blocks.select(*BLOCK).distinct().join(whole, "pdf_path"), allowMissingColumns=True)

    return BlockDetector(name, detect)


def detector_cascade_run(gated: DataFrame, detectors: list[BlockDetector], folder: str) -> DataFrame:
    """Run ``detectors`` in order over the page blocks of ready entries: (pdf_path, block, engine, outcome, n_tables) of each run.

    Entries that ask for the same block of a document share its runs. ``outcome``
    is 'failed', 'tables' if a usable table was found, or 'none'. Under ``folder``,
    ``found/<detector>`` holds all that a detector returned, with the messages of
    its failures, and ``tables/<detector>`` the usable tables.
    """
    spark = gated.sparkSession

    def write(frame: DataFrame, *name: str) -> DataFrame:
        write_parquet(frame, join_path(folder, *name))
        return spark.read.parquet(join_path(folder, *name))

    blocks = write(MF.block_spans(gated).where(F.col("first").isNotNull()).select(*BLOCK, "first", "last").distinct(), "blocks")
    runs = None
    for d in detectors:
        found = write(d.detect(blocks), "found", d.name)
        failed = found.where(F.col("error").isNotNull()).select(*BLOCK).distinct()
        grids = found.where(F.col("error").isNull()).join(failed, BLOCK, "left_anti").select(
            *BLOCK, "page", "table_seq", S.clean_grid(F.col("grid")).alias("cleaned"))
        tables = write(C.usable_tables(S.unpivot_array(S.parse_tables(grids)), [*BLOCK, "page", "table_seq"]), "tables", d.name)
        counts = tables.groupBy(*BLOCK).agg(F.count(F.lit(1)).alias("n"))
        n, failure = F.coalesce("n", F.lit(0)), F.col("failure").isNotNull()
        outcome = F.when(failure, "failed").when(n > 0, "tables").otherwise("none")
        run = blocks.select(*BLOCK).distinct().join(counts, BLOCK, "left").join(failed.withColumn("failure", F.lit(True)), BLOCK, "left").select(
            *BLOCK, F.lit(d.name).alias("engine"), outcome.alias("outcome"), n.alias("n_tables"))
        runs = write(run, "runs", d.name) if runs is None else runs.unionByName(write(run, "runs", d.name))
        blocks = write(blocks.join(counts, BLOCK, "left_anti"), "unsolved", d.name)
    return runs
