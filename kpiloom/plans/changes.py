"""Which published facts appeared or vanished since a date, as detector results came in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import join_path
from ..sources.sinks import write_parquet
from ..sources.tables import Corpus
from .execute import RunOutputs
from .run import PARSING, RunPlan, facts_from_tables

#: What makes two facts the same. Where they stand among a block's tables doesn't count, since a late table renumbers others.
SAME_FACT = ["Year", "Pillar", "Category", "KPI", "Unit", "value_text", "Scope_Boundary", "Notes", "Source_Page", "Table_Name", "pdf_path"]


def extraction_changelog(spark: SparkSession, corpus: Corpus, outputs: RunOutputs, since: dt.datetime, folder: str) -> DataFrame:
    """Distinct facts whose number of copies changed since ``since``: the fact, ``n_before`` and ``n_after``.

    ``outputs`` is a run over the whole ``corpus``. The state before is the run
    without grids received and failures logged at ``since`` or later. Only entry
    blocks that such rows touch are extracted again, in tables under ``folder``;
    all others are the same in both states.
    """
    late = F.lit(since).cast("timestamp_ntz")
    new_pages = corpus.grids.where(F.col("received_at") >= late).select("pdf_path", "page").distinct()
    new_failures = corpus.failures.where(F.col("failed_at") >= late).select("pdf_path", F.col("pages").alias("block")).distinct()
    work = outputs.read("work")
    block = ["entry_id", "block_idx"]
    touched = work.join(new_pages, ["pdf_path", "page"], "left_semi").select(*block).unionByName(
        work.join(new_failures, ["pdf_path", "block"], "left_semi").select(*block)).distinct()
    write_parquet(touched, join_path(folder, "touched"))
    touched = spark.read.parquet(join_path(folder, "touched"))

    earlier = RunPlan(corpus.replace(grids=corpus.grids.where(F.col("received_at") < late), failures=corpus.failures.where(F.col("failed_at") < late)))
    earlier.__dict__.update(extended=(outputs.read("entries"), None), spans=outputs.read("spans"), work=work.join(touched, block, "left_semi"))

    def write(name: str, build) -> DataFrame:
        write_parquet(build(), join_path(folder, name))
        return spark.read.parquet(join_path(folder, name))

    earlier.write_stages(write, PARSING)
    before = facts_from_tables(earlier.selected_tables(earlier.selected)).select(*SAME_FACT, F.lit(-1).alias("n"))
    after = outputs.facts.join(touched, block, "left_semi").select(*SAME_FACT, F.lit(1).alias("n"))
    changed = before.unionByName(after).groupBy(*SAME_FACT).agg(F.sum("n").alias("more")).where(F.col("more") != 0)
    changed = write("changed", lambda: changed)
    # Other blocks may hold further copies of a changed fact.
    copies = outputs.facts.join(changed, SAME_FACT, "left_semi").groupBy(*SAME_FACT).agg(F.count(F.lit(1)).alias("n_after"))
    n_after = F.coalesce("n_after", F.lit(0))
    return changed.join(copies, SAME_FACT, "left").select(*SAME_FACT, (n_after - F.col("more")).alias("n_before"), n_after.alias("n_after"))
