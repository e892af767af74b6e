"""A resumable KPI extraction run.

The selected tables are split into waves by ranges of entry_id. Each wave's
facts are written as their own committed dataset, and then a record of the
wave's entry blocks. On restart, waves with a committed record are skipped, a
wave whose facts were written without a record is simply written again
(overwrite), and the final outputs are built from all waves. Every output is
written through Spark's committer, so a stopped attempt leaves no partial
files in any output folder.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as Q
from ..session import join_path
from ..sources import sinks
from ..sources.tables import Corpus
from . import execute as X
from . import run as R

LOG = logging.getLogger("kpiloom.resume")


def wave_bounds(selected: DataFrame, waves: int) -> list[int]:
    """Increasing entry_id boundaries splitting the selected tables into about ``waves`` parts."""
    if waves <= 1:
        return []
    qs = [i / waves for i in range(1, waves)]
    cuts = selected.approxQuantile("entry_id", qs, 0.001)
    return sorted({int(c) for c in cuts})


def run_resumable(
    spark: SparkSession, corpus: Corpus, out_dir: str, waves: int = 4, max_waves: int | None = None
) -> X.RunOutputs | None:
    """Run (or continue) an extraction under ``out_dir``.

    Processes at most ``max_waves`` unfinished waves in this call (all by
    default). Returns the run outputs once every wave is done, else None.
    """
    def p(name: str) -> str:
        return join_path(out_dir, name)

    since = X.inputs_since(spark, corpus, out_dir)
    stage = partial(X.write_stage, spark, since)
    plan = R.RunPlan(corpus)
    stage(p("entries"), lambda: plan.entries)
    staged = R.RunPlan(corpus)
    staged.__dict__["extended"] = (spark.read.parquet(p("entries")), None)
    staged.write_stages(X.stage_reader(spark, stage, out_dir))
    selected = staged.selected
    # The limits are written before the first wave, so a later call goes on with the same ones.
    stage(p("waves/limits"), lambda: spark.createDataFrame([(b,) for b in wave_bounds(selected, waves)], "entry_id long"))
    bounds = sorted(r.entry_id for r in spark.read.parquet(p("waves/limits")).collect())
    edges = [None, *bounds, None]
    done_now = 0
    for k in range(len(edges) - 1):
        lo, hi = edges[k], edges[k + 1]
        record = p(f"waves/done/wave={k}")
        if sinks.is_complete(spark, record, since):
            continue
        if max_waves is not None and done_now >= max_waves:
            return None
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("entry_id") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("entry_id") <= F.lit(hi))
        part = selected.where(cond)
        tables = staged.selected_tables(part)
        sinks.write_parquet(R.facts_from_tables(tables), p(f"waves/facts/wave={k}"))
        sinks.write_parquet(part.select("entry_id", "block_idx").distinct(), record)
        LOG.info("wave %d of %d written", k + 1, len(edges) - 1)
        done_now += 1
    facts_dirs = [p(f"waves/facts/wave={k}") for k in range(len(edges) - 1)]
    stage(p("facts"), lambda: spark.read.parquet(*facts_dirs).select(*Q.FACT_COLUMNS))
    return X.run_kpi_extraction(spark, corpus, out_dir)
