"""Executing a KPI extraction run in written stages.

Stages, each a table under ``out_dir``:

``entries``   extended manifest (every line plus backfilled entries)
``manifest``  the extended manifest as CSV, saved when an overview was scanned
``gated``     every entry with its gate status
``spans``     page ranges of every block of the ready entries
``work``      one row per ready entry, block and page, as far as documents reach
``grid_tables``, ``text_tables``  parsed tables of requested pages
``selected``  the tables the cascade chose, one row per entry block and table
``tables``    selected tables with their parsed structure
``facts``     the fact table with lineage (Parquet)
``kpi``       the ten-column KPI dataset (CSV)
``raw``       raw tables, partitioned by Year and Table_Name
``qa/*``      QA sections: counts, duplicates, sample, pages (as ranges), tables
``issues``    warnings and to-dos as rows

A stage whose output is complete is not run again, so rerunning an
interrupted run resumes after its last finished stage.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..operators import discovery as D
from ..operators import manifest as MF
from ..operators import quality as Q
from ..session import join_path, modified_at, spread
from ..sources import sinks
from ..sources.tables import ATTRIBUTES, Corpus
from . import run as R


@dataclass
class RunOutputs:
    out_dir: str
    spark: SparkSession

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(join_path(self.out_dir, name))

    @property
    def facts(self) -> DataFrame:
        return self.read("facts")

    @property
    def selected(self) -> DataFrame:
        return self.read("selected")

    @property
    def raw(self) -> DataFrame:
        """The raw tables. Their partition columns are text, whatever their values look like."""
        found = self.read("raw").schema
        keys = ("Year", "Table_Name")
        schema = StructType([StructField(f.name, StringType() if f.name in keys else f.dataType) for f in found])
        raw = self.spark.read.schema(schema).parquet(join_path(self.out_dir, "raw"))
        return raw.withColumns({k: F.coalesce(k, F.lit("")) for k in keys})


LOG = logging.getLogger("kpiloom.run")


def inputs_since(spark: SparkSession, corpus: Corpus, out_dir: str) -> int:
    """When the present contents of the inputs were first run into ``out_dir``, in milliseconds.

    The contents are known by the number of each table's rows and a sum of hashes
    (see ``Corpus.contents``), which are kept beside the outputs. Outputs older than this moment come from
    other inputs and are written again.
    """
    def mark(name: str) -> DataFrame:
        rows = corpus.contents(name)
        total = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).cast("string")
        return rows.agg(F.lit(name).alias("input"), F.count(F.lit(1)).alias("n_rows"), F.coalesce(total, F.lit("")).alias("total"))

    marks = reduce(DataFrame.unionByName, map(mark, ATTRIBUTES))
    path = join_path(out_dir, "inputs")
    if sinks.is_complete(spark, path) and sorted(spark.read.parquet(path).collect()) == sorted(marks.collect()):
        return modified_at(spark, join_path(path, "_SUCCESS"))
    sinks.write_parquet(marks.coalesce(1), path)
    return modified_at(spark, join_path(path, "_SUCCESS"))


def write_stage(spark: SparkSession, since: int, path: str, build, writer=sinks.write_parquet) -> None:
    """Write one stage unless its output was committed at ``since`` or later."""
    if sinks.is_complete(spark, path, since):
        LOG.info("stage %s already complete", path)
        return
    t0 = time.time()
    writer(build(), path)
    LOG.info("stage %s written in %.2fs", path, time.time() - t0)


def stage_reader(spark: SparkSession, stage, out_dir: str):
    """How a plan's frames become stages under ``out_dir``, see ``RunPlan.write_stages``."""
    def write(name: str, build) -> DataFrame:
        path = join_path(out_dir, name)
        stage(path, build)
        return spark.read.parquet(path)

    return write


def run_kpi_extraction(
    spark: SparkSession, corpus: Corpus, out_dir: str, write_reports: bool = True, known_issues: DataFrame | None = None,
    until: str | None = None,
) -> RunOutputs:
    """Run the whole extraction and write its outputs under ``out_dir``. ``known_issues`` join those that the run finds.

    With ``until``, one of ``run.STAGES``, the run ends after that stage. A later run into the same folder goes on from there.
    """
    def p(name: str) -> str:
        return join_path(out_dir, name)

    stage = partial(write_stage, spark, inputs_since(spark, corpus, out_dir))
    plan = R.RunPlan(corpus)
    stage(p("entries"), lambda: plan.entries)
    entries = spark.read.parquet(p("entries"))
    base_entries = MF.manifest_scan(corpus.manifest)
    due = D.due_targets(base_entries, corpus.targets, corpus.files)
    if due.where("overview_found").limit(1).count() > 0:
        stage(p("manifest"), lambda: entries.orderBy("entry_id"), sinks.manifest_sink)

    staged = R.RunPlan(corpus)
    staged.__dict__["extended"] = (entries, None)
    outputs = RunOutputs(out_dir, spark)
    staged.write_stages(stage_reader(spark, stage, out_dir), R.STAGES[:R.STAGES.index(until) + 1] if until else R.STAGES)
    if until:
        return outputs
    selected = staged.selected
    stage(p("tables"), lambda: staged.selected_tables(selected))
    tables = spark.read.parquet(p("tables"))
    stage(p("facts"), lambda: R.facts_from_tables(spread(tables)))
    if not write_reports:
        return outputs
    facts = outputs.facts
    stage(p("kpi"), lambda: R.kpi_csv_frame(facts), sinks.kpi_sink)
    stage(p("raw"), lambda: R.raw_from_tables(tables), sinks.raw_table_sink)
    stage(p("qa/counts"), lambda: Q.qa_counts(facts), sinks.write_json)
    stage(p("qa/duplicates"), lambda: Q.qa_duplicates(facts), sinks.write_json)
    stage(p("qa/sample"), lambda: Q.qa_sample(facts), sinks.write_json)
    stage(p("qa/pages"), lambda: Q.qa_page_ranges(staged.spans), sinks.write_json)
    stage(p("qa/tables"), lambda: Q.qa_tables(selected), sinks.write_json)

    def issues() -> DataFrame:
        found = R.backfill_issues(corpus, base_entries).unionByName(
            R.run_issues(corpus, staged.gated, staged.blocks, selected)
        )
        return found if known_issues is None else found.unionByName(known_issues)

    stage(p("issues"), issues)
    return outputs
