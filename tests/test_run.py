"""End-to-end properties of the extraction run on the smallest corpus."""

import os

from pyspark.sql import functions as F
from kpiloom.operators import quality as Q
from kpiloom.plans import execute as X
from kpiloom.plans import resume as RS
from kpiloom.sources.tables import Corpus


def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_run_outputs_are_consistent(spark, data_dir, out_dir):
    corpus = Corpus.load(spark, small(data_dir))
    out = X.run_kpi_extraction(spark, corpus, out_dir + "/run")
    facts = out.facts
    n = facts.count()
    assert n > 0
    assert Q.qa_counts(facts).agg(F.sum("n")).first()[0] == n
    assert Q.fact_dedup(facts).agg(F.sum("n_copies")).first()[0] == n
    assert facts.select(*Q.LINEAGE).distinct().count() == n
    assert Q.qa_sample(facts).count() == min(10, n)
    kpi = spark.read.option("header", True).csv(out_dir + "/run/kpi")
    assert kpi.columns == ["Year", "Pillar", "Category", "KPI", "Unit", "Value", "Scope_Boundary", "Notes",
                           "Source_Page", "Table_Name"]
    assert kpi.count() == n
    sel = out.selected
    assert sel.where(F.col("table_idx") < 1).count() == 0
    engines_per_block = sel.groupBy("entry_id", "block_idx").agg(F.countDistinct("engine").alias("k"))
    assert engines_per_block.where(F.col("k") > 1).count() == 0


def test_resume_equals_uninterrupted(spark, data_dir, out_dir):
    corpus = Corpus.load(spark, small(data_dir))
    full = X.run_kpi_extraction(spark, corpus, out_dir + "/full").facts
    target = out_dir + "/resumed"
    result = None
    for _ in range(20):
        result = RS.run_resumable(spark, corpus, target, waves=3, max_waves=1)
        if result is not None:
            break
    assert result is not None
    a = sorted(map(repr, map(tuple, full.select(*Q.FACT_COLUMNS).collect())))
    b = sorted(map(repr, map(tuple, result.facts.select(*Q.FACT_COLUMNS).collect())))
    assert len(a) > 0 and a == b


def test_a_run_until_a_stage_writes_no_later_one_and_goes_on_from_it(spark, data_dir, out_dir):
    corpus = Corpus.load(spark, small(data_dir))
    early = X.run_kpi_extraction(spark, corpus, out_dir + "/run", until="selected")
    written = set(os.listdir(out_dir + "/run"))
    assert {"gated", "selected"} <= written and not written & {"tables", "facts", "kpi", "raw", "qa", "issues"}
    at = os.path.getmtime(out_dir + "/run/selected/_SUCCESS")
    done = X.run_kpi_extraction(spark, corpus, out_dir + "/run", write_reports=False)
    assert done.facts.select("entry_id", "block_idx", "table_idx").distinct().count() <= early.selected.count()
    assert os.path.getmtime(out_dir + "/run/selected/_SUCCESS") == at
