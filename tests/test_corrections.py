"""Jobs keep their promises across re-runs, time zones, long chains and late rows."""

import datetime as dt

import pytest

from kpiloom.operators import discovery as D
from kpiloom.operators import profiles as P
from kpiloom.operators.graph import connected_components
from kpiloom.plans.execute import run_kpi_extraction
from kpiloom.plans.resume import run_resumable
from kpiloom.sources.tables import Corpus


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    return Corpus.load(spark, data_dir + "/sf0.001")


def _facts(df):
    return sorted(map(str, df.collect()))


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 499), (700, 700)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert {got[i] for i in range(201)} == {0} and got[500] == got[499] == 499 and got[700] == 700


def test_any_number_of_topics_is_read(spark):
    rows = [(i, f"t{i}", "E", "c", None, ["water"]) for i in range(10_001)]
    assert len(D.topic_rows(spark.createDataFrame(rows, "topic_idx int, table_name string, pillar string, category string, notes string, keywords array<string>"))) == 10_001


def test_lags_ignore_the_time_zone_and_copies_are_told_apart(spark):
    a = dt.datetime(2026, 3, 28, 12)
    rows = [(1, "a.pdf", 1, "lattice", 1, [["x"]], a, a + dt.timedelta(hours=24, minutes=30))] * 2
    rows += [(2, "a.pdf", 1, "lattice", 2, [["x"]], a, a + dt.timedelta(microseconds=n)) for n in (0, 1)]
    grids = spark.createDataFrame(rows, "grid_id long, pdf_path string, page int, engine string, table_seq int, grid array<array<string>>, "
                                        "extracted_at timestamp_ntz, received_at timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        late = P.late_grid_report(grids).first()
        assert (late.n_late, late.max_lag_seconds) == (1, 88_200)
        assert {r.grid_id: r.identical for r in P.redelivered_grids(grids).collect()} == {1: True, 2: False}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_other_inputs_replace_the_outputs_of_a_run(spark, corpus, out_dir):
    first = _facts(run_kpi_extraction(spark, corpus, out_dir, write_reports=False).facts)
    fewer = corpus.replace(manifest=corpus.manifest.limit(0), targets=corpus.targets.limit(0))
    assert first and not _facts(run_kpi_extraction(spark, fewer, out_dir, write_reports=False).facts)


def test_waves_may_change_between_calls(spark, corpus, out_dir):
    assert run_resumable(spark, corpus, out_dir + "/waves", waves=4, max_waves=2) is None
    done = run_resumable(spark, corpus, out_dir + "/waves", waves=2)
    assert _facts(done.facts) == _facts(run_kpi_extraction(spark, corpus, out_dir + "/whole", write_reports=False).facts)
