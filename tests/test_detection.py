"""Detectors run in order, each once and only on unsolved blocks; the cascade's choice follows the same order."""

import os
from collections import Counter
from kpiloom.operators import manifest as MF
from kpiloom.plans import detection as DT
from test_documents import TABLE, document
from test_manifest import MANIFEST


def test_solved_blocks_never_reach_the_next_detector(spark, out_dir):
    pages = ["none", TABLE, "fail", TABLE, "none"]
    docs = spark.createDataFrame([("a.pdf", document(pages)), ("b.pdf", b"")], "pdf_path string, content binary")
    manifest = spark.createDataFrame([(1, "2024", "a.pdf", "1;2;2-3;4,1", "t", "P", "C", None), (2, "2023", "a.pdf", "2;5-99", "t", "P", "C", None),
                                      (3, "2023", "b.pdf", "1;x", "t", "P", "C", None)], MANIFEST)
    files = spark.createDataFrame([("a.pdf",), ("b.pdf",)], "pdf_path string")
    calls = out_dir + "/calls"
    os.makedirs(calls)

    def detector(name):
        def detect(path, page, content):
            with open(f"{calls}/{name}", "a") as f:
                f.write(f"{page}\n")
            if page == 3 and name == "first":
                raise RuntimeError("can't read this page")
            # The second one finds a table anywhere.
            return [[["KPI", "2023", "2024"], ["Water", "1", "2"]]] * (2 if name == "second" else page in (2, 4))
        return DT.called(name, detect, docs)

    gated = MF.manifest_gate(MF.manifest_scan(manifest), files)
    got = DT.detector_cascade_run(gated, [detector("first"), detector("second"), detector("third")], out_dir + "/out").collect()
    assert {(r.pdf_path, r.block, r.engine): (r.outcome, r.n_tables) for r in got} == {
        ("a.pdf", "1", "first"): ("none", 0), ("a.pdf", "2", "first"): ("tables", 1), ("a.pdf", "2-3", "first"): ("failed", 0),
        ("a.pdf", "4,1", "first"): ("tables", 1), ("a.pdf", "5-99", "first"): ("none", 0), ("b.pdf", "1", "first"): ("failed", 0),
        ("a.pdf", "1", "second"): ("tables", 2), ("a.pdf", "2-3", "second"): ("tables", 4), ("a.pdf", "5-99", "second"): ("tables", 2),
        ("b.pdf", "1", "second"): ("failed", 0), ("b.pdf", "1", "third"): ("failed", 0)}
    made = {n: Counter(open(f"{calls}/{n}").read().split()) for n in os.listdir(calls)}
    assert made == {"first": Counter("12345"), "second": Counter("1235")}
    messages = {r.error for r in spark.read.parquet(out_dir + "/out/found/first").where("error is not null").collect()}
    assert "RuntimeError: can't read this page" in messages and len(messages) == 2
