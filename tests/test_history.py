"""Mart loads, the changelog and manifest repair against plain Python."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from kpiloom.operators import manifest as MF
from kpiloom.operators.quality import FACT_COLUMNS, LINEAGE
from kpiloom.plans import mart as MA
from kpiloom.plans.changes import SAME_FACT, extraction_changelog
from kpiloom.plans.execute import run_kpi_extraction
from kpiloom.sources.tables import Corpus

PLAIN = [c for c in FACT_COLUMNS if c not in LINEAGE]


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    return Corpus.load(spark, data_dir + "/sf0.001")


@pytest.fixture(scope="module")
def run(spark, corpus, tmp_path_factory):
    return run_kpi_extraction(spark, corpus, str(tmp_path_factory.mktemp("run")), write_reports=False)


def _keys(rows, columns, key):
    found = defaultdict(set)
    for r in rows:
        found[tuple(r[c] for c in columns)].add(r[key])
    assert all(len(k) == 1 and None not in k for k in found.values()) and len(set.union(*found.values())) == len(found)
    return {c: k.pop() for c, k in found.items()}


def test_keys_outlive_loads(spark, run, out_dir):
    facts = run.facts
    path = facts.first().pdf_path
    loads = [facts.where(facts.entry_id % 3 != 0), facts.where(facts.pdf_path != path), facts]
    known = {name: {} for name in MA.DIMENSIONS}
    for n, part in enumerate(loads):
        rows = MA.load_kpi_mart(part, out_dir + "/mart").collect()
        assert Counter(tuple(r[c] for c in PLAIN) for r in rows) == Counter(map(tuple, part.select(*PLAIN).collect()))
        for name, columns in MA.DIMENSIONS.items():
            keys = _keys(rows, columns, f"{name}_key")
            assert all(known[name].get(c, k) == k for c, k in keys.items())
            assert {k for c, k in keys.items() if c not in known[name]}.isdisjoint(known[name].values())
            known[name] |= keys
            assert spark.read.parquet(f"{out_dir}/mart/load={n}/{name}").count() == len(keys)


def test_a_stopped_load_changes_nothing(spark, run, out_dir):
    facts = run.facts.limit(50)
    before = sorted(map(str, MA.load_kpi_mart(facts, out_dir).collect()))
    with pytest.raises(Exception, match="stopped"):
        MA.load_kpi_mart(facts.selectExpr(*[c if c != "Notes" else "if(KPI is null, '', raise_error('stopped')) as Notes" for c in facts.columns]), out_dir)
    assert sorted(map(str, MA.read_kpi_mart(spark, out_dir).collect())) == before
    assert MA.load_kpi_mart(facts.limit(0), out_dir).count() == 0
    assert sorted(map(str, MA.load_kpi_mart(facts, out_dir).collect())) == before


def test_the_changelog_equals_two_runs(spark, corpus, run, out_dir):
    since = sorted(r.received_at for r in corpus.grids.select("received_at").collect())[80]
    earlier = corpus.replace(grids=corpus.grids.where(corpus.grids.received_at < since), failures=corpus.failures.where(corpus.failures.failed_at < since))
    old, new = (Counter(map(tuple, f.select(*SAME_FACT).collect()))
                for f in (run_kpi_extraction(spark, earlier, out_dir + "/old", write_reports=False).facts, run.facts))
    expected = {(*f, old[f], new[f]) for f in old | new if old[f] != new[f]}
    got = extraction_changelog(spark, corpus, run, since, out_dir + "/log").collect()
    assert len(got) == len(expected) > 0 and set(map(tuple, got)) == expected
    assert extraction_changelog(spark, corpus, run, dt.datetime(2100, 1, 1), out_dir + "/none").count() == 0


def _repaired(lines, topics, files):
    """The rules of manifest repair in plain Python."""
    def loose(p):
        return p.lower().removeprefix("./")

    topic = {}
    for t in sorted(topics, key=lambda t: t.topic_idx):
        topic.setdefault(t.table_name, t)
    out = []
    for r in lines:
        new = {c: r[c] for c in MF.MANIFEST_COLUMNS}
        new["year"] = r.year.strip()
        near = [p for p in files if loose(p) == loose(r.pdf_path)]
        if r.pdf_path not in files and len(near) == 1:
            new["pdf_path"] = near[0]
        if r.table_name in topic:
            new |= {"pillar": topic[r.table_name].pillar, "category": topic[r.table_name].category}
        last, blocks = files.get(new["pdf_path"]), []
        for block in r.pages.split(";"):
            pieces = []
            for p in filter(None, map(str.strip, block.split(","))):
                p = re.sub(r"^([0-9]+)\s*-\s*([0-9]+)$", r"\1-\2", p)
                p = re.sub(r"^p\. ([0-9]+)$", r"\1", p)
                end = re.fullmatch("([0-9]+)-end", p)
                pieces.append(f"{end[1]}-{last}" if end and last is not None and last >= int(end[1]) else p)
            blocks.append(",".join(pieces))
        new["pages"] = ";".join(filter(None, blocks))
        out.append((r.entry_id, *new.values(), any(new[c] != r[c] for c in new)))
    kept = {}
    for row in sorted(out):
        kept.setdefault(row[1:8], row)
    return sorted(kept.values()), len(out) - len(kept)


@pytest.mark.parametrize("size", ["made up", "sf0.1"])
def test_lines_are_repaired(spark, data_dir, size):
    if size == "sf0.1":
        c = Corpus.load(spark, f"{data_dir}/{size}")
        manifest, topics, files = c.manifest, c.topics, c.files
    else:
        specs = ["4 - 6; p. 7 ,8-end;;", "9-end", "008-end,p.3", " 1-2-3 ;,;?", "4-6;7,8-8", None, "99999999999999999999999-end", "3 -4"]
        rows = [(i, " 2024" if i % 2 else "2024", p, s, "t" if i % 3 else "x", None, "c", "")
                for i, (p, s) in enumerate((p, s) for s in specs for p in ("a.pdf", "./A.PDF", "b.pdf", "B.pdf", "c.pdf", "none.pdf"))]
        manifest = spark.createDataFrame(rows, "entry_id long, year string, pdf_path string, pages string, table_name string, pillar string, category string, notes string")
        topics = spark.createDataFrame([(2, "t", "late", "late"), (1, "t", "P", "C")], "topic_idx int, table_name string, pillar string, category string")
        files = spark.createDataFrame([("a.pdf", 8), ("./b.pdf", 9), ("b.PDF", 9), ("c.pdf", None)], "pdf_path string, page_count int")
    entries = MF.manifest_scan(manifest)
    kept, removed = MF.manifest_repair(entries, topics, files)
    expected, n_removed = _repaired(entries.collect(), topics.collect(), {r.pdf_path: r.page_count for r in files.collect()})
    assert sorted(map(tuple, kept.collect())) == expected
    assert removed.count() == n_removed > 0
