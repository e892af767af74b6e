"""Page specs, gating, page references and keyword tagging on small hand-made inputs."""


from kpiloom.operators import discovery as D
from kpiloom.operators import manifest as MF

MANIFEST = "entry_id long, year string, pdf_path string, pages string, table_name string, pillar string, category string, notes string"


def entries(spark, rows):
    return spark.createDataFrame(rows, MANIFEST)


def test_page_specs(spark):
    specs = ["4-6;8", "7-5", "3,3,007", "5;5", "?", "4 - 6", "1-end", "1-2-3", "-3", " 12 ;", None, ""]
    m = entries(spark, [(i, "2024", "a.pdf", s, "t", "P", "C", None) for i, s in enumerate(specs)])
    files = spark.createDataFrame([("a.pdf", 1, 10)], "pdf_path string, size_bytes long, page_count int")
    g = MF.manifest_gate(MF.manifest_scan(m), files)
    status = {r["entry_id"]: r["status"] for r in g.collect()}
    assert status[4] == "pages_unknown" and status[10] == "pages_unknown" and status[11] == "pages_unknown"
    w = MF.page_work_list(g).collect()
    got = {}
    for r in w:
        got.setdefault(r["entry_id"], set()).add((r["block_idx"], r["page"]))
    assert got[0] == {(0, 4), (0, 5), (0, 6), (1, 8)}
    assert got[1] == {(0, 5), (0, 6), (0, 7)}
    assert got[2] == {(0, 3), (0, 7)}
    assert got[3] == {(0, 5), (1, 5)}
    assert got[5] == {(0, None)} and got[6] == {(0, None)} and got[7] == {(0, None)} and got[8] == {(0, None)}
    assert got[9] == {(0, 12)}
    audit = {(r["entry_id"], r["piece"]) for r in MF.page_spec_audit(MF.manifest_scan(m)).collect()}
    assert audit == {(5, "4 - 6"), (6, "1-end"), (7, "1-2-3"), (8, "-3")}


def test_missing_document_wins(spark):
    m = entries(spark, [(1, "2024", "./a.pdf", "?", "t", "P", "C", ""), (2, "2024", "a.pdf", "3", "t", "P", "C", "")])
    files = spark.createDataFrame([("a.pdf", 1, 10)], "pdf_path string, size_bytes long, page_count int")
    got = {r["entry_id"]: r["status"] for r in MF.manifest_gate(MF.manifest_scan(m), files).collect()}
    assert got == {1: "missing_document", 2: "ready"}


def test_page_references(spark):
    pages = spark.createDataFrame(
        [("o.pdf", 1, "See p. 012 and Page 7, p.7"), ("o.pdf", 2, "pp. 12-14 and page 12345"),
         ("o.pdf", 3, "pages 12 and Pg. 6"), ("o.pdf", 3, "pages 12 and Pg. 6")],
        "pdf_path string, page int, text string")
    got = {(r["page"], r["ref_page"], r["n_mentions"]) for r in D.page_reference_mining(pages).collect()}
    assert got == {(1, 12, 1), (1, 7, 2), (2, 12, 1), (2, 1234, 1)}


def test_topic_tagging(spark):
    topics = spark.createDataFrame(
        [(0, "w", "E", "Water", "n", ["water", "recycl"]), (1, "i", "E", "Em", "n", ["per", "due diligence"])],
        "topic_idx int, table_name string, pillar string, category string, notes string, keywords array<string>")
    pages = spark.createDataFrame(
        [("d", 1, "RECYCLING of Water"), ("d", 2, "the paper"), ("d", 2, "the paper"), ("d", 3, "due  diligence"),
         ("d", 4, None)], "pdf_path string, page int, text string")
    got = {(r["page"], r["table_name"], r["n_keywords"]) for r in D.topic_tagging(pages, topics).collect()}
    assert got == {(1, "w", 2), (2, "i", 1)}


def test_ranges_without_end_cost_no_more_than_the_document(spark):
    m = entries(spark, [(1, "2024", "a.pdf", "1-2147483647,5;99999999999", "t", "P", "C", None), (2, "2024", "a.pdf", "9-3,4-12,20", "t", "P", "C", None)])
    files = spark.createDataFrame([("a.pdf", 1, 10)], "pdf_path string, size_bytes long, page_count int")
    held = spark.createDataFrame([("a.pdf", 3), ("a.pdf", 6)], "pdf_path string, page int")
    spans = MF.block_spans(MF.manifest_gate(MF.manifest_scan(m), files))
    assert {(r.entry_id, r.block_idx, r.first, r.last) for r in spans.collect()} == {
        (1, 0, 1, 2_147_483_647), (1, 1, None, None), (2, 0, 3, 9), (2, 0, 10, 12), (2, 0, 20, 20)}
    work = [(r.entry_id, r.page) for r in MF.work_among(spans, held).collect()]
    assert sorted(work) == [(i, p) for i in (1, 2) for p in (3, 4, 5, 6)]
    assert MF.page_work_list(MF.manifest_gate(MF.manifest_scan(m.where("entry_id = 1")), files)).limit(10_000).count() == 10_000
