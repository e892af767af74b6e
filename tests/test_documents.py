"""Rendering documents page by page, detecting tables in them, and whole runs from their bytes."""

import os
import zlib

import pytest

from kpiloom.operators import extract as EX
from kpiloom.operators import render as RE
from kpiloom.operators.quality import FACT_COLUMNS, LINEAGE
from kpiloom.plans.documents import document_kpi_run

TABLE = "KPI (t)  2023  2024\nWater  1,5  2\nEnergy  3  4.000,5"


def document(pages):
    """A made-up text document. A page is its text, bytes in place of its compressed stream, or None for no stream."""
    out = b"%PDF-1.4\n1 0 obj\n<</Type/Catalog/Pages 2 0 R>>\nendobj\n2 0 obj\n<</Type/Pages/Kids[]>>\nendobj\n"
    out += b"3 0 obj\n<</Length 9>>\nstream\nno page\n\nendstream\nendobj\n"
    for i, page in enumerate(pages):
        stream = page
        if isinstance(page, str):
            lines = [] if page == "" else page.split("\n")
            shown = b"\n".join(b"<" + x.encode("utf-16-be").hex().encode() + b"> Tj" for x in lines)
            stream = zlib.compress(b"BT\n" + shown + b"\nET", 0 if "endstream" in page else 9)
        out += b"%d 0 obj\n<</Type/Page/Parent 2 0 R/Contents %d 0 R>>\nendobj\n" % (10 + 2 * i, 11 + 2 * i)
        if stream is not None:
            out += b"%d 0 obj\n<</Length %d/Filter/FlateDecode>>\nstream\n" % (11 + 2 * i, len(stream)) + stream + b"\nendstream\nendobj\n"
    return out + b"trailer\n<</Root 1 0 R>>\n%%EOF\n"


def rendered(spark, files, **kwargs):
    table = spark.createDataFrame(files, "pdf_path string, content binary")
    return {(r.pdf_path, r.page): r.text if r.error is None else (r.text, bool(r.error)) for r in RE.pdf_page_render(table, **kwargs).collect()}


def test_every_page_has_its_text(spark):
    texts = ["one  two\n é – ∆ 𝄞\n", "", b"damaged", "endobj endstream /Type/Page", None, *(f"page {i}" for i in range(200))]
    got = rendered(spark, [("a b.pdf", document(texts)), ("c.pdf", document(["x" * 400_000] * 3))])
    assert [got["a b.pdf", i] for i in range(1, 206)] == [*texts[:2], (None, True), texts[3], "", *texts[5:]]
    assert [got["c.pdf", i] for i in (1, 2, 3)] == ["x" * 400_000] * 3 and len(got) == 208


def test_failed_documents_are_rows(spark):
    whole = document(["x"])
    files = [("null", None), ("empty", b""), ("cut", whole[:-8]), ("page", b"<html>no such file</html>"), ("none", document([])), ("ok", whole + b" \n")]
    assert rendered(spark, files) == {**{(n, None): (None, True) for n in ("null", "empty", "cut", "page")}, ("ok", 1): "x"}


def test_no_renderer_stops_the_job(spark):
    def cut(content):
        yield b"1"
        if content == b"late":
            raise SystemExit
        yield from (b"2", b"3", b"4")

    def read(page):
        if page == b"2":
            raise MemoryError
        return {b"1": "fine", b"3": None, b"4": "\ud800"}[page]

    got = rendered(spark, [("a", b"x"), ("b", b"late")], renderer=RE.Renderer(cut, read))
    assert got == {("a", 1): "fine", **{("a", i): (None, True) for i in (2, 3, 4)}, ("b", None): (None, True)}


def test_detectors_see_requested_pages_only(spark):
    docs = spark.createDataFrame([("a.pdf", document([TABLE, TABLE, "no table", b"?"])), ("b.pdf", b""), ("d.pdf", b"")], "pdf_path string, content binary")
    spans = spark.createDataFrame([("a.pdf", 2, 3), ("a.pdf", 2, 2), ("a.pdf", 4, 2_147_483_647), ("b.pdf", 1, 1), ("c.pdf", 1, 1), ("d.pdf", None, None)],
                                  "pdf_path string, first long, last long")
    got = {(r.pdf_path, r.page, r.table_seq): r.grid or r.error.split(":")[0] for r in EX.document_extract(docs, spans).collect()}
    assert got == {("a.pdf", 2, 1): [["KPI (t)", "2023", "2024"], ["Water", "1,5", "2"], ["Energy", "3", "4.000,5"]],
                   ("a.pdf", 4, None): "error", ("b.pdf", None, None): "DamagedDocument"}


@pytest.fixture
def inputs(spark):
    manifest = spark.createDataFrame([(5, "2024", "in/r 1.pdf", "1", "water", "E", "Water", "n"), (6, "2024", "bad.pdf", "1", "water", "E", "Water", None)],
                                     "entry_id long, year string, pdf_path string, pages string, table_name string, pillar string, category string, notes string")
    topics = spark.createDataFrame([(0, "water", "E", "Water", "n", ["water"])],
                                   "topic_idx int, table_name string, pillar string, category string, notes string, keywords array<string>")
    targets = spark.createDataFrame([("2023", "in/r 1.pdf", "over.pdf")], "year string, pdf_path string, overview_path string")
    return manifest, topics, targets


def test_a_folder_of_files_gives_facts(spark, inputs, out_dir):
    # The overview points to page 3, which holds the same table as page 1; page 2 is damaged.
    files = {"in/r 1.pdf": document([TABLE, b"?", TABLE]), "over.pdf": document(["Water use: see p. 3"]), "bad.pdf": b"%PDF-1.4 cut"}
    for name, content in files.items():
        path = os.path.join(out_dir, "files", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(content)
    columns = [c for c in FACT_COLUMNS if c not in LINEAGE]
    found = RE.read_documents(spark, out_dir + "/files")
    assert {r.pdf_path for r in found.collect()} == set(files)
    done = document_kpi_run(spark, found, *inputs, out_dir + "/run")
    got = sorted(tuple(r) for r in done.facts.select(*columns).collect())
    values = [("Energy", 3.0, "3", "2023"), ("Energy", 4000.5, "4000.5", "2024"), ("Water", 1.5, "1.5", "2023"), ("Water", 2.0, "2", "2024")]
    assert got == [(year, "E", "Water", kpi, "", num, text, scope, "n", page, "water", "in/r 1.pdf")
                   for year, page in (("2023", "3"), ("2024", "1")) for kpi, num, text, scope in values]
    issues = {(r.code, r.pdf_path, r.page) for r in done.read("issues").where("code like '%failed'").collect()}
    assert issues == {("page_failed", "in/r 1.pdf", 2), ("document_failed", "bad.pdf", None)}
    assert spark.read.option("header", True).csv(out_dir + "/run/manifest").count() == 3
    again = document_kpi_run(spark, spark.createDataFrame(list(files.items()), "pdf_path string, content binary"), *inputs, out_dir + "/run")
    assert sorted(tuple(r) for r in again.facts.select(*columns).collect()) == got
