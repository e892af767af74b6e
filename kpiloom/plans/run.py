"""The KPI extraction run: manifest to tidy fact table, raw tables, QA and issues.

``RunPlan`` builds every intermediate of a run lazily from a :class:`Corpus`:
the extended manifest, the gate, the work list, the cascade's selection and the
facts. ``run_kpi_extraction`` executes it in stages, writing each stage as a
table under one output folder. Every later stage reads the written table, so
lineage stays short, nothing is recomputed, and a stopped run can resume from
the last finished stage (see :mod:`kpiloom.plans.resume`).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from ..functions.arrays import explode_rows, posexplode_rows, where_computed
from ..functions.numbers import numbered
from ..operators import cascade as C
from ..operators import discovery as D
from ..operators import manifest as MF
from ..operators import measures as M
from ..operators import quality as Q
from ..operators import structure as S
from ..sources.tables import Corpus

ENTRY_META = ["year", "pdf_path", "table_name", "pillar", "category", "notes"]
ISSUE_COLUMNS = ["code", "year", "pdf_path", "table_name", "entry_id", "block_idx", "block", "engine", "page", "detail"]
KPI_CSV_COLUMNS = ["Year", "Pillar", "Category", "KPI", "Unit", "Value", "Scope_Boundary", "Notes", "Source_Page",
                   "Table_Name"]

#: Frames of a run that are written before the facts. Grids and pages are parsed in the writing of theirs only.
PARSING = ("grid_tables", "text_tables", "selected")
STAGES = ("gated", "spans", "work", *PARSING)


def extend_manifest(corpus: Corpus) -> tuple[DataFrame, DataFrame]:
    """Manifest lines followed by backfilled entries with new, increasing entry_id values.

    Returns ``(entries, added)``. New ids start above the largest existing id
    and follow each other in the order (year, pdf_path, topic_idx).
    """
    entries = MF.manifest_scan(corpus.manifest)
    added = D.manifest_backfill(entries, corpus.targets, corpus.files, corpus.page_texts, corpus.topics)
    top = entries.agg(F.max("entry_id")).first()[0]
    start = (top if top is not None else 0) + 1
    new_entries = numbered(added, "entry_id", start, ["year", "pdf_path", "topic_idx"]).select("entry_id", *MF.MANIFEST_COLUMNS)
    return entries.unionByName(new_entries), added


@dataclass
class RunPlan:
    """Lazy DataFrames of one run over ``corpus``."""

    corpus: Corpus

    @cached_property
    def extended(self) -> tuple[DataFrame, DataFrame]:
        return extend_manifest(self.corpus)

    @property
    def entries(self) -> DataFrame:
        return self.extended[0]

    @property
    def added(self) -> DataFrame:
        return self.extended[1]

    @cached_property
    def gated(self) -> DataFrame:
        return MF.manifest_gate(self.entries, self.corpus.files)

    @cached_property
    def spans(self) -> DataFrame:
        return MF.block_spans(self.gated)

    @cached_property
    def work(self) -> DataFrame:
        """Requested pages, as far as documents reach."""
        return MF.work_among(self.spans, self.corpus.page_texts, self.corpus.grids)

    @cached_property
    def blocks(self) -> DataFrame:
        """Ready entry blocks with their entry metadata."""
        return self.spans.select("entry_id", "block_idx", "block", *ENTRY_META).distinct()

    @cached_property
    def grid_tables(self) -> DataFrame:
        """Usable tables among the distinct grids on requested pages. Grids elsewhere are never read past the scan."""
        pages = self.work.select("pdf_path", "page").distinct()
        grids = self.corpus.grids.join(pages, ["pdf_path", "page"], "left_semi")
        return C.usable_tables(S.parsed_grids(grids), ["grid_id", "pdf_path", "page", "engine", "table_seq"])

    @property
    def grid_candidates(self) -> DataFrame:
        return C.grid_candidates(self.work, self.grid_tables, self.corpus.failures)

    @property
    def unsolved(self) -> DataFrame:
        return C.unsolved_work(self.work, self.grid_candidates)

    @cached_property
    def text_tables(self) -> DataFrame:
        """Usable page-text tables on the pages of blocks that no detector solved."""
        wanted = self.unsolved.select("pdf_path", "page").distinct()
        pages = self.corpus.page_texts.join(wanted, ["pdf_path", "page"], "left_semi")
        return C.usable_tables(S.parsed_text_tables(pages), ["pdf_path", "page"])

    @cached_property
    def selected(self) -> DataFrame:
        """Selected tables with their entry metadata."""
        chosen = C.choose(self.grid_candidates.unionByName(C.text_candidates(self.unsolved, self.text_tables)))
        meta = self.blocks.drop("block", "pdf_path")
        return chosen.join(meta, ["entry_id", "block_idx"], "inner")

    def selected_tables(self, selected: DataFrame) -> DataFrame:
        """Selected tables joined to their parsed structure (headers, body and pairs)."""
        cols = ["headers", "body", "pairs"]
        grid_sel = selected.where(F.col("engine") != "text")
        g = grid_sel.join(self.grid_tables.select("grid_id", *cols), "grid_id", "inner")
        text_sel = selected.where(F.col("engine") == "text")
        t = text_sel.join(self.text_tables.select("pdf_path", "page", *cols), ["pdf_path", "page"], "inner")
        return g.unionByName(t)

    def write_stages(self, write, names: tuple[str, ...] = STAGES) -> None:
        """Replace lazy frames, each built on those before it, by their written copies.

        ``write(name, build)`` writes the frame that ``build`` returns and gives the copy.
        """
        for name in names:
            self.__dict__[name] = write(name, lambda: getattr(self, name))


def facts_from_tables(tables: DataFrame) -> DataFrame:
    """Facts of selected tables: one row per unpivoted pair with entry metadata and lineage."""
    keys = ["entry_id", "block_idx", "table_idx", "page", *ENTRY_META]
    pairs = explode_rows(tables, keys, "pairs", "p").select(
        *keys,
        F.col("p.row_idx").cast("int").alias("row_idx"),
        F.col("p.col_idx").cast("int").alias("col_idx"),
        F.col("p.label").alias("label"),
        F.col("p.header").alias("header"),
        F.col("p.text").alias("text"),
    )
    f = M.pair_facts(pairs)
    return f.select(
        F.coalesce("year", F.lit("")).alias("Year"),
        F.coalesce("pillar", F.lit("")).alias("Pillar"),
        F.coalesce("category", F.lit("")).alias("Category"),
        "KPI", "Unit", "value_num", "value_text", "Scope_Boundary",
        M.notes_of(F.col("notes"), F.col("note"), F.col("Scope_Boundary")).alias("Notes"),
        F.col("page").cast("string").alias("Source_Page"),
        F.coalesce("table_name", F.lit("")).alias("Table_Name"),
        F.coalesce("pdf_path", F.lit("")).alias("pdf_path"),
        "entry_id", "block_idx", "table_idx", "row_idx", "col_idx",
    )


def raw_from_tables(tables: DataFrame) -> DataFrame:
    """Body cells of selected tables with manifest metadata and a stable, file-safe table name."""
    keys = ["entry_id", "block_idx", "table_idx", "page", "engine", "block", "headers", *ENTRY_META]
    rows = posexplode_rows(tables, keys, "body", "row_idx", "row")
    cells = rows.select(*keys, "row_idx", F.posexplode("row").alias("col_idx", "text")).where(F.col("text") != "")
    block_part = F.when(F.col("engine") == "text", F.col("page").cast("string")).otherwise(T.safe_name(F.col("block")))
    year = F.coalesce("year", F.lit(""))
    table = F.coalesce("table_name", F.lit(""))
    return cells.select(
        "entry_id", "block_idx", "table_idx", "row_idx",
        F.col("col_idx").cast("int").alias("col_idx"),
        F.get(F.col("headers"), F.col("col_idx")).alias("header"),
        "text",
        year.alias("Year"),
        F.coalesce("pillar", F.lit("")).alias("Pillar"),
        F.coalesce("category", F.lit("")).alias("Category"),
        F.col("page").cast("string").alias("Source_Page"),
        table.alias("Table_Name"),
        F.concat_ws("_", year, table, block_part, F.col("table_idx").cast("string")).alias("raw_name"),
    )


def issue_rows(df: DataFrame, **cols) -> DataFrame:
    """Rows of ``df`` as issues with the given columns; the others are null."""
    out = []
    for c in ISSUE_COLUMNS:
        v = cols.get(c)
        if v is None:
            typ = "bigint" if c == "entry_id" else "int" if c in ("block_idx", "page") else "string"
            out.append(F.lit(None).cast(typ).alias(c))
        else:
            out.append((F.lit(v) if isinstance(v, str) else v).alias(c))
    return df.select(*out)


def backfill_issues(corpus: Corpus, entries_before: DataFrame) -> DataFrame:
    """Issues of the backfill: missing overviews, keywords without references, topics without pages."""
    due = D.due_targets(entries_before, corpus.targets, corpus.files)
    missing = issue_rows(
        due.where(~F.col("overview_found")), code="overview_missing", year=F.col("year"), pdf_path=F.col("pdf_path"),
        detail=F.concat(F.lit("overview not catalogued: "), F.coalesce("overview_path", F.lit("<none>"))),
    )
    scanned = due.where("overview_found")
    hits = D.overview_hits(scanned.drop("overview_found"), corpus.files, corpus.page_texts, corpus.topics)
    no_ref = explode_rows(where_computed(hits, F.size("refs") == 0),
                          [F.col("pdf_path").alias("overview_path"), "page"], "topics", "table_name")
    kw = issue_rows(
        scanned.join(no_ref, "overview_path"), code="keyword_without_reference", year=F.col("year"),
        pdf_path=F.col("pdf_path"), table_name=F.col("table_name"), page=F.col("page"),
        detail=F.concat(F.lit("keywords on overview page without a report reference: "), F.col("overview_path")),
    )
    index = D.topic_page_index(scanned.drop("overview_found"), corpus.files, corpus.page_texts, corpus.topics)
    nopages = issue_rows(
        index.where(F.col("pages") == "?"), code="topic_without_pages", year=F.col("year"), pdf_path=F.col("pdf_path"),
        table_name=F.col("table_name"), detail=F.lit("no page found in the overview; add pages to the manifest"),
    )
    return missing.unionByName(kw).unionByName(nopages)


def run_issues(corpus: Corpus, gated: DataFrame, blocks: DataFrame, selected: DataFrame) -> DataFrame:
    """Issues of the extraction: gate outcomes, detector errors and blocks without tables."""
    gate = issue_rows(
        gated.where(F.col("status") != "ready"), code=F.col("status"), year=F.col("year"), pdf_path=F.col("pdf_path"),
        table_name=F.col("table_name"), entry_id=F.col("entry_id"),
        detail=F.when(F.col("status") == "missing_document", F.lit("document not catalogued"))
        .otherwise(F.lit("page numbers unknown")),
    )
    f = corpus.failures.select("pdf_path", F.col("pages").alias("block"), "engine", "message")
    errors = issue_rows(
        blocks.join(f, ["pdf_path", "block"]), code="extractor_error", year=F.col("year"), pdf_path=F.col("pdf_path"),
        table_name=F.col("table_name"), entry_id=F.col("entry_id"), block_idx=F.col("block_idx"),
        block=F.col("block"), engine=F.col("engine"), detail=F.col("message"),
    )
    empty = blocks.join(selected.select("entry_id", "block_idx").distinct(), ["entry_id", "block_idx"], "left_anti")
    none = issue_rows(
        empty, code="no_tables", year=F.col("year"), pdf_path=F.col("pdf_path"), table_name=F.col("table_name"),
        entry_id=F.col("entry_id"), block_idx=F.col("block_idx"), block=F.col("block"),
        detail=F.lit("no detector found a usable table"),
    )
    return gate.unionByName(errors).unionByName(none)


def kpi_csv_frame(facts: DataFrame) -> DataFrame:
    """The ten-column KPI dataset in lineage order; Value is the normalised number text or the cell."""
    return facts.orderBy(*Q.LINEAGE).select(
        "Year", "Pillar", "Category", "KPI", "Unit", F.col("value_text").alias("Value"), "Scope_Boundary", "Notes",
        "Source_Page", "Table_Name",
    )
