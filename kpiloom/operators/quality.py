"""Quality checks over the fact table and the run's lineage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import manifest as MF

LINEAGE = ["entry_id", "block_idx", "table_idx", "row_idx", "col_idx"]
FACT_COLUMNS = [
    "Year", "Pillar", "Category", "KPI", "Unit", "value_num", "value_text", "Scope_Boundary", "Notes",
    "Source_Page", "Table_Name", "pdf_path", *LINEAGE,
]


def qa_counts(facts: DataFrame) -> DataFrame:
    """Facts per (Year, Category)."""
    return facts.groupBy("Year", "Category").agg(F.count(F.lit(1)).alias("n"))


def qa_duplicates(facts: DataFrame) -> DataFrame:
    """Distinct scopes of every (Year, KPI) carried by two or more facts.

    Counting per (Year, KPI, Scope) first pre-aggregates map-side; the window
    then runs over those few rows per (Year, KPI), not over the facts.
    """
    per_scope = facts.groupBy("Year", "KPI", "Scope_Boundary").agg(F.count(F.lit(1)).alias("n"))
    per_pair = per_scope.groupBy("Year", "KPI").agg(F.sum("n").alias("total"))
    repeated = per_pair.where(F.col("total") > 1).select("Year", "KPI")
    return per_scope.join(repeated, ["Year", "KPI"], "left_semi").select("Year", "KPI", "Scope_Boundary")


def qa_sample(facts: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """A repeatable sample of at most ``n`` facts: the lowest seeded hashes of the lineage key.

    Plans as a distributed top-k, so no partition holds more than ``n`` rows.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in LINEAGE])
    return facts.orderBy(h, *LINEAGE).limit(n).select(*FACT_COLUMNS)


def qa_page_ranges(spans: DataFrame) -> DataFrame:
    """Distinct ranges of attempted pages."""
    return spans.where(F.col("first").isNotNull()).select("first", "last").distinct()


def qa_pages(ranges: DataFrame) -> DataFrame:
    """Distinct attempted page numbers in ascending order."""
    return MF.range_pages(ranges).select("page").distinct().orderBy("page")


def qa_tables(selected: DataFrame) -> DataFrame:
    """Every selected table per entry block with topic, page, body rows and engine."""
    return selected.select(
        "entry_id", "block_idx", "table_idx",
        F.col("table_name").alias("table"),
        F.col("page").cast("string").alias("page"),
        F.col("body_rows").cast("long").alias("rows"),
        "engine",
    )


def fact_dedup(facts: DataFrame) -> DataFrame:
    """Collapse facts equal in every descriptive column into one row with n_copies."""
    keys = ["pdf_path", "Year", "Pillar", "Category", "KPI", "Unit", "value_text", "Scope_Boundary", "Notes",
            "Source_Page", "Table_Name"]
    first = F.min(F.struct(*[F.col(c) for c in LINEAGE], F.col("value_num")))
    g = facts.groupBy(*keys).agg(first.alias("f"), F.count(F.lit(1)).alias("n_copies"))
    return g.select(
        "Year", "Pillar", "Category", "KPI", "Unit", F.col("f.value_num").alias("value_num"), "value_text",
        "Scope_Boundary", "Notes", "Source_Page", "Table_Name", "pdf_path",
        *[F.col("f." + c).alias(c) for c in LINEAGE], "n_copies",
    )


def value_conflicts(facts: DataFrame) -> DataFrame:
    """KPIs with two or more distinct numbers for the same document, year, unit and scope."""
    keys = ["pdf_path", "Year", "KPI", "Unit", "Scope_Boundary"]
    v = facts.where(F.col("value_num").isNotNull())
    per_value = v.groupBy(*keys, "value_num").agg(F.count(F.lit(1)).alias("n"))
    g = per_value.groupBy(*keys).agg(
        F.sum("n").alias("n_facts"), F.count(F.lit(1)).alias("n_values"),
        F.min("value_num").alias("min_value"), F.max("value_num").alias("max_value"),
    )
    return g.where(F.col("n_values") >= 2).select(*keys, F.col("n_facts").cast("long"), F.col("n_values").cast("long"),
                                                  "min_value", "max_value")


def kpi_catalogue(facts: DataFrame) -> DataFrame:
    """Distinct KPI names per topic with fact, document, unit and numeric counts."""
    base = facts.groupBy("Table_Name", "KPI").agg(
        F.count(F.lit(1)).alias("n_facts"), F.count("value_num").alias("n_numeric")
    )
    docs = facts.select("Table_Name", "KPI", "pdf_path").distinct().groupBy("Table_Name", "KPI").agg(
        F.count(F.lit(1)).alias("n_documents"))
    units = facts.select("Table_Name", "KPI", "Unit").distinct().groupBy("Table_Name", "KPI").agg(
        F.count(F.lit(1)).alias("n_units"))
    out = base.join(docs, ["Table_Name", "KPI"]).join(units, ["Table_Name", "KPI"])
    return out.select("Table_Name", "KPI", F.col("n_facts").cast("long"), F.col("n_documents").cast("long"),
                      F.col("n_units").cast("long"), F.col("n_numeric").cast("long"))


def unit_catalogue(facts: DataFrame) -> DataFrame:
    """Distinct unit pieces per category with fact and KPI counts."""
    pieces = facts.select(
        "Category", "KPI", "entry_id", "block_idx", "table_idx", "row_idx", "col_idx",
        F.explode(F.array_distinct(F.filter(F.split("Unit", "; "), lambda x: x != ""))).alias("unit"),
    )
    n_facts = pieces.groupBy("Category", "unit").agg(F.count(F.lit(1)).alias("n_facts"))
    n_kpis = pieces.select("Category", "unit", "KPI").distinct().groupBy("Category", "unit").agg(
        F.count(F.lit(1)).alias("n_kpis"))
    return n_facts.join(n_kpis, ["Category", "unit"]).select(
        "Category", "unit", F.col("n_facts").cast("long"), F.col("n_kpis").cast("long"))


def kpi_search(facts: DataFrame, terms: list[str] | None = None) -> DataFrame:
    """Facts whose cleaned, lower-cased KPI contains every non-blank cleaned term (default: water, withdrawal).

    Terms are cleaned by the same column expression as the KPI; constant
    folding evaluates them once, so the filter is one pass over the facts.
    """
    from ..functions import text as T

    terms = ["water", "withdrawal"] if terms is None else list(terms)
    kpi = F.lower(T.clean(F.col("KPI")))
    cond = F.lit(True)
    for t in terms:
        term = F.lower(T.clean(F.lit(t).cast("string")))
        cond = cond & ((term == "") | kpi.contains(term))
    return facts.where(cond).select(*FACT_COLUMNS)
