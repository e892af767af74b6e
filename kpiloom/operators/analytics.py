"""Reports over a finished run: coverage, engine comparison and value statistics.

Exact medians are computed without gathering a group's values in one place:
values are counted per (group, value) first (map-side combine), laid out by
range partitioning, and ranked by partition offsets plus running sums. Approximate variants use Spark's
sketches (``percentile_approx``, ``approx_count_distinct``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import durable

ENGINES = ("lattice", "stream", "text")


def _counts(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _distinct_counts(df: DataFrame, keys: list[str], col: str, name: str) -> DataFrame:
    return df.select(*keys, col).where(F.col(col).isNotNull()).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def document_coverage(gated: DataFrame, spans: DataFrame, selected: DataFrame, facts: DataFrame) -> DataFrame:
    """Per document of any entry: entries by status, blocks, pages, tables, text tables and facts."""
    e = gated.groupBy("pdf_path").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.sum((F.col("status") == "ready").cast("long")).alias("n_ready"),
        F.sum((F.col("status") == "missing_document").cast("long")).alias("n_missing"),
        F.sum((F.col("status") == "pages_unknown").cast("long")).alias("n_unknown"),
    )
    blocks = _counts(spans.select("pdf_path", "entry_id", "block_idx").distinct(), ["pdf_path"], "n_blocks")
    # Each range adds the pages past the end of those before it.
    ranges = spans.where(F.col("first").isNotNull()).select("pdf_path", "first", "last").distinct()
    before = Window.partitionBy("pdf_path").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    start = F.greatest(F.col("first") - 1, F.max("last").over(before))
    pages = ranges.withColumn("new", F.greatest(F.lit(0), F.col("last") - start)).groupBy("pdf_path").agg(F.sum("new").alias("n_pages"))
    tables = selected.groupBy("pdf_path").agg(
        F.count(F.lit(1)).alias("n_tables"), F.sum((F.col("engine") == "text").cast("long")).alias("n_text_tables"))
    nf = _counts(facts, ["pdf_path"], "n_facts")
    out = e
    for part in (blocks, pages, tables, nf):
        out = out.join(part, "pdf_path", "left")
    cols = ["n_entries", "n_ready", "n_missing", "n_unknown", "n_blocks", "n_pages", "n_tables", "n_text_tables", "n_facts"]
    return out.select("pdf_path", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])


def topic_coverage_matrix(entries: DataFrame, topics: DataFrame, facts: DataFrame) -> DataFrame:
    """Per (year, topic): entries, documents with facts, and facts."""
    from .discovery import topic_rows

    years = entries.select("year").distinct()
    pairs_f = facts.select(F.col("Year").alias("year"), F.col("Table_Name").alias("table_name")).distinct()
    rows = topic_rows(topics)
    tn = F.array(*[F.lit(r["table_name"]) for r in rows]) if rows else F.array().cast("array<string>")
    all_pairs = years.select("year", F.explode(tn).alias("table_name")).unionByName(pairs_f).distinct()
    ne = _counts(entries, ["year", "table_name"], "n_entries")
    f = facts.select(F.col("Year").alias("year"), F.col("Table_Name").alias("table_name"), "pdf_path")
    nd = _distinct_counts(f, ["year", "table_name"], "pdf_path", "n_documents")
    nf = _counts(f, ["year", "table_name"], "n_facts")
    out = all_pairs.join(ne, ["year", "table_name"], "left").join(nd, ["year", "table_name"], "left").join(
        nf, ["year", "table_name"], "left")
    return out.select("year", "table_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                              for c in ("n_entries", "n_documents", "n_facts")])


def engine_effectiveness(blocks: DataFrame, selected: DataFrame, facts: DataFrame, failures: DataFrame) -> DataFrame:
    """Exactly one row per engine: blocks won, tables, facts and failures on ready blocks."""
    spark = selected.sparkSession
    won = selected.select("entry_id", "block_idx", "engine").distinct().groupBy("engine").agg(
        F.count(F.lit(1)).alias("blocks_won"))
    tables = _counts(selected, ["engine"], "tables")
    f = facts.groupBy("entry_id", "block_idx", "table_idx").agg(F.count(F.lit(1)).alias("n"))
    fe = f.join(selected.select("entry_id", "block_idx", "table_idx", "engine"), ["entry_id", "block_idx", "table_idx"])
    nf = fe.groupBy("engine").agg(F.sum("n").alias("facts"))
    fl = blocks.select("pdf_path", "block").join(
        failures.select("pdf_path", F.col("pages").alias("block"), "engine"), ["pdf_path", "block"])
    nfl = _counts(fl, ["engine"], "failures")
    eng = spark.createDataFrame([(e,) for e in ENGINES], "engine string")
    out = eng.join(won, "engine", "left").join(tables, "engine", "left").join(nf, "engine", "left").join(nfl, "engine", "left")
    return out.select(
        "engine",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("blocks_won", "tables", "facts")],
        F.when(F.col("engine") == "text", F.lit(0)).otherwise(F.coalesce("failures", F.lit(0))).cast("long").alias("failures"),
    )


def exact_medians(values: DataFrame, keys: list[str], value: str, name: str = "median_value",
                  partitions: int | None = None) -> DataFrame:
    """Exact median of ``value`` per group: the middle value, or the mean of the two middle values.

    Values are counted per (group, value) first, so repeats collapse map-side.
    The distinct rows are then range partitioned by (group, value): a group
    with many distinct values spans several partitions instead of one task.
    Per (group, partition) totals give each partition's rank offset through a
    small window over at most one row per partition a group touches; ranks
    inside a partition come from a window keyed by (group, partition), whose
    size the range partitioning bounds. The layout is checkpointed so the
    partition ids stay fixed between the two uses.
    """
    spark = values.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dv = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    laid = durable(dv.repartitionByRange(n_parts, *keys, value).withColumn("_part", F.spark_partition_id()))
    per_part = laid.groupBy(*keys, "_part").agg(F.sum("_c").alias("_pc"))
    grp = Window.partitionBy(*keys)
    offsets = per_part.withColumn(
        "_off", F.sum("_pc").over(grp.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn("_n", F.sum("_pc").over(grp)).select(*keys, "_part", F.coalesce("_off", F.lit(0)).alias("_off"), "_n")
    local = Window.partitionBy(*keys, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = laid.withColumn("_run", F.sum("_c").over(local)).join(offsets, [*keys, "_part"])
    ranked = ranked.withColumn("_hi", F.col("_off") + F.col("_run")).withColumn("_lo", F.col("_hi") - F.col("_c") + 1)
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1
    hit_lo = (F.col("_lo") <= lo_rank) & (lo_rank <= F.col("_hi"))
    hit_hi = (F.col("_lo") <= hi_rank) & (hi_rank <= F.col("_hi"))
    picks = ranked.where(hit_lo | hit_hi).groupBy(*keys).agg(
        F.max(F.when(hit_lo, F.col(value))).alias("_a"), F.max(F.when(hit_hi, F.col(value))).alias("_b"))
    return picks.select(*keys, ((F.col("_a") + F.col("_b")) / 2).alias(name))


def kpi_value_stats(facts: DataFrame) -> DataFrame:
    """Per (Table_Name, KPI, Unit, Scope_Boundary): count, min, max, mean and exact median of value_num."""
    keys = ["Table_Name", "KPI", "Unit", "Scope_Boundary"]
    v = facts.where(F.col("value_num").isNotNull()).select(*keys, "value_num")
    base = v.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("value_num").alias("min_value"), F.max("value_num").alias("max_value"),
        F.avg("value_num").alias("mean_value"))
    med = exact_medians(v, keys, "value_num")
    return base.join(med, keys).select(*keys, F.col("n").cast("long"), "min_value", "max_value", "mean_value",
                                       "median_value")


def kpi_outliers(facts: DataFrame, min_group: int = 5, threshold: float = 3.5) -> DataFrame:
    """Facts far from their (Table_Name, KPI, Unit) group by the robust z-score |v - median| / (1.4826 MAD)."""
    keys = ["Table_Name", "KPI", "Unit"]
    lineage = ["entry_id", "block_idx", "table_idx", "row_idx", "col_idx"]
    v = facts.where(F.col("value_num").isNotNull()).select(*keys, *lineage, "value_num")
    n = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_group)
    v = v.join(n.select(*keys), keys, "left_semi")
    med = exact_medians(v, keys, "value_num", "m")
    dev = v.join(med, keys).withColumn("dev", F.abs(F.col("value_num") - F.col("m")))
    mad = exact_medians(dev, keys, "dev", "d")
    scored = dev.join(mad, keys).where(F.col("d") > 0).withColumn("score", F.col("dev") / (F.lit(1.4826) * F.col("d")))
    return scored.where(F.col("score") > threshold).select(
        *lineage, *keys, "value_num", F.col("m").alias("median_value"), F.col("d").alias("mad_value"), "score")


def kpi_value_quantiles_approx(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and the 95th percentile per (Table_Name, KPI, Unit) from mergeable sketches."""
    keys = ["Table_Name", "KPI", "Unit"]
    qs = [0.25, 0.5, 0.75, 0.95]
    v = facts.where(F.col("value_num").isNotNull())
    g = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                             F.percentile_approx("value_num", qs, accuracy).alias("vals"))
    z = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("vals").alias("value"))
    return g.select(*keys, "n", F.explode(z).alias("z")).select(
        *keys, F.col("z.q").cast("double").alias("q"), F.col("n").cast("long").alias("n"),
        F.col("z.value").alias("value"))


def distinct_kpi_approx(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per category: exact fact count and a HyperLogLog++ estimate of distinct KPI names."""
    return facts.groupBy("Category").agg(
        F.count(F.lit(1)).alias("n_facts"), F.approx_count_distinct("KPI", rsd).alias("n_kpis"))
