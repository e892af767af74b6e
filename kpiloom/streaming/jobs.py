"""Streaming variants: tagging pages, reading grid facts and counting detector output as data arrives.

Each job reads a table folder as a file stream, keeps its progress in a
checkpoint folder (so a restart resumes without loss or repeats) and writes
to a sink; ``run_*`` helpers drive a query to the end of the available input
(``availableNow``) and return the sink's contents.

Re-delivered grids are dropped with keyed de-duplication state on grid_id.
The state holds one key per distinct grid and is partitioned by key, so it
scales with the number of grids rather than landing in one task. No watermark
bounds it, because a copy may arrive any time after its original.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.arrays import explode_rows, where_computed
from ..functions.times import hour_of, lag_seconds
from ..operators import discovery as D
from ..operators import facts as FA
from ..plans.incremental import upsert_kpi_facts
from ..plans.store import PartStore
from ..session import is_file, join_path, modified_at
from ..sources import sinks
from ..sources.tables import Corpus


#: Stored bytes of a batch. Each batch opens and saves the state of every partition, so a table of many small files takes few batches.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, path: str, like: DataFrame, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over the Parquet files of table ``path`` with the schema of ``like``, oldest files first.

    A batch takes ``files_per_batch`` files, or else as many as make up ``BATCH_BYTES``.
    A table stored as a folder is streamed as that folder; a table stored as a
    single file is streamed from its parent folder, restricted to its name.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(like.schema).option(*limit)
    if is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def page_tagging_stream(pages: DataFrame, topics_rows: list) -> DataFrame:
    """Topic tags of streamed pages; a page that arrives again with the same tags adds nothing.

    The state holds one short key per page rather than one per tag. A page that
    arrives with other text gives all its tags again, see :func:`run_page_tagging`.
    """
    lit = D.topics_literal(topics_rows)
    p = D.with_lower(pages.where(F.col("text").isNotNull() & (F.col("text") != "")))
    tagged = where_computed(p.select("pdf_path", "page", D.page_tags(F.col("_low"), lit).alias("tags")), F.size("tags") > 0)
    once = tagged.withColumn("_same", F.xxhash64("tags")).dropDuplicates(["pdf_path", "page", "_same"])
    return explode_rows(once, ["pdf_path", "page"], "tags", "t").select(
        "pdf_path", "page", F.col("t.table_name").alias("table_name"), F.col("t.n_keywords").cast("int").alias("n_keywords"))


def run_page_tagging(spark: SparkSession, source: str, topics: DataFrame, out_dir: str) -> DataFrame:
    """One row per (pdf_path, page, table_name) ever seen, also where a page arrived with several texts."""
    like = spark.read.parquet(source)
    stream = page_tagging_stream(read_stream(spark, source, like), D.topic_rows(topics))
    q = (stream.writeStream.format("parquet").option("checkpointLocation", join_path(out_dir, "_checkpoint"))
         .option("path", join_path(out_dir, "data")).outputMode("append").trigger(availableNow=True).start())
    _finish(q)
    return spark.read.parquet(join_path(out_dir, "data")).dropDuplicates(["pdf_path", "page", "table_name"])


def run_grid_facts(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Facts of every delivered grid, re-deliveries dropped, appended per micro-batch.

    Each micro-batch is written to its own folder named by batch id with
    overwrite, so a batch replayed after a restart replaces its earlier output.
    """
    like = spark.read.parquet(source)
    grids = read_stream(spark, source, like).dropDuplicates(["grid_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.write_parquet(FA.grid_facts(batch), join_path(out_dir, "data", f"batch={batch_id}"))

    q = (grids.writeStream.foreachBatch(write_batch).option("checkpointLocation", join_path(out_dir, "_checkpoint"))
         .trigger(availableNow=True).start())
    _finish(q)
    data = join_path(out_dir, "data")
    return spark.read.parquet(data).select(*[c for c in FA.grid_facts(like.limit(0)).columns])


def _snapshot(stream: DataFrame, out_dir: str):
    """Write the complete aggregate after each batch, in turn to one of two folders, so that the last one is whole at any time."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.write_parquet(batch, join_path(out_dir, "data", f"turn={batch_id % 2}"))

    return (stream.writeStream.outputMode("complete").foreachBatch(write_batch)
            .option("checkpointLocation", join_path(out_dir, "_checkpoint")).trigger(availableNow=True).start())


def _latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The aggregate after the last finished batch."""
    turns = [join_path(out_dir, "data", f"turn={i}") for i in (0, 1)]
    return spark.read.parquet(max((t for t in turns if sinks.is_complete(spark, t)), key=lambda t: modified_at(spark, join_path(t, "_SUCCESS"))))


def run_failure_counts(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Failures per engine and hour with distinct documents, as failure records stream in."""
    like = spark.read.parquet(source)
    f = read_stream(spark, source, like).select(
        "engine", hour_of("failed_at").alias("hour"), "pdf_path")
    per_doc = f.groupBy("engine", "hour", "pdf_path").agg(F.count(F.lit(1)).alias("n"))
    _finish(_snapshot(per_doc, out_dir))
    snap = _latest_snapshot(spark, out_dir)
    return snap.groupBy("engine", "hour").agg(
        F.sum("n").cast("long").alias("n_failures"), F.count(F.lit(1)).cast("long").alias("n_documents"))


def run_grid_arrivals(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Grids, documents and late arrivals per engine and extraction day, re-deliveries counted once."""
    like = spark.read.parquet(source)
    g = read_stream(spark, source, like).dropDuplicates(["grid_id"])
    lag = lag_seconds("received_at", "extracted_at")
    per_doc = g.select("engine", F.to_date("extracted_at").alias("day"), "pdf_path",
                       (lag > 24 * 3600).cast("long").alias("late")).groupBy(
        "engine", "day", "pdf_path").agg(F.count(F.lit(1)).alias("n"), F.sum("late").alias("n_late"))
    _finish(_snapshot(per_doc, out_dir))
    snap = _latest_snapshot(spark, out_dir)
    return snap.groupBy("engine", "day").agg(
        F.sum("n").cast("long").alias("n_grids"), F.count(F.lit(1)).cast("long").alias("n_documents"),
        F.sum("n_late").cast("long").alias("n_late"))


def run_kpi_stream(spark: SparkSession, corpus: Corpus, grids: str, failures: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the KPI facts current while detector results and failures stream in from two tables.

    ``corpus`` gives the manifest, catalogue and page text. After every batch, the
    store ``<out_dir>/facts`` holds the facts that an extraction run gives for what has
    arrived: a better detector's table withdraws the facts it replaces, and a failure
    those of its detector. Rows may come in any order and more than once. A batch is
    kept under its number, so one that is repeated after a stop adds nothing.
    """
    sources = {"grids": grids, "failures": failures}
    like = {name: spark.read.parquet(path) for name, path in sources.items()}
    streams = [read_stream(spark, path, like[name], files_per_batch).select(F.struct("*").alias(name)) for name, path in sources.items()]
    state = join_path(out_dir, "facts")

    def arrived(name: str) -> str:
        return join_path(out_dir, "arrived", name)

    def update(batch: DataFrame, batch_id: int) -> None:
        for name in sources:
            sinks.write_parquet(batch.where(F.col(name).isNotNull()).select(f"{name}.*"), join_path(arrived(name), f"batch={batch_id}"))
        now = {name: spark.read.schema(like[name].schema).parquet(arrived(name)).select(*like[name].columns) for name in sources}
        upsert_kpi_facts(spark, corpus.replace(**now), state)

    both = streams[0].unionByName(streams[1], allowMissingColumns=True)
    _finish(both.writeStream.foreachBatch(update).option("checkpointLocation", join_path(out_dir, "_checkpoint"))
            .trigger(availableNow=True).start())
    return PartStore(spark, state).read("facts")
