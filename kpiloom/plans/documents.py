"""An extraction run that starts from document files alone.

The documents' bytes give the catalogue, the overview pages that the backfill reads
and the page text in which tables are found. No detector results are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.render import PDF, Renderer, pdf_page_render
from ..session import join_path
from ..sources.sinks import write_parquet
from ..sources.tables import Corpus
from .execute import RunOutputs, run_kpi_extraction
from .run import issue_rows

NO_GRIDS = "grid_id long, pdf_path string, page int, engine string, table_seq int, grid array<array<string>>"
NO_FAILURES = "pdf_path string, pages string, engine string, message string"


def document_kpi_run(
    spark: SparkSession, documents: DataFrame, manifest: DataFrame, topics: DataFrame, targets: DataFrame, out_dir: str,
    renderer: Renderer = PDF,
) -> RunOutputs:
    """Render ``documents`` (pdf_path, content) and run the whole extraction over them, with all outputs under ``out_dir``.

    To run over a folder of files, read it with ``render.read_documents``. The
    rendered pages are kept as ``pages`` beside the other outputs. Documents and
    pages that can't be rendered give no facts; each one is a row of ``issues``
    with the code ``document_failed`` or ``page_failed``.
    """
    path = join_path(out_dir, "pages")
    write_parquet(pdf_page_render(documents, renderer), path)
    pages = spark.read.parquet(path)
    corpus = Corpus(
        manifest=manifest, topics=topics, files=documents.select("pdf_path").distinct(), targets=targets,
        page_texts=pages.where(F.col("text").isNotNull()).select("pdf_path", "page", "text"),
        grids=spark.createDataFrame([], NO_GRIDS), failures=spark.createDataFrame([], NO_FAILURES))
    code = F.when(F.col("page").isNull(), F.lit("document_failed")).otherwise(F.lit("page_failed"))
    failed = issue_rows(pages.where(F.col("error").isNotNull()), code=code, pdf_path=F.col("pdf_path"), page=F.col("page"), detail=F.col("error"))
    return run_kpi_extraction(spark, corpus, out_dir, known_issues=failed)
