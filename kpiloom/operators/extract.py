"""Running a caller-supplied table detector over document bytes.

Documents are cut into their pages first, so the pages of one very long document
are spread over all tasks, and a page that the detector fails on costs only itself.
Every failure becomes an error row.

A detector is a function ``detect(pdf_path, page, content)`` of one page's bytes
that returns its tables, each a list of rows of strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import COLUMN_GAP
from .manifest import clipped, range_pages
from .render import cut_documents, error_text, pdf_page_text, pdf_pages, single_pages

Detector = Callable[[str, int, bytes | None], Iterable[list]]

FOUND = pa.schema([("pdf_path", pa.string()), ("engine", pa.string()), ("page", pa.int32()), ("table_seq", pa.int32()),
                   ("grid", pa.list_(pa.list_(pa.string()))), ("error", pa.string())])


def spaced_table(pdf_path: str, page: int, content: bytes | None) -> list[list[list[str]]]:
    """The page's lines that have columns, which two or more spaces keep apart, as one table."""
    rows = [COLUMN_GAP.split(line.strip()) for line in pdf_page_text(content).split("\n")]
    rows = [r for r in rows if len(r) > 1]
    return [rows] if rows else []


def document_extract(
    documents: DataFrame, spans: DataFrame, detector: Detector = spaced_table, engine: str = "spaced",
    cut: Callable[[bytes], Iterable[bytes | None]] = pdf_pages,
) -> DataFrame:
    """Tables that ``detector`` finds on the requested pages: (pdf_path, engine, page, table_seq, grid, error).

    ``documents`` has pdf_path and content, ``spans`` the requested pages as
    pdf_path, first and last, where ranges may overlap. Each page
    on which the detector fails gives one error row; so does each requested
    document that can't be cut into pages, with a null page. Requested pages
    that a document doesn't have give nothing.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, page, content in zip(*(batch.column(c).to_pylist() for c in ("pdf_path", "page", "content"))):
                key = {"pdf_path": path, "engine": engine, "page": page}
                try:
                    found = pa.RecordBatch.from_pylist([key | {"table_seq": i, "grid": [[None if c is None else str(c) for c in r] for r in grid]}
                                                        for i, grid in enumerate(detector(path, page, content), 1)], FOUND)
                except BaseException as error:
                    found = pa.RecordBatch.from_pylist([key | {"error": error_text(error)}], FOUND)
                yield found

    wanted = spans.where(F.col("first").isNotNull()).select("pdf_path", "first", "last")
    ranges, failed = cut_documents(documents.join(wanted, "pdf_path", "left_semi"), cut)
    pages = single_pages(ranges)
    asked = range_pages(clipped(wanted, ranges.select("pdf_path", F.col("first").alias("page")).unionByName(
        ranges.select("pdf_path", (F.col("first") + F.size("pages") - 1).alias("page")))))
    tables = pages.join(asked, ["pdf_path", "page"], "left_semi").mapInArrow(
        run, "pdf_path string, engine string, page int, table_seq int, grid array<array<string>>, error string")
    return tables.unionByName(failed.drop("text").withColumn("engine", F.lit(engine)), allowMissingColumns=True)
