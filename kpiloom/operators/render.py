"""Rendering documents: from a file's bytes to the text of each of its pages.

A renderer works in two steps, so that one very long document doesn't occupy one
task. ``cut`` finds the pages in a document's bytes without reading them, and
``read`` turns one page into text. Pages travel between the two steps in ranges of
bounded size, which Spark spreads over all tasks. A document or page that can't be
read becomes a row with an error, whatever the renderer raised.

The default renderer reads text documents of the PDF format: page objects in page
order, each before its one compressed content stream, and every line shown as a
hexadecimal UTF-16 string.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import durable, full_path

#: Most pages and, but for a single longer page, most bytes of one range.
RANGE_PAGES, RANGE_BYTES = 64, 1 << 20

#: Where an object's dictionary ends: at its stream or with the object.
DICTIONARY_END = re.compile(rb"\bstream\r?\n|\bendobj\b")
PAGE_TYPE = re.compile(rb"/Type\s*/Page\b")
STREAM_LENGTH = re.compile(rb"/Length\s+(\d+)(?!\s+\d+\s+R)")
SHOWN_STRING = re.compile(rb"<([0-9A-Fa-f\s]*)>\s*Tj")


class DamagedDocument(ValueError):
    """The bytes are not a whole document."""


@dataclass(frozen=True)
class Renderer:
    """How documents are rendered: ``cut`` gives each page's bytes (None for a page without content), ``read`` its text."""

    cut: Callable[[bytes], Iterable[bytes | None]]
    read: Callable[[bytes | None], str]


def pdf_pages(content: bytes) -> Iterator[bytes | None]:
    """The content stream of each page, still compressed."""
    if not content.startswith(b"%PDF-"):
        raise DamagedDocument("the file doesn't begin as a PDF document")
    if not content.rstrip().endswith(b"%%EOF"):
        raise DamagedDocument("the document's end is missing")
    at, open_page = 0, False
    while end := DICTIONARY_END.search(content, at):
        entries = content[at:end.start()]
        at = end.end()
        if PAGE_TYPE.search(entries):
            if open_page:
                yield None
            open_page = True
        if end[0] == b"endobj":
            continue
        length = STREAM_LENGTH.search(entries)
        # Compressed bytes may look like anything, so the stated length is used where it fits.
        stop = at + int(length[1]) if length else at
        if not length or not content[stop:stop + 12].lstrip().startswith(b"endstream"):
            stop = content.find(b"endstream", at)
        stop = len(content) if stop < 0 else stop
        if open_page:
            yield content[at:stop]
            open_page = False
        at = stop
    if open_page:
        yield None


def pdf_page_text(stream: bytes | None) -> str:
    """The strings that a page shows, in order, one per line."""
    shown = SHOWN_STRING.findall(zlib.decompress(stream)) if stream is not None else []
    return "\n".join(bytes.fromhex(s.decode()).decode("utf-16-be", "replace") for s in shown)


PDF = Renderer(pdf_pages, pdf_page_text)


def error_text(error: BaseException) -> str:
    """An error as text that is never empty."""
    return f"{type(error).__name__}: {error}".encode("utf-8", "replace").decode()


def page_ranges(documents: DataFrame, cut: Callable[[bytes], Iterable[bytes | None]] = pdf_pages) -> DataFrame:
    """Documents cut into ranges of pages: (pdf_path, first, pages, error).

    ``pages`` holds the bytes of the pages from number ``first`` on. A document
    that has no bytes or can't be cut gives one row with an error alone; one
    without pages gives none.
    """
    schema = pa.schema([("pdf_path", pa.string()), ("first", pa.int32()), ("pages", pa.list_(pa.binary())), ("error", pa.string())])

    def ranges(content: bytes | None) -> Iterator[tuple[int, list[bytes | None]]]:
        if not content:
            raise DamagedDocument("the file is empty")
        pages: list[bytes | None] = []
        first, size = 1, 0
        for page in cut(content):
            if pages and (len(pages) == RANGE_PAGES or size + len(page or b"") > RANGE_BYTES):
                yield first, pages
                first, pages, size = first + len(pages), [], 0
            pages.append(page)
            size += len(page or b"")
        if pages:
            yield first, pages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("pdf_path"), batch.column("content")):
                try:
                    # A document counts only as a whole, so its ranges are complete before the first one leaves.
                    rows = [pa.RecordBatch.from_pylist([{"pdf_path": path.as_py(), "first": first, "pages": pages}], schema)
                            for first, pages in ranges(content.as_py())]
                except BaseException as error:
                    rows = [pa.RecordBatch.from_pylist([{"pdf_path": path.as_py(), "error": error_text(error)}], schema)]
                yield from rows

    return documents.select("pdf_path", "content").mapInArrow(run, "pdf_path string, first int, pages array<binary>, error string")


def pdf_page_render(documents: DataFrame, renderer: Renderer = PDF) -> DataFrame:
    """(pdf_path, page, text, error) of every page of ``documents`` (pdf_path, content).

    Pages are numbered from 1. A page that fails has an error and no text, and
    the other pages of its document are unaffected. A document that fails gives
    one row with an error alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, page, content in zip(*(batch.column(c).to_pylist() for c in ("pdf_path", "page", "content"))):
                text = error = None
                try:
                    text = renderer.read(content)
                    if not isinstance(text, str):
                        raise TypeError(f"the renderer gave {type(text).__name__} in place of text")
                    text.encode()
                except BaseException as failure:
                    text, error = None, error_text(failure)
                rows.append((path, page, text, error))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
                (pa.string(), pa.int32(), pa.string(), pa.string()))], ["pdf_path", "page", "text", "error"])

    ranges, failed = cut_documents(documents, renderer.cut)
    return single_pages(ranges).mapInArrow(run, "pdf_path string, page int, text string, error string").unionByName(failed)


def cut_documents(documents: DataFrame, cut: Callable[[bytes], Iterable[bytes | None]]) -> tuple[DataFrame, DataFrame]:
    """Page ranges dealt evenly to tasks, and the documents that can't be cut as (pdf_path, page, text, error)."""
    ranges = durable(page_ranges(documents, cut))
    failed = ranges.where(F.col("error").isNotNull()).select(
        "pdf_path", F.lit(None).cast("int").alias("page"), F.lit(None).cast("string").alias("text"), "error")
    return ranges.where(F.col("error").isNull()).repartition("pdf_path", "first"), failed


def single_pages(ranges: DataFrame) -> DataFrame:
    """(pdf_path, page, content) of every page of some ranges."""
    return ranges.select("pdf_path", "first", F.posexplode("pages").alias("nth", "content")).select(
        "pdf_path", (F.col("first") + F.col("nth")).alias("page"), "content")


def read_documents(spark: SparkSession, folder: str, glob: str = "*.[pP][dD][fF]") -> DataFrame:
    """(pdf_path, content) of every matching file under ``folder``, at any depth, with paths relative to it."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder)
    return found.select(F.substring("path", len(full_path(spark, folder)) + 2, 1 << 30).alias("pdf_path"), "content")
