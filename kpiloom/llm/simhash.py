"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A text's fingerprint has a bit set where over half of its shingles' hashes
have it. Fingerprints that differ in few bits are linked, and links are
followed transitively.

Equal fingerprints are merged first, so copies cost one comparison however
many there are. The distinct ones are dealt into tiles by the population
counts of their two halves. Two numbers that differ in ``d`` bits have
population counts at most ``d`` apart, so only tiles whose counts are within
the radius meet, and inside a pair of tiles the same bound on eight bytes skips
blocks. What remains is compared with exclusive-or and bit counts: no link is
missed. A pair of tiles returns a spanning forest of its links, not all of them,
so a large group of near copies stays linear in its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import durable
from .rows import free_name

SEED = 42
#: Distinct fingerprints for which one more split of the tiles is made.
SPLIT_ROWS = 1 << 24
BLOCK = 1024


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of one text over its word shingles; 0 when it has no words.

    Letters A-Z are lower-cased, words are separated by ASCII white space, and a
    text with fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    line = b" ".join(words)
    ends = [n - 1 for n in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(n + 1 for n in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[i:j], SEED) for i, j in zip(starts, ends[k - 1:])], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint column of a text column, as the signed 64-bit number with the same bits."""
    @F.pandas_udf("long")
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return run(text)


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that keep what the links (a, b) connect: from each number to the smallest one of its group."""
    nodes, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = flat[:len(a)], flat[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    apart = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[apart], nodes[label[apart]]


def _byte_counts(x: np.ndarray) -> np.ndarray:
    return np.bitwise_count(x.view(np.uint8).reshape(-1, 8)).astype(np.int16)


def _blocks(x: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``x`` sorted by its bytes' population counts and cut into blocks, each with its lowest and highest counts."""
    counts = _byte_counts(x)
    order = np.lexsort(counts.T)
    x, counts = x[order], counts[order]
    return [(x[i:i + BLOCK], counts[i:i + BLOCK].min(axis=0), counts[i:i + BLOCK].max(axis=0)) for i in range(0, len(x), BLOCK)]


def linked_in_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between two tiles of distinct fingerprints (unsigned 64-bit numbers)."""
    a, b = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    others = _blocks(right)
    for x, low, high in _blocks(left):
        for y, y_low, y_high in others:
            if np.maximum(0, np.maximum(low - y_high, y_low - high)).sum() > radius:
                continue
            near = np.bitwise_count(x[:, None] ^ y[None, :]) <= radius
            i, j = near.nonzero()
            apart = x[i] != y[j]
            if apart.any():
                p, q = _forest(x[i[apart]], y[j[apart]])
                a.append(p)
                b.append(q)
    return _forest(np.concatenate(a), np.concatenate(b)) if len(a) > 1 else (a[0], b[0])


def fingerprint_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` at most ``radius`` bits apart."""
    splits = 2 + distinct.count() // SPLIT_ROWS
    half = [F.bit_count(F.col("fp").bitwiseAND(F.lit(m))).cast("int") for m in (0xFFFFFFFF, -(1 << 32))]
    tiles = durable(distinct.select("fp", half[0].alias("p"), half[1].alias("q"), F.pmod(F.xxhash64("fp"), F.lit(splits)).alias("part"))
                    .groupBy("p", "q", "part").agg(F.collect_list("fp").alias("fps")))
    # Each unordered pair of count cells within the radius, seen from one of its two sides.
    steps = [(i, j) for i in range(radius + 1) for j in range(-radius, radius + 1) if i + abs(j) <= radius and (i, j) >= (0, 0)]
    to = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in steps])).alias("to")
    left = tiles.select("p", "q", "part", "fps", to).select(
        (F.col("p") + F.col("to.i")).alias("p"), (F.col("q") + F.col("to.j")).alias("q"), F.col("part").alias("a_part"),
        F.col("fps").alias("a"), ((F.col("to.i") == 0) & (F.col("to.j") == 0)).alias("same"))
    met = left.join(tiles.select("p", "q", "part", F.col("fps").alias("b")), ["p", "q"]).where(
        ~F.col("same") | (F.col("a_part") <= F.col("part")))

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for x, y in zip(part.column("a"), part.column("b")):
                a, b = linked_in_tiles(*(np.array(v.values).view(np.uint64) for v in (x, y)), radius)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    parts = max(distinct.sparkSession.sparkContext.defaultParallelism * 2, splits)
    return met.select("a", "b").repartition(parts).mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id, n_same) of every document.

    ``component_id`` is the smallest doc_id that links of at most ``radius``
    differing bits reach, the document included. Null and empty texts have
    fingerprint zero and are linked like any others. Repeated rows come back
    repeated; a null doc_id is only a component's id where it has no other.
    ``n_same`` counts the rows with the same fingerprint.
    """
    prints = durable(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fp")))
    return _grouped(prints, radius, F.col("doc_id")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id"), "n_same")


def _grouped(prints: DataFrame, radius: int, member: Column) -> DataFrame:
    """``prints`` with the smallest ``member`` of each row's group as ``first``."""
    distinct = durable(prints.groupBy("fp").agg(F.min(member).alias("low"), F.count(F.lit(1)).alias("n_same")))
    groups = connected_components(fingerprint_links(distinct.select("fp"), radius)).withColumnRenamed("node", "fp")
    known = distinct.join(groups, "fp", "left").select("fp", "low", "n_same", F.coalesce("component", "fp").alias("group"))
    first = known.groupBy("group").agg(F.min("low").alias("first"))
    return prints.join(known.join(first, "group").select("fp", "n_same", "first"), "fp")


def keep_first_copies(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest doc_id.

    Rows are told apart by doc_id and text; of rows equal in both, one stays.
    All columns of ``docs`` are kept as they are.
    """
    key = free_name(docs, "row_key")
    row = F.xxhash64("doc_id", "text")
    prints = durable(docs.select(F.struct(F.col("doc_id").isNull(), "doc_id", row.alias("row")).alias("member"),
                                 fingerprints(F.col("text"), shingle_words).alias("fp")))
    kept = _grouped(prints, radius, F.col("member")).select(F.col("first.row").alias(key)).distinct()
    return docs.withColumn(key, row).join(kept, key).dropDuplicates([key]).select(*[F.col(f"`{c}`") for c in docs.columns])
