"""Benchmark passages in training documents, found by the q-gram lemma and banded alignment.

Texts are compared without case, punctuation and line breaks. An item of ``n``
characters that stands in a document with at most ``e`` edits shares at least
``n - q + 1 - q * e`` of its q-grams with the place, and their positions in
document and item lie on diagonals at most ``e`` apart. So shared q-grams are
counted in overlapping bands of diagonals, and only places that reach the bound
are aligned, inside their band. ``q`` is eight, or less for short items, so that the
bound is one at least. No passage within the edit budget is missed.

The benchmark is the query set. It is taken in blocks of bounded size, each sent
to all executors for one pass over the documents.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a q-gram at most.
LONGEST_GRAM = 8
#: Edits allowed for each character of an item.
EDIT_SHARE = 0.1
#: Characters of benchmark text in a block.
BLOCK_CHARS = 4_000_000
BETWEEN = re.compile(r"[\W_]+")
INSIDE = re.compile(r"[^\W_]+")
MIX = np.uint64(0x9E3779B97F4A7C15)
TABLE_BITS = 22


def plain(text: str | None) -> str:
    """Lower-cased words of a text with single spaces. Each word is as long as in the text."""
    # The only letter that lower case makes longer.
    return BETWEEN.sub(" ", (text or "").replace("İ", "I").lower()).strip()


def _bytes(text: str) -> np.ndarray:
    """One byte for each character: equal characters give equal bytes."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return (codes ^ (codes >> 8)).astype(np.uint8)


def _grams(data: np.ndarray, q: int) -> np.ndarray:
    """The ``q`` bytes from each place on, as numbers."""
    if len(data) < q:
        return np.empty(0, "<u8")
    return np.ndarray((len(data) - q + 1,), "<u8", data.tobytes() + bytes(8), strides=(1,)) & np.uint64((1 << 8 * q) - 1)


def align(item: str, place: str, budget: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the best occurrence of ``item`` in ``place`` with at most ``budget`` edits.

    ``place`` is little longer than the item, so a row of the alignment is one
    band of diagonals, computed at once.
    """
    at = place.find(item)
    if at >= 0:
        return 0, at, at + len(item)
    width = len(place) - len(item) + 2 * budget + 1
    if width <= budget:
        return None
    a = np.frombuffer(item.encode("utf-32-le", "surrogatepass"), "<u4")
    text = np.zeros(len(place) + 4 * budget + width + 2, "<u4")
    text[budget:budget + len(place)] = np.frombuffer(place.encode("utf-32-le", "surrogatepass"), "<u4")
    text[:budget] = text[budget + len(place):] = 0xFFFFFFFF
    # Cell k of row i stands for place position i + k - budget; origin tells where its path began.
    step, far = np.arange(width), len(item) + len(place) + 1
    cost = np.where((step >= budget) & (step - budget <= len(place)), 0, far)
    origin = step - budget
    for i, c in enumerate(a):
        match = cost + (text[i:i + width] != c)
        up = np.append(cost[1:], far) + 1
        best, start = np.minimum(match, up), np.where(match <= up, origin, np.append(origin[1:], 0))
        run = np.minimum.accumulate(best - step)
        source = np.maximum.accumulate(np.where(best - step == run, step, 0))
        cost, origin = run + step, start[source]
        if cost.min() > budget:
            return None
    k = int(np.argmin(cost))
    return int(cost[k]), max(0, int(origin[k])), min(len(place), len(item) + k - budget)


class GramTable:
    """Where the q-grams of some items stand in them. ``least`` q-grams are shared by every item and its passages."""

    def __init__(self, q: int, items: np.ndarray, texts: list[str], budget: np.ndarray):
        self.q, self.budget = q, budget
        lengths = np.array([len(t) for t in texts], np.int64)
        self.least, self.longest = lengths - q + 1 - q * budget, int(lengths.max(initial=0))
        grams = [_grams(_bytes(texts[i]), q) for i in items]
        counts = [len(g) for g in grams]
        flat = np.concatenate(grams)
        order = np.argsort(flat, kind="stable")
        self.item, self.place = np.repeat(items, counts)[order], np.concatenate([np.arange(n) for n in counts])[order]
        self.grams, self.first, self.count = np.unique(flat[order], return_index=True, return_counts=True)
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[(self.grams * MIX) >> np.uint64(64 - TABLE_BITS)] = True

    def candidates(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(item, band) pairs that share enough q-grams with the text."""
        grams = _grams(data, self.q)
        at = np.flatnonzero(self.table[(grams * MIX) >> np.uint64(64 - TABLE_BITS)])
        if not len(at):
            return at, at
        slot = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        real = self.grams[slot] == grams[at]
        at, slot = at[real], slot[real]
        n = self.count[slot]
        hits = np.repeat(self.first[slot] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        item = self.item[hits]
        # Positions in the item may lie before the text's start, so diagonals are moved up by the longest item.
        band = (np.repeat(at, n) - self.place[hits] + self.longest) // (self.budget[item] + 1)
        where, place = item * (1 << 40) + band, self.place[hits]
        key, back, shared = np.unique(where, return_inverse=True, return_counts=True)
        both = shared.copy()
        both[:-1] += np.where(key[1:] == key[:-1] + 1, shared[1:], 0)
        reached = both >= self.least[key >> 40]
        # Places that repeat a few q-grams reach the count, but not with so many different ones of the item.
        own, before = reached[back], np.append(False, reached[:-1] & (key[1:] == key[:-1] + 1))[back]
        pair = np.concatenate([back[own], back[before] - 1]) * (self.longest + 1) + np.concatenate([place[own], place[before]])
        found, different = np.unique(np.unique(pair) // (self.longest + 1), return_counts=True)
        key = key[found[different >= self.least[key[found] >> 40]]]
        return key >> 40, key & ((1 << 40) - 1)


class PassageIndex:
    """One block of benchmark items. Those without letters or digits name no passage."""

    def __init__(self, items: list[tuple[int, str | None]]):
        known = [(i, p) for i, t in items if (p := plain(t))]
        self.ids, self.texts = [i for i, _ in known], [p for _, p in known]
        lengths = np.array([len(p) for p in self.texts], np.int64)
        self.budget = (lengths * EDIT_SHARE).astype(np.int64)
        q = np.minimum(LONGEST_GRAM, lengths // (self.budget + 1))
        self.tables = [GramTable(int(size), np.flatnonzero(q == size), self.texts, self.budget) for size in np.unique(q)]

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item id, start, end, edits) of every passage, as positions in the text's normal form, see ``plain``."""
        body = plain(text)
        data = _bytes(body)
        found: dict[int, list[tuple[int, int, int]]] = {}
        near = [(item, band, t.longest) for t in self.tables for item, band in zip(*(x.tolist() for x in t.candidates(data)))]
        for item, band, longest in near:
            width, wanted = int(self.budget[item]) + 1, self.texts[item]
            start = band * width - longest
            if any(edits == 0 and start <= at < start + 2 * width for edits, at, _ in found.get(item, ())):
                continue
            low = max(0, start - width)
            high = start + 3 * width + len(wanted)
            got = align(wanted, body[low:high], width - 1)
            if got is not None:
                found.setdefault(item, []).append((got[0], low + got[1], low + got[2]))
        out = []
        for item, places in found.items():
            taken: list[tuple[int, int]] = []
            for edits, start, end in sorted(places):
                if all(end <= a or b <= start for a, b in taken):
                    taken.append((start, end))
                    out.append((self.ids[item], start, end, edits))
        return out


def _spans(text: str, passages: list[tuple[int, int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """The passages with positions in the text itself."""
    words = [(m.start(), m.end()) for m in INSIDE.finditer(text)]
    starts, n = [], 0
    for a, b in words:
        starts.append(n)
        n += b - a + 1
    for item, start, end, edits in passages:
        first, last = (max(0, bisect_right(starts, x) - 1) for x in (start, max(start, end - 1)))
        yield item, words[first][0], words[last][1], edits


def _blocks(benchmark: DataFrame) -> Iterator[PassageIndex]:
    """The benchmark in blocks of about BLOCK_CHARS characters, read one after the other."""
    block, size = [], 0
    for row in benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct().toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK_CHARS:
            yield PassageIndex(block)
            block, size = [], 0
    yield PassageIndex(block)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, end, edits, similarity) of every benchmark item found in a document.

    ``start`` and ``end`` are characters of the whole words that hold the passage. Null
    and empty texts hold none; repeated items and repeated documents are each
    reported as often as they have different ids or rows.
    """
    out = None
    for index in _blocks(benchmark):
        sent = docs.sparkSession.sparkContext.broadcast(index)

        def search(parts: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for part in parts:
                rows = [(doc, *span) for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist())
                        if (got := sent.value.find(text)) for span in _spans(text, got)]
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "start", "end", "edits"])

        got = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "doc_id long, item_id long, start long, end long, edits long")
        out = got if out is None else out.unionByName(got)
    return out.withColumn("similarity", F.greatest(F.lit(0.0), 1 - F.col("edits") / F.greatest(F.lit(1), F.col("end") - F.col("start"))))


def _holds_passage(text: Column, sent) -> Column:
    @F.pandas_udf("boolean")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: bool(sent.value.find(t))).astype(bool)

    return run(text)


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item. All columns stay; null and empty texts are kept."""
    for index in _blocks(benchmark):
        docs = docs.where(~_holds_passage(F.col("text"), docs.sparkSession.sparkContext.broadcast(index)))
    return docs
