"""Token-id files: the ids of a whole corpus as one sequence, packed into 64-bit words.

The lowest four bits of a word are its selector. It says how many ids share the
other 60 bits and how wide each of them is, from sixty ids of one bit to three of
20 bits; an id wider than that is an escape and has a word of its own. Ids are
packed in blocks of 256, and a table of offsets says at which word each block
begins. So all blocks of a file are packed, and unpacked, at the same time by
array operations.

A dataset is a folder with two tables. ``frames`` holds runs of whole documents in
ascending ``doc_id``: their ids, packed, with the number of ids of each document.
``files`` says at which place of the whole sequence each written part begins.
"""

from __future__ import annotations

import gc
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import join_path
from ..sources.sinks import write_parquet

#: Ids in a word and bits of an id, by selector. The last selector is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 60])
ESCAPE = len(COUNTS) - 1
BLOCK = 256
#: Ids after which a frame is full.
FRAME = 1 << 18
#: Words whose ids a Python worker remembers.
WORDS = 1_000_000


def _window_max(a: np.ndarray, size: int) -> np.ndarray:
    """Largest value among each element of a row and the ``size - 1`` after it."""
    have = 1
    while have < size:
        step = min(have, size - have)
        a = np.maximum(a[:, :-step], a[:, step:])
        have += step
    return a


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of ``ids`` (not negative, under 2 ** 60) and the word at which each block begins."""
    blocks = -(-len(ids) // BLOCK)
    # A word may reach past its block's end, where zeros fill it.
    flat = np.zeros((blocks, BLOCK + COUNTS[0]), np.uint64)
    full = np.zeros(blocks * BLOCK, np.uint64)
    full[:len(ids)] = ids
    flat[:, :BLOCK] = full.reshape(blocks, BLOCK)
    need = np.searchsorted((np.uint64(1) << WIDTHS.astype(np.uint64)) - np.uint64(1), flat.ravel()).astype(np.uint8).reshape(flat.shape)
    best = np.full((blocks, BLOCK), ESCAPE, np.uint8)
    for s in range(ESCAPE - 1, -1, -1):
        best[_window_max(need, COUNTS[s])[:, :BLOCK] <= s] = s
    at, row = np.zeros(blocks, np.int64), np.arange(blocks)
    starts, rows = [], []
    while len(row):
        starts.append(at)
        rows.append(row)
        at = at + COUNTS[best[row, at]]
        row, at = row[at < BLOCK], at[at < BLOCK]
    size = np.bincount(np.concatenate(rows), minlength=blocks) if rows else np.zeros(0, np.int64)
    offsets = np.cumsum(size) - size
    words = np.zeros(size.sum(), np.uint64)
    for k, (row, at) in enumerate(zip(rows, starts)):
        words[offsets[row] + k] = row * flat.shape[1] + at
    place, selector = words.astype(np.int64), np.empty(len(words), np.uint8)
    for k, (row, at) in enumerate(zip(rows, starts)):
        selector[offsets[row] + k] = best[row, at]
    for s, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        own = np.flatnonzero(selector == s)
        word = np.full(len(own), s, np.uint64)
        for j in range(count):
            word |= flat.ravel()[place[own] + j] << np.uint64(4 + width * j)
        words[own] = word
    return words, offsets.astype(np.uint32)


def unpack(words: np.ndarray, offsets: np.ndarray, n_ids: int) -> np.ndarray:
    """The ``n_ids`` ids of ``words``, as unsigned 32-bit numbers where they fit and 64-bit ones elsewhere."""
    if not n_ids:
        return np.empty(0, np.uint32)
    selector = (words & np.uint64(15)).astype(np.int64)
    ends = np.cumsum(COUNTS[selector])
    starts = ends - COUNTS[selector]
    size = np.diff(np.append(offsets.astype(np.int64), len(words)))
    stride = BLOCK + COUNTS[0]
    place = starts + np.repeat(np.arange(len(offsets)) * stride - starts[offsets], size)
    wide = bool((words[selector == ESCAPE] >> np.uint64(36)).any())
    out = np.zeros(len(offsets) * stride, np.uint64 if wide else np.uint32)
    for s, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        own = np.flatnonzero(selector == s)
        for j in range(count):
            out[place[own] + j] = (words[own] >> np.uint64(4 + width * j)) & np.uint64((1 << int(width)) - 1)
    return out.reshape(-1, stride)[:, :BLOCK].ravel()[:n_ids]


class WordIds(dict):
    """Ids of words (UTF-8 bytes without white space) as 32-bit numbers, found when a word is first met.

    Words of lower-case Latin letters, digits and stops go to the vocabulary's
    merges at once; the rest, and all words of a tokenizer that treats those
    differently, pass through the whole tokenizer.
    """

    PIECES = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[!-&(-/:;=?@\[-`{-~]+")
    WORD = re.compile(r"[a-zß-öø-ÿ0-9!-&(-/:;=?@\[-`{-~]*")

    def __init__(self, model: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merges = self.tokenizer.model
        self.letters = str.maketrans(_byte_letters())
        probe = "straße, élan.) a1.5 x--#"
        self.plain = self.tokenizer.encode(probe, add_special_tokens=False).ids == [
            i for w in probe.split() for p in self.PIECES.findall(w) for i in self._piece(p)]
        #: Whether texts can be cut at white space, and whether case doesn't matter.
        self.cuts = self._whole(b"a. \n.b") == self._whole(b"a.") + self._whole(b".b")
        self.folds = self._whole(b"ABC") == self._whole(b"abc")

    def _whole(self, data: bytes) -> bytes:
        return np.array(self.tokenizer.encode(data.decode("utf-8", "replace"), add_special_tokens=False).ids, np.uint32).tobytes()

    def _piece(self, piece: str) -> list[int]:
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(self.letters)
        return [t.id for t in self.merges.tokenize(piece)]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if self.plain and word.isalpha() and word.islower():
            ids = array("I", [t.id for t in self.merges.tokenize(text)]).tobytes()
        elif self.plain and self.WORD.fullmatch(text):
            ids = array("I", [i for p in self.PIECES.findall(text) for i in self._piece(p)]).tobytes()
        else:
            ids = self._whole(word)
        self[word] = ids
        return ids

    def of(self, text: bytes | None) -> np.ndarray:
        """Ids of a whole text; null is empty."""
        if not self.cuts:
            return np.frombuffer(self._whole(text or b""), np.uint32)
        if len(self) > WORDS:
            self.clear()
        text = text or b""
        # A special token's spelling counts only as it is written.
        if self.folds and b"<" not in text:
            text = text.lower()
        return np.frombuffer(b"".join(map(self.__getitem__, text.replace(b"\n", b" ").split(b" "))), np.uint32)


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in byte-level vocabularies: visible ones for themselves, others from 256 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in shown)}


@lru_cache(maxsize=1)
def _words(model: str) -> WordIds:
    return WordIds(model)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int) -> None:
    """Write the ids of every ``text`` and ``end_id`` after each, in ascending ``doc_id``, as a new dataset in ``folder``.

    Null and empty texts have the end id alone. Repeated rows are written one by
    one; rows without a doc_id come first. Other columns are not read.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        model = spark.sparkContext.broadcast(json.dumps(json.load(f)))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, start = _words(model.value), TaskContext.get().partitionId(), 0
        keys, parts, n = [], [], 0

        def frame() -> pa.RecordBatch:
            packed, offsets = pack(np.concatenate(parts))
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "start": pa.array([start], pa.int64()), "n_ids": pa.array([n], pa.int64()),
                "doc_ids": pa.array([keys], pa.list_(pa.int64())), "sizes": pa.array([[len(p) for p in parts]], pa.list_(pa.int64())),
                "offsets": pa.array([offsets.tobytes()]), "words": pa.array([packed.tobytes()])})

        # Nothing here refers to itself, and the collector would go through all remembered words again and again.
        gc.disable()
        try:
            for batch in batches:
                for key, text in zip(batch.column("doc_id"), batch.column("text")):
                    keys.append(key.as_py())
                    parts.append(np.append(words.of(text.as_py()), np.uint32(end_id)))
                    n += len(parts[-1])
                    if n >= FRAME:
                        yield frame()
                        keys, parts, start, n = [], [], start + n, 0
            if parts:
                yield frame()
        finally:
            gc.enable()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_parquet(ordered.mapInArrow(
        frames, "part int, start long, n_ids long, doc_ids array<long>, sizes array<long>, offsets binary, words binary"),
        join_path(folder, "frames"))
    # One number for each written part.
    size = spark.read.parquet(join_path(folder, "frames")).groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    first = np.cumsum([0, *(r.n for r in size)])
    write_parquet(spark.createDataFrame([(r.part, int(s)) for r, s in zip(size, first)], "part int, first long").coalesce(1), join_path(folder, "files"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document of a dataset.

    ``start`` is the number of ids before the document's first one in the whole
    sequence, ``ids`` its ids as little-endian unsigned 32-bit numbers.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                r = {c: batch.column(c)[row] for c in batch.schema.names}
                ids = unpack(np.frombuffer(r["words"].as_buffer(), np.uint64), np.frombuffer(r["offsets"].as_buffer(), np.uint32), r["n_ids"].as_py())
                sizes = np.array(r["sizes"].values)
                ends = np.cumsum(sizes)
                bounds = pa.array(np.append(0, ends * 4).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [r["doc_ids"].values, pa.array(ends - sizes + r["start"].as_py()), pa.array(sizes),
                     pa.Array.from_buffers(pa.binary(), len(sizes), [None, bounds.buffers()[1], pa.py_buffer(ids.astype("<u4").tobytes())])],
                    ["doc_id", "start", "n_tokens", "ids"])

    frames = spark.read.parquet(join_path(folder, "frames"))
    # There is one row for each written part.
    files = F.broadcast(spark.read.parquet(join_path(folder, "files")))
    placed = frames.join(files, "part").withColumn("start", F.col("start") + F.col("first")).drop("part", "first")
    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
