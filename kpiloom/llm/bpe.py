"""Encoding and decoding texts with a public BPE vocabulary, reusing shared chunks.

A rolling hash of the last eight bytes cuts a text into chunks. Since only the
content decides the cuts, a passage that many documents share is cut alike in
all of them and is encoded once in each Python worker, which keeps the chunks it
met last. A cut may fall inside a word. So a chunk counts only from its first to
its last white space, where no token crosses, and the words around a cut are
encoded again as one piece, which reaches on until white space on both sides
makes the tokens agree with those of the whole text.

This needs a tokenizer that drops white space and looks no further than the
next one, which is checked when it is loaded.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SPACE = re.compile(rb"[ \n]")
#: A cut follows about every 2 ** CUT_BITS bytes.
CUT_BITS = 11
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Chunks and words that a Python worker remembers.
CHUNKS, WORDS = 2_000, 250_000
#: Bytes of text encoded before results are handed on.
HAND_ON = 4_000_000
#: Words of lower-case Latin letters in composed form, with a stop or comma after them or not.
LETTERS = re.compile("([a-zß-öø-ÿ]+)([.,]?)")


class NotBySpace(ValueError):
    """The tokenizer keeps white space or joins tokens across it."""


def cuts(data: bytes) -> list[int]:
    """Positions after which a chunk ends, chosen by the eight bytes before them."""
    if len(data) < 8:
        return []
    window = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    return (np.flatnonzero((window * MIX) >> np.uint64(64 - CUT_BITS) == 0) + 8).tolist()


class ChunkEncoder:
    """Encodes whole texts of one tokenizer. Instances keep what they have encoded, up to fixed numbers."""

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[bytes, tuple[bytes, str]] = {}
        self.older: dict[bytes, tuple[bytes, str]] = {}
        self.chunks: dict[bytes, tuple[np.ndarray, str]] = {}
        a, b, both = (self._encode(t) for t in ("a.", ".b", "a. \n.b"))
        if both != a + b:
            raise NotBySpace("chunks can't be joined at white space with this tokenizer")
        self.between = self._decode(both)[len(self._decode(a)):-len(self._decode(b))]
        # Words of plain letters need no normalizing and splitting; the vocabulary's merges alone encode them faster.
        parts = json.loads(model)
        splits = parts["pre_tokenizer"] or {}
        parts["normalizer"] = None
        parts["pre_tokenizer"] = next((p for p in splits.get("pretokenizers", [splits]) if p.get("type") == "ByteLevel"), None)
        self.merges = Tokenizer.from_str(json.dumps(parts))
        self.ends = {end: self._encode(end) for end in ("", ".", ",")}
        self.folds = self._encode("Straße, élan. Bc") == [
            i for w, end in (("straße", ","), ("élan", "."), ("bc", "")) for i in self._merged(w) + self.ends[end]]

    def _merged(self, word: str) -> list[int]:
        if word.isascii():
            return [t.id for t in self.merges.model.tokenize(word)]
        return self.merges.encode(word, add_special_tokens=False).ids

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _decode(self, ids: list[int]) -> str:
        return self.tokenizer.decode(ids, skip_special_tokens=False)

    def _piece(self, data: bytes) -> tuple[np.ndarray, str]:
        """Ids and decoded text of bytes that white space or the text's ends enclose."""
        parts = data.replace(b"\n", b" ").split(b" ")
        new = set(parts).difference(self.words)
        if new:
            if len(self.words) + len(new) > WORDS:
                self.words, self.older = {}, self.words
                new = set(parts)
            known = {w: self.older[w] for w in new if w in self.older}
            self.words.update(known)
            self._learn([w for w in new if w not in known])
        found = [x for x in map(self.words.__getitem__, parts) if x[0]]
        return np.frombuffer(b"".join([ids for ids, _ in found]), np.int32), self.between.join([t for _, t in found])

    def _learn(self, words: list[bytes]) -> None:
        got: list[list[int]] = [[] for _ in words]
        others = []
        for i, w in enumerate(w.decode() for w in words):
            letters = LETTERS.fullmatch(w) if self.folds else None
            if letters:
                got[i] = self._merged(letters[1]) + self.ends[letters[2]]
            else:
                others.append((i, w))
        for (i, _), e in zip(others, self.tokenizer.encode_batch_fast([w for _, w in others], add_special_tokens=False)):
            got[i] = e.ids
        texts = self.tokenizer.decode_batch(got, skip_special_tokens=False)
        self.words.update({w: (array("i", ids).tobytes(), t) for w, ids, t in zip(words, got, texts)})

    def _chunk(self, data: bytes) -> tuple[np.ndarray, str]:
        got = self.chunks.get(data)
        if got is None:
            if len(self.chunks) >= CHUNKS:
                for old in list(self.chunks)[:CHUNKS // 2]:
                    del self.chunks[old]
            got = self.chunks[data] = self._piece(data)
        return got

    def run(self, text: str | None) -> tuple[np.ndarray, str]:
        """Token ids of a whole text and the text that they decode to; null is empty."""
        data = (text or "").encode("utf-8", "replace")
        if self.folds and b"<" not in data:
            data = data.lower()
        out, joint, at = [], b"", 0
        for end in [*cuts(data), len(data)]:
            chunk = data[at:end]
            at = end
            first = SPACE.search(chunk)
            if first is None:
                joint += chunk
                continue
            last = max(chunk.rfind(b" "), chunk.rfind(b"\n"))
            out.append(self._piece(joint + chunk[:first.start()]))
            out.append(self._chunk(chunk[first.start():last]))
            joint = chunk[last:]
        out.append(self._piece(joint))
        out = [x for x in out if len(x[0])]
        if not out:
            return np.empty(0, np.int32), ""
        return np.concatenate([ids for ids, _ in out]), self.between.join([t for _, t in out])


@lru_cache(maxsize=1)
def _encoder(model: str) -> ChunkEncoder:
    return ChunkEncoder(model)


def encode_decode(text: Column, tokenizer_file: str) -> Column:
    """Struct (ids, decoded) of whole texts with the vocabulary in ``tokenizer_file``.

    The file is read once and sent to the executors. Null and empty texts have no
    ids and decode to an empty text.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = SparkSession.active().sparkContext.broadcast(f.read())

    @F.pandas_udf("ids array<int>, decoded string")
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(model.value)
        for texts in parts:
            done, size = [], 0
            for t in texts:
                done.append(encoder.run(t))
                size += len(t or "")
                if size >= HAND_ON:
                    yield pd.DataFrame(done, columns=["ids", "decoded"])
                    done, size = [], 0
            if done:
                yield pd.DataFrame(done, columns=["ids", "decoded"])

    return run(text)
