"""Secrets in texts: known formats, and strings that a primed compressor finds new.

Assigned values, access keys and long hexadecimal runs are found by their
format. Other secrets have none, but they stand near words such as "password"
and cannot be predicted. Each such candidate is compressed with zstandard, once
together with the text around it and once without. The compressor's dictionary
holds common identifiers and code, so names, paths and repeated strings add few
bytes, while a random string adds nearly as many as it has characters.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Words that make the string after them sensitive.
CONTEXT = re.compile(r"(?i)pass(?:word|wd|phrase|code)|pwd|secret|token|api.?key|auth|bearer|credential|private.?key|access.?key|signature")
CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "key", "auth", "bearer", "credential", "signature")
#: A whole run of such characters; "=" only pads its end, as it also joins names to values.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++=*+")
#: Characters between a sensitive word and its secret, and the fewest that a secret has.
REACH, LEAST = 40, 12
#: Characters of code taken as context, most characters measured at once, and new bytes for each character.
AROUND, PIECE, NOVELTY = 200, 200, 0.6
IDENTIFIERS = """
import os, sys, json, requests; from config import settings; const express = require('express'); public static void main(String[] args)
def get_password(self, username): return self.password; if (token == null) throw new IllegalArgumentException("token is required");
username password password_hash password_reset change_password your_password_here example_password secret_key client_secret
access_token refresh_token token_type bearer authorization: Bearer authentication authorization_code api_key your_api_key_here
private_key public_key ssh-rsa BEGIN PRIVATE KEY END PRIVATE KEY credentials default_credentials signature verify_signature
DATABASE_URL localhost 127.0.0.1 http://localhost:8080 https://api.example.com/v1/users user_id session_id created_at updated_at
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 0000000000000000 1234567890 xxxxxxxxxxxxxxxx ****************
""".encode()


class Span(NamedTuple):
    """A secret at characters ``start`` to ``end`` (exclusive) of a text."""

    start: int
    end: int
    kind: str


def known_formats(text: str) -> list[Span]:
    """Secrets of the three known formats; those of one kind never overlap."""
    out, low = [], text.lower()
    if any(w in low for w in ASSIGN_WORDS):
        out += [Span(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        out += [Span(*m.span(), "access") for m in ACCESS.finditer(text)]
    return out + [Span(*m.span(), "hex") for m in HEX.finditer(text)]


def _merged(spans: list[Span]) -> list[tuple[int, int]]:
    """Places covered by any of ``spans``, as ranges in order that don't overlap."""
    out: list[tuple[int, int]] = []
    for start, end, _ in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


class NoveltyScan:
    """Finds strings in sensitive places that add many bytes to the compressed text around them."""

    def __init__(self, identifiers: bytes = IDENTIFIERS, novelty: float = NOVELTY):
        primed = zstandard.ZstdCompressionDict(identifiers, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.size = zstandard.ZstdCompressor(level=9, dict_data=primed, write_content_size=False).compress
        self.novelty = novelty

    def new_bytes(self, text: str, start: int, end: int) -> int:
        """Compressed bytes that ``text[start:end]`` adds to the text around it."""
        left, right = text[max(0, start - AROUND):start], text[end:end + AROUND]
        with_it, without = (self.size(t.encode("utf-8", "replace")) for t in (left + text[start:end] + right, left + right))
        return len(with_it) - len(without)

    def is_novel(self, text: str, start: int, end: int) -> bool:
        """Whether the string, or one of the even pieces that a long one is measured in, adds many bytes."""
        n = -(-(end - start) // PIECE)
        cuts = [start + (end - start) * i // n for i in range(n + 1)]
        return any(self.new_bytes(text, a, b) >= self.novelty * (b - a) for a, b in zip(cuts, cuts[1:]))

    def find(self, text: str, known: list[Span]) -> list[Span]:
        """Novel strings that overlap none of ``known``."""
        low, out, done = text.lower(), [], 0
        taken = _merged(known)
        ends = [end for _, end in taken]
        if not any(w in low for w in CONTEXT_WORDS):
            return out
        for word in CONTEXT.finditer(text):
            for begun in CANDIDATE.finditer(text, max(done, word.end()), word.end() + REACH + 1):
                m = CANDIDATE.match(text, begun.start())
                done = m.end()
                if len(m[0]) < LEAST or not re.search(r"[0-9]", m[0]) or not re.search(r"[A-Za-z]", m[0]):
                    continue
                after = bisect_right(ends, m.start())
                if after < len(taken) and taken[after][0] < m.end():
                    continue
                if self.is_novel(text, *m.span()):
                    out.append(Span(*m.span(), "novel"))
        return out


def find_secrets(text: str | None, scan: NoveltyScan) -> list[Span]:
    """All secrets of a text by start, then kind. Null and empty texts have none."""
    if not text:
        return []
    known = known_formats(text)
    return sorted(known + scan.find(text, known), key=lambda s: (s.start, KINDS.index(s.kind)))


def secret_spans(text: Column) -> Column:
    """Array of (start, end, kind) of the secrets in a text column."""
    @F.pandas_udf("array<struct<start:int,end:int,kind:string>>")
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scan = NoveltyScan()
        for texts in parts:
            yield texts.map(lambda t: [s._asdict() for s in find_secrets(t, scan)])

    return run(text)


def redact(text: str | None, scan: NoveltyScan, mark: str = "[secret]") -> str | None:
    """``text`` with every secret replaced by ``mark``; overlapping ones are replaced together. Null stays null."""
    if not text:
        return text
    out, at = [], 0
    for s in find_secrets(text, scan):
        if s.start >= at:
            out += [text[at:s.start], mark]
        at = max(at, s.end)
    return "".join([*out, text[at:]])


def redacted(text: Column, mark: str = "[secret]") -> Column:
    """A text column with its secrets replaced."""
    @F.pandas_udf("string")
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scan = NoveltyScan()
        for texts in parts:
            yield texts.map(lambda t: redact(t, scan, mark))

    return run(text)
