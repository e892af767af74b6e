"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight, each term has a small vector, and the product of two terms'
vectors says how much worse (or better) they are together: an insult next to the
mention of a group weighs more than both alone. Terms are the distinct words of
a text and their first letters, hashed into buckets. Buckets are kept that tell the
labels apart in the training texts, alone or in pairs: two words may be harmless by
themselves and toxic together.

The machine is fitted on a bounded sample of labelled texts, which are hashed on
the executors; scoring is one pass over all texts with the fitted model in a
broadcast of bounded size.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .rows import bounded_sample

WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 20
PREFIXES = (3, 5, 7)
#: Words whose terms a Python worker remembers at a time.
MEMO = 200_000


def _terms(word: str) -> tuple[int, ...]:
    """Buckets of a word and of its prefixes."""
    parts = [word + "$", *(word[:n] for n in PREFIXES if len(word) >= n)]
    return tuple(zlib.crc32(p.encode("utf-8", "surrogatepass")) % BUCKETS for p in parts)


def hashed_terms(text: str | None) -> list[int]:
    """The distinct term buckets of a text, sorted."""
    return sorted({t for w in set(WORD.findall((text or "").lower())) for t in _terms(w)})


@dataclass
class FactorizationMachine:
    """Weights of the known buckets. ``bias`` alone scores a text without known terms."""

    buckets: np.ndarray
    bias: float
    weight: np.ndarray
    factors: np.ndarray

    def margins(self, rows: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
        """Log-odds of ``n`` texts whose known terms are ``rows[starts[i]:starts[i + 1]]``."""
        text = np.repeat(np.arange(n), np.diff(np.append(starts, len(rows))))
        out = self.bias + np.bincount(text, self.weight[rows], n)
        for v in self.factors.T:
            x = v[rows]
            out += 0.5 * (np.bincount(text, x, n) ** 2 - np.bincount(text, x * x, n))
        return out


def _telling_buckets(texts: list[np.ndarray], toxic: np.ndarray, min_texts: int, least: float = 12.0) -> np.ndarray:
    """Buckets in at least ``min_texts`` texts whose share differs between the labels (chi-square of ``least`` or more)."""
    n, share = max(1, len(texts)), toxic.mean() if len(toxic) else 0.0
    seen, bad = (np.bincount(np.concatenate([np.empty(0, np.int32), *some]), minlength=BUCKETS)
                 for some in (texts, [t for t, y in zip(texts, toxic) if y]))
    spread = seen * share * (1 - share) * (1 - seen / n)
    return np.flatnonzero((seen >= min_texts) & ((bad - seen * share) ** 2 >= least * np.maximum(spread, 1e-9)))


def _telling_pairs(texts: list[np.ndarray], toxic: np.ndarray, alone: np.ndarray, least: float = 60.0) -> np.ndarray:
    """Buckets in one text of fifty or more that tell the labels apart together with another one, though neither does alone."""
    n, share = max(1, len(texts)), toxic.mean() if len(toxic) else 0.0
    seen = np.bincount(np.concatenate([np.empty(0, np.int32), *texts]), minlength=BUCKETS)
    seen[alone] = 0
    common = np.flatnonzero(seen >= max(5, n // 50))
    has = np.zeros((len(texts), len(common)), bool)
    for row, t in zip(has, texts):
        row[np.searchsorted(common, t[seen[t] >= max(5, n // 50)])] = True
    weight, found = (toxic - share).astype(np.float32)[:, None], []
    for at in range(0, len(common), 512):
        both, apart = np.zeros((2, min(512, len(common) - at), len(common)), np.float32)
        for i in range(0, len(has), 1024):
            part = has[i:i + 1024].astype(np.float32)
            both += part[:, at:at + 512].T @ part
            apart += (part[:, at:at + 512] * weight[i:i + 1024]).T @ part
        spread = both * share * (1 - share) * (1 - both / n)
        found.append((apart ** 2 >= least * np.maximum(spread, 1)).any(axis=1))
    return common[np.concatenate(found)] if found else common


def fit_machine(texts: list[np.ndarray], toxic: np.ndarray, min_texts: int = 5, factors: int = 4, epochs: int = 30,
                rate: float = 0.3, decay: float = 1e-4, batch: int = 64) -> FactorizationMachine:
    """Fit by AdaGrad on the logistic loss. ``texts`` holds each text's distinct term buckets."""
    buckets = _telling_buckets(texts, toxic, min_texts)
    buckets = np.union1d(buckets, _telling_pairs(texts, toxic, buckets))
    rng = np.random.default_rng(7)
    share = np.clip(toxic.mean() if len(toxic) else 0.0, 1e-3, 1 - 1e-3)
    m = FactorizationMachine(buckets, float(np.log(share / (1 - share))), np.zeros(len(buckets)),
                             rng.normal(0, 0.01, (len(buckets), factors)))
    if not len(buckets) or toxic.min() == toxic.max():
        return m
    places = [np.minimum(np.searchsorted(buckets, t), len(buckets) - 1) for t in texts]
    known = [p[buckets[p] == t] for p, t in zip(places, texts)]
    sums_w, sums_v, sum_b = np.full(len(buckets), 1e-2), np.full((len(buckets), factors), 1e-2), 1e-2
    for _ in range(epochs):
        order = rng.permutation(len(known))
        for at in range(0, len(order), batch):
            pick = order[at:at + batch]
            lengths = np.array([len(known[i]) for i in pick])
            rows, text = np.concatenate([known[i] for i in pick]), np.repeat(np.arange(len(pick)), lengths)
            used, flat = np.unique(rows, return_inverse=True)
            v = m.factors[rows]
            total = np.stack([np.bincount(text, x, len(pick)) for x in v.T], axis=1)
            square = np.bincount(text, (v * v).sum(axis=1), len(pick))
            margin = m.bias + np.bincount(text, m.weight[rows], len(pick)) + 0.5 * ((total ** 2).sum(axis=1) - square)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic[pick])
            g_w = np.bincount(flat, error[text], len(used)) + decay * m.weight[used]
            pull = error[text][:, None] * (total[text] - v)
            g_v = np.stack([np.bincount(flat, x, len(used)) for x in pull.T], axis=1) + decay * m.factors[used]
            sums_w[used] += g_w ** 2
            sums_v[used] += g_v ** 2
            sum_b += error.sum() ** 2
            m.weight[used] -= rate * g_w / np.sqrt(sums_w[used])
            m.factors[used] -= 0.2 * rate * g_v / np.sqrt(sums_v[used])
            m.bias -= rate * error.sum() / np.sqrt(sum_b)
    return m


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = 12_000) -> FactorizationMachine:
    """Fit on the labelled documents, or on about ``max_texts`` of them chosen by the hash of their id.

    ``labels`` has doc_id and toxic (0 or 1); rows without either are ignored, and
    a document labelled both ways counts as toxic. Without labels the machine
    scores every text near zero.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("is_toxic"))
    sample = F.broadcast(bounded_sample(known, "doc_id", max_texts))

    @F.pandas_udf("array<int>")
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(hashed_terms)

    got = docs.select("doc_id", "text").join(sample, "doc_id").select(terms("text").alias("terms"), "is_toxic").toArrow()
    column = got.column("terms").combine_chunks()
    flat, ends = column.values.to_numpy(), column.offsets.to_numpy()
    return fit_machine([flat[i:j] for i, j in zip(ends, ends[1:])], got.column("is_toxic").to_numpy().astype(float))


def toxicity_score(text: Column, machine: FactorizationMachine) -> Column:
    """Probability that a text is toxic; null and empty texts get that of a text without known terms."""
    model = SparkSession.active().sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m = model.value
        row_of, memo = {int(b): i for i, b in enumerate(m.buckets)}, {}
        for texts in parts:
            rows = []
            for t in texts:
                found = set()
                for w in set(WORD.findall(t.lower())) if t else ():
                    got = memo.get(w)
                    if got is None:
                        if len(memo) >= MEMO:
                            memo.clear()
                        got = memo[w] = tuple(row_of[b] for b in _terms(w) if b in row_of)
                    found.update(got)
                rows.append(np.fromiter(found, np.int64, len(found)))
            flat = np.concatenate(rows) if rows else np.empty(0, np.int64)
            lengths = np.array([len(r) for r in rows], np.int64)
            margin = m.margins(flat, np.cumsum(lengths) - lengths, len(rows))
            yield pd.Series(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

    return score(text)
