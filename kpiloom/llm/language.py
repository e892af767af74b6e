"""Language of texts from a linear-chain conditional random field over their words.

Each word gets a score for every language from hashed features: the word itself
(lexicon), its first and last letters (affixes) and its letter trigrams. Learned
transitions say how likely the language changes from one word to the next, so
code-switched texts are labelled word by word with forward-backward. A text's
language is the one with the largest share of the words' posteriors.

Labels exist for whole texts only. Training sequences are therefore spliced
from pieces of two texts, so that changes of language are seen and learned.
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
BUCKETS = 1 << 17
UNKNOWN = "und"
#: Words whose scores a Python worker remembers, and words that one forward-backward pass takes.
MEMO, PASS_WORDS = 300_000, 3_000_000


def words_of(text: str) -> list[str]:
    """Lower-case words of a text; none if all its word signs are numbers such as ½, ² and Ⅷ."""
    return WORD.findall(text.lower()) if any(map(str.isalpha, text)) else []


def word_features(word: str) -> list[int]:
    """Hashed lexicon, affix and trigram features of a lower-case word."""
    edged = f"<{word}>"
    parts = {f"w{word}", *(f"p{word[:n]}" for n in (1, 2, 3, 4)), *(f"s{word[-n:]}" for n in (1, 2, 3, 4)),
             *(edged[i:i + 3] for i in range(len(edged) - 2))}
    return sorted({zlib.crc32(p.encode("utf-8", "surrogatepass")) % BUCKETS for p in parts})


@dataclass
class WordChain:
    """Languages, the score of each feature and language, and the log-scores of transitions."""

    languages: list[str]
    emission: np.ndarray
    transition: np.ndarray


def posteriors(scores: np.ndarray, lengths: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many word sequences at once.

    ``scores`` holds the words of all sequences one after the other. Returns each
    word's posterior over the languages and the expected transition counts.
    """
    order = np.argsort(-lengths, kind="stable")
    lengths, first = lengths[order], (np.cumsum(lengths) - lengths)[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(steps), side="right")
    e, move = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(transition - transition.max())
    ahead, counts = np.empty_like(e), np.zeros_like(transition)
    for t in range(steps):
        at = first[:active[t]] + t
        a = e[at] if t == 0 else (ahead[at - 1] @ move) * e[at]
        ahead[at] = a / a.sum(axis=1, keepdims=True)
    back = np.ones((active[0] if steps else 0, e.shape[1]), e.dtype)
    out = np.empty_like(e)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        at = first[:n] + t
        g = ahead[at] * back[:n]
        out[at] = g / g.sum(axis=1, keepdims=True)
        if t:
            right = e[at] * back[:n]
            pull = right @ move.T
            scale = (ahead[at - 1] * pull).sum(axis=1, keepdims=True)
            counts += move * (ahead[at - 1].T @ (right / scale))
            back[:n] = pull / pull.sum(axis=1, keepdims=True)
    return out, counts


def fit_chain(texts: list[list[str]], labels: list[str], epochs: int = 4, length: int = 40, batch: int = 64,
              rate: float = 0.3) -> WordChain:
    """Maximise the conditional likelihood of spliced word sequences by AdaGrad."""
    languages = sorted(set(labels))
    k, rng = len(languages), np.random.default_rng(11)
    chain = WordChain(languages, np.zeros((BUCKETS, k), np.float32), np.zeros((k, k)))
    if k < 2:
        return chain
    y = np.searchsorted(languages, labels)
    grown, grown_t, memo = np.full((BUCKETS, k), 1e-2, np.float32), np.full((k, k), 1.0), {}

    def piece(i: int) -> list[str]:
        at = rng.integers(0, max(1, len(texts[i]) - length // 2 + 1))
        return texts[i][at:at + length // 2]

    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            pick = order[at:at + batch]
            other = rng.permutation(pick)
            words, truth, lengths = [], [], []
            for i, j in zip(pick, other):
                a, b = piece(i), piece(j)
                words += a + b
                truth += [y[i]] * len(a) + [y[j]] * len(b)
                lengths.append(len(a) + len(b))
            feats = [memo.get(w) or memo.setdefault(w, word_features(w)) for w in words]
            flat, counts = np.concatenate(feats), np.array([len(f) for f in feats])
            starts = np.cumsum(counts) - counts
            scores = np.add.reduceat(chain.emission[flat], starts).astype(float)
            truth, lengths = np.array(truth), np.array(lengths)
            seen, moves = posteriors(scores, lengths, chain.transition)
            seen[np.arange(len(truth)), truth] -= 1
            inner = np.ones(len(truth), bool)
            inner[np.cumsum(lengths) - lengths] = False
            np.subtract.at(moves, (truth[np.flatnonzero(inner) - 1], truth[inner]), 1)
            rows, back = np.unique(flat, return_inverse=True)
            pull = np.repeat(seen, counts, axis=0)
            g = np.stack([np.bincount(back, x, len(rows)) for x in pull.T], axis=1)
            grown[rows] += g ** 2
            chain.emission[rows] -= rate * g / np.sqrt(grown[rows])
            grown_t += moves ** 2
            chain.transition -= rate * moves / np.sqrt(grown_t)
    return chain


def fit_languages(docs: DataFrame, max_texts: int = 6_000) -> WordChain:
    """Fit on documents with text and lang, or on about ``max_texts`` of them chosen by the hash of their id."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")

    texts, labels, spelling = [], [], {}
    for row in bounded_sample(known, "doc_id", max_texts).select("text", "lang").toLocalIterator():
        # Equal words are kept once.
        words = [spelling.setdefault(w, w) for w in words_of(row.text)]
        if words:
            texts.append(words)
            labels.append(row.lang)
    return fit_chain(texts, labels)


def text_language(text: Column, chain: WordChain) -> Column:
    """Struct (lang, score, shares) of whole texts; ``shares`` is the part of the words in each language.

    Null texts and texts without a letter are ``und`` with score 0 and no shares.
    """
    model = SparkSession.active().sparkContext.broadcast(chain)

    @F.pandas_udf("lang string, score double, shares array<float>")
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = model.value
        number: dict[str, int] = {}
        scores = np.zeros((1 << 12, max(1, len(m.languages))), np.float32)

        def learn(words: set[str]) -> None:
            nonlocal scores
            if len(number) > MEMO:
                number.clear()
            new = [w for w in words if w not in number]
            while len(number) + len(new) > len(scores):
                scores = np.concatenate([scores, np.zeros_like(scores)])
            if new:
                feats = [word_features(w) for w in new]
                counts = np.array([len(f) for f in feats])
                at = len(number)
                scores[at:at + len(new)] = np.add.reduceat(m.emission[np.concatenate(feats)], np.cumsum(counts) - counts)
                number.update(zip(new, range(at, at + len(new))))

        def label(rows: list[np.ndarray]) -> np.ndarray:
            lengths = np.array([len(r) for r in rows])
            seen, _ = posteriors(scores[np.concatenate(rows)], lengths, m.transition.astype(np.float32))
            return np.add.reduceat(seen, np.cumsum(lengths) - lengths) / lengths[:, None]

        for texts in parts:
            shares: list[np.ndarray | None] = [None] * len(texts)
            kept, places, total = [], [], 0

            def flush() -> None:
                if kept:
                    for i, s in zip(places, label(kept)):
                        shares[i] = s
                kept.clear()
                places.clear()

            for i, t in enumerate(texts):
                words = words_of(t) if t and m.languages else []
                if not words:
                    continue
                if total + len(words) > PASS_WORDS or len(number) > MEMO:
                    flush()
                    total = 0
                learn(set(words))
                kept.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
                places.append(i)
                total += len(words)
            flush()
            best = [-1 if s is None else int(np.argmax(s)) for s in shares]
            yield pd.DataFrame({"lang": [m.languages[b] if b >= 0 else UNKNOWN for b in best],
                                "score": [float(min(1, s[b])) if b >= 0 else 0.0 for s, b in zip(shares, best)],
                                "shares": [[] if s is None else s for s in shares]})

    return run(text)
