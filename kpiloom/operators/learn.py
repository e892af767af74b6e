"""Learned page scores: which pages hold usable tables, and which topics a page covers.

The table detector is a gradient-boosted tree model over layout features of
the page text (lines split by wide gaps, numeric rows, digit share), trained
with Spark ML without the documents of a fixed 20% hash split (by pdf_path).

The topic classifier is one logistic regression per topic over hashed word
counts, layout features and keyword hits. Documents with labels are dealt into
five groups, and each group is scored by models that saw the labels of the other
groups only. The models of all topics and groups are fitted together: a round
passes over the labelled pages once, in parallel, and only sums leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from ..functions.arrays import explode_rows, where_computed
from ..functions.numbers import numbered
from ..session import durable
from . import discovery as D
from . import structure as S

HOLDOUT_BUCKETS = 5
#: Groups of labelled documents, each scored without its own labels.
TOPIC_GROUPS = 5
TOPIC_WORDS = 1 << 12
TOPIC_ROUNDS = 50
TOPIC_SHRINKAGE = 0.01
PAGES_PER_BLOCK = 1024


def held_out(pdf_path) -> F.Column:
    """True for documents in the fixed 20% evaluation split."""
    return F.pmod(F.xxhash64(pdf_path), F.lit(HOLDOUT_BUCKETS)) == 0


def page_features(pages: DataFrame) -> DataFrame:
    """Distinct non-empty pages with layout features computed from their text."""
    p = S.distinct_pages(pages)
    p = p.withColumn("_lines", F.split(F.col("text"), T.LINE_BREAKS))
    lines = F.col("_lines")
    gap = T.WS + "{2,}"
    wide = F.size(F.filter(lines, lambda ln: ln.rlike(gap + "\\S")))
    multi = F.size(F.filter(lines, lambda ln: ln.rlike("\\S" + gap + "\\S.*\\S" + gap + "\\S")))
    numeric = F.size(F.filter(lines, lambda ln: ln.rlike("[0-9]" + gap + "[-+(\\u2212]?[0-9]")))
    digits = F.length(F.regexp_replace(F.col("text"), "[^0-9]", ""))
    numbers = F.size(F.regexp_extract_all(F.col("text"), F.lit("[0-9][0-9.,]*"), 0))
    n_chars = F.greatest(F.length("text"), F.lit(1))
    n_lines = F.greatest(F.size(lines), F.lit(1))
    return p.select(
        "pdf_path", "page", "text",
        F.log1p(F.size(lines).cast("double")).alias("f_lines"),
        F.log1p(wide.cast("double")).alias("f_wide"),
        (wide / n_lines).alias("f_wide_share"),
        F.log1p(multi.cast("double")).alias("f_multi"),
        (multi / n_lines).alias("f_multi_share"),
        F.log1p(numeric.cast("double")).alias("f_numeric_rows"),
        (numeric / n_lines).alias("f_numeric_share"),
        (digits / n_chars).alias("f_digits"),
        F.log1p(numbers.cast("double")).alias("f_numbers"),
        F.log1p(n_chars.cast("double")).alias("f_chars"),
    )


LAYOUT = ["f_lines", "f_wide", "f_wide_share", "f_multi", "f_multi_share", "f_numeric_rows", "f_numeric_share",
          "f_digits", "f_numbers", "f_chars"]


def table_page_detector(page_texts: DataFrame, grids: DataFrame) -> DataFrame:
    """Score in [0, 1] per non-empty page that a detector would find a usable table there."""
    feats = page_features(page_texts)
    parsed = S.parsed_grids(grids.join(feats.select("pdf_path", "page"), ["pdf_path", "page"], "left_semi"))
    usable = where_computed(parsed, F.col("body_rows") >= 1).select("pdf_path", "page").distinct().withColumn(
        "label", F.lit(1.0))
    data = feats.join(usable, ["pdf_path", "page"], "left").withColumn("label", F.coalesce("label", F.lit(0.0)))
    data = durable(VectorAssembler(inputCols=LAYOUT, outputCol="_features").transform(data).drop("text"))
    trees = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=60, maxDepth=4, seed=7)
    model = trees.fit(data.where(~held_out(F.col("pdf_path"))))
    scored = model.transform(data)
    return scored.select("pdf_path", "page", vector_to_array("probability")[1].alias("score"))


def _topic_hits(hits: F.Column, name: str) -> F.Column:
    """Distinct keywords of topic ``name`` found on the page (0 when none)."""
    def same(h):
        return h["table_name"] == F.lit(name)

    return F.aggregate(F.filter(hits, same), F.lit(0), lambda acc, h: acc + h["n_keywords"])


def _matrix(pages: pd.DataFrame) -> np.ndarray:
    """One row per page: how often each word bucket occurs, then the page's other numbers."""
    rows = np.repeat(np.arange(len(pages)), pages["words"].map(len))
    cells = rows * TOPIC_WORDS + np.concatenate(list(pages["words"])).astype(np.int64)
    counts = np.bincount(cells, minlength=len(pages) * TOPIC_WORDS).reshape(len(pages), TOPIC_WORDS)
    return np.hstack([counts, np.stack(list(pages["numbers"]))]).astype(np.float32)


def _total(pages: DataFrame, part: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over blocks of pages. Each task adds up its own blocks first."""
    def within(frames):
        total = None
        for f in frames:
            for i in range(0, len(f), PAGES_PER_BLOCK):
                found = part(f.iloc[i:i + PAGES_PER_BLOCK])
                total = found if total is None else total + found
        if total is not None:
            yield pd.DataFrame({"shape": [list(total.shape)], "total": [total.astype(np.float32).tobytes()]})

    def across(frames):
        total = None
        for f in frames:
            for shape, data in zip(f["shape"], f["total"]):
                found = np.frombuffer(data, np.float32).reshape(shape)
                total = found if total is None else total + found
        if total is not None:
            yield pd.DataFrame({"shape": [list(total.shape)], "total": [total.tobytes()]})

    schema = "shape array<int>, total binary"
    row, = pages.mapInPandas(within, schema).repartition(1).mapInPandas(across, schema).collect()
    return np.frombuffer(row["total"], np.float32).reshape(row["shape"])


def fit_topics(labelled: DataFrame, n_topics: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and offsets of one logistic regression per group and topic, from at least one labelled page.

    ``labelled`` has words, numbers, topics (1.0 or 0.0 each) and group. Model ``g`` learns from all groups but
    ``g``, and the last one from all. They are fitted by accelerated gradient steps over standardized features.
    """
    groups = np.arange(TOPIC_GROUPS + 1)

    def learns(pages: pd.DataFrame) -> np.ndarray:
        return (pages["group"].to_numpy()[:, None] != groups).astype(np.float32)

    def moments(pages: pd.DataFrame) -> np.ndarray:
        x = _matrix(pages)
        return np.stack([x.sum(0), (x * x).sum(0)])

    def counts(pages: pd.DataFrame) -> np.ndarray:
        return learns(pages).T @ np.hstack([np.ones((len(pages), 1)), np.stack(list(pages["topics"]))])

    seen = _total(labelled, counts)
    n, n_all = np.maximum(seen[:, :1], 1), seen[-1, 0]
    mean, square = _total(labelled, moments) / n_all
    scale = np.sqrt(np.maximum(square - mean * mean, 0))
    scale = np.where(scale > 1e-4, scale, np.inf).astype(np.float32)

    def standard(pages: pd.DataFrame) -> np.ndarray:
        return (_matrix(pages) - mean) / scale

    # The largest curvature bounds the step.
    direction, curvature = np.ones(len(mean), np.float32), 1.0
    for _ in range(6):
        def curved(pages: pd.DataFrame, direction=direction) -> np.ndarray:
            x = standard(pages)
            return x.T @ (x @ direction)

        direction = _total(labelled, curved) / n_all
        curvature = max(float(np.linalg.norm(direction)), 1.0)
        direction = direction / curvature
    step = 2 / curvature

    weights = np.zeros((len(mean) + 1, len(groups), n_topics), np.float32)
    weights[-1] = np.log((seen[:, 1:] + 0.5) / (n - seen[:, 1:] + 0.5))
    shrinkage = np.full((len(weights), 1, 1), TOPIC_SHRINKAGE, np.float32)
    shrinkage[-1] = 0
    ahead, pace = weights, 1.0
    for _ in range(TOPIC_ROUNDS):
        def slope(pages: pd.DataFrame, ahead=ahead) -> np.ndarray:
            x = np.hstack([standard(pages), np.ones((len(pages), 1), np.float32)])
            guess = 1 / (1 + np.exp(-(x @ ahead.reshape(len(ahead), -1)).reshape(len(pages), *ahead.shape[1:])))
            miss = (guess - np.stack(list(pages["topics"]))[:, None, :]) * learns(pages)[:, :, None]
            return (x.T @ miss.reshape(len(pages), -1).astype(np.float32)).reshape(ahead.shape)

        moved = ahead - step * (_total(labelled, slope) / n + shrinkage * ahead)
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = (moved + (pace - 1) / next_pace * (moved - weights)).astype(np.float32)
        weights, pace = moved, next_pace
    plain = weights[:-1] / scale[:, None, None]
    return plain.astype(np.float32), weights[-1] - np.tensordot(mean, plain, 1)


def page_topic_classifier(page_texts: DataFrame, topics: DataFrame, work: DataFrame) -> DataFrame:
    """Score in [0, 1] per non-empty page and topic, learned from manifest-labelled pages.

    Every labelled document is scored by models that saw no label of its group. Without labels, all scores are 0.
    """
    rows = D.topic_rows(topics)
    names = [r["table_name"] for r in rows]
    pages = D.with_lower(page_features(page_texts)).withColumn("_hits", D.page_tags(F.col("_low"), D.topics_literal(rows)))
    words = F.filter(F.split("_low", "[^\\p{L}\\p{N}]+"), lambda w: w != "")
    hits = [F.log1p(F.coalesce(_topic_hits(F.col("_hits"), name), F.lit(0)).cast("double")) for name in names]
    labels = work.where(F.col("page").isNotNull()).groupBy("pdf_path", "page").agg(F.collect_set("table_name").alias("labels"))
    groups = numbered(labels.select("pdf_path").distinct(), "_n", 0, ["pdf_path"]).select(
        "pdf_path", (F.col("_n") % TOPIC_GROUPS).cast("int").alias("group"))
    data = pages.select(
        "pdf_path", "page", F.transform(words, lambda w: F.pmod(F.hash(w), F.lit(TOPIC_WORDS))).alias("words"),
        F.array(*[F.col(c).cast("float") for c in LAYOUT], *[h.cast("float") for h in hits]).alias("numbers"))
    data = durable(data.join(labels, ["pdf_path", "page"], "left").join(groups, "pdf_path", "left").withColumn(
        "group", F.coalesce("group", F.lit(TOPIC_GROUPS))))
    marks = F.array(*[F.array_contains("labels", name).cast("float") for name in names])
    labelled = durable(data.where(F.col("labels").isNotNull()).select("words", "numbers", marks.alias("topics"), "group"))
    if not names or labelled.isEmpty():
        return data.select("pdf_path", "page", F.explode(F.array(*map(F.lit, names)).cast("array<string>")).alias("table_name"), F.lit(0.0).alias("score"))
    weights, offsets = fit_topics(labelled, len(names))

    def scored(frames):
        for f in frames:
            for i in range(0, len(f), PAGES_PER_BLOCK):
                block = f.iloc[i:i + PAGES_PER_BLOCK]
                own = block["group"].to_numpy()
                sums = (_matrix(block) @ weights.reshape(len(weights), -1)).reshape(len(block), *offsets.shape) + offsets
                scores = 1 / (1 + np.exp(-sums[np.arange(len(block)), own].astype(np.float64)))
                yield block[["pdf_path", "page"]].assign(scores=list(scores))

    found = data.select("pdf_path", "page", "words", "numbers", "group").mapInPandas(scored, "pdf_path string, page int, scores array<double>")
    named = F.arrays_zip(F.array(*map(F.lit, names)).alias("table_name"), F.col("scores").alias("score"))
    return explode_rows(found, ["pdf_path", "page"], named, "t").select("pdf_path", "page", F.col("t.table_name").alias("table_name"), F.col("t.score").alias("score"))
