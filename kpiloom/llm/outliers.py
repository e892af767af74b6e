"""Documents whose text statistics are unlike their language and source.

Each text has a vector of statistics. For each language and source, robust
estimates of their centre and covariance come from the part of the documents
whose covariance has the smallest determinant. The search begins at the medians
and, a second time, at the means: the closest part of the documents is taken,
estimates are made from it, and the closest part by these estimates is taken
again. Of the two results the one with the smaller determinant counts. Documents
far from the centre by Mahalanobis distance are rejected. Junk therefore neither
moves the centre nor widens the spread by which it is judged.

The fewer documents a source has in a language, the more the estimates of the whole
language count for it, and likewise those of all documents for a small language.
One more document never switches from one to the other.

Everything is DataFrame expressions. Texts are read once; the rounds work on a
few numbers for each document, summed by group before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import durable

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Statistics and the smallest standard deviation that each is judged by.
FEATURES = {"size": 0.5, "word_length": 0.5, "symbols": 0.03, "repeated_lines": 0.05, "repeated_words": 0.08}
#: Part of a group taken as its core, rounds of estimates, and documents at which a group's own estimates count half.
CORE, ROUNDS, HALF_DOCS = 0.75, 4, 20
#: Parts that every group is dealt into where documents meet its estimates, so that a large group isn't one task's work.
DEALS = 64
#: Median and 99.99 % point of the chi-square distribution with five degrees of freedom.
CHI_MEDIAN, CHI_FAR = 4.351, 25.745


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of whole texts; null is empty.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words inside any run of three words that the text has
    more than once.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.ltrim(F.translate(x, "\t\x0b\x0c\r", "    ")) != "")
    d = docs.select("doc_id", "lang", "source", F.filter(F.split(text, SPACES), lambda w: w != "").alias("words"),
                    (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                    F.char_length(F.regexp_replace(text, SPACES, "")).cast("long").alias("word_chars"), lines.alias("lines"))
    runs = F.when(F.size("words") >= 3, F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(
        F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))))
    d = d.select("doc_id", "lang", "source", "n_symbols", "word_chars", F.size("words").cast("long").alias("n_words"),
                 (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), runs.alias("runs"))
    placed = F.when(F.size(F.array_distinct("runs")) < F.size("runs"),
                    F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    d = d.withColumn("placed", placed)
    # Equal runs are neighbours now; keep the places of those that have one.
    twice = F.sort_array(F.transform(F.filter("placed", lambda x, j: F.get("placed", j - 1)["h"].eqNullSafe(x["h"])
                                              | F.get("placed", j + 1)["h"].eqNullSafe(x["h"])), lambda x: x["i"]))
    d = d.withColumn("twice", twice)
    words = F.aggregate(F.transform("twice", lambda p, j: F.least(F.lit(3), F.coalesce(F.get("twice", j + 1) - p, F.lit(3)))),
                        F.lit(0), lambda a, x: a + x)
    return d.select("doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    F.coalesce(words, F.lit(0)).cast("long").alias("n_repeat_words"))


def _features(stats: DataFrame) -> DataFrame:
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return stats.withColumns({
        "size": F.log1p("n_words"), "word_length": F.col("word_chars") / words, "symbols": F.col("n_symbols") / chars,
        "repeated_lines": F.log1p("n_dup_lines") / F.log1p(words), "repeated_words": F.col("n_repeat_words") / words})


def _pairs(n: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(n) for j in range(i + 1)]


def _moments(core: DataFrame, names: list[str]) -> DataFrame:
    """Centre (m0, m1, ...) and covariance (c00, c10, ...) of each pool."""
    return core.groupBy("pool").agg(*[F.avg(x).alias(f"m{i}") for i, x in enumerate(names)],
                                    *[F.covar_pop(names[i], names[j]).alias(f"c{i}{j}") for i, j in _pairs(len(names))])


def _with_factor(g: DataFrame, floors: list[float]) -> DataFrame:
    """``g`` with the Cholesky factor (l00, l10, ...) of its covariances, widened by the smallest standard deviations."""
    for i, j in _pairs(len(floors)):
        rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        g = g.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + floors[i] ** 2) if i == j else rest / F.col(f"l{j}{j}"))
    return g


def _distance(names: list[str]) -> list[tuple[str, Column]]:
    """Steps that end in the squared Mahalanobis distance ``z``, by forward substitution."""
    steps = []
    for i, x in enumerate(names):
        rest = F.col(x) - F.col(f"m{i}") - sum((F.col(f"l{i}{k}") * F.col(f"z{k}") for k in range(i)), F.lit(0.0))
        steps.append((f"z{i}", rest / F.col(f"l{i}{i}")))
    return [*steps, ("z", sum((F.col(f"z{i}") ** 2 for i in range(len(names))), F.lit(0.0)))]


def _pool(width: int | Column, lang: Column | None = None, source: Column | None = None) -> Column:
    """A group: a language and source (width 0), a language (1) or all documents (2). Null is a value like others."""
    none = F.lit(None)
    return F.struct(F.lit(width).alias("width"), (none if lang is None else lang).cast("string").alias("lang"),
                    (none if source is None else source).cast("string").alias("source"))


def _meet(rows: DataFrame, pools: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` (pool, deal, ...) with the columns of their pool."""
    return rows.join(pools.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1)))), ["pool", "deal"], how)


def _core_estimates(known: DataFrame, names: list[str], floors: list[float]) -> DataFrame:
    """For each pool of ``known``: n_docs, centre and covariance of its core, and ``half``, the median squared distance."""
    known = known.withColumn("pool", F.explode(F.array(*[F.struct("pool", F.lit(s).alias("start")) for s in (0, 1)])))
    begin = known.groupBy("pool").agg(F.count(F.lit(1)).alias("n_docs"), *[c for i, x in enumerate(names) for c in (
        F.percentile_approx(x, 0.5, 1000).alias(f"median{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_pop(x).alias(f"wide{i}"))])
    median = F.col("pool.start") == 0
    begin = durable(begin.select("pool", "n_docs", *[c for i, floor in enumerate(floors) for c in (
        F.when(median, F.col(f"median{i}")).otherwise(F.col(f"mean{i}")).alias(f"m{i}"),
        F.when(median, floor).otherwise(F.greatest(F.col(f"wide{i}"), F.lit(floor))).alias(f"s{i}"))]))
    near = _meet(known, begin).withColumn("z", sum((((F.col(x) - F.col(f"m{i}")) / F.col(f"s{i}")) ** 2 for i, x in enumerate(names)), F.lit(0.0)))
    for _ in range(ROUNDS):
        edge = durable(near.groupBy("pool").agg(F.percentile_approx("z", CORE, 1000).alias("edge")))
        core = _meet(near.select("pool", "deal", "z", *names), edge).where(F.col("z") <= F.col("edge"))
        estimates = durable(_with_factor(_moments(core, names), floors))
        near = _meet(known, estimates)
        for name, step in _distance(names):
            near = near.withColumn(name, step)
    half = near.groupBy("pool").agg(F.percentile_approx("z", 0.5, 1000).alias("half"))
    found = estimates.join(half, "pool").join(begin.select("pool", "n_docs"), "pool")
    size = sum((F.log(f"l{i}{i}") for i in range(len(names))), F.lit(0.0))
    kept = ["n_docs", "half", *[f"m{i}" for i in range(len(names))], *[f"c{i}{j}" for i, j in _pairs(len(names))]]
    best = found.groupBy("pool.pool").agg(F.min_by(F.struct(*kept), F.struct(size, "pool.start")).alias("best"))
    return durable(best.select("pool", "best.*"))


def _blended(narrow: DataFrame, wide: DataFrame, wider: Column) -> DataFrame:
    """Estimates of ``narrow`` pools mixed with those of the pool ``wider`` around each; own ones count more the more documents there are."""
    own = F.col("n_docs") / (F.col("n_docs") + HALF_DOCS)
    mixed = [c for c in narrow.columns if c not in ("pool", "n_docs")]
    around = wide.select(F.col("pool").alias("_wider"), *[F.col(c).alias(f"_{c}") for c in mixed])
    return narrow.withColumn("_in", wider).join(around, F.col("_in") == F.col("_wider")).select(
        "pool", "n_docs", *[(own * F.col(c) + (1 - own) * F.col(f"_{c}")).alias(c) for c in mixed])


def judge_by_group(stats: DataFrame, features: dict[str, float] = FEATURES, far: float = CHI_FAR) -> DataFrame:
    """``stats`` (see ``text_statistics``) with ``distance`` and ``outlier``.

    Where a group's median squared distance is above its expected value, all its
    distances are scaled down to that value. They are never scaled up: in uniform
    groups the smallest standard deviations are wider than the real spread, and
    small differences there are no reason to reject a text. Every document with words
    is judged. Documents without words get no distance and are no outliers.
    """
    names, floors = list(features), list(features.values())
    lang, source = F.col("lang"), F.col("source")
    rows = durable(_features(stats).withColumn("deal", (F.monotonically_increasing_id() % DEALS).cast("int")))
    pools = F.array(_pool(0, lang, source), _pool(1, lang), _pool(2))
    known = rows.where(F.col("n_words") > 0).select(F.explode(pools).alias("pool"), "deal", *names)
    found = _core_estimates(known, names, floors)
    sources, languages, everything = (found.where(F.col("pool.width") == i) for i in range(3))
    wider = F.col("pool.width") + 1
    languages = _blended(languages, everything, _pool(wider))
    sources = durable(_with_factor(_blended(sources, languages, _pool(wider, F.col("pool.lang"))), floors))
    judged = _meet(rows.withColumn("pool", _pool(0, lang, source)), sources, "left")
    for name, step in _distance(names):
        judged = judged.withColumn(name, step)
    distance = F.when(F.col("n_words") > 0, F.col("z") * F.least(F.lit(1.0), CHI_MEDIAN / F.greatest(F.col("half"), F.lit(1e-9))))
    return judged.withColumn("distance", distance).select(
        *stats.columns, "distance", F.coalesce(F.col("distance") > far, F.lit(False)).alias("outlier"))
