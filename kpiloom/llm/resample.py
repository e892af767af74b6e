"""Drawing the documents of a corpus that are most like a target collection.

Words (or runs of words) are hashed into buckets, and each bucket gets a gain: how
much more often it occurs in the target than in the corpus. A document's weight is
the mean gain of its features, looked up in one array. Weights plus Gumbel noise
from a hash of the document's id are scores whose highest ones are a weighted
sample without replacement, the same in every run.

The scores are ranked by a distributed radix sort. Each pass takes one digit of
the composite key, counts it per block of rows, turns the counts into the place at
which each block's rows with that digit begin, and sends every row to its place.
No row is compared with another one, and no task holds more than a block.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from ..session import durable

#: ASCII letters as lower case, digits and all bytes of other letters as they are, the rest as space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
#: Bits that one pass of the sort takes.
DIGIT = 11


def _features(text: bytes | None, buckets: int, longest: int) -> tuple[int, np.ndarray]:
    """Number of words and the bucket of every run of 1 to ``longest`` words."""
    words = (text or b"").translate(LETTERS).split()
    runs = [words if n == 1 else [b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] for n in range(1, longest + 1)]
    return len(words), np.concatenate([np.fromiter(map(zlib.crc32, r), np.int64, len(r)) for r in runs]) % buckets


def bucket_counts(text: DataFrame, buckets: int = 10_000, longest: int = 1) -> np.ndarray:
    """Features of all ``text`` rows in each bucket. Tasks count for themselves, so ``buckets`` numbers reach the driver."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for t in batch["text"]:
                total += np.bincount(_features(t, buckets, longest)[1], minlength=buckets)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": found, "n": total[found]})

    rows = text.select(F.col("text").cast("binary")).mapInPandas(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for r in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's share in the target over its share in the corpus, rounded down."""
    n = len(corpus)
    all_corpus, all_target = float(corpus.sum() + n), float(target.sum() + n)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def text_weight(text: Column, gains: np.ndarray, longest: int = 1) -> Column:
    """Struct (n_words, n_features, weight) of a text. Null texts and texts without words weigh 0."""
    @F.pandas_udf("n_words long, n_features long, weight long")
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            rows = []
            for t in texts:
                n, found = _features(t, len(gains), longest)
                rows.append((n, len(found), int(gains[found].sum()) // max(1, len(found))))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return run(text.cast("binary"))


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel variable, rounded down, from the hash of ``<seed>:<doc_id>``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / 4294967296.0)))


def radix_ranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with their ``rank`` from 1 in ascending order of the whole-number columns ``keys``, the first one leading.

    Null keys count as the smallest number. Rows equal in all keys follow each
    other in any order.
    """
    ends = rows.agg(F.count(F.lit(1)).alias("n"), *[f(k).alias(f"{f.__name__}_{k}") for k in keys for f in (F.min, F.max)]).first()
    digits = []
    for k in reversed(keys):
        low, high = (ends[f"{f}_{k}"] or 0 for f in ("min", "max"))
        key = F.coalesce(F.col(k), F.lit(low)).cast("long")
        # Numbers from 0 on. Where the range is too wide for that, turning the sign bit over sorts negative numbers first.
        key = key - F.lit(low) if high - low < 1 << 63 else key.bitwiseXOR(F.lit(-1 << 63))
        digits += [F.shiftrightunsigned(key, shift).bitwiseAND(F.lit((1 << DIGIT) - 1)) for shift in range(0, (high - low).bit_length(), DIGIT)]
    block = 1 + ends.n // (2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = durable(rows.select("*", F.spark_partition_id().cast("long").alias("_block"), F.monotonically_increasing_id().alias("_place")))
    for digit in digits or [F.lit(0)]:
        placed = durable(_counting_pass(placed.withColumn("_digit", digit), block))
    return placed.select(*rows.columns, (F.col("_place") + 1).alias("rank"))


def _counting_pass(rows: DataFrame, block: int) -> DataFrame:
    """``rows`` with their place by ``_digit``, rows of the same digit in the order they had, dealt anew into blocks."""
    counts = rows.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("n"))
    # One row for each value of a digit.
    digits = counts.groupBy("_digit").agg(F.sum("n").alias("n")).select("_digit", _before(Window.orderBy("_digit")).alias("first"))
    blocks = counts.select("_digit", "_block", _before(Window.partitionBy("_digit").orderBy("_block")).alias("before"))
    inside = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("_place"))
    place = F.col("first") + F.col("before") + F.col("nth") - 1
    sent = rows.withColumn("nth", inside).join(blocks.join(digits, "_digit"), ["_digit", "_block"]).withColumn("_place", place)
    return sent.withColumn("_block", F.floor(F.col("_place") / block)).drop("_digit", "nth", "first", "before")


def _before(order: WindowSpec) -> Column:
    """Sum of ``n`` over the rows before each row."""
    return F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000,
             longest: int = 1, seed: int = 2024) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) of every document.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred
    are drawn, rounded down: those with the highest scores, ties to the smaller
    doc_id. ``rank`` is null for all others. Repeated rows are scored and drawn one
    by one; a null text has no words, and a null doc_id comes first among equals.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    weighed = docs.select("doc_id", text_weight(F.col("text"), gains, longest).alias("w")).select("doc_id", "w.*")
    scored = durable(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)))
    long_enough = scored.where(F.col("n_words") >= least_words)
    drawn = percent * long_enough.count() // 100
    ranked = radix_ranked(long_enough.withColumn("_low", -F.col("score")), ["_low", "doc_id"]).drop("_low")
    short = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(short)
