"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """Fold 0 to ``folds - 1`` of a document, from the CRC-32 of its id written as text; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds,
                      F.lit(0))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front as long as ``df`` has a column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted


def bounded_sample(labelled: DataFrame, key: str, bound: int) -> DataFrame:
    """About ``bound`` rows at most, chosen by the hash of ``key``, so the same rows in every run."""
    n = labelled.count()
    if n <= bound:
        return labelled
    return labelled.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(n)) < bound)
