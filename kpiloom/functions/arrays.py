"""Helpers for exploding computed arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_rows(df: DataFrame, cols: list, array_col, alias: str) -> DataFrame:
    """Explode a computed array, one row per non-null element.

    ``explode_outer`` plus a null filter on the element is used on purpose:
    a plain ``explode`` makes the optimizer infer a ``size(array) > 0`` filter
    and push it below the projections that build the array, so the whole
    expression would be inlined into a predicate and evaluated twice.
    """
    return df.select(*cols, F.explode_outer(array_col).alias(alias)).where(F.col(alias).isNotNull())


def posexplode_rows(df: DataFrame, cols: list, array_col, pos: str, alias: str) -> DataFrame:
    """Like :func:`explode_rows`, keeping the 0-based position as ``pos`` (int)."""
    out = df.select(*cols, F.posexplode_outer(array_col).alias(pos, alias)).where(F.col(alias).isNotNull())
    return out.withColumn(pos, F.col(pos).cast("int"))


def where_computed(df: DataFrame, cond) -> DataFrame:
    """Filter on a condition over computed columns without letting it be pushed down.

    Predicate pushdown would move a filter on, say, a table's body row count
    below the projections that compute it, substituting the full expression
    (the whole table parser) into the predicate and evaluating it twice. The
    condition is evaluated once in a generator instead, and the filter tests
    the generator's output, which cannot move below it.
    """
    keep = F.explode_outer(F.when(cond, F.array(F.lit(True)))).alias("_keep")
    return df.select("*", keep).where(F.col("_keep")).drop("_keep")
