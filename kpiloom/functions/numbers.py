"""Numbering the rows of a table without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import durable


def numbered(rows: DataFrame, name: str, first: int, order: list[str]) -> DataFrame:
    """``rows`` with the numbers ``first``, ``first + 1``, ... in the given order as column ``name``.

    The rows are sorted over range partitions, and each partition's numbers start
    where the one before it ends, so they don't depend on the partitions.
    """
    placed = durable(rows.orderBy(*order).select("*", F.monotonically_increasing_id().alias("_place")))
    part = F.shiftright("_place", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return placed.withColumn("_part", part).join(sizes.select("_part", before.alias("_before")), "_part").withColumn(
        name, F.lit(first) + F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))).drop("_place", "_part", "_before")
