"""Loading the KPI facts as a star: one fact table and three dimensions under lasting keys.

Each load is a folder of its own below the mart's, ``load=<n>``, with the tables
``document``, ``topic``, ``measure`` and, written last, ``facts``. The load with the
highest number that has its facts is the current one, so readers see all tables
change at once and a stopped load changes nothing. ``keys`` keeps the key of every
combination that any load has met, so a KPI that vanishes and returns has its old key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import numbered
from ..session import child_names, join_path
from ..sources.sinks import is_complete, write_parquet

DIMENSIONS = {
    "document": ["pdf_path"],
    "topic": ["Table_Name", "Pillar", "Category"],
    "measure": ["KPI", "Unit", "Scope_Boundary"],
}
MEASURED = ["Year", "value_num", "value_text", "Notes", "Source_Page"]
MART_COLUMNS = [*(f"{name}_key" for name in DIMENSIONS), "Year", "Pillar", "Category", "KPI", "Unit", "value_num", "value_text",
                "Scope_Boundary", "Notes", "Source_Page", "Table_Name", "pdf_path"]


def current_load(spark: SparkSession, mart: str) -> int | None:
    """Number of the latest whole load below ``mart``."""
    found = [int(n[5:]) for n in child_names(spark, mart) if n.startswith("load=") and n[5:].isdigit()]
    return max((n for n in found if is_complete(spark, join_path(mart, f"load={n}", "facts"))), default=None)


def _same(a: DataFrame, b: DataFrame, columns: list[str]) -> Column:
    return reduce(Column.__and__, [a[c].eqNullSafe(b[c]) for c in columns])


def load_kpi_mart(facts: DataFrame, mart: str) -> DataFrame:
    """Load ``facts`` in place of those loaded before, and return them joined to their dimensions."""
    spark = facts.sparkSession
    last = current_load(spark, mart)
    load = join_path(mart, f"load={0 if last is None else last + 1}")
    keyed = facts
    for name, columns in DIMENSIONS.items():
        key, met = f"{name}_key", facts.select(*columns).distinct()
        known = spark.read.parquet(join_path(mart, f"load={last}", "keys", name)) if last is not None else None
        new = met if known is None else met.join(known, _same(met, known, columns), "left_anti")
        top = None if known is None else known.agg(F.max(key)).first()[0]
        given = numbered(new, key, 1 if top is None else top + 1, columns).select(key, *columns)
        write_parquet(given if known is None else known.unionByName(given), join_path(load, "keys", name))
        keys = spark.read.parquet(join_path(load, "keys", name))
        write_parquet(keys.join(met, _same(keys, met, columns), "left_semi"), join_path(load, name))
        dimension = spark.read.parquet(join_path(load, name))
        keyed = keyed.join(dimension, _same(keyed, dimension, columns)).select(*[keyed[c] for c in keyed.columns], dimension[key])
    write_parquet(keyed.select(*(f"{name}_key" for name in DIMENSIONS), *MEASURED), join_path(load, "facts"))
    return read_kpi_mart(spark, mart)


def read_kpi_mart(spark: SparkSession, mart: str) -> DataFrame:
    """The current load's facts with all columns of their dimensions."""
    load = join_path(mart, f"load={current_load(spark, mart)}")
    rows = spark.read.parquet(join_path(load, "facts"))
    for name in DIMENSIONS:
        rows = rows.join(spark.read.parquet(join_path(load, name)), f"{name}_key")
    return rows.select(*MART_COLUMNS)
