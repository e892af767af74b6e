"""Writing run outputs.

Every writer overwrites its own folder through Spark's file committer, so an
output is either complete (with a ``_SUCCESS`` marker) or absent. The version
1 commit algorithm is used so that task files only reach the final folder at
job commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import join_path, modified_at

COMMIT_V1 = {"mapreduce.fileoutputcommitter.algorithm.version": "1"}


def _writer(df: DataFrame, mode: str = "overwrite"):
    w = df.write.mode(mode)
    for k, v in COMMIT_V1.items():
        w = w.option(k, v)
    return w


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = _writer(df)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """CSV with a header; an empty frame still gives a header-only file."""
    w = _writer(df).option("header", True).option("escape", '"').option("emptyValue", "")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def write_json(df: DataFrame, path: str) -> None:
    _writer(df).json(path)


def is_complete(spark: SparkSession, path: str, since: int = 0) -> bool:
    """True when ``path`` holds a Spark output committed at ``since`` (milliseconds) or later."""
    at = modified_at(spark, join_path(path, "_SUCCESS"))
    return at is not None and at >= since


def kpi_sink(df: DataFrame, path: str) -> None:
    """Overwrite the ten-column KPI dataset (CSV, header, lineage order)."""
    write_csv(df, path)


def raw_table_sink(raw: DataFrame, path: str) -> None:
    """Overwrite the raw tables: one dataset partitioned by Year and Table_Name."""
    write_parquet(raw, path, ["Year", "Table_Name"])


def manifest_sink(entries: DataFrame, path: str) -> None:
    """Save an extended manifest (never over the input manifest)."""
    write_csv(entries.orderBy("entry_id"), path)
