"""Reading the corpus tables.

A corpus folder holds one Parquet dataset per table: the extraction manifest,
the topic list, the file catalogue, backfill targets, rendered page text,
detector grids and detector failures. Readers select only the columns a job
needs, so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ..session import join_path

#: Stored name of each table of a corpus.
ATTRIBUTES = {
    "manifest": "report_manifest",
    "topics": "report_topics",
    "files": "report_files",
    "targets": "report_targets",
    "page_texts": "page_texts",
    "grids": "table_grids",
    "failures": "extract_failures",
}
TABLES = tuple(ATTRIBUTES.values())


def table_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one corpus table from ``root``."""
    return spark.read.parquet(table_path(root, name))


@dataclass
class Corpus:
    """The raw tables of one corpus, each a lazily read DataFrame.

    ``stored`` names the path of every table that is used just as it is stored.
    """

    manifest: DataFrame
    topics: DataFrame
    files: DataFrame
    targets: DataFrame
    page_texts: DataFrame
    grids: DataFrame
    failures: DataFrame
    stored: dict[str, str] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Corpus":
        return cls(**{k: read_table(spark, root, name) for k, name in ATTRIBUTES.items()},
                   stored={k: table_path(root, name) for k, name in ATTRIBUTES.items()})

    def replace(self, **tables: DataFrame) -> "Corpus":
        """This corpus with other tables in place of some."""
        return Corpus(**{**{k: getattr(self, k) for k in ATTRIBUTES}, **tables},
                      stored={k: path for k, path in self.stored.items() if k not in tables})

    def contents(self, name: str) -> DataFrame:
        """Rows that change whenever the contents of table ``name`` do.

        For a stored table these are its files' names, sizes and times, which need
        no column to be read; for any other they are the table's own rows.
        """
        table = getattr(self, name)
        if name not in self.stored:
            return table
        return table.sparkSession.read.parquet(self.stored[name]).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
