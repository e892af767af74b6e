"""Reference SQL (DuckDB dialect) stating what some jobs return, over the corpus tables as views.

Tests run these statements with DuckDB and compare the results with the Spark
jobs of the same name.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this package."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


NAMES = (
)
