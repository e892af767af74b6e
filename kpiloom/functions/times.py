"""Expressions over timestamps without a time zone that don't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lag_seconds(later: str, earlier: str) -> Column:
    """Seconds from ``earlier`` to ``later``, to the microsecond."""
    return (F.col(later) - F.col(earlier)).cast("interval second").cast("decimal(20,6)")


def hour_of(column: str) -> Column:
    """The timestamp cut to its hour."""
    c = F.col(column)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.day(c), F.hour(c), F.lit(0), F.lit(0))
