"""Comparing figures across reports: common units, yearly series and peer rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as T
from .analytics import exact_medians

#: Base units with the factor of each unit that is converted to them.
BASE_UNITS = {
    "t": {"kg": 0.001, "t": 1.0, "kt": 1000.0, "Mt": 1_000_000.0},
    "t CO2e": {"kg CO2e": 0.001, "t CO2e": 1.0, "kt CO2e": 1000.0, "Mt CO2e": 1_000_000.0},
    "MWh": {"kWh": 0.001, "MWh": 1.0, "GWh": 1000.0, "TWh": 1_000_000.0, "GJ": 1 / 3.6, "TJ": 1000 / 3.6},
}
YEAR = "(?:19|20)[0-9]{2}"
LINEAGE = ["entry_id", "block_idx", "table_idx", "row_idx", "col_idx"]
SERIES = ["reporter", "KPI", "unit", "boundary"]


def _pieces(unit: Column) -> Column:
    return F.split(F.coalesce(unit, F.lit("")), "; ")


def convert_units(rows: DataFrame, unit: str, value: str) -> DataFrame:
    """``rows`` with base_unit, base_value and status: 'converted', 'kept', or 'conflict' for more than one unit.

    Remarks inside a unit ('restated', market-based and location-based) are no units.
    """
    def is_unit(piece: Column) -> Column:
        low = F.lower(piece)
        remark = low.contains("based") & (low.contains("market") | low.contains("location"))
        return (piece != "") & (piece != "restated") & ~remark

    left = F.filter(_pieces(F.col(unit)), is_unit)
    only = F.coalesce(F.get(left, F.lit(0)), F.lit(""))
    base, factor = F.lit(None).cast("string"), F.lit(None).cast("double")
    for name, units in BASE_UNITS.items():
        for u, by in units.items():
            base, factor = F.when(only == u, F.lit(name)).otherwise(base), F.when(only == u, F.lit(by)).otherwise(factor)
    several = F.size(left) > 1
    return rows.withColumns({
        "base_unit": F.when(~several, F.coalesce(base, only)),
        "base_value": F.when(~several, F.col(value) * F.coalesce(factor, F.lit(1.0))),
        "status": F.when(several, "conflict").when(base.isNotNull(), "converted").otherwise("kept")})


def unit_conversion(facts: DataFrame) -> DataFrame:
    """Every numeric fact with its value in the base unit of its quantity."""
    return convert_units(facts.where(F.col("value_num").isNotNull()), "Unit", "value_num").select(
        "pdf_path", "Year", "Table_Name", "Source_Page", "KPI", "Scope_Boundary", "Unit", "value_num", "base_unit", "base_value", "status")


def kpi_time_series(facts: DataFrame) -> DataFrame:
    """Yearly values of each reporter's KPIs, from the latest report that has them.

    A reporter is the first two parts of the document path. A year in the scope
    names the figure's year; else it is the report's. ``first_value`` comes from the
    earliest report, and ``change`` compares with the series' value of the year before.
    """
    scope, year = F.coalesce("Scope_Boundary", F.lit("")), T.strip_ws(F.col("Year"))
    named = F.regexp_extract(scope, f"^(?:FY)?({YEAR})$", 1)
    d = facts.where(F.col("value_num").isNotNull() & year.rlike(f"^{YEAR}$")).select(
        F.substring_index("pdf_path", "/", 2).alias("reporter"), "KPI",
        F.array_join(F.filter(_pieces(F.col("Unit")), lambda p: p != "restated"), "; ").alias("unit"),
        F.when(named != "", "").otherwise(scope).alias("boundary"),
        F.when(named != "", named).otherwise(year).cast("int").alias("figure_year"),
        year.cast("int").alias("reported"), "value_num", *LINEAGE)
    s = d.groupBy(*SERIES, "figure_year").agg(
        F.min_by("value_num", F.struct(-F.col("reported"), *LINEAGE)).alias("value"),
        F.min_by("value_num", F.struct("reported", *LINEAGE)).alias("first_value"))
    before = Window.partitionBy(*SERIES).orderBy("figure_year")
    change = F.when(F.lag("figure_year").over(before) == F.col("figure_year") - 1, F.col("value") - F.lag("value").over(before))
    return s.select(*SERIES, "figure_year", "value", "first_value", (F.col("value") != F.col("first_value")).alias("restated"),
                    change.alias("change"))


def peer_benchmark(series: DataFrame) -> DataFrame:
    """Rank of each reporter among all that report a KPI for a year, in base units. ``series`` is a ``kpi_time_series``."""
    group = ["kpi", "boundary", "base_unit", "figure_year"]
    rows = convert_units(series, "unit", "value").where(F.col("status") != "conflict")
    one = rows.groupBy(F.lower("KPI").alias("kpi"), *group[1:], "reporter").agg(F.min_by("base_value", F.struct("KPI", "unit")).alias("value"))
    sizes = one.groupBy(*group).agg(F.count(F.lit(1)).alias("n_reporters")).where(F.col("n_reporters") > 1)
    peers = one.join(sizes, group)
    ranked = peers.withColumn("rank", F.rank().over(Window.partitionBy(*group).orderBy(F.desc("value"))).cast("long"))
    return ranked.join(exact_medians(peers, group, "value"), group).select(*group, "reporter", "value", "n_reporters", "rank", "median_value")
