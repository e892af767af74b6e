"""Typing values and splitting labels: numbers, units, notes and scopes.

These jobs take the unpivoted (label, header, value) pairs and read them:
numbers written in US, European or space-grouped style, units in brackets or
after the number, scope words such as 'market-based', and notes. All rules are
column expressions, so they run inside whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text as T


def with_number(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the first number token of a cleaned cell (``_token``) with its normalised text and value.

    Each step is a projection of its own: later expressions use its result
    several times and would otherwise compute it again each time.
    """
    return df.withColumn("_token", T.number_match(F.col(text))).withColumn("_plain", T.without_spaces(F.col("_token"))).withColumn(
        "number_text", T.normalize_number(F.col("_plain"))).withColumn("value_num", T.number_value(F.col("number_text"))).drop("_plain")


def with_measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Add number_text, value_num, cell_unit and note of a cleaned value cell.

    Placeholders and cells without a digit give only a note. Otherwise the
    first number token is normalised; the rest of the cell, with every copy of
    the token removed and outer spaces, ';' and ',' stripped, is the note when
    it is exactly 'market-based' or 'location-based' and the unit otherwise.
    A cell has a token whenever it has a digit, and no placeholder has one.
    """
    rest = F.regexp_replace(F.replace(F.col(text), F.col("_token"), F.lit("")), r"^[ ;,]+|[ ;,]+$", "")
    d = with_number(df, text).withColumn("_rest", rest)
    is_scope_note = F.col("_rest").isin("market-based", "location-based")
    return d.withColumns({
        "cell_unit": F.when(~is_scope_note & (F.col("_rest") != ""), F.col("_rest")),
        "note": F.when(F.col("_token").isNull() & (F.col(text) != ""), F.col(text)).when(is_scope_note, F.col("_rest")),
    }).drop("_token", "_rest")


def label_unit_table(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """(text, base, unit) for each row of a column of labels or headers."""
    base, unit = T.split_label_unit(F.col(text_col))
    return texts.select(F.col(text_col).alias("text"), base.alias("base"), unit.alias("unit"))


def number_table(texts: DataFrame) -> DataFrame:
    """(text, number_text, value_num) for distinct value texts."""
    return with_number(texts).select("text", "number_text", "value_num")


def measure_table(texts: DataFrame) -> DataFrame:
    """(text, number_text, value_num, unit, note) for distinct value texts."""
    return with_measure(texts).select("text", "number_text", "value_num", F.col("cell_unit").alias("unit"), "note")


def pair_facts(pairs: DataFrame) -> DataFrame:
    """Read every unpivoted pair into a fact.

    Adds KPI (label base), label_unit, header_base, header_unit, number_text,
    value_num, cell_unit, note, Scope_Boundary, Unit and value_text. The
    label and header splits and the cell measurement are computed once per
    pair in one projection chain.
    """
    lbase, lunit = T.split_label_unit(F.col("label"))
    hbase, hunit = T.split_label_unit(F.col("header"))
    step = with_measure(pairs).select(
        "*",
        lbase.alias("KPI"),
        lunit.alias("label_unit"),
        hbase.alias("header_base"),
        hunit.alias("header_unit"),
    )
    return step.select(
        "*",
        T.scope_of(F.col("header_base"), F.col("note")).alias("Scope_Boundary"),
        T.join_distinct([T.clean(F.col("label_unit")), T.clean(F.col("header_unit")), T.clean(F.col("cell_unit"))]).alias(
            "Unit"
        ),
        F.when(F.col("value_num").isNotNull(), F.col("number_text")).otherwise(F.col("text")).alias("value_text"),
    )


def notes_of(entry_notes: Column, note: Column, scope: Column) -> Column:
    """Entry notes (cleaned) then the cell note unless it equals the scope, without blanks or repeats."""
    cell = F.when(note.isNotNull() & (note != scope), note)
    return T.join_distinct([T.clean(entry_notes), cell])
