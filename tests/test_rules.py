"""Hand-derived cases for the cleaning, number, unit, scope and header rules."""

from pyspark.sql import functions as F

from kpiloom.functions import text as T
from kpiloom.operators import measures as M
from kpiloom.operators import structure as S

GRID_SCHEMA = "grid_id long, pdf_path string, page int, engine string, table_seq int, grid array<array<string>>"


def grids(spark, *tables):
    return spark.createDataFrame([(i + 1, "a.pdf", 1, "lattice", i + 1, g) for i, g in enumerate(tables)], GRID_SCHEMA)


def test_clean(spark):
    cases = {
        None: "",
        "Total¹ energy (a)": "Total energy",
        "Waste (IV)†": "Waste",
        "Water (m³)": "Water",
        "Mass (kg)": "Mass (kg)",
        "−3 500": "-3 500",
        "((a)b)": "(b)",
        "  a \t\n b ": "a b",
        "–5": "–5",
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r[0]: r[1] for r in df.select("t", T.clean(F.col("t"))).collect()}
    assert got == cases


def test_measures(spark):
    cases = {
        "1,234.5 t": (1234.5, "t", None),
        "1.234,5 MWh": (1234.5, "MWh", None),
        "12,5%": (12.5, "%", None),
        "1,234": (1234.0, None, None),
        "1.234": (1.234, None, None),
        "0,125": (125.0, None, None),
        "1.234.567 t": (None, "t", None),
        "1,234,56": (None, None, None),
        "€ 1,200 million": (1200.0, "€ million", None),
        "-3.2": (-3.2, None, None),
        "–3.2": (3.2, "–", None),
        "(12)": (12.0, "()", None),
        ".5": (5.0, ".", None),
        "10-20": (10.0, "-20", None),
        "2% of 2020": (2.0, "% of 00", None),
        "1.5, restated": (15.0, "restated", None),
        "450 market-based": (450.0, None, "market-based"),
        "450 (market-based)": (450.0, "(market-based)", None),
        "n/a": (None, None, "n/a"),
        "not reported": (None, None, "not reported"),
        "CO2": (2.0, "CO", None),
        "12.": (12.0, None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "text string")
    got = {r["text"]: (r["value_num"], r["unit"], r["note"]) for r in M.measure_table(df).collect()}
    assert got == cases


def test_label_unit(spark):
    cases = {
        "Energy (MWh)": ("Energy", "MWh"),
        "Energy (total) (MWh)": ("Energy (total)", "MWh"),
        "Share (%)": ("Share", "%"),
        "(MWh)": ("(MWh)", None),
        "Scope 2 (market-based)": ("Scope 2", "market-based"),
        "Plain": ("Plain", None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "text string")
    got = {r["text"]: (r["base"], r["unit"]) for r in M.label_unit_table(df).collect()}
    assert got == cases


def test_header_depth_cases(spark):
    g = grids(
        spark,
        [["KPI", "2023", "2024"], ["Water", "1", "2"]],
        [["Title", "", ""], ["KPI", "2023", "2024"], ["Water", "1", "2"]],
        [["KPI", "Value"]] + [["Water", "1"]] * 7,
        [["KPI", "Value"], ["Water", "1"], ["Water", "2"]],
        [["", None], [" ", " "]],
        None,
    )
    got = {r["grid_id"]: (r["header_rows"], r["body_rows"]) for r in S.header_depth(g).collect()}
    assert got == {1: (1, 1), 2: (1, 2), 3: (5, 3), 4: (3, 0)}


def test_one_column_table_uses_label_as_value(spark):
    g = grids(spark, [["KPI"], ["a"], ["b"], ["c"], ["d"], ["e"], ["f"]])
    rows = S.unpivot_cells(g).orderBy("row_idx").collect()
    assert [(r["label"], r["text"]) for r in rows] == [("e", "e"), ("f", "f")]


def test_text_to_cells_splits_on_wide_gaps(spark):
    pages = spark.createDataFrame(
        [("d.pdf", 1, "KPI  2023\t 2024\r\nWater (m³)   1,5  2\n\n  Energy 3   4"), ("d.pdf", 2, None), ("d.pdf", 3, "")],
        "pdf_path string, page int, text string",
    )
    rows = S.text_to_cells(pages).orderBy("row_idx", "col_idx").collect()
    got = [(r["row_idx"], r["col_idx"], r["text"]) for r in rows]
    assert got == [(0, 0, "KPI"), (0, 1, "2023"), (0, 2, "2024"), (1, 0, "Water"), (1, 1, "1,5"), (1, 2, "2"),
                   (2, 0, "Energy 3"), (2, 1, "4")]
