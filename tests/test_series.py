from kpiloom.operators import series as SE
from kpiloom.operators.discovery import unknown_page_proposals

FACTS = ("pdf_path string, Year string, Table_Name string, Source_Page string, KPI string, Scope_Boundary string, Unit string, value_num double, "
         "entry_id long, block_idx int, table_idx int, row_idx int, col_idx int")


def _facts(spark, rows):
    return spark.createDataFrame([(p, y, "E", "1", k, s, u, v, i, 0, 0, 0, 0) for i, (p, y, k, s, u, v) in enumerate(rows)], FACTS)


def test_units_share_a_base(spark):
    rows = [("a", "2024", "k", "", u, 2.0) for u in ("kt", "GJ; restated", "t CO2e; Market-based", "kg; MWh", "%", "", None)] + [("a", "2024", "k", "", "t", None)]
    got = {r.Unit: (r.base_unit, r.base_value, r.status) for r in SE.unit_conversion(_facts(spark, rows)).collect()}
    assert got == {"kt": ("t", 2000.0, "converted"), "GJ; restated": ("MWh", 2 / 3.6, "converted"), "t CO2e; Market-based": ("t CO2e", 2.0, "converted"),
                   "kg; MWh": (None, None, "conflict"), "%": ("%", 2.0, "kept"), "": ("", 2.0, "kept"), None: ("", 2.0, "kept")}


def test_series_take_the_latest_report(spark):
    facts = _facts(spark, [("r/a/24.pdf", " 2024", "k", "", "t", 5.0), ("r/a/24.pdf", "2024", "k", "FY2023", "t; restated", 4.0),
                           ("r/a/23.pdf", "2023", "k", "", "t", 3.0), ("r/a/23.pdf", "2023", "k", "", "t", 9.0), ("r/a/x.pdf", "n/a", "k", "", "t", 1.0)])
    got = [(r.reporter, r.figure_year, r.value, r.first_value, r.restated, r.change) for r in SE.kpi_time_series(facts).orderBy("figure_year").collect()]
    assert got == [("r/a", 2023, 4.0, 3.0, True, None), ("r/a", 2024, 5.0, 5.0, False, 1.0)]


def test_peers_are_ranked_in_base_units(spark):
    facts = _facts(spark, [("r/a/x", "2024", "Waste", "", "t", 1500.0), ("r/b/x", "2024", "waste", "", "kt", 2.0), ("r/c/x", "2024", "waste", "", "t", 1500.0),
                           ("r/c/x", "2024", "Alone", "", "t", 1.0)])
    got = {r.reporter: (r.value, r.n_reporters, r["rank"], r.median_value) for r in SE.peer_benchmark(SE.kpi_time_series(facts)).collect()}
    assert got == {"r/a": (1500.0, 3, 2, 1500.0), "r/b": (2000.0, 3, 1, 1500.0), "r/c": (1500.0, 3, 2, 1500.0)}


def test_pages_are_proposed_by_labels_of_the_topic(spark):
    gated = spark.createDataFrame([("2024", "a", "Water", "pages_unknown"), ("2023", "a", "Water", "ready"), ("2024", "b", "None", "pages_unknown")],
                                  "year string, pdf_path string, table_name string, status string")
    topics = spark.createDataFrame([("Water", ["water", "withdraw"])], "table_name string, keywords array<string>")
    tables = [(1, "a", 3, ["Water use", "Energy"]), (2, "a", 5, ["WATER use", "Withdrawals"]), (2, "a", 5, ["WATER use", "Withdrawals"]), (3, "a", 7, ["Energy", "Staff"])]
    grids = spark.createDataFrame([(i, p, n, "lattice", 1, [["Metric", "2023", "2024"], *[[x, "1", "2"] for x in labels]]) for i, p, n, labels in tables],
                                  "grid_id long, pdf_path string, page int, engine string, table_seq int, grid array<array<string>>")
    got = [(r.year, r.page, r.n_labels, r["rank"]) for r in unknown_page_proposals(gated, topics, grids).orderBy("rank").collect()]
    assert got == [("2024", 5, 2, 1), ("2024", 3, 1, 2)]
