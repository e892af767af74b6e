"""Streaming, similarity, learned and detector jobs against batch or brute-force answers."""

import itertools
import os

from pyspark.sql import functions as F
from kpiloom.operators import similarity as SIM

GRID_SCHEMA = "grid_id long, pdf_path string, page int, engine string, table_seq int, grid array<array<string>>"


def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_near_duplicates_match_brute_force(spark):
    base = [["KPI", "2023", "2024"], ["Water", "1", "2"], ["Energy", "3", "4"], ["Waste", "5", "6"]]
    near = [r[:] for r in base] + [["Extra", "7", "8"]]
    other = [["A", "B"], ["C", "D"], ["E", "F"]]
    tables = [(1, "a.pdf", 1, base), (2, "b.pdf", 3, base), (3, "a.pdf", 1, base), (4, "c.pdf", 2, near), (5, "d.pdf", 1, other)]
    g = spark.createDataFrame([(i, p, pg, "stream", 1, t) for i, p, pg, t in tables], GRID_SCHEMA)
    toks = {r["grid_id"]: (set(r["tokens"]), (r["pdf_path"], r["page"])) for r in SIM.grid_tokens(g).collect()}
    expected = set()
    for (a, (ta, la)), (b, (tb, lb)) in itertools.combinations(sorted(toks.items()), 2):
        j = len(ta & tb) / len(ta | tb)
        if la != lb and j >= 0.8:
            expected.add((a, b, round(j, 6)))
    got = {(r["grid_a"], r["grid_b"], round(r["jaccard"], 6)) for r in SIM.near_duplicate_tables(g).collect()}
    assert got == expected and (1, 2, 1.0) in got
    fam = {r["grid_id"]: (r["family"], r["family_size"]) for r in SIM.table_family_components(g).collect()}
    assert fam[1] == (1, 4) and fam[2] == (1, 4) and fam[4] == (1, 4) and 5 not in fam


def test_connected_components(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (10, 11), (3, 4)], "a long, b long")
    got = {r["node"]: r["component"] for r in SIM.connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 10: 10, 11: 10}
