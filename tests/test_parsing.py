"""Tables read from page text and cleaned cells, against the general rules for any grid."""

import random

from pyspark.sql import functions as F

from kpiloom.functions import text as T
from kpiloom.operators import structure as S

#: Pieces of made-up page text: breaks, gaps, odd spaces, footnote marks and cells.
PIECES = ["\t", "\n", "\r\n", "\x0b", "\x1c", "\x1f", "\x85", " ", " ", " ", "  ", "   ", " ", "a", "Use (MWh)", "(a)", "(iv)", "12", "1,5", ".", "²", "†", "−", "é", "😀", "$1"]


def _texts(spark):
    rng = random.Random(1)
    return spark.createDataFrame([("".join(rng.choices(PIECES, k=rng.randint(0, 60))),) for _ in range(3000)], "text string").distinct()


def test_clean_cell_gives_the_text_of_clean(spark):
    t = _texts(spark).select(T.clean(F.col("text")).alias("a"), T.clean_cell(F.col("text")).alias("b"))
    assert t.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


def test_text_tables_equal_those_of_any_grid(spark):
    lines = F.split("text", T.LINE_BREAKS)
    grid = F.transform(lines, lambda x: F.filter(F.transform(F.split(x, T.WS + "{2,}"), T.clean), lambda c: c != ""))
    general = S.unpivot_array(S.parse_tables(_texts(spark).select("text", F.filter(grid, lambda r: F.size(r) > 0).alias("cleaned"))))
    dense = S.unpivot_array(S.parse_tables(_texts(spark).select("text", S.text_grid(F.col("text")).alias("cleaned")), dense=True))
    want = {r["text"]: r for r in general.collect()}
    assert {r["text"]: r for r in dense.select(*general.columns).collect()} == want
    assert sum(r["body_rows"] > 0 and r["n_cols"] > 1 for r in want.values()) > 500
