"""Exact medians against Python's statistics.median, with one hot group spanning partitions."""

import random
import statistics

from kpiloom.operators import analytics as A


def test_exact_medians_match_python(spark):
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 5000))) for _ in range(4000)]
    rows += [("g%d" % (i % 13), float(rnd.randint(-50, 50))) for i in range(600)]
    rows += [("single", 3.5), ("pair", 1.0), ("pair", 2.0), ("ties", 2.0), ("ties", 2.0), ("ties", 9.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median_value"] for r in A.exact_medians(df, ["g"], "v", partitions=16).collect()}
    expected = {}
    for g, v in rows:
        expected.setdefault(g, []).append(v)
    assert got == {g: statistics.median(vs) for g, vs in expected.items()}
