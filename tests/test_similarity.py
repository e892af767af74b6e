"""Similar tables and labels against a comparison of all pairs."""

import random

import pytest

from kpiloom.operators import similarity as SI

GRID = "grid_id long, pdf_path string, page int, engine string, table_seq int, grid array<array<string>>"


def _grids():
    """Grids with few or many changed cells, copies, several on one page, and small or null ones."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    bases = [rng.sample(words, rng.randint(5, 25)) for _ in range(25)]
    rows = []
    for i in range(300):
        cells = list(rng.choice(bases))
        for _ in range(rng.choice((0, 0, 1, 1, 2, 4))):
            cells[rng.randrange(len(cells))] = rng.choice(words)
        rows.append((i * 7 % 307, f"d{rng.randrange(4)}", rng.randrange(5), "lattice", 1, [cells]))
    return [*rows, (900, "d0", 1, "lattice", 1, None), (901, "d0", 2, "lattice", 1, [["a", "b", None, ""]])]


def _groups(nodes, links):
    group = {n: n for n in nodes}

    def top(n):
        while group[n] != n:
            n = group[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        group[b] = a
    return {n: top(n) for n in nodes}


@pytest.fixture(scope="module")
def pairs():
    sets = {r[0]: ({c for c in r[5][0] if c}, r[1:3]) for r in _grids() if r[5]}
    sets = {k: v for k, v in sets.items() if len(v[0]) >= 5}
    return {(a, b): len(x & y) / len(x | y) for a, (x, at) in sets.items() for b, (y, to) in sets.items()
            if a < b and at != to and len(x & y) / len(x | y) >= 0.8}


def test_every_pair_of_similar_tables_is_found(spark, pairs):
    got = SI.near_duplicate_tables(spark.createDataFrame(_grids(), GRID)).collect()
    assert len(pairs) > 500 and len(got) == len(pairs)
    assert {(r.grid_a, r.grid_b): r.jaccard for r in got} == pytest.approx(pairs)


@pytest.mark.parametrize("frequent", [0, 5, 40])
def test_sets_of_frequent_tokens_are_compared_by_two_tokens(spark, frequent):
    sets = {tuple(sorted({c for c in r[5][0] if c})): r[0] for r in _grids() if r[5]}
    want = {(min(i, j), max(i, j)): len({*x} & {*y}) / len({*x} | {*y}) for x, i in sets.items() for y, j in sets.items() if i != j}
    want = {k: v for k, v in want.items() if v >= 0.8}
    frame = spark.createDataFrame([(i, list(x)) for x, i in sets.items()], "id long, tokens array<string>")
    got = {(r.a, r.b): r.jaccard for r in SI.similar_sets(frame, 0.8, frequent=frequent).collect()}
    assert want and got == pytest.approx(want)


def test_families_are_the_components_of_all_pairs(spark, pairs):
    want = _groups({n for p in pairs for n in p}, pairs)
    got = SI.table_family_components(spark.createDataFrame(_grids(), GRID)).collect()
    assert {r.grid_id: r.family for r in got} == want
    assert all(r.family_size == list(want.values()).count(r.family) for r in got)


def test_families_keep_long_cells_as_hashes(spark):
    long = "note " * 1000
    rows = [(i, "d", i, "lattice", 1, [["a", "b", "c", "d", long + "end"]]) for i in (4, 7)] + [(9, "d", 9, "lattice", 1, [["a", "b", "c", "d", long]])]
    grids = spark.createDataFrame(rows, GRID)
    assert dict(SI.grid_tokens(grids).dtypes)["tokens"] == "array<bigint>"
    assert sorted(map(tuple, SI.table_family_components(grids).collect())) == [(4, 4, 2), (7, 4, 2)]


def test_many_equal_tables_are_one_family(spark):
    cells = [["a", "b", "c", "d", "e"]]
    rows = [(i, "d", i, "lattice", 1, cells) for i in range(10_000)] + [(10_000 + i, "e", 1, "lattice", 1, [["k", "l", "m", "n", "o"]]) for i in range(3)]
    got = SI.table_family_components(spark.createDataFrame(rows, GRID))
    assert [tuple(r) for r in got.groupBy("family", "family_size").count().collect()] == [(0, 10_000, 10_000)]


def test_label_clusters_are_the_components_of_all_pairs(spark):
    rng = random.Random(5)
    words = "total energy water waste emissions scope market site use of".split()
    names = sorted({" ".join(rng.choices(words, k=rng.randint(1, 7))).replace("of", "(of)") for _ in range(250)} | {"", "--", "Total", "total"})
    sets = {n: set(n.lower().replace("(", " ").replace(")", " ").replace("-", " ").split()) for n in names}
    links = [(a, b) for a in names for b in names if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8]
    want = _groups(names, links)
    got = SI.kpi_label_clustering(spark.createDataFrame([(n,) for n in names * 2], "KPI string")).collect()
    assert len(got) == len(names) and {r.KPI: r.cluster for r in got} == want
    assert all(r.cluster_size == list(want.values()).count(r.cluster) for r in got)


def test_tokens_are_read_without_a_shuffle(spark, capsys):
    SI.grid_tokens(spark.createDataFrame(_grids(), GRID)).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_redelivered_tables_count_once(spark):
    cells = [["a", "b", "c", "d", "e"]]
    rows = [(i, "d", i, "lattice", 1, cells) for i in (3, 5)] * 3 + [(8, "d", 8, "lattice", 1, [["k", "l", "m", "n", "o"]])] * 2
    grids = spark.createDataFrame(rows, GRID)
    assert sorted(map(tuple, SI.table_family_components(grids).collect())) == [(3, 3, 2), (5, 3, 2)]
    assert [tuple(r) for r in SI.near_duplicate_tables(grids).collect()] == [(3, 5, 1.0)]
