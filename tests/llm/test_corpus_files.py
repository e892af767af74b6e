"""Token files, vector codes and resampling against plain versions, on small tables with odd rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from kpiloom.llm import codebooks, resample, token_files

WORDS = "alpha Beta gamma delta, river stone's cloud winter Straße été 1984 x-ray <|endoftext|> <|ENDOFTEXT|> 中文 a b İx ½".split(" ")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t ", "#", " ".join(rng.choices(WORDS, k=60_000))] + [" ".join(rng.choices(WORDS, k=rng.randint(1, 90))) for _ in range(80)]
    rows = [(7 * i % 101 - 20, t, 1, 2, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9], (None, "alpha", None, None, None)], "doc_id long, text string, part int, start int, IDS string").repartition(5)


@pytest.mark.parametrize("top", [1, 2, 300, 49_408, 1 << 21, (1 << 32) - 1, 1 << 59])
def test_packed_ids_come_back(top):
    rng = np.random.default_rng(top)
    for n in (0, 1, 255, 256, 257, 3_000):
        ids = np.where(rng.random(n) < 0.5, rng.integers(0, top, n), rng.integers(0, 2, n)).astype(np.uint64)
        words, offsets = token_files.pack(ids)
        assert np.array_equal(token_files.unpack(words, offsets, n), ids)
    assert len(token_files.pack(np.zeros(256, np.uint32))[0]) == 5


def _plain_codes(rows, parts, entries, rounds):
    x = [(i, [math.floor(4096 * c) for c in v]) for i, v, _ in sorted(rows, key=lambda r: (r[0], r[1]))]
    width = len(x[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for _, v in x] for p in range(parts)]
    books = [[list(v) for v in part[:entries]] for part in cut]

    def nearest(v, book):
        return min((sum((a - b) ** 2 for a, b in zip(v, e)), j) for j, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            own = {}
            for v in cut[p]:
                own.setdefault(nearest(v, books[p])[1], []).append(v)
            for j, vs in own.items():
                books[p][j] = [sum(c) // len(vs) for c in zip(*vs)]
    found = [[nearest(cut[p][i], books[p]) for p in range(parts)] for i in range(len(x))]
    return sorted((x[i][0], "".join(f"{j:02x}" for _, j in f), sum(d for d, _ in f)) for i, f in enumerate(found)), books


@pytest.mark.parametrize("n, entries, grid", [(700, 16, 0), (700, 5, 8), (3, 16, 0), (1, 16, 0), (40, 1, 0)])
def test_codes_equal_plain_rounds(spark, n, entries, grid):
    # Components from a coarse grid give many ties and equal vectors.
    rng = random.Random(n + grid)
    rows = [(i, [rng.randint(-2, 2) / grid if grid else rng.gauss(i % 3, 1) for _ in range(8)], i % 2) for i in range(n)] * (2 if n == 40 else 1)
    odd = [(-5, None, 1), (-4, [1.0] * 7 + [None], 1), (-3, [1.0] * 7 + [float("nan")], None), (-2, [float("-inf")] * 8, 0), (-1, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(3)
    codes, books = codebooks.compress(table, parts=2, entries=entries, rounds=3)
    expected, plain = _plain_codes(rows, 2, entries, 3)
    assert books.tolist() == plain
    assert sorted((r.vec_id, r.code, r.error) for r in codes.collect()) == expected


def test_no_vectors_have_no_codes(spark):
    codes, books = codebooks.compress(spark.createDataFrame([(1, None, None)], "vec_id long, embedding array<float>, label int"))
    assert codes.count() == 0 and books.size == 0 and codebooks.books_digest(books) == hashlib.sha256(b"").hexdigest()


def test_a_node_is_assigned_without_its_points():
    rng = np.random.default_rng(0)
    near = rng.integers(0, 9, (1, 4096, 4)) + np.repeat([0, 10_000], 2048)[None, :, None]
    forest = codebooks.Forest.grow(near, codebooks.LEAF)
    groups = [g for g in codebooks.nearest(forest, np.array([[[0] * 4, [10_000] * 4]]))]
    assert sum(len(g[0]) for g in groups) == 2 and sum(g[2].sum() for g in groups) == 4096


@pytest.mark.parametrize("span", [3, 5_000, 1 << 63])
def test_ranks_follow_all_keys(spark, span):
    rng = random.Random(span)
    rows = [(rng.randint(-span, span - 1), rng.choice([None, rng.randint(-span, span - 1)]), i) for i in range(900)] + [(-span, span - 1, -1)]
    got = resample.radix_ranked(spark.createDataFrame(rows, "a long, b long, id int").repartition(4), ["a", "b"]).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, len(rows) + 1)) and sorted(r.id for r in got) == sorted(r[2] for r in rows)
    low = min(b for _, b, _ in rows if b is not None)
    keys = [(r.a, low if r.b is None else r.b) for r in got]
    assert keys == sorted(keys)


@pytest.mark.parametrize("longest", [1, 2])
def test_drawn_documents_equal_a_plain_draw(spark, docs, longest):
    target = spark.createDataFrame([("alpha river alpha",), (None,), ("",)], "text string")

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    rows = [(r.doc_id, *features(r.text)) for r in docs.collect()]
    s, t = Counter(f for r in rows for f in r[2]), Counter(f for r in target.collect() for f in features(r.text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    expected = []
    for i, n, found in rows:
        weight = sum(gain[f] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        expected.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n))
    best = sorted((r for r in expected if r[4] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0]))
    drawn = Counter(r[:4] for r in best[:30 * len(best) // 100])
    got = resample.resample(docs, target, percent=30, buckets=50, longest=longest, seed=7).collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in got) == Counter(r[:4] for r in expected)
    ranked = sorted((r for r in got if r.rank), key=lambda r: r.rank)
    assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1)) and Counter((r.doc_id, r.n_features, r.weight, r.score) for r in ranked) == drawn
    assert resample.resample(docs.limit(0), target.limit(0)).count() == 0
