"""Verdicts don't depend on sharp group sizes or on hashes alone, and long dumps are read in linear time."""

import random
import time
from collections import Counter

import numpy as np

from kpiloom.llm import licenses, outliers, secrets

STATS = "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _row(rng, i, source="a", symbols=0):
    n = rng.randint(100, 400)
    return (i, "en", source, n, n * 5 + rng.randint(0, n), symbols, rng.randint(0, 3), rng.randint(0, 20))


def test_distances_equal_estimates_by_numpy(spark):
    rng = random.Random(5)
    rows = [_row(rng, i) for i in range(300)] + [_row(rng, i, symbols=400) for i in range(300, 330)]
    got = {r.doc_id: r for r in outliers.judge_by_group(spark.createDataFrame(rows, STATS)).collect()}
    n, chars, symbols, lines, again = np.array([r[3:] for r in rows], float).T
    x = np.stack([np.log1p(n), chars / n, symbols / chars, np.log1p(lines) / np.log1p(n), again / n], 1)
    floors = np.array(list(outliers.FEATURES.values()))

    def search(z):
        for _ in range(outliers.ROUNDS):
            core = x[z <= np.sort(z)[int(np.ceil(outliers.CORE * len(z))) - 1]]
            centre, spread = core.mean(0), np.cov(core.T, bias=True) + np.diag(floors ** 2)
            z = np.einsum("ij,jk,ik->i", x - centre, np.linalg.inv(spread), x - centre)
        return np.linalg.det(spread), z

    starts = (((x - np.median(x, 0)) / floors) ** 2, ((x - x.mean(0)) / np.maximum(x.std(0), floors)) ** 2)
    _, z = min((search(s.sum(1)) for s in starts), key=lambda r: r[0])
    # All groups hold the same documents here, so mixing their estimates changes nothing.
    z *= min(1.0, outliers.CHI_MEDIAN / np.median(z))
    assert np.allclose([got[i].distance for i in range(330)], z, rtol=0.02)
    assert {i for i, r in got.items() if r.outlier} >= set(range(300, 330))


def test_one_more_document_changes_distances_little(spark):
    rng = random.Random(6)
    wide = [_row(rng, i) for i in range(200)]
    small = [(i, "en", "b", 150, 1300 + i % 7, 0, 0, 0) for i in range(1000, 1024)]
    found = []
    for size in range(18, 23):
        judged = outliers.judge_by_group(spark.createDataFrame(wide + small[:size], STATS))
        found.append(judged.where("doc_id = 1000").first().distance)
    assert max(abs(a - b) for a, b in zip(found, found[1:])) < 0.15 * max(found)


def test_an_empty_table_has_no_verdicts(spark):
    assert outliers.judge_by_group(spark.createDataFrame([], STATS)).collect() == []


def test_license_phrases_are_found_at_their_words(spark):
    rows = [(1, "x Under the MIT license, under the mit-license"), (2, "under the mit"), (3, None)]
    got = {r.doc_id: r.spans for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [(s.start, s.end, s.label) for s in got[1]] == [(1, 5, "mit"), (5, 9, "mit")] and not got[2] and not got[3]


def test_dumps_of_many_secrets_take_linear_time():
    # Invented values, made up for the test.
    rng, scan = random.Random(7), secrets.NoveltyScan()
    lines = ["token: " + "".join(rng.choices("abcdefghij0123456789XYZ", k=32)) for _ in range(16_000)]
    took = []
    for n in (4_000, 16_000):
        t = time.process_time()
        found = Counter(s.kind for s in secrets.find_secrets("\n".join(lines[:n]), scan))
        took.append(time.process_time() - t)
        # Some values also hold a long hexadecimal run; none is reported as novel a second time.
        assert found["assign"] == n and not found["novel"]
    assert took[1] < 9 * took[0] + 0.1
