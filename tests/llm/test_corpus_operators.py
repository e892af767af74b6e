"""Corpus operators on small tables with odd rows: nulls, empty and repeated rows, clashing columns, no rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiloom.llm import decontaminate, language, licenses, outliers, secrets, sharding, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key int, FP string"
WORDS = "alpha beta gamma delta river stone cloud winter summer garden window table paper music yellow seven".split()


def _text(rng, n):
    return " ".join(rng.choices(WORDS, k=n)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(9)
    long = _text(rng, 400)
    texts = [None, "", " \n ", long, long, long + " end", "Released under the MIT License. Apache license, version 2! CC BY-NC",
             "a\nb c\na\n\nb c\n", "x " * 50, _text(rng, 30_000)] + [_text(rng, rng.randint(50, 300)) for _ in range(60)]
    rows = [(i, t, None if i % 9 == 0 else "en", f"s{i % 2}", len(t or ""), 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], rows[3], (None, None, None, None, None, None, None), (None, long, "en", None, 1, 1, "")], SCHEMA).repartition(5)


def test_one_row_of_each_group_stays(docs):
    groups = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert simhash.near_duplicates(docs).count() == docs.count()
    assert {c for (i, _), c in groups.items() if i in (3, 4)} == {3} and {c for (i, _), c in groups.items() if i in (0, 1, 2)} == {0}
    kept = simhash.keep_first_copies(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(ids) == sorted(set(groups.values()))


def test_licenses_equal_a_scan_of_the_words(docs):
    for r in licenses.find_licenses(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (r.text or "").lower())
        expected = sorted((i, label) for label, p in licenses.PHRASES for i in range(len(words)) if words[i:i + len(p.split())] == p.split())
        assert (r.n_words, [(s.start, s.label) for s in r.spans if s.exact]) == (len(words), expected)
    assert licenses.find_licenses(docs).count() == docs.count()


def test_a_changed_license_statement_is_found(spark):
    text = "note " * 20 + licenses.STATEMENTS[2][1].replace("binary forms", "compiled binary forms") + " and so on"
    spans = licenses.find_licenses(spark.createDataFrame([(1, text)], "doc_id int, text string")).first().spans
    assert [s.label for s in spans] == ["bsd"] and not spans[0].exact


def test_statistics_equal_a_count_of_the_words(docs):
    stats = outliers.text_statistics(docs)
    assert stats.count() == docs.count()
    for r in stats.join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        text = r.text or ""
        words, lines, covered = text.split(), [x for x in text.split("\n") if x.strip()], set()
        runs = Counter(zip(words, words[1:], words[2:]))
        for i in range(len(words) - 2):
            if runs[tuple(words[i:i + 3])] > 1:
                covered |= {i, i + 1, i + 2}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_junk_is_an_outlier_even_in_numbers(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, rng.randint(100, 400)), "en", "a") for i in range(150)]
    rows += [(i, " ".join(w + "###" for w in _text(rng, 100).split()), "en", "a") for i in range(150, 180)]
    judged = outliers.judge_by_group(outliers.text_statistics(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")))
    far = {r.doc_id for r in judged.where("outlier").collect()}
    assert far >= set(range(150, 180)) and len(far) <= 33


def test_junk_of_small_sources_is_an_outlier(spark):
    rng = random.Random(2)
    texts = [_text(rng, rng.randint(100, 400)) for _ in range(150)]
    junk = " ".join(w + "###" for w in _text(rng, 100).split())
    rows = [(i, t, "en" if i < 140 else None, f"site{i // 3}") for i, t in enumerate(texts)] + [(200, junk, "en", "site1"), (201, junk, "de", "new"), (202, " ", "en", "a")]
    judged = outliers.judge_by_group(outliers.text_statistics(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")))
    got = {r.doc_id: r for r in judged.collect()}
    assert len(got) == len(rows) and [i for i, r in got.items() if r.distance is None] == [202]
    assert {200, 201} <= {i for i, r in got.items() if r.outlier} and sum(r.outlier for r in got.values()) <= 5


def test_shards_are_even_and_numbered_without_gaps(docs, spark, out_dir):
    load = sharding.slot_bytes(docs, 64)
    first = sharding.first_map(load, 4, 64)
    assert sharding.save_map(spark, first, out_dir + "/maps") == 0
    grown = sharding.rebalanced(first, load, 5)
    assert sharding.save_map(spark, grown, out_dir + "/maps") == 1
    for version, shards in ((0, 4), (1, 5)):
        rows = sharding.place(docs, sharding.read_map(spark, out_dir + "/maps", version), 64).collect()
        assert len(rows) == docs.count() and sum(r.size for r in rows) == sum(load.values())
        for s in range(shards):
            places = sorted(r.place for r in rows if r.shard == s)
            assert places == list(range(len(places)))
    even = {i: 100 + i % 7 for i in range(4096)}
    moved = sharding.rebalanced(old := sharding.first_map(even, 16), even, 17)
    totals = Counter()
    for slot, shard in moved.items():
        totals[shard] += even[slot]
    assert max(totals.values()) - min(totals.values()) < 0.03 * sum(totals.values()) / 17
    assert {moved[s] for s in moved if moved[s] != old[s]} == {16}


def test_toxicity_is_learned_from_labels(spark):
    # Invented words stand for insults.
    rng = random.Random(3)
    rows = [(i, _text(rng, 60) + (" zorgon blik" if i % 5 == 0 else "") + _text(rng, 40)) for i in range(600)] + [(700, None), (701, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    machine = toxicity.fit_toxicity(docs, labels)
    score = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_score(F.col("text"), machine).alias("s")).collect()}
    assert all((score[i] >= 0.5) == (i % 5 == 0) for i in range(600)) and score[700] == score[701] < 0.5
    none = toxicity.fit_toxicity(docs, labels.limit(0))
    assert docs.select(toxicity.toxicity_score(F.col("text"), none).alias("s")).where("s >= 0.5 or s is null").count() == 0


def test_words_that_are_toxic_only_together_are_learned():
    # Invented words: a text is toxic with both or neither, so neither word tells anything alone.
    rng = random.Random(12)
    kinds = [rng.choice((0, 1, 2, 3)) for _ in range(1_500)]
    texts = [np.array(toxicity.hashed_terms(_text(rng, 40) + (" zorgon" if k & 1 else "") + (" blik" if k & 2 else "")), np.int32) for k in kinds]
    toxic = np.array([k in (0, 3) for k in kinds], float)
    m = toxicity.fit_machine(texts[:1_000], toxic[:1_000])
    known = [np.flatnonzero(np.isin(m.buckets, t)) for t in texts[1_000:]]
    lengths = np.array([len(k) for k in known])
    margins = m.margins(np.concatenate(known), np.cumsum(lengths) - lengths, len(known))
    assert ((margins >= 0) == (toxic[1_000:] > 0)).mean() > 0.97


def test_words_of_mixed_texts_are_labelled(spark):
    rng = random.Random(8)
    other = [w[::-1] + "o" for w in WORDS]
    rows = [(i, " ".join(rng.choices(WORDS if i % 2 else other, k=50)), "xx" if i % 2 else "yy") for i in range(300)]
    chain = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = [(1, " ".join(WORDS * 3 + other)), (2, None), (3, "12 ! ½² Ⅷ"), (4, " ".join(other))]
    got = {r.doc_id: r.t for r in spark.createDataFrame(mixed, "doc_id long, text string").select(
        "doc_id", language.text_language(F.col("text"), chain).alias("t")).collect()}
    assert [got[i].lang for i in (1, 2, 3, 4)] == ["xx", "und", "und", "yy"]
    assert abs(got[1].shares[0] - 0.75) < 0.1


def test_operators_take_tables_without_rows(docs, spark):
    none = docs.limit(0)
    items = spark.createDataFrame([(1, WORDS[0] * 4), (1, None)], "item_id long, text string")
    assert simhash.near_duplicates(none).count() == simhash.keep_first_copies(none).count() == 0
    assert licenses.find_licenses(none).count() == outliers.judge_by_group(outliers.text_statistics(none)).count() == 0
    assert decontaminate.benchmark_passages(none, items).count() == decontaminate.benchmark_passages(docs, items.limit(0)).count() == 0
    assert decontaminate.without_passages(docs, items).count() == docs.count()
    assert docs.select(secrets.redacted(F.col("text")).alias("t")).where("t is null").count() == docs.where("text is null").count()
    assert none.select(toxicity.toxicity_score(F.col("text"), toxicity.fit_toxicity(none, none.selectExpr("doc_id", "1 as toxic")))).count() == 0
    assert none.select(language.text_language(F.col("text"), language.fit_languages(none))).count() == 0
