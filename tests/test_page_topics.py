"""The topic classifier scores every page without the labels of its own document."""

import pytest

from kpiloom.operators import learn as L

TOPICS = [(0, "water", "", "", "", ["river"]), (1, "energy", "", "", "", ["grid"])]
WORDS = {"water": "water withdrawal of the plant", "energy": "power bought for the plant"}


def scores(spark, other: str) -> dict:
    """Scores of seven one-page documents, the first of which is labelled ``other``."""
    named = {f"{i}.pdf": "water" if i % 2 else "energy" for i in range(7)}
    pages = spark.createDataFrame([(p, 1, WORDS[t]) for p, t in named.items()], "pdf_path string, page int, text string")
    work = spark.createDataFrame([(p, 1, t) for p, t in {**named, "0.pdf": other}.items()], "pdf_path string, page int, table_name string")
    topics = spark.createDataFrame(
        TOPICS, "topic_idx int, table_name string, pillar string, category string, notes string, keywords array<string>")
    return {(r.pdf_path, r.table_name): r.score for r in L.page_topic_classifier(pages, topics, work).collect()}


def test_labels_never_score_their_own_document(spark, monkeypatch):
    monkeypatch.setattr(L, "TOPIC_ROUNDS", 5)
    right, wrong = scores(spark, "energy"), scores(spark, "water")
    assert len(right) == 14
    for topic in WORDS:
        assert wrong["0.pdf", topic] == pytest.approx(right["0.pdf", topic], abs=1e-4)
    assert wrong["2.pdf", "energy"] < right["2.pdf", "energy"] - 0.01
    assert right["1.pdf", "water"] > 0.5 > right["1.pdf", "energy"]
