"""Streams over tables of many small files."""

import os

import pytest

from kpiloom.operators import discovery as D
from kpiloom.streaming import jobs as SJ

GRID = ("grid_id long, pdf_path string, page int, engine string, table_seq int, grid array<array<string>>, "
        "extracted_at timestamp, received_at timestamp")


def _grids(spark, ids):
    cells = [["Energy", "2023", "2024"], ["Use (MWh)", "1.5", "2"], ["Water", "3", "4"]]
    rows = [(i, f"d{i % 3}", i, "lattice", 1, cells) for i in ids]
    frame = spark.createDataFrame(rows, ", ".join(GRID.split(", ")[:6]))
    return frame.selectExpr("*", "timestamp'2026-01-01 10:00:00' as extracted_at", "timestamp'2026-01-01 10:00:00' + make_interval(0, 0, 0, int(grid_id % 4)) as received_at")


def _batches(out_dir):
    return sorted(f for f in os.listdir(f"{out_dir}/_checkpoint/commits") if f.isdigit())


def test_grid_arrivals_of_many_small_files_take_one_batch(spark, out_dir):
    source = f"{out_dir}/grids"
    for ids in (range(12), range(5)):
        _grids(spark, ids).repartition(4).write.mode("append").parquet(source)
    got = SJ.run_grid_arrivals(spark, source, f"{out_dir}/run").collect()
    assert _batches(f"{out_dir}/run") == ["0"]
    assert [(r.n_grids, r.n_documents, r.n_late) for r in got] == [(12, 3, 6)]


@pytest.mark.parametrize("copies", [1, 2])
def test_page_tags_of_many_small_files_take_one_batch(spark, out_dir, copies):
    source = f"{out_dir}/pages"
    topics = spark.createDataFrame([(1, "water", "E", "Water", "", ["water", "reuse"]), (2, "people", "S", "People", "", ["staff"])],
                                   "topic_idx int, table_name string, pillar string, category string, notes string, keywords array<string>")
    pages = spark.createDataFrame([("d", i, ("water reuse", "staff and water", "", None)[i % 4]) for i in range(20)] * copies, "pdf_path string, page int, text string")
    pages.repartition(5).write.parquet(source)
    got = SJ.run_page_tagging(spark, source, topics, f"{out_dir}/run").collect()
    assert _batches(f"{out_dir}/run") == ["0"]
    assert sorted(map(tuple, got)) == sorted(map(tuple, D.topic_tagging(pages, topics).collect())) and len(got) == 15


def test_page_tagging_keeps_one_key_for_a_page_however_many_tags_it_has(spark, out_dir):
    source = f"{out_dir}/pages"
    topics = spark.createDataFrame([(i, name, "E", name, "", [name]) for i, name in enumerate(["water", "energy", "waste"])],
                                   "topic_idx int, table_name string, pillar string, category string, notes string, keywords array<string>")
    pages = spark.createDataFrame([("d", i, "water, energy and waste") for i in range(10)] * 2 + [("d", 3, "water and more waste")], "pdf_path string, page int, text string")
    pages.repartition(3).write.parquet(source)
    stream = SJ.page_tagging_stream(SJ.read_stream(spark, source, pages), D.topic_rows(topics))
    query = stream.writeStream.format("noop").option("checkpointLocation", f"{out_dir}/state").trigger(availableNow=True).start()
    query.awaitTermination()
    assert sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["stateOperators"]) == 11
    got = SJ.run_page_tagging(spark, source, topics, f"{out_dir}/run").select("page", "table_name").collect()
    assert len(got) == len(set(got)) == 30
