"""The stored fact table: small updates, edited manifests and streams equal whole runs."""

from collections import Counter
from pathlib import Path

import pytest
from kpiloom.operators import quality as Q
from kpiloom.plans.execute import run_kpi_extraction
from kpiloom.session import SIZE_CONF, sized_for_memory
from kpiloom.sources.tables import Corpus

PLAIN = [c for c in Q.FACT_COLUMNS if c not in Q.LINEAGE]


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    return Corpus.load(spark, data_dir + "/sf0.001")


def _facts(df):
    return Counter(map(str, df.select(*PLAIN).collect()))


def test_keys_that_compress_well_are_not_taken_for_a_small_table(spark, out_dir):
    path = f"{out_dir}/keys"
    spark.range(100_000).selectExpr("'filings/one.pdf' as pdf_path", "int(id % 50) as page").coalesce(1).write.parquet(path)
    keys = spark.read.parquet(path)

    def plan():
        return keys.join(keys.withColumnRenamed("page", "other"), "pdf_path", "left_semi")._jdf.queryExecution().sparkPlan().toString()

    limit, before = "spark.sql.autoBroadcastJoinThreshold", spark.conf.get(SIZE_CONF)
    old = spark.conf.get(limit)
    spark.conf.set(limit, str(4 * sum(f.stat().st_size for f in Path(path).glob("*.parquet"))))
    try:
        assert "BroadcastHashJoin" in plan()
        with sized_for_memory(spark):
            assert "BroadcastHashJoin" not in plan()
        assert spark.conf.get(SIZE_CONF) == before
    finally:
        spark.conf.set(limit, old)
