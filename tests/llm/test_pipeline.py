"""The whole pipeline over documents with odd rows and planted cases."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import sf

COPIED = " ".join(f"boat{i}" for i in range(300))
CLEAN = {9_000_000 + i: " ".join(f"harbour{i}x{j * j}" for j in range(120)) for i in range(5)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Real tables, and documents made up for the test: copies, a benchmark
    passage, clean ones, and texts without words."""
    out = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(sf("sf0.001") + "/documents.parquet")
    items = spark.read.parquet(sf("sf0.001") + "/benchmark.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{sf('sf0.001')}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    passage = max((r["text"] for r in items.collect() if r["text"]), key=len)
    planted = [(8_000_000 + i, COPIED) for i in range(4)] + [(8_100_000, COPIED + " boat300")]
    planted += [(8_200_000, f"Before. {passage} After."), (8_300_000, None), (8_300_001, ""), (8_300_002, " \n ")] + list(CLEAN.items())
    new = spark.createDataFrame(planted, "doc_id long, text string")
    new = new.select(*[F.col(c) if c in new.columns else F.lit(None).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])
    docs.unionByName(new).write.parquet(f"{out}/documents.parquet")
    return out


def test_planted_documents_go_and_clean_ones_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    got = Counter(r["doc_id"] for r in rows)
    # Whole texts, each at most twice.
    assert all(r["text"] == texts[r["doc_id"]] for r in rows) and max(got.values()) <= 2
    assert len([d for d in got if 8_000_000 <= d <= 8_100_000]) == 1
    assert not got.keys() & {8_200_000, 8_300_000, 8_300_001, 8_300_002}
    # Null sources are mixed like any other, which may leave some of a source out.
    assert got.keys() & CLEAN.keys()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_filtering_stages_keep_clean_documents_and_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert CLEAN.keys() <= {r["doc_id"] for r in kept.collect()}, name


def test_every_stage_takes_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name
