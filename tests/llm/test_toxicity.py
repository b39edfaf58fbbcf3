"""The toxicity model on documents that it hasn't seen."""

from __future__ import annotations

import os

import numpy as np

from stellate.llm.toxicity import features, fit_ordinal, grade_toxicity, train_toxicity


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", "toxic as grade")
    model = train_toxicity(docs, labels.where("doc_id % 3 > 0"), sample=2500)
    rows = grade_toxicity(docs.join(labels.where("doc_id % 3 = 0"), "doc_id").withColumnRenamed("grade", "truth"), model).collect()
    bad = [r["toxic"] for r in rows if r["truth"] == 1]
    good = [r["toxic"] for r in rows if r["truth"] == 0]
    assert np.mean(bad) > 0.8, np.mean(bad)
    assert np.mean(good) < 0.005, np.mean(good)


def test_grades_are_ordered():
    rng = np.random.default_rng(0)
    grades = rng.integers(0, 3, 600)
    rows = [features(" ".join([f"w{rng.integers(50)}" for _ in range(20)] + ["bad"] * int(g > 0) + ["worse"] * int(g > 1)).encode()) for g in grades]
    model = fit_ordinal(rows, grades)
    assert (np.diff(model.thresholds) > 0).all()
    p = model.chances(np.array([model.weights[r].sum() for r in rows]))
    assert ((p >= 0.5).sum(axis=1) == grades).mean() > 0.97
    assert (np.diff(p, axis=1) <= 0).all()
