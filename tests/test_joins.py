"""Lookup and as-of joins give the same rows broadcast and salted."""

from datetime import datetime

from pyspark.sql import functions as F

from stellate.operators.joins import asof_join, lookup_join


def _facts(spark):
    # One hot key holding most rows, a few cold ones, one unknown key.
    rows = [(i, "hot" if i % 10 else f"k{i % 7}", datetime(2024, 1, 1 + i % 28)) for i in range(2000)]
    rows.append((9999, "missing", datetime(2024, 1, 1)))
    return spark.createDataFrame(rows, "fact_id long, k string, at timestamp")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_lookup_join_salted_equals_broadcast(spark):
    facts = _facts(spark)
    m = spark.createDataFrame([("hot", 1), *[(f"k{i}", 10 + i) for i in range(7)]], "k string, v int")
    a = lookup_join(facts, m, "k", "left")
    b = lookup_join(facts, m, "k", "left", broadcast_max_rows=0, salt=8)
    assert _rows(a.select("fact_id", "v")) == _rows(b.select("fact_id", "v"))
    assert b.where(F.col("v").isNull()).count() == 1


def test_asof_join_salted_equals_broadcast(spark):
    facts = _facts(spark)
    versions = spark.createDataFrame(
        [
            ("hot", 1, datetime(2023, 1, 1), datetime(2024, 1, 10)),
            ("hot", 2, datetime(2024, 1, 10), None),
            ("k1", 1, datetime(2024, 1, 5), None),
        ],
        "k string, version int, effective_date timestamp, end_date timestamp",
    )
    a = asof_join(facts, versions, "k", "at")
    b = asof_join(facts, versions, "k", "at", broadcast_max_rows=0)
    assert _rows(a.select("fact_id", "version")) == _rows(b.select("fact_id", "version"))
    got = {r.fact_id: r.version for r in a.collect()}
    assert got[1] == 1 and got[9] == 2 and got[9999] is None
    assert a.count() == facts.count()
