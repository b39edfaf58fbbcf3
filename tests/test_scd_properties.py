"""Type 2 builds against a brute-force sequential apply, on generated feeds.

The generated records are made up: a few keys, a few values per column,
copies, nulls and empty strings, so that changes, repeats and ties occur.
"""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stellate.operators.scd import fold_scd2, scd2_versions
from stellate.schemas import CUSTOMER

SPEC = CUSTOMER.with_tracked(["email", "phone"])
T0 = datetime(2024, 1, 1)
COLS = "customer_id string, customer_name string, email string, phone string, address string, city string, state string, country string, postal_code string, changed_at timestamp, batch_id bigint"

value = st.sampled_from([None, "", "a", "b"])
record = st.tuples(st.sampled_from(["k1", "k2", "k3"]), value, value, value, st.integers(0, 6), st.integers(1, 3))


def _rows(recs):
    out, seen = [], set()
    for k, email, phone, city, minute, batch in recs:
        stamp = (k, minute, batch)
        if stamp in seen:  # equal (key, change time, batch) means an exact copy
            prev = next(r for r in out if (r[0], r[9], r[10]) == (k, T0 + timedelta(minutes=minute), batch))
            out.append(prev)
            continue
        seen.add(stamp)
        out.append((k, "N", email, phone, "", city, "", "", "", T0 + timedelta(minutes=minute), batch))
    return out


def brute_history(rows):
    """Records of a key in (changed_at, batch) order; a changed tracked value opens a version."""
    versions = {}
    for r in sorted(set(rows), key=lambda r: (r[0], r[9], r[10])):
        vs = versions.setdefault(r[0], [])
        if not vs or (vs[-1][1], vs[-1][2]) != (r[2], r[3]):
            vs.append((len(vs) + 1, r[2], r[3], r[5], r[9]))
    return sorted((k, v, e, p, c, t) for k, vs in versions.items() for (v, e, p, c, t) in vs)


def brute_fold(rows):
    """Batches in order, changed_at order inside; a record no later than the
    current version is late; the first record of a key opens version 1."""
    state, opened = {}, []
    for r in sorted(rows, key=lambda r: (r[10], r[9])):
        cur = state.get(r[0])
        if cur is None or (r[9] > cur[1] and (r[2], r[3]) != cur[0]):
            v = 1 if cur is None else cur[2] + 1
            state[r[0]] = ((r[2], r[3]), r[9], v)
            opened.append((r[0], v, r[2], r[3], r[5], r[9]))
    return sorted(opened)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=14))
def test_history_and_fold_match_sequential_apply(spark, recs):
    rows = _rows(recs)
    df = spark.createDataFrame(rows, COLS).withColumnRenamed("name", "customer_name")
    got = scd2_versions(df, SPEC).select("customer_id", "version", "email", "phone", "city", "effective_date")
    assert sorted(tuple(r) for r in got.collect()) == brute_history(rows)
    empty = spark.createDataFrame([], "customer_id string, customer_name string, email string, phone string, address string, city string, state string, country string, postal_code string, changed_at timestamp, version int")
    folded = fold_scd2(df.withColumn("_seq", F.col("batch_id")), empty, SPEC)
    opened = folded.where(F.col("action").isin("first", "next")).select(
        "customer_id", "version", "email", "phone", "city", "changed_at"
    )
    assert sorted(tuple(r) for r in opened.collect()) == brute_fold(rows)
    assert folded.count() == len(rows)


def test_fold_continues_stored_versions_without_python(spark):
    def at(minute):
        return T0 + timedelta(minutes=minute)

    def row(key, email, minute, batch):
        return (key, "N", email, None, "", "", "", "", "", at(minute), batch)

    # k1 is stored with version 4 since minute 5; nothing is known of k2.
    stored = spark.createDataFrame([(*row("k1", "a", 5, 0)[:10], 4), (*row("k3", "a", 5, 0)[:10], 9)], COLS.replace("batch_id bigint", "version int"))
    records = [row("k1", "b", 5, 1), row("k1", "a", 8, 1), row("k1", "b", 7, 2), row("k1", None, 9, 2), row("k2", None, 1, 2), row("k2", None, 3, 3)]
    folded = fold_scd2(spark.createDataFrame(records, COLS).withColumn("_seq", F.col("batch_id")), stored, SPEC)
    got = {(r["customer_id"], r["changed_at"], r["batch_id"]): (r["action"], r["version"]) for r in folded.collect()}
    assert got == {
        ("k1", at(5), 1): ("late", None), ("k1", at(8), 1): ("unchanged", None), ("k1", at(7), 2): ("next", 5),
        ("k1", at(9), 2): ("next", 6), ("k2", at(1), 2): ("first", 1), ("k2", at(3), 3): ("unchanged", None),
    }
    plan = folded._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan
