"""The batch fact load against a brute-force sequential load of the same rows."""

from datetime import datetime

from stellate.operators.facts import load_order_batches, resolve_keys
from stellate.operators.cleaning import clean_orders

ORDER_COLS = "order_id string, customer_id string, product_id string, quantity string, unit_price string, order_date string, status string, received_at timestamp, batch_id bigint"


def brute_force(rows, customers, products):
    """Batches in ascending order; refuse a batch repeating a new id."""
    loaded, facts, rejects, skipped = {}, [], [], []
    for b in sorted({r[8] for r in rows}):
        batch = [r for r in rows if r[8] == b]
        surv = []
        for r in batch:
            if r[1] not in customers:
                rejects.append((r[0], "unknown_customer"))
            elif r[2] not in products:
                rejects.append((r[0], "unknown_product"))
            else:
                surv.append(r)
        ids = [r[0] for r in surv if r[0] not in loaded]
        if len(ids) != len(set(ids)):
            rejects += [(r[0], "duplicate_in_batch") for r in surv]
            continue
        for r in surv:
            if r[0] in loaded:
                skipped.append(r[0])
            else:
                loaded[r[0]] = b
                facts.append((r[0], b))
    return sorted(facts), sorted(rejects), sorted(skipped)


def test_batch_refusal_matches_sequential_load(spark):
    t = datetime(2024, 1, 1)
    # Made-up orders: copies, re-sends, a duplicate that only an earlier
    # refused batch held, and unknown keys.
    spec = [
        ("A", "c1", "p1", 1), ("B", "c1", "p1", 1),
        ("A", "c1", "p1", 2), ("C", "c1", "p1", 2), ("C", "c1", "p1", 2),
        ("C", "c2", "p1", 3), ("D", "c9", "p1", 3),
        ("E", "c1", "p1", 4), ("E", "c1", "p1", 4), ("C", "c1", "p1", 4),
        ("E", "c1", "p1", 5), ("E", "c1", "p1", 5), ("F", "c1", "p9", 5),
        ("E", "c1", "p1", 6), ("B", "c1", "p1", 6), ("B", "c1", "p1", 6),
    ]
    rows = [(o, c, p, "1", "10", "2024-01-02", "ok", t, b) for o, c, p, b in spec]
    df = spark.createDataFrame(rows, ORDER_COLS)
    ok, _ = clean_orders(df)
    cmap = spark.createDataFrame([("c1", 1, 1), ("c2", 2, 1)], "customer_id string, customer_key bigint, version int")
    pmap = spark.createDataFrame([("p1", 1, 1)], "product_id string, product_key bigint, version int")
    res = load_order_batches(resolve_keys(ok, cmap, pmap))
    want_f, want_r, want_s = brute_force(rows, {"c1", "c2"}, {"p1"})
    assert sorted((r.order_id, r.batch_id) for r in res.facts.collect()) == want_f
    assert sorted((r.order_id, r.reason) for r in res.rejects.collect()) == want_r
    assert sorted(r.order_id for r in res.skipped.collect()) == want_s
    # All outcomes come from one kept copy of the rows.
    assert len(res.cached) == 1


def test_rows_stay_where_they_are_read(spark):
    """Only ids and rows of repeated ids are shuffled to decide what loads."""
    row = {"customer_id": "c1", "product_id": "p1", "quantity": 1.0, "unit_price": 2.0, "date_key": 20240102, "order_status": "ok", "reason": None}
    schema = "order_id string, batch_id bigint, customer_id string, product_id string, quantity double, unit_price double, date_key int, order_status string, reason string"
    # Made-up orders: every tenth id comes again in the next batch.
    ids = [(f"o{i}", 1) for i in range(30)] + [(f"o{i}", 2) for i in range(0, 30, 10)]
    rows = spark.createDataFrame([{"order_id": o, "batch_id": b, **row} for o, b in ids], schema).coalesce(1)
    stored = spark.createDataFrame([("o5", 0, 1.0, 3.0, 20240102, "ok")], "order_id string, batch_id bigint, quantity double, unit_price double, date_key int, order_status string")
    res = load_order_batches(rows, stored=stored)
    assert res.cached[0].rdd.getNumPartitions() == 1
    assert sorted(r.order_id for r in res.facts.collect()) == sorted(f"o{i}" for i in range(30) if i != 5)
    skipped = sorted((r.order_id, r.loaded_batch_id, r.changed) for r in res.skipped.collect())
    assert skipped == [("o0", 1, False), ("o10", 1, False), ("o20", 1, False), ("o5", 0, True)]
