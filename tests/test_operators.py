"""Operator tests on small rows built here, including odd ones.

All names, emails and ids below are made up for the tests.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stellate.operators.cleaning import MissingColumnError, clean_customers, clean_orders, clean_products
from stellate.operators.keys import assign_surrogate_keys
from stellate.operators.scd import build_scd2, classify_changes, scd1_upsert
from stellate.plans.warehouse import Warehouse
from stellate.schemas import CUSTOMER, dimension_schema
from stellate.sources.landed import parse_csv, parse_json

AS_OF = datetime(2026, 1, 5)
CUSTOMER_COLS = "customer_id string, name string, email string, phone string, address string, city string, state string, country string, postal_code string, changed_at timestamp, batch_id bigint"


def _cust(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_COLS)


def test_customer_cleaning_trims_unicode_space_and_quarantines(spark):
    t = datetime(2024, 1, 1)
    df = _cust(spark, [
        ("1", "  Ann Lee　", " ANN@Example.COM ", None, None, None, None, None, "00501", t, 1),
        ("2", "Bo Chen\t", None, None, None, None, None, None, None, t, 1),
        ("3", "  \n", "x@y.z", None, None, None, None, None, None, t, 1),
        ("4", None, None, None, None, None, None, None, None, t, 1),
    ])
    ok, q = clean_customers(df)
    got = {r.customer_id: r for r in ok.collect()}
    assert got["1"].customer_name == "Ann Lee" and got["1"].email == "ann@example.com"
    assert got["1"].postal_code == "00501" and got["1"].phone == ""
    assert got["2"].customer_name == "Bo Chen" and got["2"].email is None
    assert sorted(r.customer_id for r in q.collect()) == ["3", "4"]
    again, _ = clean_customers(ok.withColumnRenamed("customer_name", "name"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, ok.collect()))


def test_missing_required_column_raises(spark):
    df = _cust(spark, []).drop("name")
    with pytest.raises(MissingColumnError):
        clean_customers(df)


def test_product_prices_follow_the_numeric_pattern(spark):
    vals = ["129.99", " 5 ", "1,299.00", "1d", "NaN", "n/a", "", None, ".5", "-2e3", "5."]
    rows = [(f"P{i}", "Lamp", None, None, None, v, v, datetime(2024, 1, 1), 1) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "product_id string, name string, category string, subcategory string, brand string, price string, cost string, changed_at timestamp, batch_id bigint")
    ok, _ = clean_products(df)
    got = {r.product_id: r.price for r in ok.collect()}
    assert [got[f"P{i}"] for i in range(len(vals))] == [129.99, 5.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.5, -2000.0, 0.0]


def test_order_cleaning_measures_and_bad_dates(spark):
    rows = [
        ("O1", "1", "10", "2", "50", "2023-01-15", "Completed"),
        ("O2", "2", "10", "abc", "100.5", "2023-01-31 10:11:12", "Cancelled"),
        ("O3", "2", "11", "0", "200", "2023-02-01", None),
        ("O4", "3", "11", "3", None, "2023-02-30", "x"),
        ("O5", "3", "11", "3", "1", "", "x"),
    ]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, product_id string, quantity string, unit_price string, order_date string, status string")
    ok, bad = clean_orders(df)
    got = {r.order_id: r for r in ok.collect()}
    assert (got["O1"].total_amount, got["O1"].date_key) == (100.0, 20230115)
    assert got["O2"].quantity == 1.0 and abs(got["O2"].tax_amount - 10.05) < 1e-9
    assert got["O3"].quantity == 0.0 and got["O3"].order_status is None
    assert got["O1"].shipping_amount == 5.0 and got["O1"].discount_amount == 0.0
    assert sorted(r.order_id for r in bad.collect()) == ["O4", "O5"]


def _fixture_d(spark):
    """Stored state then a batch: email tracked, city not."""
    t0, t1 = datetime(2024, 1, 1), datetime(2024, 2, 1)
    stored = [("1", "a", "Austin"), ("2", "b", "Boston"), ("3", "c", "Cary")]
    batch = [("1", "a", "Dallas"), ("2", "b2", "Boston"), ("2", "b2", "Reno"), ("2", "b", "Boston"), ("4", None, "Erie"), ("4", None, "Erie")]
    rows = [(k, "N", e, "", "", c, "", "", "", t0, 1) for k, e, c in stored]
    rows += [(k, "N", e, "", "", c, "", "", "", t1.replace(day=i + 1), 2) for i, (k, e, c) in enumerate(batch)]
    rows[-1] = rows[-2]  # an exact copy of key 4's record
    return clean_customers(_cust(spark, rows))[0]


def test_type2_history_fixture(spark):
    spec = CUSTOMER.with_tracked(["email"])
    dim = build_scd2(_fixture_d(spark), spec, AS_OF).collect()
    by = {}
    for r in dim:
        by.setdefault(r.customer_id, []).append(r)
    v = {k: sorted(rs, key=lambda r: r.version) for k, rs in by.items()}
    assert [(r.email, r.city) for r in v["1"]] == [("a", "Austin")]
    assert [(r.email, r.city, r.is_current) for r in v["2"]] == [("b", "Boston", False), ("b2", "Boston", False), ("b", "Boston", True)]
    assert [(r.email, r.city) for r in v["4"]] == [(None, "Erie")]
    for rs in v.values():
        assert sum(r.is_current for r in rs) == 1
        for a, b in zip(rs, rs[1:]):
            assert a.end_date == b.effective_date
    keys = [r.customer_key for r in dim]
    assert len(set(keys)) == len(keys)


def test_change_classification_fixture(spark):
    spec = CUSTOMER.with_tracked(["email"])
    got = {(r.customer_id, r.changed_at.day if r.batch_id == 2 else 0): r.change_type for r in classify_changes(_fixture_d(spark), spec).collect()}
    assert got[("1", 1)] == "untracked_only"
    assert got[("2", 2)] == "changed" and got[("2", 3)] == "untracked_only" and got[("2", 4)] == "changed"
    assert got[("4", 5)] == "new"


def test_type1_overwrites_nulls_and_keeps_keys(spark, scratch):
    wh = Warehouse(spark, scratch)
    empty = spark.createDataFrame([], dimension_schema(CUSTOMER))
    t = datetime(2024, 1, 1)
    first = clean_customers(_cust(spark, [("3", "C", "c@x", "", "", "Cary", "", "", "", t, 1)]))[0]
    d1 = scd1_upsert(empty, first, CUSTOMER, AS_OF)
    wh.overwrite("dim_customer", d1)
    later = clean_customers(_cust(spark, [("3", "C", None, "", "", "Cary", "", "", "", t.replace(month=2), 2), ("5", "E", None, "", "", "", "", "", "", t, 2)]))[0]
    d2 = scd1_upsert(wh.read("dim_customer"), later, CUSTOMER, datetime(2026, 1, 6)).collect()
    by = {r.customer_id: r for r in d2}
    assert by["3"].email is None and by["3"].customer_key == d1.collect()[0].customer_key
    assert by["3"].created_at == AS_OF and by["3"].updated_at == datetime(2026, 1, 6)
    assert by["5"].customer_key > by["3"].customer_key


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(500).select(F.col("id").cast("string").alias("k"))
    a = {r.k: r.key for r in assign_surrogate_keys(df.repartition(7), "key", ["k"], 10).collect()}
    b = {r.k: r.key for r in assign_surrogate_keys(df.repartition(2), "key", ["k"], 10).collect()}
    assert a == b and sorted(a.values()) == list(range(11, 511))


def test_csv_and_json_bodies():
    recs, status, dropped = parse_csv('id,name\r\n1,"a ""q"", b\nc"\r\nNA,"NA"\r\n1,2,3\r\n9,cut')
    assert status == "truncated" and dropped == 2
    assert recs == [(1, {"id": "1", "name": 'a "q", b\nc'}), (2, {"id": None, "name": "NA"})]
    rows, status = parse_json('[{"id": 1, "address": {"city": "X"}}, {"id": 2}]', "json_records")
    assert status == "ok" and rows == [(1, {"id": "1", "address.city": "X"}), (2, {"id": "2"})]
    rows, status = parse_json('{"id": [1, 2], "name": ["a", "b"]}', "json_columns")
    assert rows == [(1, {"id": "1", "name": "a"}), (2, {"id": "2", "name": "b"})]
    assert parse_json('[{"id": 1}', "json_records")[1] == "unparseable"


def test_order_texts_are_parsed_once(spark, scratch):
    texts = "order_id string, customer_id string, product_id string, quantity string, unit_price string, order_date string"
    rows = [
        ("a", "c", "p", "2", "1.5", "2024-02-29"),
        ("b", "c", "p", " 2\n", "1d", "2024-02-29 23:59:59"),
        ("c", "c", "p", None, " 1.5", "2023-02-29"),
        ("d", "c", "p", "2", "1.5", "2024-02-29\n"),
    ]
    spark.createDataFrame(rows, texts).write.parquet(f"{scratch}/orders")
    ok, bad = clean_orders(spark.read.parquet(f"{scratch}/orders"))
    got = sorted(tuple(r) for r in ok.select("order_id", "quantity", "total_amount", "date_key").collect())
    assert got == [("a", 2.0, 3.0, 20240229), ("b", 2.0, 0.0, 20240229)]
    assert sorted((r.order_id, r.total_amount) for r in bad.collect()) == [("c", 1.5), ("d", 3.0)]
    # Two patterns for each number, and one for the date, which the filter tests too.
    plan = ok._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") <= 6
