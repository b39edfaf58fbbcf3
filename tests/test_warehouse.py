"""Replacing tables, type 1 loads over history, and unusual values."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stellate.functions import instant
from stellate.operators.cleaning import clean_customers
from stellate.operators.keys import assign_surrogate_keys
from stellate.operators.scd import build_scd2
from stellate.plans.dimension_load import load_dimension
from stellate.plans.reports import exact_sum
from stellate.plans.warehouse import Warehouse
from stellate.schemas import CUSTOMER, TABLES
from stellate.sources.export import read_csv, write_csv
from stellate.sources.feeds import read_feed
from stellate.sources.landed import parse_json
from tests.conftest import sf

AS_OF = datetime(2026, 1, 5)


def test_failed_overwrite_keeps_the_old_rows(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    row = {"batch_id": 1, "started_at": None}
    wh.overwrite("started_batches", spark.createDataFrame([row], "batch_id long, started_at timestamp"))
    bad = wh.read("started_batches").withColumn("batch_id", F.raise_error(F.lit("no")).cast("long"))
    with pytest.raises(Exception):
        wh.overwrite("started_batches", bad)
    assert wh.read("started_batches").count() == 1
    for n in (2, 3, 4):
        wh.overwrite("started_batches", wh.read("started_batches").withColumn("batch_id", F.lit(n)))
    assert [r["batch_id"] for r in wh.read("started_batches").collect()] == [4]


def test_truncate_whatever_the_overwrite_mode(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.create_tables(["fact_order"])
    wh.append("fact_order", spark.range(1).select(*[F.lit("2024").cast(f.dataType).alias(f.name) for f in TABLES["fact_order"]]))
    assert wh.read("fact_order").count() == 1
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        wh.truncate("fact_order")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert wh.read("fact_order").isEmpty() and wh.exists("fact_order")


def test_type_1_load_leaves_closed_versions_alone(spark, scratch):
    feed = read_feed(spark, sf("sf0.001"), "customer_feed")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.overwrite("dim_customer", build_scd2(clean_customers(feed)[0], CUSTOMER, AS_OF))
    before = wh.read("dim_customer").cache()
    assert before.where("not is_current").count() > 0
    load_dimension(wh, feed.where("batch_id > 100").withColumn("city", F.lit("X")), "customer", "type_1", as_of=datetime(2026, 1, 6))
    after = wh.read("dim_customer")
    key = ["customer_id", "version", "customer_key", "is_current", "effective_date"]
    assert before.select(*key).exceptAll(after.select(*key)).isEmpty() and before.count() == after.count()
    assert before.where("not is_current").exceptAll(after.where("not is_current")).isEmpty()
    assert after.where("is_current and city = 'X'").count() > 0


def test_sums_with_a_very_large_amount(spark):
    df = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("b", 1e30), ("b", 0.5), ("c", None)], "k string, v double")
    got = {r["k"]: r["s"] for r in df.groupBy("k").agg(exact_sum("v").alias("s")).collect()}
    assert got == {"a": 0.3, "b": 1e30, "c": None}


def test_instants_are_wall_clock_times_of_the_session(spark):
    assert spark.range(1).select(instant(datetime(2024, 1, 1)).cast("string")).first()[0] == "2024-01-01 00:00:00"


def test_csv_keeps_empty_text(spark, scratch):
    df = spark.createDataFrame([(1, ""), (2, None), (3, 'a "b", c'), (4, "two\nlines")], "id int, t string")
    write_csv(df.repartition(4), os.path.join(scratch, "csv"))
    assert len([f for f in os.listdir(os.path.join(scratch, "csv")) if f.endswith(".csv")]) == 1
    got = {r["id"]: r["t"] for r in read_csv(spark, os.path.join(scratch, "csv"), df.schema).collect()}
    assert got == {1: "", 2: None, 3: 'a "b", c', 4: "two\nlines"}


def test_json_that_is_none():
    assert parse_json('[{"a": NaN}]', "json_records") == ([], "unparseable")
    assert parse_json("[" * 100_000, "json_records") == ([], "unparseable")
    assert parse_json('[{"a": [1, 2.50, "x"], "b": 1.50}]', "json_records") == ([(1, {"a": '[1, 2.50, "x"]', "b": "1.50"})], "ok")


def test_null_in_required_column_fails_the_write(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "required"))
    wh.create_tables(["dim_customer"])
    row = spark.createDataFrame([(None,) * len(TABLES["dim_customer"])], TABLES["dim_customer"])
    with pytest.raises(Exception, match="dim_customer.customer_key is null"):
        wh.append("dim_customer", row)
    assert wh.read("dim_customer").isEmpty()


def _facts(spark, rows):
    columns = "order_id string, order_key long, date_key int, quantity double"
    df = spark.createDataFrame(rows, columns).withColumn("date_month", F.floor(F.col("date_key") / 100))
    absent = {f.name: F.lit(1).cast(f.dataType) for f in TABLES["fact_order"] if f.name not in df.columns}
    return df.withColumns(absent)


def _files(wh):
    return {f for f in wh.read("fact_order").inputFiles()}


def test_repeated_keys_fail_the_load(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    orders = _facts(spark, [("a", 1, 20240105, 1.0), ("b", 2, 20240106, 1.0), ("a", 3, 20240203, 1.0)]).drop("order_key")
    with pytest.raises(Exception, match="order_id repeated"):
        wh.append("fact_order", assign_surrogate_keys(orders, "order_key", ["order_id"]))
    assert wh.read("fact_order").isEmpty()


def test_tables_read_back_with_any_committer(spark, scratch):
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        wh = Warehouse(spark, os.path.join(scratch, "wh"))
        wh.append("started_batches", spark.createDataFrame([(1, None)], "batch_id long, started_at timestamp"))
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert wh.read("started_batches").count() == 1 and not os.path.exists(os.path.join(wh.path("started_batches"), "_SUCCESS"))


def test_a_dimension_that_fails_its_check_is_never_seen(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.overwrite("started_batches", spark.createDataFrame([(1, None)], "batch_id long, started_at timestamp"))

    def refuse(rows):
        raise ValueError(rows.count())

    with pytest.raises(ValueError, match="2"):
        wh.overwrite("started_batches", spark.range(2).select(F.col("id").alias("batch_id"), F.lit(None).alias("started_at")), check=refuse)
    assert [r["batch_id"] for r in wh.read("started_batches").collect()] == [1]
