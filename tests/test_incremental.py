"""Incremental load: reruns change nothing, restarts equal one run."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stellate.plans.full_load import Feeds, fact_rows, full_warehouse_load
from stellate.plans.incremental import run_incremental, step_ranges
from stellate.plans.pending import loadable_orders
from stellate.plans.warehouse import Warehouse
from stellate.sources.feeds import read_feed
from tests.conftest import sf

AS_OF = datetime(2026, 1, 5)


def _snapshot(wh):
    facts = sorted(tuple(r) for r in fact_rows(wh).select("order_id", "order_key", "customer_version", "product_version").collect())
    dims = sorted(tuple(r) for r in wh.read("dim_customer").select("customer_id", "version", "customer_key", "is_current").collect())
    return facts, dims


def test_rerun_changes_nothing(spark, scratch):
    folder = sf("sf0.001")
    feeds = Feeds.from_folder(spark, folder)
    manifest = read_feed(spark, folder, "load_batches")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    run_incremental(spark, feeds, manifest, wh, AS_OF)
    first = _snapshot(wh)
    run_incremental(spark, feeds, manifest, wh, datetime(2026, 1, 6))
    assert _snapshot(wh) == first
    processed = wh.read("processed_batches")
    assert processed.count() == processed.select("batch_id").distinct().count()
    never_closed = manifest.where(F.col("closed_at").isNull()).select("batch_id")
    assert processed.join(never_closed, "batch_id", "left_semi").isEmpty()


class Stopped(Exception):
    pass


def test_stop_before_recording_leaves_nothing_twice_and_other_loads_alone(spark, scratch):
    folder = sf("sf0.001")
    feeds = Feeds.from_folder(spark, folder)
    manifest = read_feed(spark, folder, "load_batches")
    wh = Warehouse(spark, os.path.join(scratch, "both"))
    half = Feeds(feeds.customers, feeds.products, feeds.orders.where("order_id < 'ORD00000001500'"))
    full_warehouse_load(spark, half, wh, datetime(2026, 1, 4))
    facts, dims = _snapshot(wh)
    append = wh.append

    def stopping(table, *args, **kwargs):
        if table == "processed_batches":
            raise Stopped
        return append(table, *args, **kwargs)

    wh.append = stopping
    with pytest.raises(Stopped):
        run_incremental(spark, feeds, manifest, wh, AS_OF)
    wh.append = append
    run_incremental(spark, feeds, manifest, wh, datetime(2026, 1, 6))
    after, dims_after = _snapshot(wh)
    assert facts and set(facts) <= set(after)
    assert {d[:3] for d in dims} <= {d[:3] for d in dims_after}
    ids = [f[0] for f in after]
    assert len(ids) == len(set(ids))
    assert wh.read("fact_order").where(F.col("created_at") == F.lit("2026-01-05").cast("timestamp")).isEmpty()
    run_incremental(spark, feeds, manifest, wh, datetime(2026, 1, 7))
    assert _snapshot(wh) == (after, dims_after)


def test_restart_after_partial_batch_equals_one_run(spark, scratch):
    folder = sf("sf0.001")
    feeds = Feeds.from_folder(spark, folder)
    manifest = read_feed(spark, folder, "load_batches")
    one = Warehouse(spark, os.path.join(scratch, "one"))
    run_incremental(spark, feeds, manifest, one, AS_OF)
    two = Warehouse(spark, os.path.join(scratch, "two"))
    run_incremental(spark, feeds, manifest, two, AS_OF, stop_before=datetime(2023, 1, 1))
    keys_before = {(r.customer_id, r.version): r.customer_key for r in two.read("dim_customer").collect()}
    # A stop inside a batch: a stray fact of an unrecorded batch is left behind.
    stray = two.read("fact_order").limit(1).withColumn("batch_id", F.lit(-7).cast("bigint")).withColumn(
        "order_id", F.lit("STRAY")
    )
    two.append("started_batches", stray.select("batch_id", F.col("created_at").alias("started_at")))
    two.append("fact_order", stray.checkpoint())
    run_incremental(spark, feeds, manifest, two, datetime(2026, 1, 6))
    f1, _ = _snapshot(one)
    f2, _ = _snapshot(two)
    assert [r[0] for r in f1] == [r[0] for r in f2]
    after = {(r.customer_id, r.version): r.customer_key for r in two.read("dim_customer").collect()}
    assert all(after[k] == v for k, v in keys_before.items())


def test_steps_and_runs_retry_and_load_what_one_run_does(spark, scratch):
    folder = sf("sf0.001")
    feeds = Feeds.from_folder(spark, folder)
    manifest = read_feed(spark, folder, "load_batches")

    def loaded(wh):
        facts = fact_rows(wh).select("order_id", "batch_id", "customer_version", "product_version").collect()
        return sorted(map(tuple, facts)), sorted(r.order_id for r in wh.read("pending_orders").collect())

    one = Warehouse(spark, os.path.join(scratch, "whole"))
    run_incremental(spark, feeds, manifest, one, AS_OF, retry=True)
    two = Warehouse(spark, os.path.join(scratch, "steps"))
    run_incremental(spark, feeds, manifest, two, AS_OF, stop_before=datetime(2023, 1, 1), retry=True)
    run_incremental(spark, feeds, manifest, two, datetime(2026, 1, 6), step=8, retry=True)
    assert loaded(two) == loaded(one)
    ids = [r[0] for r in loaded(one)[0]]
    assert len(ids) == len(set(ids))


@pytest.mark.parametrize(("pending", "recorded"), [(0, 0), (7, 0), (3000, 0), (200_000, 0), (200_000, 3000)])
def test_steps_read_stored_rows_a_few_times_at_most(pending, recorded):
    ranges = step_ranges(pending, recorded, 500)
    assert ranges[0][0] == 0 and ranges[-1][1] == pending
    assert all(a[1] == b[0] for a, b in zip(ranges, ranges[1:]))
    assert sum(after for after, _ in ranges) <= 1.5 * pending


def test_deferred_retries_follow_the_batch_order(spark, scratch):
    folder = sf("sf0.001")
    feeds = Feeds.from_folder(spark, folder)
    manifest = read_feed(spark, folder, "load_batches")
    wh = Warehouse(spark, os.path.join(scratch, "d"))
    run = run_incremental(spark, feeds, manifest, wh, AS_OF)
    got = loadable_orders(wh).collect()
    seq = {r.batch_id: r._seq for r in run.batches.collect()}
    regular = {r.order_id: seq[r.batch_id] for r in wh.read("fact_order").collect()}
    pending = {}
    for r in wh.read("pending_orders").collect():
        pending.setdefault(r.order_id, []).append(r)
    assert len({r.order_id for r in got}) == len(got)
    for r in got:
        assert r.order_id in pending
        assert seq[r.loaded_after_batch_id] > seq[r.rejected_batch_id]
        assert regular.get(r.order_id, 10**9) > seq[r.loaded_after_batch_id]
        assert r.customer_version is not None and r.product_version is not None


def test_surrogate_keys_survive_a_second_run(spark, scratch):
    from stellate.operators.cleaning import clean_customers
    from stellate.operators.scd import build_scd2
    from stellate.schemas import CUSTOMER

    folder = sf("sf0.001")
    clean, _ = clean_customers(read_feed(spark, folder, "customer_feed"))
    wh = Warehouse(spark, os.path.join(scratch, "k"))
    wh.create_tables(["dim_customer"])
    cut = F.lit(datetime(2023, 1, 1)).cast("timestamp")
    wh.overwrite("dim_customer", build_scd2(clean.where(F.col("changed_at") < cut), CUSTOMER, AS_OF))
    first = {(r.customer_id, r.version): r.customer_key for r in wh.read("dim_customer").collect()}
    wh.overwrite("dim_customer", build_scd2(clean, CUSTOMER, datetime(2026, 1, 6), stored=wh.read("dim_customer")))
    second = {(r.customer_id, r.version): r.customer_key for r in wh.read("dim_customer").collect()}
    assert len(set(second.values())) == len(second)
    assert all(second[k] == v for k, v in first.items())
    new = [v for k, v in second.items() if k not in first]
    assert new and min(new) > max(first.values())
    whole = {(r.customer_id, r.version) for r in build_scd2(clean, CUSTOMER, AS_OF).collect()}
    assert set(second) == whole
