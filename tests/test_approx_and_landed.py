"""Approximate reports within their stated error; landed orders load by the feed's rules."""

import math

from pyspark.sql import functions as F

from stellate.jobs import landed, reports
from stellate.jobs.common import full_warehouse
from stellate.plans.full_load import fact_rows
from tests.conftest import sf


def test_distinct_customers_within_five_percent(spark):
    folder = sf("sf0.01")
    wh = full_warehouse(spark, folder)
    approx = {(r.year, r.month): r.approx_customers for r in reports.approx_monthly_distinct_customers_job(spark, folder).collect()}
    cal = wh.read("dim_date").select("date_key", "year", "month")
    exact = (
        fact_rows(wh).join(cal, "date_key").groupBy("year", "month").agg(F.count_distinct("customer_id").alias("n")).collect()
    )
    assert len(exact) == len(approx)
    for r in exact:
        assert abs(approx[(r.year, r.month)] - r.n) <= 0.05 * r.n


def test_quantiles_within_one_percent_rank(spark):
    folder = sf("sf0.01")
    wh = full_warehouse(spark, folder)
    got = {r.year: r for r in reports.approx_order_value_quantiles_job(spark, folder).collect()}
    values = {}
    for r in wh.read("fact_order").select("date_key", "total_amount").collect():
        values.setdefault(r.date_key // 10000, []).append(r.total_amount)
    assert set(values) == set(got)
    for year, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[year].n == n
        for q, est in ((0.5, got[year].p50), (0.9, got[year].p90), (0.99, got[year].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, f"{est} is not a value of {year}"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_landed_orders_skip_known_ids_and_load_each_id_once(spark):
    folder = sf("sf0.01")
    feed_facts = {r.order_id for r in fact_rows(full_warehouse(spark, folder)).select("order_id").collect()}
    got = landed.landed_order_load_job(spark, folder).collect()
    ids = [r.order_id for r in got]
    assert len(ids) == len(set(ids))
    assert not feed_facts & set(ids)
    assert all(r.customer_version is not None and r.product_version is not None for r in got)
