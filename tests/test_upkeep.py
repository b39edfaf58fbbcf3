"""Changes to a loaded warehouse, and a warehouse built from landed files."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from stellate.jobs import landed as jobs
from stellate.jobs.common import full_warehouse
from stellate.operators.cleaning import clean_orders
from stellate.plans import reports
from stellate.plans.erasure import erase_customers, inactive_customers
from stellate.plans.warehouse import Warehouse
from stellate.schemas import CUSTOMER, PRODUCT
from stellate.sources.feeds import read_feed
from stellate.sources.landed import parse_landed
from tests.conftest import sf


def filled(spark, folder, root) -> Warehouse:
    full, wh = full_warehouse(spark, folder), Warehouse(spark, root)
    for t in ("dim_customer", "dim_product", "dim_date", "fact_order", "quarantine"):
        wh.append(t, full.read(t))
    return wh


def contents(wh, *tables):
    return {t: sorted(map(str, wh.read(t).collect())) for t in tables}


def test_erasure_keeps_reports_and_leaves_no_copy(spark, scratch):
    wh = filled(spark, sf("sf0.001"), scratch)
    sales = lambda: [reports.monthly_sales_summary(wh).collect(), sorted(reports.revenue_by_country_year(wh).collect())]
    before, names = sales(), {r.customer_id: r.customer_name for r in wh.read("dim_customer").collect()}
    inactive = inactive_customers(wh, datetime(2024, 1, 1)).checkpoint()
    assert erase_customers(wh, inactive, datetime(2026, 1, 6)) == []
    assert sales() == before
    ids = {r[0] for r in inactive.collect()}
    after = wh.read("dim_customer").collect()
    assert ids and {r.customer_id for r in after if r.customer_name == "erased"} == ids < set(names)
    assert len([f for f in os.listdir(f"{scratch}/dim_customer")]) == 1
    once = contents(wh, "dim_customer", "quarantine")
    erase_customers(wh, inactive, datetime(2026, 1, 7))
    assert contents(wh, "dim_customer", "quarantine") == once
    # Another object didn't write the copies that it finds, so it names them.
    other = Warehouse(spark, scratch)
    left = erase_customers(other, inactive, datetime(2026, 1, 8))
    assert [f.split("/")[-2] for f in left] == ["dim_customer", "late_customers", "quarantine"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landed_files_fill_a_warehouse(spark, scale):
    folder = sf(scale)
    files = read_feed(spark, folder, "landed_files")
    received = {r.file_id: (r.received_at, r.file_id) for r in files.select("file_id", "received_at").collect()}
    current = {}
    for spec, job in ((CUSTOMER, jobs.landed_customer_records_job), (PRODUCT, jobs.landed_product_records_job)):
        versions = defaultdict(list)
        for r in sorted(job(spark, folder).collect(), key=lambda r: (received[r.file_id], r.record_index)):
            values = [r[c] for c in spec.tracked]
            if versions[r[spec.business_key]][-1:] != [values]:
                versions[r[spec.business_key]].append(values)
        current[spec.table] = {k: len(v) for k, v in versions.items() if k is not None}
    orders, facts = defaultdict(list), {}
    for r in clean_orders(jobs.landed_order_rows(parse_landed(files)))[0].collect():
        if r.order_id is not None and r.customer_id in current["dim_customer"] and r.product_id in current["dim_product"]:
            orders[received[r.batch_id]].append(r)
    for file in sorted(orders):
        new = [r for r in orders[file] if r.order_id not in facts]
        if max(Counter(r.order_id for r in new).values(), default=0) < 2:
            facts |= {r.order_id: r for r in new}
    got = {r[0]: tuple(r[1:]) for r in jobs.landed_files_warehouse_load_job(spark, folder).collect()}
    assert got == {
        k: (r.batch_id, r.customer_id, current["dim_customer"][r.customer_id], r.product_id, current["dim_product"][r.product_id], r.date_key, r.total_amount)
        for k, r in facts.items()
    }
