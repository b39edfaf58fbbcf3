"""Physical plans stay set-based: no cartesian or nested-loop joins, no
row-at-a-time Python, pruned scans."""

from datetime import date

import pytest

from stellate.jobs import reports as report_jobs
from stellate.jobs.common import full_warehouse
from stellate.operators.cleaning import clean_orders
from stellate.operators.facts import resolve_keys
from stellate.operators.keys import key_map
from stellate.plans import reports
from stellate.sources.feeds import read_feed
from tests.conftest import sf

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def wh(spark):
    return full_warehouse(spark, sf("sf0.01"))


def test_reports_have_no_cartesian_or_python(spark, wh):
    folder = sf("sf0.01")
    for df in (
        reports.monthly_sales_summary(wh),
        reports.customer_analysis(wh),
        reports.product_performance(wh),
        reports.revenue_by_country_year(wh),
        report_jobs.order_key_lookup_asof_job(spark, folder),
        report_jobs.revenue_by_city_at_order_time_job(spark, folder),
    ):
        plan = _plan(df)
        assert not any(f in plan for f in FORBIDDEN), plan


def test_range_report_prunes_partitions_and_columns(wh):
    plan = _plan(reports.monthly_sales_summary(wh, date(2023, 1, 1), date(2023, 6, 30)))
    assert "PartitionFilters: [isnotnull(date_month" in plan
    fact_scans = [line for line in plan.splitlines() if "FileScan" in line and "PartitionFilters: [isnotnull(date_month" in line]
    assert len(fact_scans) == 1
    read = fact_scans[0].split("FileScan parquet [")[1].split("]")[0]
    assert "total_amount" in read and "order_status" not in read and "tax_amount" not in read
    assert "order_id" not in read


def test_key_lookup_broadcasts_small_dimensions(spark, wh):
    ok, _ = clean_orders(read_feed(spark, sf("sf0.01"), "order_feed"))
    cmap = key_map(wh.read("dim_customer"), "customer_id", "customer_key")
    pmap = key_map(wh.read("dim_product"), "product_id", "product_key")
    plan = _plan(resolve_keys(ok, cmap, pmap))
    assert plan.count("BroadcastHashJoin") == 2
    assert not any(f in plan for f in FORBIDDEN)
