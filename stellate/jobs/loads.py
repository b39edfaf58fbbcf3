"""Load jobs: the full and partial fact loads and their audits."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions import instant
from stellate.jobs.common import JOB_AS_OF, fresh_warehouse, full_warehouse
from stellate.jobs.reports import sales_fact_rows
from stellate.operators.cleaning import clean_customers, clean_products
from stellate.operators.joins import lookup_join
from stellate.operators.keys import assign_surrogate_keys, max_key
from stellate.operators.scd import build_scd2
from stellate.operators.quality import scd2_integrity
from stellate.plans import reports
from stellate.plans.full_load import (
    FACT_COLUMNS,
    Feeds,
    append_orders,
    fact_rows,
    load_calendar,
    load_dimension_full,
)
from stellate.plans.warehouse import Warehouse
from stellate.schemas import CUSTOMER, PRODUCT
from stellate.sources.export import read_csv, write_csv
from stellate.sources.feeds import read_feed


def order_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    return full_warehouse(spark, folder).read("order_rejects").select(
        "order_id", "customer_id", "product_id", "batch_id", "reason"
    )


def load_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return full_warehouse(spark, folder).read("load_audit").select(
        "table_name", "rows_read", "rows_rejected", "rows_skipped", "rows_written"
    )


def append_sales(wh: Warehouse, as_of: datetime) -> None:
    """Append the sales rows of facts not in ``fact_sales`` yet."""
    new = sales_fact_rows(wh).join(wh.read("fact_sales").select("sale_id"), "sale_id", "left_anti")
    new = new.checkpoint()
    start = max_key(wh.read("fact_sales"), "sale_key")
    keyed = assign_surrogate_keys(new, "sale_key", ["sale_id"], start)
    wh.append(
        "fact_sales",
        keyed.withColumn("created_at", instant(as_of)).withColumn(
            "date_month", (F.col("date_key") / 100).cast("int")
        ),
    )


def sales_fact_build_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = full_warehouse(spark, folder)
    append_sales(wh, JOB_AS_OF)
    s = wh.read("fact_sales")
    s = lookup_join(s, wh.read("dim_product").select("product_key", "product_id"), "product_key", "left")
    return s.select(
        "sale_id", "product_id", "date_key", "quantity_sold", "unit_price", "total_revenue",
        "cost_of_goods", "gross_profit", "profit_margin",
    )


def product_profit_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = full_warehouse(spark, folder)
    append_sales(wh, JOB_AS_OF)
    s = lookup_join(
        wh.read("fact_sales").select("sale_id", "product_key", "total_revenue", "cost_of_goods", "gross_profit"),
        wh.read("dim_product").select("product_key", "product_id"),
        "product_key",
        "inner",
    )
    agg = s.groupBy("product_id").agg(
        F.count("sale_id").alias("sales"),
        reports.exact_sum("total_revenue").alias("total_revenue"),
        reports.exact_sum("cost_of_goods").alias("cost_of_goods"),
        reports.exact_sum("gross_profit").alias("gross_profit"),
    )
    names = wh.read("dim_product").where("is_current").select("product_id", "product_name")
    return agg.join(names, "product_id", "left").select(
        "product_id", "product_name", "sales", "total_revenue", "cost_of_goods", "gross_profit",
        F.when(F.col("total_revenue") != 0, F.col("gross_profit") / F.col("total_revenue")).alias("profit_margin"),
    )


def fact_key_integrity_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return fact_key_integrity(full_warehouse(spark, folder))


def fact_key_integrity(wh: Warehouse) -> DataFrame:
    """Per fact key column: facts, null keys, dangling keys, keys of non-current rows."""
    f = wh.read("fact_order").select("customer_key", "product_key", "date_key")
    dc = wh.read("dim_customer").select("customer_key", F.col("is_current").alias("_c_cur"))
    dp = wh.read("dim_product").select("product_key", F.col("is_current").alias("_p_cur"))
    dd = wh.read("dim_date").select("date_key", F.lit(True).alias("_d_cur"))
    f = lookup_join(f, dc, "customer_key", "left")
    f = lookup_join(f, dp, "product_key", "left")
    f = f.join(F.broadcast(dd), "date_key", "left")
    aggs = []
    for key, cur, check_current in (
        ("customer_key", "_c_cur", True),
        ("product_key", "_p_cur", True),
        ("date_key", "_d_cur", False),
    ):
        aggs += [
            F.count_if(F.col(key).isNull()).alias(f"{key}__null"),
            F.count_if(F.col(key).isNotNull() & F.col(cur).isNull()).alias(f"{key}__dangling"),
            (F.count_if(F.col(cur) == F.lit(False)) if check_current else F.lit(0).cast("bigint")).alias(
                f"{key}__not_current"
            ),
        ]
    totals = f.agg(F.count(F.lit(1)).alias("facts"), *aggs)
    rows = [
        F.struct(
            F.lit(k).alias("key_column"),
            F.col("facts"),
            F.col(f"{k}__null").alias("null_keys"),
            F.col(f"{k}__dangling").alias("dangling"),
            F.col(f"{k}__not_current").cast("bigint").alias("not_current"),
        )
        for k in ("customer_key", "product_key", "date_key")
    ]
    return totals.select(F.inline(F.array(*rows)))


def scd2_integrity_check_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = full_warehouse(spark, folder)
    out = scd2_integrity(wh.read("dim_customer"), "dim_customer", "customer_id", "customer_key").unionByName(
        scd2_integrity(wh.read("dim_product"), "dim_product", "product_id", "product_key")
    )
    return out


def new_order_keys_job(spark: SparkSession, folder: str, split: datetime = datetime(2024, 1, 1)) -> DataFrame:
    """Order ids of the later delivery that the earlier one has not stored."""
    feed = read_feed(spark, folder, "order_feed").select("order_id", "received_at")
    t = instant(split)
    stored = feed.where(F.col("received_at") < t).select("order_id")
    later = feed.where(F.col("received_at") >= t)
    return later.join(stored, "order_id", "left_anti").groupBy("order_id").agg(F.count(F.lit(1)).alias("rows"))


def fact_batch_duplicate_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Batches refused by the full load, with their duplicated new ids."""
    wh = full_warehouse(spark, folder)
    rej = wh.read("order_rejects").where(F.col("reason") == "duplicate_in_batch").select("order_id", "batch_id")
    rows = rej.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_refused"))
    dup = rej.groupBy("batch_id", "order_id").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2")
    loaded = wh.read("fact_order").select("order_id", F.col("batch_id").alias("_loaded_batch"))
    earlier = dup.join(loaded, "order_id").where(F.col("_loaded_batch") < F.col("batch_id")).select("batch_id", "order_id")
    new_dups = dup.select("batch_id", "order_id").join(earlier, ["batch_id", "order_id"], "left_anti")
    ids = new_dups.groupBy("batch_id").agg(F.count(F.lit(1)).alias("duplicate_ids"))
    return ids.join(rows, "batch_id").select("batch_id", "duplicate_ids", "rows_refused")


def ignored_order_resends_job(spark: SparkSession, folder: str) -> DataFrame:
    return full_warehouse(spark, folder).read("skipped_orders").select(
        "order_id", "batch_id", "loaded_batch_id", "changed"
    )


def load_dimensions_only(spark: SparkSession, wh: Warehouse, feeds: Feeds, as_of: datetime) -> None:
    wh.create_tables()
    load_calendar(wh)
    c, cq = clean_customers(feeds.customers)
    p, pq = clean_products(feeds.products)
    wh.append(
        "quarantine",
        load_dimension_full(wh, c, cq, CUSTOMER, as_of).unionByName(load_dimension_full(wh, p, pq, PRODUCT, as_of)),
    )


def incremental_fact_load_job(
    spark: SparkSession, folder: str, split: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Two fact loads into one table; returns the facts the second appended."""
    wh = fresh_warehouse(spark, "incr-facts", folder)
    feeds = Feeds.from_folder(spark, folder)
    load_dimensions_only(spark, wh, feeds, JOB_AS_OF)
    first_seen = feeds.orders.groupBy("batch_id").agg(F.min("received_at").alias("_first"))
    early = first_seen.where(F.col("_first") < instant(split)).select("batch_id")
    # One row per batch: a bounded broadcast.
    run1 = feeds.orders.join(F.broadcast(early), "batch_id", "left_semi")
    run2 = feeds.orders.join(F.broadcast(early), "batch_id", "left_anti")
    append_orders(wh, run1, JOB_AS_OF)
    second = datetime(2026, 1, 6)
    append_orders(wh, run2, second)
    return (
        wh.read("fact_order")
        .where(F.col("created_at") == instant(second))
        .select("order_id", "batch_id", "total_amount")
    )


def fact_truncate_reload_job(spark: SparkSession, folder: str) -> DataFrame:
    """Empty fact_order and reload the whole order feed into it."""
    wh = fresh_warehouse(spark, "reload", folder)
    feeds = Feeds.from_folder(spark, folder)
    load_dimensions_only(spark, wh, feeds, JOB_AS_OF)
    append_orders(wh, feeds.orders, JOB_AS_OF)
    wh.truncate("fact_order")
    append_orders(wh, feeds.orders, JOB_AS_OF)
    return fact_rows(wh).select(*FACT_COLUMNS)


def surrogate_key_assignment_job(
    spark: SparkSession, folder: str, split: datetime = datetime(2023, 1, 1)
) -> DataFrame:
    """Customer versions keyed over two loads; stored keys never change."""
    wh = fresh_warehouse(spark, "keys", folder)
    wh.create_tables(["dim_customer"])
    clean, _ = clean_customers(read_feed(spark, folder, "customer_feed"))
    t = instant(split)
    wh.overwrite("dim_customer", build_scd2(clean.where(F.col("changed_at") < t), CUSTOMER, JOB_AS_OF))
    stored = wh.read("dim_customer")
    wh.overwrite("dim_customer", build_scd2(clean, CUSTOMER, datetime(2026, 1, 6), stored=stored))
    d = wh.read("dim_customer")
    return d.select(
        "customer_id",
        "version",
        "customer_key",
        F.when(F.col("effective_date") < t, 1).otherwise(2).alias("run"),
    )


REPORTS = {
    "sales_summary": lambda wh, start=None, end=None: reports.monthly_sales_summary(wh, start, end),
    "customer_analysis": lambda wh: reports.customer_analysis(wh),
    "product_performance": lambda wh: reports.product_performance(wh),
    "scd_analysis": lambda wh: reports.change_report(wh, CUSTOMER),
}


def export_report(wh: Warehouse, name: str, path: str, **arguments) -> DataFrame:
    """Write a named report to a CSV folder, passing its arguments through.

    An unknown name fails before anything is written. Returns the report.
    """
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}; expected one of {sorted(REPORTS)}")
    report = REPORTS[name](wh, **arguments)
    write_csv(report, path)
    return report


def report_csv_export_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = full_warehouse(spark, folder)
    out = fresh_warehouse(spark, "export", folder).root + "/sales_summary_csv"
    report = export_report(wh, "sales_summary", out, start=date(2023, 1, 1), end=date(2023, 6, 30))
    return read_csv(spark, out, report.schema).orderBy("year", "month")


# Reference SQL (DuckDB) over the feed tables, for tests of the jobs above.
NEW_ORDER_KEYS_SQL = """
SELECT order_id, count(*) AS rows FROM order_feed
WHERE received_at >= TIMESTAMP '2024-01-01 00:00:00'
  AND order_id NOT IN (SELECT order_id FROM order_feed WHERE received_at < TIMESTAMP '2024-01-01 00:00:00')
GROUP BY order_id
"""
