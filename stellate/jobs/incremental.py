"""Incremental load jobs: manifest-ordered batches, restarts, batch audits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions import instant
from stellate.jobs.cleaning import CLEAN_CUSTOMERS_SQL as _CLEAN_CUSTOMERS
from stellate.jobs.cleaning import CLEAN_ORDERS_SQL as _CLEAN_ORDERS
from stellate.jobs.cleaning import CLEAN_PRODUCTS_SQL as _CLEAN_PRODUCTS
from stellate.jobs.common import JOB_AS_OF, fresh_warehouse, job_root
from stellate.plans import reports
from stellate.plans.full_load import Feeds, fact_rows
from stellate.plans.incremental import run_incremental
from stellate.plans.pending import retry_pending_orders
from stellate.plans.warehouse import Warehouse
from stellate.session import apply_recommended_conf
from stellate.sources.feeds import read_feed

INCREMENTAL_COLUMNS = [
    "order_id", "customer_id", "customer_version", "product_id", "product_version",
    "date_key", "total_amount", "batch_id",
]

_runs: dict[str, object] = {}


def incremental_warehouse(spark: SparkSession, folder: str) -> tuple[Warehouse, object]:
    """The warehouse after one incremental run over ``folder``, built once per application."""
    apply_recommended_conf(spark)
    root = job_root(spark, "incremental", folder)
    wh = Warehouse(spark, root)
    if root not in _runs:
        feeds = Feeds.from_folder(spark, folder)
        _runs[root] = run_incremental(spark, feeds, read_feed(spark, folder, "load_batches"), wh, JOB_AS_OF)
    return wh, _runs[root]


def incremental_warehouse_load_job(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = incremental_warehouse(spark, folder)
    return fact_rows(wh).select(*INCREMENTAL_COLUMNS)


def warehouse_load_restart_job(
    spark: SparkSession, folder: str, stop: datetime = datetime(2023, 1, 1)
) -> DataFrame:
    """Stop after the batches opened before ``stop``, leave a half-written
    batch behind, then resume over the same input and stored state."""
    wh = fresh_warehouse(spark, "restart", folder)
    feeds = Feeds.from_folder(spark, folder)
    manifest = read_feed(spark, folder, "load_batches")
    run_incremental(spark, feeds, manifest, wh, JOB_AS_OF, stop_before=stop)
    # A stop inside the next batch: its facts are written, the batch is not recorded.
    nxt = (
        manifest.where(F.col("closed_at").isNotNull() & (F.col("entity") == "orders"))
        .where(F.col("opened_at") >= F.lit(stop).cast("timestamp"))
        .orderBy("opened_at", "batch_id")
        .limit(1)
        .select("batch_id")
    )
    partial = feeds.orders.join(nxt, "batch_id", "left_semi").select(
        F.lit(-1).cast("bigint").alias("order_key"), "order_id", F.lit(-1).cast("bigint").alias("customer_key"),
        F.lit(-1).cast("bigint").alias("product_key"), F.lit(0).alias("date_key"),
        F.lit(0.0).alias("quantity"), F.lit(0.0).alias("unit_price"),
        F.lit(0.0).alias("total_amount"), F.lit(0.0).alias("discount_amount"),
        F.lit(None).cast("double").alias("tax_amount"), F.lit(5.0).alias("shipping_amount"),
        F.col("status").alias("order_status"), instant(JOB_AS_OF).alias("created_at"),
        "batch_id", F.lit(None).cast("int").alias("date_month"),
    )
    wh.append("started_batches", nxt.select("batch_id", instant(JOB_AS_OF).alias("started_at")))
    wh.append("fact_order", partial)
    run_incremental(spark, feeds, manifest, wh, datetime(2026, 1, 6))
    return fact_rows(wh).select(*INCREMENTAL_COLUMNS)


def customer_analysis_all_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = incremental_warehouse(spark, folder)
    return reports.customer_analysis(wh, all_versions=True)


def dimension_batch_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per applied customer batch: records, first versions, next versions, discards."""
    _, run = incremental_warehouse(spark, folder)
    applied = run.batches.where(F.col("entity") == "customers").select("batch_id")
    counts = run.customer_fold.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("action") == "first").alias("opened_first"),
        F.count_if(F.col("action") == "next").alias("opened_next"),
        F.count_if(F.col("action").isin("late", "unchanged")).alias("discarded"),
    )
    zero = F.lit(0).cast("bigint")
    return applied.join(counts, "batch_id", "left").select(
        "batch_id",
        *[F.coalesce(c, zero).alias(c) for c in ("records", "opened_first", "opened_next", "discarded")],
    )


def deferred_order_retry_job(spark: SparkSession, folder: str) -> DataFrame:
    """The incremental load with pending orders retried after later batches."""
    src, _ = incremental_warehouse(spark, folder)
    wh = fresh_warehouse(spark, "deferred", folder)
    wh.create_tables()
    for t in ("dim_customer", "dim_product", "dim_date", "fact_order", "pending_orders", "processed_batches"):
        wh.append(t, src.read(t))
    return retry_pending_orders(wh, JOB_AS_OF).select(
        "order_id", "rejected_batch_id", "loaded_after_batch_id", "customer_version", "product_version"
    )


# Reference SQL (DuckDB) over the feed tables, for tests of the jobs above.
# Closed manifest batches apply in (opened_at, batch_id) order. A recursive
# step per record folds each key's records in apply order, discarding late
# records; an order of batch s takes the versions current before s; order
# batches then refuse and skip as in the full load, in apply order.


def _fold_sql(name: str, clean_sql: str, entity: str, key: str, tracked: list[str], untracked: list[str]) -> str:
    opens = (
        f"(r.changed_at > s.eff AND ({', '.join('r.' + c for c in tracked)}) "
        f"IS DISTINCT FROM ({', '.join('s.' + c for c in tracked)}))"
    )
    kept = tracked + untracked
    carried = ", ".join(f"CASE WHEN {opens} THEN r.{c} ELSE s.{c} END" for c in kept)
    return f"""
{name}_r AS (
  SELECT c.*, m.seq, row_number() OVER (PARTITION BY c.{key} ORDER BY m.seq, c.changed_at) AS rn
  FROM ({clean_sql}) c JOIN m USING (batch_id) WHERE m.entity = '{entity}'),
{name}_s({key}, rn, {', '.join(kept)}, eff, version, seq, batch_id, opened) AS (
  SELECT {key}, rn, {', '.join(kept)}, changed_at, 1, seq, batch_id, true FROM {name}_r WHERE rn = 1
  UNION ALL
  SELECT r.{key}, r.rn, {carried},
         CASE WHEN {opens} THEN r.changed_at ELSE s.eff END,
         CASE WHEN {opens} THEN s.version + 1 ELSE s.version END,
         r.seq, r.batch_id, {opens}
  FROM {name}_s s JOIN {name}_r r ON r.{key} = s.{key} AND r.rn = s.rn + 1),
{name}_v AS (
  SELECT {key}, version, {', '.join(kept)}, seq AS from_seq,
         lead(seq) OVER (PARTITION BY {key} ORDER BY version) AS to_seq,
         eff AS effective_date, lead(eff) OVER (PARTITION BY {key} ORDER BY version) AS end_date
  FROM {name}_s WHERE opened)"""


INCREMENTAL_LOAD_SQL = f"""
WITH RECURSIVE
m AS (SELECT batch_id, entity, row_number() OVER (ORDER BY opened_at, batch_id) AS seq
      FROM load_batches WHERE closed_at IS NOT NULL),
{_fold_sql("cu", _CLEAN_CUSTOMERS, "customers", "customer_id", ["customer_name", "email", "phone", "address"], ["city", "country"])},
{_fold_sql("pr", _CLEAN_PRODUCTS, "products", "product_id", ["product_name", "category", "brand", "price"], [])},
o AS (SELECT c.*, m.seq AS i FROM ({_CLEAN_ORDERS}) c JOIN m USING (batch_id) WHERE m.entity = 'orders'),
sb AS (
  SELECT o.*, cv.version AS customer_version, pv.version AS product_version FROM o
  JOIN cu_v cv ON cv.customer_id = o.customer_id AND cv.from_seq < o.i AND (cv.to_seq IS NULL OR o.i <= cv.to_seq)
  JOIN pr_v pv ON pv.product_id = o.product_id AND pv.from_seq < o.i AND (pv.to_seq IS NULL OR o.i <= pv.to_seq)),
steps(i, refused) AS (
  SELECT 0, []::BIGINT[]
  UNION ALL
  SELECT st.i + 1,
         CASE WHEN EXISTS (
             SELECT x.order_id FROM sb x
             WHERE x.i = st.i + 1
               AND NOT EXISTS (SELECT 1 FROM sb y WHERE y.order_id = x.order_id AND y.i <= st.i
                               AND NOT list_contains(st.refused, y.i))
             GROUP BY x.order_id HAVING count(*) >= 2)
              THEN list_append(st.refused, st.i + 1) ELSE st.refused END
  FROM steps st WHERE st.i < (SELECT coalesce(max(seq), 0) FROM m)),
refused AS (SELECT unnest(refused) AS i FROM steps WHERE i = (SELECT coalesce(max(seq), 0) FROM m)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY i) AS rk
           FROM sb WHERE i NOT IN (SELECT i FROM refused)),
facts AS (SELECT * FROM ranked WHERE rk = 1)
"""

INCREMENTAL_WAREHOUSE_LOAD_SQL = INCREMENTAL_LOAD_SQL + """
SELECT order_id, customer_id, customer_version, product_id, product_version, date_key, total_amount, batch_id
FROM facts
"""

DIMENSION_BATCH_SPLIT_SQL = INCREMENTAL_LOAD_SQL + """
SELECT m.batch_id, count(r.rn) AS records,
       count(*) FILTER (WHERE s.opened AND s.version = 1) AS opened_first,
       count(*) FILTER (WHERE s.opened AND s.version > 1) AS opened_next,
       count(r.rn) - count(*) FILTER (WHERE s.opened) AS discarded
FROM m LEFT JOIN cu_r r USING (batch_id) LEFT JOIN cu_s s ON s.customer_id = r.customer_id AND s.rn = r.rn
WHERE m.entity = 'customers' GROUP BY m.batch_id
"""

CUSTOMER_ANALYSIS_ALL_VERSIONS_SQL = INCREMENTAL_LOAD_SQL + """
SELECT coalesce(any_value(c.customer_name), '') AS customer_name, coalesce(any_value(c.city), '') AS city,
       coalesce(any_value(c.country), '') AS country, count(DISTINCT f.order_id) AS total_orders,
       CAST(sum(CAST(f.total_amount AS DECIMAL(38,10))) AS DOUBLE) AS total_spent,
       CAST(sum(CAST(f.total_amount AS DECIMAL(38,10))) AS DOUBLE) / count(f.total_amount) AS avg_order_value,
       TIMESTAMP '2026-01-05 00:00:00' AS last_order_date
FROM facts f JOIN cu_v c ON c.customer_id = f.customer_id AND c.to_seq IS NULL
GROUP BY f.customer_id
"""
