"""Report jobs over the fully loaded warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions.text import UNICODE_WHITESPACE
from stellate.jobs.cleaning import ORDER_DAY_SQL as _ORDER_DAY
from stellate.jobs.cleaning import CLEAN_CUSTOMERS_SQL as _CLEAN_CUSTOMERS
from stellate.jobs.cleaning import CLEAN_PRODUCTS_SQL as _CLEAN_PRODUCTS
from stellate.jobs.cleaning import CLEAN_ORDERS_SQL as _CLEAN_ORDERS
from stellate.jobs.common import full_warehouse
from stellate.jobs.dimensions import CUSTOMER_HISTORY_SQL as _HC
from stellate.jobs.dimensions import PRODUCT_HISTORY_SQL as _HP
from stellate.operators.joins import asof_join, lookup_join
from stellate.operators.cleaning import clean_orders
from stellate.plans import affinity, changes, reports
from stellate.plans.full_load import FACT_COLUMNS, fact_rows
from stellate.sources.feeds import read_feed


def monthly_sales_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_sales_summary(full_warehouse(spark, folder))


def monthly_sales_summary_range_job(
    spark: SparkSession, folder: str, start: date = date(2023, 1, 1), end: date = date(2023, 6, 30)
) -> DataFrame:
    return reports.monthly_sales_summary(full_warehouse(spark, folder), start, end)


def revenue_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_trend(full_warehouse(spark, folder))


def customer_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_analysis(full_warehouse(spark, folder))


def product_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_performance(full_warehouse(spark, folder))


def price_change_sales_effect_job(spark: SparkSession, folder: str) -> DataFrame:
    return changes.price_change_effect(full_warehouse(spark, folder))


def active_customers_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return changes.active_customers(full_warehouse(spark, folder))


def order_status_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    return changes.status_shares(full_warehouse(spark, folder))


def customer_segment_migration_job(spark: SparkSession, folder: str) -> DataFrame:
    return changes.segment_migration(full_warehouse(spark, folder))


def sales_against_list_price_job(spark: SparkSession, folder: str) -> DataFrame:
    return changes.sales_against_list_price(full_warehouse(spark, folder))


def products_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.products_bought_together(full_warehouse(spark, folder))


def customer_segment_assignment_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_segment_assignment(full_warehouse(spark, folder))


def customer_segment_shares_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_segment_shares(full_warehouse(spark, folder))


def revenue_by_category_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_category_month(full_warehouse(spark, folder))


def revenue_by_country_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_country_year(full_warehouse(spark, folder))


def weekend_weekday_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekend_weekday_revenue(full_warehouse(spark, folder))


def orders_outside_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orders_outside_calendar(full_warehouse(spark, folder))


def approx_monthly_distinct_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_monthly_distinct_customers(full_warehouse(spark, folder))


def approx_order_value_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_order_value_quantiles(full_warehouse(spark, folder))


def full_warehouse_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return fact_rows(full_warehouse(spark, folder)).select(*FACT_COLUMNS)


def order_key_lookup_asof_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact with the customer and product versions valid on its order date."""
    wh = full_warehouse(spark, folder)
    f = fact_rows(wh).select("order_id", "customer_id", "product_id", "date_key")
    f = f.withColumn("order_date", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")).withColumn(
        "_at", F.col("order_date").cast("timestamp")
    )
    dc = wh.read("dim_customer").select(
        "customer_id", F.col("version").alias("customer_version"), "effective_date", "end_date"
    )
    dp = wh.read("dim_product").select(
        "product_id", F.col("version").alias("product_version"), "effective_date", "end_date"
    )
    f = asof_join(f, dc, "customer_id", "_at").drop("effective_date", "end_date")
    f = asof_join(f, dp, "product_id", "_at")
    return f.select("order_id", "customer_id", "customer_version", "product_id", "product_version", "order_date")


def revenue_by_city_at_order_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly revenue by the city a customer lived in on the order date."""
    wh = full_warehouse(spark, folder)
    f = fact_rows(wh).select("order_id", "customer_id", "date_key", "total_amount")
    f = f.withColumn("_at", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").cast("timestamp"))
    dc = wh.read("dim_customer").select("customer_id", "city", "effective_date", "end_date")
    f = asof_join(f, dc, "customer_id", "_at")
    return f.groupBy((F.col("date_key") / 10000).cast("int").alias("year"), "city").agg(
        reports.order_count().alias("total_orders"),
        reports.exact_sum("total_amount").alias("total_revenue"),
    )


def late_arriving_orders_job(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    ok, _ = clean_orders(read_feed(spark, folder, "order_feed"))
    lag = F.datediff(F.to_date("received_at"), F.col("order_date"))
    return ok.select("order_id", "batch_id", "order_date", "received_at", lag.alias("lag_days")).where(
        F.col("lag_days") > days
    )


def sales_fact_rows(wh) -> DataFrame:
    """The sales fact derived from the stored order facts."""
    f = wh.read("fact_order").select(
        "order_id", "customer_key", "product_key", "date_key", "quantity", "unit_price", "total_amount"
    )
    dp = wh.read("dim_product").select("product_key", "product_id", "cost")
    f = lookup_join(f, dp, "product_key", "left")
    cogs = F.col("quantity") * F.coalesce(F.col("cost"), F.lit(0.0))
    return f.select(
        F.col("order_id").alias("sale_id"),
        "customer_key",
        "product_key",
        "product_id",
        "date_key",
        F.col("quantity").alias("quantity_sold"),
        "unit_price",
        F.col("total_amount").alias("total_revenue"),
        cogs.alias("cost_of_goods"),
        (F.col("total_amount") - cogs).alias("gross_profit"),
        F.when(F.col("total_amount") != 0, (F.col("total_amount") - cogs) / F.col("total_amount")).alias(
            "profit_margin"
        ),
    )


# Reference SQL (DuckDB) over the feed tables, for tests of the jobs above.
# FULL_LOAD_SQL states the full load: batches in ascending batch_id, a batch
# refused when a not-yet-loaded id occurs twice among its surviving rows (a
# recursive step per batch carries the refused list), the first accepted row
# of an id loaded, later ones skipped.


def _xsum(col: str) -> str:
    """Exact sum in SQL: decimals summed, returned as a double (as the jobs do)."""
    return f"CAST(sum(CAST({col} AS DECIMAL(38,10))) AS DOUBLE)"


def _xavg(col: str) -> str:
    return f"(CAST(sum(CAST({col} AS DECIMAL(38,10))) AS DOUBLE) / count({col}))"


FULL_LOAD_SQL = f"""
WITH RECURSIVE
c AS ({_CLEAN_ORDERS}),
hc AS ({_HC}),
hp AS ({_HP}),
cc AS (SELECT customer_id, version AS customer_version FROM hc WHERE is_current),
pc AS (SELECT product_id, version AS product_version FROM hp WHERE is_current),
s AS (SELECT c.*, cc.customer_version, pc.product_version FROM c JOIN cc USING (customer_id) JOIN pc USING (product_id)),
b AS (SELECT batch_id, CAST(row_number() OVER (ORDER BY batch_id) AS INTEGER) AS i FROM (SELECT DISTINCT batch_id FROM s)),
sb AS (SELECT s.*, b.i FROM s JOIN b USING (batch_id)),
steps(i, refused) AS (
  SELECT 0, []::INTEGER[]
  UNION ALL
  SELECT st.i + 1,
         CASE WHEN EXISTS (
             SELECT x.order_id FROM sb x
             WHERE x.i = st.i + 1
               AND NOT EXISTS (SELECT 1 FROM sb y WHERE y.order_id = x.order_id AND y.i <= st.i
                               AND NOT list_contains(st.refused, y.i))
             GROUP BY x.order_id HAVING count(*) >= 2)
              THEN list_append(st.refused, st.i + 1) ELSE st.refused END
  FROM steps st WHERE st.i < (SELECT coalesce(max(i), 0) FROM b)),
refused AS (SELECT unnest(refused) AS i FROM steps WHERE i = (SELECT coalesce(max(i), 0) FROM b)),
acc AS (SELECT * FROM sb WHERE i NOT IN (SELECT i FROM refused)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY i) AS rk FROM acc),
facts AS (SELECT * FROM ranked WHERE rk = 1),
cal AS (
  SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         monthname(d) AS month_name, isodow(d) IN (6, 7) AS is_weekend,
         CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key
  FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) t(d))
"""

FULL_WAREHOUSE_LOAD_SQL = FULL_LOAD_SQL + f"""
SELECT order_id, customer_id, customer_version, product_id, product_version, date_key, quantity,
       unit_price, total_amount, tax_amount, order_status, batch_id FROM facts
"""

ORDER_CORRECTIONS_SQL = FULL_LOAD_SQL + """,
l AS (SELECT *, true AS found FROM ranked WHERE rk > 1
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC, received_at DESC NULLS LAST,
              quantity DESC NULLS LAST, unit_price DESC NULLS LAST, date_key DESC, order_status DESC NULLS LAST) = 1)
SELECT f.order_id,
       CASE WHEN found THEN l.quantity ELSE f.quantity END AS quantity,
       CASE WHEN found THEN l.unit_price ELSE f.unit_price END AS unit_price,
       CASE WHEN found THEN l.total_amount ELSE f.total_amount END AS total_amount,
       CASE WHEN found THEN l.tax_amount ELSE f.tax_amount END AS tax_amount,
       CASE WHEN found THEN l.date_key ELSE f.date_key END AS date_key,
       CASE WHEN found THEN l.order_status ELSE f.order_status END AS order_status,
       l.batch_id AS corrected_by_batch_id
FROM facts f LEFT JOIN l USING (order_id)
"""

PRICE_CHANGE_SALES_EFFECT_SQL = FULL_LOAD_SQL + """,
readable AS (SELECT product_id, version, CAST(effective_date AS DATE) AS changed_on, price AS new_price,
                    lag(price) OVER (PARTITION BY product_id ORDER BY version) AS old_price FROM hp WHERE price <> 0),
sold AS (SELECT product_id, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day,
                CAST(quantity AS DECIMAL(38,10)) AS units, CAST(total_amount AS DECIMAL(38,10)) AS revenue FROM facts)
SELECT r.product_id, version, changed_on, old_price, new_price,
       CAST(coalesce(sum(units) FILTER (day < changed_on), 0) AS DOUBLE) AS units_before,
       CAST(coalesce(sum(units) FILTER (day >= changed_on), 0) AS DOUBLE) AS units_after,
       CAST(coalesce(sum(revenue) FILTER (day < changed_on), 0) AS DOUBLE) AS revenue_before,
       CAST(coalesce(sum(revenue) FILTER (day >= changed_on), 0) AS DOUBLE) AS revenue_after
FROM readable r LEFT JOIN sold s ON r.product_id = s.product_id AND day BETWEEN changed_on - 30 AND changed_on + 29
WHERE new_price <> old_price GROUP BY ALL
"""

ACTIVE_CUSTOMERS_BY_MONTH_SQL = FULL_LOAD_SQL + """,
months AS (SELECT DISTINCT year, month, year * 12 + month AS m FROM cal),
seen AS (SELECT DISTINCT customer_id, year * 12 + month AS m FROM facts JOIN cal USING (date_key)),
act AS (SELECT DISTINCT customer_id, months.m FROM months JOIN seen ON seen.m BETWEEN months.m - 11 AND months.m)
SELECT year, month, (SELECT count(*) FROM act WHERE act.m = months.m) AS active,
       (SELECT count(*) FROM act WHERE act.m = months.m AND customer_id NOT IN (SELECT customer_id FROM act b WHERE b.m = months.m - 1)) AS gained,
       (SELECT count(*) FROM act WHERE act.m = months.m - 1 AND customer_id NOT IN (SELECT customer_id FROM act b WHERE b.m = months.m)) AS lapsed
FROM months
"""

ORDER_STATUS_FUNNEL_SQL = FULL_LOAD_SQL + f"""
SELECT year, month, nullif(lower(trim(order_status, '{UNICODE_WHITESPACE}')), '') AS status, count(*) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS share
FROM facts JOIN cal USING (date_key) GROUP BY 1, 2, 3
"""

CUSTOMER_SEGMENT_MIGRATION_SQL = FULL_LOAD_SQL + f""",
spent AS (SELECT customer_id, year, {_xsum("total_amount")} AS spent FROM facts JOIN cal USING (date_key) GROUP BY ALL),
seg AS (SELECT customer_id, year, CASE WHEN spent <= 0 THEN 'None' WHEN spent <= 100 THEN 'Bronze' WHEN spent <= 500 THEN 'Silver'
               WHEN spent <= 1000 THEN 'Gold' ELSE 'Platinum' END AS segment FROM spent)
SELECT coalesce(b.year, a.year + 1) AS year, coalesce(a.segment, 'None') AS from_segment,
       coalesce(b.segment, 'None') AS to_segment, count(*) AS customers
FROM seg a FULL JOIN seg b ON a.customer_id = b.customer_id AND b.year = a.year + 1
WHERE coalesce(b.year, a.year + 1) BETWEEN 2021 AND 2025 GROUP BY ALL
"""

SALES_AGAINST_LIST_PRICE_SQL = FULL_LOAD_SQL + f""",
sold AS (SELECT f.*, v.price, coalesce(v.price <> 0 AND f.unit_price <> 0, false) AS ok
         FROM facts f LEFT JOIN hp v ON v.product_id = f.product_id AND v.effective_date <= CAST(f.order_date AS TIMESTAMP)
              AND (v.end_date IS NULL OR CAST(f.order_date AS TIMESTAMP) < v.end_date))
SELECT product_id, CAST(date_key // 10000 AS INTEGER) AS year, count(*) FILTER (ok) AS compared,
       count(*) FILTER (NOT ok) AS not_compared, count(*) FILTER (ok AND unit_price < price) AS below_list,
       coalesce({_xsum("CASE WHEN ok THEN total_amount END")}, 0) AS charged,
       coalesce({_xsum("CASE WHEN ok THEN quantity * price END")}, 0) AS at_list
FROM sold GROUP BY ALL
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = FULL_LOAD_SQL + """,
bought AS (SELECT DISTINCT customer_id, product_id FROM facts),
n AS (SELECT count(DISTINCT customer_id) AS n FROM bought),
k AS (SELECT product_id, count(*) AS k FROM bought GROUP BY ALL),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers
      FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT p.*, ka.k AS customers_a, kb.k AS customers_b, customers * n / (ka.k * kb.k) AS lift
FROM p JOIN k ka ON ka.product_id = product_a JOIN k kb ON kb.product_id = product_b, n WHERE customers * 200 >= n
"""

ORDER_REJECTS_SQL = FULL_LOAD_SQL + f"""
SELECT order_id, customer_id, product_id, batch_id, 'bad_date' AS reason FROM order_feed
WHERE ({_ORDER_DAY}) IS NULL
UNION ALL
SELECT order_id, customer_id, product_id, batch_id,
       CASE WHEN customer_id NOT IN (SELECT customer_id FROM cc) THEN 'unknown_customer' ELSE 'unknown_product' END
FROM c WHERE customer_id NOT IN (SELECT customer_id FROM cc) OR product_id NOT IN (SELECT product_id FROM pc)
UNION ALL
SELECT order_id, customer_id, product_id, batch_id, 'duplicate_in_batch' FROM sb WHERE i IN (SELECT i FROM refused)
"""


def _monthly(bounds: str = "") -> str:
    return FULL_LOAD_SQL + f"""
SELECT cal.year, cal.month, cal.month_name, count(DISTINCT order_id) AS total_orders,
       {_xsum("total_amount")} AS total_revenue, {_xavg("total_amount")} AS avg_order_value,
       {_xsum("quantity")} AS total_quantity_sold
FROM facts JOIN cal USING (date_key) {bounds}
GROUP BY ALL ORDER BY 1, 2
"""


MONTHLY_SALES_SUMMARY_SQL = _monthly()
MONTHLY_SALES_SUMMARY_RANGE_SQL = _monthly("WHERE cal.date BETWEEN DATE '2023-01-01' AND DATE '2023-06-30'")
REVENUE_TREND_SQL = f"SELECT year, month, month_name, total_revenue FROM ({MONTHLY_SALES_SUMMARY_SQL})"

CUSTOMER_SPEND_SQL = FULL_LOAD_SQL + f"""
SELECT customer_id, any_value(coalesce(h.customer_name, '')) AS customer_name,
       any_value(coalesce(h.city, '')) AS city, any_value(coalesce(h.country, '')) AS country,
       count(DISTINCT order_id) AS total_orders, {_xsum("total_amount")} AS total_spent,
       {_xavg("total_amount")} AS avg_order_value, TIMESTAMP '2026-01-05 00:00:00' AS last_order_date
FROM facts JOIN hc h USING (customer_id) WHERE h.is_current GROUP BY customer_id
"""

CUSTOMER_ANALYSIS_SQL = f"""
SELECT customer_name, city, country, total_orders, total_spent, avg_order_value, last_order_date
FROM ({CUSTOMER_SPEND_SQL})
"""

CUSTOMER_SEGMENT_ASSIGNMENT_SQL = f"""
SELECT customer_id, total_spent,
       CASE WHEN total_spent <= 0 THEN NULL WHEN total_spent <= 100 THEN 'Bronze'
            WHEN total_spent <= 500 THEN 'Silver' WHEN total_spent <= 1000 THEN 'Gold' ELSE 'Platinum' END AS segment
FROM ({CUSTOMER_SPEND_SQL})
"""

CUSTOMER_SEGMENT_SHARES_SQL = f"""
WITH a AS ({CUSTOMER_SEGMENT_ASSIGNMENT_SQL}),
l AS (SELECT * FROM (VALUES ('Bronze'), ('Silver'), ('Gold'), ('Platinum')) t(segment)),
n AS (SELECT segment, count(*) AS customers FROM a WHERE segment IS NOT NULL GROUP BY segment)
SELECT l.segment, coalesce(n.customers, 0) AS customers,
       CASE WHEN (SELECT count(*) FROM a WHERE segment IS NOT NULL) > 0
            THEN 100.0 * coalesce(n.customers, 0) / (SELECT count(*) FROM a WHERE segment IS NOT NULL) END AS share_pct
FROM l LEFT JOIN n USING (segment)
"""

PRODUCT_PERFORMANCE_SQL = FULL_LOAD_SQL + f"""
SELECT any_value(h.product_name) AS product_name, any_value(h.category) AS category, any_value(h.brand) AS brand,
       count(DISTINCT order_id) AS total_orders, {_xsum("quantity")} AS total_quantity_sold,
       {_xsum("total_amount")} AS total_revenue, {_xavg("unit_price")} AS avg_unit_price
FROM facts JOIN hp h USING (product_id) WHERE h.is_current GROUP BY product_id
"""

REVENUE_BY_CATEGORY_MONTH_SQL = FULL_LOAD_SQL + f"""
SELECT cal.year, cal.month, h.category, count(DISTINCT order_id) AS total_orders,
       {_xsum("total_amount")} AS total_revenue, {_xsum("quantity")} AS total_quantity_sold
FROM facts JOIN cal USING (date_key) JOIN hp h USING (product_id) WHERE h.is_current GROUP BY ALL
"""

REVENUE_BY_COUNTRY_YEAR_SQL = FULL_LOAD_SQL + f"""
SELECT cal.year, coalesce(h.country, '') AS country, count(DISTINCT customer_id) AS customers,
       count(DISTINCT order_id) AS total_orders, {_xsum("total_amount")} AS total_revenue
FROM facts JOIN cal USING (date_key) JOIN hc h USING (customer_id) WHERE h.is_current GROUP BY ALL
"""

WEEKEND_WEEKDAY_REVENUE_SQL = FULL_LOAD_SQL + f"""
SELECT cal.year, cal.is_weekend, count(DISTINCT order_id) AS total_orders,
       {_xsum("total_amount")} AS total_revenue, {_xavg("total_amount")} AS avg_order_value
FROM facts JOIN cal USING (date_key) GROUP BY ALL
"""

ORDERS_OUTSIDE_CALENDAR_SQL = FULL_LOAD_SQL + f"""
SELECT CAST(date_key // 10000 AS INTEGER) AS year, count(*) AS facts, {_xsum("total_amount")} AS total_amount
FROM facts WHERE date_key NOT IN (SELECT date_key FROM cal) GROUP BY ALL
"""

ORDER_KEY_LOOKUP_ASOF_SQL = FULL_LOAD_SQL + f"""
SELECT f.order_id, f.customer_id, vc.version AS customer_version, f.product_id,
       vp.version AS product_version, f.order_date
FROM facts f
LEFT JOIN hc vc ON vc.customer_id = f.customer_id AND vc.effective_date <= CAST(f.order_date AS TIMESTAMP)
     AND (vc.end_date IS NULL OR CAST(f.order_date AS TIMESTAMP) < vc.end_date)
LEFT JOIN hp vp ON vp.product_id = f.product_id AND vp.effective_date <= CAST(f.order_date AS TIMESTAMP)
     AND (vp.end_date IS NULL OR CAST(f.order_date AS TIMESTAMP) < vp.end_date)
"""

REVENUE_BY_CITY_AT_ORDER_TIME_SQL = FULL_LOAD_SQL + f"""
SELECT CAST(f.date_key // 10000 AS INTEGER) AS year, vc.city, count(DISTINCT f.order_id) AS total_orders,
       {_xsum("f.total_amount")} AS total_revenue
FROM facts f
LEFT JOIN hc vc ON vc.customer_id = f.customer_id AND vc.effective_date <= CAST(f.order_date AS TIMESTAMP)
     AND (vc.end_date IS NULL OR CAST(f.order_date AS TIMESTAMP) < vc.end_date)
GROUP BY ALL
"""

IGNORED_ORDER_RESENDS_SQL = FULL_LOAD_SQL + f"""
SELECT r.order_id, r.batch_id, f.batch_id AS loaded_batch_id,
       (r.quantity, r.unit_price, r.date_key, r.order_status)
         IS DISTINCT FROM (f.quantity, f.unit_price, f.date_key, f.order_status) AS changed
FROM ranked r JOIN facts f USING (order_id) WHERE r.rk > 1
"""

SALES_FACT_BUILD_SQL = FULL_LOAD_SQL + f"""
SELECT f.order_id AS sale_id, f.product_id, f.date_key, f.quantity AS quantity_sold, f.unit_price,
       f.total_amount AS total_revenue, f.quantity * h.cost AS cost_of_goods,
       f.total_amount - f.quantity * h.cost AS gross_profit,
       CASE WHEN f.total_amount <> 0 THEN (f.total_amount - f.quantity * h.cost) / f.total_amount END AS profit_margin
FROM facts f JOIN hp h ON h.product_id = f.product_id AND h.is_current
"""

PRODUCT_PROFIT_SUMMARY_SQL = f"""
WITH s AS ({SALES_FACT_BUILD_SQL}),
hp2 AS ({_HP})
SELECT s.product_id, any_value(h.product_name) AS product_name, count(sale_id) AS sales,
       {_xsum("total_revenue")} AS total_revenue, {_xsum("cost_of_goods")} AS cost_of_goods,
       {_xsum("gross_profit")} AS gross_profit,
       CASE WHEN {_xsum("total_revenue")} <> 0 THEN {_xsum("gross_profit")} / {_xsum("total_revenue")} END AS profit_margin
FROM s JOIN hp2 h ON h.product_id = s.product_id AND h.is_current GROUP BY s.product_id
"""

FACT_BATCH_DUPLICATE_CHECK_SQL = FULL_LOAD_SQL + f"""
SELECT any_value(r.batch_id) AS batch_id,
       (SELECT count(*) FROM (
          SELECT x.order_id FROM sb x WHERE x.i = r.i
            AND NOT EXISTS (SELECT 1 FROM acc y WHERE y.order_id = x.order_id AND y.i < r.i)
          GROUP BY x.order_id HAVING count(*) >= 2)) AS duplicate_ids,
       count(*) AS rows_refused
FROM sb r WHERE r.i IN (SELECT i FROM refused) GROUP BY r.i
"""

FACT_KEY_INTEGRITY_CHECK_SQL = FULL_LOAD_SQL + f"""
SELECT 'customer_key' AS key_column, count(*) AS facts, 0 AS null_keys, 0 AS dangling, 0 AS not_current FROM facts
UNION ALL SELECT 'product_key', count(*), 0, 0, 0 FROM facts
UNION ALL SELECT 'date_key', count(*), 0, count(*) FILTER (WHERE date_key NOT IN (SELECT date_key FROM cal)), 0 FROM facts
"""

LOAD_COUNTS_SQL = FULL_LOAD_SQL + f"""
SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM customer_feed) AS rows_read,
       (SELECT count(*) FROM customer_feed) - (SELECT count(*) FROM ({_CLEAN_CUSTOMERS})) AS rows_rejected,
       0 AS rows_skipped, (SELECT count(*) FROM hc) AS rows_written
UNION ALL
SELECT 'dim_product', (SELECT count(*) FROM product_feed),
       (SELECT count(*) FROM product_feed) - (SELECT count(*) FROM ({_CLEAN_PRODUCTS})), 0, (SELECT count(*) FROM hp)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM cal), 0, 0, (SELECT count(*) FROM cal)
UNION ALL
SELECT 'fact_order', (SELECT count(*) FROM order_feed),
       (SELECT count(*) FROM order_feed) - (SELECT count(*) FROM ranked), (SELECT count(*) FROM ranked WHERE rk > 1),
       (SELECT count(*) FROM facts)
"""

# The second of two fact loads split by each batch's first arrival: with
# batches arriving in batch order, its facts are the full load's facts of
# the later batches.
INCREMENTAL_FACT_LOAD_SQL = FULL_LOAD_SQL + f"""
SELECT order_id, batch_id, total_amount FROM facts
WHERE batch_id IN (SELECT batch_id FROM order_feed GROUP BY batch_id
                   HAVING min(received_at) >= TIMESTAMP '2024-01-01 00:00:00')
"""


def new_vs_returning_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.new_vs_returning_customers(full_warehouse(spark, folder))


NEW_VS_RETURNING_CUSTOMERS_SQL = FULL_LOAD_SQL + f""",
pm AS (SELECT date_key // 100 AS ym, customer_id, sum(CAST(total_amount AS DECIMAL(38,10))) AS rev FROM facts GROUP BY ALL),
fm AS (SELECT customer_id, min(ym) AS first_ym FROM pm GROUP BY ALL)
SELECT CAST(ym // 100 AS INTEGER) AS year, CAST(ym % 100 AS INTEGER) AS month, count(*) AS customers,
       count(*) FILTER (WHERE ym = first_ym) AS new_customers,
       count(*) FILTER (WHERE ym <> first_ym) AS returning_customers,
       coalesce(CAST(sum(rev) FILTER (WHERE ym = first_ym) AS DOUBLE), 0) AS new_customer_revenue,
       coalesce(CAST(sum(rev) FILTER (WHERE ym <> first_ym) AS DOUBLE), 0) AS returning_customer_revenue
FROM pm JOIN fm USING (customer_id) GROUP BY ALL
"""
