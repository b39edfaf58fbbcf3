"""Dimension jobs: type 2 history, type 1 upserts, change classification,
key maps and point-in-time views."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stellate.jobs.cleaning import CLEAN_CUSTOMERS_SQL, CLEAN_PRODUCTS_SQL
from stellate.jobs.common import JOB_AS_OF, fresh_warehouse, full_warehouse
from stellate.operators.cleaning import clean_customers, clean_products
from stellate.operators.keys import key_map
from stellate.operators.scd import classify_changes
from stellate.plans.dimension_load import load_dimension
from stellate.plans import reports
from stellate.schemas import CUSTOMER, PRODUCT
from stellate.sources.feeds import read_feed

CUSTOMER_VERSION_COLUMNS = [
    "customer_key", "customer_id", "version", "customer_name", "email", "phone", "address",
    "city", "state", "country", "postal_code", "effective_date", "end_date", "is_current",
]
PRODUCT_VERSION_COLUMNS = [
    "product_key", "product_id", "version", "product_name", "category", "subcategory", "brand",
    "price", "cost", "effective_date", "end_date", "is_current",
]


def customer_scd2_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return full_warehouse(spark, folder).read("dim_customer").select(*CUSTOMER_VERSION_COLUMNS)


def product_scd2_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return full_warehouse(spark, folder).read("dim_product").select(*PRODUCT_VERSION_COLUMNS)


def customer_key_map_job(spark: SparkSession, folder: str) -> DataFrame:
    return key_map(full_warehouse(spark, folder).read("dim_customer"), "customer_id", "customer_key", False)


def product_key_map_job(spark: SparkSession, folder: str) -> DataFrame:
    return key_map(full_warehouse(spark, folder).read("dim_product"), "product_id", "product_key", False)


def _scd1(spark: SparkSession, folder: str, dimension: str) -> DataFrame:
    wh = fresh_warehouse(spark, f"scd1-{dimension}", folder)
    feed = read_feed(spark, folder, f"{dimension}_feed")
    load_dimension(wh, feed, dimension, "type_1", as_of=JOB_AS_OF)
    spec = CUSTOMER if dimension == "customer" else PRODUCT
    return wh.read(spec.table).select(spec.surrogate_key, spec.business_key, *spec.attributes, "changed_at")


def customer_scd1_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    return _scd1(spark, folder, "customer")


def product_scd1_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    return _scd1(spark, folder, "product")


def customer_change_classification_job(spark: SparkSession, folder: str) -> DataFrame:
    clean, _ = clean_customers(read_feed(spark, folder, "customer_feed"))
    return classify_changes(clean, CUSTOMER)


def product_change_classification_job(spark: SparkSession, folder: str) -> DataFrame:
    clean, _ = clean_products(read_feed(spark, folder, "product_feed"))
    return classify_changes(clean, PRODUCT)


def current_customers_of_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current dimension row of each distinct customer id in the order feed."""
    ids = read_feed(spark, folder, "order_feed").select("customer_id").distinct()
    cur = full_warehouse(spark, folder).read("dim_customer").where("is_current")
    return cur.join(ids, "customer_id", "left_semi").select(
        "customer_id", "version", "customer_name", "email", "city", "country", "effective_date"
    )


def customer_version_history_job(spark: SparkSession, folder: str, customer_id: str = "C000000001") -> DataFrame:
    wh = full_warehouse(spark, folder)
    return reports.version_history(wh, CUSTOMER, customer_id).select(
        "customer_id", "version", "customer_name", "email", "phone", "address", "city",
        "effective_date", "end_date", "is_current",
    )


def customer_dimension_asof_job(
    spark: SparkSession, folder: str, as_of: datetime = datetime(2023, 1, 1)
) -> DataFrame:
    wh = full_warehouse(spark, folder)
    return reports.dimension_asof(wh, CUSTOMER, as_of).select(
        "customer_id", "version", "customer_name", "email", "phone", "address", "city", "country"
    )


def dimension_changes_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dimension_changes_by_month(full_warehouse(spark, folder))


def customer_change_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.change_report(full_warehouse(spark, folder), CUSTOMER)


def product_change_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.change_report(full_warehouse(spark, folder), PRODUCT)


def dimension_load_by_spec_job(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 product load through the spec-driven entry point, into an empty table."""
    wh = fresh_warehouse(spark, "dim-spec", folder)
    load_dimension(wh, read_feed(spark, folder, "product_feed"), "product", "type_2", as_of=JOB_AS_OF, whole_feed=True)
    return wh.read("dim_product").select(
        "product_id", "version", "product_name", "category", "brand", "price",
        "effective_date", "end_date", "is_current",
    )


# Reference SQL (DuckDB) over the feed tables, for tests of the jobs above.


def _history_sql(clean_sql: str, key: str, tracked: list[str], attrs: list[str]) -> str:
    t = ", ".join(tracked)
    a = ", ".join(attrs)
    return f"""
WITH c AS ({clean_sql}),
f AS (
  SELECT *, row_number() OVER w AS rn,
         coalesce((changed_at, batch_id) IS NOT DISTINCT FROM lag((changed_at, batch_id)) OVER w, false) AS is_copy,
         ({t}) IS DISTINCT FROM lag(({t})) OVER w AS differs
  FROM c WINDOW w AS (PARTITION BY {key} ORDER BY changed_at, batch_id)),
o AS (SELECT * FROM f WHERE rn = 1 OR (NOT is_copy AND differs))
SELECT {key}, CAST(row_number() OVER (PARTITION BY {key} ORDER BY changed_at, batch_id) AS INTEGER) AS version,
       {a}, changed_at AS effective_date,
       lead(changed_at) OVER (PARTITION BY {key} ORDER BY changed_at, batch_id) AS end_date,
       lead(changed_at) OVER (PARTITION BY {key} ORDER BY changed_at, batch_id) IS NULL AS is_current
FROM o
"""


CUSTOMER_HISTORY_SQL = _history_sql(
    CLEAN_CUSTOMERS_SQL, "customer_id", ["customer_name", "email", "phone", "address"],
    ["customer_name", "email", "phone", "address", "city", "state", "country", "postal_code"],
)
PRODUCT_HISTORY_SQL = _history_sql(
    CLEAN_PRODUCTS_SQL, "product_id", ["product_name", "category", "brand", "price"],
    ["product_name", "category", "subcategory", "brand", "price", "cost"],
)

CUSTOMER_CHANGE_REPORT_SQL = f"""
SELECT customer_id, customer_name, version, effective_date, end_date, is_current,
       CASE WHEN end_date IS NULL THEN 'Current' ELSE 'Historical' END AS record_status
FROM ({CUSTOMER_HISTORY_SQL}) ORDER BY customer_id, version
"""

PRODUCT_CHANGE_REPORT_SQL = f"""
SELECT product_id, product_name, price, version, effective_date, end_date, is_current,
       CASE WHEN end_date IS NULL THEN 'Current' ELSE 'Historical' END AS record_status
FROM ({PRODUCT_HISTORY_SQL}) ORDER BY product_id, version
"""

DIMENSION_LOAD_BY_SPEC_SQL = f"""
SELECT product_id, version, product_name, category, brand, price, effective_date, end_date, is_current
FROM ({PRODUCT_HISTORY_SQL})
"""

CUSTOMER_VERSION_HISTORY_SQL = f"""
SELECT customer_id, version, customer_name, email, phone, address, city, effective_date, end_date, is_current
FROM ({CUSTOMER_HISTORY_SQL}) WHERE customer_id = 'C000000001' ORDER BY version
"""

CUSTOMER_DIMENSION_ASOF_SQL = f"""
SELECT customer_id, version, customer_name, email, phone, address, city, country
FROM ({CUSTOMER_HISTORY_SQL})
WHERE effective_date <= TIMESTAMP '2023-01-01 00:00:00'
  AND (end_date IS NULL OR TIMESTAMP '2023-01-01 00:00:00' < end_date)
"""

CURRENT_CUSTOMERS_OF_ORDERS_SQL = f"""
SELECT customer_id, version, customer_name, email, city, country, effective_date
FROM ({CUSTOMER_HISTORY_SQL}) h
WHERE is_current AND customer_id IN (SELECT customer_id FROM order_feed)
"""

DIMENSION_CHANGES_BY_MONTH_SQL = f"""
SELECT dimension, month, count(*) FILTER (WHERE version = 1) AS new_members,
       count(*) FILTER (WHERE version > 1) AS changes, count(*) AS versions_opened
FROM (SELECT 'dim_customer' AS dimension, CAST(date_trunc('month', effective_date) AS DATE) AS month, version
      FROM ({CUSTOMER_HISTORY_SQL})
      UNION ALL
      SELECT 'dim_product', CAST(date_trunc('month', effective_date) AS DATE), version
      FROM ({PRODUCT_HISTORY_SQL}))
GROUP BY dimension, month
"""


def _classification_sql(clean_sql: str, key: str, tracked: list[str], untracked: list[str]) -> str:
    t = ", ".join(tracked)
    u = ", ".join(untracked)
    return f"""
WITH c AS ({clean_sql}),
f AS (
  SELECT *, row_number() OVER w AS rn,
         coalesce((changed_at, batch_id) IS NOT DISTINCT FROM lag((changed_at, batch_id)) OVER w, false) AS is_copy,
         ({t}) IS DISTINCT FROM lag(({t})) OVER w AS differs
  FROM c WINDOW w AS (PARTITION BY {key} ORDER BY changed_at, batch_id)),
d AS (SELECT *, rn = 1 OR differs AS opens FROM f WHERE NOT is_copy),
v AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER w2 AS version,
         max(CASE WHEN opens THEN rn END) OVER (PARTITION BY {key} ORDER BY changed_at, batch_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open_rn
  FROM d WINDOW w2 AS (PARTITION BY {key} ORDER BY changed_at, batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT v.{key}, v.changed_at, v.batch_id,
       CASE WHEN v.rn = 1 THEN 'new' WHEN v.opens THEN 'changed'
            WHEN ({', '.join('v.' + x for x in untracked)}) IS DISTINCT FROM ({', '.join('o.' + x for x in untracked)}) THEN 'untracked_only'
            ELSE 'unchanged' END AS change_type,
       CASE WHEN v.opens THEN CAST(v.version AS INTEGER) END AS opened_version
FROM v LEFT JOIN d o ON o.{key} = v.{key} AND o.rn = v.open_rn
"""


CUSTOMER_CHANGE_CLASSIFICATION_SQL = _classification_sql(
    CLEAN_CUSTOMERS_SQL, "customer_id", ["customer_name", "email", "phone", "address"],
    ["city", "state", "country", "postal_code"],
)
PRODUCT_CHANGE_CLASSIFICATION_SQL = _classification_sql(
    CLEAN_PRODUCTS_SQL, "product_id", ["product_name", "category", "brand", "price"], ["subcategory", "cost"],
)
