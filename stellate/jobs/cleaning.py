"""Cleaning jobs over the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stellate.functions import instant
from stellate.functions.text import UNICODE_WHITESPACE
from stellate.jobs.common import JOB_AS_OF, keep_rejected
from stellate.operators.cleaning import clean_customers, clean_orders, clean_products
from stellate.plans.full_load import quarantine_rows
from stellate.schemas import CUSTOMER, PRODUCT
from stellate.sources.feeds import read_feed


def clean_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    clean, rejected = clean_customers(read_feed(spark, folder, "customer_feed"))
    keep_rejected(spark, "clean-customers", folder, quarantine_rows(rejected, CUSTOMER, JOB_AS_OF))
    return clean


def clean_products_job(spark: SparkSession, folder: str) -> DataFrame:
    clean, rejected = clean_products(read_feed(spark, folder, "product_feed"))
    keep_rejected(spark, "clean-products", folder, quarantine_rows(rejected, PRODUCT, JOB_AS_OF))
    return clean


def clean_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    ok, rejected = clean_orders(read_feed(spark, folder, "order_feed"))
    keep_rejected(spark, "clean-orders", folder, rejected.withColumn("rejected_at", instant(JOB_AS_OF)), "order_rejects")
    return ok.select(
        "order_id", "customer_id", "product_id", "quantity", "unit_price", "total_amount",
        "discount_amount", "tax_amount", "shipping_amount", "order_date", "date_key",
        "order_status", "received_at", "batch_id",
    )


# Reference SQL (DuckDB) over the feed tables, for tests of the jobs above.
_WS = "'" + UNICODE_WHITESPACE + "'"
_NUM = r"'[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _number_sql(col: str, default: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({col}, {_WS}), {_NUM}) "
        f"THEN CAST(trim({col}, {_WS}) AS DOUBLE) ELSE {default} END"
    )


CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_id, trim(name, {_WS}) AS customer_name, lower(trim(email, {_WS})) AS email,
       coalesce(phone, '') AS phone, coalesce(address, '') AS address, coalesce(city, '') AS city,
       coalesce(state, '') AS state, coalesce(country, '') AS country,
       coalesce(postal_code, '') AS postal_code, changed_at, batch_id
FROM customer_feed WHERE length(trim(name, {_WS})) > 0
"""

CLEAN_PRODUCTS_SQL = f"""
SELECT product_id, trim(name, {_WS}) AS product_name, trim(category, {_WS}) AS category,
       coalesce(subcategory, '') AS subcategory, trim(brand, {_WS}) AS brand,
       {_number_sql('price', '0.0')} AS price, {_number_sql('cost', '0.0')} AS cost,
       changed_at, batch_id
FROM product_feed WHERE length(trim(name, {_WS})) > 0
"""

ORDER_DAY_SQL = (
    "CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) "
    "WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN CAST(try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS DATE) END"
)

CLEAN_ORDERS_SQL = f"""
WITH o AS (
  SELECT *, {_number_sql('quantity', '1.0')} AS q, {_number_sql('unit_price', '0.0')} AS p,
         {ORDER_DAY_SQL} AS d
  FROM order_feed)
SELECT order_id, customer_id, product_id, q AS quantity, p AS unit_price, q * p AS total_amount,
       0.0 AS discount_amount, 0.1 * q * p AS tax_amount, 5.0 AS shipping_amount,
       d AS order_date, CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
       status AS order_status, received_at, batch_id, unit_price AS unit_price_text
FROM o WHERE d IS NOT NULL
"""

LATE_ARRIVING_ORDERS_SQL = f"""
WITH c AS ({CLEAN_ORDERS_SQL})
SELECT order_id, batch_id, order_date, received_at,
       CAST(date_diff('day', order_date, CAST(received_at AS DATE)) AS INTEGER) AS lag_days
FROM c WHERE date_diff('day', order_date, CAST(received_at AS DATE)) > 7
"""
