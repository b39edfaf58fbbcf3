"""Jobs over landed files and API responses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.functions import instant
from stellate.jobs.common import JOB_AS_OF, fresh_warehouse, full_warehouse, keep_rejected
from stellate.operators.cleaning import clean_customers, clean_products
from stellate.operators.quality import assert_scd2_integrity
from stellate.operators.scd import build_scd2
from stellate.plans.full_load import append_orders, fact_rows, load_calendar, quarantine_rows
from stellate.plans.warehouse import Warehouse, run_concurrently
from stellate.schemas import CUSTOMER, PRODUCT, DimensionSpec
from stellate.session import apply_recommended_conf
from stellate.sources import landed
from stellate.sources.feeds import read_feed


def _parsed(spark: SparkSession, folder: str, files: str = "true") -> DataFrame:
    """The parsed bodies of the landed files that the condition ``files`` picks;
    others aren't read."""
    apply_recommended_conf(spark)
    return landed.parse_landed(read_feed(spark, folder, "landed_files").where(files))


def csv_file_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    return landed.csv_records(_parsed(spark, folder, "format = 'csv' and http_status = 200"))


def json_file_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    return landed.json_records(_parsed(spark, folder, "format <> 'csv' and source = 'share' and http_status = 200"))


def api_page_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    return landed.api_records(_parsed(spark, folder, "source = 'api'"))


def api_failure_log_job(spark: SparkSession, folder: str) -> DataFrame:
    return landed.api_failures(_parsed(spark, folder, "source = 'api'"))


def landed_file_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return landed.file_audit(_parsed(spark, folder))


def _field(name: str):
    return F.col("fields").getItem(name)


def landed_quarantine(rejected: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Rejected records as quarantine rows; their file is their batch."""
    dated = rejected.withColumn("batch_id", F.col("file_id")).withColumn("changed_at", F.lit(None).cast("timestamp"))
    return quarantine_rows(dated, spec, JOB_AS_OF)


def landed_customer_rows(parsed: DataFrame) -> DataFrame:
    """Customer records of all landed files in the raw customer shape."""
    r = landed.all_records(parsed).where(F.col("entity") == "customers")
    return r.select(
        "file_id",
        "record_index",
        _field("id").alias("customer_id"),
        _field("name").alias("name"),
        _field("email").alias("email"),
        _field("phone").alias("phone"),
        F.coalesce(_field("address"), _field("address.street")).alias("address"),
        F.coalesce(_field("city"), _field("address.city")).alias("city"),
        _field("state").alias("state"),
        _field("country").alias("country"),
        F.coalesce(_field("postal_code"), _field("address.zipcode")).alias("postal_code"),
    )


def landed_customer_records_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = landed_customer_rows(_parsed(spark, folder, "entity = 'customers'"))
    clean, rejected = clean_customers(rows, carry=("file_id", "record_index"))
    keep_rejected(spark, "landed-customers", folder, landed_quarantine(rejected, CUSTOMER))
    return clean.select(
        "file_id", "record_index", "customer_id", "customer_name", "email", "phone", "address",
        "city", "state", "country", "postal_code",
    )


def landed_product_rows(parsed: DataFrame) -> DataFrame:
    r = landed.all_records(parsed).where(F.col("entity") == "products")
    return r.select(
        "file_id",
        "record_index",
        _field("id").alias("product_id"),
        *[_field(c).alias(c) for c in ("name", "category", "subcategory", "brand", "price", "cost")],
    )


def landed_product_records_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = landed_product_rows(_parsed(spark, folder, "entity = 'products'"))
    clean, rejected = clean_products(rows, carry=("file_id", "record_index"))
    keep_rejected(spark, "landed-products", folder, landed_quarantine(rejected, PRODUCT))
    return clean.select(
        "file_id", "record_index", "product_id", "product_name", "category", "subcategory", "brand", "price", "cost"
    )


def landed_order_rows(parsed: DataFrame) -> DataFrame:
    """Order records of landed files in the order feed's shape; a file is a batch."""
    r = landed.all_records(parsed).where(F.col("entity") == "orders")
    return r.select(
        _field("id").alias("order_id"),
        *[_field(c).alias(c) for c in ("customer_id", "product_id", "quantity", "unit_price", "order_date", "status")],
        F.col("file_id").alias("batch_id"),
        F.col("record_index"),
    )


def landed_order_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of landed files loaded after the order feed, one batch per file."""
    src = full_warehouse(spark, folder)
    wh = fresh_warehouse(spark, "landed-orders", folder)
    wh.create_tables()
    for t in ("dim_customer", "dim_product", "dim_date", "fact_order"):
        wh.append(t, src.read(t))
    rows = landed_order_rows(_parsed(spark, folder, "entity = 'orders'")).drop("record_index")
    rows = rows.withColumn("received_at", F.lit(None).cast("timestamp"))
    marker = wh.read("fact_order").agg(F.max("order_key")).first()[0] or 0
    append_orders(wh, rows, JOB_AS_OF)
    f = fact_rows(wh).where(F.col("order_key") > F.lit(marker))
    return f.select(
        "order_id", F.col("batch_id").alias("file_id"), "customer_id", "customer_version", "product_id",
        "product_version", "date_key", "total_amount",
    )


def landed_warehouse_load(files: DataFrame, wh: Warehouse, as_of: datetime) -> None:
    """Fill an empty warehouse from landed files alone.

    A file is one batch, taken by the time it was received, then by its id; the
    records of a file count in their order. Records without an id or a name go
    to ``quarantine``, orders without an id to ``order_rejects``. Failed calls
    and unparseable files are noted in ``file_failures`` and stop nothing.
    """
    wh.create_tables()
    load_calendar(wh)
    parsed = landed.parse_landed(files).checkpoint()
    received = files.groupBy("file_id").agg(F.min("received_at").alias("received_at")).checkpoint()
    failed = parsed.where((F.col("kind") == "file") & F.col("status").isin("http_error", "unparseable"))
    wh.append("file_failures", failed.withColumn("failure", F.col("status")).withColumn("logged_at", instant(as_of)))

    def dimension(rows: DataFrame, clean, spec: DimensionSpec) -> DataFrame:
        dated = rows.join(received.withColumnRenamed("received_at", "changed_at"), "file_id").withColumn("batch_id", F.col("file_id"))
        known, unnamed = clean(dated.where(F.col(spec.business_key).isNotNull()), carry=("record_index",))
        versions = build_scd2(known, spec, as_of, order=("changed_at", "batch_id", "record_index"))
        wh.overwrite(
            spec.table, versions, check=lambda d: assert_scd2_integrity(d, spec.table, spec.business_key, spec.surrogate_key)
        )
        no_id = dated.where(F.col(spec.business_key).isNull()).withColumn("reason", F.lit("missing_id"))
        return quarantine_rows(unnamed, spec, as_of).unionByName(quarantine_rows(no_id, spec, as_of))

    turned_away = run_concurrently(
        lambda: dimension(landed_customer_rows(parsed), clean_customers, CUSTOMER),
        lambda: dimension(landed_product_rows(parsed), clean_products, PRODUCT),
    )
    wh.append("quarantine", turned_away[0].unionByName(turned_away[1]))

    orders = landed_order_rows(parsed).join(received.withColumnRenamed("file_id", "batch_id"), "batch_id")
    no_id = orders.where(F.col("order_id").isNull())
    wh.append("order_rejects", no_id.withColumn("reason", F.lit("missing_id")).withColumn("rejected_at", instant(as_of)))
    # One row per file of orders.
    taken = F.row_number().over(Window.orderBy("received_at", "batch_id")).cast("bigint")
    sequence = orders.select("batch_id", "received_at").distinct().select("batch_id", taken.alias("_seq"))
    load, _ = append_orders(wh, orders.where(F.col("order_id").isNotNull()).drop("record_index"), as_of, batch_seq=sequence)
    load.release()


def landed_files_warehouse_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """The facts of a warehouse built from landed files alone."""
    wh = fresh_warehouse(spark, "landed-only", folder)
    landed_warehouse_load(read_feed(spark, folder, "landed_files"), wh, JOB_AS_OF)
    return fact_rows(wh).select(
        "order_id", F.col("batch_id").alias("file_id"), "customer_id", "customer_version", "product_id",
        "product_version", "date_key", "total_amount",
    )


def csv_dropped_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return landed.csv_dropped_records(_parsed(spark, folder, "format = 'csv' and http_status = 200"))
