"""The full warehouse load: calendar, type 2 dimensions, then order facts.

Dimensions are built from the whole cleaned feeds and written first; order
batches then load into the fact table in ascending batch order against the
current dimension versions. Rejected rows go to ``order_rejects`` with a
reason, quarantined dimension records to ``quarantine``, and row counts per
table to ``load_audit``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions import instant, month_key
from stellate.operators.calendar import DEFAULT_END, DEFAULT_START, calendar_dimension
from stellate.operators.cleaning import clean_customers, clean_orders, clean_products
from stellate.operators.facts import OrderLoad, load_order_batches, resolve_keys
from stellate.operators.joins import lookup_join
from stellate.operators.history import insert_versions
from stellate.operators.keys import assign_surrogate_keys, key_map, max_key
from stellate.operators.quality import assert_scd2_integrity
from stellate.operators.scd import build_scd2
from stellate.plans.warehouse import Warehouse, run_concurrently
from stellate.schemas import CUSTOMER, PRODUCT, DimensionSpec
from stellate.sources.feeds import read_feed


@dataclass
class Feeds:
    """The three raw feeds a load reads."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Feeds":
        return cls(
            read_feed(spark, folder, "customer_feed"),
            read_feed(spark, folder, "product_feed"),
            read_feed(spark, folder, "order_feed"),
        )


def load_calendar(wh: Warehouse, start: date = DEFAULT_START, end: date = DEFAULT_END) -> int:
    """Append the calendar days not stored yet; a rerun adds nothing."""
    cal = calendar_dimension(wh.spark, start, end)
    new = cal.join(wh.read("dim_date").select("date_key"), "date_key", "left_anti")
    wh.append("dim_date", new)
    return cal.count()


def quarantine_rows(q: DataFrame, spec: DimensionSpec, as_of: datetime) -> DataFrame:
    return q.select(
        F.lit(spec.table).alias("entity"),
        F.col(spec.business_key).alias("business_key"),
        "batch_id",
        "changed_at",
        "reason",
        instant(as_of).alias("quarantined_at"),
    )


def load_dimension_full(
    wh: Warehouse, clean: DataFrame, quarantined: DataFrame, spec: DimensionSpec, as_of: datetime
) -> DataFrame:
    """Build a type 2 dimension from a cleaned feed, or bring a filled one up to
    date: stored versions and members that the feed lacks stay, and each record
    takes its place in the history. The new table is checked before readers see
    it. Returns the quarantine rows for the caller to write, so loads running
    side by side never write one table at the same time."""
    stored = wh.read(spec.table)
    new = build_scd2(clean, spec, as_of) if stored.isEmpty() else insert_versions(stored, clean, spec, as_of)
    wh.overwrite(
        spec.table, new, check=lambda d: assert_scd2_integrity(d, spec.table, spec.business_key, spec.surrogate_key)
    )
    return quarantine_rows(quarantined, spec, as_of)


def repair_late_customers(wh: Warehouse, as_of: datetime) -> None:
    """Give the records that running loads kept aside as late their places in
    the customer history. Repeating the repair changes nothing, so one that was
    stopped is simply run again."""
    late = wh.read("late_customers")
    if late.isEmpty():
        return
    repaired = insert_versions(wh.read("dim_customer"), late, CUSTOMER, as_of)
    wh.overwrite(
        "dim_customer", repaired, check=lambda d: assert_scd2_integrity(d, "dim_customer", "customer_id", "customer_key")
    )
    wh.truncate("late_customers")


def current_maps(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    dc = wh.read("dim_customer")
    dp = wh.read("dim_product")
    return key_map(dc, "customer_id", "customer_key"), key_map(dp, "product_id", "product_key")


def stored_facts(wh: Warehouse) -> DataFrame:
    """Stored facts with the values a re-sent order is compared on."""
    return wh.read("fact_order").select(
        "order_id", "batch_id", "quantity", "unit_price", "date_key", "order_status"
    )


def unloaded_orders(result: OrderLoad, bad: DataFrame, as_of: datetime) -> dict[str, DataFrame]:
    """Rows for the tables that keep what a load turned away: rejects with their
    reason, skipped re-sent orders, and orders that wait for a customer or product."""
    named = ["order_id", "customer_id", "product_id", "batch_id", "reason"]
    return {
        "order_rejects": bad.select(*named).unionByName(result.rejects.select(*named)).withColumn(
            "rejected_at", instant(as_of)
        ),
        "skipped_orders": result.skipped.select(
            "order_id", "batch_id", "loaded_batch_id", "changed", instant(as_of).alias("skipped_at")
        ),
        # They may load later, once their customer and product are there.
        "pending_orders": result.rejects.where(F.col("reason").isin("unknown_customer", "unknown_product")),
    }


def append_orders(
    wh: Warehouse,
    orders_raw: DataFrame,
    as_of: datetime,
    batch_seq: DataFrame | None = None,
    customer_map: DataFrame | None = None,
    product_map: DataFrame | None = None,
) -> tuple[OrderLoad, DataFrame]:
    """Load order rows batch by batch into ``fact_order``.

    Batches apply in ascending ``batch_id``, or in the ``_seq`` order that
    ``batch_seq`` (``batch_id``, ``_seq``; one row per batch, so a bounded
    broadcast) gives them. Returns the load outcome and the bad-date rejects.
    """
    ok, bad = clean_orders(orders_raw)
    seq = "batch_id"
    if batch_seq is not None:
        ok = ok.join(F.broadcast(batch_seq), "batch_id")
        seq = "_seq"
    if customer_map is None or product_map is None:
        cm, pm = current_maps(wh)
        customer_map = cm if customer_map is None else customer_map
        product_map = pm if product_map is None else product_map
    resolved = resolve_keys(ok, customer_map, product_map)
    result = load_order_batches(resolved, seq, stored_facts(wh))
    start = max_key(wh.read("fact_order"), "order_key")
    facts = result.facts
    keyed = assign_surrogate_keys(facts, "order_key", ["order_id"], start).withColumn(
        "created_at", instant(as_of)
    ).withColumn("date_month", month_key("date_key"))
    others = unloaded_orders(result, bad, as_of)
    written, rejected, skipped, _ = run_concurrently(
        lambda: wh.append("fact_order", keyed, count=True),
        lambda: wh.append("order_rejects", others["order_rejects"], count=True),
        lambda: wh.append("skipped_orders", others["skipped_orders"], count=True),
        lambda: wh.append("pending_orders", others["pending_orders"]),
    )
    counts = {"written": written, "rejected": rejected, "skipped": skipped}
    load = OrderLoad(
        facts=facts, rejects=others["order_rejects"].drop("rejected_at"), skipped=result.skipped, refused=result.refused, cached=result.cached, counts=counts
    )
    return load, bad


def full_warehouse_load(
    spark: SparkSession,
    feeds: Feeds,
    wh: Warehouse,
    as_of: datetime,
    calendar_start: date = DEFAULT_START,
    calendar_end: date = DEFAULT_END,
    batches: DataFrame | None = None,
) -> None:
    """Create absent tables, then load calendar, dimensions and facts, and audit counts.

    A filled warehouse keeps what it has: stored versions and facts stay, with
    their keys. ``batches`` are the manifest rows of what the feeds hold; they
    are recorded, so that an incremental run goes on after them.
    """
    wh.create_tables()
    days = load_calendar(wh, calendar_start, calendar_end)
    cust, cust_q = clean_customers(feeds.customers)
    prod, prod_q = clean_products(feeds.products)
    # The two dimensions are independent: their jobs run side by side.
    q_cust, q_prod = run_concurrently(
        lambda: load_dimension_full(wh, cust, cust_q, CUSTOMER, as_of),
        lambda: load_dimension_full(wh, prod, prod_q, PRODUCT, as_of),
    )
    quarantined_customers = wh.append("quarantine", q_cust, count=True)
    quarantined_products = wh.append("quarantine", q_prod, count=True)
    load, _ = append_orders(wh, feeds.orders, as_of)
    load.release()
    counts = [
        ("dim_customer", feeds.customers.count(), quarantined_customers, 0, wh.read("dim_customer").count()),
        ("dim_product", feeds.products.count(), quarantined_products, 0, wh.read("dim_product").count()),
        ("dim_date", days, 0, 0, wh.read("dim_date").count()),
        (
            "fact_order",
            feeds.orders.count(),
            load.counts["rejected"],
            load.counts["skipped"],
            wh.read("fact_order").count(),
        ),
    ]
    audit = spark.createDataFrame(
        [(as_of.isoformat(sep=" "), *c) for c in counts],
        "run_at string, table_name string, rows_read bigint, rows_rejected bigint, "
        "rows_skipped bigint, rows_written bigint",
    )
    wh.append("load_audit", audit)
    if batches is not None:
        wh.append("processed_batches", batches.withColumn("processed_at", instant(as_of)))


def fact_rows(wh: Warehouse) -> DataFrame:
    """Stored facts with the business keys and versions their keys point to."""
    dc = wh.read("dim_customer").select(
        "customer_key", "customer_id", F.col("version").alias("customer_version")
    )
    dp = wh.read("dim_product").select(
        "product_key", "product_id", F.col("version").alias("product_version")
    )
    f = wh.read("fact_order")
    f = lookup_join(f, dc, "customer_key", "left")
    f = lookup_join(f, dp, "product_key", "left")
    return f


FACT_COLUMNS = [
    "order_id",
    "customer_id",
    "customer_version",
    "product_id",
    "product_version",
    "date_key",
    "quantity",
    "unit_price",
    "total_amount",
    "tax_amount",
    "order_status",
    "batch_id",
]
