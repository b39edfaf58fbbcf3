"""Retrying orders that came before their customer or product.

The incremental load keeps orders rejected for an unknown customer or product
in ``pending_orders``. A retry loads those whose dimension rows have arrived
since, keyed to the versions that were current at the first batch after which
they could load.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stellate.functions import instant, month_key
from stellate.operators.joins import asof_join
from stellate.operators.keys import assign_surrogate_keys, max_key
from stellate.plans.warehouse import Warehouse


def applied_batches(wh: Warehouse) -> DataFrame:
    """(batch_id, _seq) of all recorded batches in the order they applied, over
    all runs. One row per batch, so one ordered window may hold them."""
    w = Window.orderBy("processed_at", "opened_at", "batch_id")
    return wh.read("processed_batches").select("batch_id", F.row_number().over(w).cast("bigint").alias("_seq"))


def loadable_orders(wh: Warehouse) -> DataFrame:
    """The pending orders that can load by now, one row per order id.

    A pending row of batch ``s`` becomes loadable after the first later
    batch ``t`` by which both of its keys have a version (the larger of
    ``s + 1`` and the two first-version batches). It loads then unless its id
    was loaded at or before ``t``; among an id's pending rows the earliest
    ``t`` wins, ties going to the first by batch_id, received_at and keys.
    Versions are those current after ``t``. What other loads wrote counts as
    there from the start.
    """
    seq = applied_batches(wh).checkpoint()
    last = seq.agg(F.max("_seq")).first()[0] or 0
    since = F.coalesce(F.col("_seq"), F.lit(0))
    pending = wh.read("pending_orders").join(F.broadcast(seq), "batch_id", "left").withColumn("_seq", since)

    def versions(name: str) -> DataFrame:
        key = f"{name}_id"
        d = wh.read(f"dim_{name}").join(F.broadcast(seq), "batch_id", "left")
        d = d.select(key, f"{name}_key", F.col("version").alias(f"{name}_version"), since.alias("_from"))
        return d.withColumn("_to", F.lead("_from").over(Window.partitionBy(key).orderBy(f"{name}_version")))

    customers, products = versions("customer"), versions("product")
    for name, d in (("customer", customers), ("product", products)):
        first = d.where(F.col(f"{name}_version") == 1).select(f"{name}_id", F.col("_from").alias(f"_first_{name}"))
        pending = pending.join(first, f"{name}_id")
    ready = pending.withColumn("_t", F.greatest(F.col("_seq") + 1, "_first_customer", "_first_product")).where(F.col("_t") <= last)
    stored = wh.read("fact_order").join(F.broadcast(seq), "batch_id", "left").select("order_id", since.alias("_stored"))
    ready = ready.join(stored, "order_id", "left").where("_stored is null or _stored > _t")
    w = Window.partitionBy("order_id")
    chosen = (
        ready.withColumn("rejected_batch_id", F.min_by("batch_id", "_seq").over(w))
        .withColumn("_rn", F.row_number().over(w.orderBy("_t", "batch_id", "received_at", "customer_id", "product_id")))
        .where("_rn = 1")
    )
    out = asof_join(chosen, customers, "customer_id", "_t", "_from", "_to").drop("_from", "_to")
    out = asof_join(out, products, "product_id", "_t", "_from", "_to").drop("_from", "_to")
    after = seq.select(F.col("_seq").alias("_t"), F.col("batch_id").alias("loaded_after_batch_id"))
    return out.join(F.broadcast(after), "_t")


def retry_pending_orders(wh: Warehouse, as_of: datetime) -> DataFrame:
    """Load the pending orders that can load by now, and return them.

    A regular fact of the same id from a batch after the retry gives way to it.
    Stored ids leave ``pending_orders`` last, whichever load stored them, so a
    retry that was stopped is simply run again; what can't load yet stays.
    """
    loaded = loadable_orders(wh).checkpoint()
    if not loaded.isEmpty():
        _store_retried(wh, loaded, as_of)
    pending = wh.read("pending_orders")
    stored = wh.read("fact_order").join(pending.select("order_id").distinct(), "order_id", "left_semi")
    if not stored.isEmpty():
        wh.overwrite("pending_orders", pending.join(stored.select("order_id"), "order_id", "left_anti"))
    return loaded


def _store_retried(wh: Warehouse, loaded: DataFrame, as_of: datetime) -> None:
    ids = loaded.select("order_id")
    facts = wh.read("fact_order")
    if not facts.join(ids, "order_id", "left_semi").isEmpty():
        wh.overwrite("fact_order", facts.join(ids, "order_id", "left_anti"))
    keyed = assign_surrogate_keys(loaded, "order_key", ["order_id"], max_key(wh.read("fact_order"), "order_key"))
    wh.append("fact_order", keyed.withColumn("created_at", instant(as_of)).withColumn("date_month", month_key("date_key")))
