"""The incremental warehouse load: delivery batches applied in manifest order.

Closed batches of the manifest that are not recorded as processed are
applied in order of (opened_at, batch_id), numbered ``_seq``. Many batches apply at
once, set-based rather than in a loop over batches:

* customer and product records fold into their type 2 dimensions per
  business key in apply order (late records discarded), so every new
  version knows the ``_seq`` of the batch that opened it;
* an order row of batch ``s`` resolves to the version of its key that was
  current after batch ``s - 1``: an as-of join on the apply sequence;
* order batches then load as in the full load, in ``_seq`` order, skipping
  ids already stored.

A step notes its batches in ``started_batches`` before it writes, and in
``processed_batches`` once all tables are written. What a stopped run left for
batches it never recorded is removed before the next one, so no batch applies
twice and stored surrogate keys never change. Rows of other loads into the same
warehouse stay.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.functions import instant, month_key
from stellate.operators.cleaning import clean_customers, clean_orders, clean_products
from stellate.operators.facts import load_order_batches
from stellate.operators.joins import asof_join
from stellate.operators.keys import assign_surrogate_keys, max_key
from stellate.operators.scd import apply_fold, fold_scd2
from stellate.plans.full_load import Feeds, load_calendar, quarantine_rows, stored_facts
from stellate.plans.pending import retry_pending_orders
from stellate.plans.warehouse import Warehouse, run_concurrently
from stellate.schemas import CUSTOMER, PRODUCT, DimensionSpec

ENTITY_FEEDS = {"customers": "customers", "products": "products", "orders": "orders"}


@dataclass
class IncrementalRun:
    """What one run applied: the batch order, the per-record fold outcomes and
    the pending orders that a retry loaded (null without one)."""

    batches: DataFrame
    customer_fold: DataFrame
    product_fold: DataFrame
    retried: DataFrame | None = None


def pending_batches(
    manifest: DataFrame, processed: DataFrame, stop_before: datetime | None = None
) -> DataFrame:
    """Closed, unprocessed batches numbered in apply order.

    The manifest holds one row per batch, so numbering it in one ordered
    window is bounded by the number of batches, not by data volume.
    """
    m = manifest.where(F.col("closed_at").isNotNull()).join(
        processed.select("batch_id"), "batch_id", "left_anti"
    )
    if stop_before is not None:
        m = m.where(F.col("opened_at") < instant(stop_before))
    w = Window.orderBy("opened_at", "batch_id")
    return m.select("batch_id", "entity", "opened_at", F.row_number().over(w).cast("bigint").alias("_seq"))


def discard_unfinished(wh: Warehouse) -> None:
    """Remove what a stopped run wrote for batches it never recorded.

    A run notes its batches and its clock in ``started_batches`` before it
    writes, and its rows carry both. Rows of other loads, or of finished
    runs, stay; without a stopped run no table is read.
    """
    started = wh.read("started_batches").join(wh.read("processed_batches"), "batch_id", "left_anti").distinct()
    if started.isEmpty():
        return
    # One row per batch: a bounded broadcast.
    opened = F.broadcast(started.select("batch_id", "started_at"))
    clocks = {"fact_order": "created_at", "order_rejects": "rejected_at", "quarantine": "quarantined_at"}
    for table, clock in clocks.items():
        t = wh.read(table)
        stray = (t["batch_id"] == opened["batch_id"]) & (t[clock] == opened["started_at"])
        wh.overwrite(table, t.join(opened, stray, "left_anti"))
    # What waits of these batches comes again with them.
    wh.overwrite("pending_orders", wh.read("pending_orders").join(opened, "batch_id", "left_anti"))
    closed = F.broadcast(started.select(F.col("batch_id").alias("closed_batch_id"), F.col("started_at").alias("updated_at"), F.lit(True).alias("_undo")))
    for spec in (CUSTOMER, PRODUCT):
        d = wh.read(spec.table)
        stray = (d["batch_id"] == opened["batch_id"]) & (d["created_at"] == opened["started_at"])
        kept = d.join(opened, stray, "left_anti").join(closed, ["closed_batch_id", "updated_at"], "left")
        undo = F.coalesce("_undo", F.lit(False))
        wh.overwrite(spec.table, kept.select(
            *[c for c in d.columns if c not in ("end_date", "is_current", "closed_batch_id")],
            F.when(~undo, F.col("end_date")).alias("end_date"),
            (undo | F.col("is_current")).alias("is_current"),
            F.when(~undo, F.col("closed_batch_id")).alias("closed_batch_id"),
        ))


def _apply_dimension(
    wh: Warehouse,
    raw: DataFrame,
    batches: DataFrame,
    entity: str,
    spec: DimensionSpec,
    cleaner,
    as_of: datetime,
) -> DataFrame:
    seqs = batches.where(F.col("entity") == entity).select("batch_id", "_seq")
    # One row per batch: a bounded broadcast.
    rows = raw.join(F.broadcast(seqs), "batch_id")
    clean, quarantined = cleaner(rows.drop("_seq"))
    clean = clean.join(F.broadcast(seqs), "batch_id")
    stored = wh.read(spec.table)
    current = stored.where("is_current").withColumn("changed_at", F.col("effective_date"))
    folded = fold_scd2(clean, current, spec).checkpoint()
    new_dim = apply_fold(stored, folded, spec, as_of)
    wh.overwrite(spec.table, new_dim)
    return folded, quarantine_rows(quarantined, spec, as_of)


def _version_timeline(wh: Warehouse, spec: DimensionSpec, fold: DataFrame) -> DataFrame:
    """Each version's key and version with the ``_seq`` range it was current in.

    Versions stored before this run count from sequence 0.
    """
    bk, sk = spec.business_key, spec.surrogate_key
    d = wh.read(spec.table).select(bk, sk, "version")
    opened = fold.where(F.col("action").isin("first", "next")).select(bk, "version", "_seq")
    t = d.join(opened, [bk, "version"], "left").withColumn("_from", F.coalesce("_seq", F.lit(0)))
    w = Window.partitionBy(bk).orderBy("version")
    return t.select(bk, sk, "version", "_from", F.lead("_from").over(w).alias("_to"))


def _apply_batches(feeds: Feeds, batches: DataFrame, wh: Warehouse, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    """Apply numbered batches together and record them; the fold of each dimension."""
    wh.append("started_batches", batches.select("batch_id", instant(as_of).alias("started_at")))
    (cust_fold, q_cust), (prod_fold, q_prod) = run_concurrently(
        lambda: _apply_dimension(wh, feeds.customers, batches, "customers", CUSTOMER, clean_customers, as_of),
        lambda: _apply_dimension(wh, feeds.products, batches, "products", PRODUCT, clean_products, as_of),
    )
    wh.append("quarantine", q_cust.unionByName(q_prod))

    order_seqs = batches.where(F.col("entity") == "orders").select("batch_id", "_seq")
    ok, bad = clean_orders(feeds.orders.join(F.broadcast(order_seqs), "batch_id", "left_semi"))
    ok = ok.join(F.broadcast(order_seqs), "batch_id")
    ct = _version_timeline(wh, CUSTOMER, cust_fold).withColumnRenamed("version", "customer_version")
    pt = _version_timeline(wh, PRODUCT, prod_fold).withColumnRenamed("version", "product_version")
    resolved = asof_join(ok, ct, "customer_id", "_seq", "_from", "_to", strict_start=True)
    resolved = asof_join(resolved.drop("_from", "_to"), pt, "product_id", "_seq", "_from", "_to", strict_start=True)
    resolved = resolved.drop("_from", "_to").withColumn(
        "reason",
        F.when(F.col("customer_key").isNull(), F.lit("unknown_customer")).when(
            F.col("product_key").isNull(), F.lit("unknown_product")
        ),
    )
    result = load_order_batches(resolved, "_seq", stored_facts(wh))
    facts = result.facts
    start = max_key(wh.read("fact_order"), "order_key")
    keyed = assign_surrogate_keys(facts, "order_key", ["order_id"], start).withColumn(
        "created_at", instant(as_of)
    ).withColumn("date_month", month_key("date_key"))
    cols = ["order_id", "customer_id", "product_id", "batch_id", "reason"]
    rejects = bad.select(*cols).unionByName(result.rejects.select(*cols))
    run_concurrently(
        lambda: wh.append("fact_order", keyed),
        lambda: wh.append("order_rejects", rejects.withColumn("rejected_at", instant(as_of))),
        lambda: wh.append(
            "pending_orders", result.rejects.where(F.col("reason").isin("unknown_customer", "unknown_product"))
        ),
    )
    result.release()
    wh.append(
        "processed_batches",
        batches.select("batch_id", "entity", "opened_at", instant(as_of).alias("processed_at")),
    )
    return cust_fold, prod_fold


def step_ranges(pending: int, recorded: int, step: int) -> list[tuple[int, int]]:
    """The ranges (after, up to) of ``_seq`` that apply together. Without
    pending batches there is one empty range."""
    ranges, done = [], 0
    while done < pending or not ranges:
        until = min(pending, done + max(step, 3 * (recorded + done)))
        ranges.append((done, until))
        done = until
    return ranges


def run_incremental(
    spark: SparkSession,
    feeds: Feeds,
    manifest: DataFrame,
    wh: Warehouse,
    as_of: datetime,
    stop_before: datetime | None = None,
    step: int = 500,
    retry: bool = False,
) -> IncrementalRun:
    """Apply every closed, unprocessed manifest batch; a rerun changes nothing.

    Batches apply in steps, each recorded when it is done, so a run that was
    stopped goes on at the step it was in. Each step reads what is stored, so it
    applies three times as many batches as are recorded by then, and at least
    ``step``: all steps together read no more than a few times the input,
    however many batches wait.
    Smaller steps repeat less after a stop and cost more jobs. With ``retry``,
    pending orders whose customer and product have arrived load after each step.
    """
    wh.create_tables()
    discard_unfinished(wh)
    if wh.read("dim_date").isEmpty():
        load_calendar(wh)
    recorded = wh.read("processed_batches")
    batches = pending_batches(manifest, recorded, stop_before).checkpoint()
    last = batches.agg(F.max("_seq")).first()[0] or 0
    folds, retried = [], []
    for done, until in step_ranges(last, recorded.count(), step):
        part = batches.where((F.col("_seq") > done) & (F.col("_seq") <= until))
        folds.append(_apply_batches(feeds, part, wh, as_of))
        if retry:
            retried.append(retry_pending_orders(wh, as_of))
    customers, products = (reduce(DataFrame.unionByName, f) for f in zip(*folds))
    return IncrementalRun(batches, customers, products, reduce(DataFrame.unionByName, retried) if retried else None)
