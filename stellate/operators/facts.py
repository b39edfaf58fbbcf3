"""Order fact loading: key lookup, batch refusal, skip of known order ids.

Batches load in a given order (``seq``). A batch is refused whole when an
order id that no earlier accepted batch loaded occurs on two of its surviving
rows; otherwise each of its rows loads unless its id is already loaded.

Whether a batch is refused depends on whether earlier batches holding the
same duplicated ids were accepted. Batches without duplicated ids are always
accepted, so only the few batches with duplicates need deciding. They are
settled by a short fixed-point loop of small Spark jobs over just those ids:
every round decides at least the earliest undecided batch. Everything else is
one set-based pass: the first accepted batch holding an id loads it, later
rows of the id are skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellate.operators.joins import BROADCAST_MAX_ROWS, lookup_join


@dataclass
class OrderLoad:
    """Outcome of loading order batches.

    ``facts``: rows to append, with keys and versions. ``rejects``: rows not
    loaded, with ``reason``. ``skipped``: surviving rows whose id was loaded
    before, with ``loaded_seq`` of the loading batch. ``refused``: ``seq``
    values of refused batches.
    """

    facts: DataFrame
    rejects: DataFrame
    skipped: DataFrame
    refused: DataFrame
    cached: list = field(default_factory=list)
    counts: dict = field(default_factory=dict)

    def release(self) -> None:
        """Drop the cached intermediate rows once the outputs are written."""
        for df in self.cached:
            df.unpersist()


def resolve_keys(
    orders: DataFrame,
    customer_map: DataFrame,
    product_map: DataFrame,
    customer_rows: int | None = None,
    product_rows: int | None = None,
) -> DataFrame:
    """Attach current customer and product keys and versions; mark misses.

    Ids match exactly (case and spaces matter). ``reason`` is
    ``unknown_customer`` or ``unknown_product`` for a miss, else null.
    """
    cmap = customer_map.select(
        "customer_id", "customer_key", F.col("version").alias("customer_version")
    )
    pmap = product_map.select(
        "product_id", "product_key", F.col("version").alias("product_version")
    )
    joined = lookup_join(orders, cmap, "customer_id", "left", mapping_rows=customer_rows)
    joined = lookup_join(joined, pmap, "product_id", "left", mapping_rows=product_rows)
    reason = F.when(F.col("customer_key").isNull(), F.lit("unknown_customer")).when(
        F.col("product_key").isNull(), F.lit("unknown_product")
    )
    return joined.withColumn("reason", reason)


def refused_batches(
    survivors: DataFrame,
    seq: str = "batch_id",
    stored_ids: DataFrame | None = None,
) -> DataFrame:
    """``seq`` values of the batches a sequential load would refuse.

    Ids with a single surviving row may be left out of ``survivors``; only ids
    that occur twice in a batch, and their other occurrences, are looked at.
    """
    dup = survivors.groupBy("order_id", seq).agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").drop("_n")
    if stored_ids is not None:
        dup = dup.join(stored_ids, "order_id", "left_anti")
    dup = dup.checkpoint()
    ids = dup.select("order_id").distinct()
    dup_batches = dup.select(seq).distinct().checkpoint()
    if dup_batches.isEmpty():
        return dup_batches
    # Earlier batches holding each duplicated id (null when there are none).
    # The duplicated ids are few; they are broadcast when their count allows.
    n_ids = ids.count()
    id_side = F.broadcast(ids) if n_ids <= 1_000_000 else ids
    occ = (
        survivors.select("order_id", seq)
        .join(id_side, "order_id", "left_semi")
        .distinct()
        .select("order_id", F.col(seq).alias("_prev"))
    )
    pairs = (
        dup.join(occ, "order_id", "left")
        .where(F.col("_prev") < F.col(seq))
        .select("order_id", seq, "_prev")
    )
    pairs = dup.join(pairs, ["order_id", seq], "left").join(
        dup_batches.select(F.col(seq).alias("_prev"), F.lit(True).alias("_prev_dup")),
        "_prev",
        "left",
    ).checkpoint()
    status = dup_batches.withColumn("_status", F.lit("undecided")).checkpoint()
    undecided = status.count()
    for _ in range(undecided + 1):
        prev = status.select(F.col(seq).alias("_prev"), F.col("_status").alias("_prev_status"))
        p = pairs.join(prev, "_prev", "left")
        state = (
            F.when(F.col("_prev").isNull(), "none")
            .when(F.col("_prev_dup").isNull(), "accepted")
            .otherwise(F.col("_prev_status"))
        )
        per_id = p.groupBy(seq, "order_id").agg(
            F.max(state == "accepted").alias("_sat"),
            F.max(state == "undecided").alias("_maybe"),
        )
        per_batch = per_id.groupBy(seq).agg(
            F.min("_sat").alias("_all_sat"),
            F.max(~F.col("_sat") & ~F.col("_maybe")).alias("_fail"),
        )
        status = per_batch.select(
            seq,
            F.when(F.col("_fail"), "refused")
            .when(F.col("_all_sat"), "accepted")
            .otherwise("undecided")
            .alias("_status"),
        ).checkpoint()
        left = status.where(F.col("_status") == "undecided").count()
        if left == 0 or left == undecided:
            break
        undecided = left
    return status.where(F.col("_status") == "refused").select(seq)


def load_order_batches(
    resolved: DataFrame,
    seq: str = "batch_id",
    stored: DataFrame | None = None,
) -> OrderLoad:
    """Split cleaned, key-resolved order rows into facts, rejects and skips.

    ``resolved`` comes from :func:`resolve_keys` over cleaned rows (bad dates
    already removed). ``stored`` holds facts loaded by earlier runs
    (``order_id``, ``batch_id``, and the compared measures); their ids are
    skipped. Stored keys are joined, never collected.
    """
    # Cleaning and key lookup feed facts, rejects and skips: compute them once,
    # where the rows are read. Most ids come once, and their rows need no others
    # to be decided. So only ids are brought together to be counted, and then
    # the few rows whose id comes again.
    resolved = resolved.persist(StorageLevel.MEMORY_AND_DISK)
    misses = resolved.where(F.col("reason").isNotNull())
    survivors = resolved.where(F.col("reason").isNull()).drop("reason")
    ids = survivors.groupBy("order_id").agg(F.count(F.lit(1)).alias("_rows")).persist(StorageLevel.MEMORY_AND_DISK)
    repeated = ids.where("_rows > 1").select("order_id").checkpoint()
    if repeated.count() <= BROADCAST_MAX_ROWS:
        repeated = F.broadcast(repeated)
    again = survivors.join(repeated, "order_id", "left_semi").checkpoint()
    once = survivors.join(repeated, "order_id", "left_anti")
    prior = None
    stored_ids = None
    if stored is not None:
        # Only stored facts whose id re-arrives in this batch matter. They are
        # picked by a semi join with the batch's ids and checkpointed, so no
        # later step re-reads the fact table this load is appending to.
        prior = (
            stored.join(ids.select("order_id"), "order_id", "left_semi")
            .select(
                "order_id",
                F.col("batch_id").alias("_stored_batch"),
                F.struct("quantity", "unit_price", "date_key", "order_status").alias("_stored_vals"),
            )
            .dropDuplicates(["order_id"])
            .checkpoint()
        )
        stored_ids = prior.select("order_id")
        if prior.count() <= BROADCAST_MAX_ROWS // 5:  # these rows carry values
            prior = F.broadcast(prior)
    ids.unpersist()
    refused = refused_batches(again, seq, stored_ids)
    # The refused list has at most one row per batch: a bounded broadcast.
    refused_rows = survivors.join(F.broadcast(refused), seq, "left_semi").withColumn(
        "reason", F.lit("duplicate_in_batch")
    )

    def accepted(rows: DataFrame) -> DataFrame:
        """Rows of accepted batches, with the stored fact of their id."""
        rows = rows.join(F.broadcast(refused), seq, "left_anti")
        if prior is not None:
            return rows.join(prior, "order_id", "left")
        return rows.withColumns({"_stored_batch": F.lit(None).cast("bigint"), "_stored_vals": F.lit(None)})

    w = Window.partitionBy("order_id").orderBy(seq)
    first = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    vals = F.struct("quantity", "unit_price", "date_key", "order_status")

    def ranked_rows(rows: DataFrame, rank: Column, of_first: Callable[[Column], Column]) -> DataFrame:
        """Rows with their rank in their id, and what the first row of the id holds."""
        return rows.withColumns(
            {
                "_rank": rank,
                "_first_seq": of_first(F.col(seq)),
                "_first_batch": of_first(F.col("batch_id")),
                "_changed": ~F.coalesce(F.col("_stored_vals"), of_first(vals)).eqNullSafe(vals),
            }
        ).drop("_stored_vals")

    ranked = ranked_rows(accepted(once), F.lit(1), lambda c: c).unionByName(
        ranked_rows(accepted(again), F.row_number().over(w), lambda c: F.first(c).over(first))
    )
    is_fact = (F.col("_rank") == 1) & F.col("_stored_batch").isNull()
    facts = ranked.where(is_fact).drop(
        "_rank", "_first_seq", "_first_batch", "_changed", "_stored_batch"
    )
    skipped = ranked.where(~is_fact).select(
        *[c for c in resolved.columns if c != "reason"],
        F.when(F.col("_stored_batch").isNotNull(), F.lit(None).cast("bigint"))
        .otherwise(F.col("_first_seq"))
        .alias("loaded_seq"),
        F.coalesce("_stored_batch", "_first_batch").alias("loaded_batch_id"),
        F.col("_changed").alias("changed"),
    )
    rejects = misses.unionByName(refused_rows)
    return OrderLoad(facts=facts, rejects=rejects, skipped=skipped, refused=refused, cached=[resolved])
