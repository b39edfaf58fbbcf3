"""Slowly changing dimensions, type 1 and type 2, as set-based Spark jobs.

Type 2 over a whole, ordered feed is a window job: within each business key
(records ordered by change time, then batch) a record opens a version when
its tracked values differ from the previous record's. That comparison is
enough because a record that opens nothing carries the open version's
tracked values. Versions are numbered by a running count and closed by the
next version's start.

Type 2 applied batch by batch, where a record no later than its key's current
version is discarded as late, needs the state left by the records before it.
That fold aggregates each business key's sorted records (:func:`fold_scd2`).

Type 1 keeps the latest record per key (``max_by``, aggregated map-side) and
overwrites the stored row, keeping its surrogate key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellate.functions import instant
from stellate.operators.keys import assign_surrogate_keys, max_key
from stellate.schemas import DimensionSpec, dimension_schema

CHANGE_TYPES = ("new", "changed", "untracked_only", "unchanged")


def _struct(cols) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def _differs(a: Column, b: Column) -> Column:
    """Null-safe inequality: null equals null and differs from ''."""
    return ~a.eqNullSafe(b)


# What orders the records of a key; records equal in all of it are copies.
RECORD_ORDER = ("changed_at", "batch_id")


def _record_window(spec: DimensionSpec, order=RECORD_ORDER) -> Window:
    return Window.partitionBy(spec.business_key).orderBy(*order)


def _flag_records(clean: DataFrame, spec: DimensionSpec, order=RECORD_ORDER) -> DataFrame:
    """Mark copies, key firsts and tracked changes, in record order per key."""
    w = _record_window(spec, order)
    tracked = _struct(spec.tracked)
    prev_stamp = F.lag(_struct(order)).over(w)
    return (
        clean.withColumn("_rn", F.row_number().over(w))
        .withColumn("_copy", F.coalesce(prev_stamp.eqNullSafe(_struct(order)), F.lit(False)))
        .withColumn(
            "_opens",
            (F.col("_rn") == 1) | (~F.col("_copy") & _differs(tracked, F.lag(tracked).over(w))),
        )
    )


def scd2_versions(clean: DataFrame, spec: DimensionSpec, order=RECORD_ORDER) -> DataFrame:
    """One row per version of every key from a whole cleaned feed (no keys yet).

    Columns: business key, version, attributes, effective_date, end_date,
    is_current, changed_at and batch_id of the opening record.
    """
    w = _record_window(spec, order)
    flagged = _flag_records(clean, spec, order).withColumn(
        "version",
        F.sum(F.col("_opens").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"),
    )
    opened = flagged.where("_opens")
    wv = Window.partitionBy(spec.business_key).orderBy("version")
    return opened.select(
        spec.business_key,
        "version",
        *spec.attributes,
        F.col("changed_at").alias("effective_date"),
        F.lead("changed_at").over(wv).alias("end_date"),
        "changed_at",
        "batch_id",
    ).withColumn("is_current", F.col("end_date").isNull())


def classify_changes(clean: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Each distinct record against the version open just before it.

    ``change_type`` is new, changed (a tracked value differs), untracked_only
    or unchanged; ``opened_version`` is the version a record opens.
    """
    w = _record_window(spec)
    untracked = _struct(spec.untracked)
    flagged = _flag_records(clean, spec).where(~F.col("_copy"))
    flagged = flagged.withColumn(
        "_open_untracked",
        F.last(F.when(F.col("_opens"), untracked), ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).withColumn(
        "_version",
        F.sum(F.col("_opens").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"),
    )
    change = (
        F.when(F.col("_rn") == 1, "new")
        .when(F.col("_opens"), "changed")
        .when(_differs(untracked, F.col("_open_untracked")), "untracked_only")
        .otherwise("unchanged")
    )
    return flagged.select(
        spec.business_key,
        "changed_at",
        "batch_id",
        change.alias("change_type"),
        F.when(F.col("_opens"), F.col("_version")).alias("opened_version"),
    )


def finish_dimension(
    versions: DataFrame,
    spec: DimensionSpec,
    as_of: datetime,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Give versions surrogate keys and audit stamps, in the stored layout.

    A version already stored, known by its business key and effective date,
    keeps its key and creation time, whatever its number is now; new versions
    get keys above the stored maximum, numbered by (business key, version).
    """
    bk, sk = spec.business_key, spec.surrogate_key
    start = 0
    # Versions that begin at one instant follow each other in version order.
    nth = F.row_number().over(Window.partitionBy(bk, "effective_date").orderBy("version"))
    if stored is not None:
        start = max_key(stored, sk)
        prior = stored.select(bk, "effective_date", nth.alias("_nth"), sk, F.col("created_at").alias("_created"))
        versions = versions.withColumn("_nth", nth).join(prior, [bk, "effective_date", "_nth"], "left").drop("_nth")
    else:
        versions = versions.withColumn(sk, F.lit(None).cast("bigint")).withColumn(
            "_created", F.lit(None).cast("timestamp")
        )
    kept = versions.where(F.col(sk).isNotNull())
    fresh = assign_surrogate_keys(versions.where(F.col(sk).isNull()).drop(sk), sk, [bk, "version"], start)
    out = kept.unionByName(fresh)
    ts = instant(as_of)
    out = out.withColumn("created_at", F.coalesce("_created", ts)).withColumn("updated_at", ts)
    if "closed_batch_id" not in out.columns:
        out = out.withColumn("closed_batch_id", F.lit(None).cast("bigint"))
    return conform(out, spec)


def conform(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Project to the stored dimension layout, filling absent columns with null."""
    schema = dimension_schema(spec)
    return df.select(
        *[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def build_scd2(
    clean: DataFrame,
    spec: DimensionSpec,
    as_of: datetime,
    stored: DataFrame | None = None,
    order=RECORD_ORDER,
) -> DataFrame:
    """The type 2 dimension of a whole cleaned feed, in the stored layout."""
    versions = scd2_versions(clean, spec, order)
    versions = versions.checkpoint()  # read twice by key assignment; cut lineage
    return finish_dimension(versions, spec, as_of, stored)


def latest_records(clean: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The last record per key by (changed_at, batch_id), and when its first one
    changed; aggregated map-side."""
    cols = [spec.business_key, *spec.attributes, "changed_at", "batch_id"]
    order = F.struct("changed_at", "batch_id")
    latest = clean.groupBy(spec.business_key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols[1:]]), order).alias("_r"), F.min("changed_at").alias("_first")
    )
    return latest.select(spec.business_key, "_r.*", F.col("_first").alias("first_changed_at"))


def scd1_upsert(
    stored: DataFrame,
    batch: DataFrame,
    spec: DimensionSpec,
    as_of: datetime,
    only_newer: bool = False,
    from_first_record: bool = False,
) -> DataFrame:
    """A type 1 dimension after applying a cleaned batch, in the stored layout.

    Every column of a matched key is overwritten by its latest batch record,
    nulls included; its surrogate key, version, effective_date and created_at
    stay and updated_at becomes ``as_of``. In a table with history that is the
    current version; closed ones stay as they are. With ``only_newer`` a record replaces the
    stored row only when its (changed_at, batch_id) is greater, so arrival
    order does not matter. Keys absent from the batch are untouched. A new key
    is valid from ``as_of``, or ``from_first_record`` of its own in the batch.
    """
    bk, sk = spec.business_key, spec.surrogate_key
    ts = instant(as_of)
    latest = latest_records(batch, spec)
    closed = stored.where(~F.coalesce("is_current", F.lit(True)))
    s = stored.where(F.coalesce("is_current", F.lit(True))).alias("s")
    n = latest.alias("n")
    joined = s.join(n, F.col(f"s.{bk}") == F.col(f"n.{bk}"), "full_outer")
    take_new = F.col(f"n.{bk}").isNotNull()
    if only_newer:
        newer = F.struct(F.col("n.changed_at"), F.col("n.batch_id")) > F.struct(
            F.col("s.changed_at"), F.col("s.batch_id")
        )
        take_new = take_new & (F.col(f"s.{bk}").isNull() | F.coalesce(newer, F.lit(True)))
    cols = [F.coalesce(F.col(f"s.{bk}"), F.col(f"n.{bk}")).alias(bk), F.col(f"s.{sk}").alias(sk)]
    for c in [*spec.attributes, "changed_at", "batch_id"]:
        cols.append(F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    cols += [
        F.coalesce(F.col("s.version"), F.lit(1)).alias("version"),
        F.coalesce("s.effective_date", F.col("n.first_changed_at") if from_first_record else ts).alias("effective_date"),
        F.lit(None).cast("timestamp").alias("end_date"),
        F.lit(True).alias("is_current"),
        F.coalesce(F.col("s.created_at"), ts).alias("created_at"),
        F.when(F.col(f"n.{bk}").isNotNull(), ts).otherwise(F.col("s.updated_at")).alias("updated_at"),
    ]
    merged = joined.select(*cols).checkpoint()
    start = max_key(stored, sk)
    kept = merged.where(F.col(sk).isNotNull())
    fresh = assign_surrogate_keys(merged.where(F.col(sk).isNull()).drop(sk), sk, [bk], start)
    return conform(kept.unionByName(fresh), spec).unionByName(conform(closed, spec))


# ---------------------------------------------------------------------------
# Batch-by-batch type 2 with late-record discards


def fold_scd2(
    records: DataFrame,
    current: DataFrame,
    spec: DimensionSpec,
) -> DataFrame:
    """Apply ordered batches of cleaned records to a type 2 dimension's state.

    ``records`` carry ``_seq``, the apply position of their batch; within a
    batch records apply in changed_at order. ``current`` holds each key's
    current stored version (business key, tracked values, changed_at as its
    effective date, version). A record whose changed_at is not later than its
    key's current effective date is ``late``; one whose tracked values differ
    opens the ``next`` version; the first record of an unknown key opens
    version 1 (``first``); the rest are ``unchanged``. One row per record, with
    its action and the version that it opens.

    The fold is sequential within a key: one shuffle brings a key's records
    together as a sorted array, over which ``aggregate`` carries the open
    version. Only keys that occur in ``records`` are read from ``current``.
    """
    bk = spec.business_key
    record = F.struct(F.col("_seq").cast("bigint").alias("_seq"), "changed_at", "batch_id", *spec.attributes)
    open_version = F.struct("changed_at", F.col("version").cast("int").alias("version"), _struct(spec.tracked).alias("tracked"))
    stored = current.join(records.select(bk).distinct(), bk, "left_semi").select(bk, open_version.alias("_open"))
    keys = (
        records.select(bk, record.alias("_record"))
        .unionByName(stored, allowMissingColumns=True)
        .groupBy(bk)
        .agg(F.array_sort(F.collect_list("_record")).alias("_records"), F.max("_open").alias("_open"))
    )

    def step(state: Column, r: Column) -> Column:
        tracked = F.struct(*[r[c].alias(c) for c in spec.tracked])
        action = (
            F.when(state["open"].isNull(), "first")
            .when(~F.coalesce(r["changed_at"] > state["open"]["changed_at"], F.lit(False)), "late")
            .when(_differs(tracked, state["open"]["tracked"]), "next")
            .otherwise("unchanged")
        )
        version = F.coalesce(state["open"]["version"], F.lit(0)) + 1
        opened = F.struct(r["changed_at"].alias("changed_at"), version.alias("version"), tracked.alias("tracked"))
        return F.struct(
            F.when(action.isin("first", "next"), opened).otherwise(state["open"]).alias("open"),
            F.concat(state["steps"], F.array(F.struct(action.alias("action"), version.alias("version")))).alias("steps"),
        )

    start = F.struct(F.col("_open").alias("open"), F.array().cast("array<struct<action:string,version:int>>").alias("steps"))
    steps = F.aggregate("_records", start, step, lambda state: state["steps"])
    folded = keys.select(bk, F.explode(F.arrays_zip("_records", steps.alias("_steps"))).alias("_r"))
    action = F.col("_r._steps.action")
    return folded.select(
        bk,
        *[F.col(f"_r._records.{c}").alias(c) for c in ("changed_at", "batch_id", "_seq")],
        action.alias("action"),
        F.when(action.isin("first", "next"), F.col("_r._steps.version")).alias("version"),
        *[F.col(f"_r._records.{a}").alias(a) for a in spec.attributes],
    )


def apply_fold(
    stored: DataFrame,
    folded: DataFrame,
    spec: DimensionSpec,
    as_of: datetime,
) -> DataFrame:
    """The stored dimension with the versions a fold opened, keys continued.

    New versions chain by version within a key; the stored current version
    of a key that got a new one is closed at the new one's effective date.
    """
    bk, sk = spec.business_key, spec.surrogate_key
    opened = folded.where(F.col("action").isin("first", "next"))
    wv = Window.partitionBy(bk).orderBy("version")
    new_versions = opened.select(
        bk,
        "version",
        *spec.attributes,
        F.col("changed_at").alias("effective_date"),
        F.lead("changed_at").over(wv).alias("end_date"),
        F.lead("batch_id").over(wv).alias("closed_batch_id"),
        "changed_at",
        "batch_id",
    ).withColumn("is_current", F.col("end_date").isNull())
    new_versions = new_versions.checkpoint()
    firsts = new_versions.groupBy(bk).agg(
        F.min_by(F.struct("effective_date", "batch_id"), "version").alias("_first")
    )
    closing = stored.join(firsts, bk, "left")
    close_now = F.col("is_current") & F.col("_first").isNotNull()
    ts = instant(as_of)
    closed = closing.select(
        *[c for c in stored.columns if c not in ("end_date", "is_current", "closed_batch_id", "updated_at")],
        F.when(close_now, F.col("_first.effective_date")).otherwise(F.col("end_date")).alias("end_date"),
        F.when(close_now, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        F.when(close_now, F.col("_first.batch_id")).otherwise(F.col("closed_batch_id")).alias("closed_batch_id"),
        F.when(close_now, ts).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    start = max_key(stored, sk)
    fresh = assign_surrogate_keys(new_versions, sk, [bk, "version"], start).withColumn(
        "created_at", ts
    ).withColumn("updated_at", ts)
    return conform(conform(closed, spec).unionByName(conform(fresh, spec)), spec)
