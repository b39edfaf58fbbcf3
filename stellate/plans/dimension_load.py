"""Spec-driven dimension loads: the entry point that picks type 1 or type 2."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.operators.cleaning import clean_customers, clean_products
from stellate.operators.scd import apply_fold, build_scd2, fold_scd2, scd1_upsert
from stellate.plans.full_load import quarantine_rows
from stellate.plans.warehouse import Warehouse
from stellate.schemas import DIMENSIONS

CHANGE_TYPES = ("type_1", "type_2")
CLEANERS = {"customer": clean_customers, "product": clean_products}


def load_dimension(
    wh: Warehouse,
    batch: DataFrame,
    dimension: str,
    scd_type: str = "type_1",
    tracked=None,
    as_of: datetime | None = None,
    whole_feed: bool = False,
) -> None:
    """Clean a batch and apply it to ``dim_<dimension>`` as type 1 or type 2.

    ``tracked`` defaults to the dimension's tracked columns; names the table
    lacks are ignored. An unknown type or dimension fails before anything is
    written. In type 2, records apply in (batch_id, changed_at) order, and one
    no later than its key's current version is discarded as late. With
    ``whole_feed`` the batch is all there ever was of the feed: the history is
    built anew in ``changed_at`` order, late records included, and stored
    versions keep their keys.
    """
    if scd_type not in CHANGE_TYPES:
        raise ValueError(f"unknown change type {scd_type!r}; expected one of {CHANGE_TYPES}")
    if dimension not in DIMENSIONS:
        raise ValueError(f"unknown dimension {dimension!r}; expected one of {tuple(DIMENSIONS)}")
    as_of = as_of or datetime.utcnow().replace(microsecond=0)
    spec = DIMENSIONS[dimension]
    if tracked is not None:
        spec = spec.with_tracked(tracked)
    clean, quarantined = CLEANERS[dimension](batch)
    wh.create_tables([spec.table, "quarantine"])
    stored = wh.read(spec.table)
    if scd_type == "type_1":
        new = scd1_upsert(stored, clean, spec, as_of)
    elif whole_feed:
        new = build_scd2(clean, spec, as_of, stored=None if stored.isEmpty() else stored)
    else:
        recs = clean.withColumn("_seq", F.col("batch_id"))
        folded = fold_scd2(recs, stored.where("is_current").withColumn("changed_at", F.col("effective_date")), spec)
        new = apply_fold(stored, folded.checkpoint(), spec, as_of)
    wh.overwrite(spec.table, new)
    wh.append("quarantine", quarantine_rows(quarantined, spec, as_of))
