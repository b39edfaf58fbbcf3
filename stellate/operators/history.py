"""Inserting records into stored version history at the time they were valid.

A record that is older than its key's current version can't be applied in
order any more. Here it takes its place between the stored versions: it opens a
version where its tracked values differ from the version open at that time, and
ends where the next stored version begins. Stored versions keep their surrogate
keys and values, so facts that point to them stay right.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stellate.functions import instant
from stellate.operators.keys import assign_surrogate_keys, max_key
from stellate.operators.scd import conform
from stellate.schemas import DimensionSpec


def opening_records(stored: DataFrame, records: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The cleaned ``records`` that open a version between the stored ones.

    Records apply by changed_at, then batch_id. Each is compared with the last
    version that starts no later, inserted ones included, and is passed over if
    that one starts at the same instant or has equal tracked values.

    After one shuffle by business key each task reads its keys' versions and
    records in the order of time and holds only the version open at the moment,
    however many records a key has.
    """
    key = spec.business_key
    columns = [key, *spec.attributes, "changed_at", "batch_id"]
    versions = stored.join(records.select(key).distinct(), key, "left_semi").select(
        key, *spec.attributes, F.col("effective_date").alias("changed_at"), "batch_id", F.col("version").alias("_stored")
    )
    merged = (
        versions.unionByName(records.select(*columns, F.lit(None).cast("int").alias("_stored")))
        # One comparable value for all tracked columns; null differs from ''.
        .withColumn("_tracked", F.to_json(F.struct(*spec.tracked), {"ignoreNullFields": "false"}))
        .repartition(key)
        .sortWithinPartitions(key, "changed_at", F.col("_stored").asc_nulls_last(), "batch_id")
    )

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        member = since = tracked = None
        for batch in batches:
            opens = []
            for k, at, values, is_stored in zip(batch[key], batch["changed_at"], batch["_tracked"], batch["_stored"].notna()):
                new = k != member or (at != since and values != tracked)
                opens.append(new and not is_stored)
                if new or is_stored:
                    member, since, tracked = k, at, values
            yield batch.loc[opens, columns]

    return merged.mapInPandas(choose, records.select(*columns).schema)


def insert_versions(stored: DataFrame, records: DataFrame, spec: DimensionSpec, as_of: datetime) -> DataFrame:
    """The stored type 2 dimension after ``records`` took their places in it.

    Versions are numbered from 1 by effective date and each ends where the next
    begins. Stored rows keep surrogate key, values, start and created_at; new
    ones get keys above the stored maximum. ``updated_at`` becomes ``as_of``
    where a row's number or end changed. Keys without records stay as they are,
    and inserting the same records again changes nothing.
    """
    key, surrogate = spec.business_key, spec.surrogate_key
    opened = opening_records(stored, records, spec).withColumn("effective_date", F.col("changed_at")).checkpoint()
    fresh = assign_surrogate_keys(opened, surrogate, [key, "effective_date"], max_key(stored, surrogate))
    now = instant(as_of)
    both = conform(stored, spec).unionByName(conform(fresh.withColumn("created_at", now), spec))
    order = Window.partitionBy(key).orderBy("effective_date", F.col("version").asc_nulls_last())
    following = F.lead(F.struct("effective_date", "batch_id")).over(order)
    placed = both.select(
        "*", F.row_number().over(order).alias("_version"), following["effective_date"].alias("_end"), following["batch_id"].alias("_closed_by")
    )
    moved = ~(F.col("_version").eqNullSafe(F.col("version")) & F.col("_end").eqNullSafe(F.col("end_date")))
    return conform(
        placed.withColumn("updated_at", F.when(moved, now).otherwise(F.col("updated_at")))
        .withColumn("closed_batch_id", F.when(moved, F.col("_closed_by")).otherwise(F.col("closed_batch_id")))
        .withColumn("version", F.col("_version"))
        .withColumn("end_date", F.col("_end"))
        .withColumn("is_current", F.col("_end").isNull()),
        spec,
    )
