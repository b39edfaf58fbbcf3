"""Data quality checks over feeds: required fields, column profiles, manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate.functions import is_blank
from stellate.operators.cleaning import MissingColumnError


def required_field_violations(df: DataFrame, table: str, required) -> DataFrame:
    """Null and blank counts per required column, in one scan of ``df``.

    A required column that is missing raises before any job runs.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{table} lacks required column(s): {', '.join(missing)}")
    aggs = []
    for c in required:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(is_blank(F.col(c).cast("string"))).alias(f"{c}__blank"),
        ]
    totals = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col(f"{c}__null").alias("null_rows"),
            F.col(f"{c}__blank").alias("blank_rows"),
        )
        for c in required
    ]
    return totals.select(F.inline(F.array(*rows)))


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, nulls, exact distinct values and text lengths per column.

    Columns are unpivoted to (column, value) so the distinct count shuffles
    on (column, value) pairs, spread over all tasks, with map-side partial
    aggregation; no single task holds a column whole.
    """
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    cells = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f.name).cast("string").alias("value"),
            (F.length(F.col(f.name)) if f.name in text_cols else F.lit(None).cast("int")).alias("len"),
        )
        for f in df.schema.fields
    ]
    long = df.select(F.inline(F.array(*cells)))
    return long.groupBy("column_name").agg(
        F.lit(table).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.count_distinct("value").alias("distinct_count"),
        F.min("len").cast("int").alias("min_length"),
        F.max("len").cast("int").alias("max_length"),
    ).select("table_name", "column_name", "rows", "null_count", "distinct_count", "min_length", "max_length")


def manifest_reconcile(manifest: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Declared against delivered rows per batch, with a status.

    ``feeds`` maps an entity name (customers, products, orders) to its feed.
    Status: unlisted, open, undeclared, mismatch or match, the first that applies.
    """
    delivered = None
    for entity, feed in feeds.items():
        g = feed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_rows")).withColumn("_feed_entity", F.lit(entity))
        delivered = g if delivered is None else delivered.unionByName(g)
    m = manifest.select("batch_id", "entity", "closed_at", "declared_rows", F.lit(True).alias("_listed"))
    j = m.join(delivered, "batch_id", "full_outer")
    entity = F.coalesce(F.col("entity"), F.col("_feed_entity"))
    rows_of_entity = F.when(F.col("_feed_entity") == entity, F.col("_rows"))
    per_batch = j.groupBy("batch_id").agg(
        F.first(entity, ignorenulls=True).alias("entity"),
        F.max("_listed").alias("_listed"),
        F.max("closed_at").alias("closed_at"),
        F.max("declared_rows").alias("declared_rows"),
        F.coalesce(F.sum(rows_of_entity), F.lit(0)).cast("bigint").alias("delivered_rows"),
    )
    status = (
        F.when(F.col("_listed").isNull(), "unlisted")
        .when(F.col("closed_at").isNull(), "open")
        .when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("declared_rows") != F.col("delivered_rows"), "mismatch")
        .otherwise("match")
    )
    return per_batch.select("batch_id", "entity", "declared_rows", "delivered_rows", status.alias("status"))


def scd2_integrity(dim: DataFrame, name: str, business_key: str, surrogate_key: str) -> DataFrame:
    """Members, versions, current rows and violations of a type 2 dimension."""
    w = F.col
    wv = Window.partitionBy(business_key).orderBy("version")
    d = dim.select(business_key, surrogate_key, "version", "effective_date", "end_date", "is_current")
    d = d.withColumn("_next_eff", F.lead("effective_date").over(wv)).withColumn(
        "_gap", F.lead("version").over(wv)
    )
    per_key = d.groupBy(business_key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(w("is_current")).alias("_cur"),
        F.min("version").alias("_minv"),
        F.max("version").alias("_maxv"),
        F.count_distinct("version").alias("_dv"),
        F.count_if(w("_next_eff").isNotNull() & ~w("end_date").eqNullSafe(w("_next_eff"))).alias("_bad_chain"),
        F.count_if(w("_next_eff").isNull() & w("end_date").isNotNull() & w("is_current")).alias("_open_end"),
        F.count_if(w("is_current") & w("end_date").isNotNull()).alias("_cur_end"),
    )
    bad = (
        (w("_cur") != 1)
        | (w("_minv") != 1)
        | (w("_maxv") != w("_n"))
        | (w("_dv") != w("_n"))
        | (w("_bad_chain") > 0)
        | (w("_cur_end") > 0)
    )
    # Per-key findings and duplicated surrogate keys, summed in one aggregate.
    zero = F.lit(0).cast("bigint")
    keys = per_key.select(
        F.lit(1).cast("bigint").alias("members"),
        w("_n").cast("bigint").alias("versions"),
        w("_cur").cast("bigint").alias("current_rows"),
        bad.cast("bigint").alias("_bad"),
    )
    dups = (
        dim.groupBy(surrogate_key)
        .agg(F.count(F.lit(1)).alias("_c"))
        .where(w("_c") > 1)
        .select(zero.alias("members"), zero.alias("versions"), zero.alias("current_rows"), F.lit(1).cast("bigint").alias("_bad"))
    )
    return keys.unionByName(dups).agg(
        F.lit(name).alias("dimension"),
        F.coalesce(F.sum("members"), zero).alias("members"),
        F.coalesce(F.sum("versions"), zero).alias("versions"),
        F.coalesce(F.sum("current_rows"), zero).alias("current_rows"),
        F.coalesce(F.sum("_bad"), zero).alias("violations"),
    )


class IntegrityError(RuntimeError):
    """A built dimension breaks the type 2 rules; the load must stop."""


def assert_scd2_integrity(dim: DataFrame, name: str, business_key: str, surrogate_key: str) -> None:
    """Fail when a type 2 dimension has violations."""
    v = scd2_integrity(dim, name, business_key, surrogate_key).first()["violations"]
    if v:
        raise IntegrityError(f"{name} has {v} type 2 violations")


class ConstraintError(RuntimeError):
    """A batch breaks a key or NOT NULL constraint; nothing of it is written."""


def check_constraints(df: DataFrame, table: str, unique=(), not_null=()) -> None:
    """Fail before a write when ``unique`` columns repeat or ``not_null``
    columns hold nulls, as declared keys would; one aggregation pass."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in not_null]
    found = {}
    if aggs:
        found = df.agg(*aggs).first().asDict()
    bad = {k[6:]: v for k, v in found.items() if v}
    if unique:
        dups = df.groupBy(*unique).count().where(F.col("count") > 1).limit(1).count()
        if dups:
            raise ConstraintError(f"{table}: key ({', '.join(unique)}) is not unique")
    if bad:
        raise ConstraintError(f"{table}: nulls in NOT NULL column(s) {bad}")
