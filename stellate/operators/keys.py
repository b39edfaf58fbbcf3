"""Surrogate keys: dense, deterministic integers assigned without a single-task sort.

Rows are spread over a fixed number of hash buckets of their identifying
columns, numbered inside each bucket, and offset by the running total of the
bucket sizes (a table of at most ``buckets`` rows). The numbering depends only
on the rows' identifying values, never on partitioning or cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Fixed, so keys never depend on cluster size; large enough that numbering
# runs in up to this many tasks, small enough to broadcast the offsets.
DEFAULT_BUCKETS = 4096


def assign_surrogate_keys(
    df: DataFrame,
    key_name: str,
    order_cols: list[str],
    start: int = 0,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``key_name`` = ``start`` + 1, 2, ... over the rows of ``df``.

    ``order_cols`` must identify a row uniquely; the keys are then a pure
    function of the row set. Rows that repeat them stand side by side where rows
    are numbered, so they are found there and fail the job that writes them. ``df`` is read twice (row numbers and bucket
    sizes), so pass a checkpointed or stored frame when it is expensive.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in order_cols]), F.lit(buckets)).cast("int")
    ordered = Window.partitionBy("_bucket").orderBy(*order_cols)
    ident = F.struct(*order_cols)
    repeated = F.concat(F.lit(f"{', '.join(order_cols)} repeated: "), F.to_json(ident))
    numbered = df.withColumn("_bucket", bucket).withColumn(
        "_rn",
        F.when(F.lag(ident).over(ordered).eqNullSafe(ident), F.raise_error(repeated).cast("int")).otherwise(
            F.row_number().over(ordered)
        ),
    )
    sizes = df.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    # At most `buckets` rows: a one-partition running total is cheap and bounded.
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_bucket")
        .withColumn(key_name, (F.lit(int(start)) + F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_bucket", "_rn", "_offset")
    )


def max_key(df: DataFrame, key_name: str) -> int:
    """Largest stored key, 0 for an empty table (one aggregate value)."""
    v = df.agg(F.max(key_name)).first()[0]
    return int(v) if v is not None else 0


def key_map(dim: DataFrame, business_key: str, surrogate_key: str, with_version: bool = True) -> DataFrame:
    """Business key to the surrogate key of its current version."""
    cols = [business_key, surrogate_key] + (["version"] if with_version else [])
    return dim.where(F.col("is_current")).select(*cols)


def row_hash(cols) -> Column:
    return F.xxhash64(*[F.col(c) for c in cols])
