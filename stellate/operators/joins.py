"""Fact-to-dimension lookups that stay fast when one key holds much of the data.

A fact table is joined to a dimension key map on its business key. When the
map's row count is under a limit it is broadcast, so the fact side is never
shuffled and a hot key costs nothing extra. Beyond the limit, keys whose fact
rows exceed a share of the total are salted: their fact rows spread over
``salt`` sub-keys and their (few) map rows are copied to each, so no task
receives a hot key whole. Only the hot-key list is broadcast; it has at most
``4 x parallelism`` entries by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 5_000_000


def lookup_join(
    facts: DataFrame,
    mapping: DataFrame,
    key: str,
    how: str = "left",
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    salt: int = 32,
    salt_cols: list[str] | None = None,
    mapping_rows: int | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Join ``facts`` to ``mapping`` on ``key`` (``left`` or ``inner``).

    ``condition`` adds a predicate over columns of both sides (their other
    column names must not clash); the key equality still drives the join.
    """
    n = mapping.count() if mapping_rows is None else mapping_rows
    if n <= broadcast_max_rows:
        if condition is None:
            return facts.join(F.broadcast(mapping), key, how)
        m = mapping.withColumnRenamed(key, "_mkey")
        return facts.join(F.broadcast(m), (F.col(key) == F.col("_mkey")) & condition, how).drop("_mkey")
    spark = facts.sparkSession
    parallelism = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))  # partial aggregation
    total = counts.agg(F.sum("_rows")).first()[0] or 0
    limit = max(1, total // (4 * parallelism))
    hot = counts.where(F.col("_rows") > limit).select(key, F.lit(True).alias("_hot"))
    cols = salt_cols or facts.columns
    salted_facts = facts.join(F.broadcast(hot), key, "left").withColumn(
        "_salt",
        F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(salt))).otherwise(0),
    ).drop("_hot")
    salted_map = mapping.join(F.broadcast(hot), key, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt - 1))).otherwise(F.array(F.lit(0)))),
    ).drop("_hot")
    if condition is None:
        return salted_facts.join(salted_map, [key, "_salt"], how).drop("_salt")
    m = salted_map.withColumnRenamed(key, "_mkey").withColumnRenamed("_salt", "_msalt")
    cond = (F.col(key) == F.col("_mkey")) & (F.col("_salt") == F.col("_msalt")) & condition
    return salted_facts.join(m, cond, how).drop("_salt", "_mkey", "_msalt")


def asof_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    start: str = "effective_date",
    end: str = "end_date",
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    strict_start: bool = False,
) -> DataFrame:
    """Left join each fact to the version of its key valid at ``at``.

    A version is valid from ``start`` (included; excluded with
    ``strict_start``) to ``end`` (excluded, or included with
    ``strict_start``; null is open). Versions of a key do not overlap, so a
    fact gets at most one. The equality on ``key`` drives the join through
    :func:`lookup_join` (broadcast when the versions fit, hot keys salted
    otherwise); the interval is a condition of that join, so facts without a
    valid version are kept with nulls.
    """
    v = versions.select(F.col(key), *[F.col(c).alias(f"_v_{c}") for c in versions.columns if c != key])
    if strict_start:
        lower = F.col(f"_v_{start}") < F.col(at)
        upper = F.col(f"_v_{end}").isNull() | (F.col(at) <= F.col(f"_v_{end}"))
    else:
        lower = F.col(f"_v_{start}") <= F.col(at)
        upper = F.col(f"_v_{end}").isNull() | (F.col(at) < F.col(f"_v_{end}"))
    out = lookup_join(facts, v, key, "left", broadcast_max_rows=broadcast_max_rows, condition=lower & upper)
    return out.select(
        *facts.columns,
        *[F.col(f"_v_{c}").alias(c) for c in versions.columns if c != key and c not in facts.columns],
    )
