"""A uniform shuffle of a table into shards of exact sizes.

The rows are dealt into blocks by a hash. A random matrix, drawn from the
multivariate hypergeometric distribution, says how many rows each block sends
to each shard; its margins are the block sizes and the wanted shard sizes, so
the shards come out exact. Every block permutes its rows and cuts them by its
line of the matrix, the pieces are exchanged, and each receiver permutes what
it got. All row work is DataFrame expressions; only counts reach the driver.
Hashes stand for the rows on this way. Whole rows are shuffled once, to get
their places, into as many tasks as the session uses for any other shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stellate.llm.common import with_columns

ROWS_PER_BLOCK = 20_000
MAX_BLOCKS = 2048
MAX_PARTS = 32


def good_drawn(good: int, bad: int, drawn: int, rng: np.random.Generator) -> int:
    """How many of ``drawn`` items, taken without return, are good ones.

    The chances are laid out from the likeliest number to twelve standard
    deviations on both sides, which leaves out less than a float can hold, and
    a uniform number picks one. So the work follows the spread of the result
    and there is no limit on the number of items.
    """
    total = good + bad
    least, most = max(0, drawn - bad), min(good, drawn)
    if least == most:
        return least
    middle = min(max((drawn + 1) * (good + 1) // (total + 2), least), most)
    spread = (drawn * (good / total) * (bad / total) * ((total - drawn) / max(total - 1, 1))) ** 0.5
    low, high = max(least, middle - int(12 * spread) - 20), min(most, middle + int(12 * spread) + 20)
    k = np.arange(low, high, dtype=np.float64)
    # From one number to the next.
    ratio = (good - k) * (drawn - k) / ((k + 1) * (bad - drawn + k + 1))
    up, down = np.cumprod(ratio[middle - low :]), np.cumprod(1 / ratio[: middle - low][::-1])[::-1]
    upto = np.cumsum(np.concatenate([down, [1.0], up]))
    return low + int(np.searchsorted(upto, rng.random() * upto[-1], side="right"))


def communication_matrix(blocks: list[int], parts: list[int], seed: int) -> np.ndarray:
    """Rows that each block sends to each part, uniformly over all deals.

    ``sum(blocks)`` equals ``sum(parts)``; the result has both as margins.
    """
    rng = np.random.default_rng(seed)
    left = list(parts)
    out = np.zeros((len(blocks), len(parts)), dtype=np.int64)
    for i, n in enumerate(blocks):
        others = sum(left)
        for j, good in enumerate(left):
            others -= good
            got = good_drawn(good, others, n, rng)
            out[i, j] = got
            left[j] -= got
            n -= got
    return out


def _even(total: int, n: int) -> list[int]:
    return [total // n + (i < total % n) for i in range(n)]


def shard_rows(df: DataFrame, shards: int = 24, seed: int = 17) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's
    place in its shard, from 0 without gaps).

    Shard sizes differ by one row at most. The result depends on the rows and
    the seed, not on partitioning; equal rows are interchangeable. Null fields
    are values like any other. An empty table gives an empty result. Columns
    named ``shard`` or ``slot`` are replaced.
    """
    keys = df.select(F.xxhash64(F.lit(seed), F.struct("*")).alias("h"))
    n = df.count()
    n_blocks = min(MAX_BLOCKS, max(64, n // ROWS_PER_BLOCK))
    block = F.pmod("h", F.lit(n_blocks)).cast("int")
    counts = {r[0]: r[1] for r in keys.groupBy(block).count().collect()}

    # A shard is received in several parts, so that no task holds a whole one.
    per_shard = min(MAX_PARTS, max(4, n // (shards * ROWS_PER_BLOCK)))
    sizes = [_even(s, per_shard) for s in _even(n, shards)]
    parts = [p for s in sizes for p in s]
    matrix = communication_matrix([counts.get(i, 0) for i in range(n_blocks)], parts, seed)
    ends = df.sparkSession.createDataFrame(
        [(i, line) for i, line in enumerate(matrix.cumsum(axis=1).tolist())], "block int, ends array<long>"
    )
    starts = F.array(*[F.lit(sum(s[:i])).cast("long") for s in sizes for i in range(per_shard)])

    local = Window.partitionBy("block").orderBy(F.xxhash64(F.lit("local"), "h"), "h")
    sent = (
        keys.withColumn("block", block)
        .withColumn("rank", F.row_number().over(local) - 1)
        .join(F.broadcast(ends), "block")
        .select("h", F.size(F.filter("ends", lambda e: e <= F.col("rank"))).alias("part"))
    )
    again = Window.partitionBy("part").orderBy(F.xxhash64(F.lit("again"), "h"), "h")
    placed = sent.withColumn("rank", F.row_number().over(again) - 1).select(
        "h",
        F.struct(
            F.floor(F.col("part") / per_shard).cast("int").alias("shard"),
            (F.element_at(starts, F.col("part") + 1) + F.col("rank")).cast("long").alias("slot"),
        ).alias("place"),
    )
    # Rows and places meet by their hash in one shuffle. Those of one hash pair
    # off in order: each row is followed by the place of the same turn.
    rows = df.select(
        F.xxhash64(F.lit(seed), F.struct("*")).alias("h"),
        F.struct("*").alias("row"),
        F.xxhash64(F.lit("turn"), F.struct("*")).alias("order"),
    )
    is_place = F.col("row").isNull()
    found = (
        rows.unionByName(placed, allowMissingColumns=True)
        .repartition("h")
        .withColumn("turn", F.row_number().over(Window.partitionBy("h", is_place).orderBy("order", "place")))
        .withColumn("place", F.lead("place").over(Window.partitionBy("h", "turn").orderBy(is_place)))
        .where(~is_place)
    )
    return with_columns("row", found, {"shard": F.col("place.shard"), "slot": F.col("place.slot")})
