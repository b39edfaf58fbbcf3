"""Mixing sources to target weights by a low-discrepancy schedule.

The documents of each source are put in a shuffled order and their words are
cut into equal blocks. A schedule deals block places: the points of the
golden-ratio sequence fall into the sources' shares of the unit interval, so
that every stretch of the mix has nearly the wanted proportions. The k-th place
that a source gets takes its k-th block, and begins again when all are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellate.llm.common import staged, with_columns, word_count

GOLDEN = 0.6180339887498949
# A place's number is split in two, so that its point keeps its digits however
# long the mix is. The fraction of 2**20 times the golden ratio:
LOW_PLACES = 1 << 20
HIGH_STEP = 0.607787409740351
# Words in a block.
BLOCK = 16
GRID = 1024
CHUNK = 16_384
ROWS_PER_BUCKET = 20_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target`` words.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words. A target stops at ``most`` times its source;
    what is over goes to the others by weight. ``sizes`` has one row a source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("rank") % len(weights)) + 1).cast("int"))
    everyone = Window.partitionBy()
    # Ordered by room per weight, the capped sources come first: one is capped
    # if its room is below what is left for it once all before it are capped.
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(0, Window.unboundedFollowing)
    cap = F.col("source_size") * float(most)
    return (
        sizes.withColumn("rank", F.row_number().over(order) - 1)
        .withColumn("weight", weight)
        .withColumn("room", cap / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everyone) * share - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(onward))
        .withColumn("capped", F.col("room") <= F.col("level"))
        .withColumn("level", F.coalesce(F.min(F.when(~F.col("capped"), F.struct("room", "source", "level"))).over(everyone)["level"], F.lit(0.0)))
        .select("source", "source_size", F.when(F.col("capped"), cap).otherwise(F.col("weight") * F.col("level")).alias("target"))
    )


def golden_point(place: Column) -> Column:
    """The place's point of the golden-ratio sequence in the unit interval."""
    low, high = (place % LOW_PLACES + 0.5) * GOLDEN, F.floor(place / LOW_PLACES) * HIGH_STEP
    point = low - F.floor(low) + high - F.floor(high)
    return point - F.floor(point)


def schedule(targets: DataFrame, total: float, block: int) -> DataFrame:
    """The places of the mix: (source, rank, place), ``rank`` counting a
    source's places from 0 in order."""
    spark = targets.sparkSession
    upto = Window.orderBy(F.col("source").asc_nulls_last())
    shares = (
        targets.withColumn("high", F.sum("target").over(upto) / total)
        .withColumn("low", F.coalesce(F.lag("high").over(upto), F.lit(0.0)))
        .where("high > low")
        # The last source takes the rest of the interval, whatever the rounding.
        .withColumn("high", F.when(F.lead("source").over(upto).isNull() & F.lead("low").over(upto).isNull(), 1.0).otherwise(F.col("high")))
        .select("source", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * GRID), F.floor(F.col("high") * GRID))).alias("cell"))
    )
    places = (
        spark.range(round(total / block))
        .select("id", golden_point(F.col("id")).alias("point"))
        .withColumn("cell", F.floor(F.col("point") * GRID))
        .join(shares, "cell")
        .where("point >= low and point < high")
        .select("source", F.col("id").alias("place"), F.floor(F.col("id") / CHUNK).alias("chunk"))
    )
    # Ranks are counted inside chunks and raised by the chunks before, so that
    # one large source isn't ranked in one task.
    earlier = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = places.groupBy("source", "chunk").count().select(
        F.col("source").alias("s"), F.col("chunk").alias("c"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset")
    )
    inside = Window.partitionBy("source", "chunk").orderBy("place")
    return (
        places.withColumn("n", F.row_number().over(inside) - 1)
        .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("chunk") == F.col("c")))
        .select("source", (F.col("offset") + F.col("n")).alias("rank"), "place")
    )


def mix_sources(
    df: DataFrame,
    source: str = "source",
    size: str = "size",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: int = 2,
    seed: int = 29,
) -> DataFrame:
    """``df`` with ``source_size``, ``target``, ``taken`` and ``place``.

    ``size`` names the column of a row's words; null counts as 0. ``taken`` is
    how many of them the mix takes, repeats counted: at most ``most`` times the
    row's size, and in each source within a few blocks of its target. A row
    taken in part gives its first words. ``place`` is where the mix first takes
    the row, null if it doesn't. Null is a source like any other. Equal rows
    are separate rows, an empty table gives an empty result, and columns with
    the new names are replaced. A block has 16 words in a corpus of any size.
    """
    rows = df.select(
        F.struct("*").alias("row"),
        F.col(source).alias("source"),
        F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.struct("*")).alias("h"),
    )
    buckets = min(4096, max(256, df.count() // ROWS_PER_BUCKET))
    rows = rows.withColumn("bucket", F.pmod("h", F.lit(buckets)).cast("int"))
    sums = staged(rows.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "mix-sums")
    total = sums.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    targets = staged(source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most), "mix-targets")

    places = schedule(targets, max(total * share, 1.0), BLOCK)
    blocks = F.ceil(F.col("source_size") / BLOCK)
    limited = (
        places.join(targets.select(F.col("source").alias("s"), "source_size"), F.col("source").eqNullSafe(F.col("s")))
        .where(F.col("rank") < blocks * most)
        .select("source", "rank", "place")
    )
    limited = staged(limited, "mix-places")
    given = limited.groupBy("source").agg(F.count("*").alias("places"))

    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn("offset", F.coalesce(F.sum("words").over(earlier), F.lit(0))).join(
        targets.join(given.withColumnRenamed("source", "g"), F.col("source").eqNullSafe(F.col("g")), "left")
        .select(F.col("source").alias("s"), "source_size", "target", F.coalesce("places", F.lit(0)).alias("places")),
        F.col("source").eqNullSafe(F.col("s")),
    ).select(F.col("source").alias("s"), F.col("bucket").alias("b"), "offset", "source_size", "target", "places")

    inside = Window.partitionBy("source", "bucket").orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    passes = F.when(blocks > 0, F.floor(F.col("places") / blocks)).otherwise(0)
    rest = (F.col("places") - F.col("passes") * blocks) * BLOCK
    placed = (
        rows.withColumn("upto", F.sum("size").over(inside))
        .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .withColumn("start", F.col("offset") + F.col("upto") - F.col("size"))
        .withColumn("passes", passes)
        .withColumn("taken", F.col("passes") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start"))))
        .withColumn("first", F.when(F.col("taken") > 0, F.floor(F.col("start") / BLOCK)))
        .drop("source", "b", "bucket")
    )
    first = limited.select(F.col("source").alias("p"), "rank", "place")
    return with_columns("row", placed.join(first, F.col("s").eqNullSafe(F.col("p")) & (F.col("first") == F.col("rank")), "left"), {
        "source_size": F.col("source_size"),
        "target": F.col("target"),
        "taken": F.col("taken").cast("long"),
        "place": F.col("place"),
    })


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document is there as often as the mix takes it, and always whole: where
    the last taken block ends inside a document, all of it comes. That adds less
    than one document to each source. Texts without words carry nothing to mix
    and are left out.
    """
    doc = docs.select(F.struct("*").alias("doc"), "source", word_count(F.col("text")).alias("size"))
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    return mix_sources(doc, **options).where("taken > 0").select("doc", F.explode(F.array_repeat(F.lit(0), times))).select("doc.*")
