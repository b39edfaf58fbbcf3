"""Reading tables, durable intermediate tables and the word definition."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.session import shared_state_dir, ship_package

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder; its readers' tasks can import this package."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    The written table cuts the lineage: later steps neither repeat the work
    nor depend on the executors that did it.
    """
    spark = df.sparkSession
    path = f"{shared_state_dir(spark)}/stellate-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_columns(row: str, df: DataFrame, new: dict[str, Column]) -> DataFrame:
    """The fields of struct column ``row`` and ``new``; a new column replaces
    a field of its name."""
    taken = {n.lower() for n in new}
    fields = [f.name for f in df.schema[row].dataType.fields if f.name.lower() not in taken]
    return df.select(*[F.col(row)[n].alias(n) for n in fields], *[c.alias(n) for n, c in new.items()])
