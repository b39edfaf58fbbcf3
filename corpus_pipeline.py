"""From raw documents to training shards, in five stages.

Each stage takes (spark, docs, folder) and returns what goes on to the next;
``folder`` holds the tables that a stage needs beside the documents. Between
stages the documents are written to the shared folder, so that a stage that is
run again starts from there. All stages give an empty table for an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm.common import staged, table
from stellate.llm.contamination import find_contamination
from stellate.llm.jobs import toxicity_model
from stellate.llm.mixing import mixed_documents
from stellate.llm.near_copies import drop_near_copies
from stellate.llm.sharding import shard_rows
from stellate.llm.toxicity import grade_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the toxicity model doesn't reject. Null and empty texts
    have nothing to reject and stay; repeated rows share their fate."""
    rows = docs.select(F.struct("*").alias("doc"), "text")
    return grade_toxicity(rows, toxicity_model(spark, folder)).where("not toxic").select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest doc_id.
    Texts without words are copies of each other, and repeated rows are copies."""
    return drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no considerable part of a benchmark. Texts without
    words hold none and stay; repeated rows share their fate."""
    rows = docs.select(F.struct("*").alias("doc"), "text")
    return find_contamination(rows, table(spark, folder, "benchmark")).where("not contaminated").select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Whole documents in the proportions wanted of their sources, some of them
    twice. Null is a source of its own; texts without words are left out."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their shard and their place in it. Null texts and
    repeated rows are placed like any other."""
    return shard_rows(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_copies),
    ("contamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
