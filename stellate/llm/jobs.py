"""The operators applied to the tables of a data folder.

Each job takes (spark, folder), reads ``documents``, ``pages``, ``benchmark``
or ``labels`` there, and returns one row for each document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm.common import staged, table, word_count
from stellate.llm.contamination import find_contamination
from stellate.llm.main_text import extract_main_text
from stellate.llm.mixing import mix_sources
from stellate.llm.near_copies import find_near_copies
from stellate.llm.personal_data import find_personal_data
from stellate.llm.repeated_text import remove_repeats
from stellate.llm.repetition import judge_repetition
from stellate.llm.secret_scan import scan_secrets
from stellate.llm.sharding import shard_rows
from stellate.llm.token_alignment import align_tokens, count_links
from stellate.llm.toxicity import OrdinalModel, grade_toxicity, train_toxicity
from stellate.llm.url_filter import judge_urls

# Verdict and host/path; the longest that fits holds.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def repeated_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    left = remove_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    found = extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def url_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict on each page's url. Pages carry their document's id as the
    number in the path; a document labelled toxic or of low quality is bad."""
    pages = table(spark, folder, "pages")
    labels = table(spark, folder, "labels").select(
        F.col("doc_id").cast("string").alias("number"), ((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int").alias("bad")
    )
    numbered = pages.select("url", F.regexp_extract("url", r"://[^/?#]*/(?:[^?#]*/)?(\d+)", 1).alias("number"))
    judged = judge_urls(pages, numbered.join(labels, "number").select("url", "bad"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "bad_rate")


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each document, with a digest of those found by form. A
    document is a repository of its own, and its source is the owner."""
    found = scan_secrets(table(spark, folder, "documents").select("doc_id", "source", "text"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_owned", "n_copied"
    )


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in each document."""
    found = find_contamination(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def repetition_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts on repetition and a verdict for each document."""
    return judge_repetition(table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and group of near copies."""
    return find_near_copies(table(spark, folder, "documents"))


def toxicity_model(spark: SparkSession, folder: str) -> OrdinalModel:
    """Fitted to the labelled documents: 0 harmless, 1 toxic, 2 toxic and of
    low quality besides."""
    labels = table(spark, folder, "labels")
    grade = F.when(F.col("toxic") == 1, F.when(F.col("quality") == 0, 2).otherwise(1)).when(F.col("toxic") == 0, 0)
    return train_toxicity(table(spark, folder, "documents"), labels.select("doc_id", grade.alias("grade")))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's expected toxicity grade."""
    model = toxicity_model(spark, folder)
    return grade_toxicity(table(spark, folder, "documents").select("doc_id", "text"), model).drop("text")


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document."""
    sizes = table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(staged(sizes, "sizes")).select("doc_id", "size", "source_size", "target", "taken", "place")


def sharding_job(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of each document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shard_rows(staged(rows, "row-digests")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in each document, with a digest of what is found by form."""
    found = find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans"
    )


def token_alignment_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How byte-level tokens and word pieces of each document cover each other.
    ``tokenizers`` is the folder of the tokenizer files."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    first, second = f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model"
    aligned = align_tokens(table(spark, folder, "documents").select("doc_id", "text"), first, second)
    digest = F.when(F.col("n_a") > 0, F.sha2("token_groups", 256)).otherwise("")
    aligned = aligned.withColumn("groups_sha256", digest).drop("token_groups")
    return count_links(aligned, first).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
