"""Feed tables as delivered: one Parquet dataset per feed under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stellate.schemas import struct

FEED_SCHEMAS = {
    "customer_feed": struct(
        "customer_id string, name string, email string, phone string, address string, "
        "city string, state string, country string, postal_code string, "
        "changed_at timestamp, batch_id bigint"
    ),
    "product_feed": struct(
        "product_id string, name string, category string, subcategory string, "
        "brand string, price string, cost string, changed_at timestamp, batch_id bigint"
    ),
    "order_feed": struct(
        "order_id string, customer_id string, product_id string, quantity string, "
        "unit_price string, order_date string, status string, note string, "
        "received_at timestamp, batch_id bigint"
    ),
    "load_batches": struct(
        "batch_id bigint, entity string, source string, opened_at timestamp, "
        "closed_at timestamp, declared_rows bigint"
    ),
    "landed_files": struct(
        "file_id bigint, entity string, source string, format string, encoding string, "
        "http_status int, received_at timestamp, body binary"
    ),
}

MICRO_BATCH_BYTES = 128 * 1024 * 1024


def feed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one feed table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(feed_path(folder, name))


def waiting_bytes(spark: SparkSession, pattern: str) -> int:
    """The size of the files and folders that match a path pattern."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sum(fs.getContentSummary(found.getPath()).getLength() for found in fs.globStatus(path) or [])


def stream_feed(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same feed as a file stream with its declared schema.

    New files of the feed are picked up as they arrive, be they
    ``<name>*.parquet`` in the folder or parts in directories of such names.

    A micro-batch takes ``max_files_per_trigger`` files, or without it a quarter
    of the bytes that are there now, and at least ``MICRO_BATCH_BYTES``. What a
    micro-batch costs grows with the table it is merged into, so a large backlog
    drains in a few large ones.
    """
    pattern = f"{folder.rstrip('/')}/{name}*.parquet"
    if max_files_per_trigger is not None:
        limit = ("maxFilesPerTrigger", max_files_per_trigger)
    else:
        limit = ("maxBytesPerTrigger", max(MICRO_BATCH_BYTES, -(-waiting_bytes(spark, pattern) // 4)))
    return spark.readStream.schema(FEED_SCHEMAS[name]).option(*limit).parquet(pattern)
