"""A feed is streamed whole, as one file, several, or directories of parts."""

import os

import pytest

from stellate.sources import feeds
from stellate.sources.feeds import read_feed, stream_feed
from tests.conftest import sf


@pytest.mark.parametrize("names", [["order_feed.parquet"], ["order_feed-1.parquet", "order_feed-2.parquet"]])
def test_directories_of_parts(spark, scratch, names):
    feed = read_feed(spark, sf("sf0.001"), "order_feed")
    for name in names:
        feed.repartition(3).write.parquet(os.path.join(scratch, "in", name))
    feed.limit(1).write.parquet(os.path.join(scratch, "in", "customer_feed.parquet"))
    query = (
        stream_feed(spark, os.path.join(scratch, "in"), "order_feed", 100)
        .writeStream.format("parquet")
        .option("path", os.path.join(scratch, "out"))
        .option("checkpointLocation", os.path.join(scratch, "state"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert spark.read.parquet(os.path.join(scratch, "out")).count() == feed.count() * len(names)


@pytest.mark.parametrize(("least", "most_batches"), [(feeds.MICRO_BATCH_BYTES, 1), (1, 8)])
def test_a_backlog_of_many_files_drains_in_a_few_micro_batches(spark, scratch, monkeypatch, least, most_batches):
    monkeypatch.setattr(feeds, "MICRO_BATCH_BYTES", least)
    feed = read_feed(spark, sf("sf0.001"), "customer_feed").repartition(12)
    feed.write.parquet(os.path.join(scratch, "in", "customer_feed.parquet"))
    sizes = []
    query = (
        stream_feed(spark, os.path.join(scratch, "in"), "customer_feed")
        .writeStream.foreachBatch(lambda rows, epoch: sizes.append(rows.count()))
        .option("checkpointLocation", os.path.join(scratch, "state"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert sum(sizes) == feed.count() and len(sizes) <= most_batches
