"""Writes to several topics that take effect together."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from contrail.sources import fs
from contrail.sources.topics import FileTopic


class Outbox:
    """Batches of messages for several topics, each of which reaches all of them or none.

    A batch is first kept whole below ``path``. From then on it is certain: whoever opens the outbox next brings it to
    the topics that lack it. Topics know a batch by its name, so none gets it twice.
    """

    def __init__(self, path: str, topics: Mapping[str, FileTopic]):
        self.path = path.rstrip("/")
        self.topics = dict(topics)

    def publish(self, spark: SparkSession, messages: Mapping[str, DataFrame]) -> None:
        """Send each topic, by its name in ``topics``, its messages."""
        self.keep(spark, messages)
        self.deliver(spark)

    def keep(self, spark: SparkSession, messages: Mapping[str, DataFrame]) -> None:
        """Make a batch certain without delivering it yet."""
        name = uuid.uuid4().hex
        staged = f"{self.path}/_staging/{name}"
        for topic in self.topics:
            messages[topic].write.parquet(f"{staged}/{topic}")
        fs.publish(spark, staged, f"{self.path}/batch={name}")

    def deliver(self, spark: SparkSession) -> None:
        """Bring every kept batch to the topics that lack it."""
        for folder in fs.list_dirs(spark, self.path):
            done = f"{self.path}/_done/{folder}"
            if not folder.startswith("batch=") or fs.exists(spark, done):
                continue
            for name, topic in self.topics.items():
                topic.write_once(spark.read.parquet(f"{self.path}/{folder}/{name}"), folder.removeprefix("batch="))
            fs.create_text(spark, done, "")
