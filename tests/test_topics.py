"""File topics: offsets, writers that meet, and steps over several topics."""

import os

import pytest
from pyspark.sql import functions as F

from contrail.sources.outbox import Outbox
from contrail.sources.topics import FileTopic


def offsets(topic, spark):
    return [r.offset for r in topic.read(spark).orderBy("offset").collect()]


def messages(spark, n):
    return spark.range(n).select(F.col("id").cast("string").alias("value"))


def test_offsets_count_up_after_very_many_writes(spark, tmp_path):
    for folder in range(100):
        os.makedirs(f"{tmp_path}/topic/_writes/{folder:09d}")
        for i in range(1000):
            with open(f"{tmp_path}/topic/_writes/{folder:09d}/{i:03d}", "w") as file:
                file.write(str((1000 * folder + i + 1) << 40))
    topic = FileTopic(f"{tmp_path}/topic")
    topic.write(messages(spark, 5))
    topic.write(messages(spark, 7))
    found = offsets(topic, spark)
    assert len(set(found)) == 12 and found[0] == 100_000 << 40 and topic.writes == 100_001
    assert {int(r.value) for r in topic.read(spark).orderBy(F.desc("offset")).limit(7).collect()} == set(range(7))


def test_a_writer_that_is_overtaken_moves_behind(spark, tmp_path):
    class Slow(FileTopic):
        def _stage(self, records, name):
            staged = super()._stage(records, name)
            if not self.overtaken:
                self.overtaken = True
                FileTopic(self.path).write(messages(spark, 4))
            return staged

    topic = Slow(f"{tmp_path}/topic")
    topic.overtaken = False
    topic.write(messages(spark, 3))
    found = offsets(topic, spark)
    assert len(set(found)) == 7
    topic.write(messages(spark, 1))
    assert max(offsets(topic, spark)) > max(found)


def test_a_topic_continues_a_dump(spark, tmp_path, base):
    dump = FileTopic(f"{base}/scored_messages.parquet")
    known = offsets(dump, spark)
    topic = FileTopic(f"{tmp_path}/own", earlier=dump)
    assert offsets(topic, spark) == known
    topic.write(messages(spark, 3))
    assert offsets(topic, spark)[:-3] == known and offsets(topic, spark)[-3] > known[-1]


def test_a_step_over_two_topics_is_finished_after_a_stop(spark, tmp_path, monkeypatch):
    topics = {name: FileTopic(f"{tmp_path}/{name}") for name in ("one", "two")}
    outbox = Outbox(f"{tmp_path}/outbox", topics)
    monkeypatch.setattr(topics["two"], "write_once", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError):
        outbox.publish(spark, {"one": messages(spark, 3), "two": messages(spark, 4)})
    monkeypatch.undo()
    for _ in range(2):
        outbox.deliver(spark)
        assert [topics[name].read(spark).count() for name in ("one", "two")] == [3, 4]
