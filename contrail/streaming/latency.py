"""How long raw reviews wait for their scores, from both topics as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.operators.decode import decode
from contrail.sources.stores import KeyedTable
from contrail.sources.topics import FileTopic
from contrail.streaming.jobs import DEFAULT_TRIGGER

ANSWER_DAYS = 3
# Spark drops records as late as the watermark allows or later; a second more keeps those that are exactly three days late.
LATENESS = "3 days 1 second"
WAIT_KEYS = ("partition", "offset")


def answered_reviews(raw: DataFrame, scored: DataFrame) -> DataFrame:
    """Streams of raw and scored records joined on ``col_index``: (``partition``, ``offset``, ``sent``, ``latency``).

    One row for each score that follows within three days, ``latency`` in microseconds; a raw record without any gets a
    row with a null latency once the watermark says that none can follow. State older than that is dropped.
    """
    sent = (decode(raw, "raw", keep=("timestamp", *WAIT_KEYS)).where("col_index IS NOT NULL")
            .select(*WAIT_KEYS, F.col("timestamp").alias("sent"), F.col("col_index").alias("review")).withWatermark("sent", LATENESS))
    done = (decode(scored, "scored", keep=("timestamp",)).where("col_index IS NOT NULL")
            .select(F.col("timestamp").alias("done"), F.col("col_index").alias("scored_review")).withWatermark("done", LATENESS))
    answers = F.expr(f"review = scored_review AND done >= sent AND done <= sent + INTERVAL {ANSWER_DAYS} DAYS")
    return sent.join(done, answers, "left_outer").select(*WAIT_KEYS, "sent", (F.unix_micros("done") - F.unix_micros("sent")).alias("latency"))


def wait_table(path: str) -> KeyedTable:
    """The table that keeps each raw record with its earliest answer."""
    return KeyedTable(path, WAIT_KEYS, ["haste"])


def run_latency(spark: SparkSession, raw: FileTopic, scored: FileTopic, table: KeyedTable, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Both topics as streams into ``table``, which is current after every batch."""
    def batch(df: DataFrame, batch_id: int) -> None:
        table.merge_batch(df.withColumn("haste", -F.col("latency")), batch_id)

    return (answered_reviews(raw.read_stream(spark), scored.read_stream(spark)).writeStream.foreachBatch(batch).outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start())


def close_topics(spark: SparkSession, *topics: FileTopic) -> None:
    """Mark the end of topics that get no more records, so that streams give out what they still hold back.

    The marks lie so far ahead that the watermark passes every real record. No raw record or score is equal to one.
    """
    last = max((t for topic in topics if (t := topic.read(spark).agg(F.max("timestamp")).first()[0]) is not None), default=None)
    if last is not None:
        later = F.lit(last) + F.expr(f"INTERVAL {3 * ANSWER_DAYS} DAYS")
        for number, topic in enumerate(topics):
            topic.write(spark.range(1).select(F.lit(f'{{"col_index": "end of topic {number}"}}').alias("value"), later.alias("timestamp")))


def hourly_latency(waits: DataFrame) -> DataFrame:
    """Per hour (UTC) of raw records: their number, how many have a score, and the mean and longest wait in seconds."""
    hour = F.timestamp_seconds(F.floor(F.unix_micros("sent") / 3_600_000_000) * 3600)
    return waits.groupBy(hour.alias("window_start")).agg(
        F.count("*").alias("raw_records"), F.count("latency").alias("scored_records"),
        (F.avg("latency") / 1e6).alias("mean_latency_seconds"), (F.max("latency") / 1e6).alias("max_latency_seconds"))
