"""Streaming jobs run to completion over the topic dumps, returning what they wrote.

Each run gets fresh topic, store and checkpoint folders under the shared folder. The jobs
consume everything available (``availableNow``) and stop; the same functions run
continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.decode import decode
from contrail.plans.common import glossary_backend, tables, topic
from contrail.schemas import SCORED_FIELDS, TRANSFORMED_FIELDS, typed_schema
from contrail.session import run_dir
from contrail.sources.remembered import RememberingBackend
from contrail.sources.stores import DocumentStore, KeyedTable
from contrail.sources.topics import FileTopic
from contrail.streaming import corrected, jobs, latency, search

RAW_SERVING_VIEW = "raw_reviews_served"
TRANSLATED_SERVING_VIEW = "translated_reviews_served"
SCORED_SERVING_VIEW = "scored_reviews_served"


def read_topic_stream(spark: SparkSession, base: str) -> DataFrame:
    """The raw topic consumed as a stream from its earliest record."""
    run = run_dir(spark, "topic_stream")
    q = jobs.run_topic_copy(spark, topic(tables(spark, base), "review_messages"), f"{run}/out", f"{run}/checkpoint")
    jobs.await_all(q)
    return spark.read.parquet(f"{run}/out").select("partition", "offset", "timestamp", "value_text")


def stream_transform_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Raw topic as a stream to cleaned, translated seven-field messages; returns them decoded."""
    t = tables(spark, base)
    run = run_dir(spark, "transform")
    dst = FileTopic(f"{run}/topic", "reviews-translated")
    backend = RememberingBackend(glossary_backend(t), f"{run}/translations")
    q = jobs.run_transform(spark, topic(t, "review_messages"), dst, backend, t.language_codes(),
                           t.translation_memory(), f"{run}/checkpoint")
    jobs.await_all(q)
    return decode(dst.read(spark), "transformed", keep=()).select(*TRANSFORMED_FIELDS)


def stream_score_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Translated topic as a stream to scored ten-field messages; returns them decoded."""
    t = tables(spark, base)
    run = run_dir(spark, "sentiment")
    dst = FileTopic(f"{run}/topic", "reviews-sentiment")
    q = jobs.run_sentiment(spark, topic(t, "translated_messages"), dst, t.lexicon(), f"{run}/checkpoint")
    jobs.await_all(q)
    return decode(dst.read(spark), "scored", keep=(), typed_scores=True).select(*SCORED_FIELDS)


def stream_score_raw_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Raw topic as a stream straight to scored messages in one job; returns them decoded."""
    t = tables(spark, base)
    run = run_dir(spark, "raw_to_sentiment")
    dst = FileTopic(f"{run}/topic", "reviews-sentiment")
    q = jobs.run_raw_to_sentiment(spark, topic(t, "review_messages"), dst, glossary_backend(t), t.language_codes(),
                                  t.translation_memory(), t.lexicon(), f"{run}/checkpoint")
    jobs.await_all(q)
    return decode(dst.read(spark), "scored", keep=(), typed_scores=True).select(*SCORED_FIELDS)


def stream_store_negative_reviews(spark: SparkSession, base: str, only_negative: bool = True) -> DataFrame:
    """Scored topic as a stream to one stored document per negative record; returns the store."""
    t = tables(spark, base)
    run = run_dir(spark, "document_store")
    store = DocumentStore(f"{run}/store")
    q = jobs.run_store(spark, topic(t, "scored_messages"), store, f"{run}/checkpoint", only_negative)
    jobs.await_all(q)
    schema = T.StructType([T.StructField("_id", T.StringType())] + typed_schema("scored").fields)
    return store.read(spark, schema).select(*SCORED_FIELDS)


def served_table(spark: SparkSession, path: str, stage: str) -> DataFrame:
    """A serving table with its flight_month as written. Partition folders hold '' and NULL as one, so the months of
    that partition are told apart by flight_date; filters on flight_month still prune all others."""
    fields = typed_schema(stage).fields + [T.StructField("flight_ts", T.TimestampNTZType()),
                                           T.StructField("flight_month", T.StringType())]
    rows = spark.read.schema(T.StructType(fields)).parquet(path)
    return rows.where("flight_month IS NOT NULL").unionAll(
        rows.where("flight_month IS NULL").withColumn("flight_month", F.when(F.col("flight_date") == "", "")))


def _serve(spark: SparkSession, base: str, source: str, stage: str, view: str) -> DataFrame:
    run = run_dir(spark, f"serve_{stage}")
    q = jobs.run_serve(spark, topic(tables(spark, base), source), stage, f"{run}/table", f"{run}/checkpoint")
    jobs.await_all(q)
    served_table(spark, f"{run}/table", stage).createOrReplaceTempView(view)
    return spark.table(view)


def serve_raw_reviews(spark: SparkSession, base: str) -> DataFrame:
    """The raw topic kept as a table partitioned by flight_month, as a view."""
    return _serve(spark, base, "review_messages", "raw", RAW_SERVING_VIEW)


def serve_translated_reviews(spark: SparkSession, base: str) -> DataFrame:
    """The translated topic kept as a table partitioned by flight_month, as a view."""
    return _serve(spark, base, "translated_messages", "transformed", TRANSLATED_SERVING_VIEW)


def serve_scored_reviews(spark: SparkSession, base: str) -> DataFrame:
    """The sentiment topic kept as a table partitioned by flight_month, as a view."""
    return _serve(spark, base, "scored_messages", "scored", SCORED_SERVING_VIEW)


def upsert_latest_scored_review(spark: SparkSession, base: str) -> DataFrame:
    """Scored stream merged into a table of the newest record per col_index; returns the table."""
    run = run_dir(spark, "latest_scored")
    table = KeyedTable(f"{run}/table", ["col_index"], ["timestamp", "partition", "offset"])
    q = jobs.run_upsert(spark, topic(tables(spark, base), "scored_messages"), table, f"{run}/checkpoint")
    jobs.await_all(q)
    latest = table.read(spark)
    if latest is None:
        return spark.createDataFrame([], T.StructType(typed_schema("scored").fields + [T.StructField("timestamp", T.TimestampType())]))
    return latest.select(*SCORED_FIELDS, "timestamp")


def stream_hourly_sentiment_counts(spark: SparkSession, base: str) -> DataFrame:
    """Scored stream counted per hour of record time, airline and label, tolerating late records."""
    run = run_dir(spark, "hourly_counts")
    table = KeyedTable(f"{run}/table", ["window_start", "airline", "sentiment_result"], ["_batch"])
    q = jobs.run_hourly_counts(spark, topic(tables(spark, base), "scored_messages"), table, f"{run}/checkpoint")
    jobs.await_all(q)
    counts = table.read(spark)
    if counts is None:
        return spark.createDataFrame([], "window_start timestamp, airline string, sentiment_result string, records bigint")
    return counts.select("window_start", "airline", "sentiment_result", "records")


def stream_negative_share_alert(spark: SparkSession, base: str, threshold: float = 0.5,
                                min_reviews: int = 20) -> DataFrame:
    """Airline-days whose negative share passes the threshold, from the final counts."""
    run = run_dir(spark, "negative_share")
    counts = KeyedTable(f"{run}/counts", ["day", "airline"], ["_batch"])
    alerts = DocumentStore(f"{run}/alerts", format="parquet")
    q = jobs.run_negative_share_alerts(spark, topic(tables(spark, base), "scored_messages"), counts, alerts,
                                       f"{run}/checkpoint", threshold, min_reviews)
    jobs.await_all(q)
    current = counts.read(spark)
    if current is None:
        return spark.createDataFrame([], "day date, airline string, reviews bigint, negative bigint, negative_share double")
    share = F.col("negative") / F.col("reviews")
    return (current.where((F.col("reviews") >= min_reviews) & (share > threshold))
            .select("day", "airline", "reviews", "negative", share.alias("negative_share")))


def lookup_served_reviews(spark: SparkSession, base: str, airline: str | None = "Nimbus Airways%",
                          flight_date: str | None = "2024", only_negative: bool = True) -> DataFrame:
    """The negative-review lookup answered from the scored serving table: the date prefix
    prunes flight_month partitions and the airline, date and label filters reach the
    Parquet scan, so a lookup reads a sliver of the table instead of the whole topic."""
    from contrail.operators.filters import find_reviews
    served = serve_scored_reviews(spark, base)
    return find_reviews(served, airline, flight_date, only_negative).select(*SCORED_FIELDS)


def stream_scored_latency_watermark(spark: SparkSession, base: str) -> DataFrame:
    """How far scoring lags behind the partner's raw reviews, per hour: both topics joined as streams, to their end."""
    t = tables(spark, base)
    run = run_dir(spark, "latency")
    raw, scored = (FileTopic(f"{run}/{name}", earlier=topic(t, name)) for name in ("partner_messages", "partner_scored_messages"))
    table = latency.wait_table(f"{run}/waits")
    jobs.await_all(latency.run_latency(spark, raw, scored, table, f"{run}/checkpoint"))
    latency.close_topics(spark, raw, scored)
    jobs.await_all(latency.run_latency(spark, raw, scored, table, f"{run}/checkpoint"))
    return latency.hourly_latency(table.read(spark, "partition int, offset long, sent timestamp, latency long, haste long"))


def stream_corrected_sentiment_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Sentiment per airline and flight day from the scored stream, each review counted once with its newest score."""
    run = run_dir(spark, "corrected_statistics")
    store = DocumentStore(f"{run}/partial", format="parquet")
    jobs.await_all(corrected.run_corrected_statistics(spark, topic(tables(spark, base), "scored_messages"), store, f"{run}/checkpoint"))
    return corrected.corrected_statistics(spark, store)


def search_reviews(spark: SparkSession, base: str, query: str = "rude crew, dirty seat", limit: int = 20) -> DataFrame:
    """The reviews most relevant to some words, best first, from a word index that the scored stream keeps."""
    run = run_dir(spark, "search")
    index = search.ReviewIndex(f"{run}/index")
    jobs.await_all(search.run_index(spark, topic(tables(spark, base), "scored_messages"), index, f"{run}/checkpoint"))
    return search.search_index(spark, index, query, limit)
