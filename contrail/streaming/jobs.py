"""Streaming jobs. Each returns its running ``StreamingQuery``; ``trigger`` is passed to
``DataStreamWriter.trigger`` (default ``availableNow``: consume what is there, then stop).

Per-row stages (decode, score, label) run directly on the stream and write with the file
sink, whose log makes each micro-batch land once. Stages that need a whole batch
(translation asks the backend once per distinct text, which takes a shuffle and a join)
run in ``foreachBatch`` and publish each batch under its id, so a replay after a failure
or a restart adds nothing. Every job requires a checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions.time import flight_month, flight_ts, utc_date
from contrail.functions.wire import encode_message, wire_columns
from contrail.operators.decode import decode
from contrail.operators.filters import negatives
from contrail.operators.stages import sentiment_reviews, transform_reviews
from contrail.schemas import SCORED_FIELDS, TEXT, TRANSFORMED_FIELDS
from contrail.sources.stores import DocumentStore, KeyedTable
from contrail.sources.tables import Lexicon, LexiconTables
from contrail.sources.topics import spread, value_text

DEFAULT_TRIGGER = {"availableNow": True}
FILES_PER_MONTH = 8


def _for_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                    trigger: dict | None, output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(fn).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_topic_copy(spark: SparkSession, src, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Subscribe to ``src`` from its earliest records and land (partition, offset,
    timestamp, value_text) as Parquet, exactly once across restarts."""
    stream = value_text(src.read_stream(spark))
    return (stream.writeStream.format("parquet").outputMode("append").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start())


def run_transform(spark: SparkSession, src, dst, backend, codes: Mapping[str, str], memory: DataFrame | None,
                  checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Raw topic -> cleaned and translated seven-field messages on ``dst``."""
    def batch(df: DataFrame, batch_id: int) -> None:
        raw = decode(spread(df), "raw", keep=("partition",))
        out = transform_reviews(raw, backend, codes, memory)
        dst.write_batch(out.select("partition", encode_message(TRANSFORMED_FIELDS).alias("value")), batch_id)
    return _for_each_batch(src.read_stream(spark), batch, checkpoint, trigger)


def run_sentiment(spark: SparkSession, src, dst, lex: Lexicon | LexiconTables, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Translated topic -> scored ten-field messages on ``dst``; per row, no shuffle, unless the lexicon is so
    large that it has to be joined."""
    def encoded(df: DataFrame) -> DataFrame:
        scored = sentiment_reviews(decode(df, "transformed", keep=("partition",)), lex)
        return scored.select("partition", *wire_columns("scored")).select(
            "partition", encode_message(SCORED_FIELDS).alias("value"))

    stream = src.read_stream(spark)
    if isinstance(lex, LexiconTables):
        return _for_each_batch(stream, lambda df, batch_id: dst.write_batch(encoded(df), batch_id), checkpoint, trigger)
    return dst.write_stream(encoded(stream), checkpoint, trigger)


def run_raw_to_sentiment(spark: SparkSession, src, dst, backend, codes: Mapping[str, str], memory: DataFrame | None,
                         lex: Lexicon, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Raw topic -> scored messages in one job: decode, clean, translate, score, label."""
    def batch(df: DataFrame, batch_id: int) -> None:
        raw = decode(spread(df), "raw", keep=("partition",))
        scored = sentiment_reviews(transform_reviews(raw, backend, codes, memory), lex)
        encoded = scored.select("partition", *wire_columns("scored")).select(
            "partition", encode_message(SCORED_FIELDS).alias("value"))
        dst.write_batch(encoded, batch_id)
    return _for_each_batch(src.read_stream(spark), batch, checkpoint, trigger)


def run_store(spark: SparkSession, src, store: DocumentStore, checkpoint: str, only_negative: bool = True,
              trigger: dict | None = None) -> StreamingQuery:
    """Scored topic -> one ten-field document per kept record, keyed by its record id
    (topic, partition, offset), so a replayed batch never stores a record twice."""
    decoded = decode(src.read_stream(spark), "scored", keep=("topic", "partition", "offset"), typed_scores=True)
    kept = negatives(decoded) if only_negative else decoded
    docs = kept.select(F.concat_ws(":", "topic", "partition", "offset").alias("_id"), *SCORED_FIELDS)

    def batch(df: DataFrame, batch_id: int) -> None:
        store.write_batch(df, batch_id)
    return _for_each_batch(docs, batch, checkpoint, trigger)


def run_serve(spark: SparkSession, src, stage: str, path: str, checkpoint: str,
              trigger: dict | None = None) -> StreamingQuery:
    """A stage's topic -> Parquet table partitioned by flight_month, with flight_ts.

    Rows of a month meet in up to ``FILES_PER_MONTH`` tasks, so a batch adds that many files to a month at most, however
    many tasks read the topic, and a month with very many rows is still written by several tasks."""
    decoded = decode(src.read_stream(spark), stage, keep=(), typed_scores=(stage == "scored"))
    served = decoded.withColumn("flight_ts", flight_ts("flight_date")).withColumn("flight_month", flight_month("flight_date"))
    part = F.pmod(F.xxhash64("col_index", TEXT), F.lit(FILES_PER_MONTH))
    return (served.repartition("flight_month", part).writeStream.format("parquet").outputMode("append").partitionBy("flight_month")
            .option("path", path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def run_upsert(spark: SparkSession, src, table: KeyedTable, checkpoint: str,
               trigger: dict | None = None) -> StreamingQuery:
    """Scored topic merged into a table keyed by col_index holding each review's newest
    record by (timestamp, partition, offset)."""
    decoded = decode(src.read_stream(spark), "scored", keep=("timestamp", "partition", "offset"), typed_scores=True)
    keyed = decoded.where(F.col("col_index").isNotNull())

    def batch(df: DataFrame, batch_id: int) -> None:
        table.merge_batch(df, batch_id)
    return _for_each_batch(keyed, batch, checkpoint, trigger)


def sentiment_windows(src_stream: DataFrame, window: str, lateness: str, by: list[str]) -> DataFrame:
    """Record-time windows of the scored stream with counts per group; records later
    than ``lateness`` behind the greatest time seen are dropped, and so is old state."""
    decoded = decode(src_stream, "scored", keep=("timestamp",), typed_scores=True)
    return (decoded.withWatermark("timestamp", lateness)
            .groupBy(F.window("timestamp", window).alias("w"), *by)
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.coalesce(F.col("sentiment_result") == F.lit("Negative"), F.lit(False))).alias("negative")))


def run_hourly_counts(spark: SparkSession, src, table: KeyedTable, checkpoint: str, lateness: str = "3 days",
                      trigger: dict | None = None) -> StreamingQuery:
    """Counts per hour of record time, airline and label, kept current in ``table``
    (keys window_start, airline, sentiment_result): each batch emits the groups it
    changed and the newest emission of a group wins."""
    counts = sentiment_windows(src.read_stream(spark), "1 hour", lateness, ["airline", "sentiment_result"])

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = df.select(F.col("w.start").alias("window_start"), "airline", "sentiment_result", "records",
                         F.lit(batch_id).cast("long").alias("_batch"))
        table.merge_batch(rows, batch_id)
    return _for_each_batch(counts, batch, checkpoint, trigger, output_mode="update")


def run_negative_share_alerts(spark: SparkSession, src, counts: KeyedTable, alerts: DocumentStore, checkpoint: str,
                              threshold: float = 0.5, min_reviews: int = 20, lateness: str = "3 days",
                              trigger: dict | None = None) -> StreamingQuery:
    """Daily (UTC) review and negative counts per airline kept current in ``counts``; an
    alert is appended to ``alerts`` the first time a day's share passes ``threshold``
    with at least ``min_reviews`` reviews."""
    daily = sentiment_windows(src.read_stream(spark), "1 day", lateness, ["airline"])

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = (df.where(F.col("airline").isNotNull())
                .select(utc_date(F.col("w.start")).alias("day"), "airline", F.col("records").alias("reviews"), "negative",
                        F.lit(batch_id).cast("long").alias("_batch")))
        counts.merge_batch(rows, batch_id)
        firing = rows.where((F.col("reviews") >= min_reviews) & (F.col("negative") / F.col("reviews") > threshold))
        earlier = alerts.read(spark, "day date, airline string, reviews bigint, negative bigint, negative_share double, _batch bigint") \
            if alerts.path and _has_batches(spark, alerts.path) else None
        if earlier is not None:
            firing = firing.join(earlier.where(F.col("_batch") < batch_id).select("day", "airline"), ["day", "airline"], "left_anti")
        alerts.write_batch(firing.withColumn("negative_share", F.col("negative") / F.col("reviews"))
                           .select("day", "airline", "reviews", "negative", "negative_share", "_batch"), batch_id)
    return _for_each_batch(daily, batch, checkpoint, trigger, output_mode="update")


def _has_batches(spark: SparkSession, path: str) -> bool:
    from contrail.sources import fs
    return any(d.startswith("batch=") for d in fs.list_dirs(spark, path))


def tap(stream: DataFrame, format: str = "console", query_name: str | None = None, num_rows: int = 20,
        trigger: dict | None = None) -> StreamingQuery:
    """Show each micro-batch of any stage: ``console`` prints rows with long cells
    truncated; ``memory`` keeps them in a table named ``query_name`` for inspection."""
    writer = stream.writeStream.format(format).outputMode("append").trigger(**(trigger or DEFAULT_TRIGGER))
    if format == "console":
        writer = writer.option("truncate", "true").option("numRows", str(num_rows))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for queries to finish and raise the first failure."""
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"streaming query failed: {err}")
