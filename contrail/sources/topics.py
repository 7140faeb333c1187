"""Message topics: a file-backed topic for tests and batch exchange, and Kafka.

Both offer the same methods, so every job can run against either. A file topic is a folder
(or one file) of Parquet in the broker's record layout: key, value, topic, partition,
offset, timestamp, timestampType.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from contrail.schemas import RECORD_SCHEMA
from contrail.sources import fs


# Offsets of a write count up from the last write's end. Rows of different tasks take turns, with gaps, so that no task
# has to know how many rows the others have.
_TASKS = 1 << 20


def _record_columns(df: DataFrame, topic: str, partitions: int, start: int) -> list[Column]:
    value = F.col("value")
    if dict(df.dtypes)["value"] != "binary":
        value = F.encode(value.cast("string"), "UTF-8")
    if "partition" in df.columns:
        part = F.col("partition").cast("int")
    else:
        part = F.pmod(F.xxhash64(F.col("value")), F.lit(partitions)).cast("int")
    key = F.col("key").cast("binary") if "key" in df.columns else F.lit(None).cast("binary")
    row = F.monotonically_increasing_id()
    offset = F.lit(start) + row.bitwiseAND((1 << 33) - 1) * _TASKS + F.shiftright(row, 33)
    return [key.alias("key"), value.alias("value"), F.lit(topic).alias("topic"),
            part.alias("partition"), offset.alias("offset"),
            (F.col("timestamp") if "timestamp" in df.columns else F.current_timestamp()).alias("timestamp"), F.lit(0).alias("timestampType")]


def spread(records: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores (a topic dumped
    as one large row group) over all cores before the text work, hashing on the record
    id so a retried task sees the same rows. Scans with enough splits pass unchanged."""
    cores = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() >= cores:
        return records
    return records.repartition(cores, "partition", "offset")


def _trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    return writer.trigger(**(trigger or {"availableNow": True}))


class FileTopic:
    """A topic kept as Parquet record files under ``path``.

    Every write, from a batch job or a stream, adds one folder, published by rename when it is complete; readers
    see all of them. A stream's folders carry its id and batch number, so a replay adds nothing. A topic may continue
    the records of an ``earlier`` one, such as a dump that must not change; readers see both.
    """

    def __init__(self, path: str, name: str | None = None, partitions: int = 8,
                 max_files_per_trigger: int | None = None, earlier: FileTopic | None = None):
        self.path = path.rstrip("/")
        self.earlier = earlier
        self.writes = 0
        self.name = name or self.path.rsplit("/", 1)[-1].removesuffix(".parquet")
        self.partitions = partitions
        self.max_files_per_trigger = max_files_per_trigger

    def read(self, spark: SparkSession) -> DataFrame:
        """Everything now in the topic, as a bounded table of records."""
        if self.earlier is None:
            return spread(self._own(spark))
        before = self.earlier.read(spark)
        return before.unionAll(self._own(spark)) if fs.exists(spark, self.path) else before

    def _own(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(RECORD_SCHEMA).parquet(self.path).select(*RECORD_SCHEMA.fieldNames())

    def read_stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        """The topic as a stream from its first file; files that vanish are skipped."""
        reader = (spark.readStream.schema(RECORD_SCHEMA)
                  .option("ignoreMissingFiles", "true"))
        limit = max_files_per_trigger or self.max_files_per_trigger
        if limit:
            reader = reader.option("maxFilesPerTrigger", limit)
        if self.earlier is not None:
            fs.make_dir(spark, self.path)
        own = reader.parquet(fs.stream_source_path(spark, self.path)).select(*RECORD_SCHEMA.fieldNames())
        return own if self.earlier is None else self.earlier.read_stream(spark, limit).unionAll(own)

    def write(self, df: DataFrame) -> None:
        """Append a batch of messages (a ``value`` column, optionally ``key``, ``partition`` and ``timestamp``)."""
        self.write_once(df, uuid.uuid4().hex)

    def write_batch(self, df: DataFrame, batch_id: int) -> bool:
        """Append one micro-batch exactly once; False if it is there already."""
        return self.write_once(df, fs.batch_name(df.sparkSession, batch_id))

    def write_once(self, df: DataFrame, name: str) -> bool:
        """Append the batch called ``name`` exactly once; False if it is there already."""
        spark = df.sparkSession
        final = f"{self.path}/batch={name}"
        if fs.exists(spark, final):
            return False
        start = self._end(spark)
        staged = self._stage(df.select(*_record_columns(df, self.name, self.partitions, start)), name)
        last = spark.read.schema(RECORD_SCHEMA).parquet(staged).agg(F.max("offset")).first()[0]
        size = 0 if last is None else last + 1 - start
        while not fs.create_text(spark, self._write_file(self.writes), str(start + size)):
            # Another writer was faster, so this batch moves behind its records.
            end = self._end(spark)
            moved = spark.read.schema(RECORD_SCHEMA).parquet(staged).withColumn("offset", F.col("offset") + (end - start))
            staged, start = self._stage(moved, name), end
        return fs.publish(spark, staged, final)

    def _stage(self, records: DataFrame, name: str) -> str:
        staged = f"{self.path}/_staging/{name}-{uuid.uuid4().hex}"
        records.write.parquet(staged)
        return staged

    def _write_file(self, number: int) -> str:
        """The file that holds the offset after a write. Writes are numbered without gaps."""
        return f"{self.path}/_writes/{number // 1000:09d}/{number % 1000:03d}"

    def _end(self, spark: SparkSession) -> int:
        """The offset after the last write. How many writes there were takes few look-ups, by steps that double."""
        step = 1
        while fs.exists(spark, self._write_file(self.writes + step - 1)):
            self.writes += step
            step *= 2
        while step > 1:
            step //= 2
            if fs.exists(spark, self._write_file(self.writes + step - 1)):
                self.writes += step
        if self.writes:
            return self._read_end(spark)
        known = self.earlier.read(spark) if self.earlier else None
        if known is None and fs.exists(spark, self.path):
            known = self._own(spark)
        last = known.agg(F.max("offset")).first()[0] if known else None
        return 0 if last is None else last + 1

    def _read_end(self, spark: SparkSession) -> int:
        for _ in range(100):
            if text := fs.read_text(spark, self._write_file(self.writes - 1)):
                return int(text)
            time.sleep(0.1)  # The writer has created the file and is about to fill it.
        raise OSError(f"{self._write_file(self.writes - 1)} is empty")

    def write_stream(self, df: DataFrame, checkpoint: str, trigger: dict | None = None,
                     query_name: str | None = None) -> StreamingQuery:
        """Append a stream of messages, each micro-batch exactly once."""
        writer = (df.writeStream.foreachBatch(lambda batch, batch_id: self.write_batch(batch, batch_id) and None)
                  .outputMode("append").option("checkpointLocation", checkpoint))
        if query_name:
            writer = writer.queryName(query_name)
        return _trigger(writer, trigger).start()


class KafkaTopic:
    """A Kafka topic. Needs the ``spark-sql-kafka-0-10`` package on the cluster.

    Reads start from the earliest offsets and do not fail when retention has removed
    offsets; writes wait for all in-sync replicas.
    """

    def __init__(self, bootstrap_servers: str, name: str, options: dict[str, str] | None = None):
        self.name = name
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def read_options(self) -> dict[str, str]:
        return {**self.options, "subscribe": self.name, "startingOffsets": "earliest",
                "failOnDataLoss": "false"}

    def write_options(self) -> dict[str, str]:
        return {**self.options, "topic": self.name, "kafka.acks": "all", "kafka.retries": "3"}

    def read(self, spark: SparkSession) -> DataFrame:
        return (spark.read.format("kafka").options(**self.read_options())
                .option("endingOffsets", "latest").load())

    def read_stream(self, spark: SparkSession, max_offsets_per_trigger: int | None = None) -> DataFrame:
        """The topic as a stream. Offset ranges are split over at least as many tasks as
        the cluster has cores (``minPartitions``), so a topic with few partitions still
        spreads the text work without a shuffle."""
        reader = (spark.readStream.format("kafka").options(**self.read_options())
                  .option("minPartitions", str(spark.sparkContext.defaultParallelism)))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load()

    def write(self, df: DataFrame) -> None:
        cols = [c for c in ("key", "value") if c in df.columns]
        df.select(*cols).write.format("kafka").options(**self.write_options()).save()

    def write_batch(self, df: DataFrame, batch_id: int) -> bool:
        """Kafka writes are at least once; downstream readers dedupe on content if needed."""
        self.write(df)
        return True

    def write_stream(self, df: DataFrame, checkpoint: str, trigger: dict | None = None,
                     query_name: str | None = None) -> StreamingQuery:
        cols = [c for c in ("key", "value") if c in df.columns]
        writer = (df.select(*cols).writeStream.format("kafka").options(**self.write_options())
                  .outputMode("append").option("checkpointLocation", checkpoint))
        if query_name:
            writer = writer.queryName(query_name)
        return _trigger(writer, trigger).start()


def value_text(records: DataFrame) -> DataFrame:
    """partition, offset, timestamp and the value as UTF-8 text (invalid bytes as U+FFFD)."""
    from contrail.functions.wire import utf8_text
    return records.select("partition", "offset", "timestamp", utf8_text("value").alias("value_text"))
