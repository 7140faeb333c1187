"""Stores fed batch by batch: a document store, a Parquet snapshot and a keyed table.

Every write is idempotent per batch id, so a stream that replays a micro-batch after a
failure, or restarts from its checkpoint, never stores a record twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources import fs


class DocumentStore:
    """Documents written with any ``DataFrameWriter`` format.

    With a folder (the default, JSON files), each batch is published once under its batch
    id. With a database format, such as ``mongodb`` with ``connection.uri``, ``database``
    and ``collection`` options, documents are upserted on their ``_id``, which makes
    replays harmless.
    """

    def __init__(self, path: str | None = None, format: str = "json",
                 options: dict[str, str] | None = None):
        self.path = path.rstrip("/") if path else None
        self.format = format
        self.options = dict(options or {})

    def write_batch(self, docs: DataFrame, batch_id: int) -> bool:
        spark = docs.sparkSession
        if self.path is None:
            (docs.write.format(self.format).mode("append")
             .options(**{"idFieldList": "_id", "operationType": "replace", "upsertDocument": "true",
                         **self.options}).save())
            return True
        name = fs.batch_name(spark, batch_id)
        final = f"{self.path}/batch={name}"
        if fs.exists(spark, final):
            return False
        staged = f"{self.path}/_staging/{name}-{uuid.uuid4().hex}"
        docs.write.format(self.format).options(**self.options).save(staged)
        return fs.publish(spark, staged, final)

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        reader = spark.read.format(self.format).options(**self.options)
        if schema is not None:
            reader = reader.schema(schema)
        if self.path is None:
            return reader.load()
        return reader.load(self.path)


def write_snapshot(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace the Parquet snapshot at ``path``; one data file only when asked."""
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").parquet(path)


class KeyedTable:
    """A table with one row per key, merged batch by batch: the newest record wins.

    Merge on read: each batch publishes its own newest row per key as a numbered log (once; a replay finds it published and adds nothing), so a merge costs the
    size of the batch, not of the table. Readers take, per key, the row with the greatest
    ``order`` over the latest compacted ``base`` and the batch logs after it, so an older
    record never replaces a newer one whatever order batches arrive in. Every
    ``compact_every`` batches the logs are folded into a new base. A base knows which earlier logs were not
    there yet, so a slow writer's rows still count.
    """

    def __init__(self, path: str, keys: Sequence[str], order: Sequence[str], compact_every: int = 32):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.compact_every = compact_every

    def _parts(self, spark: SparkSession) -> tuple[str | None, list[str]]:
        """The newest base and the logs that it lacks, by number."""
        folders = fs.list_dirs(spark, self.path)
        base = max((d for d in folders if d.startswith("base=")), default=None)
        lacks = self._lacks(spark, base)
        logs = sorted(d for d in folders if d.startswith("log=") and (base is None or d[4:16] > base[5:17] or d[4:16] in lacks))
        return base, logs

    def _lacks(self, spark: SparkSession, base: str | None) -> set[str]:
        """Numbers of logs that were claimed but not published when a base was made."""
        path = f"{self.path}/_lacks/{base}"
        return set(fs.read_text(spark, path).split()) if base and fs.exists(spark, path) else set()

    def _current(self, spark: SparkSession, schema=None) -> DataFrame | None:
        base, logs = self._parts(spark)
        paths = [f"{self.path}/{name}" for name in ([base] if base else []) + logs]
        if not paths:
            return None
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(*paths)

    def newest(self, df: DataFrame) -> DataFrame:
        """One row per key: the row with the greatest ``order`` tuple. Partial aggregation
        keeps a key with very many rows from being gathered in one task."""
        payload = [c for c in df.columns if c not in self.keys]
        return (df.groupBy(*self.keys)
                .agg(F.max_by(F.struct(*payload), F.struct(*self.order)).alias("_row"))
                .select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in payload])
                .select(*df.columns))

    def read(self, spark: SparkSession, schema=None) -> DataFrame | None:
        current = self._current(spark, schema)
        return None if current is None else self.newest(current)

    def lookup(self, keys: DataFrame, schema) -> DataFrame:
        """The rows whose keys are in ``keys``. Few keys are sent to the scan, so the table itself is not shuffled."""
        current = self._current(keys.sparkSession, schema)
        if current is None:
            return keys.sparkSession.createDataFrame([], schema)
        return self.newest(current.join(keys.select(*self.keys), self.keys, "left_semi"))

    def merge_batch(self, batch: DataFrame, batch_id: int) -> bool:
        spark = batch.sparkSession
        name = fs.batch_name(spark, batch_id)
        earlier = [d for d in fs.list_dirs(spark, self.path) if d.startswith("log=")]
        if any(d[17:] == name for d in earlier):
            return False
        number = max((int(d[4:16]) for d in earlier), default=-1) + 1
        while not fs.claim(spark, f"{self.path}/_logs/{number:012d}"):
            number += 1
        staged = f"{self.path}/_staging/{name}-{uuid.uuid4().hex}"
        self.newest(batch).write.parquet(staged)
        published = fs.publish(spark, staged, f"{self.path}/log={number:012d}-{name}")
        _, logs = self._parts(spark)
        if len(logs) >= self.compact_every:
            self.compact(spark)
        return published

    def compact(self, spark: SparkSession) -> None:
        """Fold the base and the logs after it into a new base named after the last log."""
        base, logs = self._parts(spark)
        if not logs:
            return
        number, first = logs[-1][4:16], int(base[5:17]) + 1 if base else 0
        final = f"{self.path}/base={number}"
        if fs.exists(spark, final):
            return
        claimed = {f"{n:012d}" for n in range(first, int(number))} | self._lacks(spark, base)
        staged = f"{self.path}/_staging/base-{number}-{uuid.uuid4().hex}"
        paths = [f"{self.path}/{name}" for name in ([base] if base else []) + logs]
        self.newest(spark.read.parquet(*paths)).write.parquet(staged)
        # Only the writer that gets to name what the base lacks publishes it.
        if fs.create_text(spark, f"{self.path}/_lacks/base={number}", " ".join(sorted(claimed - {name[4:16] for name in logs}))):
            fs.publish(spark, staged, final)
