"""Sentiment statistics that stay right when reviews are scored again.

A stateful operator remembers, for each review, the record that counts. When a newer one arrives, it takes the old one
back and adds the new one, so a batch costs what it brings and the topic is never read again. Sums of a batch are kept as
partial results per airline and day; adding them up gives the statistics.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from contrail.functions.time import flight_ts
from contrail.operators.decode import decode
from contrail.schemas import NEGATIVE, NEUTRAL, NOT_TRANSLATED, POSITIVE
from contrail.sources.stores import DocumentStore
from contrail.streaming.jobs import DEFAULT_TRIGGER

ORDER = ["micros", "partition", "offset"]
# Groups in which reviews are remembered, for topics of some ten million reviews.
GROUPS = 1 << 14
COUNTED = "airline string, day date, label string, not_translated boolean, polarity double"
COUNTS = ("reviews", "negative", "neutral", "positive", "not_translated", "scored")
# Scores are added up as decimals, which gives the same sum in any order.
PARTIAL = f"airline string, day date, {', '.join(f'{c} long' for c in COUNTS)}, polarity decimal(38,18)"


def _changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the new records of a group of reviews change: the record that counted goes (-1), the newest one comes (1)."""
    # Plain lists: most reviews have a record or two, for which pandas operations take longer than the work itself.
    columns, newest, ids = [], {}, len(ORDER)
    for batch in batches:
        columns = [c for c in batch.columns if c not in ("col_index", "_group")]
        for review, row in zip(batch["col_index"].tolist(), zip(*(batch[c].tolist() for c in columns), strict=True), strict=True):
            if review not in newest or row[:ids] > newest[review][:ids]:
                newest[review] = row
    counting = pickle.loads(state.get[0]) if state.exists else {}
    rows = []
    for review, row in newest.items():
        old = counting.get(review)
        if old is not None and old[:ids] >= row[:ids]:
            continue
        counting[review] = row = tuple(None if value != value else value for value in row)
        rows += [(*row[ids:], 1)] if old is None else [(*old[ids:], -1), (*row[ids:], 1)]
    if rows:
        state.update((pickle.dumps(counting),))
        yield pd.DataFrame(dict(zip([*columns[ids:], "change"], map(list, zip(*rows, strict=True)), strict=True)), dtype=object)


def record_changes(records: DataFrame, counted: str, groups: int = GROUPS) -> DataFrame:
    """A stream of records (``col_index``, the columns of ``ORDER``, then those of the schema ``counted``) as changes to the
    newest record of each review: the columns of ``counted`` and ``change``, 1 for a row that comes and -1 for one that goes.

    Reviews are remembered in ``groups``, since each call of the stateful function costs as much as hundreds of reviews. A batch
    reads and writes the groups of its reviews, so there should be a group for every few hundred reviews of the topic. The
    number can't change while a checkpoint is in use.
    """
    return records.withColumn("_group", F.pmod(F.xxhash64("col_index"), F.lit(groups))).groupBy("_group").applyInPandasWithState(
        _changes, f"{counted}, change int", "reviews binary", "append", GroupStateTimeout.NoTimeout)


def counted_changes(scored: DataFrame) -> DataFrame:
    """The stream of scored records as changes (columns of ``COUNTED`` and ``change``, 1 or -1) to what counts."""
    records = decode(scored, "scored", keep=("timestamp", "partition", "offset"), typed_scores=True).where("col_index IS NOT NULL")
    rows = records.select("col_index", F.unix_micros("timestamp").alias("micros"), "partition", "offset", "airline",
                          F.to_date(flight_ts("flight_date")).alias("day"), F.col("sentiment_result").alias("label"),
                          F.coalesce(F.col("text_translated") == NOT_TRANSLATED, F.lit(False)).alias("not_translated"),
                          F.when(~F.isnan("polarity"), F.col("polarity")).alias("polarity"))
    return record_changes(rows, COUNTED)


def run_corrected_statistics(spark: SparkSession, scored, store: DocumentStore, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the partial results in ``store`` (Parquet files) current; a batch that runs again adds nothing."""
    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("change"))), F.lit(0))

    def batch(df: DataFrame, batch_id: int) -> None:
        labels = [total(F.col("label") == label).alias(name) for name, label in zip(COUNTS[1:4], (NEGATIVE, NEUTRAL, POSITIVE), strict=True)]
        polarity = F.sum(F.col("polarity").cast("decimal(28,18)") * F.col("change")).cast("decimal(38,18)")
        store.write_batch(df.groupBy("airline", "day").agg(
            F.sum("change").alias("reviews"), *labels, total(F.col("not_translated")).alias("not_translated"),
            total(F.col("polarity").isNotNull()).alias("scored"), F.coalesce(polarity, F.lit(0).cast("decimal(38,18)")).alias("polarity")), batch_id)

    return (counted_changes(scored.read_stream(spark)).writeStream.foreachBatch(batch).outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start())


def corrected_statistics(spark: SparkSession, store: DocumentStore) -> DataFrame:
    """The statistics as of the last batch: one row per airline and day with at least one review."""
    sums = store.read(spark, PARTIAL).groupBy("airline", "day").agg(*(F.sum(c).alias(c) for c in COUNTS), F.sum("polarity").alias("polarity"))
    return sums.where("reviews > 0").select(
        "airline", "day", *COUNTS[:5], (F.col("negative") / F.col("reviews")).alias("negative_share"),
        F.try_divide(F.col("polarity").cast("double"), F.col("scored")).alias("mean_polarity"))
