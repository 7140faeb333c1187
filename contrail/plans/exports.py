"""Exports and publishing: Parquet snapshots and messages to the raw topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.functions.wire import encode_message
from contrail.operators.decode import decode
from contrail.operators.filters import index_range, whole_number
from contrail.operators.sketches import lower_median
from contrail.plans.common import tables, topic
from contrail.schemas import RAW_FIELDS, SCORED_FIELDS, typed_schema
from contrail.session import run_dir, shared_dir
from contrail.sources.stores import write_snapshot
from contrail.sources.topics import FileTopic


def run_export(spark: SparkSession, source: FileTopic, path: str, single_file: bool = False) -> DataFrame:
    """Read the whole sentiment topic once and replace the snapshot at ``path``."""
    scored = decode(source.read(spark), "scored", keep=(), typed_scores=True)
    write_snapshot(scored.select(*SCORED_FIELDS), path, single_file)
    return spark.read.schema(typed_schema("scored")).parquet(path)


def snapshot_path(spark: SparkSession, base: str) -> str:
    """The snapshot location for a source folder: stable, so each export replaces the last."""
    import hashlib
    return f"{shared_dir(spark)}/contrail/scored_snapshot/{hashlib.sha1(base.encode()).hexdigest()[:16]}"


def export_scored_snapshot(spark: SparkSession, base: str, single_file: bool = False) -> DataFrame:
    """Replace the snapshot of the sentiment topic with its decoded records, read back."""
    return run_export(spark, topic(tables(spark, base), "scored_messages"), snapshot_path(spark, base), single_file)


def publish_reviews(reviews: DataFrame, target) -> None:
    """Publish review rows as raw JSON messages (six fields, NULL cells left out)."""
    target.write(reviews.select(encode_message(RAW_FIELDS).alias("value")))


def _published(spark: SparkSession, target: FileTopic) -> DataFrame:
    return decode(target.read(spark), "raw", keep=())


def publish_review_export(spark: SparkSession, base: str) -> DataFrame:
    """Every export row published to a raw topic; returns the topic read back, decoded."""
    target = FileTopic(run_dir(spark, "raw_topic"), "reviews-raw")
    publish_reviews(tables(spark, base).table("review_export"), target)
    return _published(spark, target)


def replay_review_range(spark: SparkSession, base: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Export rows whose numeric col_index is in [first, last] published to a raw topic;
    by default the 1,000 numbers from the lower median numeric col_index."""
    export = tables(spark, base).table("review_export")
    if first is None:
        first = lower_median(export.select(whole_number("col_index").alias("n")), "n")
        if first is None:
            return spark.createDataFrame([], ", ".join(f"{c} string" for c in RAW_FIELDS))
        last = first + 999
    target = FileTopic(run_dir(spark, "raw_topic"), "reviews-raw")
    publish_reviews(index_range(export, first, last if last is not None else first + 999), target)
    return _published(spark, target)
