"""Mixing sources to target weights along a curriculum.

Each source has a weight schedule over the training run. Its integral up to a moment is the share of the
source's words that are due by then; inverting it turns a document's place in its source into a training
position. Sorting by position gives the order in which to train. DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.session import saved
from contrail.sources.tables import read_table, sized_broadcast

MAX_REPEATS = 3
BUCKETS = 4096
HASHES = 1 << 40
MAX_BROADCAST_ROWS = 500_000
WORD = r"[^\x20\x09-\x0D]+"


def source_plan(totals: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``totals`` (``source``, ``source_size`` in words) with each source's ``target`` and ``from_rate``.

    Sources in order of code points, null last, weigh 1, 2, 3, 1, 2, 3 and so on. Targets share all words by
    weight; one that would exceed ``max_repeats`` times its source stops there, and the excess goes to the
    others by weight. Over the run, sources that weigh 1 rise from half to one and a half times their mean
    rate, those that weigh 3 fall the same way, and the others stay level.
    """
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    ranked = totals.withColumn("weight", (number - 1) % 3 + 1).withColumn("most", max_repeats * F.col("source_size"))
    # Sources reach their limit in order of limit per weight; the first that stays below sets the common share.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    full_before = F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    share = (F.sum("source_size").over(everything) - F.coalesce(full_before, F.lit(0))) / weight_left
    shared = ranked.withColumn("share", share)
    common = F.max(F.when(F.col("share") * F.col("weight") <= F.col("most"), F.col("share"))).over(everything)
    return shared.select("source", "source_size", F.least(F.col("most"), common * F.col("weight")).alias("target"),
                         F.when(F.col("weight") == 1, 0.5).when(F.col("weight") == 3, 1.5).otherwise(1.0).alias("from_rate"))


def position(due: Column, from_rate: Column) -> Column:
    """When a share ``due`` of a source's words is reached, if its rate goes from ``from_rate`` to 2 minus that.

    By moment t, ``from_rate * t + (1 - from_rate) * t**2`` are due; this is the inverse, from 0 to 1.
    """
    bend = 1 - from_rate
    return F.when(bend == 0, due).otherwise(
        (F.sqrt(from_rate * from_rate + 4 * bend * due) - from_rate) / (2 * F.when(bend != 0, bend)))


def plan_mix(documents: DataFrame) -> DataFrame:
    """What the mix takes of every row: ``document`` (struct of all columns) and the columns below.

    ``size`` (words), ``source_size``, ``target``, ``from_rate``, ``place`` (about how many words of the source
    come before this row), ``whole`` (how often the mix takes the whole text) and ``rest`` (how many words it
    takes once more, from the start). Every source gives its target exactly, rounded to words: all its rows as
    often as fits, then rows in the order of a hash until the target is reached, the last of them in part. Texts
    without words, null ones included, take nothing. Repeated rows count one by one. An empty table stays empty.

    Rows fall into ``BUCKETS`` buckets per source by hash. Sums over buckets decide for all rows but those of
    the one bucket per source in which the target is reached, so no source meets in one task.
    """
    rows = documents.select(
        F.struct("*").alias("document"), F.col("source"), F.xxhash64("doc_id", "text").bitwiseAND(HASHES - 1).alias("hash"))
    rows = rows.withColumn("bucket", F.floor(F.col("hash") / (HASHES // BUCKETS)))
    size = F.regexp_count(F.coalesce("document.text", F.lit("")), F.lit(WORD)).cast("long")
    buckets = saved(rows.groupBy("source", "bucket").agg(F.sum(size).alias("bucket_size")), "mixing")
    plan = source_plan(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")))
    goal = F.round("target").cast("long")
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    facts = (buckets.withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)))
             .join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0))
             .withColumn("left", goal - F.col("whole") * F.col("source_size"))
             .withColumn("last", (F.col("bucket_start") < F.col("left")) & (F.col("left") < F.col("bucket_start") + F.col("bucket_size")))
             .withColumnsRenamed({"source": "of_source", "bucket": "of_bucket"}))
    rows = rows.join(sized_broadcast(saved(facts, "mixing"), MAX_BROADCAST_ROWS),
                     F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bucket") == F.col("of_bucket")))
    within = (F.col("hash") % (HASHES // BUCKETS)) / (HASHES // BUCKETS)
    clear = (rows.where(~F.col("last")).withColumn("size", size)
             .withColumn("place", F.col("bucket_start") + F.floor(within * F.col("bucket_size")))
             .withColumn("rest", F.when(F.col("bucket_start") < F.col("left"), F.col("size")).otherwise(0)))
    running = Window.partitionBy("source").orderBy("hash", "document.doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    split = (rows.where("last").withColumn("size", size)
             .withColumn("place", F.col("bucket_start") + F.coalesce(F.sum("size").over(running), F.lit(0)))
             .withColumn("rest", F.least("size", F.greatest(F.lit(0), F.col("left") - F.col("place")))))
    return clear.unionByName(split).select("document", "size", "source_size", "target", "from_rate", "place", "whole", "rest")


def _due(turn: Column | int) -> Column:
    """Share of the source's target that is reached in the middle of a row, the ``turn``-th time it is taken."""
    words = turn * F.col("source_size") + F.col("place") + F.col("size") / 2
    return F.least(F.lit(1.0), words / F.when(F.col("target") > 0, F.col("target")))


def mix(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` as often as the mix takes them, in training order.

    Texts stay whole: the row in which a source reaches its target is taken if at least half of it is due.
    """
    taken = (plan_mix(documents).withColumn("times", F.col("whole") + (2 * F.col("rest") >= F.col("size")).cast("int")).where("times > 0 AND size > 0")
             .withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
             .withColumn("position", position(_due(F.col("turn")), F.col("from_rate"))))
    return (taken.select("position", "document").repartitionByRange("position", "document.doc_id")
            .sortWithinPartitions("position", "document.doc_id").select("document.*"))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """How the training mix treats every document: source target, words taken and first training position."""
    plan = plan_mix(read_table(spark, base, "documents").select("doc_id", "source", "text"))
    taken = F.col("whole") * F.col("size") + F.col("rest")
    rows = plan.select("document.doc_id", "size", "source_size", F.col("target").cast("double").alias("target"), taken.cast("long").alias("taken"),
                       F.when(taken > 0, position(_due(0), F.col("from_rate"))).alias("position"))
    return rows.repartitionByRange(F.asc_nulls_last("position"), "doc_id").sortWithinPartitions(F.asc_nulls_last("position"), "doc_id")
