"""A word index over the scored reviews, kept current by a stream and searched by relevance.

The index holds changes: when a review's newer record arrives, its old words are taken back and the new ones added. A batch
costs what it brings, and the topic is never read again. Entries are sorted by word, so a search reads those of its own words
and skips the rest by the statistics of the Parquet files.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions import literals as lit
from contrail.functions.text import words
from contrail.operators.decode import decode
from contrail.schemas import NOT_TRANSLATED
from contrail.sources import fs
from contrail.sources.stores import DocumentStore
from contrail.streaming.corrected import record_changes
from contrail.streaming.jobs import DEFAULT_TRIGGER

REVIEW = "id string, airline string, text string"
ENTRY = "term string, id string, length int, times long, change int"
TOTAL = "reviews long, words long"
FOUND = "rank int, col_index string, airline string, text_translated string, score double"

# Relevance (BM25): how soon repeats of a word stop to count, and how much long reviews are held back.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


class ReviewIndex:
    """The folders of an index: its reviews, the words they hold, and the totals of each batch."""

    def __init__(self, path: str):
        self.reviews, self.entries, self.totals = (
            DocumentStore(f"{path.rstrip('/')}/{name}", format="parquet") for name in ("reviews", "entries", "totals"))

    def create(self, spark: SparkSession) -> None:
        for store in (self.reviews, self.entries, self.totals):
            fs.make_dir(spark, store.path)

    def entries_of(self, spark: SparkSession, terms: Iterable[str]) -> DataFrame:
        """The reviews that hold any of ``terms`` now: term, id, length of the review in words, times that it holds the term."""
        return (self.entries.read(spark, ENTRY).where(F.col("term").isin(sorted(terms)))
                .groupBy("term", "id", "length", "times").agg(F.sum("change").alias("n")).where("n > 0").drop("n"))


def run_index(spark: SparkSession, scored, index: ReviewIndex, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Bring ``index`` up to date with the sentiment topic. The checkpoint remembers what is indexed, so a later run adds only
    new records, and a batch that runs again adds nothing. Reviews without an English text can't be found."""
    index.create(spark)
    records = decode(scored.read_stream(spark), "scored", keep=("timestamp", "partition", "offset")).where("col_index IS NOT NULL")
    rows = records.select("col_index", F.unix_micros("timestamp").alias("micros"), "partition", "offset", F.col("col_index").alias("id"),
                          "airline", F.when(F.col("text_translated") != NOT_TRANSLATED, F.col("text_translated")).alias("text"))

    def batch(df: DataFrame, batch_id: int) -> None:
        reviews = df.where("text IS NOT NULL").withColumn("_words", words("text")).withColumn("length", F.size("_words")).persist()
        try:
            # Range partitions of (term, id) also serve the count, and split a word that most reviews hold.
            entries = (reviews.select(F.explode("_words").alias("term"), "id", "length", "change").repartitionByRange("term", "id")
                       .groupBy("term", "id", "length", "change").agg(F.count(F.lit(1)).alias("times")))
            index.reviews.write_batch(reviews.select("id", "airline", "text", "change").repartitionByRange("id").sortWithinPartitions("id"), batch_id)
            index.totals.write_batch(reviews.agg(F.sum("change").cast("long").alias("reviews"),
                                                 F.sum(F.col("length") * F.col("change")).alias("words")), batch_id)
            index.entries.write_batch(entries.select("term", "id", "length", "times", "change").sortWithinPartitions("term", "id"), batch_id)
        finally:
            reviews.unpersist()

    return (record_changes(rows, REVIEW).writeStream.foreachBatch(batch).outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start())


def search_index(spark: SparkSession, index: ReviewIndex, query: str, limit: int = 20) -> DataFrame:
    """The ``limit`` reviews most relevant to the words of ``query``, best first; equal scores by ``col_index``.

    Case, punctuation and order of the words don't matter. Rare words count more than common ones. The page of results
    passes through the driver; a query without words finds nothing."""
    nothing = spark.createDataFrame([], FOUND)
    terms = spark.range(1).select(F.array_distinct(words(F.lit(query)))).first()[0]
    total = index.totals.read(spark, TOTAL).agg(F.sum("reviews"), F.sum("words")).first()
    if not terms or not total[0] or not total[1]:
        return nothing
    entries = index.entries_of(spark, terms)
    holding = {r.term: r["count"] for r in entries.groupBy("term").count().collect()}
    if not holding:
        return nothing
    rarity = F.create_map(*[F.lit(v) for term, d in sorted(holding.items()) for v in (term, math.log(1 + (total[0] - d + 0.5) / (d + 0.5)))])
    mean_length = total[1] / total[0]
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean_length)
    relevance = rarity[F.col("term")] * (SATURATION + 1) * F.col("times") / (F.col("times") + held_back)
    best = (entries.groupBy("id").agg(F.round(F.sum(relevance), 6).alias("score"))
            .orderBy(F.desc("score"), "id").limit(limit).collect())
    page = spark.createDataFrame([(rank, r.id, r.score) for rank, r in enumerate(best, 1)], "rank int, id string, score double")
    texts = (index.reviews.read(spark, f"{REVIEW}, change int").where(" OR ".join(f"id = {lit.string(r.id)}" for r in best) or "false")
             .groupBy("id", "airline", "text").agg(F.sum("change").alias("n")).where("n > 0"))
    return (page.join(texts, "id").select("rank", F.col("id").alias("col_index"), "airline", F.col("text").alias("text_translated"), "score")
            .orderBy("rank"))
