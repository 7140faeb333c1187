"""Near-duplicate documents by bottom-k MinHash sketches from one hash function.

A sketch keeps the least shingle hashes of a text. Similar texts share most of them, so each text is listed
under its rarest retained values, just as many as similar texts cannot all miss. Lists generate candidates, the
sketch of the union estimates their similarity, and exact Jaccard similarity of the whole texts decides. Texts of
a long list that no link has joined by then are compared with the whole list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.columns import spare_name
from contrail.llm.words import Texts, windows
from contrail.operators.links import components, first_pairs, likely_apart, links_apart
from contrail.session import saved
from contrail.sources.tables import read_table

SKETCH = 32


def shingle_sets(texts: Texts, length: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the runs of ``length`` words of each text, without case; a text with fewer
    words has one hash for all of them, and a text without words none."""
    words = texts.words(fold_case=True)
    starts, hashes = windows(words.hashes, words.first, length)
    cuts = np.searchsorted(starts, words.first)
    sets = []
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        own = words.hashes[words.first[i]:words.first[i + 1]]
        if 0 < len(own) < length:
            sets.append(windows(own, np.array([0, len(own)]), len(own))[1])
        else:
            sets.append(np.unique(hashes[a:b]))
    return sets


def _sketches(length: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in Texts.blocks(batch.column("text")):
                sets = shingle_sets(texts, length)
                prints = [(s.sum().view(np.int64), np.bitwise_xor.reduce(s * s).view(np.int64)) if len(s) else (0, 0) for s in sets]
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id")[at], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "sum": pa.array([p[0] for p in prints], pa.int64()), "xor": pa.array([p[1] for p in prints], pa.int64()),
                    "sketch": pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64()))})
    return sketch


def _sets(length: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in Texts.blocks(batch.column("text")):
                yield pa.record_batch({"node": batch.column("doc_id")[at],
                                       "set": pa.array([s.view(np.int64) for s in shingle_sets(texts, length)], pa.list_(pa.int64()))})
    return sets


def candidate_pairs(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs (``a`` < ``b``) of ``sketches`` (``doc_id``, ``sketch``) to compare first, and the long lists.

    Two sets that are 85% alike share half of their retained values but for a chance of about one in a million,
    so the rarer half of each sketch, and one more, is listed. Long lists are also split by the next listed
    value of each text, which brings the most similar texts of a large group together.
    """
    values = sketches.select("doc_id", F.size("sketch").alias("size"), F.explode("sketch").alias("list"))
    common = values.groupBy("list").agg(F.count("*").alias("texts")).where("texts > 1")
    # Values of one text only are the rarest; they use up places first, without being listed.
    own = Window.partitionBy("doc_id")
    rank = F.row_number().over(own.orderBy("texts", "list")) + F.col("size") - F.count("*").over(own)
    listed = (values.join(common, "list").withColumn("rank", rank).withColumn("common", F.sum("texts").over(own))
              .where(F.col("rank") <= F.col("size") - F.ceil(F.col("size") / 2) + 1))
    pairs, long = first_pairs(saved(listed.select("list", F.col("doc_id").alias("node"), "rank", "common"), "sketches"))
    following = F.lead("list").over(Window.partitionBy("node").orderBy("rank"))
    closer, _ = first_pairs(long.select(F.xxhash64("list", following).alias("list"), "node", "common"))
    return pairs.unionAll(closer).distinct(), long.select("list", "node")


def union_estimate(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity: the share of the union's sketch that both sketches hold."""
    union = F.slice(F.array_sort(F.array_union(one, other)), 1, SKETCH)
    return F.size(F.array_intersect(F.array_intersect(union, one), other)) / F.size(union)


def _alike(percent: int, length: int):
    def alike(ones: pa.Array, others: pa.Array) -> pa.Array:
        result, last, kept = [], None, None
        for one, other in zip(ones.to_pylist(), others.to_pylist(), strict=True):
            if one != last:
                last, kept = one, _set_of(one, length)
            second = _set_of(other, length)
            both = len(np.intersect1d(kept, second, assume_unique=True))
            result.append(100 * both >= percent * (len(kept) + len(second) - both) > 0)
        return pa.array(result, pa.bool_())
    return alike


def _set_of(text: str, length: int) -> np.ndarray:
    return shingle_sets(next(Texts.blocks(pa.array([text], pa.string())))[1], length)[0]


def near_duplicates(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``, ``kept``) for every row of ``documents``.

    Texts are linked if at least ``percent`` of their distinct runs of ``length`` words, taken together, are in
    both. ``component_id`` is the least id that links lead to, ``kept`` marks the row that has it. Rows with equal
    sets are linked at once and only the first of them is compared. Texts without words, null ones included, are
    linked with nothing, as are rows without an id; they are kept. Rows that share an id count as one document.
    """
    texts = documents.select("doc_id", "text")
    sketches = saved(texts.mapInArrow(_sketches(length), "doc_id long, n_shingles long, sum long, xor long, sketch array<long>"), "sketches")
    same = ["n_shingles", "sum", "xor"]
    groups = saved(sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same)
                   .agg(F.min(F.struct("doc_id", "sketch")).alias("first")).select(*same, "first.*"), "sketches")
    pairs, long = candidate_pairs(groups.select("doc_id", "sketch"))
    sketch = groups.select("doc_id", "sketch")
    likely = saved(pairs.join(sketch.toDF("a", "sketch_a"), "a").join(sketch.toDF("b", "sketch_b"), "b")
              .where(union_estimate(F.col("sketch_a"), F.col("sketch_b")) >= 0.5).select("a", "b"), "pairs")
    links = saved(likely.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
             .where(F.arrow_udf(_alike(percent, length), "boolean")("text_a", "text_b")).select("a", "b"), "links")
    labels = components(links)
    # Half of two full sketches in common is a third of their values taken together.
    sized = long.join(groups.select(F.col("doc_id").alias("node"), F.size("sketch").alias("size")), "node")
    likely = saved(likely_apart(sized, labels, sketch.toDF("node", "set"), 33)
                   .join(groups.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size")), "node"), "pairs")
    apart = texts.join(likely.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi").mapInArrow(_sets(length), "node long, set array<long>")
    labels = components(labels.toDF("a", "b").unionAll(links_apart(likely, labels, apart, percent)))
    component = F.coalesce("label", "first", "doc_id")
    return (sketches.join(groups.select(*same, F.col("doc_id").alias("first")), same, "left").join(labels.withColumnRenamed("node", "first"), "first", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of near duplicates: at least 80% common runs of five words.

    Rows are told apart by id and text: unlike texts that share an id, or have none, all stay, and equal rows are copies.
    """
    key = spare_name(documents, "key")
    keyed = documents.withColumn(key, F.xxhash64("doc_id", "text"))
    kept = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group of every document; links need 85% of common runs of three words."""
    return near_duplicates(read_table(spark, base, "documents"), length=3, percent=85)
