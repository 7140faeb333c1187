"""Tracing copies: clusters of raw records linked by shared ids or texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.text import clean
from contrail.operators.links import connected_components, near_duplicate_groups
from contrail.plans.common import raw_reviews, tables
from contrail.schemas import TEXT

LONG_TEXT = 40


def review_copy_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Clusters of raw records sharing a col_index or a cleaned text of 40+ characters;
    each record names the cluster member with the smallest (partition, offset)."""
    raw = raw_reviews(tables(spark, base)).withColumn("text", F.trim(clean(TEXT)))
    node = F.struct("partition", "offset")
    by_id = raw.where(F.col("col_index").isNotNull()).select(node.alias("node"), F.concat(F.lit("i:"), "col_index").alias("key"))
    by_text = (raw.where(F.length("text") >= LONG_TEXT)
               .select(node.alias("node"), F.concat(F.lit("t:"), F.sha2("text", 256)).alias("key")))
    labels = connected_components(by_id.unionByName(by_text))
    nodes = raw.select(node.alias("node"))
    out = nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
    return out.select(F.col("node.partition").alias("partition"), F.col("node.offset").alias("offset"),
                      F.col("label.partition").alias("cluster_partition"), F.col("label.offset").alias("cluster_offset"))


def near_duplicate_reviews(spark: SparkSession, base: str, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """Groups of raw records whose cleaned texts are near copies (80% of their runs of
    five words in common), linked transitively. One row per record in a group of two or
    more, with the group's smallest (partition, offset), its size and the cleaned text."""
    raw = raw_reviews(tables(spark, base)).withColumn("text", F.trim(clean(TEXT)))
    out = near_duplicate_groups(raw, "text", F.struct("partition", "offset"), shingle=shingle, similarity=similarity)
    return out.select(F.col("node.partition").alias("partition"), F.col("node.offset").alias("offset"),
                      F.col("label.partition").alias("group_partition"), F.col("label.offset").alias("group_offset"),
                      "group_size", "text")
