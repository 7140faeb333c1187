"""Scoring jobs: polarity, subjectivity, labels, and raw reviews taken to scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.sentiment import label
from contrail.operators.aspects import ASPECTS, aspect_mentions
from contrail.operators.scoring import score
from contrail.plans.common import raw_reviews, score_raw, scored_reviews, tables, translated_reviews
from contrail.schemas import SCORED_FIELDS


def review_polarity(spark: SparkSession, base: str) -> DataFrame:
    """Polarity of each translated record's English text against the lexicon and shifters."""
    t = tables(spark, base)
    return score(translated_reviews(t), t.lexicon()).select("partition", "offset", "polarity")


def review_subjectivity(spark: SparkSession, base: str) -> DataFrame:
    """Subjectivity of each translated record's English text against the lexicon and shifters."""
    t = tables(spark, base)
    return score(translated_reviews(t), t.lexicon()).select("partition", "offset", "subjectivity")


def sentiment_label(spark: SparkSession, base: str) -> DataFrame:
    """The label each scored record's polarity implies (sign of the score)."""
    scored = scored_reviews(tables(spark, base))
    return scored.select("partition", "offset", "polarity", label("polarity").alias("label"))


def score_raw_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Every raw record taken to its scored ten-field form in one batch job."""
    t = tables(spark, base)
    return score_raw(t, raw_reviews(t)).select(*SCORED_FIELDS, "partition", "offset")


def external_label_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Outside scorer's label against ours on the same English text, as a count matrix."""
    t = tables(spark, base)
    ours = score(scored_reviews(t).drop("polarity", "subjectivity"), t.lexicon())
    return (ours.select(F.col("sentiment_result").alias("theirs"), label("polarity").alias("ours"))
            .groupBy("theirs", "ours").agg(F.count(F.lit(1)).alias("records")))


def airline_aspect_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Per airline and aspect: clauses that mention it, how many are negative or positive, and the negative share."""
    t = tables(spark, base)
    found = aspect_mentions(scored_reviews(t).select("airline", "text_translated"), "text_translated", ASPECTS, t.lexicon())
    counts = found.groupBy("airline", "aspect").agg(F.count("*").alias("mentions"), F.count_if(F.col("polarity") < 0).alias("negative"),
                                                    F.count_if(F.col("polarity") > 0).alias("positive"))
    return counts.withColumn("negative_share", F.col("negative") / F.col("mentions"))
