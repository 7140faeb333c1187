"""Approximate and sampled summaries of the topics, in one pass each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.text import clean
from contrail.operators import sketches
from contrail.plans.common import raw_reviews, scored_reviews, tables
from contrail.schemas import NEGATIVE, SCORED_FIELDS, TEXT

QUANTILES = (0.25, 0.5, 0.75, 0.9)
SAMPLE_RATES = {"Negative": 0.2, "Neutral": 0.05, "Positive": 0.05}


def approx_distinct_texts_per_airline(spark: SparkSession, base: str) -> DataFrame:
    """Per airline: records and a Theta-sketch estimate of distinct cleaned texts."""
    raw = raw_reviews(tables(spark, base))
    return raw.groupBy("airline").agg(F.count(F.lit(1)).alias("records"),
                                      sketches.approx_distinct(clean(TEXT)).cast("long").alias("distinct_texts"))


def approx_polarity_quantiles_by_airline(spark: SparkSession, base: str) -> DataFrame:
    """Per airline: approximate quartiles and 90th percentile of polarity."""
    scored = scored_reviews(tables(spark, base))
    rows = scored.where(F.col("airline").isNotNull() & F.col("polarity").isNotNull() & ~F.isnan("polarity"))
    q = rows.groupBy("airline").agg(F.count(F.lit(1)).alias("n"),
                                    sketches.approx_quantiles("polarity", QUANTILES).alias("_q"))
    return q.select("airline", "n", *[F.col("_q")[i].alias(f"q{int(p * 100)}") for i, p in enumerate(QUANTILES)])


def approx_frequent_negative_cities(spark: SparkSession, base: str, support: float = 0.01) -> DataFrame:
    """Departure cities holding at least ``support`` of the negative reviews."""
    negative = scored_reviews(tables(spark, base)).where(F.col("sentiment_result") == F.lit(NEGATIVE))
    return sketches.frequent_items(negative.select("departure_city"), "departure_city", support)


def stratified_review_sample(spark: SparkSession, base: str, seed: int = 7) -> DataFrame:
    """A repeatable random sample of scored records with a fixed rate per label."""
    scored = scored_reviews(tables(spark, base))
    return sketches.stratified_sample(scored, "sentiment_result", SAMPLE_RATES, seed).select(*SCORED_FIELDS, "partition", "offset")
