"""Shared inputs of the named jobs: decoded topics and the lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.decode import decode
from contrail.operators.stages import sentiment_reviews, transform_reviews
from contrail.operators.translate import GlossaryBackend
from contrail.schemas import LABELS, NOT_TRANSLATED
from contrail.sources.tables import ReviewTables
from contrail.sources.topics import FileTopic


def tables(spark: SparkSession, base: str) -> ReviewTables:
    return ReviewTables(spark, base)


def topic(t: ReviewTables, name: str) -> FileTopic:
    return FileTopic(t.path(name))


def raw_reviews(t: ReviewTables, keep=("partition", "offset")) -> DataFrame:
    """Every raw record decoded into the six fields (unreadable ones all NULL)."""
    return decode(topic(t, "review_messages").read(t.spark), "raw", keep=keep)


def translated_reviews(t: ReviewTables, keep=("partition", "offset")) -> DataFrame:
    return decode(topic(t, "translated_messages").read(t.spark), "transformed", keep=keep)


def scored_reviews(t: ReviewTables, keep=("partition", "offset"), typed: bool = True) -> DataFrame:
    """Every scored record decoded, scores as doubles."""
    return decode(topic(t, "scored_messages").read(t.spark), "scored", keep=keep, typed_scores=typed)


def usable_labels(scored: DataFrame) -> DataFrame:
    """Scored records with an English text and one of the three labels, to learn from."""
    return scored.where(F.col("text_translated").isNotNull() & (F.col("text_translated") != F.lit(NOT_TRANSLATED))
                        & F.col("sentiment_result").isin(list(LABELS)))


def glossary_backend(t: ReviewTables) -> GlossaryBackend:
    from contrail.sources.tables import LookupTooLarge
    try:
        literal = t.glossary()
    except LookupTooLarge:
        return GlossaryBackend(t.table("glossary"), max_literal_rows=0)
    return GlossaryBackend(t.table("glossary"), literal=literal)


def transform_raw(t: ReviewTables, raw: DataFrame) -> DataFrame:
    return transform_reviews(raw, glossary_backend(t), t.language_codes(), t.translation_memory())


def score_raw(t: ReviewTables, raw: DataFrame) -> DataFrame:
    return sentiment_reviews(transform_raw(t, raw), t.lexicon())
