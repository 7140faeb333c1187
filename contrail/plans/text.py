"""Jobs that apply one text-cleaning step (or all of them) to every raw review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.functions import text
from contrail.plans.common import raw_reviews, tables
from contrail.schemas import TEXT


def _apply(spark: SparkSession, base: str, step) -> DataFrame:
    raw = raw_reviews(tables(spark, base))
    return raw.select("partition", "offset", step(TEXT).alias("result"))


def clean_review_text(spark: SparkSession, base: str) -> DataFrame:
    """Every raw review's text through the full cleaning chain, in order."""
    return _apply(spark, base, text.clean)


def collapse_whitespace(spark: SparkSession, base: str) -> DataFrame:
    """Every raw review's text with each white-space run (line breaks included) as one space."""
    return _apply(spark, base, text.collapse_whitespace)


def strip_wiki_links(spark: SparkSession, base: str) -> DataFrame:
    """Every raw review's text with wiki-style [[...]] spans deleted, label included."""
    return _apply(spark, base, text.strip_wiki_links)


def lowercase_review_text(spark: SparkSession, base: str) -> DataFrame:
    """Every raw review's text in Unicode lower case."""
    return _apply(spark, base, text.lowercase)


def strip_urls(spark: SparkSession, base: str) -> DataFrame:
    """Every raw review's text with lower-case http:// and https:// links deleted."""
    return _apply(spark, base, text.strip_urls)


def strip_doubled_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Every raw review's text with each pair of adjacent double quotes deleted."""
    return _apply(spark, base, text.strip_doubled_quotes)
