"""Lookup jobs over scored reviews: filters, the negative-review lookup, JSON records,
previews and index ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.wire import result_record
from contrail.operators import filters
from contrail.operators.sketches import lower_median
from contrail.plans.common import scored_reviews, tables
from contrail.schemas import RAW_FIELDS, SCORED_FIELDS


def airline_like_filter(spark: SparkSession, base: str, pattern: str = "Corvid_Air") -> DataFrame:
    """Scored records whose airline matches a LIKE pattern with live wildcards."""
    return filters.by_airline(scored_reviews(tables(spark, base)), pattern).select(*SCORED_FIELDS, "partition", "offset")


def flight_date_prefix_filter(spark: SparkSession, base: str, prefix: str = "2024-03") -> DataFrame:
    """Scored records whose flight_date text starts with a literal prefix."""
    return filters.by_flight_date(scored_reviews(tables(spark, base)), prefix).select(*SCORED_FIELDS, "partition", "offset")


def negative_reviews_filter(spark: SparkSession, base: str) -> DataFrame:
    """Scored records labelled negative."""
    return filters.negatives(scored_reviews(tables(spark, base))).select(*SCORED_FIELDS, "partition", "offset")


def lookup_negative_reviews(spark: SparkSession, base: str, airline: str | None = "Nimbus Airways",
                            flight_date: str | None = "2024-01", only_negative: bool = True) -> DataFrame:
    """All ten fields of the scored reviews for an airline pattern and a date prefix."""
    scored = scored_reviews(tables(spark, base), keep=())
    return filters.find_reviews(scored, airline, flight_date, only_negative).select(*SCORED_FIELDS)


def lookup_reviews_json(spark: SparkSession, base: str, airline: str | None = "Nimbus Airways%",
                        flight_date: str | None = "2024") -> DataFrame:
    """The lookup's rows as JSON records with sorted keys and explicit nulls."""
    rows = lookup_negative_reviews(spark, base, airline, flight_date)
    return rows.select(result_record(SCORED_FIELDS).alias("record"))


def preview_stage_rows(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The first ten scored records by col_index, partition and offset."""
    return filters.preview(scored_reviews(tables(spark, base)), n).select(*SCORED_FIELDS, "partition", "offset")


def index_range_filter(spark: SparkSession, base: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Export rows whose numeric col_index is in [first, last]; by default the 1,000
    numbers starting at the lower median numeric col_index."""
    export = tables(spark, base).table("review_export")
    if first is None:
        first = lower_median(export.select(filters.whole_number("col_index").alias("n")), "n")
        last = first + 999 if first is not None else None
    if first is None:
        return export.select(*RAW_FIELDS).where(F.lit(False))
    return filters.index_range(export, first, last if last is not None else first + 999).select(*RAW_FIELDS)
