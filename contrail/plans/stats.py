"""Reporting jobs: sentiment statistics, arrival and processing times, data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.text import clean
from contrail.functions.time import epoch_micros_utc, flight_ts, month_start, week_start
from contrail.operators import stats
from contrail.operators.filters import whole_number
from contrail.plans.common import raw_reviews, scored_reviews, tables, translated_reviews
from contrail.schemas import NOT_TRANSLATED, TEXT

HOUR_MICROS = 3_600_000_000.0


def sentiment_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Per airline: counts by label, untranslated count, negative share and mean scores."""
    return stats.breakdown(scored_reviews(tables(spark, base)), ["airline"])


def sentiment_breakdown_by_language(spark: SparkSession, base: str) -> DataFrame:
    """Per declared language: reviews, negatives, untranslated, negative share, mean polarity."""
    return stats.breakdown(scored_reviews(tables(spark, base)), ["language"],
                           ("reviews", "negative", "not_translated", "negative_share", "mean_polarity"))


def sentiment_trend_monthly(spark: SparkSession, base: str) -> DataFrame:
    """The sentiment measures per calendar month of the flight."""
    scored = scored_reviews(tables(spark, base)).withColumn("flight_ts", flight_ts("flight_date"))
    return stats.trend(scored, "month")


def sentiment_trend_weekly(spark: SparkSession, base: str) -> DataFrame:
    """The sentiment measures per airline and ISO week (Monday) of the flight."""
    scored = scored_reviews(tables(spark, base)).withColumn("flight_ts", flight_ts("flight_date"))
    return stats.trend(scored, "week", dims=["airline"])


def sentiment_by_city_and_day(spark: SparkSession, base: str) -> DataFrame:
    """The sentiment measures per departure city, per day of the flight, and per both."""
    scored = scored_reviews(tables(spark, base)).withColumn("day", F.to_date(flight_ts("flight_date")))
    return stats.grouped_breakdowns(
        scored, {"city": ["departure_city"], "day": ["day"], "city_day": ["departure_city", "day"]},
        ("reviews", "negative", "neutral", "positive", "not_translated", "negative_share", "mean_polarity"))


def airline_sentiment_shift_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Per airline, the weeks whose negative share moved significantly against the four calendar weeks before,
    to spot service incidents early."""
    scored = scored_reviews(tables(spark, base)).withColumn("week", week_start(flight_ts("flight_date")))
    return stats.negative_share_shift(scored.where(F.col("airline").isNotNull() & F.col("week").isNotNull()),
                                      "airline", "week")


def sentiment_rollup_airline_city(spark: SparkSession, base: str) -> DataFrame:
    """Review and negative counts per airline and city, with airline subtotals and a total."""
    return stats.rollup_counts(scored_reviews(tables(spark, base)), ["airline", "departure_city"])


def airline_negative_rank_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Airlines ranked within each flight month by negative share (ties share a rank)."""
    scored = scored_reviews(tables(spark, base))
    monthly = (scored.withColumn("month", month_start(flight_ts("flight_date")))
               .where(F.col("month").isNotNull() & F.col("airline").isNotNull()))
    ranked = stats.negative_share_rank(monthly, "month", "airline")
    return ranked.select("month", "airline", "reviews", "negative", "negative_share", "rank")


def top_negative_terms_per_airline(spark: SparkSession, base: str) -> DataFrame:
    """Per airline, the five negative lexicon words found in the most negative reviews."""
    t = tables(spark, base)
    negative = scored_reviews(t).where((F.col("sentiment_result") == "Negative") & F.col("airline").isNotNull())
    return stats.top_terms(negative, t.table("lexicon").where("polarity_milli < 0"), "airline", "text_translated", 5)


def untranslated_language_report(spark: SparkSession, base: str) -> DataFrame:
    """Per declared language of the translated topic: reviews and the share not translated."""
    translated = translated_reviews(tables(spark, base))
    out = translated.groupBy("language").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.coalesce(F.col("text_translated") == F.lit(NOT_TRANSLATED), F.lit(False))).alias("not_translated"))
    return out.withColumn("share", F.col("not_translated") / F.col("reviews"))


def review_arrival_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per airline, hours from flight to the raw record's arrival, and very late counts."""
    raw = raw_reviews(tables(spark, base), keep=("timestamp",))
    lag = ((F.unix_micros("timestamp") - epoch_micros_utc(flight_ts("flight_date"))) / F.lit(HOUR_MICROS))
    rows = raw.select("airline", lag.alias("lag")).where(F.col("lag").isNotNull() & F.col("airline").isNotNull())
    return rows.groupBy("airline").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("lag").alias("mean_lag_hours"), F.max("lag").alias("max_lag_hours"),
        F.count_if(F.col("lag") > 2160).alias("late_reviews"), F.count_if(F.col("lag") < 0).alias("early_reviews"))


def review_length_stats_by_language(spark: SparkSession, base: str) -> DataFrame:
    """Per declared language: raw text lengths in code points, NULL and very long texts."""
    raw = raw_reviews(tables(spark, base))
    n = F.length(TEXT)
    return raw.groupBy("language").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col(TEXT).isNull()).alias("null_texts"),
        F.avg(n).alias("mean_chars"), F.max(n).cast("int").alias("max_chars"),
        F.count_if(n > 5000).alias("long_texts"))


def canonical_airline_names(spark: SparkSession, base: str) -> DataFrame:
    """Airline spellings grouped by a canonical form (case, spacing, underscore)."""
    raw = raw_reviews(tables(spark, base)).where(F.col("airline").isNotNull() & (F.col("airline") != "nan"))
    canonical = F.lower(F.trim(F.regexp_replace(F.replace(F.col("airline"), F.lit("_"), F.lit(" ")),
                                                r"[ \t\n\x0B\f\r]+", " ")))
    per_name = raw.groupBy("airline").agg(F.count(F.lit(1)).alias("records")).withColumn("canonical", canonical)
    w = Window.partitionBy("canonical")
    return per_name.select("airline", "canonical", "records", F.count(F.lit(1)).over(w).alias("variants"))


def duplicate_review_texts(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned texts occurring in two or more raw records, with ids and airlines sharing them."""
    raw = raw_reviews(tables(spark, base)).withColumn("text", F.trim(clean(TEXT)))
    texts = raw.where(F.col("text").isNotNull() & (F.col("text") != ""))
    out = texts.groupBy("text").agg(F.count(F.lit(1)).alias("records"),
                                    F.count_distinct("col_index").alias("distinct_col_index"),
                                    F.count_distinct("airline").alias("distinct_airlines"))
    return out.where(F.col("records") >= 2)


def review_processing_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per col_index in both topics, seconds from the first translated to the first scored record."""
    t = tables(spark, base)
    first_t = (translated_reviews(t, keep=("timestamp",)).where(F.col("col_index").isNotNull())
               .groupBy("col_index").agg(F.min("timestamp").alias("first_translated")))
    first_s = (scored_reviews(t, keep=("timestamp",), typed=False).where(F.col("col_index").isNotNull())
               .groupBy("col_index").agg(F.min("timestamp").alias("first_scored")))
    both = first_t.join(first_s, "col_index")
    return both.withColumn("latency_seconds",
                           (F.unix_micros("first_scored") - F.unix_micros("first_translated")) / F.lit(1e6))


def unscored_review_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Translated col_index values with no scored record yet, with their record counts."""
    t = tables(spark, base)
    translated = translated_reviews(t).where(F.col("col_index").isNotNull())
    # Distinct first: partial aggregation collapses a hot col_index map-side, so the
    # anti join's right side holds one row per key.
    scored = scored_reviews(t, typed=False).where(F.col("col_index").isNotNull()).select("col_index").distinct()
    backlog = translated.join(scored, "col_index", "left_anti")
    return backlog.groupBy("col_index").agg(F.count(F.lit(1)).alias("records"))


def unpublished_export_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Numeric export col_index values no raw message carries yet, with their row counts."""
    t = tables(spark, base)
    export = (t.table("review_export").select(whole_number("col_index").alias("col_index"))
              .where(F.col("col_index").isNotNull()))
    published = (raw_reviews(t).select(whole_number("col_index").alias("col_index"))
                 .where(F.col("col_index").isNotNull()).distinct())
    missing = export.join(published, "col_index", "left_anti")
    return missing.groupBy("col_index").agg(F.count(F.lit(1)).alias("rows"))


def lexicon_coverage_by_airline(spark: SparkSession, base: str) -> DataFrame:
    """Per airline of the sentiment topic: English word tokens, how many the lexicon
    knows, and that share; a low share means 'Neutral' often stands for 'not scored'."""
    t = tables(spark, base)
    scored = scored_reviews(t).where(F.col("text_translated") != F.lit(NOT_TRANSLATED))
    return stats.term_coverage(scored, t.table("lexicon"), "airline", "text_translated").withColumnRenamed("covered", "lexicon_tokens")
