"""Reviews to process again: failed translations, labels of an older lexicon, rows that a topic lacks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.sentiment import label
from contrail.operators.filters import whole_number
from contrail.operators.scoring import score
from contrail.operators.stages import sentiment_reviews
from contrail.operators.translate import language_code, translate
from contrail.schemas import NOT_TRANSLATED, RAW_FIELDS, SCORED_FIELDS, TEXT
from contrail.sources.tables import Lexicon, LexiconTables

RECORD = ("timestamp", "partition", "offset")


def newest_where(records: DataFrame, condition: Column, key: str = "col_index") -> DataFrame:
    """The newest record of each ``key`` by (timestamp, partition, offset), if it meets ``condition``.

    Only keys and record ids of all rows are shuffled; texts move for the rows that meet the condition alone.
    """
    newest = (records.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*RECORD)).alias("_newest"))
              .select(F.col(key).alias("_key"), *[F.col(f"_newest.{c}").alias(f"_{c}") for c in RECORD]))
    same = F.col(key) == F.col("_key")
    for c in RECORD:
        same = same & (F.col(c) == F.col(f"_{c}"))
    return records.where(condition).join(newest, same, "left_semi")


def _numbered(reviews: DataFrame) -> DataFrame:
    """Raw reviews that have a whole number, as ``_number``, and a digest of their other cells, where null and ``nan`` are equal."""
    cells = F.concat_ws("\x01", *(F.coalesce(c, F.lit("nan")) for c in RAW_FIELDS if c != "col_index"))
    rows = reviews.select(*RAW_FIELDS, whole_number("col_index").alias("_number"), F.sha2(cells, 256).alias("_cells"))
    return rows.where("_number IS NOT NULL")


def missing_reviews(reviews: DataFrame, raw: DataFrame) -> DataFrame:
    """The different rows of ``reviews`` whose number no review of ``raw`` has."""
    return _numbered(reviews).join(_numbered(raw).select("_number").distinct(), "_number", "left_anti").select(*RAW_FIELDS).distinct()


def edited_reviews(reviews: DataFrame, raw: DataFrame) -> DataFrame:
    """The different rows of ``reviews`` whose number is in ``raw``, but never with the same other cells."""
    known = _numbered(raw).select("_number", "_cells").distinct()
    changed = _numbered(reviews).join(known, ["_number", "_cells"], "left_anti")
    return changed.join(known.select("_number").distinct(), "_number", "left_semi").select(*RAW_FIELDS).distinct()


def recovered_translations(translated: DataFrame, backend, codes: Mapping[str, str], memory: DataFrame | None,
                           lex: Lexicon | LexiconTables) -> DataFrame:
    """Scored reviews whose translation had failed and now succeeds.

    ``translated`` holds decoded records of the translated topic with their record ids. A review counts by its newest
    record; its text is clean already and used as it is. Reviews that fail again are left out.
    """
    failed = ((F.col("text_translated") == NOT_TRANSLATED) & language_code("language", codes).isNotNull() & F.col(TEXT).isNotNull())
    again = translate(newest_where(translated, failed), backend, codes, memory, text_col=TEXT)
    return sentiment_reviews(again.where(F.col("text_translated") != NOT_TRANSLATED), lex)


def relabelled(scored: DataFrame, lex: Lexicon | LexiconTables) -> DataFrame:
    """Scored reviews whose label differs under ``lex``, with new scores and label, and the old label as ``old_label``.

    A review counts by its newest record. Reviews without a translation text are left out; a missing label differs from any.
    """
    newest = newest_where(scored, F.col("text_translated").isNotNull()).withColumnRenamed("sentiment_result", "old_label")
    again = score(newest, lex).withColumn("sentiment_result", label("polarity"))
    return again.where(~F.col("sentiment_result").eqNullSafe(F.col("old_label"))).select(*RECORD, "old_label", *SCORED_FIELDS)
