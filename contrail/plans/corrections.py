"""Jobs that process reviews again and publish what changes. Each can be repeated: what is published is not found again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.language import ENGLISH
from contrail.functions.text import clean
from contrail.functions.wire import encode_message, wire_columns
from contrail.operators.corrections import RECORD, edited_reviews, missing_reviews, newest_where, recovered_translations, relabelled
from contrail.operators.decode import decode
from contrail.operators.language_id import language_mismatches
from contrail.operators.stages import sentiment_reviews, transform_reviews
from contrail.plans.common import glossary_backend, tables, topic
from contrail.schemas import RAW_FIELDS, SCORED_FIELDS, TEXT, TRANSFORMED_FIELDS
from contrail.session import run_dir, saved
from contrail.sources.outbox import Outbox
from contrail.sources.tables import Lexicon, LexiconTables, ReviewTables
from contrail.sources.topics import FileTopic
from contrail.streaming.search import ReviewIndex


def continued(t: ReviewTables, source: str, name: str, run: str) -> FileTopic:
    """A topic that continues a dump, with what this run writes below ``run``."""
    return FileTopic(f"{run}/{name}", name, earlier=topic(t, source))


def scored_messages(scored: DataFrame) -> DataFrame:
    """Messages for the sentiment topic that are newer than the records they correct."""
    kept = [c for c in RECORD if c in scored.columns and c != "offset"]
    rows = scored.select(*kept, *wire_columns("scored")).select(*kept, encode_message(SCORED_FIELDS).alias("value"))
    return rows.withColumn("timestamp", F.greatest("timestamp", F.current_timestamp())) if "timestamp" in kept else rows


def run_retry(spark: SparkSession, outbox: Outbox, backend, codes, memory: DataFrame | None, lex: Lexicon | LexiconTables) -> DataFrame:
    """Translate again what failed, and publish what succeeds to the topics ``translated`` and ``scored`` of ``outbox`` in one step.

    A run that was stopped in between is finished first, so its reviews are neither lost nor published twice.
    """
    outbox.deliver(spark)
    records = decode(outbox.topics["translated"].read(spark), "transformed", keep=RECORD)
    found = saved(recovered_translations(records, backend, codes, memory, lex), "retried")
    newer = F.greatest("timestamp", F.current_timestamp()).alias("timestamp")
    outbox.publish(spark, {"translated": found.select("partition", newer, encode_message(TRANSFORMED_FIELDS).alias("value")),
                           "scored": scored_messages(found)})
    return found.select(*SCORED_FIELDS)


def retry_failed_translations(spark: SparkSession, base: str) -> DataFrame:
    """Reviews of a supported language that ended as not translated and now have a translation, scored and published."""
    t = tables(spark, base)
    run = run_dir(spark, "retries")
    outbox = Outbox(f"{run}/outbox", {"translated": continued(t, "translated_messages", "reviews-translated", run),
                                      "scored": continued(t, "scored_messages", "reviews-sentiment", run)})
    return run_retry(spark, outbox, glossary_backend(t), t.language_codes(), t.translation_memory(), t.lexicon())


def run_rescore(spark: SparkSession, scored: FileTopic, lex: Lexicon | LexiconTables, only: DataFrame | None = None) -> DataFrame:
    """Publish a corrected record for every stored review whose label changes under ``lex``, and return the changes.
    With ``only``, a table of ``col_index``, other reviews are neither shuffled nor scored."""
    records = decode(scored.read(spark), "scored", keep=RECORD, typed_scores=True)
    if only is not None:
        records = records.join(only.select("col_index").distinct(), "col_index", "left_semi")
    found = saved(relabelled(records, lex), "rescored")
    scored.write(scored_messages(found))
    return found.select("col_index", "old_label", F.col("sentiment_result").alias("new_label"), "polarity", "subjectivity")


def run_lexicon_change(spark: SparkSession, scored: FileTopic, index: ReviewIndex, before: Lexicon, after: Lexicon) -> DataFrame:
    """Correct the labels that a change of the lexicon alters. The word index, which has to be up to date, names the reviews
    that hold a changed word. If all labels followed ``before``, the result is that of scoring every review again."""
    touched = index.entries_of(spark, before.changed_terms(after)).select(F.col("id").alias("col_index"))
    return run_rescore(spark, scored, after, touched)


def rescore_stored_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Reviews whose label differs from what the present lexicon says, corrected in the sentiment topic."""
    t = tables(spark, base)
    return run_rescore(spark, continued(t, "scored_messages", "reviews-sentiment", run_dir(spark, "rescored")), t.lexicon())


def run_backfill(spark: SparkSession, outbox: Outbox, reviews: DataFrame, backend, codes, memory: DataFrame | None, lex: Lexicon | LexiconTables) -> DataFrame:
    """Publish the ``reviews`` that the topic ``raw`` of ``outbox`` lacks, and their scores to ``scored``, in one step."""
    outbox.deliver(spark)
    raw = saved(missing_reviews(reviews, decode(outbox.topics["raw"].read(spark), "raw", keep=())), "backfill")
    found = saved(sentiment_reviews(transform_reviews(raw, backend, codes, memory), lex), "backfill")
    outbox.publish(spark, {"raw": raw.select(encode_message(RAW_FIELDS).alias("value")), "scored": scored_messages(found)})
    return found.select(*SCORED_FIELDS)


def backfill_unpublished_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Reviews of the export that never reached the raw topic, published there and taken all the way to scored records."""
    t = tables(spark, base)
    run = run_dir(spark, "backfill")
    outbox = Outbox(f"{run}/outbox", {"raw": continued(t, "review_messages", "reviews-raw", run),
                                      "scored": continued(t, "scored_messages", "reviews-sentiment", run)})
    return run_backfill(spark, outbox, t.table("review_export"), glossary_backend(t), t.language_codes(), t.translation_memory(), t.lexicon())


def run_publish_edits(spark: SparkSession, raw: FileTopic, reviews: DataFrame) -> DataFrame:
    """Publish the ``reviews`` whose content differs from all that the topic holds under their number, and return them."""
    edited = saved(edited_reviews(reviews, decode(raw.read(spark), "raw", keep=())), "edited")
    raw.write(edited.select(encode_message(RAW_FIELDS).alias("value")))
    return edited


def publish_edited_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Reviews of the export that were edited since they were published, published again."""
    t = tables(spark, base)
    return run_publish_edits(spark, continued(t, "review_messages", "reviews-raw", run_dir(spark, "edited")), t.table("review_export"))


def run_import(spark: SparkSession, partner: FileTopic, scored: FileTopic, t: ReviewTables) -> DataFrame:
    """Score the partner's reviews that the topic ``scored`` lacks, each once and in the language that it is written in, and publish them."""
    known = decode(scored.read(spark), "scored", keep=()).where("col_index IS NOT NULL").select("col_index").distinct()
    reviews = newest_where(decode(partner.read(spark), "raw", keep=RECORD), F.col("col_index").isNotNull()).join(known, "col_index", "left_anti")
    texts = (reviews.where(F.col("language").isin(ENGLISH, *sorted(t.language_codes())))
             .select("partition", "offset", "language", F.inline(F.array(F.struct(clean(TEXT).alias("text"))))))
    written = language_mismatches(texts, "text", "language", t.stop_words()).select("partition", "offset", "written_language")
    raw = (reviews.join(written, ["partition", "offset"], "left").withColumn("language", F.coalesce("written_language", "language"))
           .select(*RAW_FIELDS))
    found = saved(sentiment_reviews(transform_reviews(raw, glossary_backend(t), t.language_codes(), t.translation_memory()), t.lexicon()), "imported")
    scored.write(scored_messages(found))
    return found.select(*SCORED_FIELDS)


def import_partner_reviews(spark: SparkSession, base: str) -> DataFrame:
    """The partner's reviews with wrongly declared languages corrected, translated, scored and published once each."""
    t = tables(spark, base)
    return run_import(spark, topic(t, "partner_messages"), continued(t, "scored_messages", "reviews-sentiment", run_dir(spark, "imported")), t)
