"""The review stages as DataFrame functions: raw -> transformed -> scored.

The same functions run in one batch job, inside streaming micro-batches, or as separate
jobs joined by topics.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from contrail.functions.text import clean
from contrail.operators.scoring import score_and_label
from contrail.operators.translate import translate
from contrail.schemas import RAW_FIELDS, SCORED_FIELDS, TEXT, TRANSFORMED_FIELDS
from contrail.sources.tables import Lexicon


def transform_reviews(raw: DataFrame, backend, codes: Mapping[str, str], memory: DataFrame | None = None) -> DataFrame:
    """Clean the review text in place and add ``text_translated``; other columns pass."""
    extra = [c for c in raw.columns if c not in RAW_FIELDS]
    cleaned = raw.withColumn(TEXT, clean(TEXT))
    out = translate(cleaned, backend, codes, memory, text_col=TEXT, language_col="language")
    return out.select(*extra, *TRANSFORMED_FIELDS)


def sentiment_reviews(transformed: DataFrame, lex: Lexicon) -> DataFrame:
    """Score ``text_translated`` and label it; other columns pass."""
    extra = [c for c in transformed.columns if c not in SCORED_FIELDS]
    out = score_and_label(transformed, lex, "text_translated")
    return out.select(*extra, *SCORED_FIELDS)


def as_scored_wire(scored: DataFrame) -> DataFrame:
    """Ten-field rows with scores as decimal text, ready to encode."""
    from contrail.functions.wire import wire_columns
    return scored.select(*wire_columns("scored"))

