"""What reviews say about single aspects, such as crew or food, clause by clause."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import literals as lit
from contrail.functions.text import WORD_PATTERN
from contrail.operators.scoring import score_join, tokens_polarity
from contrail.sources.tables import Lexicon, LexiconTables

CLAUSE_END = "[.,;:!?]"
ASPECTS = ("crew", "staff", "seat", "legroom", "food", "meal", "luggage", "boarding", "wifi", "flight")


def clauses(df: DataFrame, text: str, out: str = "clause") -> DataFrame:
    """One row for each part of ``text`` between punctuation marks, in lower case, as ``out``."""
    return df.select(*[c for c in df.columns if c != text], F.explode(F.split(F.lower(text), CLAUSE_END)).alias(out))


def aspect_mentions(df: DataFrame, text: str, aspects: Sequence[str], lex: Lexicon | LexiconTables) -> DataFrame:
    """One row per clause and aspect whose word it holds, with ``aspect`` and the clause's ``polarity``; ``text`` is dropped.

    Clauses that cannot mention an aspect are left out before they are split into words, which happens once.
    """
    parts = clauses(df, text)
    kept = [c for c in parts.columns if c != "clause"]
    parts = parts.where(F.col("clause").rlike("|".join(aspects)))
    words = parts.select(*parts.columns, F.inline(F.array(F.struct(F.regexp_extract_all("clause", F.lit(WORD_PATTERN), F.lit(0)).alias("_words")))))
    words = words.withColumn("_aspects", F.array_intersect("_words", F.expr(f"array({', '.join(lit.string(a) for a in aspects)})"))).where(F.size("_aspects") > 0)
    if isinstance(lex, LexiconTables):
        scored = score_join(words, lex.lexicon, lex.shifters, "clause")
    else:
        scored = words.withColumn("polarity", tokens_polarity("_words", lex))
    return scored.select(*kept, "polarity", F.explode("_aspects").alias("aspect"))
