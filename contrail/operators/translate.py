"""Translation to English: routing, a translation memory and pluggable backends.

``translate`` sends each distinct (language, text) of a supported language to the backend
at most once, and not at all when the translation memory already holds it. A backend maps
a DataFrame of ``(language, language_code, text)`` to the same rows plus ``translation``,
NULL when it fails. English passes through; everything else ends as 'Not translated'.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import literals as lit
from contrail.functions.language import ENGLISH, route
from contrail.functions.text import TOKEN_PATTERN, tokens
from contrail.schemas import NOT_TRANSLATED
from contrail.sources.tables import MAX_LITERAL_ROWS, Glossary, LookupTooLarge, sized_broadcast

_SEP = "\u0001"


class GlossaryBackend:
    """Offline backend: replace each token that has a glossary row for its language.

    Tokens are words and clause punctuation of the (cleaned) text; unknown tokens are kept
    and all are joined with single spaces. With no glossary hit, or no token, the result is
    NULL. A glossary of checked small size is embedded in the plan (no shuffle); a larger
    one is joined after exploding the tokens.
    """

    def __init__(self, glossary: DataFrame, max_literal_rows: int = MAX_LITERAL_ROWS,
                 literal: Glossary | None = None):
        self.table = glossary
        self.literal: Glossary | None = literal
        if literal is None:
            try:
                self.literal = Glossary.from_table(glossary, max_literal_rows)
            except LookupTooLarge:
                self.literal = None

    def translate(self, pairs: DataFrame) -> DataFrame:
        if self.literal is not None:
            return self._translate_literal(pairs)
        return self._translate_join(pairs)

    def _translate_literal(self, pairs: DataFrame) -> DataFrame:
        entries = self.literal.entries
        if not entries:
            return pairs.withColumn("translation", F.lit(None).cast("string"))
        toks = pairs.withColumn("_toks", tokens("text", TOKEN_PATTERN))
        words = toks.withColumn("_hits", F.expr(f"transform(_toks, _t -> {glossary_target_sql(entries, '_t')})"))
        rendered = F.expr("IF(exists(_hits, _h -> _h IS NOT NULL), "
                          "array_join(zip_with(_hits, _toks, (_h, _t) -> coalesce(_h, _t)), ' '), NULL)")
        return words.withColumn("translation", rendered).drop("_toks", "_hits")

    def _translate_join(self, pairs: DataFrame) -> DataFrame:
        glossary = sized_broadcast(
            self.table.select("language", F.col("term").alias("_tok"), F.col("target").alias("_target"))
            .dropDuplicates(["language", "_tok"]), 1_000_000)
        keyed = pairs.withColumn("_pair", F.sha2(F.concat_ws(_SEP, "language", "text"), 256))
        exploded = keyed.select("_pair", "language", F.posexplode(tokens("text")).alias("_pos", "_tok"))
        words = (exploded.join(glossary, ["language", "_tok"], "left")
                 .groupBy("_pair")
                 .agg(F.array_sort(F.collect_list(F.struct("_pos", F.coalesce("_target", "_tok").alias("w")))).alias("_ws"),
                      F.max(F.col("_target").isNotNull()).alias("_hit")))
        rendered = words.select("_pair", F.when(F.col("_hit"), F.array_join(F.transform("_ws", lambda x: x["w"]), " ")).alias("translation"))
        return keyed.join(rendered, "_pair", "left").drop("_pair")


class PandasBackend:
    """Wrap a user's translation model: ``fn(pandas.DataFrame) -> pandas.Series``.

    The frame has columns language, language_code and text; the series holds one English
    text (or None) per row. Batches arrive through Arrow, ``batch_size`` rows at a time.
    """

    def __init__(self, fn: Callable[[pd.DataFrame], pd.Series], batch_size: int = 1000):
        self.fn = fn
        self.batch_size = batch_size

    def translate(self, pairs: DataFrame) -> DataFrame:
        fn, size = self.fn, self.batch_size
        schema = T.StructType(pairs.schema.fields + [T.StructField("translation", T.StringType())])

        def run(batches):
            for pdf in batches:
                for start in range(0, len(pdf), size):
                    part = pdf.iloc[start:start + size].copy()
                    part["translation"] = pd.Series(fn(part), index=part.index).astype(object)
                    yield part

        return pairs.mapInPandas(run, schema)


class FailingBackend:
    """A backend whose service is down: every translation is NULL."""

    def translate(self, pairs: DataFrame) -> DataFrame:
        return pairs.withColumn("translation", F.lit(None).cast("string"))


def resolve_translation(language, text, code, translation):
    """Final English text: English passes through, a supported language takes its
    translation, and anything else (or a failure) is 'Not translated'; never NULL."""
    return (F.when((language == F.lit(ENGLISH)) & text.isNotNull(), text)
            .when(code.isNotNull() & text.isNotNull() & translation.isNotNull(), translation)
            .otherwise(F.lit(NOT_TRANSLATED)))


def glossary_target_sql(entries: Mapping[tuple[str, str], str], token: str, language: str = "`language`") -> str:
    """SQL for the glossary target of ``token`` in the row's language, NULL without one.
    Entries are grouped by language, so a lookup scans one language's terms only."""
    by_language: dict[str, dict[str, str]] = {}
    for (lang, term), target in entries.items():
        by_language.setdefault(lang, {})[term] = target
    terms = {term for (_, term) in entries}
    return (f"IF({lit.member(token, terms)}, "
            f"try_element_at(try_element_at({lit.nested_string_map(by_language)}, {language}), {token}), NULL)")


def language_code(language: str, codes: Mapping[str, str]) -> Column:
    """The translator code of the language column (exact match), NULL when unsupported."""
    if not codes:
        return F.lit(None).cast("string")
    x = lit.ident(language)
    return F.expr(f"IF({lit.member(x, codes)}, try_element_at({lit.string_map(codes)}, {x}), NULL)")


def with_route(df: DataFrame, codes: Mapping[str, str], language_col: str = "language") -> DataFrame:
    """Add ``language_code`` (NULL when unsupported) and ``route``."""
    out = df.withColumn("language_code", language_code(language_col, codes))
    return out.withColumn("route", route(F.col(language_col), F.col("language_code")))


def translate(df: DataFrame, backend, codes: Mapping[str, str], memory: DataFrame | None = None,
              text_col: str = "text", language_col: str = "language",
              out_col: str = "text_translated") -> DataFrame:
    """Add ``out_col``: the English text of each row (see the module notes).

    The distinct (language, text) pairs that the memory lacks go to the backend once.
    Rows of these languages then join the memory and the fresh translations on the same keys,
    all others are passed by without a shuffle. The second
    join reuses the first one's partitioning; adaptive execution splits a key that holds
    a large share of the rows (a stock phrase) and broadcasts a side found to be small.
    """
    lang, text = F.col(language_col), F.col(text_col)
    routed = df.withColumn("_code", language_code(language_col, codes))
    # The code is a function of the language, so distinct rows are distinct (language,
    # text) pairs, grouped by a hash aggregate.
    pairs = (routed.where(F.col("_code").isNotNull() & text.isNotNull())
             .select(lang.alias("language"), F.col("_code").alias("language_code"), text.alias("text"))
             .distinct())
    if memory is not None:
        pairs = pairs.join(memory.select("language", "text"), ["language", "text"], "left_anti")
    fresh = backend.translate(pairs).select(F.col("language").alias("_fl"), F.col("text").alias("_ft"),
                                            F.col("translation").alias("_fresh"))
    needed = F.col("_code").isNotNull() & text.isNotNull()
    joined = routed.where(needed)
    found = F.col("_fresh")
    if memory is not None:
        memo = memory.select(F.col("language").alias("_ml"), F.col("text").alias("_mt"), F.col("translation").alias("_memo"))
        joined = joined.join(memo, (lang == F.col("_ml")) & (text == F.col("_mt")), "left")
        found = F.coalesce(F.col("_memo"), found)
    joined = joined.join(fresh, (lang == F.col("_fl")) & (text == F.col("_ft")), "left")
    out = joined.withColumn(out_col, resolve_translation(lang, text, F.col("_code"), found))
    others = routed.where(~needed).withColumn(
        out_col, resolve_translation(lang, text, F.col("_code"), F.lit(None).cast("string")))
    return out.drop("_code", "_ml", "_mt", "_memo", "_fl", "_ft", "_fresh").unionByName(others.drop("_code"))


def merge_translation_memory(memory: DataFrame, fresh: DataFrame) -> DataFrame:
    """The memory plus fresh (language, text, translation) entries for keys it lacks;
    an existing entry is never replaced, so merging the same entries again changes nothing."""
    fresh = fresh.select("language", "text", "translation").dropDuplicates(["language", "text"])
    return memory.select("language", "text", "translation").unionByName(
        fresh.join(memory.select("language", "text"), ["language", "text"], "left_anti"))
