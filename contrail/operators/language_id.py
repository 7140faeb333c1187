"""Whether a text is in the language it is declared to be in, by its letters' script and by common words."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions import literals as lit

# Languages that are not written in Latin letters, with the names of their scripts.
SCRIPTS = {
    "arabic": ("Arabic",),
    "chinese": ("Han",),
    "greek": ("Greek",),
    "indian": ("Devanagari",),
    "japanese": ("Han", "Hiragana", "Katakana"),
}
LATIN = ("Latin",)
WORD = r"[\p{L}\p{M}\p{N}]+"
BY_SCRIPT, BY_WORDS = "script", "words"
CLEAR_LEAD = 2


def letters(text: str, scripts: tuple[str, ...] = (), other: bool = False) -> Column:
    """Number of letters in ``text``: all, those of some scripts, or those of all ``other`` ones. Letters that many
    scripts share belong to none."""
    named = "".join(rf"\p{{Is{script}}}" for script in scripts)
    kind = rf"&&[^{named}\p{{IsCommon}}]" if other else f"&&[{named}]" if scripts else ""
    return F.regexp_count(text, F.lit(rf"[\p{{L}}{kind}]"))


def stop_word_hits(df: DataFrame, text: str, stop_words: Mapping[str, frozenset[str]], out: str) -> DataFrame:
    """Add ``out``: a struct with the number of words in ``text`` that are stop words of each language, each occurrence counted."""
    known = sorted(set().union(*stop_words.values())) if stop_words else []
    found = df.select("*", F.inline(F.array(F.struct(
        F.expr(f"filter(regexp_extract_all({lit.ident(text)}, {lit.string(WORD)}, 0), _w -> {lit.member('_w', known)})").alias("_words")))))
    hits = [F.expr(f"size(filter(_words, _w -> {lit.member('_w', words)}))").alias(language) for language, words in sorted(stop_words.items())]
    return found.select(*df.columns, F.inline(F.array(F.struct(F.struct(*hits).alias(out)))))


def most_hits(hits: str, languages: list[str]) -> tuple[Column, Column]:
    """The language with most hits, the first in alphabetical order of several, and its number of hits."""
    counts = [F.col(hits)[language] for language in sorted(languages)]
    most = reduce(F.greatest, counts) if len(counts) > 1 else counts[0]
    return F.coalesce(*(F.when(n == most, language) for language, n in zip(sorted(languages), counts, strict=True))), most


def language_mismatches(df: DataFrame, text: str, language: str, stop_words: Mapping[str, frozenset[str]]) -> DataFrame:
    """The rows of ``df`` whose ``text`` is not in the declared ``language``, with ``reason``, ``likely_language`` and ``written_language``.

    The reason is ``script`` if more than half of the letters are of scripts foreign to the language. Texts in Latin letters are
    told apart by their words: another language must have two stop words more than the declared one, and the likely one has most.
    ``written_language`` is the best guess in either case, and the declared language where there is none. The text is expected
    in lower case. Null texts, and ``nan``, are in no language and never differ.
    """
    declared, latin = F.col(language), ~F.col(language).isin(*SCRIPTS)
    foreign = F.coalesce(*(F.when(declared == name, letters(text, scripts, other=True)) for name, scripts in SCRIPTS.items()), letters(text, LATIN, other=True))
    judged = df.where(F.col(text).isNotNull() & (F.col(text) != "nan") & declared.isNotNull()).withColumn("_foreign", 2 * foreign > letters(text))
    hits = stop_word_hits(judged.where(latin | F.col("_foreign")), text, stop_words, "_hits")
    likely, most = most_hits("_hits", list(stop_words))
    own = F.coalesce(*(F.when(declared == name, F.col("_hits")[name]) for name in sorted(stop_words)), F.lit(0))
    reason = F.when(F.col("_foreign"), BY_SCRIPT).when(most - own >= CLEAR_LEAD, BY_WORDS)
    def mostly(*scripts: str) -> Column:
        return 2 * letters(text, scripts) > letters(text)

    east_asian = F.when(letters(text, ("Hiragana", "Katakana")) == 0, "chinese").otherwise("japanese")
    by_script = (F.when(mostly("Greek"), "greek").when(mostly("Arabic"), "arabic").when(mostly("Devanagari"), "indian")
                 .when(mostly("Han", "Hiragana", "Katakana"), east_asian).when(mostly(*LATIN) & (most > 0), likely).otherwise(declared))
    return (hits.withColumn("reason", reason).where("reason IS NOT NULL")
            .withColumn("likely_language", F.when(F.col("reason") == BY_WORDS, likely))
            .withColumn("written_language", F.when(F.col("reason") == BY_WORDS, likely).otherwise(by_script)).drop("_foreign", "_hits"))
