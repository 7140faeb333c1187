"""Lookup tables: lexicon, shifters, glossary, translation memory and language codes.

The lexicon, shifters, glossary and language codes are small, fixed-size tables. Scoring
and glossary translation embed them as literals (no shuffle, streams supported), but only
after checking their size: past ``MAX_LITERAL_ROWS`` the callers fall back to joins. The
translation memory grows with the reviews and is only ever joined.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_LITERAL_ROWS = 20_000


class LookupTooLarge(ValueError):
    """A lookup table has more rows than may be embedded in a plan."""


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One Parquet table of a folder, ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def bounded_collect(df: DataFrame, max_rows: int, what: str, key: tuple[str, ...] | None = None) -> list:
    """Collect at most ``max_rows`` rows, raising ``LookupTooLarge`` beyond that. With
    ``key``, repeated rows of a key (copies in the table) are kept once."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise LookupTooLarge(f"{what} has more than {max_rows} rows")
    if key is None:
        return rows
    seen: dict = {}
    for r in rows:
        seen.setdefault(tuple(r[k] for k in key), r)
    return list(seen.values())


def fits_broadcast(df: DataFrame, max_rows: int = MAX_LITERAL_ROWS) -> bool:
    """True when the table has at most ``max_rows`` rows (checked with a bounded scan)."""
    return df.limit(max_rows + 1).count() <= max_rows


def sized_broadcast(df: DataFrame, max_rows: int = MAX_LITERAL_ROWS) -> DataFrame:
    """The table with a broadcast hint when its size is checked to be small, else as is
    (the planner then shuffles both sides)."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


@dataclass(frozen=True)
class Lexicon:
    """Sentiment words and valence shifters, small enough to embed in a plan."""

    terms: dict[str, tuple[int, int]]  # term -> (polarity_milli, subjectivity_milli)
    negators: frozenset[str] = field(default_factory=frozenset)
    intensifiers: dict[str, int] = field(default_factory=dict)  # term -> percent

    @classmethod
    def from_tables(cls, lexicon: DataFrame, shifters: DataFrame | None = None,
                    max_rows: int = MAX_LITERAL_ROWS) -> Lexicon:
        rows = bounded_collect(
            lexicon.where(F.col("term").isNotNull())
            .select("term", "polarity_milli", "subjectivity_milli"),
            max_rows, "lexicon", ("term",))
        terms = {r.term: (int(r.polarity_milli), int(r.subjectivity_milli)) for r in rows}
        negators: set[str] = set()
        intensifiers: dict[str, int] = {}
        if shifters is not None:
            for r in bounded_collect(
                    shifters.where(F.col("term").isNotNull()).select("term", "kind", "percent"),
                    max_rows, "shifters", ("term",)):
                if r.kind == "negator":
                    negators.add(r.term)
                elif r.kind == "intensifier" and r.percent is not None:
                    intensifiers[r.term] = int(r.percent)
        return cls(terms, frozenset(negators), intensifiers)

    def changed_terms(self, other: Lexicon) -> set[str]:
        """Words that the two treat differently. A text without any of them has the same score under both."""
        def meaning(lex: Lexicon, term: str) -> tuple:
            return lex.terms.get(term), term in lex.negators, lex.intensifiers.get(term)
        known = {*self.terms, *self.negators, *self.intensifiers, *other.terms, *other.negators, *other.intensifiers}
        return {term for term in known if meaning(self, term) != meaning(other, term)}


@dataclass(frozen=True)
class LexiconTables:
    """Sentiment words and valence shifters as tables, for a lexicon too large to embed."""

    lexicon: DataFrame
    shifters: DataFrame | None = None


@dataclass(frozen=True)
class Glossary:
    """Word-for-word translations keyed by (language, term), small enough to embed."""

    entries: dict[tuple[str, str], str]

    @classmethod
    def from_table(cls, glossary: DataFrame, max_rows: int = MAX_LITERAL_ROWS) -> Glossary:
        rows = bounded_collect(
            glossary.where(F.col("language").isNotNull() & F.col("term").isNotNull()
                           & F.col("target").isNotNull())
            .select("language", "term", "target"),
            max_rows, "glossary", ("language", "term"))
        return cls({(r.language, r.term): r.target for r in rows})


def language_codes_map(codes: DataFrame, max_rows: int = MAX_LITERAL_ROWS) -> dict[str, str]:
    """Language name -> translator code, from a (language, code) table of checked size."""
    rows = bounded_collect(codes.where(F.col("language").isNotNull() & F.col("code").isNotNull())
                           .select("language", "code"), max_rows, "language codes", ("language",))
    return {r.language: r.code for r in rows}


def memory_table(memory: DataFrame) -> DataFrame:
    """(language, text, translation) with one row per (language, text); repeated entries
    of a key are copies, so exact duplicates are dropped."""
    return (memory.where(F.col("language").isNotNull() & F.col("text").isNotNull()
                         & F.col("translation").isNotNull())
            .select("language", "text", "translation").distinct())


# Small lookups already collected in this process, keyed by session, table files and their
# modification times, so a job does not re-collect them and a changed table is re-read.
_LOOKUPS: dict = {}


@dataclass
class ReviewTables:
    """The tables of one folder, read lazily by name."""

    spark: SparkSession
    base: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}.parquet"

    def _lookup(self, names: tuple[str, ...], build):
        from contrail.sources.fs import modification_time
        key = (id(self.spark), self.base, names, tuple(modification_time(self.spark, self.path(n)) for n in names))
        if key not in _LOOKUPS:
            _LOOKUPS[key] = build()
        return _LOOKUPS[key]

    def lexicon(self) -> Lexicon | LexiconTables:
        """The lexicon to embed, or its tables when they are too large for that."""
        def build():
            try:
                return Lexicon.from_tables(self.table("lexicon"), self.table("shifters"))
            except LookupTooLarge:
                return LexiconTables(self.table("lexicon"), self.table("shifters"))
        return self._lookup(("lexicon", "shifters"), build)

    def glossary(self) -> Glossary:
        return self._lookup(("glossary",), lambda: Glossary.from_table(self.table("glossary")))

    def stop_words(self) -> dict[str, frozenset[str]]:
        """Language -> its stop words, from a table of checked size."""
        def build():
            words: dict[str, set[str]] = {}
            for r in bounded_collect(self.table("stop_words").where("language IS NOT NULL AND word IS NOT NULL"), MAX_LITERAL_ROWS, "stop words"):
                words.setdefault(r.language, set()).add(r.word)
            return {language: frozenset(own) for language, own in words.items()}
        return self._lookup(("stop_words",), build)

    def language_codes(self) -> dict[str, str]:
        return self._lookup(("language_codes",), lambda: language_codes_map(self.table("language_codes")))

    def translation_memory(self) -> DataFrame:
        return memory_table(self.table("translation_memory"))
