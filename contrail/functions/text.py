"""Review text cleaning and tokenizing, as built-in column expressions.

Cleaning lower-cases the text, collapses white space, then deletes wiki links, web links
and doubled quotes, in that order. Because white space is collapsed before the deletions,
a deletion can leave two spaces behind, so cleaning twice can differ from cleaning once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space is exactly space, tab, LF, VT, FF and CR; a no-break space is not.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
WIKI_LINK = r"\[\[[^\]]*\]\]"
WEB_LINK = r"https?://[^ \t\n\x0B\f\r]*"

# Word tokens, and word tokens plus clause punctuation (so negation cannot cross a clause).
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:'\p{L}+)?"
TOKEN_PATTERN = WORD_PATTERN + r"|[.,;:!?]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c: Column | str) -> Column:
    """Unicode lower case, independent of the locale."""
    return F.lower(_col(c))


def collapse_whitespace(c: Column | str) -> Column:
    """Each white-space run, line breaks included, becomes one space; nothing is trimmed."""
    return F.regexp_replace(_col(c), WHITESPACE_RUN, " ")


def strip_wiki_links(c: Column | str) -> Column:
    """Delete ``[[...]]`` spans that hold no ``]``, label included."""
    return F.regexp_replace(_col(c), WIKI_LINK, "")


def strip_urls(c: Column | str) -> Column:
    """Delete ``http://`` or ``https://`` (lower case only) and the non-space run after it."""
    return F.regexp_replace(_col(c), WEB_LINK, "")


def strip_doubled_quotes(c: Column | str) -> Column:
    """Delete each ``""`` pair, scanning left to right; a lone quote stays."""
    return F.replace(_col(c), F.lit('""'), F.lit(""))


def clean(c: Column | str) -> Column:
    """The full cleaning chain, in order; one fused projection."""
    return strip_doubled_quotes(strip_urls(strip_wiki_links(collapse_whitespace(lowercase(c)))))


def tokens(c: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    """Array of the pattern's matches, in order; NULL for NULL text."""
    return F.regexp_extract_all(_col(c), F.lit(pattern), 0)


def words(c: Column | str) -> Column:
    """Lower-cased word tokens, without punctuation."""
    return tokens(lowercase(c), WORD_PATTERN)
