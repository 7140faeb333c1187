"""Statistics of whole texts: counts of words, lines, symbols and repeats, one struct per text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from contrail.llm.words import BYTE_VALUES, Texts, covered, mix, powers, windows

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
         "n_upper", "n_letters", "n_digits", "n_stops", "n_marks", "n_stutters")


def _byte_set(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SYMBOL = _byte_set(SYMBOLS)
_UPPER = _byte_set(bytes(range(65, 91)))
_LETTER = _byte_set(bytes([*range(65, 91), *range(97, 123), *range(0xC0, 0x100)]))
_DIGIT = _byte_set(b"0123456789")
_STOP = _byte_set(b".,;:?")
_MARK = _byte_set(bytes(x for x in range(33, 127) if not chr(x).isalnum() and chr(x) not in ".,;:?'-"))
_CONTINUATION = _byte_set(bytes(range(0x80, 0xC0)))


def _distinct(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Number of different values of each text."""
    keys = np.unique(mix(values + text.astype(np.uint64)) , return_index=True)[1]
    return np.bincount(text[keys], minlength=n)


def block_statistics(texts: Texts) -> np.ndarray:
    """A row of ``NAMES`` for each text of a block."""
    n, data, offsets = len(texts.offsets) - 1, texts.data, texts.offsets
    words = texts.words()
    n_words = words.counts
    text_of_word = np.repeat(np.arange(n), n_words)

    def count(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])

    lengths = words.ends - words.starts
    word_bytes = np.bincount(text_of_word, weights=lengths, minlength=n).astype(np.int64)

    # A line ends at a line feed or with its text; only lines with a word count.
    breaks = np.flatnonzero(data == 10)
    begins = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    begins = begins[begins < len(data)]
    text_of_line = np.searchsorted(offsets, begins, "right") - 1
    ends = np.concatenate([begins[1:], [len(data)]])[:len(begins)]
    ends = ends - (data[np.maximum(ends - 1, 0)] == 10) if len(begins) else ends
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, begins)
    begins, ends, text_of_line = begins[filled], ends[filled], text_of_line[filled]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * powers(len(data)))])
    lines = mix((sums[ends] - sums[begins]) * powers(len(data) + 1, inverse=True)[begins])
    n_lines = np.bincount(text_of_line, minlength=n)

    starts, hashes = windows(words.hashes, words.first, REPEAT_WINDOW)
    keys = mix(hashes + text_of_word[starts].astype(np.uint64))
    _, inverse, times = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = covered(starts[times[inverse] > 1], REPEAT_WINDOW, len(text_of_word))
    stutter = np.zeros(len(text_of_word), bool)
    stutter[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text_of_word[1:] == text_of_word[:-1])

    return np.stack([
        n_words, word_bytes - count(_CONTINUATION[data]), count(_SYMBOL[data]),
        n_lines - _distinct(lines, text_of_line, n), np.bincount(text_of_word[repeated], minlength=n), n_lines,
        _distinct(words.hashes, text_of_word, n), count(_UPPER[data]), count(_LETTER[data]), count(_DIGIT[data]),
        count(_STOP[data]), count(_MARK[data]), np.bincount(text_of_word[stutter], minlength=n),
    ], axis=1).astype(np.int64)


def _statistics(text: pa.Array) -> pa.Array:
    rows = np.concatenate([np.zeros((0, len(NAMES)), np.int64), *(block_statistics(t) for _, t in Texts.blocks(text))])
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], list(NAMES))


def text_statistics(text: str | Column) -> Column:
    """Struct of counts over a whole text; a null or empty text has zeros.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (words in 5-word
    runs that the text holds twice or more), ``n_lines``, ``n_distinct_words``, ``n_upper``, ``n_letters``,
    ``n_digits``, ``n_stops`` (sentence punctuation), ``n_marks`` (other ASCII punctuation) and
    ``n_stutters`` (words equal to the one before).
    """
    kind = StructType([StructField(name, LongType()) for name in NAMES])
    return F.arrow_udf(_statistics, kind)(text)
