"""Words and rolling hashes over whole texts, computed on the UTF-8 bytes of an Arrow column.

A word is a run of bytes other than space and the control characters 0x09 to 0x0D. Hashes are
64-bit polynomial (Rabin-Karp) hashes, equal in every process. Functions work on blocks of whole
texts, so memory follows the block size and the longest text, never the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
BLOCK_BYTES = 1 << 20

_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order and low bits are as good as random."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base, or of its inverse."""
    if len(_powers[inverse]) < n:
        table = np.full(max(n, BLOCK_BYTES), INVERSE if inverse else BASE, np.uint64)
        table[0] = 1
        _powers[inverse] = np.multiply.accumulate(table)
    return _powers[inverse][:n]


def rolling(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive values, by its first position."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(len(values)))])
    return mix((sums[length:] - sums[:n]) * powers(n, inverse=True))


KEY = ("id", "tag")


def keyed_rows(documents: DataFrame) -> DataFrame:
    """(``id``, ``tag``, ``doc_id``, ``text``): ``id`` and ``tag`` tell rows apart unless id and text are equal."""
    return documents.select(F.coalesce("doc_id", F.xxhash64("text")).alias("id"), F.hash("text").alias("tag"), "doc_id", "text")


def rows_of(batch: pa.RecordBatch, at: slice, row: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """A batch with the key of each ``row``, numbered from ``at``, beside other columns."""
    keys = {name: batch.column(name).to_numpy(zero_copy_only=False)[at][row] for name in KEY}
    return pa.record_batch(keys | columns)


def listed_windows(batch: pa.RecordBatch, at: slice, first: np.ndarray) -> np.ndarray:
    """Positions in a block of the windows in each text's runs, given as lists ``starts`` and ``lengths``."""
    starts, lengths = batch.column("starts")[at], batch.column("lengths")[at]
    begin = starts.flatten().to_numpy() + np.repeat(first[:-1], np.diff(starts.offsets.to_numpy()))
    length = lengths.flatten().to_numpy()
    return np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())


@dataclass
class Texts:
    """A block of texts: ``data`` holds their bytes, text i is ``data[offsets[i]:offsets[i+1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def blocks(cls, column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[slice, Texts]]:
        """The column's texts in order, in blocks of about ``max_bytes``; a null is an empty text."""
        column = pc.fill_null(column, "" if not pa.types.is_binary(column.type) else b"")
        column = column.cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(column):
            end = int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1
            end = min(max(end, at + 1), len(column))
            yield slice(at, end), cls(data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])
            at = end

    def word_bounds(self, breaks: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of every word of the block."""
        inside = ~breaks[self.data]
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
        after = np.concatenate([inside[1:], [False]]) if len(inside) else inside
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return starts, ends

    def words(self, fold_case: bool = False, breaks: np.ndarray = IS_SPACE) -> Words:
        """The words of each text; ``fold_case`` hashes A-Z as a-z, ``breaks`` marks the bytes between words."""
        n = len(self.data)
        starts, ends = self.word_bounds(breaks)
        values = (FOLDED_VALUES if fold_case else BYTE_VALUES)[self.data]
        values *= powers(n)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
        hashes = mix((sums[ends] - sums[starts]) * powers(n, inverse=True)[starts])
        return Words(starts, ends, hashes, np.searchsorted(starts, self.offsets))


@dataclass
class Words:
    """Words of a block: byte range and hash of each; text i has words ``first[i]`` to ``first[i+1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def windows(values: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start position and hash of every run of ``length`` values that lies within one text."""
    hashes = rolling(values, length)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(values))
    starts = np.flatnonzero(left[:len(hashes)] >= length)
    return starts, hashes[starts]


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Mark the positions below ``n`` that a run of ``length`` from one of ``starts`` covers."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, n), -1)
    return np.cumsum(change[:-1]) > 0


def leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` consecutive values, the position of the least one, by its high bits; the first of equals."""
    bits = np.uint64(len(values).bit_length())
    least = (values >> bits << bits) | np.arange(len(values), dtype=np.uint64)
    reach = 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[:reach - width], least[width - reach:])
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def runs_by_anchor(values: np.ndarray, first: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the windows of each text by anchor: (hash of the anchor, first window, number of windows).

    The anchor of a window is the run of ``anchor`` values in it whose hash is least. It depends on the
    window's content alone, so equal windows have equal anchors at the same place within them.
    """
    if len(values) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = rolling(values, anchor)
    at = leftmost_least(grams, window - anchor + 1)
    left = np.repeat(first[1:], np.diff(first))[:len(at)] - np.arange(len(at))
    inside = left >= window
    changes = np.concatenate([[True], (at[1:] != at[:-1]) | ~inside[:-1]])
    starts = np.flatnonzero(inside & changes)
    stops = np.flatnonzero(inside & np.concatenate([changes[1:] | ~inside[1:], [True]]))
    return grams[at[starts]], starts, stops - starts + 1


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the values from each start up to its end."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(len(values)))])
    return mix((sums[ends] - sums[starts]) * powers(len(values) + 1, inverse=True)[starts] + (ends - starts).astype(np.uint64))
