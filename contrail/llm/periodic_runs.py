"""Passages that repeat themselves: maximal runs of words with a period, by Lyndon words.

The period of a run starts a Lyndon word of its length somewhere in the run, under the order of words or its reverse.
The first phase of Baier's suffix sorter groups suffixes by exactly these: the longest Lyndon word at each
position. Each is a candidate period, extended to both sides for as long as words one period apart are equal.

Only runs of four periods or more are wanted. They hold the same five words one period apart again and again,
which prose does not, so the sorter only sees the stretches of a text where that happens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import Texts, powers, windows

PERIODS = 4
SHORTEST = 6
GRAM = 5


def lyndon_lengths(values: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each of ``values``, numbers from 0.

    Suffixes are grouped by first value, and groups are taken from the greatest down. For each suffix of a group, the
    nearest suffix before it in a lower group gets the group's word appended to its own, and moves to a new group right
    above its old one. A group holds positions ``begin`` to ``end`` of ``order``.
    """
    n = len(values)
    ranked = np.argsort(values, kind="stable")
    begins = np.searchsorted(values[ranked], values)
    order, group = ranked.tolist(), begins.tolist()
    place = np.argsort(ranked).tolist()
    end = dict(zip(begins.tolist(), np.searchsorted(values[ranked], values, "right").tolist(), strict=True))
    length = dict.fromkeys(end, 1)
    lower = list(range(-1, n - 1))
    result = np.ones(n, np.int64)
    top = n
    while top:
        begin = group[order[top - 1]]
        members = sorted(order[begin:top])
        own = length[begin]
        result[members] = own
        times: dict[int, int] = {}
        for i in members:
            j = lower[i]
            while j >= 0 and group[j] >= begin:
                j = lower[j]
            lower[i] = j
            if j >= 0:
                times[j] = times.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, count in times.items():
            moves.setdefault((-count, group[j]), []).append(j)
        for (count, old), moved in sorted(moves.items()):
            last = new = end[old]
            for j in moved:
                new -= 1
                other = order[new]
                order[place[j]], place[other] = other, place[j]
                order[new], place[j] = j, new
            word = length[old] - count * own
            end[old] = new
            end[new], length[new] = last, word
            for j in moved:
                group[j] = new
        top = begin
    return result


def common_lengths(values: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many values from each position in ``one`` equal those from its partner in ``other``, a later position."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(len(values)))])
    shift = powers(len(values) + 1)[other - one]
    found = np.zeros(len(one), np.int64)
    step = 1 << len(values).bit_length()
    while step := step >> 1:
        fits = other + found + step <= len(values)
        a, b = np.where(fits, one + found, 0), np.where(fits, other + found, 0)
        ahead = np.where(fits, step, 0)
        found += ahead * ((sums[a + ahead] - sums[a]) * shift == sums[b + ahead] - sums[b])
    return found


def runs(values: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal run of at least ``PERIODS`` periods and ``SHORTEST`` values."""
    n = len(values)
    ranks = np.unique(values, return_inverse=True)[1]
    found = set()
    for order in (ranks, ranks.max(initial=0) - ranks):
        at, period = np.arange(n), lyndon_lengths(order)
        inside = at + period < n
        at, period = at[inside], period[inside]
        after = common_lengths(values, at, at + period)
        # From the end of a word backwards, in the reversed text.
        before = common_lengths(values[::-1], n - at - period, n - at)
        length = before + period + after
        long = length >= np.maximum(SHORTEST, PERIODS * period)
        found.update(zip((at - before)[long].tolist(), length[long].tolist(), period[long].tolist(), strict=True))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _stretches(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of marked positions."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def repetitive_parts(values: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of a block of texts, each within one text, that together hold every run whole.

    In a run of period p and length m, the last m - p - ``GRAM`` + 1 runs of ``GRAM`` words occurred at most p words before.
    With m at least ``PERIODS`` times p, p is at most a third of their number and four more.
    """
    starts, hashes = windows(values, first, GRAM)
    text = np.searchsorted(first, starts, "right") - 1
    order = np.lexsort((starts, hashes, text))
    again = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    back = np.zeros(len(values), np.int64)
    back[starts[order][1:][again]] = np.diff(starts[order])[again]
    while True:
        begin, end = _stretches(back > 0)
        longest = (end - begin + GRAM - 1) // (PERIODS - 1)
        allowed = np.zeros(len(values), np.int64)
        allowed[back > 0] = np.repeat(longest, end - begin)
        far = back > allowed
        if not far.any():
            break
        back[far] = 0
    text = np.searchsorted(first, begin, "right") - 1
    parts: list[tuple[int, int]] = []
    for a, b in zip(np.maximum(begin - longest, first[text]).tolist(), np.minimum(end + GRAM - 1, first[text + 1]).tolist(), strict=True):
        while parts and a < parts[-1][1]:
            start, stop = parts.pop()
            a, b = min(a, start), max(b, stop)
        parts.append((a, b))
    return parts


def _collapsed(text: bytes, own: list[tuple[int, int, int]]) -> str:
    """The words of a text joined by single spaces, without those that only repeat the first period of a run."""
    words = text.split()
    if own:
        keep = np.ones(len(words), bool)
        for start, length, period in own:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words).decode()


def text_runs(text: str) -> Column:
    """Struct of ``runs``, an array of (``start``, ``length``, ``period``), and the ``collapsed`` text."""
    def find(column: pa.Array) -> pa.Array:
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(column))]
        collapsed = []
        for at, texts in Texts.blocks(column):
            words = texts.words()
            for a, b in repetitive_parts(words.hashes, words.first):
                i = int(np.searchsorted(words.first, a, "right")) - 1
                found[at.start + i] += [(a - int(words.first[i]) + start, *rest) for start, *rest in runs(words.hashes[a:b])]
            data = texts.data.tobytes()
            collapsed += [_collapsed(data[a:b], found[at.start + i]) for i, (a, b) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:], strict=True))]
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        listed = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in own] for own in found]
        return pa.StructArray.from_arrays([pa.array(listed, pa.list_(run)), pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    return F.arrow_udf(find, "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")(text)


def find_runs(documents: DataFrame) -> DataFrame:
    """(``doc_id``, ``runs``, ``collapsed``) for every row of ``documents`` (``doc_id``, ``text``).

    A run is a stretch of at least four periods and six words in which words one period apart are equal; ``period`` is its
    smallest one, and no neighbouring word goes on with it. ``runs`` are by start, then period, and may overlap. ``collapsed``
    keeps the first period of each run and all words outside runs, joined by single spaces. Null and empty texts have no
    runs and collapse to an empty text. Words are compared by 64-bit hashes, whole texts at a time.
    """
    return documents.select("doc_id", text_runs("text").alias("found")).select("doc_id", "found.*")


def runs_report(documents: DataFrame) -> DataFrame:
    """How each document repeats itself: number of runs, the longest one (the first of equals), and digests of all runs and
    of the collapsed text. ``exponent_milli`` is how many periods the longest run has, in thousandths."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (find_runs(documents).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.s")).alias("start"), F.col("longest.length").alias("length"),
                    (-F.col("longest.p")).alias("period"), F.expr("longest.length * 1000 div -longest.p").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
