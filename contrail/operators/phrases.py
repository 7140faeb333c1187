"""Translation by longest match: phrases and whole remembered texts before single words.

Every place of a text is looked up for entries of 1 to 16 tokens by a hash of just as many tokens, and for longer ones by
their first 16, 32, 64 and so on. So the look-up is one join, however many entries there are, and only
entries that begin alike for half their length or more meet at one place. The tokens decide.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions import literals as lit
from contrail.functions.text import TOKEN_PATTERN

# Languages that do not put spaces between words: each character is a token, but for Latin letters and digits.
UNSPACED = ("chinese", "japanese")
LETTERS_OR_ONE = "[a-z0-9']+|[^a-z0-9']"
LONGEST_EXACT = 16
_BASE = np.array([0x9E3779B97F4A7C15], np.uint64)


def phrase_tokens(language: str, text: str) -> Column:
    """The tokens of ``text`` that phrases are made of."""
    words = f"regexp_extract_all({lit.ident(text)}, {lit.string(TOKEN_PATTERN)}, 0)"
    return F.expr(f"IF({lit.member(lit.ident(language), UNSPACED)}, flatten(transform({words}, _t -> "
                  f"regexp_extract_all(_t, {lit.string(LETTERS_OR_ONE)}, 0))), {words})")


def _keys(values: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """For each length by which entries are looked up, the hash of that many values from every place."""
    found: list[tuple[int, np.ndarray]] = []
    weight, size = _BASE, 1
    keys = values
    while len(keys):
        found.append((size, keys))
        if size < LONGEST_EXACT:
            keys = keys[:-1] + values[size:] * weight
            weight, size = weight * _BASE, size + 1
        else:
            keys = keys[:-size] + keys[size:] * weight
            weight, size = weight * weight, 2 * size
    return found


def _values(codes: pa.Array) -> list[np.ndarray]:
    return [np.array(own.as_py() or [], np.int64).view(np.uint64) for own in codes]


def _places(codes: pa.Array) -> pa.Array:
    """Every (``at``, ``size``, ``key``) of each list of token hashes."""
    found = [_keys(own) for own in _values(codes)]
    runs = [(size, keys.view(np.int64)) for own in found for size, keys in own]
    lengths = np.array([len(keys) for _, keys in runs], np.int64)
    at = np.arange(lengths.sum(), dtype=np.int32) - np.repeat(np.cumsum(lengths) - lengths, lengths).astype(np.int32)
    size = np.repeat(np.array([size for size, _ in runs], np.int32), lengths)
    key = np.concatenate([np.zeros(0, np.int64), *(keys for _, keys in runs)])
    ends = np.cumsum([0, *(sum(len(keys) for _, keys in own) for own in found)])
    places = pa.StructArray.from_arrays([pa.array(at), pa.array(size), pa.array(key)], ["at", "size", "key"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), places)


def _heads(codes: pa.Array) -> pa.Array:
    """The greatest ``size`` of each list of token hashes and its ``key`` at the start."""
    heads = [_keys(own)[-1] for own in _values(codes)]
    return pa.array([{"size": size, "key": int(keys[:1].view(np.int64)[0])} for size, keys in heads], pa.struct([("size", pa.int32()), ("key", pa.int64())]))


def _codes(tokens: str) -> Column:
    return F.transform(tokens, lambda token: F.xxhash64(token))


def phrase_table(sources: Sequence[DataFrame]) -> DataFrame:
    """Entries (``language``, ``text``, ``translation``) of several sources as (``language``, ``size``, ``key``, ``phrase``, ``target``).

    Of entries with equal tokens, those of the first source count, then the one whose text is the smallest. Entries without
    tokens are left out.
    """
    listed = None
    for rank, source in enumerate(sources):
        own = source.select("language", "text", "translation", F.lit(rank).alias("rank"))
        listed = own if listed is None else listed.unionAll(own)
    best = (listed.withColumn("phrase", phrase_tokens("language", "text")).where("size(phrase) > 0 AND translation IS NOT NULL")
            .groupBy("language", "phrase").agg(F.min(F.struct("rank", "text", "translation"))["translation"].alias("target")))
    head = F.arrow_udf(_heads, "struct<size: int, key: long>")(_codes("phrase"))
    return best.withColumn("head", head).select("language", "head.size", "head.key", "phrase", "target")


def translate_phrases(pairs: DataFrame, phrases: DataFrame) -> DataFrame:
    """(``language``, ``text``, ``translation``) for distinct ``pairs`` (``language``, ``text``).

    From left to right, the longest of ``phrases`` (see ``phrase_table``) that the next tokens equal is replaced by its target;
    other tokens stay, and single spaces go between. Texts in which nothing is replaced have no translation.
    """
    texts = pairs.select("language", "text", F.xxhash64("language", "text").alias("pair"), phrase_tokens("language", "text").alias("tokens"))
    places = F.arrow_udf(_places, "array<struct<at: int, size: int, key: long>>")(_codes("tokens"))
    # Short phrases are known by their key; longer ones bring their tokens along.
    entry = F.struct("at", (-F.size("phrase")).alias("n"), "target", F.when(F.size("phrase") > LONGEST_EXACT, F.col("phrase")).alias("phrase"))
    found = (texts.select("pair", "language", F.inline(places)).join(phrases, ["language", "size", "key"])
             .groupBy("pair", "language").agg(F.collect_list(entry).alias("found")))
    matches = F.expr("array_sort(filter(found, _f -> _f.phrase IS NULL OR slice(tokens, _f.at + 1, -_f.n) = _f.phrase))")
    rendered = F.expr("""aggregate(found, named_struct('next', 0, 'parts', CAST(array() AS ARRAY<STRING>)),
        (_a, _f) -> IF(_f.at < _a.next, _a, named_struct('next', _f.at - _f.n,
            'parts', concat(_a.parts, slice(tokens, _a.next + 1, _f.at - _a.next), array(_f.target)))),
        _a -> array_join(concat(_a.parts, slice(tokens, _a.next + 1, size(tokens))), ' '))""")
    return (texts.join(found, ["pair", "language"], "left").withColumn("found", matches)
            .select("language", "text", F.when(F.size("found") > 0, rendered).alias("translation")))
