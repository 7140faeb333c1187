"""Themes of texts, learned from words that occur together."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, RegexTokenizer, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import saved

# Words without digits: flight numbers and dates tell no theme.
LETTERS = r"[\p{L}\p{M}]+(?:'\p{L}+)?"
# A text's mixture is found when an update moves its parameters by no more than this on average.
SETTLED = 1e-3
# Updates between two looks at which texts have settled, and the numbers that a block of texts may hold.
UPDATES, BLOCK = 8, 1 << 16


def _digamma(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The digamma function of ``x`` in two parts: it is log(first) - second."""
    y, product = x + 2.5, x * (x + 2)
    inverse = 1 / y
    square = inverse * inverse
    series = inverse * (1 / 24 - square * (37 / 5760 - square * (10313 / 2903040 - square * (5509121 / 1393459200))))
    return y + series, (3 * product + 2) / (product * (x + 1))


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    first, second = _digamma(x)
    return first * np.exp(-second)


def _log_share(x: np.ndarray) -> np.ndarray:
    """Expected logarithm of each share under the Dirichlet distributions whose parameters are the columns of ``x``."""
    (first, second), (all_first, all_second) = _digamma(x), _digamma(x.sum(axis=0))
    return np.log(first / all_first) - second + all_second


def _trigamma(x: np.ndarray) -> np.ndarray:
    y = x + 10
    return sum(1 / (x + i) ** 2 for i in range(10)) + 1 / y + 1 / (2 * y**2) + 1 / (6 * y**3) - 1 / (30 * y**5)


def _word_counts(vectors: Iterable[pa.StructArray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and their counts, text after text, and how many distinct words each text has."""
    parts = [(v.field("indices"), v.field("values")) for v in vectors]
    return (np.concatenate([words.flatten().to_numpy() for words, _ in parts]),
            np.concatenate([counts.flatten().to_numpy() for _, counts in parts]),
            np.concatenate([words.value_lengths().to_numpy() for words, _ in parts]).astype(np.int64))


def mixtures(words: np.ndarray, counts: np.ndarray, lengths: np.ndarray, likely: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Dirichlet parameters of each text's mixture of themes, one column per text.

    ``likely`` holds the weight of each word (column) in each theme (row). Texts are updated side by side, in blocks of similar
    length; those that have settled drop out, so that a few slow ones don't hold up the others.
    """
    found = np.ones((len(likely), len(lengths)))
    starts = np.cumsum(lengths) - lengths
    moving = np.argsort(-lengths, kind="stable")[:np.count_nonzero(lengths)]
    while len(moving):
        change, at = np.empty(len(moving)), 0
        while at < len(moving):
            longest = lengths[moving[at]]
            block = moving[at:at + max(1, BLOCK // (longest * len(likely)))]
            place = np.arange(longest)[:, None]
            real = place < lengths[block]
            slots = np.where(real, starts[block] + place, 0)
            times, weights, now = np.where(real, counts[slots], 0.0), likely[:, words[slots]], found[:, block]
            for _ in range(UPDATES):
                before, share = now, _exp_digamma(now)
                explained = np.einsum("kwt,kt->wt", weights, share) + 1e-100
                now = prior[:, None] + share * np.einsum("kwt,wt->kt", weights, times / explained)
            found[:, block] = now
            change[at:at + len(block)] = np.abs(now - before).mean(axis=0)
            at += len(block)
        moving = moving[change > SETTLED]
    return found


def _pass(rows: DataFrame, likely: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Sums over all texts, one row per theme: the share of each word's occurrences that the theme explains (still to be
    multiplied by ``likely``), then the expected logarithm of the theme's share in a text, then the number of texts."""
    themes, size = likely.shape
    names = [f"theme_{k}" for k in range(themes)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((themes, size + 2))
        for some in batched(batches, 4):
            words, counts, lengths = _word_counts(batch.column(0) for batch in some)
            found = mixtures(words, counts, lengths, likely, prior)
            share, text = _exp_digamma(found), np.repeat(np.arange(len(lengths)), lengths)
            explained = counts / (sum(likely[k, words] * share[k, text] for k in range(themes)) + 1e-100)
            for k in range(themes):
                sums[k, :size] += np.bincount(words, share[k, text] * explained, size)
            sums[:, size] += _log_share(found[:, lengths > 0]).sum(axis=1)
            sums[:, size + 1] += np.count_nonzero(lengths)
        at = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(at), *map(pa.array, sums[:, at])], ["at", *names])

    parts = rows.mapInArrow(add, ", ".join(["at long", *(f"{name} double" for name in names)]))
    total = parts.groupBy("at").agg(*[F.sum(name).alias(name) for name in names]).toPandas()
    sums = np.zeros((themes, size + 2))
    sums[:, total["at"]] = total[names].to_numpy().T
    return sums


def _likely(weights: np.ndarray) -> np.ndarray:
    return _exp_digamma(weights) / _exp_digamma(weights.sum(axis=1, keepdims=True))


def learn_themes(rows: DataFrame, size: int, themes: int, passes: int) -> tuple[np.ndarray, np.ndarray]:
    """Latent Dirichlet allocation by variational Bayes over ``rows``, whose only column holds vectors of ``size`` word counts.

    Returns the weight of each word in each theme and the Dirichlet parameters of the mixtures. Each pass reads all rows;
    only sums per word leave the tasks.
    """
    weights, prior = np.random.default_rng(7).gamma(100, 1 / 100, (themes, size)), np.full(themes, 1 / themes)
    for step in range(1, passes + 1):
        pace, likely = (1 + step) ** -0.51, _likely(weights)
        sums = _pass(rows, likely, prior)
        texts = sums[0, -1]
        weights = (1 - pace) * weights + pace * (sums[:, :-2] * likely + 1 / themes)
        # A Newton step towards the parameters under which the texts' mixtures are likeliest.
        slope, bend = sums[:, -2] / texts - _log_share(prior), -_trigamma(prior)
        common = (slope / bend).sum() / (1 / _trigamma(prior.sum()) + (1 / bend).sum())
        moved = prior - pace * (slope - common) / bend
        prior = moved if (moved > 0).all() else prior
    return weights, prior


def theme_words(weights: np.ndarray, vocabulary: list[str], count: int) -> list[list[str]]:
    """The words that set each theme apart: frequent in it, and more so than in the other themes."""
    share = weights / weights.sum(axis=1, keepdims=True)
    telling = share * np.log(share / share.mean(axis=0))
    return [[vocabulary[i] for i in np.argsort(-theme, kind="stable")[:count]] for theme in telling]


def with_themes(df: DataFrame, text_col: str, themes: int = 8, words: int = 6, vocabulary: int = 1 << 16, passes: int = 30) -> DataFrame:
    """Add ``theme`` (from 0), ``theme_words`` (the words that tell it best) and ``theme_share`` (how much of the text it makes up).

    Themes are learned from all rows (latent Dirichlet allocation); each pass reads word counts, not texts. The model holds
    the ``vocabulary`` most frequent words, whatever the number of rows. Texts without any such word, null ones included, have
    no theme: the three columns are null.
    """
    text, counts, largest = "_theme_text", "_theme_counts", "_theme_largest"
    steps = [RegexTokenizer(inputCol=text, outputCol="_theme_all", pattern=LETTERS, gaps=False, toLowercase=True),
             StopWordsRemover(inputCol="_theme_all", outputCol="_theme_words", locale="en_US")]
    tokens = Pipeline(stages=steps).fit(df).transform(df.withColumn(text, F.coalesce(F.col(text_col), F.lit("")))).drop(text, "_theme_all")
    none = {"theme": "int", "theme_words": "array<string>", "theme_share": "double"}
    if tokens.where(F.size("_theme_words") > 0).isEmpty():
        return df.withColumns({name: F.lit(None).cast(kind) for name, kind in none.items()})
    counter = CountVectorizer(inputCol="_theme_words", outputCol=counts, vocabSize=vocabulary).fit(tokens)
    rows = saved(counter.transform(tokens).drop("_theme_words"), "themes")
    weights, prior = learn_themes(rows.select(counts), len(counter.vocabulary), themes, passes)
    likely = _likely(weights)

    def main_theme(vectors: pa.Array) -> pa.Array:
        listed, times, lengths = _word_counts([vectors])
        found = mixtures(listed, times, lengths, likely, prior)
        share = found / found.sum(axis=0)
        return pa.StructArray.from_arrays([pa.array(share.argmax(axis=0).astype(np.int32), mask=lengths == 0),
                                           pa.array(share.max(axis=0), mask=lengths == 0)], ["theme", "share"])

    names = F.array(*[F.array(*map(F.lit, telling)) for telling in theme_words(weights, counter.vocabulary, words)])
    return (rows.withColumn(largest, F.arrow_udf(main_theme, "struct<theme: int, share: double>")(counts))
            .withColumn("theme", F.col(largest).getField("theme")).withColumn("theme_share", F.col(largest).getField("share"))
            .withColumn("theme_words", F.get(names, F.col("theme"))).select(*df.columns, *none))
