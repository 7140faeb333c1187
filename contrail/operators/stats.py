"""Sentiment statistics: breakdowns, trends, rollups, rankings and term reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.text import WORD_PATTERN
from contrail.functions.time import month_start, week_start
from contrail.schemas import NEGATIVE, NEUTRAL, NOT_TRANSLATED, POSITIVE


def _mean(c: str) -> Column:
    return F.avg(F.when(~F.isnan(F.col(c)), F.col(c)))


def _is(c: str, value: str) -> Column:
    return F.coalesce(F.col(c) == F.lit(value), F.lit(False))


MEASURES = {
    "reviews": lambda: F.count(F.lit(1)),
    "negative": lambda: F.count_if(_is("sentiment_result", NEGATIVE)),
    "neutral": lambda: F.count_if(_is("sentiment_result", NEUTRAL)),
    "positive": lambda: F.count_if(_is("sentiment_result", POSITIVE)),
    "not_translated": lambda: F.count_if(_is("text_translated", NOT_TRANSLATED)),
    "mean_polarity": lambda: _mean("polarity"),
    "mean_subjectivity": lambda: _mean("subjectivity"),
}


def breakdown(df: DataFrame, dims: Sequence[str],
              measures: Sequence[str] = ("reviews", "negative", "neutral", "positive", "not_translated",
                                         "negative_share", "mean_polarity", "mean_subjectivity")) -> DataFrame:
    """Sentiment measures per group: counts by label, untranslated count, negative share
    and mean scores (over non-NULL, non-NaN values). Partial aggregation before the
    shuffle keeps a dominant group (one airline) from overloading a task."""
    needed = set(measures) | ({"negative", "reviews"} if "negative_share" in measures else set())
    aggs = [MEASURES[m]().alias(m) for m in MEASURES if m in needed]
    out = df.groupBy(*dims).agg(*aggs)
    if "negative_share" in measures:
        out = out.withColumn("negative_share", F.col("negative") / F.col("reviews"))
    return out.select(*dims, *measures)


def period(grain: str, ts: str = "flight_ts") -> Column:
    if grain == "month":
        return month_start(F.col(ts))
    if grain == "week":
        return week_start(F.col(ts))
    if grain == "day":
        return F.to_date(F.col(ts))
    raise ValueError("grain must be 'day', 'week' or 'month'")


def trend(df: DataFrame, grain: str, dims: Sequence[str] = (), name: str | None = None,
          measures: Sequence[str] = ("reviews", "negative", "not_translated", "negative_share", "mean_polarity")) -> DataFrame:
    """The measures per flight day, week or month (NULL flight time is its own period)."""
    name = name or grain
    return breakdown(df.withColumn(name, period(grain)), [*dims, name], measures)


def grouped_breakdowns(df: DataFrame, groupings: dict[str, Sequence[str]],
                       measures: Sequence[str]) -> DataFrame:
    """Several breakdowns in one pass over the rows: ``grouping`` names the one a row belongs
    to, and columns it does not group on are NULL."""
    dims = list(dict.fromkeys(d for keys in groupings.values() for d in keys))
    names = {sum(1 << (len(dims) - 1 - i) for i, d in enumerate(dims) if d not in keys): name
             for name, keys in groupings.items()}
    aggs = [MEASURES[m]().alias(m) for m in MEASURES if m in measures]
    out = df.groupingSets([[F.col(d) for d in keys] for keys in groupings.values()], *dims).agg(
        *aggs, F.grouping_id().alias("_gid"))
    name = F.coalesce(*[F.when(F.col("_gid") == gid, F.lit(n)) for gid, n in names.items()])
    return out.select(name.alias("grouping"), *dims,
                      *[(F.col("negative") / F.col("reviews")).alias(m) if m == "negative_share" else m for m in measures])


def rollup_counts(df: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Review and negative counts for each prefix of ``dims``, with ``level`` = number of
    grouped columns, so a NULL group value is told apart from a subtotal."""
    width = len(dims)
    out = df.rollup(*dims).agg(F.count(F.lit(1)).alias("reviews"),
                               F.count_if(_is("sentiment_result", NEGATIVE)).alias("negative"),
                               F.grouping_id().alias("_gid"))
    level = F.lit(width)
    for i in range(width):
        level = level - F.when(F.col("_gid").bitwiseAND(F.lit(1 << i)) != 0, 1).otherwise(0)
    return out.select(level.cast("int").alias("level"), *dims, "reviews", "negative")


def negative_share_rank(df: DataFrame, period_col: str, entity: str) -> DataFrame:
    """Rank entities within each period by negative share (ties share a rank)."""
    counts = (df.groupBy(period_col, entity)
              .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(_is("sentiment_result", NEGATIVE)).alias("negative"))
              .withColumn("negative_share", F.col("negative") / F.col("reviews")))
    w = Window.partitionBy(period_col).orderBy(F.col("negative_share").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int"))


def negative_share_shift(df: DataFrame, entity: str, week_col: str, base_weeks: int = 4, critical: float = 1.96,
                         min_reviews: int = 5) -> DataFrame:
    """Per entity and week, a two-proportion z test of the negative share against the ``base_weeks`` calendar weeks
    before. ``shift`` is 'worse' or 'better' beyond ``critical``; 'none' also stands for weeks with fewer than
    ``min_reviews`` reviews or without a comparison."""
    counts = df.groupBy(entity, week_col).agg(F.count(F.lit(1)).alias("reviews"),
                                              F.count_if(_is("sentiment_result", NEGATIVE)).alias("negative"))
    before = (Window.partitionBy(entity).orderBy(F.datediff(week_col, F.lit("1970-01-01").cast("date")))
              .rangeBetween(-7 * base_weeks, -7))
    based = counts.select("*", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"base_{c}") for c in ("reviews", "negative")])
    n, k, n0, k0 = (F.col(c) for c in ("reviews", "negative", "base_reviews", "base_negative"))
    q = (k + k0) / (n + n0)
    z = F.when((n0 > 0) & (k + k0 > 0) & (k + k0 < n + n0),
               (k / n - F.try_divide(k0, n0)) / F.sqrt(q * (1 - q) * (1 / n + F.try_divide(F.lit(1), n0))))
    shift = (F.when((n >= min_reviews) & (F.col("z") > critical), "worse")
             .when((n >= min_reviews) & (F.col("z") < -critical), "better").otherwise("none"))
    return based.withColumn("z", z).select(entity, week_col, "reviews", "negative", "base_reviews", "base_negative", "z",
                                           shift.alias("shift"))


def word_counts(df: DataFrame, group: str, text_col: str, once: bool = False) -> DataFrame:
    """(``group``, term, n): how often each word occurs in a group's texts, or with ``once`` in how many texts.
    A group's texts without words are counted under a NULL term."""
    found = F.regexp_extract_all(F.lower(text_col), F.lit(WORD_PATTERN), F.lit(0))
    return (df.select(group, F.explode_outer(F.array_distinct(found) if once else found).alias("term"))
            .groupBy(group, "term").agg(F.count(F.lit(1)).alias("n")))


def top_terms(df: DataFrame, terms: DataFrame, group: str, text_col: str, n: int = 5) -> DataFrame:
    """Per group, the ``n`` of ``terms`` (column ``term``) found in the most rows (each row counts a term once), ties
    broken by term. Words are counted before they meet the terms, so the join is small for terms of any number."""
    per_term = (word_counts(df, group, text_col, once=True).join(terms.select("term").distinct(), "term")
                .withColumnRenamed("n", "reviews"))
    w = Window.partitionBy(group).orderBy(F.col("reviews").desc(), F.col("term").asc())
    ranked = per_term.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select(group, "rank", "term", "reviews")


def term_coverage(df: DataFrame, terms: DataFrame, group: str, text_col: str, per_group: bool = False) -> DataFrame:
    """Per group: word tokens, how many of them are among ``terms`` (column ``term``), and that share. With
    ``per_group``, a term counts only for the group that ``terms`` lists it with."""
    keys = [group, "term"] if per_group else ["term"]
    known = terms.select(*keys).distinct().withColumn("known", F.lit(True))
    out = word_counts(df, group, text_col).join(known, keys, "left").groupBy(group).agg(
        F.coalesce(F.sum(F.when(F.col("term").isNotNull(), F.col("n"))), F.lit(0)).alias("tokens"),
        F.coalesce(F.sum(F.when(F.col("known"), F.col("n"))), F.lit(0)).alias("covered"))
    return out.withColumn("coverage", F.when(F.col("tokens") > 0, F.col("covered") / F.col("tokens")))
