"""Judging a labeller against people."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def majority_label(votes: str, labels: Sequence[str]) -> Column:
    """The one of ``labels`` that occurs most often in the array ``votes``; NULL without votes for any, or on a tie."""
    def votes_for(label: str) -> Column:
        return F.size(F.filter(votes, lambda vote: vote == F.lit(label)))

    counts = F.array(*(F.struct(votes_for(label).alias("n"), F.lit(label).alias("label")) for label in labels))
    most = F.greatest(*(votes_for(label) for label in labels), F.lit(1))
    best = F.filter(counts, lambda count: count["n"] == most)
    return F.when(F.size(best) == 1, F.get(best, F.lit(0))["label"])


def label_quality(df: DataFrame, actual: str, predicted: str, labels: Sequence[str]) -> DataFrame:
    """One row per label: rows that have it, rows for which it is predicted, those for which both hold, precision and recall."""
    def count(condition: Column, name: str) -> Column:
        return F.count_if(F.coalesce(condition, F.lit(False))).alias(name)

    sums = df.agg(*(count(condition, f"{name}_{i}") for i, label in enumerate(labels) for name, condition in (
        ("reviews", F.col(actual) == label), ("predicted", F.col(predicted) == label),
        ("correct", (F.col(actual) == label) & (F.col(predicted) == label)))))
    rows = sums.select(F.inline(F.array(*(F.struct(F.lit(label).alias("label"), *(F.col(f"{name}_{i}").alias(name) for name in ("reviews", "predicted", "correct")))
                                          for i, label in enumerate(labels)))))
    return rows.select("*", F.try_divide("correct", "predicted").alias("precision"), F.try_divide("correct", "reviews").alias("recall"))
