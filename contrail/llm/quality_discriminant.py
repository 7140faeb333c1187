"""Quality by regularised quadratic discriminant analysis over document statistics.

Each class is a Gaussian over transformed statistics of the text. Its covariance is shrunk towards the
pooled diagonal, so a statistic that never varies within a class cannot decide alone. A score compares the
two log densities, each a Mahalanobis distance through the inverse Cholesky factor, computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.columns import held_out
from contrail.llm.statistics import NAMES, block_statistics
from contrail.llm.words import Texts
from contrail.sources.tables import read_table

# Statistic and what it is divided by; each ratio enters as log(ratio + FLOOR).
RATIOS = (("n_symbols", "n_words"), ("n_marks", "n_words"), ("n_repeat_words", "n_words"), ("n_dup_lines", "n_lines"),
          ("n_upper", "n_letters"), ("n_stutters", "n_words"), ("n_digits", "word_chars"), ("n_stops", "n_words"),
          ("word_chars", "n_words"))
FLOOR = 0.02
SIZE = len(RATIOS) + 2
THRESHOLD = 0.3


def features(texts: pa.Array) -> np.ndarray:
    """A row of ``SIZE`` transformed statistics for each text."""
    rows = [np.zeros((0, SIZE))]
    for _, block in Texts.blocks(texts):
        stats = dict(zip(NAMES, block_statistics(block).T.astype(float), strict=True))
        ratios = [np.log(stats[top] / np.maximum(stats[bottom], 1) + FLOOR) for top, bottom in RATIOS]
        rows.append(np.stack([*ratios, np.log1p(stats["n_words"]),
                              np.log1p(stats["n_distinct_words"]) / np.log1p(np.maximum(stats["n_words"], 1))], axis=1))
    return np.concatenate(rows)


@dataclass(frozen=True)
class Discriminant:
    """Two Gaussians: log prior odds, means, inverse Cholesky factors and log determinants by class."""

    prior: float
    means: np.ndarray
    factors: np.ndarray
    log_dets: np.ndarray

    @classmethod
    def from_moments(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float) -> Discriminant:
        """From the count, sum and sum of outer products of each class (0, then 1)."""
        weights = np.maximum(counts, 1)[:, None]
        means = sums / weights
        covariances = products / weights[:, :, None] - means[:, :, None] * means[:, None, :]
        pooled = np.einsum("k,kii->i", counts, covariances) / max(counts.sum(), 1)
        covariances = (1 - shrinkage) * covariances + shrinkage * np.diag(pooled) + 1e-3 * np.eye(len(pooled))
        lower = np.linalg.cholesky(covariances)
        return cls(float(np.log((counts[1] + 1) / (counts[0] + 1))), means, np.linalg.inv(lower),
                   2 * np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(1))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        distances = [((rows - mean) @ factor.T) ** 2 for mean, factor in zip(self.means, self.factors, strict=True)]
        bad, good = (-(d.sum(1) + log_det) / 2 for d, log_det in zip(distances, self.log_dets, strict=True))
        return 1 / (1 + np.exp(np.clip(bad - good - self.prior, -500, 500)))

    def column(self, text: str) -> Column:
        return F.arrow_udf(lambda texts: pa.array(self.scores(features(texts))), "double")(text)


def fit(documents: DataFrame, labels: DataFrame, shrinkage: float = 0.2) -> Discriminant:
    """Learn from all ``documents`` (``doc_id``, ``text``) with a label (``doc_id``, ``label`` 0 or 1).

    Only the features are joined with the labels, and Spark sums the moments, so the driver gets two rows.
    Null ids and labels teach nothing; a label that occurs twice counts twice. Without labels every score
    is that of the prior.
    """
    kind = "array<double>"
    rows = documents.select("doc_id", F.arrow_udf(lambda t: pa.array(list(features(t)), pa.list_(pa.float64())), kind)("text").alias("x"))
    x = [F.col("x")[i] for i in range(SIZE)]
    pairs = [(i, j) for i in range(SIZE) for j in range(i + 1)]
    moments = (rows.join(labels.where(F.col("label").isin(0, 1)), "doc_id").groupBy("label")
               .agg(F.count("*"), *(F.sum(v) for v in x), *(F.sum(x[i] * x[j]) for i, j in pairs)).collect())
    counts, sums, products = np.zeros(2), np.zeros((2, SIZE)), np.zeros((2, SIZE, SIZE))
    for label, count, *values in moments:
        counts[label], sums[label] = count, values[:SIZE]
        for (i, j), value in zip(pairs, values[SIZE:], strict=True):
            products[label, i, j] = products[label, j, i] = value
    return Discriminant.from_moments(counts, sums, products, shrinkage)


def scored_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learnt on four of five folds of the labelled ones.

    ``score`` is the probability that people would label the text good; null and empty texts get one too.
    """
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit(documents, labels.where(~held_out("doc_id", 5, 0)))
    scored = documents.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), model.column("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
