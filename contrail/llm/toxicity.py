"""Toxicity by logistic regression over hashed word n-grams, trained with FTRL-proximal.

Features are single words, word pairs and pairs that skip one word, without case and punctuation, hashed to
2^20 places. Each coordinate has its own learning rate, and the L1 term keeps most weights at exactly zero:
what is left is a short list that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.columns import held_out
from contrail.llm.words import IS_SPACE, Texts, mix
from contrail.sources.tables import read_table

BITS = 20
MAX_TRAINING_ROWS = 16_000
THRESHOLD = 0.3
_BREAKS = IS_SPACE.copy()
_BREAKS[[i for i in range(128) if not chr(i).isalnum()]] = True


def hashed_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and place (0 to 2^20 - 1) of every n-gram and skip-gram of a block."""
    words = texts.words(fold_case=True, breaks=_BREAKS)
    text = np.repeat(np.arange(len(texts.offsets) - 1), words.counts)
    owners, grams = [text], [words.hashes]
    for step in (1, 2):
        same = text[step:] == text[:-step]
        owners.append(text[step:][same])
        grams.append(mix(words.hashes[:-step] + words.hashes[step:] * np.uint64(2 * step + 1))[same])
    return np.concatenate(owners), (np.concatenate(grams) >> np.uint64(64 - BITS)).astype(np.int64)


def ftrl(rows: list[tuple[np.ndarray, int]], passes: int = 6, alpha: float = 2.0, beta: float = 1.0,
         l1: float = 6.0, l2: float = 1.0) -> np.ndarray:
    """Weights after some passes over (distinct places, label) rows; the last weight is the bias, without L1."""
    size = 1 << BITS
    z, n, penalty = np.zeros(size + 1), np.zeros(size + 1), np.full(size + 1, l1)
    penalty[size] = 0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for places, label in rows * passes:
        at = np.append(places, size)
        current = weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(current.sum(), -30, 30))) - label
        rate = (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / alpha
        z[at] += gradient - rate * current
        n[at] += gradient ** 2
    return weights(slice(None))


def _features_of(texts: pa.Array) -> pa.Array:
    rows = []
    for _, block in Texts.blocks(texts):
        text, places = hashed_features(block)
        keys = np.unique(text << BITS | places)
        cuts = np.searchsorted(keys >> BITS, np.arange(1, len(block.offsets) - 1))
        rows += np.split((keys & ((1 << BITS) - 1)).astype(np.int32), cuts)
    return pa.array(rows, pa.list_(pa.int32()))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [(places.values.to_numpy(), label) for batch in batches
            for places, label in zip(batch.column("places"), batch.column("label").to_pylist(), strict=True)]
    learnt = ftrl(rows)
    at = np.flatnonzero(learnt)
    yield pa.record_batch({"place": at, "weight": learnt[at]})


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> dict[int, float]:
    """Non-zero weights learnt from ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``).

    Training is sequential and runs in one task, so it takes a sample of at most ``max_rows`` labelled rows,
    chosen and ordered by a hash of the id. Null ids and labels teach nothing.
    """
    order = F.xxhash64("doc_id")
    sample = (labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
              .orderBy(order, "doc_id", "label").limit(max_rows))
    rows = (documents.join(F.broadcast(sample), "doc_id")
            .select("doc_id", "label", F.arrow_udf(_features_of, "array<int>")("text").alias("places")))
    learnt = rows.repartition(1).sortWithinPartitions(order, "doc_id").mapInArrow(_train, "place long, weight double")
    return {row.place: row.weight for row in learnt.collect()}


def score(text: str, weights: dict[int, float]) -> Column:
    """Probability that a text is toxic. Every feature counts once; an empty or null text has the bias alone."""
    bias = weights.get(1 << BITS, 0.0)
    places = np.array(sorted(set(weights) - {1 << BITS}), np.int64)
    values = np.array([weights[place] for place in places.tolist()])

    def scores(texts: pa.Array) -> pa.Array:
        table = np.zeros(1 << BITS, np.float32)
        table[places] = values
        sums = [np.zeros(0)]
        for _, block in Texts.blocks(texts):
            text, at = hashed_features(block)
            hits = table[at] != 0
            keys = np.unique(text[hits] << BITS | at[hits])
            sums.append(np.bincount(keys >> BITS, table[keys & ((1 << BITS) - 1)], minlength=len(block.offsets) - 1))
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(sums) + bias, -500, 500))))

    return F.arrow_udf(scores, "double")(text)


def scored_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, learnt on three of four folds of the labelled ones."""
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").select("doc_id", F.col("toxic").alias("label"))
    weights = fit(documents, labels.where(~held_out("doc_id", 4, 2)))
    scored = documents.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), score("text", weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
