"""Quality by weak supervision: rules vote or abstain, and expectation-maximisation weighs them.

Each rule looks at one statistic of a text and says good, bad or nothing. No label is needed: how often
rules agree with each other tells how accurate each one is. The posterior probability that a text is good
then replaces "all rules must pass", so one unlucky rule does not cost a clean text.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.statistics import text_statistics
from contrail.sources.tables import read_table

# Statistic, divisor, good up to, bad from; between the two the rule abstains. Texts of fewer than
# ``MIN_WORDS`` words are too short for ratios, so every rule abstains there.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.05, 0.3),
    "marks": ("n_marks", "n_words", 0.1, 0.4),
    "repeated_words": ("n_repeat_words", "n_words", 0.08, 0.2),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.1, 0.4),
    "capitals": ("n_upper", "n_letters", 0.15, 0.4),
    "stutters": ("n_stutters", "n_words", 0.05, 0.15),
    "digits": ("n_digits", "word_chars", 0.1, 0.3),
    "long_words": ("word_chars", "n_words", 12, 20),
}
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def votes(stats: Column) -> list[Column]:
    """One vote per rule: 1 good, -1 bad, 0 abstains."""
    enough = stats["n_words"] >= MIN_WORDS
    ratios = {name: F.try_divide(stats[top], stats[bottom]) for name, (top, bottom, _, _) in RULES.items()}
    return [F.when(enough & (ratios[name] <= good), 1).when(enough & (ratios[name] >= bad), -1).otherwise(0)
            .alias(name) for name, (_, _, good, bad) in RULES.items()]


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 30) -> tuple[float, np.ndarray]:
    """Share of good texts, and how often each rule says "good" of good texts and "bad" of bad ones.

    Expectation-maximisation over vote patterns, the columns being rules. It starts from texts that no rule
    objects to as good. Pseudo-counts stand for 20 texts of either kind, judged rightly 499 times in 500 if good
    and every other time if bad, so rules that hardly ever speak stay near that. A rule says "bad" of at most one
    good text in 100: that is what its limit is for, and it keeps a rare kind of junk from passing as good.
    """
    posterior = np.where((patterns == -1).any(1), 0.1, 0.95)
    for _ in range(rounds):
        share = float((counts @ posterior + 18) / (counts.sum() + 20))
        good, bad = counts * posterior, counts * (1 - posterior)
        accuracy = np.stack([(good @ (patterns == 1) + 19.96) / (good @ (patterns != 0) + 20),
                             (bad @ (patterns == -1) + 10) / (bad @ (patterns != 0) + 20)]).clip([[0.99], [0.02]], 0.999)
        logit = np.log(share / (1 - share)) + evidence(accuracy, patterns).sum(1)
        posterior = 1 / (1 + np.exp(-logit))
    return share, accuracy


def evidence(accuracy: np.ndarray, votes: np.ndarray) -> np.ndarray:
    """Log odds that each vote adds for "good"; none if the rule abstains."""
    of_good, of_bad = accuracy
    return np.where(votes == 1, np.log(of_good / (1 - of_bad)), np.where(votes == -1, np.log((1 - of_good) / of_bad), 0))


def judge(documents: DataFrame) -> DataFrame:
    """(``document``, ``stats``, ``base_failed``, ``posterior``, ``kept``) for every row.

    ``document`` is a struct of all input columns, so no name can clash. ``posterior`` is the
    probability that the text is good. ``base_failed`` holds for texts of fewer than 10 words or with more
    than 20% of their words in repeated 5-word runs (null and empty texts among them); such rows are never
    kept. Repeated rows are judged alike. An empty table gives an empty result.

    The texts are read twice: once for the counts of vote patterns, at most 3 to the number of rules,
    and once for the result.
    """
    judged = (documents.select(F.struct("*").alias("document"))
              .withColumn("stats", text_statistics(F.col("document.text"))))
    tally = judged.groupBy(votes(F.col("stats"))).count().collect()
    patterns = np.array([row[:-1] for row in tally], float).reshape(len(tally), len(RULES))
    share, accuracy = estimate_accuracies(patterns, np.array([row[-1] for row in tally], float))
    return _decide(judged, share, accuracy)


def _decide(judged: DataFrame, share: float, accuracy: np.ndarray) -> DataFrame:
    stats = F.col("stats")
    yes, no = (evidence(accuracy, np.full(len(RULES), vote)).tolist() for vote in (1, -1))
    logit = reduce(add, (F.when(vote == 1, yes[i]).when(vote == -1, no[i]).otherwise(0.0)
                         for i, vote in enumerate(votes(stats))), F.lit(float(np.log(share / (1 - share)))))
    failed = (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"])
    return (judged.withColumn("base_failed", failed).withColumn("posterior", 1 / (1 + F.exp(-logit)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("posterior") >= 0.5)))


def keep_good(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are judged good, with their columns."""
    return judge(documents).where("kept").select("document.*")


def judged_documents(spark: SparkSession, base: str) -> DataFrame:
    """Statistics and verdict for every document, to see what the quality rules reject and why."""
    judged = judge(read_table(spark, base, "documents").select("doc_id", "text"))
    return judged.select("document.doc_id", *(f"stats.{name}" for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), "base_failed", "kept", "posterior")
