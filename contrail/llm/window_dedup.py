"""Removal of repeated passages: runs of 35 words that occur more than once in the corpus.

Every run of 35 words has a Rabin-Karp hash, and Spark counts the hashes. To keep the counting small, a first
count covers short runs: of the 8-word runs inside each window, the one with the least hash is its anchor.
Equal windows have equal anchors, so a window whose anchor occurs once is unique and is not counted itself.
Repeated windows then merge into maximal intervals of words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.words import KEY, Texts, covered, keyed_rows, listed_windows, rolling, rows_of, runs_by_anchor
from contrail.session import saved
from contrail.sources.tables import read_table

WINDOW = 35
ANCHOR = 8


def anchored_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each run of windows with a common anchor: the anchor's hash, first window and number of windows."""
    for batch in batches:
        for at, texts in Texts.blocks(batch.column("text")):
            words = texts.words()
            anchor, start, length = runs_by_anchor(words.hashes, words.first, WINDOW, ANCHOR)
            row = np.searchsorted(words.first, start, "right") - 1
            yield rows_of(batch, at, row, anchor=anchor.view(np.int64), start=(start - words.first[row]).astype(np.int32),
                          length=length.astype(np.int32))


def candidate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and place of each window in the runs that a row lists in ``starts`` and ``lengths``."""
    for batch in batches:
        for at, texts in Texts.blocks(batch.column("text")):
            words = texts.words()
            place = listed_windows(batch, at, words.first)
            row = np.searchsorted(words.first, place, "right") - 1
            yield rows_of(batch, at, row, hash=rolling(words.hashes, WINDOW)[place].view(np.int64),
                          start=(place - words.first[row]).astype(np.int32))


def _kept_text(texts: pa.Array, starts: pa.Array) -> pa.Array:
    kept, n_words, n_removed = [], [], []
    for at, block in Texts.blocks(texts):
        words = block.words()
        own = starts[at].fill_null([]) if starts.null_count else starts[at]
        place = own.flatten().to_numpy() + np.repeat(words.first[:-1], np.diff(own.offsets.to_numpy()))
        keep = ~covered(place, WINDOW, len(words.hashes))
        data = block.data.tobytes()
        for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
            own_words = zip(words.starts[a:b][keep[a:b]].tolist(), words.ends[a:b][keep[a:b]].tolist(), strict=True)
            kept.append(b" ".join([data[s:e] for s, e in own_words]).decode())
        n_words.append(words.counts)
        n_removed.append(words.counts - np.diff(np.concatenate([[0], np.cumsum(keep)])[words.first]))
    counts = [pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (n_words, n_removed)]
    return pa.StructArray.from_arrays([*counts, pa.array(kept, pa.string())], ["n_words", "n_removed", "kept"])


def remove_repeated_windows(documents: DataFrame) -> DataFrame:
    """(``doc_id``, ``n_words``, ``n_removed``, ``kept``) for every row of ``documents`` (``doc_id``, ``text``).

    A word goes if a run of 35 words around it also starts anywhere else, in the same text or another; runs
    are judged on the input, so every copy goes. ``kept`` joins the remaining words by one space. Null texts
    have no words. Repeated rows are copies of each other. An empty table gives an empty result.

    Hashes have 64 bits, so among n repeated
    candidates about n * n / 2**65 pairs are taken for equal by chance.
    """
    rows = keyed_rows(documents)
    runs = rows.mapInArrow(anchored_runs, "id long, tag int, anchor long, start int, length int")
    repeated = runs.groupBy("anchor").count().where("count > 1").select("anchor")
    listed = saved(runs.join(repeated, "anchor").groupBy(*KEY)
                   .agg(F.collect_set(F.struct("start", "length")).alias("runs"))
                   .select(*KEY, F.col("runs.start").alias("starts"), F.col("runs.length").alias("lengths")), "windows")
    windows = (rows.join(listed, list(KEY)).select(*KEY, "text", "starts", "lengths")
               .mapInArrow(candidate_windows, "id long, tag int, hash long, start int"))
    copied = windows.groupBy("hash").count().where("count > 1").select("hash")
    removed = saved(windows.join(copied, "hash").groupBy(*KEY).agg(F.collect_set("start").alias("removed")), "windows")
    kept = F.arrow_udf(_kept_text, "struct<n_words: long, n_removed: long, kept: string>")("text", "removed")
    return rows.join(removed, list(KEY), "left").select("doc_id", kept.alias("result")).select("doc_id", "result.*")


def without_repeated_windows(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document is repeated passages, with a digest of what stays."""
    result = remove_repeated_windows(read_table(spark, base, "documents"))
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
