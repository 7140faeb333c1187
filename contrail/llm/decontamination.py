"""Benchmark decontamination: short test items inside long documents, by MinHash containment search.

A sketch keeps an item's smallest shingle hashes. How many depends on its size: as many as it takes for any text that
contains the wanted share of the item to hold at least one of them. So a document finds its items through the sketches alone,
however long it is, and exact containment is counted for those candidates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.columns import spare_name
from contrail.llm.words import KEY, Texts, keyed_rows, windows
from contrail.session import saved
from contrail.sources.tables import read_table, sized_broadcast

SHINGLE = 5
CONTAINMENT = 0.8
# Hashes of item shingles are told to the tasks by this many leading bits, so what passes the driver has a fixed bound.
FILTER_BITS = 22
MAX_BROADCAST_ROWS = 1_000_000


def sketch_size(n_shingles: int, containment: float) -> int:
    """A text that contains the share ``containment`` of an item may lack all but so many of its shingles, less one."""
    return n_shingles - math.ceil(containment * n_shingles - 1e-9) + 1


def _item_shingles(containment: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in Texts.blocks(batch.column("text")):
                words = texts.words(fold_case=True)
                for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                    length = min(int(b - a), SHINGLE)
                    if length:
                        hashes = np.unique(windows(words.hashes[a:b], np.array([0, b - a]), length)[1])
                        n = len(hashes)
                        yield pa.record_batch({
                            "item_id": pc.take(batch.column("item_id")[at], pa.array(np.full(n, i))), "item": pc.take(batch.column("item")[at], pa.array(np.full(n, i))),
                            "length": np.full(n, length, np.int32), "n_shingles": np.full(n, n, np.int32), "hash": hashes.view(np.int64),
                            "sketched": np.arange(n) < sketch_size(n, containment)})
    return shingles


def _document_shingles(known: np.ndarray, lengths: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Distinct shingles of each text whose leading bits are ``known``."""
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in Texts.blocks(batch.column("text")):
                words = texts.words(fold_case=True)
                for length in lengths:
                    starts, hashes = windows(words.hashes, words.first, length)
                    likely = known[hashes >> np.uint64(64 - FILTER_BITS)]
                    text = np.searchsorted(words.first, starts[likely], "right") - 1
                    found = np.unique(np.rec.fromarrays([text, hashes[likely]], names="text,hash"))
                    row = pa.array(found["text"].astype(np.int64))
                    yield pa.record_batch([*(pc.take(batch.column(c)[at], row) for c in (*KEY, "doc_id")), pa.array(found["hash"].view(np.int64))],
                                          [*KEY, "doc_id", "hash"])
    return shingles


def find_leaks(documents: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(``id``, ``tag``, ``doc_id``, ``item_id``, ``n_shingles``, ``n_shared``, ``length``) for each item that a document contains.

    A document contains an item if it holds at least 80% of the item's distinct runs of five words, without case, anywhere in its text.
    An item of fewer words has one run, of all its words (``length`` tells how many). Items without words or id, and null and
    empty documents, match nothing. Equal rows are reported once; ``id`` and ``tag`` name the text, as in ``keyed_rows``.
    """
    listed = items.where("item_id IS NOT NULL").select("item_id", "text", F.xxhash64("item_id", "text").alias("item")).distinct()
    shingles = saved(listed.mapInArrow(_item_shingles(containment), "item_id long, item long, length int, n_shingles int, hash long, sketched boolean"), "items")
    known = np.zeros(1 << FILTER_BITS, bool)
    known[shingles.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("bits")).distinct().toArrow().column("bits").to_numpy()] = True
    lengths = [r.length for r in shingles.select("length").distinct().collect()]
    found = saved(keyed_rows(documents).mapInArrow(_document_shingles(known, lengths), "id long, tag int, doc_id long, hash long").distinct(), "leaks")
    shingles = sized_broadcast(shingles, MAX_BROADCAST_ROWS)
    candidates = found.join(shingles.where("sketched"), "hash").select(*KEY, "item").distinct()
    shared = (found.join(shingles, "hash").join(candidates, [*KEY, "item"], "left_semi")
              .groupBy(*KEY, "doc_id", "item_id", "item", "n_shingles", "length").agg(F.count("*").cast("int").alias("n_shared")))
    return (shared.where(F.col("n_shared") >= containment * F.col("n_shingles") - 1e-9)
            .select(*KEY, "doc_id", "item_id", "n_shingles", "n_shared", "length"))


def drop_leaking(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``documents`` that contain no item, with their columns; see ``find_leaks``.

    Items of fewer than five words are found in texts that have nothing to do with them, so they remove nothing.
    """
    leaking = sized_broadcast(saved(find_leaks(documents, items).where(F.col("length") == SHINGLE).select(*KEY).distinct(), "leaks"), MAX_BROADCAST_ROWS)
    names = {c: spare_name(documents, f"{c}_key") for c in KEY}
    key = dict(zip(names.values(), (F.coalesce("doc_id", F.xxhash64("text")), F.hash("text")), strict=True))
    return documents.withColumns(key).join(leaking.withColumnsRenamed(names), list(names.values()), "left_anti").select(*documents.columns)


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found in documents, so that neither is used to judge a model trained on the other."""
    found = find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return found.select("doc_id", "item_id", "n_shingles", "n_shared")
