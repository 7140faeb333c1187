"""Removal of repeated byte strings with a sparse, distributed suffix array.

A suffix array of every byte would be many times the corpus. Here suffixes start only at anchors: of the
100-byte strings in each 200-byte string, the one with the least hash. Equal strings have equal anchors at the
same place, so no repeat is missed. A suffix is a short sequence of tokens, hashes of its leading strings.
Sampled splitters range-partition suffixes by their tokens, each partition sorts its own, and neighbours, across
partition boundaries too, tell how many leading tokens they share.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.words import (BYTE_VALUES, KEY, Texts, keyed_rows, listed_windows, rolling, rows_of, runs_by_anchor,
                                span_hashes)
from contrail.session import saved
from contrail.sources.tables import read_table

LENGTH = 200
ANCHOR = 100
BLOCK_BYTES = 2 << 20


def _shared(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Number of leading columns in which two tables of tokens agree, row by row."""
    return np.logical_and.accumulate(one == other, axis=1).sum(1)


def share_tokens(suffixes: DataFrame, tokens: list[str]) -> DataFrame:
    """Sort ``suffixes`` and add how many leading ``tokens`` each shares with the one ``before`` and ``after`` it.

    Only suffixes that share a token are returned. Ties are spread over partitions by the other columns, so a
    string in a third of all texts does not meet in one task. The driver compares the first and last suffix of
    each partition, and nothing else.
    """
    order = [*tokens, *(c for c in suffixes.columns if c not in tokens)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, held = TaskContext.get().partitionId(), None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if held is None else [held.select(batch.schema.names), batch]).combine_chunks()
            values = np.stack([table[name].to_numpy() for name in tokens], axis=1)
            shared = _shared(values[1:], values[:-1])
            before = np.concatenate([[-1 if held is None else held["before"][0].as_py()], shared])
            marked = (pa.record_batch(table.to_batches()[0].columns, table.schema.names)
                      .append_column("before", pa.array(before, pa.int32()))
                      .append_column("after", pa.array(np.concatenate([shared, [-1]]), pa.int32()))
                      .append_column("partition", pa.array(np.full(len(before), partition), pa.int32())))
            yield marked.slice(0, len(before) - 1).filter(pa.array((before != 0)[:-1] | (shared != 0)))
            held = marked.slice(len(before) - 1)
        if held is not None:
            yield held

    kinds = [f"{field.name} {field.dataType.simpleString()}" for field in suffixes.schema]
    marked = saved(suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(compare, ", ".join([*kinds, "before int", "after int", "partition int"])), "suffixes")
    edge = (F.col("before") == -1) | (F.col("after") == -1)
    edges = [row.asDict() for row in marked.where(edge).orderBy("partition", *order, F.col("after") == -1).collect()]
    for one, other in pairwise(edges):
        if one["after"] == -1 and other["before"] == -1:
            one["after"] = other["before"] = next((i for i, t in enumerate(tokens) if one[t] != other[t]), len(tokens))
    for row in edges:
        row |= {side: max(row[side], 0) for side in ("before", "after")}
    fixed = suffixes.sparkSession.createDataFrame([tuple(row[c] for c in marked.columns) for row in edges], marked.schema)
    return marked.where(~edge).unionAll(fixed).where("before > 0 OR after > 0").drop("partition")


def anchor_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One suffix per run of strings with a common anchor. Its tokens are hashes of the anchor and of all bytes
    that the run's strings cover; ``start`` and ``length`` tell where the strings start."""
    for batch in batches:
        for at, texts in Texts.blocks(batch.column("text"), BLOCK_BYTES):
            values = BYTE_VALUES[texts.data]
            anchor, start, length = runs_by_anchor(values, texts.offsets, LENGTH, ANCHOR)
            row = np.searchsorted(texts.offsets, start, "right") - 1
            context = span_hashes(values, start, start + length - 1 + LENGTH)
            yield rows_of(batch, at, row, anchor=anchor.view(np.int64), context=context.view(np.int64),
                          start=(start - texts.offsets[row]).astype(np.int32), length=length.astype(np.int32))


def single_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One suffix per string in the runs that a row lists in ``starts`` and ``lengths``, with the string's hash."""
    for batch in batches:
        for at, texts in Texts.blocks(batch.column("text"), BLOCK_BYTES):
            place = listed_windows(batch, at, texts.offsets)
            row = np.searchsorted(texts.offsets, place, "right") - 1
            yield rows_of(batch, at, row, string=rolling(BYTE_VALUES[texts.data], LENGTH)[place].view(np.int64),
                          start=(place - texts.offsets[row]).astype(np.int32))


def _without(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
    kept, counts = [], []
    for text, begin, length in zip(texts.to_pylist(), starts.to_pylist(), lengths.to_pylist(), strict=True):
        change = np.zeros(len(text) + 1, np.int64)
        if begin:
            np.add.at(change, begin, 1)
            np.add.at(change, np.add(begin, length) - 1 + LENGTH, -1)
        gone = np.cumsum(change[:-1]) > 0
        kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
        counts.append((len(text), int(gone.sum()), int((gone[1:] > gone[:-1]).sum() + gone[:1].sum())))
    columns = np.array(counts, np.int64).reshape(-1, 3).T
    return pa.StructArray.from_arrays([*map(pa.array, columns), pa.array(kept, pa.binary())], ["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(documents: DataFrame) -> DataFrame:
    """(``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``) for every row of ``documents``.

    A byte of a text, as UTF-8, goes if a 200-byte string around it also starts anywhere else, in the same text
    or another. Strings are judged on the input, so every copy goes. ``kept`` (binary) joins what remains and
    may cut a character; ``n_spans`` counts the removed stretches. Null texts are empty. Repeated rows are copies
    of each other. An empty table gives an empty result.

    Runs of strings whose bytes are all repeated need no closer look. Where only the anchor is shared, one text of
    each kind lists its strings one by one, and those are sorted and compared the same way. Tokens have 64 bits,
    so among n strings compared one by one about n * n / 2**65 pairs are taken for equal by chance.
    """
    rows = keyed_rows(documents)
    runs = share_tokens(rows.mapInArrow(anchor_suffixes, "id long, tag int, anchor long, context long, start int, length int"),
                        ["anchor", "context"])
    whole = runs.where("before = 2 OR after = 2").select(*KEY, "start", "length")
    unclear = _listed(runs.where("before = 1 OR after = 1"))
    strings = rows.join(unclear, list(KEY)).select(*KEY, "text", "starts", "lengths")
    single = share_tokens(strings.mapInArrow(single_suffixes, "id long, tag int, string long, start int"), ["string"])
    removed = _listed(whole.unionAll(single.select(*KEY, "start", F.lit(1))))
    result = F.arrow_udf(_without, "struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>")
    text = F.coalesce("text", F.lit("")).cast("binary")
    return (rows.join(removed, list(KEY), "left").select("doc_id", result(text, "starts", "lengths").alias("result"))
            .select("doc_id", "result.*"))


def _listed(runs: DataFrame) -> DataFrame:
    """The runs of each text as lists ``starts`` and ``lengths``."""
    return (runs.groupBy(*KEY).agg(F.collect_set(F.struct("start", "length")).alias("runs"))
            .select(*KEY, F.col("runs.start").alias("starts"), F.col("runs.length").alias("lengths")))


def without_repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """How many bytes of every document are repeated strings, with a digest of what stays."""
    result = remove_repeated_strings(read_table(spark, base, "documents"))
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
