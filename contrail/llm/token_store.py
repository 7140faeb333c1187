"""Token ids in ORC files, sorted by document id or in another order, such as that of training.

ORC keeps integers run-length encoded in stripes, each with a row index and a Bloom filter on the document
id: many tasks can read the stripes of one file, and a lookup by id skips nearly all of them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm.words import IS_SPACE, Texts
from contrail.session import run_dir
from contrail.sources.tables import read_table

END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 400_000
JOINED_WORDS = 50
# Larger blocks repeat more of their words.
ENCODED_BYTES = 4 << 20
ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.create.index": "true", "orc.row.index.stride": "1000",
               "orc.stripe.size": str(16 << 20), "compression": "zstd"}
_IS_SIGN = np.isin(np.arange(256), list(b".,;:!?#*$%&"))
_IS_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
# Second bytes of the letters from U+00C0 to U+00FF: all but the signs for times and divided by.
_IS_ACCENTED = np.isin(np.arange(256), [x for x in range(0x80, 0xC0) if x not in (0x97, 0xB7)])


def _signs(data: np.ndarray) -> np.ndarray:
    """Positions of signs right after a letter. A token begins there, so a word is looked up without its signs."""
    at = np.flatnonzero(_IS_SIGN[data])
    at = at[at > 1]
    last = data[at - 1]
    return at[_IS_LETTER[last] | (_IS_ACCENTED[last] & (data[at - 2] == 0xC3))]


class WordEncoder:
    """Encodes blocks of texts, each different word once, and remembers the ids of recent words.

    White space always ends a token of this kind of vocabulary, so the ids of a text are those of its words
    in a row. Texts repeat words a lot, and a worker process serves many tasks.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.ids: dict[str, bytes] = {}
        # A token of its own between white space, so its id tells the words of a joined text apart.
        (self.bar_id,) = self.tokenizer.encode("|", add_special_tokens=False).ids

    def learn(self, words: Iterable[str]) -> None:
        """Remember the ids of new words. Joined by bars, many words take one call; those with a bar have their own."""
        new = [word for word in words if word not in self.ids]
        plain = [word for word in new if "|" not in word]
        joined = [" | ".join([*plain[i:i + JOINED_WORDS], ""]) for i in range(0, len(plain), JOINED_WORDS)]
        found = [encoded.ids for encoded in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
        flat = np.fromiter(chain.from_iterable(found), np.int32)
        data, ends = flat.tobytes(), 4 * np.flatnonzero(flat == self.bar_id)
        self.ids.update(zip(plain, (data[a:b] for a, b in zip([0, *(ends[:-1] + 4).tolist()], ends.tolist())), strict=True))
        for word in new if len(plain) < len(new) else ():
            if "|" in word:
                self.ids[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.int32).tobytes()

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block with ``end_id`` after each, and the number of ids of each text."""
        signs = _signs(texts.data)
        starts, ends = (np.sort(np.concatenate([at, signs]), kind="stable") for at in texts.word_bounds())
        bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        letters = texts.data[~IS_SPACE[texts.data]]
        words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
        coded = words.dictionary_encode()
        different, code = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        if len(self.ids) > CACHED_WORDS:
            for word in list(islice(self.ids, CACHED_WORDS // 2)):
                del self.ids[word]
        self.learn(different)
        known = [self.ids[word] for word in different]
        table = np.frombuffer(b"".join(known), np.int32)
        sizes = np.array([len(ids) // 4 for ids in known], np.int64)
        begin, size = (np.cumsum(sizes) - sizes)[code], sizes[code]
        before = np.concatenate([[0], np.cumsum(size)])
        counts = np.diff(before[np.searchsorted(starts, texts.offsets)]) + 1
        out = np.full(counts.sum(), end_id, np.int32)
        inner = np.ones(len(out), bool)
        inner[np.cumsum(counts) - 1] = False
        out[inner] = table[np.repeat(begin - before[:-1], size) + np.arange(before[-1])]
        return out, counts


@cache
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker process, without threads of its own: Spark runs a task on every core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_json)


def token_ids(text: str, tokenizer_json: str, end_id: int = END_ID) -> Column:
    """Ids of a text and ``end_id`` after them, as an array of int; a null text has the end id alone."""
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(tokenizer_json)
        blocks = [encoder.encode(block, end_id) for _, block in Texts.blocks(texts, ENCODED_BYTES)]
        ids = np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in blocks)])
        offsets = np.cumsum(np.concatenate([[0], *(counts for _, counts in blocks)]), dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))

    return F.arrow_udf(encode, "array<int>")(text)


def write_tokens(documents: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID, order: str = "doc_id") -> None:
    """Write (``doc_id``, ``shard``, ``place``, ``n_tokens``, ``tokens``) for every row of ``documents`` to the new folder ``path``.

    Shards hold ranges of ``order``, so shard by shard the files are in its ascending order, null first. Rows
    that share a value stay together, ordered by a hash of their text. ``place`` rises from row to row.
    """
    (documents.select(*dict.fromkeys(["doc_id", order]), "text").repartitionByRange(order, F.xxhash64("text"))
     .sortWithinPartitions(order, F.xxhash64("text"))
     .select("doc_id", F.spark_partition_id().alias("shard"), F.monotonically_increasing_id().alias("place"),
             token_ids("text", tokenizer_json, end_id).alias("tokens"))
     .select("doc_id", "shard", "place", F.size("tokens").alias("n_tokens"), "tokens")
     .write.options(**ORC_OPTIONS).orc(path))


def _crc32(tokens: pa.Array) -> pa.Array:
    values = np.ascontiguousarray(tokens.values.to_numpy(zero_copy_only=False), "<i4")
    ends = tokens.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64())


def read_document(spark: SparkSession, path: str, doc_id: int) -> DataFrame:
    """The ``tokens`` of one document. Its id reaches the scan, which skips stripes by their ranges and Bloom filters."""
    return spark.read.orc(path).where(F.col("doc_id") == doc_id).select("tokens")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """(``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``) of every document in a folder of token files.

    ``start`` counts the ids of all documents before it. Sums run within a shard; only one total per shard
    meets in a single task.
    """
    rows = spark.read.orc(path).select("doc_id", "shard", "place", F.col("n_tokens").cast("long").alias("n_tokens"),
                                       F.arrow_udf(_crc32, "long")("tokens").alias("ids_crc32"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals = (spark.read.orc(path).groupBy("shard").agg(F.sum("n_tokens").alias("total"))
              .select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start")))
    within = Window.partitionBy("shard").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(totals, "shard").select(
        "doc_id", (F.col("shard_start") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).alias("start"),
        "n_tokens", "ids_crc32")


def export_tokens(documents: DataFrame, tokenizer_dir: str | None = None, order: str = "doc_id") -> DataFrame:
    """Write the tokens of ``documents`` by ``order`` below the shared folder and return the index read from the files."""
    spark = documents.sparkSession
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer_json = file.read()
    path = run_dir(spark, "tokens")
    write_tokens(documents, path, tokenizer_json, order=order)
    return read_index(spark, path)


def exported_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token files of all documents, with the place and checksum of each document in them."""
    return export_tokens(read_table(spark, base, "documents"))
