"""Linking records that share keys into clusters, without emitting all pairs.

Clusters are connected components, found by alternating two star operations: every node hangs its larger
neighbours, then its smaller ones, on the least node it knows. Links shrink to one star per component in a number
of rounds that grows with the logarithm of the longest chain. A node with very many links is never gathered
in one task: its least neighbour is aggregated map-side, and adaptive execution can split the join.

Similar texts are looked for in lists of texts that share a key. A short list is compared pair by pair. A long one
is first compared with its most central text; then only texts that are still apart are compared, in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import literals as lit
from contrail.functions.text import WORD_PATTERN
from contrail.session import ensure_checkpoint_dir, saved

SHORT_LIST = 24
BLOCK_NODES = 4096
BLOCK_VALUES = 1 << 19


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``label``) for every node of ``links`` (``a``, ``b``) that is not the least of its component;
    ``label`` is the least one. Nodes must be orderable (a struct works); links to null are ignored."""
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.where("a IS NOT NULL AND b IS NOT NULL AND a != b")
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label")).distinct().checkpoint())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "label"))).first()
        if now == state or not now[0]:
            return edges
        state = now
        both = edges.unionAll(edges.select("label", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("label"))
        lowest = larger.groupBy("node").agg(F.min("label").alias("least"))
        smaller = larger.join(lowest, "node").select(F.col("label").alias("node"), F.col("least").alias("label"))
        edges = smaller.where("node != label").unionAll(lowest).distinct().checkpoint()


def connected_components(memberships: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, label): the least node of each node's component, where nodes that share a key are linked.
    ``memberships`` holds (node, key) rows; nodes without keys should be added by the caller."""
    rows = memberships.select(F.col(node).alias("a"), F.col(key).alias("key")).where(F.col("key").isNotNull()).distinct()
    first = rows.groupBy("key").agg(F.min("a").alias("b"))
    linked = components(rows.join(first, "key").select("a", "b"))
    return (rows.select(F.col("a").alias("node")).distinct().join(linked, "node", "left")
            .select("node", F.coalesce("label", "node").alias("label")))


def first_pairs(listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (``a`` < ``b``) to compare first from lists (``list``, ``node``, ``common``), and the rows of long lists.

    Nodes of a short list all meet each other, those of a long one its node with the most in ``common`` with others:
    an original has more in common with its copies than they have with each other.
    """
    sizes = listed.groupBy("list").agg(F.count("*").alias("nodes"), F.max_by("node", "common").alias("leader")).where("nodes > 1")
    rows = listed.join(sizes, "list")
    short = rows.where(F.col("nodes") <= SHORT_LIST).select("list", "node")
    pairs = short.alias("x").join(short.alias("y"), "list").where("x.node < y.node").select("x.node", "y.node")
    long = rows.where(F.col("nodes") > SHORT_LIST)
    led = long.where("node != leader").select(F.least("node", "leader"), F.greatest("node", "leader"))
    return pairs.unionAll(led).toDF("a", "b"), long.drop("nodes", "leader")


def _alike(table: pa.Table, percent: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each row that is ``apart``, the other rows of a block whose sets have ``percent`` of all values in common."""
    sets = table.column("set").combine_chunks()
    ends = sets.offsets.to_numpy() - sets.offsets[0].as_py()
    size = np.diff(ends)
    different, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    apart = table.column("apart").to_numpy()
    listed = np.flatnonzero(~apart)
    inside = codes[np.repeat(~apart, size)]
    starts = np.cumsum(size[listed]) - size[listed]
    held = np.zeros(len(different), np.int32)
    for i in np.flatnonzero(apart) if len(listed) else ():
        own = codes[ends[i]:ends[i + 1]]
        held[own] = 1
        shared = np.add.reduceat(held[inside], starts)
        held[own] = 0
        yield i, listed[100 * shared >= percent * (size[i] + size[listed] - shared)]


def _compare_apart(lists: DataFrame, labels: DataFrame, sets: DataFrame, schema: str, compare: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """``compare`` for blocks in which each node outside the largest component of its list meets the whole list.

    Blocks are as large as memory allows, by the ``size`` of the sets, so that few of them share a row.
    """
    rows = (lists.select("list", "node", "size").join(labels, "node", "left")
            .select("list", "node", "size", F.xxhash64(F.coalesce("label", "node")).alias("component")))
    part = F.greatest(F.lit(1 / BLOCK_NODES), F.col("size") / BLOCK_VALUES)
    sizes = (rows.groupBy("list", "component").agg(F.sum(part).alias("blocks")).groupBy("list")
             .agg(F.max_by("component", "blocks").alias("largest"), F.sum("blocks").alias("all"), F.max("blocks").alias("joined"), F.count("*").alias("components"))
             .where("components > 1")
             .select("list", "largest", F.ceil(F.col("all") - F.col("joined")).alias("m"), F.ceil("all").alias("n")))
    rows = saved(rows.join(sizes, "list"), "apart")
    dealt = F.xxhash64("node")
    apart = rows.where("component != largest").select(
        "list", "node", "component", F.lit(True).alias("apart"), F.pmod(dealt, "m").alias("x"), F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("y"))
    whole = rows.select(
        "list", "node", "component", F.lit(False).alias("apart"), F.explode(F.sequence(F.lit(0), F.col("m") - 1)).alias("x"), F.pmod(dealt, "n").alias("y"))
    return apart.unionAll(whole).join(sets, "node").groupBy("list", "x", "y").applyInArrow(compare, schema)


def likely_apart(lists: DataFrame, labels: DataFrame, sketches: DataFrame, percent: float) -> DataFrame:
    """The (``list``, ``node``) of ``lists`` whose sketch (``node``, ``set``) is like that of a node of the same list in another component."""
    def compare(table: pa.Table) -> pa.Table:
        component = table.column("component").to_numpy()
        likely = np.zeros(len(table), bool)
        for i, others in _alike(table, percent):
            others = others[component[others] != component[i]]
            likely[others] = True
            likely[i] |= len(others) > 0
        return table.select(["list", "node"]).filter(pa.array(likely))

    return _compare_apart(lists, labels, sketches, _schema(lists, "list", "node"), compare).distinct()


def links_apart(lists: DataFrame, labels: DataFrame, sets: DataFrame, percent: float) -> DataFrame:
    """The links (``a``, ``b``) that join all nodes of a list with similar sets, where ``labels`` do not do so yet.

    ``lists`` holds (``list``, ``node``, ``size`` of the node's set), ``labels`` the components so far and ``sets`` (``node``,
    ``set``). Two nodes are linked if at least ``percent`` of the values of their sets, taken together, are in both. A block gives one link
    for each two components that it joins, however many of their nodes are alike.
    """
    def compare(table: pa.Table) -> pa.Table:
        component = table.column("component").to_numpy().copy()
        a, b = [], []
        for i, others in _alike(table, percent):
            others = others[component[others] != component[i]]
            joined, first = np.unique(component[others], return_index=True)
            a += [i] * len(first)
            b += others[first].tolist()
            if len(joined):
                component[np.isin(component, joined)] = component[i]
        node = table.column("node")
        return pa.table({"a": pc.take(node, pa.array(a, pa.int64())), "b": pc.take(node, pa.array(b, pa.int64()))})

    kind = lists.schema["node"].dataType.simpleString()
    return _compare_apart(lists, labels, sets, f"a {kind}, b {kind}", compare)


def _schema(df: DataFrame, *names: str) -> str:
    return ", ".join(f"{name} {df.schema[name].dataType.simpleString()}" for name in names)


def with_shingles(df: DataFrame, text_col: str, shingle: int = 3, out_col: str = "shingles") -> DataFrame:
    """Add the distinct hashed word ``shingle``-grams of ``text_col``. A text with fewer words has one shingle, its
    whole word sequence; a text without words has NULL. The generator keeps the word array computed once per row."""
    words = df.select("*", F.inline(F.array(F.struct(
        F.expr(f"regexp_extract_all({lit.ident(text_col)}, {lit.string(WORD_PATTERN)}, 0)").alias("_w")))))
    parts = ", ".join(f"_w[_i + {j}]" for j in range(shingle))
    hashes = (f"CASE WHEN size(_w) >= {shingle} THEN array_distinct(transform(sequence(0, size(_w) - {shingle}), "
              f"_i -> xxhash64({parts}))) WHEN size(_w) > 0 THEN array(xxhash64(_w)) END")
    return words.withColumn(out_col, F.expr(hashes)).drop("_w")


def band_keys(shingles: str, bands: int, rows: int) -> Column:
    """One key per band of ``rows`` MinHash values; texts sharing any key are candidates (the usual LSH
    amplification). Shingles are hashes already, so multiplying them by an odd number gives each value its own order."""
    factors = np.multiply.accumulate(np.full(bands * rows, 0x9E3779B97F4A7C15, np.uint64)).reshape(bands, rows)

    def keys(sets: pa.Array) -> pa.Array:
        held = pc.fill_null(pc.greater(pc.list_value_length(sets), 0), False).to_numpy(zero_copy_only=False)
        filled = sets.filter(pa.array(held))
        values = filled.flatten().to_numpy().view(np.uint64)
        starts = filled.offsets.to_numpy()[:-1] - filled.offsets[0].as_py()
        found = np.zeros((len(filled), bands), np.uint64)
        for band, own in enumerate(factors if len(filled) else ()):
            found[:, band] = band
            for factor in own:
                found[:, band] = (found[:, band] ^ found[:, band] >> np.uint64(32)) * factors[0, 0] + np.minimum.reduceat(values * factor, starts)
        listed = pa.ListArray.from_arrays(pa.array(np.arange(len(filled) + 1, dtype=np.int32) * bands), pa.array(found.ravel().view(np.int64)))
        return listed.take(pa.array(np.cumsum(held) - 1, mask=~held))

    return F.arrow_udf(keys, "array<long>")(shingles)


def near_duplicate_groups(df: DataFrame, text_col: str, node: Column, bands: int = 16, rows: int = 4,
                          shingle: int = 3, similarity: float = 0.7) -> DataFrame:
    """(node, label, group_size, text) for rows whose texts are near copies of another row's, linked transitively;
    ``label`` is the group's least node. Texts without words belong to no group.

    Each different text is sketched once. Texts that share a MinHash band are linked if their shingle sets have a
    Jaccard similarity of ``similarity`` or more. In a band that many texts share, all are compared with the most
    central one, and with each other only as far as they are still apart.
    """
    nodes = df.select(node.alias("node"), F.col(text_col).alias("text"))
    different = nodes.where("text IS NOT NULL").groupBy("text").agg(F.min("node").alias("first"))
    texts = saved(with_shingles(different, "text", shingle).where("shingles IS NOT NULL"), "shingled_texts")
    keyed = texts.select("first", F.explode(band_keys("shingles", bands, rows)).alias("list"))
    shared_keys = keyed.groupBy("list").agg(F.count("*").alias("texts")).where("texts > 1")
    common = F.sum("texts").over(Window.partitionBy("first"))
    pairs, long = first_pairs(saved(keyed.join(shared_keys, "list").select("list", F.col("first").alias("node"), common.alias("common")), "bands"))
    sets = texts.select("first", "shingles")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    alike = (pairs.distinct().join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
             .where(shared >= similarity * (F.size("of_a") + F.size("of_b") - shared)))
    joined = components(alike.select("a", "b"))
    sized = long.join(sets.select(F.col("first").alias("node"), F.size("shingles").alias("size")), "node")
    joined = components(joined.toDF("a", "b").unionAll(links_apart(sized, joined, sets.toDF("node", "set"), 100 * similarity)))
    labels = texts.select("text", F.col("first").alias("node")).join(joined, "node", "left")
    grouped = nodes.join(labels.select("text", F.coalesce("label", "node").alias("label")), "text")
    sizes = grouped.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes.where(F.col("group_size") >= 2), "label").select("node", "label", "group_size", "text")
