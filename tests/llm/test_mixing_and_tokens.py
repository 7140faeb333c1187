import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from corpus import SCHEMA, documents, odd_texts, words
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from contrail.llm.mixing import mix, plan_mix
from contrail.llm.token_store import TOKENIZER_FILE, export_tokens, read_document, read_index, write_tokens


def targets(sizes):
    """Fill sources by weight, one limit at a time."""
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    left, open_, result = sum(sizes.values()), set(sizes), {}
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > 3 * sizes[s]}
        result |= {s: 3 * sizes[s] for s in full} if full else {s: share * weight[s] for s in open_}
        left -= sum(3 * sizes[s] for s in full)
        open_ = open_ - full if full else set()
    return result


def test_every_source_gives_its_target(spark):
    rows = [(i, " ".join(words(i, i % 50)), source, "x") for i, source in
            enumerate(["a"] * 300 + ["b"] * 4 + ["é"] * 40 + [None] * 20 + [""] * 30)]
    docs = spark.createDataFrame([*rows, rows[5], (None, None, "a", "x")], "doc_id long, text string, source string, size string")
    plan = plan_mix(docs).select("document.source", "size", "source_size", "target", "whole", "rest").collect()
    sizes = {r.source: r.source_size for r in plan}
    assert len(plan) == docs.count()
    for source, target in targets(sizes).items():
        own = [r for r in plan if r.source == source]
        taken = [r.whole * r.size + r.rest for r in own]
        assert own[0].target == pytest.approx(target) and abs(sum(taken) - target) <= 1
        assert all(t <= 3 * r.size for t, r in zip(taken, own, strict=True))
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    mixed = mixed.collect()
    assert {(r.doc_id, r.text) for r in mixed} <= {(r.doc_id, r.text) for r in docs.collect()}
    for source, target in targets(sizes).items():
        assert abs(sum(len(r.text.split()) for r in mixed if r.source == source) - target) <= 25
    assert mix(spark.createDataFrame([], SCHEMA)).collect() == []


def test_tokens_read_back_as_encoded(spark):
    texts = [*odd_texts(), "It's <|endoftext|> THE énd of 3 \x1c x", "Σίγμα ΣΑΣ"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    start = 0
    for text, row in zip(texts, export_tokens(documents(spark, texts)).orderBy("doc_id").collect(), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert export_tokens(spark.createDataFrame([], SCHEMA)).collect() == []


def test_rows_that_share_an_id_have_their_own_place(spark, tmp_path):
    tokenizer = (Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE).read_text(encoding="utf-8")
    docs = spark.createDataFrame([(i // 5, " ".join(words(i, 1 + i * 7 % 11))) for i in range(60)], "doc_id long, text string")
    write_tokens(docs, f"{tmp_path}/tokens", tokenizer)
    stored = [i for r in spark.read.orc(f"{tmp_path}/tokens").orderBy("shard", "place").collect() for i in r.tokens]
    index = read_index(spark, f"{tmp_path}/tokens").collect()
    assert sorted(r.start for r in index)[0] == 0 and len({r.start for r in index}) == 60
    for row in index:
        assert zlib.crc32(np.array(stored[row.start:row.start + row.n_tokens], "<u4").tobytes()) == row.ids_crc32


def test_lookup_of_one_document_skips_the_others(spark, tmp_path):
    tokenizer = (Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE).read_text(encoding="utf-8")
    write_tokens(spark.range(0, 40_000, 2).select(F.col("id").alias("doc_id"), F.lit("a few words").alias("text")), f"{tmp_path}/tokens", tokenizer)
    found = read_document(spark, f"{tmp_path}/tokens", 20_000)
    ids = Tokenizer.from_str(tokenizer).encode("a few words", add_special_tokens=False).ids
    assert [r.tokens for r in found.collect()] == [[*ids, 2]]
    plan = found._jdf.queryExecution().executedPlan()
    assert "EqualTo(doc_id,20000)" in plan.toString()
    # The scan hands on one index group of 1,000 rows at most.
    scans = plan.collectLeaves()
    while "rawPlan" not in dir(scans) and scans.apply(0).nodeName().startswith("Scan") is False:
        scans = scans.apply(0).executedPlan().collectLeaves()
    assert 1 <= scans.apply(0).metrics().apply("numOutputRows").value() <= 1000


def test_token_files_keep_the_training_order(spark, tmp_path):
    mix(documents(spark, [" ".join(words(i, 5 + i % 40)) for i in range(200)])).write.parquet(f"{tmp_path}/mixed")
    mixed = spark.read.parquet(f"{tmp_path}/mixed")
    in_order = [r.doc_id for file in sorted(tmp_path.glob("mixed/part-*")) for r in spark.read.parquet(str(file)).collect()]
    assert in_order != sorted(in_order)
    index = corpus_pipeline.token_files(spark, mixed, "").orderBy("start").collect()
    assert [r.doc_id for r in index] == in_order
    assert index[0].start == 0 and all(a.start + a.n_tokens == b.start for a, b in zip(index, index[1:], strict=False))
