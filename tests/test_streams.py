"""Streaming jobs: results equal the batch jobs, restarts and replays add nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from contrail.operators.decode import decode
from contrail.plans import sentiment, streams
from contrail.plans.common import glossary_backend, tables, topic
from contrail.schemas import SCORED_FIELDS, TRANSFORMED_FIELDS
from contrail.sources import fs
from contrail.sources.stores import DocumentStore, KeyedTable
from contrail.sources.topics import FileTopic
from contrail.streaming import jobs


def _multiset(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def _fresh():
    return tempfile.mkdtemp(prefix="contrail-stream-")


def test_raw_to_sentiment_equals_batch(spark, base):
    batch = sentiment.score_raw_reviews(spark, base)
    streamed = streams.stream_score_raw_reviews(spark, base)
    assert _multiset(streamed, SCORED_FIELDS) == _multiset(batch, SCORED_FIELDS)


def test_transform_in_many_batches_and_restart(spark, base, tmp_path):
    # The raw topic is split into several files so the stream reads it in several batches.
    t = tables(spark, base)
    src_dir = str(tmp_path / "raw")
    topic(t, "review_messages").read(spark).repartition(5).write.parquet(src_dir)
    src = FileTopic(src_dir, max_files_per_trigger=1)
    run = _fresh()
    dst = FileTopic(f"{run}/topic")
    args = (spark, src, dst, glossary_backend(t), t.language_codes(), t.translation_memory(), f"{run}/ck")
    q = jobs.run_transform(*args)
    jobs.await_all(q)
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) == 5
    first = decode(dst.read(spark), "transformed", keep=())
    n = first.count()
    jobs.await_all(jobs.run_transform(*args))
    again = decode(dst.read(spark), "transformed", keep=())
    assert again.count() == n == spark.read.parquet(src_dir).count()
    one_batch = streams.stream_transform_reviews(spark, base)
    assert _multiset(again, TRANSFORMED_FIELDS) == _multiset(one_batch, TRANSFORMED_FIELDS)


def test_sentiment_stream_restart_adds_nothing(spark, base):
    t = tables(spark, base)
    run = _fresh()
    dst = FileTopic(f"{run}/topic")
    for _ in range(2):
        jobs.await_all(jobs.run_sentiment(spark, topic(t, "translated_messages"), dst, t.lexicon(), f"{run}/ck"))
    assert dst.read(spark).count() == topic(t, "translated_messages").read(spark).count()


def test_document_store_is_idempotent(spark, base):
    t = tables(spark, base)
    run = _fresh()
    store = DocumentStore(f"{run}/store")
    for _ in range(2):
        jobs.await_all(jobs.run_store(spark, topic(t, "scored_messages"), store, f"{run}/ck"))
    docs = store.read(spark)
    expected = decode(topic(t, "scored_messages").read(spark), "scored").where(F.col("sentiment_result") == "Negative").count()
    assert docs.count() == expected
    # a replayed batch id is skipped
    again = docs.drop("batch").limit(1)
    assert [store.write_batch(again, 0), store.write_batch(again, 0)] == [True, False]


def test_keyed_table_newest_wins_in_any_order(spark):
    run = _fresh()
    table = KeyedTable(f"{run}/t", ["k"], ["ts"])
    newer = spark.createDataFrame([("a", 2, "new"), ("b", 1, "b1")], "k string, ts int, v string")
    older = spark.createDataFrame([("a", 1, "old"), ("c", 5, "c5")], "k string, ts int, v string")
    assert table.merge_batch(newer, 0)
    assert table.merge_batch(older, 1)
    assert not table.merge_batch(older, 1)
    got = {r.k: r.v for r in table.read(spark).collect()}
    assert got == {"a": "new", "b": "b1", "c": "c5"}


def test_serving_table_is_partitioned_and_viewable(spark, base):
    served = streams.serve_scored_reviews(spark, base)
    assert spark.table(streams.SCORED_SERVING_VIEW).count() == served.count()
    pruned = served.where(F.col("flight_month") == "2024-01")
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(flight_month" in plan


def test_serving_table_has_few_files_a_month(spark, base, tmp_path):
    records = topic(tables(spark, base), "scored_messages").read(spark)
    records.repartition(40).write.parquet(f"{tmp_path}/topic")
    jobs.await_all(jobs.run_serve(spark, FileTopic(f"{tmp_path}/topic"), "scored", f"{tmp_path}/table", f"{tmp_path}/checkpoint"))
    served = streams.served_table(spark, f"{tmp_path}/table", "scored")
    assert served.count() == records.count()
    for month in os.listdir(tmp_path / "table"):
        if month.startswith("flight_month="):
            assert len([f for f in os.listdir(tmp_path / "table" / month) if f.endswith(".parquet")]) <= jobs.FILES_PER_MONTH


def test_snapshot_replaces_and_single_file(spark, base):
    from contrail.plans import exports
    first = exports.export_scored_snapshot(spark, base).count()
    second = exports.export_scored_snapshot(spark, base, single_file=True)
    assert second.count() == first
    path = exports.snapshot_path(spark, base)
    files = [f for f in os.listdir(path.replace("file:", "")) if f.endswith(".parquet")]
    assert len(files) == 1


def test_memory_tap_shows_stage_rows(spark, base):
    t = tables(spark, base)
    stream = decode(topic(t, "scored_messages").read_stream(spark), "scored", keep=())
    q = jobs.tap(stream, "memory", "scored_tap")
    jobs.await_all(q)
    assert spark.table("scored_tap").count() == topic(t, "scored_messages").read(spark).count()


def test_served_lookup_prunes_and_pushes(spark, base):
    from contrail.plans import lookup
    served = streams.lookup_served_reviews(spark, base, "Nimbus Airways", "2024-01")
    jvm = spark.sparkContext._jvm
    plan = jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(served._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(flight_month" in plan and "StartsWith(flight_month" in plan
    assert "EqualTo(sentiment_result,Negative)" in plan and "StringStartsWith(flight_date,2024-01)" in plan
    assert "EqualTo(airline,Nimbus Airways)" in plan
    direct = lookup.lookup_negative_reviews(spark, base, "Nimbus Airways", "2024-01")
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted((tuple(r) for r in served.collect()), key=key) == sorted((tuple(r) for r in direct.collect()), key=key)


def test_keyed_table_compaction_keeps_newest(spark):
    run = _fresh()
    table = KeyedTable(f"{run}/t", ["k"], ["ts"], compact_every=2)
    rows = [[("a", 1, "a1")], [("a", 3, "a3"), ("b", 1, "b1")], [("a", 2, "a2")], [("b", 0, "b0"), ("c", 1, "c1")]]
    for i, batch in enumerate(rows):
        assert table.merge_batch(spark.createDataFrame(batch, "k string, ts int, v string"), i)
    assert any(d.startswith("base=") for d in os.listdir(f"{run}/t"))
    assert {r.k: r.v for r in table.read(spark).collect()} == {"a": "a3", "b": "b1", "c": "c1"}


def test_new_file_after_restart_is_read_once(spark, base, tmp_path):
    t = tables(spark, base)
    records = topic(t, "translated_messages").read(spark)
    first, second = records.randomSplit([0.5, 0.5], seed=3)
    src_dir = str(tmp_path / "src")
    first.write.parquet(src_dir)
    n_first = spark.read.parquet(src_dir).count()
    src = FileTopic(src_dir)
    run = _fresh()
    dst = FileTopic(f"{run}/topic")
    jobs.await_all(jobs.run_sentiment(spark, src, dst, t.lexicon(), f"{run}/ck"))
    n1 = dst.read(spark).count()
    second.write.mode("append").parquet(src_dir)
    jobs.await_all(jobs.run_sentiment(spark, src, dst, t.lexicon(), f"{run}/ck"))
    jobs.await_all(jobs.run_sentiment(spark, src, dst, t.lexicon(), f"{run}/ck"))
    assert n1 == n_first
    assert dst.read(spark).count() == spark.read.parquet(src_dir).count()


def test_chained_jobs_equal_one_job(spark, base):
    t = tables(spark, base)
    run = _fresh()
    translated = FileTopic(f"{run}/translated")
    scored = FileTopic(f"{run}/scored")
    jobs.await_all(jobs.run_transform(spark, topic(t, "review_messages"), translated, glossary_backend(t),
                                      t.language_codes(), t.translation_memory(), f"{run}/ck1"))
    jobs.await_all(jobs.run_sentiment(spark, translated, scored, t.lexicon(), f"{run}/ck2"))
    chained = decode(scored.read(spark), "scored", keep=(), typed_scores=True)
    direct = sentiment.score_raw_reviews(spark, base)
    assert _multiset(chained, SCORED_FIELDS) == _multiset(direct, SCORED_FIELDS)


def test_served_table_tells_empty_months_from_missing_ones(spark):
    path = f"{_fresh()}/served"
    rows = [("1", ""), ("2", None), ("3", "2024-01-05")]
    (spark.createDataFrame(rows, "col_index string, flight_date string").selectExpr("*", "substr(flight_date, 1, 7) AS flight_month")
     .write.partitionBy("flight_month").parquet(path))
    served = streams.served_table(spark, path, "transformed")
    assert {r.col_index: r.flight_month for r in served.collect()} == {"1": "", "2": None, "3": "2024-01"}


def test_rows_of_a_slow_writer_count_after_a_new_base(spark, tmp_path, monkeypatch):
    def rows(key, version):
        return spark.createDataFrame([(key, version)], "key string, version int")
    table = KeyedTable(f"{tmp_path}/table", ["key"], ["version"], compact_every=3)
    publish = fs.publish

    def meanwhile(spark, staged, final):
        """While the first log waits to be published, others write enough for a new base."""
        monkeypatch.setattr(fs, "publish", publish)
        for i in range(1, 5):
            table.merge_batch(rows("b", i), i)
        return publish(spark, staged, final)
    monkeypatch.setattr(fs, "publish", meanwhile)
    table.merge_batch(rows("a", 1), 0)
    assert any(d.startswith("base=") for d in fs.list_dirs(spark, table.path))
    for _ in range(2):
        assert sorted(tuple(r) for r in table.read(spark).collect()) == [("a", 1), ("b", 4)]
        table.compact(spark)
