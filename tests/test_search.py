"""Searching reviews by relevance, against plain Python over the same records."""

import math
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F
from test_raw_queries import base_path, bases
from test_service_jobs import SCORED, decoded, newest

from contrail.plans import streams
from contrail.sources.topics import FileTopic
from contrail.streaming import jobs, search
from contrail.streaming.corrected import record_changes

WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+(?:'\p{L}+)?")


def best_reviews(reviews, query, limit):
    texts = {r["col_index"]: (r["airline"], r["text_translated"], Counter(WORD.findall(r["text_translated"].lower())))
             for r in newest(reviews) if r["text_translated"] not in (None, "Not translated")}
    mean = sum(sum(c.values()) for _, _, c in texts.values()) / len(texts)
    scores = Counter()
    for term in set(WORD.findall(query.lower())):
        holding = [i for i, (_, _, c) in texts.items() if term in c]
        for i in holding:
            f, w = texts[i][2][term], sum(texts[i][2].values())
            scores[i] += math.log(1 + (len(texts) - len(holding) + 0.5) / (len(holding) + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * w / mean))
    best = sorted((-round(s, 6), i) for i, s in scores.items())[:limit]
    return [(rank, i, *texts[i][:2], pytest.approx(-s, abs=1e-6)) for rank, (s, i) in enumerate(best, 1)]


@pytest.mark.parametrize("scale", bases())
def test_search(spark, scale):
    expected = best_reviews(decoded(base_path(scale), "scored_messages", SCORED), "rude crew, dirty seat", 20)
    assert [tuple(r) for r in streams.search_reviews(spark, base_path(scale)).collect()] == expected and expected


def test_index_is_kept_and_extended(spark, base, tmp_path):
    rows = spark.read.parquet(f"{base}/scored_messages.parquet")
    reviews = decoded(base, "scored_messages", SCORED)
    topic, index = FileTopic(f"{tmp_path}/topic", max_files_per_trigger=1), search.ReviewIndex(f"{tmp_path}/index")
    late = {(r["partition"], r["offset"]) for r in reviews if r["offset"] % 3 == 0}
    for part in (False, True):  # newer and older records of a review arrive in both runs
        rows.where((F.col("offset") % 3 == 0) == part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
        jobs.await_all(search.run_index(spark, topic, index, f"{tmp_path}/checkpoint"))
        known = [r for r in reviews if part or (r["partition"], r["offset"]) not in late]
        for query in ("SEAT dirty... Crew rude rude", "the delay"):
            assert [tuple(r) for r in search.search_index(spark, index, query, 50).collect()] == best_reviews(known, query, 50)
    for query in ("", "?!", "zzzunknown"):
        assert search.search_index(spark, index, query).collect() == []


def test_reviews_that_are_remembered_together(spark, tmp_path):
    schema = "col_index string, micros long, partition int, offset long, id string, airline string, text string"
    for day in range(2):
        rows = [(str(i), day, 0, i, str(i), None, f"{day} {i}") for i in range(day * 20, 50)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/records")
    records = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/records")
    jobs.await_all(record_changes(records, search.REVIEW, groups=3).writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/checkpoint")
                   .trigger(availableNow=True).start(f"{tmp_path}/changes"))
    left = spark.read.parquet(f"{tmp_path}/changes").groupBy("id", "text").agg(F.sum("change").alias("n")).where("n != 0").collect()
    assert {tuple(r) for r in left} == {(str(i), f"{int(i >= 20)} {i}", 1) for i in range(50)}


def test_search_reads_only_entries_of_its_words(spark, small_base, tmp_path):
    index = search.ReviewIndex(str(tmp_path))
    index.create(spark)
    assert search.search_index(spark, index, "seat").collect() == []
    entries = index.entries_of(spark, {"seat", "crew"})
    assert "In(term, [crew,seat])" in entries._jdf.queryExecution().executedPlan().toString()
