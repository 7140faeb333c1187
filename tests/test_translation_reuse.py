"""Phrase translation, similar translations and corrected statistics, against plain Python."""

import random
import tracemalloc
from collections import Counter, defaultdict
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F
from test_raw_queries import base_path, bases, py_flight_ts, records
from test_service_jobs import SCORED, decoded, newest

from contrail.operators.phrases import _places, phrase_table, translate_phrases
from contrail.plans import streams
from contrail.sources.stores import DocumentStore
from contrail.sources.topics import FileTopic
from contrail.streaming import corrected, jobs

WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+(?:'\p{L}+)?")


def phrase_tokens(language, text):
    found = regex.findall(r"[\p{L}\p{M}\p{N}]+(?:'\p{L}+)?|[.,;:!?]", text)
    return [t for word in found for t in (regex.findall("[a-z0-9']+|[^a-z0-9']", word) if language in ("chinese", "japanese") else [word])]


def longest_match(language, text, phrases):
    own, out, i, hit = phrase_tokens(language, text), [], 0, False
    lengths = sorted(phrases.get(language, {}), reverse=True)
    while i < len(own):
        n = next((n for n in lengths if tuple(own[i:i + n]) in phrases[language][n]), None)
        out.append(phrases[language][n][tuple(own[i:i + n])] if n else own[i])
        i, hit = i + (n or 1), hit or bool(n)
    return " ".join(out) if hit else None


def phrase_index(sources):
    phrases = defaultdict(lambda: defaultdict(dict))
    for source in sources:
        for language, text, target in sorted(source):
            own = tuple(phrase_tokens(language, text))
            if own:
                phrases[language][len(own)].setdefault(own, target)
    return phrases


def test_phrases_of_all_lengths(spark):
    pick = random.Random(8)
    entries = [("x", " ".join(pick.choices("ab", k=n)), f"T{n}-{i}") for n in (1, 2, 3, 15, 16, 17, 31, 32, 33, 40, 70) for i in range(2)]
    entries += [("chinese", "航班", "flight"), ("chinese", "很", "very"), ("chinese", "很棒", "great"), ("x", "?!", "what"), ("x", "", "never")]
    texts = [" ".join(pick.choice(entries)[1] if pick.random() < 0.7 else "c" for _ in range(6)) for _ in range(80)] + ["", "zz", "a?!"]
    pairs = [("x", t) for t in set(texts)] + [("chinese", "航班很很棒"), ("chinese", "a航b")]
    got = translate_phrases(spark.createDataFrame(pairs, "language string, text string"),
                            phrase_table([spark.createDataFrame(entries, "language string, text string, translation string")])).collect()
    phrases = phrase_index([entries])
    assert {(r.language, r.text): r.translation for r in got} == {(a, b): longest_match(a, b, phrases) for a, b in pairs}
    assert ("chinese", "航班很很棒", "flight very great") in [tuple(r) for r in got]


def test_places_of_many_tokens_take_little_memory():
    codes = pa.array([list(range(i, i + 40)) for i in range(500)] + [None, []], pa.list_(pa.int64()))
    tracemalloc.start()
    try:
        places = _places(codes)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    count = len(places.flatten())
    assert count > 250_000 and peak < 60 * count and places[-2:].to_pylist() == [[], []]
    own = places[7].as_py()
    assert [p["at"] for p in own if p["size"] == 16] == list(range(25)) and own[1] == {"at": 1, "size": 1, "key": 8}


def expected_statistics(base):
    days = defaultdict(list)
    for r in newest(decoded(base, "scored_messages", SCORED)):
        flight = py_flight_ts(r["flight_date"])
        days[r["airline"], flight and flight.date()].append(r)
    return days


def same_statistics(got, days):
    assert len(got) == len(days)
    for r in got:
        own = days[r.airline, r.day]
        labels = Counter(x["sentiment_result"] for x in own)
        assert (r.reviews, r.negative, r.neutral, r.positive) == (len(own), labels["Negative"], labels["Neutral"], labels["Positive"])
        assert r.not_translated == sum(x["text_translated"] == "Not translated" for x in own) and r.negative_share == labels["Negative"] / len(own)
        scores = [Decimal(x["polarity"]) for x in own if x["polarity"] not in (None, "nan", "NaN")]
        assert r.mean_polarity == (pytest.approx(float(sum(scores) / len(scores)), abs=1e-12) if scores else None)


@pytest.mark.parametrize("scale", bases())
def test_corrected_statistics(spark, scale):
    same_statistics(streams.stream_corrected_sentiment_statistics(spark, base_path(scale)).collect(), expected_statistics(base_path(scale)))


def test_statistics_do_not_depend_on_the_order_of_batches(spark, base, tmp_path):
    rows = spark.read.parquet(f"{base}/scored_messages.parquet")
    store, topic = DocumentStore(f"{tmp_path}/partial", format="parquet"), FileTopic(f"{tmp_path}/topic", max_files_per_trigger=1)
    for part in (2, 0, 1):  # the last third first
        rows.where(F.pmod(F.floor(F.col("offset") / 50), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
        if part != 0:
            jobs.await_all(corrected.run_corrected_statistics(spark, topic, store, f"{tmp_path}/checkpoint"))
    same_statistics(corrected.corrected_statistics(spark, store).collect(), expected_statistics(base))


class Remembered:
    """State of a group, as the stateful function sees it."""

    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def test_changes_of_many_reviews_in_one_call():
    def changes(*records):
        frame = pd.DataFrame(records, columns=["col_index", *corrected.ORDER, "label"])
        return [tuple(r) for out in corrected._changes((0,), iter([frame]), state) for r in out.itertuples(index=False)]

    state = Remembered()
    assert changes(("a", 1, 0, 0, "x"), ("b", 5, 0, 1, None), ("a", 2, 0, 2, "y")) == [("y", 1), (None, 1)]
    assert changes(("a", 1, 0, 3, "late"), ("b", 6, 0, 4, "z"), ("c", 1, 0, 5, "w")) == [(None, -1), ("z", 1), ("w", 1)]
    assert changes(("b", 6, 0, 4, "z")) == []
