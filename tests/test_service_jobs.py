"""Jobs that correct, judge and watch reviews, against plain Python over the same records."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
import regex
from brute_force import score_text
from pyspark.sql import functions as F
from test_raw_queries import RAW, base_path, bases, lookups, py_clean, py_decode, py_translate, records, whole

from contrail.operators.decode import decode
from contrail.operators.quality import label_quality, majority_label
from contrail.plans import corrections, learning, sentiment, streams
from contrail.plans.common import glossary_backend, tables
from contrail.schemas import LABELS, SCORED_FIELDS, TRANSFORMED_FIELDS
from contrail.sources.outbox import Outbox
from contrail.sources.topics import FileTopic
from contrail.streaming import jobs, latency, search

SCORED = list(SCORED_FIELDS)
TEXT = "customer_review_original_language"


@pytest.fixture(scope="module", params=bases())
def base(request):
    return base_path(request.param)


def table(base, name):
    return records(base, name)


def lexicon(base):
    terms = {r["term"]: (r["polarity_milli"], r["subjectivity_milli"]) for r in table(base, "lexicon")}
    shifters = table(base, "shifters")
    return (terms, {r["term"] for r in shifters if r["kind"] == "negator"},
            {r["term"]: r["percent"] for r in shifters if r["kind"] == "intensifier"})


def label(polarity):
    return None if polarity is None else "Negative" if polarity < 0 else "Positive" if polarity > 0 else "Neutral"


def newest(rows):
    best = {}
    for r in rows:
        key = (r["timestamp"], r["partition"], r["offset"])
        if r["col_index"] is not None and (r["col_index"] not in best or key > best[r["col_index"]][0]):
            best[r["col_index"]] = (key, r)
    return [r for _, r in best.values()]


def decoded(base, name, fields):
    return [{**py_decode(r["value"], fields), **{k: r[k] for k in ("topic", "timestamp", "partition", "offset")}} for r in table(base, name)]


def test_retried_translations(spark, base, tmp_path):
    codes, glossary, memory = lookups(base)[:3]
    expected = {}
    for r in newest(decoded(base, "translated_messages", list(TRANSFORMED_FIELDS))):
        if r["text_translated"] == "Not translated" and r["language"] in codes and r[TEXT] is not None:
            found = py_translate(r["language"], r[TEXT], codes, glossary, memory)
            if found != "Not translated":
                polarity, _ = score_text(found, *lexicon(base))
                expected[r["col_index"]] = (r["airline"], found, label(polarity))
    got = corrections.retry_failed_translations(spark, base).collect()
    assert {r.col_index: (r.airline, r.text_translated, r.sentiment_result) for r in got} == expected and len(got) == len(expected) > 0


def test_retries_survive_a_stop_between_topics(spark, tmp_path, monkeypatch):
    base = base_path("sf0.01")
    t = tables(spark, base)
    topics = {name: corrections.continued(t, source, name, str(tmp_path)) for name, source in
              (("translated", "translated_messages"), ("scored", "scored_messages"))}
    outbox = Outbox(f"{tmp_path}/outbox", topics)
    def run():
        return corrections.run_retry(spark, outbox, glossary_backend(t), t.language_codes(), t.translation_memory(), t.lexicon())
    before = topics["scored"].read(spark).count()
    monkeypatch.setattr(topics["scored"], "write_once", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError):
        run()
    monkeypatch.undo()
    assert run().count() == 0
    found = corrections.retry_failed_translations(spark, base).count()
    assert topics["scored"].read(spark).count() - before == found
    own = decode(FileTopic(topics["scored"].path).read(spark), "scored")
    assert own.count() == own.select("col_index").distinct().count() == found


def test_rescored_reviews(spark, base, tmp_path):
    expected = {}
    for r in newest(decoded(base, "scored_messages", SCORED)):
        polarity, _ = score_text(r["text_translated"], *lexicon(base))
        if polarity is not None and label(polarity) != r["sentiment_result"]:
            expected[r["col_index"]] = (r["sentiment_result"], label(polarity), pytest.approx(polarity))
    t = tables(spark, base)
    topic = corrections.continued(t, "scored_messages", "scored", str(tmp_path))
    got = corrections.run_rescore(spark, topic, t.lexicon()).collect()
    assert {r.col_index: (r.old_label, r.new_label, r.polarity) for r in got} == expected and len(got) == len(expected) > 0
    assert corrections.run_rescore(spark, topic, t.lexicon()).count() == 0


def test_lexicon_change_rescores_reviews_with_changed_words(spark, tmp_path):
    t = tables(spark, base_path("sf0.01"))
    before = t.lexicon()
    topic = {name: corrections.continued(t, "scored_messages", "scored", f"{tmp_path}/{name}") for name in ("full", "touched")}
    for one in topic.values():  # all labels follow the old lexicon
        corrections.run_rescore(spark, one, before)
    index = search.ReviewIndex(f"{tmp_path}/index")
    jobs.await_all(search.run_index(spark, topic["touched"], index, f"{tmp_path}/checkpoint"))
    intensifier = min(before.intensifiers)
    after = replace(before, terms={**before.terms, "dirty": (900, 500), "wifi": (-700, 500)} | {"rude": (-1, 0)},
                    intensifiers={k: v for k, v in before.intensifiers.items() if k != intensifier})
    assert before.changed_terms(after) == {"dirty", "wifi", "rude", intensifier} and before.changed_terms(before) == set()
    expected = {tuple(r) for r in corrections.run_rescore(spark, topic["full"], after).collect()}
    got = corrections.run_lexicon_change(spark, topic["touched"], index, before, after).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 0
    assert corrections.run_lexicon_change(spark, topic["touched"], index, before, after).count() == 0


def published_and_exported(base):
    """The contents that the raw topic holds under each number, and the different rows of the export that have a number."""
    def cells(r):
        return tuple("nan" if r[f] is None else r[f] for f in RAW if f != "col_index")
    known = defaultdict(set)
    for r in decoded(base, "review_messages", RAW):
        known[whole(r["col_index"])].add(cells(r))
    rows = {tuple(r[f] for f in RAW): (whole(r["col_index"]), cells(r)) for r in table(base, "review_export")}
    return known, {row: own for row, own in rows.items() if own[0] is not None}


def test_backfilled_reviews(spark, base, tmp_path):
    known, rows = published_and_exported(base)
    codes, glossary, memory = lookups(base)[:3]
    expected = Counter()
    for row, (number, _) in rows.items():
        if number not in known:
            r = dict(zip(RAW, row))
            found = py_translate(r["language"], py_clean(r[TEXT]), codes, glossary, memory)
            expected[r["col_index"], r["airline"], py_clean(r[TEXT]), found, label(score_text(found, *lexicon(base))[0])] += 1
    t = tables(spark, base)
    topics = {name: corrections.continued(t, source, name, str(tmp_path)) for name, source in (("raw", "review_messages"), ("scored", "scored_messages"))}
    outbox = Outbox(f"{tmp_path}/outbox", topics)

    def run():
        return corrections.run_backfill(spark, outbox, t.table("review_export"), glossary_backend(t), t.language_codes(), t.translation_memory(), t.lexicon())
    got = run().collect()
    assert Counter((r.col_index, r.airline, r[TEXT], r.text_translated, r.sentiment_result) for r in got) == expected and got
    assert FileTopic(topics["raw"].path).read(spark).count() == FileTopic(topics["scored"].path).read(spark).count() == len(got)
    assert run().count() == 0


def test_edited_reviews_are_published_again(spark, base, tmp_path):
    known, rows = published_and_exported(base)
    expected = {row for row, (number, cells) in rows.items() if number in known and cells not in known[number]}
    t = tables(spark, base)
    topic = corrections.continued(t, "review_messages", "raw", str(tmp_path))
    got = corrections.run_publish_edits(spark, topic, t.table("review_export")).collect()
    assert {tuple(r[f] for f in RAW) for r in got} == expected and len(got) == len(expected) > 0
    assert corrections.run_publish_edits(spark, topic, t.table("review_export")).count() == 0


SCRIPT = {"greek": r"\p{Greek}", "arabic": r"\p{Arabic}", "indian": r"\p{Devanagari}", "chinese": r"\p{Han}", "japanese": r"\p{Han}\p{Hiragana}\p{Katakana}"}


def mismatch(text, language, codes, stop):
    """(reason, likely language, written language) of a cleaned text that is not in its declared language."""
    if text in (None, "nan") or (language != "english" and language not in codes):
        return None
    letters = regex.findall(r"\p{L}", text)
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text)
    hits = {own: sum(w in stop[own] for w in words) for own in stop}
    likely = min(hits, key=lambda own: (-hits[own], own))
    if 2 * sum(not regex.match(f"[{SCRIPT.get(language, chr(92) + 'p{Latin}')}\\p{{Common}}]", c) for c in letters) > len(letters):
        shares = {name: sum(bool(regex.match(f"[{kind}]", c)) for c in letters) for name, kind in {**SCRIPT, "latin": r"\p{Latin}"}.items()}
        written = next((name for name in ("greek", "arabic", "indian", "japanese", "latin") if 2 * shares[name] > len(letters)), language)
        if written == "japanese" and shares["chinese"] == shares["japanese"]:
            written = "chinese"
        return "script", None, (likely if hits[likely] else language) if written == "latin" else written
    if language not in SCRIPT and hits[likely] >= hits.get(language, 0) + 2:
        return "words", likely, likely
    return None


def stop_words(base):
    stop = defaultdict(set)
    for r in table(base, "stop_words"):
        stop[r["language"]].add(r["word"])
    return stop


def test_imported_partner_reviews(spark, base, tmp_path):
    codes, glossary, memory = lookups(base)[:3]
    known = {r["col_index"] for r in decoded(base, "scored_messages", SCORED)}
    stop, expected = stop_words(base), {}
    for r in newest(decoded(base, "partner_messages", RAW)):
        if r["col_index"] not in known:
            text = py_clean(r[TEXT])
            found = mismatch(text, r["language"], codes, stop)
            language = found[2] if found else r["language"]
            translated = py_translate(language, text, codes, glossary, memory)
            expected[r["col_index"]] = (r["airline"], language, text, translated, label(score_text(translated, *lexicon(base))[0]))
    t = tables(spark, base)
    scored = corrections.continued(t, "scored_messages", "scored", str(tmp_path))
    got = corrections.run_import(spark, FileTopic(t.path("partner_messages")), scored, t).collect()
    assert {r.col_index: (r.airline, r.language, r[TEXT], r.text_translated, r.sentiment_result) for r in got} == expected
    assert len(got) == len(expected) > 0 and corrections.run_import(spark, FileTopic(t.path("partner_messages")), scored, t).count() == 0


def test_aspects(spark, base):
    aspects = {"crew", "staff", "seat", "legroom", "food", "meal", "luggage", "boarding", "wifi", "flight"}
    expected = defaultdict(Counter)
    for r in decoded(base, "scored_messages", SCORED):
        tokens = regex.findall(r"[\p{L}\p{M}\p{N}]+(?:'\p{L}+)?|[.,;:!?]", (r["text_translated"] or "").lower())
        for clause in regex.split(r" [.,;:!?](?= )", f" {' '.join(tokens)} ".replace(" ", "  ")):
            polarity, _ = score_text(clause, *lexicon(base))
            for aspect in aspects & set(clause.split()):
                expected[r["airline"], aspect].update({"all": 1, label(polarity): 1})
    got = sentiment.airline_aspect_sentiment(spark, base).collect()
    assert len(got) == len(expected) > 0
    for r in got:
        own = expected[r.airline, r.aspect]
        assert (r.mentions, r.negative, r.positive) == (own["all"], own["Negative"], own["Positive"])
        assert r.negative_share == own["Negative"] / own["all"]


def test_quality_on_human_labels(spark, base):
    pairs = []
    for r in table(base, "labelled_reviews"):
        votes = Counter(v for v in r["labels"] or [] if v in LABELS).most_common()
        if r["text"] is not None and votes and (len(votes) == 1 or votes[0][1] > votes[1][1]):
            pairs.append((votes[0][0], label(score_text(r["text"], *lexicon(base))[0])))
    got = {r.label: r for r in learning.lexicon_quality_on_human_labels(spark, base).collect()}
    assert set(got) == set(LABELS)
    for name, r in got.items():
        both = sum(a == b == name for a, b in pairs)
        assert (r.reviews, r.predicted, r.correct) == (sum(a == name for a, _ in pairs), sum(b == name for _, b in pairs), both)
    learned = learning.classifier_quality_on_human_labels(spark, base).collect()
    assert {r.label: r.reviews for r in learned} == {name: r.reviews for name, r in got.items()}
    assert sum(r.predicted for r in learned) == len(pairs) and sum(r.correct for r in learned) >= 0.55 * len(pairs)


def test_votes_without_a_winner(spark):
    votes = [["a", "a", "b"], ["a", "b"], [], None, [None, "c", "c"], ["b", None]]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(votes)], "id long, votes array<string>")
    assert [r[0] for r in rows.orderBy("id").select(majority_label("votes", ("a", "b"))).collect()] == ["a", None, None, None, None, "b"]
    nobody = label_quality(rows.select(F.lit("a").alias("x"), F.lit(None).cast("string").alias("y")), "x", "y", ("a", "b")).collect()
    assert [tuple(r) for r in nobody] == [("a", 6, 0, 0, None, 0.0), ("b", 0, 0, 0, None, None)]


def expected_latency(base):
    answers = defaultdict(list)
    for r in decoded(base, "partner_scored_messages", SCORED):
        answers[r["col_index"]].append(r["timestamp"])
    hours = defaultdict(list)
    for r in decoded(base, "partner_messages", RAW):
        if r["col_index"] is not None:
            waits = [t - r["timestamp"] for t in answers[r["col_index"]] if dt.timedelta() <= t - r["timestamp"] <= dt.timedelta(days=3)]
            hours[r["timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None)].append(min(waits).total_seconds() if waits else None)
    return hours


def same_latency(got, hours):
    assert len(got) == len(hours)
    for r in got:
        waits = hours[r.window_start]
        done = [w for w in waits if w is not None]
        assert (r.raw_records, r.scored_records) == (len(waits), len(done))
        assert (r.max_latency_seconds, r.mean_latency_seconds) == ((max(done), pytest.approx(math.fsum(done) / len(done))) if done else (None, None))


def test_latency_of_scores(spark, base):
    same_latency(streams.stream_scored_latency_watermark(spark, base).collect(), expected_latency(base))


def test_latency_does_not_depend_on_batches(spark, tmp_path):
    base = base_path("sf0.01")
    topics = []
    for name in ("partner_messages", "partner_scored_messages"):
        rows = spark.read.parquet(f"{base}/{name}.parquet").orderBy("offset")
        bounds = [r[0] for r in rows.select(F.percentile("offset", [0.0, 0.3, 0.6, 1.0])).collect()][0]
        for low, high in zip(bounds, [*bounds[1:-1], math.inf]):
            rows.where((F.col("offset") >= low) & (F.col("offset") < high)).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
        topics.append(FileTopic(f"{tmp_path}/{name}", max_files_per_trigger=1))
    table = latency.wait_table(f"{tmp_path}/waits")
    jobs.await_all(latency.run_latency(spark, *topics, table, f"{tmp_path}/checkpoint"))
    latency.close_topics(spark, *topics)
    jobs.await_all(latency.run_latency(spark, *topics, table, f"{tmp_path}/checkpoint"))
    same_latency(latency.hourly_latency(table.read(spark)).collect(), expected_latency(base))


def test_complaint_phrases(spark, base):
    holds, totals = defaultdict(Counter), Counter()
    for r in decoded(base, "scored_messages", SCORED):
        if r["text_translated"] not in (None, "Not translated") and r["sentiment_result"] in LABELS:
            kind = r["sentiment_result"] == "Negative"
            totals[kind] += 1
            found = set()
            for clause in regex.split("[.,;:!?]", r["text_translated"].lower()):
                own = regex.findall(r"[\p{L}\p{M}\p{N}]+(?:'\p{L}+)?", clause)
                found |= {" ".join(own[i:i + n]) for n in (2, 3) for i in range(len(own) - n + 1)}
            for phrase in found:
                holds[phrase][kind] += 1
    expected, n = {}, sum(totals.values())
    for phrase, own in holds.items():
        held = own[True] + own[False]
        cells = [(count, totals[kind] * rows / n) for kind in (True, False) for count, rows in ((own[kind], held), (totals[kind] - own[kind], n - held))]
        g2 = 2 * sum(o * math.log(o / e) for o, e in cells if o)
        if own[True] / totals[True] > own[False] / totals[False] and g2 > 10.83:
            expected[phrase] = (own[True], own[False], pytest.approx(g2))
    got = learning.complaint_phrases(spark, base).collect()
    assert {r.phrase: tuple(r[1:]) for r in got} == expected and len(got) == len(expected) > 0
