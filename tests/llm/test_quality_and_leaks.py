import random
import re
from collections import Counter

import pytest
from corpus import SCHEMA, documents, odd_texts, words
from pyspark.sql import functions as F

from contrail.llm import quality_discriminant, toxicity
from contrail.llm.decontamination import drop_leaking, find_leaks
from contrail.llm.quality_votes import judge, keep_good
from contrail.llm.statistics import text_statistics


def test_statistics_match_plain_counts(spark):
    texts = [*odd_texts(), "a b c d e\nx\n a b c d e\nx\n\nx #*\r\n", "é é\ta|b <x>"]
    for text, row in zip(texts, documents(spark, texts).orderBy("doc_id").select(text_statistics("text").alias("s")).collect(), strict=True):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(own[i:i + 5]) for i in range(len(own) - 4)]
        times, lines = Counter(runs), [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        repeated = {j for i, run in enumerate(runs) if times[run] > 1 for j in range(i, i + 5)}
        assert (row.s.n_words, row.s.word_chars, row.s.n_symbols, row.s.n_dup_lines, row.s.n_repeat_words) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_rules_reject_junk_and_keep_clean_texts(spark):
    clean = [" ".join(words(i, 80)) + "." for i in range(60)]
    junk = [" ".join(w + "###" for w in words(i, 80)) for i in range(8)] + [" ".join(w.upper() + "!!" for w in words(i, 80)) for i in range(8)]
    docs = documents(spark, clean + junk + [None, "", "too short"])
    kept = keep_good(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(1, 61))
    assert judge(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("column", ["quality", "toxic"])
def test_classifiers_tell_held_out_texts_apart(spark, column):
    # Made up for the test: "vile" and "rotten" stand for insults, symbols for junk.
    marks = {"quality": "%%", "toxic": " vile rotten"}[column]
    texts = [" ".join(w + (marks if i % 4 == 0 and j % 9 == 0 else "") for j, w in enumerate(words(i, 60))) for i in range(400)]
    docs = documents(spark, [*texts, None, ""])
    labels = docs.where("doc_id <= 300").select("doc_id", ((F.col("doc_id") - 1) % 4 == 0).cast("int").alias("label"))
    labels = labels.unionAll(spark.createDataFrame([(None, 1), (5, None), (9999, 1)], "doc_id long, label int"))
    if column == "quality":
        scores = quality_discriminant.fit(docs, labels).column("text")
    else:
        scores = toxicity.score("text", toxicity.fit(docs, labels))
    rows = docs.select("doc_id", scores.alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    right = [(r.score >= 0.3) == ((r.doc_id - 1) % 4 == 0) for r in rows if 300 < r.doc_id <= 400]
    assert sum(right) >= 97


def test_items_are_found_by_containment(spark):
    item, longer = words(1, 30), words(2, 60)
    texts = [*odd_texts()[1:4], " ".join(words(3, 5000) + item + words(4, 5000)), " ".join(longer[:50]).upper(), " ".join(longer[:40]),
             None, " ".join(item[:12] + ["x"] + item[13:])]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(longer)), (3, "one"), (4, None), (None, "x")], "item_id long, text string")
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id, r.n_shingles, r.n_shared) for r in find_leaks(docs, items).collect()}
    assert found == {(3, 3, 1, 1), (4, 1, 26, 26), (5, 2, 56, 46), (8, 1, 26, 21)}
    assert sorted(r.doc_id for r in drop_leaking(docs, items).collect()) == [1, 2, 3, 6, 7]
    assert drop_leaking(docs, items.limit(0)).count() == len(texts)
    assert find_leaks(spark.createDataFrame([], SCHEMA), items).collect() == []


def test_containment_matches_a_comparison_of_all_pairs(spark):
    pick = random.Random(4)
    passages = [pick.choices("abcdefghij", k=pick.randint(1, 40)) for _ in range(40)]
    texts = []
    for _ in range(150):
        text = [w for own in pick.sample(passages, 3) for w in own]
        for at in pick.sample(range(len(text)), len(text) // 25):
            text[at] = "x"
        texts.append(" ".join(text))
    docs = documents(spark, texts).unionAll(documents(spark, texts[:1]))
    items = [(i, " ".join(own)) for i, own in enumerate(passages)]

    def runs(text, n):
        own = text.split()
        return {tuple(own[i:i + n]) for i in range(len(own) - n + 1)}
    expected = set()
    for item_id, item in items:
        n = min(5, len(item.split()))
        for doc_id, text in enumerate(texts, 1):
            shared = len(runs(item, n) & runs(text, n))
            if shared >= 0.8 * len(runs(item, n)) - 1e-9:
                expected.add((doc_id, item_id, len(runs(item, n)), shared))
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.n_shingles, r.n_shared) for r in found} == expected and len(found) == len(expected)
