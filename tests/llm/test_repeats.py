from collections import Counter

import pytest
from corpus import SCHEMA, documents, odd_texts, words

from contrail.llm.suffix_dedup import remove_repeated_strings
from contrail.llm.window_dedup import remove_repeated_windows


def covered(items, length, times):
    gone = [False] * len(items)
    for i in range(len(items) - length + 1):
        if times[tuple(items[i:i + length])] > 1:
            gone[i:i + length] = [True] * length
    return gone


def counts(texts, length):
    return Counter(tuple(t[i:i + length]) for t in texts for i in range(len(t) - length + 1))


@pytest.fixture(scope="module")
def texts():
    edited = words(9, 400)
    variants = [" ".join(edited[:i] + ["new"] + edited[i + 1:]) for i in (50, 51, 199, 399)]
    return odd_texts() + variants


def test_windows_match_a_count_of_all_windows(spark, texts):
    split = [(t or "").replace("\n", " ").replace("\t", " ").split(" ") for t in texts]
    split = [[w for w in t if w] for t in split]
    times = counts(split, 35)
    got = {r.doc_id: r for r in remove_repeated_windows(documents(spark, texts)).collect()}
    for i, own in enumerate(split, 1):
        gone = covered(own, 35, times)
        assert (got[i].n_words, got[i].n_removed) == (len(own), sum(gone))
        assert got[i].kept == " ".join(w for w, g in zip(own, gone, strict=True) if not g)


def test_strings_match_a_count_of_all_strings(spark, texts):
    data = [(t or "").encode() for t in texts]
    times = counts(data, 200)
    got = {r.doc_id: r for r in remove_repeated_strings(documents(spark, texts)).collect()}
    for i, own in enumerate(data, 1):
        gone = covered(own, 200, times)
        assert (got[i].n_bytes, got[i].n_removed) == (len(own), sum(gone))
        assert got[i].n_spans == sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        assert bytes(got[i].kept) == bytes(b for b, g in zip(own, gone, strict=True) if not g)


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_strings])
def test_repeated_rows_and_missing_ids_are_copies(spark, remove):
    text, other = " ".join(words(5, 80)), " ".join(words(6, 80))
    rows = spark.createDataFrame([(1, text), (1, text), (None, other), (2, other), (None, None)], "doc_id long, text string")
    assert sorted(bool(r.kept) for r in remove(rows).collect()) == [False] * 5
    same_id = spark.createDataFrame([(1, text), (1, other)], "doc_id long, text string")
    assert all(r.kept for r in remove(same_id).collect())


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_strings])
def test_empty_table(spark, remove):
    assert remove(spark.createDataFrame([], SCHEMA)).collect() == []
