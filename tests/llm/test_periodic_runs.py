import random
from hashlib import sha256

import numpy as np
from corpus import SCHEMA, documents, odd_texts, words

from contrail.llm.periodic_runs import find_runs, lyndon_lengths, runs_report


def brute_force_runs(own):
    """Every maximal run of four periods and six words, by trying all periods at all places."""
    found, n = {}, len(own)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and own[end] == own[end - period]:
                end += 1
            if end - start >= max(6, 4 * period) and (start, end) not in found:
                found[start, end] = period
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def looping_texts():
    pick = random.Random(5)
    texts = [" ".join(pick.choices("ab", k=60)) for _ in range(60)]
    for i in range(60):
        loop = pick.choices("abcd", k=pick.randint(1, 9))
        texts.append(" ".join([*words(i, pick.randint(0, 9)), *(loop * 9)[:pick.randint(4, 80)], *words(i + 99, pick.randint(0, 9)), *(loop * 9)[:40]]))
    return [*texts, *odd_texts(), "x " * 5, "x " * 6, "x y " * 4, "x y " * 3 + "x", "line one\nline two\n" * 20]


def test_lyndon_words_match_their_definition():
    pick = np.random.default_rng(6)
    for n in [1, 2, 3, *range(4, 60)] * 4:
        values = np.unique(pick.integers(0, pick.integers(1, 5), n), return_inverse=True)[1]
        suffixes = [values[i:].tolist() for i in range(n)]
        smaller = [next((j for j in range(i + 1, n) if suffixes[j] < suffixes[i]), n) - i for i in range(n)]
        assert lyndon_lengths(values).tolist() == smaller


def test_runs_match_a_search_of_all_periods(spark):
    texts = looping_texts()
    rows = find_runs(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    n_runs = 0
    for row in rows:
        own = [word.decode() for word in (texts[row.doc_id - 1] or "").encode().split()]
        expected = brute_force_runs(own)
        assert [tuple(run) for run in row.runs] == sorted(expected, key=lambda run: (run[0], run[2])), own
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(word for i, word in enumerate(own) if i not in gone)
        n_runs += len(expected)
    assert n_runs > 100


def test_report(spark):
    texts = [None, "a a a a a a b " + "c d " * 4, "once"]
    one, two, three = runs_report(documents(spark, texts)).orderBy("doc_id").collect()
    nothing = sha256(b"").hexdigest()
    assert one[1:] == (0, None, None, None, None, nothing, nothing)
    assert two[1:6] == (2, 7, 8, 2, 4000)
    assert two.runs_sha256 == sha256(b"0,6,1\n7,8,2\n").hexdigest()
    assert two.collapsed_sha256 == sha256(b"a b c d").hexdigest()
    assert three.collapsed_sha256 == sha256(b"once").hexdigest()
    assert runs_report(spark.createDataFrame([], SCHEMA)).count() == 0
