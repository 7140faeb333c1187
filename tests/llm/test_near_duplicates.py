import random

from corpus import SCHEMA, documents, odd_texts, words

from contrail.llm.sketch_dedup import drop_near_duplicates, near_duplicates


def shingles(text, length):
    own = (text or "").lower().replace("\n", " ").replace("\t", " ").split(" ")
    own = [w for w in own if w]
    return {tuple(own[i:i + length]) for i in range(len(own) - length + 1)} or ({tuple(own)} if own else set())


def expected(texts, length, percent):
    sets = [shingles(t, length) for t in texts]
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {i + 1: (len(s), x + 1) for i, (s, x) in enumerate(zip(sets, label, strict=True))}


def test_groups_match_a_comparison_of_all_pairs(spark):
    base = words(7, 150)
    copies = [" ".join(base[:i] + words(i, 2) + base[i + 2:]) for i in range(0, 140, 4)]  # more than a short list holds
    chain = [" ".join(words(8, 60 + 6 * i)) for i in range(6)]
    texts = odd_texts() + copies + chain + [copies[3].upper(), "one two", "One two", "one"]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, texts), 3, 85).collect()}
    assert got == expected(texts, 3, 85)


def changed(text, seed, n):
    """``text`` with ``n`` words replaced by made-up ones."""
    pick = random.Random(seed)
    text = list(text)
    for at in pick.sample(range(len(text)), n):
        text[at] = f"new{pick.randrange(10**6)}"
    return text


def test_copies_of_an_original_in_the_middle_are_one_group(spark):
    original = words(9, 200)
    copies = [changed(original, i, 3 + i % 3) for i in range(120)]
    second = changed(original, 500, 14)
    others = [changed(second, i, 3 + i % 3) for i in range(600, 660)]
    texts = [" ".join(t) for t in [*copies[:60], original, *others[:30], second, *copies[60:], *others[30:]]]
    want = expected(texts, 3, 85)
    assert len({component for _, component in want.values()}) < 10
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, texts), 3, 85).collect()} == want


def test_one_row_of_each_group_stays(spark):
    text = " ".join(words(7, 150))
    docs = documents(spark, [text, text + " end", "other text", None, None])
    docs = docs.unionAll(docs.where("doc_id = 3")).unionAll(documents(spark, ["a third text"], 3)).withColumnRenamed("n_words", "key")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    kept = [(r.doc_id, r.text) for r in kept.collect()]
    assert len([doc_id for doc_id, _ in kept if doc_id in (1, 2)]) == 1
    assert sorted((i, t) for i, t in kept if i == 3) == [(3, "a third text"), (3, "other text")]
    assert len(kept) == 5
    assert drop_near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
