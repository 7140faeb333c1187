import random

from pyspark.sql import functions as F

from contrail.operators import filters, stats
from contrail.operators.links import connected_components
from contrail.operators.sketches import approx_distinct, kth_smallest, lower_median


def test_like_and_prefix(spark):
    names = ["Corvid Air", "Corvid_Air", "corvid air", "Corvid Air ", "100% Air", "1000 Air", None]
    df = spark.createDataFrame([(n, d) for n, d in zip(names, ["2024-03-01", "2024-03", "2024", None, "x", "2024-03-09", "2024-03"])],
                               "airline string, flight_date string")
    got = [r.airline for r in filters.by_airline(df, "Corvid_Air").collect()]
    assert got == ["Corvid Air", "Corvid_Air"]
    assert [r.airline for r in filters.by_airline(df, "100\\% Air").collect()] == ["100% Air"]
    assert [r.airline for r in filters.by_airline(df, "x' OR '1'='1").collect()] == []
    assert [r.flight_date for r in filters.by_flight_date(df, "2024-03").collect()] == ["2024-03-01", "2024-03", "2024-03-09", "2024-03"]
    assert filters.by_flight_date(df, "").count() == 6


def test_index_range(spark):
    ids = [" 5", "6", "n/a", None, "7 ", "+8", "9.0", "10", "5"]
    df = spark.createDataFrame([(i,) for i in ids], "col_index string")
    assert [r.col_index for r in filters.index_range(df, 5, 8).collect()] == [" 5", "6", "7 ", "+8", "5"]


def test_rollup_levels_and_rank(spark):
    rows = [("A", "x", "Negative"), ("A", None, "Positive"), ("B", "x", "Negative"), (None, "y", "Negative")]
    df = spark.createDataFrame(rows, "airline string, departure_city string, sentiment_result string")
    out = {(r.level, r.airline, r.departure_city): (r.reviews, r.negative) for r in stats.rollup_counts(df, ["airline", "departure_city"]).collect()}
    assert out[(0, None, None)] == (4, 3)
    assert out[(1, "A", None)] == (2, 1) and out[(2, "A", None)] == (1, 0)
    assert out[(1, None, None)] == (1, 1) and out[(2, None, "y")] == (1, 1)
    ranked = spark.createDataFrame([("m", "a", "Negative"), ("m", "b", "Negative"), ("m", "c", "Positive")],
                                   "month string, airline string, sentiment_result string")
    ranks = {r.airline: r.rank for r in stats.negative_share_rank(ranked, "month", "airline").collect()}
    assert ranks == {"a": 1, "b": 1, "c": 3}


def test_kth_smallest_exact(spark):
    rnd = random.Random(3)
    values = [rnd.randint(0, 50) for _ in range(3001)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(4)
    ordered = sorted(v for v in values if v is not None)
    for k in (1, 2, 1500, 1501, 3001):
        assert kth_smallest(df, "v", k) == ordered[k - 1]
    assert lower_median(df, "v") == ordered[(len(ordered) + 1) // 2 - 1]


def test_approx_distinct_exact_when_small(spark):
    df = spark.range(0, 3000).select((F.col("id") % 7).alias("g"), (F.col("id") % 97).cast("string").alias("t"))
    for r in df.groupBy("g").agg(approx_distinct("t").alias("e"), F.count_distinct("t").alias("x")).collect():
        assert r.e == r.x


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in pairs:
        find(node)
        if key in by_key:
            a, b = find(node), find(by_key[key])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_key[key] = node
    return {n: min(m for m in parent if find(m) == find(n)) for n in parent}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    # one hot key carried by a third of the nodes, plus a long chain and random links
    pairs = [(n, "hot") for n in range(0, 300, 3)]
    pairs += [(n, f"c{n // 2}") for n in range(300, 340)] + [(n, f"c{(n + 1) // 2}") for n in range(300, 340)]
    pairs += [(rnd.randint(0, 299), f"r{rnd.randint(0, 80)}") for _ in range(150)]
    expected = _union_find(pairs)
    df = spark.createDataFrame(pairs, "node long, key string")
    got = {r.node: r.label for r in connected_components(df).collect()}
    assert got == expected


def test_stratified_sample_rates_and_repeatability(spark):
    from contrail.operators.sketches import stratified_sample
    df = spark.range(0, 60000).select((F.col("id") % 3).cast("int").alias("partition"), F.col("id").alias("offset"),
                                      F.when(F.col("id") % 4 == 0, "Negative").when(F.col("id") % 4 == 1, "Neutral")
                                      .when(F.col("id") % 4 == 2, "Positive").otherwise(None).alias("label"))
    rates = {"Negative": 0.2, "Neutral": 0.05, "Positive": 0.05}
    a = stratified_sample(df, "label", rates, 11)
    counts = {r.label: r["count"] for r in a.groupBy("label").count().collect()}
    for lab, rate in rates.items():
        n = 15000
        assert abs(counts[lab] - rate * n) <= 4 * (n * rate * (1 - rate)) ** 0.5
    assert None not in counts
    b = stratified_sample(df.repartition(7), "label", rates, 11)
    assert sorted(r.offset for r in a.collect()) == sorted(r.offset for r in b.collect())


def test_near_duplicate_groups(spark):
    from contrail.operators.links import near_duplicate_groups
    # Made-up review texts: two families of near copies and unrelated singletons.
    base_a = "the crew was friendly and the seat was clean but the food was cold and the flight was late by two hours"
    base_b = "worst airline ever lost my bag twice and nobody at the desk could tell me where it went or when it would come"
    rows = [(1, base_a), (2, base_a + " again"), (3, base_a.replace("two hours", "three hours")),
            (4, base_b), (5, base_b.replace("twice", "two times")), (6, "great flight"),
            (7, "a completely different story about a pleasant trip with smooth boarding and kind staff on board"),
            (8, None), (9, "")]
    df = spark.createDataFrame(rows, "id int, text string")
    out = {r.node: r.label for r in near_duplicate_groups(df, "text", F.col("id")).collect()}
    assert out == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4}


def test_band_keys_meet_as_often_as_expected(spark):
    from contrail.operators.links import band_keys
    pick = random.Random(3)
    pairs = []
    for i in range(600):
        sets = [pick.getrandbits(64) - (1 << 63) for _ in range(36)]
        pairs.append((i, sets[:32], sets[4:]))  # 28 of 36 values in common
    rows = spark.createDataFrame(pairs, "id int, one array<long>, other array<long>").unionAll(spark.sql("SELECT -1, CAST(NULL AS ARRAY<LONG>), array(1L)"))
    keyed = rows.select("id", band_keys("one", 8, 4).alias("one"), band_keys("other", 8, 4).alias("other"))
    assert "array_min" not in keyed._jdf.queryExecution().optimizedPlan().toString()
    keys = {r.id: (r.one, r.other) for r in keyed.collect()}
    one, other = keys.pop(-1)
    assert one is None and len(set(other)) == 8
    met = sum(a == b for own in keys.values() for a, b in zip(*own, strict=True)) / (8 * 600)
    assert abs(met - (28 / 36) ** 4) < 0.04


def test_near_duplicates_need_similar_texts(spark):
    from contrail.operators.links import near_duplicate_groups
    # Made-up texts: a chain of word windows where only neighbours overlap a little, and copies of a two-word text.
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[i * 10:i * 10 + 20])) for i in range(38)] + [(100, "great flight"), (101, "great flight"), (102, "!")]
    df = spark.createDataFrame(rows, "id int, text string")
    out = {r.node: (r.label, r.group_size) for r in near_duplicate_groups(df, "text", F.col("id"), bands=64, rows=1).collect()}
    assert out == {100: (100, 2), 101: (100, 2)}


def test_edited_copies_of_one_text_are_one_group(spark):
    import random

    from contrail.operators.links import near_duplicate_groups
    # Made-up texts: an original in the middle of its copies, each with three other words far from the text's ends.
    pick = random.Random(5)
    original = [f"w{i}" for i in range(200)]
    texts = [[f"x{pick.randrange(10**6)}" if i in (20 + k % 30, 80 + k % 37, 150 + k % 41) else w for i, w in enumerate(original)] for k in range(120)]
    texts.insert(60, original)
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "id int, text string")
    out = near_duplicate_groups(df, "text", F.struct("id"), shingle=5, similarity=0.8).collect()
    assert {(r.node.id, r.label.id, r.group_size) for r in out} == {(i, 0, 121) for i in range(121)}


def test_lookup_with_and_without_negative_filter(spark, base):
    from contrail.plans import lookup
    only = lookup.lookup_negative_reviews(spark, base, "Nimbus Airways%", "2024")
    every = lookup.lookup_negative_reviews(spark, base, "Nimbus Airways%", "2024", only_negative=False)
    assert 0 < only.count() < every.count()
    assert every.where("sentiment_result = 'Negative'").count() == only.count()
    assert lookup.lookup_negative_reviews(spark, base, None, None, only_negative=False).count() == \
        lookup.negative_reviews_filter(spark, base).count() + lookup.lookup_negative_reviews(spark, base, None, None, False).where("sentiment_result IS NULL OR sentiment_result != 'Negative'").count()
