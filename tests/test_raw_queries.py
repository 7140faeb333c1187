"""Raw-topic jobs checked against plain Python over the same records."""

import datetime as dt
import json
import math
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from contrail.plans import links, sketches, stats, text
from conftest import data_dir
from brute_force import glossary_render

RAW = ["col_index", "departure_city", "flight_date", "airline", "customer_review_original_language", "language"]
WS = re.compile(r"[ \t\n\x0b\x0c\r]+")


def bases():
    return ["sf0.01", "odd"]


def base_path(scale):
    return data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def records(base, name="review_messages"):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def field_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def py_decode(value, fields=RAW):
    if value is None:
        return {f: None for f in fields}
    try:
        obj = json.loads(value.decode("utf-8", "replace"))
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return {f: None for f in fields}
    return {f: field_text(obj.get(f)) for f in fields}


def py_clean(t):
    if t is None:
        return None
    t = WS.sub(" ", t.lower())
    t = re.sub(r"\[\[[^\]]*\]\]", "", t)
    t = re.sub(r"https?://[^ \t\n\x0b\x0c\r]*", "", t)
    return t.replace('""', "")


def by_id(rows, *cols):
    return {(r["partition"], r["offset"]): tuple(r[c] for c in cols) for r in rows}


@pytest.fixture(scope="module", params=bases())
def scale(request):
    return request.param


def py_flight_ts(d):
    if d is None:
        return None
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}", d):
        fmt = "%Y-%m-%d %H:%M:%S.%f"
    elif re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d):
        fmt = "%Y-%m-%d"
    else:
        return None
    try:
        return dt.datetime.strptime(d, fmt)
    except ValueError:
        return None


def lookups(base):
    codes = {r["language"]: r["code"] for r in records(base, "language_codes")}
    glossary = {(r["language"], r["term"]): r["target"] for r in records(base, "glossary")}
    memory = {(r["language"], r["text"]): r["translation"] for r in records(base, "translation_memory")}
    lex = {r["term"]: (r["polarity_milli"], r["subjectivity_milli"]) for r in records(base, "lexicon")}
    sh = records(base, "shifters")
    negs = {r["term"] for r in sh if r["kind"] == "negator"}
    ints = {r["term"]: r["percent"] for r in sh if r["kind"] == "intensifier"}
    return codes, glossary, memory, lex, negs, ints


def py_translate(lang, cleaned, codes, glossary, memory):
    if lang == "english" and cleaned is not None:
        return cleaned
    if lang in codes and cleaned is not None:
        tr = memory.get((lang, cleaned)) or glossary_render(lang, cleaned, glossary)
        if tr is not None:
            return tr
    return "Not translated"


def test_text_reports(spark, scale):
    base = base_path(scale)
    recs = [py_decode(r["value"]) for r in records(base)]
    texts = [f["customer_review_original_language"] for f in recs]
    by_lang = defaultdict(list)
    for f in recs:
        by_lang[f["language"]].append(f["customer_review_original_language"])
    got = {r.language: r for r in stats.review_length_stats_by_language(spark, base).collect()}
    assert set(got) == set(by_lang)
    for lang, ts in by_lang.items():
        lens = [len(t) for t in ts if t is not None]
        assert got[lang].records == len(ts) and got[lang].null_texts == len(ts) - len(lens)
        assert got[lang].max_chars == (max(lens) if lens else None)
        assert got[lang].long_texts == sum(n > 5000 for n in lens)
    dup = defaultdict(lambda: [0, set(), set()])
    for f in recs:
        t = py_clean(f["customer_review_original_language"])
        t = t.strip(" ") if t is not None else None
        if t:
            d = dup[t]
            d[0] += 1
            if f["col_index"] is not None:
                d[1].add(f["col_index"])
            if f["airline"] is not None:
                d[2].add(f["airline"])
    expected = {t: (d[0], len(d[1]), len(d[2])) for t, d in dup.items() if d[0] >= 2}
    got = {r.text: (r.records, r.distinct_col_index, r.distinct_airlines) for r in stats.duplicate_review_texts(spark, base).collect()}
    assert got == expected
    names = Counter(f["airline"] for f in recs if f["airline"] not in (None, "nan"))
    canon = {a: " ".join(WS.split(a.replace("_", " ").strip(" "))).strip(" ").lower() for a in names}
    got = {r.airline: (r.canonical, r.records, r.variants) for r in stats.canonical_airline_names(spark, base).collect()}
    variants = Counter(canon.values())
    assert got == {a: (canon[a], n, variants[canon[a]]) for a, n in names.items()}
    distinct = defaultdict(set)
    count = Counter()
    for f in recs:
        count[f["airline"]] += 1
        t = py_clean(f["customer_review_original_language"])
        if t is not None:
            distinct[f["airline"]].add(t)
    got = {r.airline: (r.records, r.distinct_texts) for r in sketches.approx_distinct_texts_per_airline(spark, base).collect()}
    for a, n in count.items():
        exact = len(distinct[a])
        assert got[a][0] == n
        if exact < 100:
            assert got[a][1] == exact, (a, got[a], exact)
        else:
            assert abs(got[a][1] - exact) <= 0.05 * exact, (a, got[a], exact)


def test_copy_clusters(spark, scale):
    base = base_path(scale)
    recs = records(base)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in recs:
        node = (r["partition"], r["offset"])
        find(node)
        f = py_decode(r["value"])
        t = py_clean(f["customer_review_original_language"])
        keys = []
        if f["col_index"] is not None:
            keys.append(("i", f["col_index"]))
        if t is not None and len(t.strip(" ")) >= 40:
            keys.append(("t", t.strip(" ")))
        for k in keys:
            if k in owner:
                a, b = find(node), find(owner[k])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = node
    got = {(r.partition, r.offset): (r.cluster_partition, r.cluster_offset) for r in links.review_copy_clusters(spark, base).collect()}
    members = defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    least = {root: min(ms) for root, ms in members.items()}
    assert got == {n: least[find(n)] for n in parent}


def whole(v):
    if v is None:
        return None
    t = v.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+", t) and -2**63 <= int(t) < 2**63:
        return int(t)
    return None


def test_unpublished_export(spark, scale):
    base = base_path(scale)
    published = {whole(py_decode(r["value"])["col_index"]) for r in records(base)}
    export = Counter(whole(r["col_index"]) for r in records(base, "review_export"))
    expected = {k: n for k, n in export.items() if k is not None and k not in published}
    got = {r.col_index: r.rows for r in stats.unpublished_export_reviews(spark, base).collect()}
    assert got == expected


def test_quantiles_and_frequent_cities(spark, scale):
    base = base_path(scale)
    scored = [py_decode(r["value"], ["airline", "departure_city", "polarity", "sentiment_result"]) for r in records(base, "scored_messages")]
    by_airline = defaultdict(list)
    for f in scored:
        try:
            p = float(f["polarity"]) if f["polarity"] is not None else None
        except ValueError:
            p = None
        if f["airline"] is not None and p is not None and p == p:
            by_airline[f["airline"]].append(p)
    for r in sketches.approx_polarity_quantiles_by_airline(spark, base).collect():
        xs = sorted(by_airline[r.airline])
        assert r.n == len(xs)
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.9, r.q90)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k / len(xs) - q) for k in ranks) <= 0.01 + 1 / len(xs)
    negative = [f["departure_city"] for f in scored if f["sentiment_result"] == "Negative"]
    n = len(negative)
    true = Counter(c for c in negative if c is not None)
    got = {r.departure_city: r.estimated_records for r in sketches.approx_frequent_negative_cities(spark, base).collect()}
    for city, c in true.items():
        if c >= 0.02 * n:
            assert city in got
        if c < 0.005 * n:
            assert city not in got
    for city, est in got.items():
        assert abs(est - true[city]) <= 0.005 * n
