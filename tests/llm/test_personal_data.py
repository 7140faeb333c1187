import hashlib
import re

import pytest
from corpus import SCHEMA, documents
from hypothesis import given, settings
from hypothesis import strategies as st

from contrail.llm.personal_data import BASE_KINDS, find_spans, luhn, personal_data_report, spans_column

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
            "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


@settings(max_examples=500, deadline=None)
@given(st.one_of(*(st.text(alphabet, max_size=50) for alphabet in ("a@.b-", "0123456789 -", "+1 .()-@", "12.5 ", "é@a.1+ "))))
def test_base_spans_match_plain_patterns(text):
    expected = {(m.start(), m.end(), kind) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if valid(kind, m[0])}
    assert {tuple(s) for s in find_spans(text) if s.kind in BASE_KINDS} == expected


@pytest.mark.parametrize(("text", "found"), [
    ("see https://a.example/x?y=1, or", [(4, 27, "url")]), ("IBAN: GB00 1234 5678 90.", [(6, 23, "account")]),
    ("account number 12345678 is", [(15, 23, "account")]), ("on account of 3 things", []), ("the Taliban 1996-2001 rule", []),
    ("HTTPS://A.example/x now", [(0, 19, "url")]), ("0" * 5000 + ".1.1.1", [(0, 5006, "ip")])])  # made up for the test
def test_cues_add_spans(text, found):
    assert [tuple(s) for s in find_spans(text)] == found


def test_null_empty_and_long_texts(spark):
    texts = [None, "", "a" * 200_000 + "@b.example", "1" * 200_000]
    rows = documents(spark, texts).select("doc_id", spans_column("text").alias("found")).orderBy("doc_id").collect()
    assert [len(r.found) for r in rows] == [0, 0, 1, 0]
    assert spark.createDataFrame([], SCHEMA).select(spans_column("text")).collect() == []


def test_report_counts_and_digests_finds(spark, tmp_path):
    # Made-up addresses and numbers.
    texts = [None, "", "nothing here", "mail a.b@c.example or d@e.example, call +44 20 7946 0958",
             "from 10.0.0.1 and 999.1.1.1, card 4111 1111 1111 1111, see https://a.example/x", "a@b.example"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report = {r.doc_id: r for r in personal_data_report(spark, str(tmp_path)).collect()}
    assert len(report) == len(texts)
    for doc_id, text in enumerate(texts, 1):
        found = sorted((m.start(), BASE_KINDS.index(kind), m.end()) for kind, p in PATTERNS.items()
                       for m in re.finditer(p, text or "") if valid(kind, m[0]))
        listed = ",".join(f"{BASE_KINDS[kind]}:{start}:{end}" for start, kind, end in found)
        row = report[doc_id]
        assert [row[f"n_{kind}"] for kind in BASE_KINDS] == [sum(k == i for _, k, _ in found) for i in range(4)]
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(listed.split(",")) <= set(row.spans.split(","))
