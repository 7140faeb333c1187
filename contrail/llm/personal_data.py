"""Personal data in texts: an Aho-Corasick automaton finds anchors, small parsers expand them to spans.

At-signs, plus signs, URL schemes and cue words such as "account" are found in one pass over the text.
From each anchor a parser walks to the boundaries of the email address, phone number, web address or account
number around it and validates what it finds. IP addresses and card numbers have no anchor but their digits.
"""

from __future__ import annotations

import re
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")
SCHEMES = ("http://", "https://", "ftp://", "ftps://", "mailto:", "tel:")
CUES = ("iban", "account", "acct", "passport", "ssn", "customer no", "konto", "compte", "cuenta")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_URL = re.compile(r"[^\s<>\"'\[\]{}|\\^`]+")
_LETTER = re.compile(r"[^\W_]")
_ACCOUNT = re.compile(r"(?: (?:number|no|nr))?[.:# =-]{0,3}([A-Za-z]{0,4}[0-9](?:[ -]?[0-9A-Z]){4,33})(?![0-9A-Za-z])")


class Span(NamedTuple):
    """A find: code point range, end exclusive, and kind."""

    start: int
    end: int
    kind: str


@cache
def _automaton() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for anchor, kind in [("@", "email"), ("+", "phone"), *((form, kind) for cues, kind in ((SCHEMES, "url"), (CUES, "account"))
                                                           for cue in cues for form in (cue, cue.upper(), cue.capitalize()))]:
        anchors.add_word(anchor, (len(anchor), kind))
    anchors.make_automaton()
    return anchors


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def _email(text: str, at: int, since: int) -> Span | None:
    """The address around the at-sign at ``at``; its local part starts at ``since`` or later."""
    start = at
    while start > since and _LOCAL.match(text, start - 1):
        start -= 1
    domain = _DOMAIN.match(text, at + 1) if start < at else None
    return domain and Span(start, domain.end(), "email")


def find_spans(text: str) -> list[Span]:
    """All finds, by start and then by kind; finds of one kind never overlap."""
    spans, ends = [], dict.fromkeys(KINDS, 0)
    for last, (length, kind) in _automaton().iter(text):
        first, after = last - length + 1, last + 1
        if first < ends[kind]:
            continue
        span = None
        if kind == "email":
            span = _email(text, first, ends[kind])
        elif kind == "phone" and (found := _PHONE.match(text, first)):
            ends[kind] = found.end()
            span = Span(first, found.end(), kind) if 9 <= len(_digits(found[0])) <= 15 else None
        elif kind == "url" and (found := _URL.match(text, after)):
            end = after + len(found[0].rstrip(".,;:!?)"))
            span = Span(first, end, kind) if end > after else None
        elif (kind == "account" and not _LETTER.match(text, max(first - 1, 0), first)
              and (found := _ACCOUNT.match(text, after)) and len(_digits(found[1])) >= 5):
            span = Span(*found.span(1), kind)
        if span:
            ends[kind] = span.end
            spans.append(span)
    spans += (Span(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) <= 3 and int(p or "0") <= 255 for part in m[0].split(".")))
    spans += (Span(*m.span(), "card") for m in _CARD.finditer(text)
              if len(m[0]) >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and luhn(d))
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def spans_column(text: str) -> Column:
    """``find_spans`` as an array of structs; empty for a null or empty text."""
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[span._asdict() for span in find_spans(text or "")] for text in texts.to_pylist()],
                        pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])))

    return F.arrow_udf(find, "array<struct<start: int, end: int, kind: string>>")(text)


def _of_kind(spans: Column | str, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts by kind, and the place of each find for later masking.

    ``base_sha256`` is a digest of the emails, IP addresses, cards and phone numbers alone; ``spans`` also
    lists web addresses and account numbers.
    """
    found = read_table(spark, base, "documents").select("doc_id", spans_column("text").alias("found"))
    return found.select(
        "doc_id", *(F.size(_of_kind("found", kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_listed(_of_kind("found", *BASE_KINDS)), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"))
