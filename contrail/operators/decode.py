"""Decoding topic records into review rows, quarantining bad ones, dropping resends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.wire import is_utf8, parse_message, parsed_row, to_double, utf8_text
from contrail.schemas import RAW_FIELDS, SCORE_FIELDS, stage_fields

KEEP = ("partition", "offset")

# Quarantine reasons, in the order they are tested.
REASONS = ("null_value", "bad_utf8", "not_json", "not_object", "error_object", "no_fields")


def _any_field(fields: Sequence[str], prefix: str = "") -> Column:
    cond = F.lit(False)
    for f in fields:
        cond = cond | F.col(prefix + f).isNotNull()
    return cond


def decode(records: DataFrame, stage: str = "raw", on_invalid: str = "keep",
           keep: Sequence[str] = KEEP, typed_scores: bool = False) -> DataFrame:
    """Parse each record's value into the stage's fields, flattened after ``keep``.

    The value is read as UTF-8 (invalid bytes become U+FFFD) and parsed with the stage's
    fixed schema. With ``on_invalid="keep"`` an unreadable value gives an all-NULL row;
    with ``"drop"`` records that are not JSON objects or carry none of the fields go.
    ``typed_scores`` reads polarity and subjectivity as doubles (NULL when not a number).
    """
    if on_invalid not in ("keep", "drop"):
        raise ValueError("on_invalid must be 'keep' or 'drop'")
    fields = stage_fields(stage)
    # The parsed struct is expanded through a generator: filters on decoded fields then
    # stay above it instead of being pushed into the scan (or below a repartition that
    # spreads a scan with few splits), so parsing runs where the rows are spread.
    parsed = records.select(*keep, F.inline(parsed_row(utf8_text("value"), stage)))
    if on_invalid == "drop":
        parsed = parsed.where(_any_field(fields))
    out = []
    for f in fields:
        c = F.col(f)
        out.append((to_double(c) if typed_scores and f in SCORE_FIELDS else c).alias(f))
    return parsed.select(*keep, *out)


def quarantine_reason(value: Column | str = "value") -> Column:
    """Why a raw message is set aside, or NULL when it is a valid review."""
    v = F.col(value) if isinstance(value, str) else value
    text = utf8_text(v)
    keys = F.json_object_keys(text)
    parsed = parse_message(text, "raw")
    no_fields = F.lit(True)
    for f in RAW_FIELDS:
        no_fields = no_fields & parsed.getField(f).isNull()
    # The variant parser rejects duplicate keys, which JSON allows; the streaming
    # parser behind the other JSON functions accepts them, so any of them vouches.
    not_json = (F.try_parse_json(text).isNull() & keys.isNull() & F.json_array_length(text).isNull()
                & F.get_json_object(text, "$").isNull() & (F.trim(text) != F.lit("null")))
    return (F.when(v.isNull(), F.lit("null_value"))
            .when(~is_utf8(v), F.lit("bad_utf8"))
            .when(not_json, F.lit("not_json"))
            .when(keys.isNull(), F.lit("not_object"))
            .when(F.array_contains(keys, F.lit("error")), F.lit("error_object"))
            .when(no_fields, F.lit("no_fields"))
            .otherwise(F.lit(None).cast("string")))


def with_quarantine_reason(records: DataFrame) -> DataFrame:
    """Records plus ``reason`` and, for valid ones, the six decoded fields."""
    m = parse_message(utf8_text("value"), "raw")
    return records.select(
        "*", quarantine_reason("value").alias("reason"),
        *[m.getField(f).alias(f) for f in RAW_FIELDS])


def dedupe_messages(records: DataFrame) -> DataFrame:
    """One record per distinct value (byte for byte, NULL equal to NULL): the copy with
    the smallest (timestamp, partition, offset). Partial aggregation keeps a value that
    is resent very often from landing in one task."""
    first = (records.groupBy("value")
             .agg(F.min_by(F.struct("partition", "offset", "timestamp"),
                           F.struct("timestamp", "partition", "offset")).alias("_first")))
    return first.select("_first.partition", "_first.offset", "_first.timestamp", "value")
