import json

from hypothesis import given, settings, strategies as st

from contrail.functions.wire import decimal_text, encode_message, result_record, to_double, utf8_text
from contrail.operators.decode import decode, dedupe_messages, quarantine_reason
from contrail.schemas import RAW_FIELDS, RECORD_SCHEMA


def _records(spark, values):
    rows = [(None, v, "t", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_utf8_repair_matches_standard_practice(spark):
    samples = [b"a\xffb", b"\xe2\x82", b"ok\xe2\x82\xacz\xf0\x9f", b"\xed\xa0\x80x", b"\xc0\xaf", b"", None]
    df = spark.createDataFrame([(bytearray(s) if s is not None else None,) for s in samples], "b binary")
    got = [r[0] for r in df.select(utf8_text("b")).collect()]
    assert got == [s.decode("utf-8", "replace") if s is not None else None for s in samples]


def test_decode_keep_and_drop(spark):
    # Made-up message values, some deliberately broken.
    values = [b'{"col_index": 7, "extra": 1}', b"{bad", b"", b'{"error": "x"}', b"[]", b"null",
              b'{"col_index": "a"', b'{"airline": "nan"}', None, b'{"language": "fran\\u00e7ais"}']
    records = _records(spark, values)
    kept = decode(records, "raw").orderBy("offset").collect()
    assert len(kept) == len(values)
    assert kept[0].col_index == "7"
    assert all(all(r[f] is None for f in RAW_FIELDS) for r in kept[1:7])
    assert kept[7].airline == "nan"
    assert kept[9].language == "français"
    dropped = decode(records, "raw", on_invalid="drop").orderBy("offset").collect()
    assert [r.offset for r in dropped] == [0, 7, 9]


def test_quarantine_reasons(spark):
    values = [None, b"\xff{}", b"{bad", b"", b"[]", b"null", b'"x"', b'{"error": "data not found"}', b'{"other": 1}',
              b'{"col_index": null}', b'{"col_index": "1"}', b'{"col_index": "1", "col_index": "2"}',
              b'[{"a": 1, "a": 2}]', b'{"error": 1, "error": 2}', b"12", b"12x"]
    got = [r[0] for r in _records(spark, values).orderBy("offset").select(quarantine_reason("value")).collect()]
    assert got == ["null_value", "bad_utf8", "not_json", "not_json", "not_object", "not_object", "not_object",
                   "error_object", "no_fields", "no_fields", None, None, "not_object", "error_object", "not_object",
                   "not_json"]


def test_dedupe_keeps_earliest_copy(spark):
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1)
    rows = [(None, b"a", "t", 1, 5, t0 + dt.timedelta(hours=1), 0), (None, b"a", "t", 0, 9, t0, 0),
            (None, b"a ", "t", 0, 1, t0, 0), (None, None, "t", 2, 3, t0, 0), (None, None, "t", 1, 3, t0, 0)]
    out = sorted(tuple(r) for r in dedupe_messages(spark.createDataFrame(rows, RECORD_SCHEMA)).select("partition", "offset").collect())
    assert out == [(0, 1), (0, 9), (1, 3)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.floats(allow_nan=False, allow_infinity=False, min_value=-1e12, max_value=1e12), st.just(float("nan"))), min_size=1, max_size=20))
def test_decimal_text_round_trips(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(decimal_text("x").alias("s"), to_double(decimal_text("x")).alias("back")).collect()
    for v, r in zip(values, got):
        if v != v:
            assert r.s == "NaN"
        else:
            assert r.back == v
            if 1e-3 <= abs(v) < 1e7:
                assert "E" not in r.s


def test_encode_round_trip_and_records(spark):
    # Made-up review cells with quotes, pipes, control characters and Unicode.
    cells = ('1', 'São Paulo', '2024-01-02 00:00:00.000000', 'x"|y', 'a\nb\r\tc "q" 😀', None)
    df = spark.createDataFrame([cells], ", ".join(f"{f} string" for f in RAW_FIELDS))
    value = df.select(encode_message(RAW_FIELDS)).first()[0]
    parsed = json.loads(value)
    assert list(parsed) == list(RAW_FIELDS[:5]) and parsed["airline"] == 'x"|y'
    assert "language" not in parsed
    rec = json.loads(df.select(result_record(RAW_FIELDS)).first()[0])
    assert list(rec) == sorted(RAW_FIELDS) and rec["language"] is None


def test_kafka_options():
    from contrail.sources.topics import KafkaTopic
    topic = KafkaTopic("broker:9092", "reviews-raw")
    r, w = topic.read_options(), topic.write_options()
    assert r["subscribe"] == "reviews-raw" and r["startingOffsets"] == "earliest" and r["failOnDataLoss"] == "false"
    assert w["topic"] == "reviews-raw" and w["kafka.acks"] == "all" and w["kafka.bootstrap.servers"] == "broker:9092"


def test_decoding_parses_each_message_once(spark):
    records = spark.createDataFrame([(0, 0, b'{"col_index": 1}'), (0, 1, b"{} {}"), (0, 2, None)], "partition int, offset long, value binary")
    rows = decode(records)
    assert [r.col_index for r in rows.orderBy("offset").collect()] == ["1", None, None]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
