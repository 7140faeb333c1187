"""Reference SQL for DuckDB, for the queries a plain SQL statement can state exactly.

The statements read the tables as views named after them (review_messages,
scored_messages, lexicon, ...) and serve as independent checks of the Spark jobs. Queries
over the raw topic have none: DuckDB cannot repair invalid UTF-8 the way the jobs do.
"""

from __future__ import annotations


def _decoded(topic: str, fields: list[str], scores: bool) -> str:
    cols = []
    for f in fields:
        expr = f"j->>'{f}'"
        if scores and f in ("polarity", "subjectivity"):
            expr = f"try_cast({expr} AS DOUBLE)"
        cols.append(f"{expr} AS {f}")
    return f"""
    m_{topic} AS (SELECT "partition", "offset", "timestamp", try(decode(value)) AS v FROM {topic}),
    o_{topic} AS (SELECT "partition", "offset", "timestamp",
                         CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v::JSON END AS j
                  FROM m_{topic}),
    d_{topic} AS (SELECT "partition", "offset", "timestamp", {", ".join(cols)} FROM o_{topic})"""


RAW = ["col_index", "departure_city", "flight_date", "airline", "customer_review_original_language", "language"]
TRANSFORMED = RAW + ["text_translated"]
SCORED = TRANSFORMED + ["polarity", "subjectivity", "sentiment_result"]

SCORED_CTE = "WITH" + _decoded("scored_messages", SCORED, True)
TRANSLATED_CTE = "WITH" + _decoded("translated_messages", TRANSFORMED, False)
BOTH_CTE = "WITH" + _decoded("translated_messages", TRANSFORMED, False) + "," + _decoded("scored_messages", SCORED, False)

FLIGHT_TS = r"""CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}')
                   THEN try_strptime(flight_date, '%Y-%m-%d %H:%M:%S.%f')
                 WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN try_strptime(flight_date, '%Y-%m-%d') END"""

SCORED_COLS = ", ".join(SCORED)
MEASURES = """count(*) AS reviews,
       count(*) FILTER (WHERE sentiment_result = 'Negative') AS negative"""
NOT_TRANSLATED = "count(*) FILTER (WHERE text_translated = 'Not translated') AS not_translated"
MEAN_POLARITY = "avg(polarity) FILTER (WHERE NOT isnan(polarity)) AS mean_polarity"

SENTIMENT_BREAKDOWN = f"""{SCORED_CTE}
SELECT airline, count(*) AS reviews,
       count(*) FILTER (WHERE sentiment_result = 'Negative') AS negative,
       count(*) FILTER (WHERE sentiment_result = 'Neutral') AS neutral,
       count(*) FILTER (WHERE sentiment_result = 'Positive') AS positive,
       {NOT_TRANSLATED},
       count(*) FILTER (WHERE sentiment_result = 'Negative') / count(*) AS negative_share,
       {MEAN_POLARITY},
       avg(subjectivity) FILTER (WHERE NOT isnan(subjectivity)) AS mean_subjectivity
FROM d_scored_messages GROUP BY airline"""

SENTIMENT_BREAKDOWN_BY_LANGUAGE = f"""{SCORED_CTE}
SELECT language, {MEASURES}, {NOT_TRANSLATED},
       count(*) FILTER (WHERE sentiment_result = 'Negative') / count(*) AS negative_share, {MEAN_POLARITY}
FROM d_scored_messages GROUP BY language"""

SENTIMENT_TREND_MONTHLY = f"""{SCORED_CTE}
SELECT CAST(date_trunc('month', {FLIGHT_TS}) AS DATE) AS month, {MEASURES}, {NOT_TRANSLATED},
       count(*) FILTER (WHERE sentiment_result = 'Negative') / count(*) AS negative_share, {MEAN_POLARITY}
FROM d_scored_messages GROUP BY 1"""

SENTIMENT_TREND_WEEKLY = f"""{SCORED_CTE}
SELECT airline, CAST(date_trunc('week', {FLIGHT_TS}) AS DATE) AS week, {MEASURES}, {NOT_TRANSLATED},
       count(*) FILTER (WHERE sentiment_result = 'Negative') / count(*) AS negative_share, {MEAN_POLARITY}
FROM d_scored_messages GROUP BY 1, 2"""

SENTIMENT_ROLLUP_AIRLINE_CITY = f"""{SCORED_CTE}
SELECT CAST(2 - grouping(airline) - grouping(departure_city) AS INTEGER) AS level, airline, departure_city, {MEASURES}
FROM d_scored_messages GROUP BY ROLLUP (airline, departure_city)"""

SENTIMENT_BY_CITY_AND_DAY = f"""{SCORED_CTE},
days AS (SELECT *, CAST({FLIGHT_TS} AS DATE) AS day FROM d_scored_messages)
SELECT CASE WHEN grouping(day) = 1 THEN 'city' WHEN grouping(departure_city) = 1 THEN 'day' ELSE 'city_day' END AS grouping,
       departure_city, day, {MEASURES},
       count(*) FILTER (WHERE sentiment_result = 'Neutral') AS neutral,
       count(*) FILTER (WHERE sentiment_result = 'Positive') AS positive, {NOT_TRANSLATED},
       count(*) FILTER (WHERE sentiment_result = 'Negative') / count(*) AS negative_share, {MEAN_POLARITY}
FROM days GROUP BY GROUPING SETS ((departure_city), (day), (departure_city, day))"""

AIRLINE_SENTIMENT_SHIFT_WEEKLY = f"""{SCORED_CTE},
weekly AS (SELECT airline, CAST(date_trunc('week', {FLIGHT_TS}) AS DATE) AS week, {MEASURES}
           FROM d_scored_messages GROUP BY 1, 2 HAVING airline IS NOT NULL AND week IS NOT NULL),
based AS (SELECT w.*, CAST(coalesce(sum(b.reviews), 0) AS BIGINT) AS base_reviews,
                 CAST(coalesce(sum(b.negative), 0) AS BIGINT) AS base_negative
          FROM weekly w LEFT JOIN weekly b ON b.airline = w.airline AND b.week >= w.week - 28 AND b.week < w.week
          GROUP BY ALL),
shares AS (SELECT *, (negative + base_negative) / (reviews + base_reviews) AS q FROM based),
tested AS (SELECT *, CASE WHEN base_reviews > 0 AND q > 0 AND q < 1
                          THEN (negative / reviews - base_negative / base_reviews)
                               / sqrt(q * (1 - q) * (1 / reviews + 1 / base_reviews)) END AS z FROM shares)
SELECT airline, week, reviews, negative, base_reviews, base_negative, z,
       CASE WHEN reviews >= 5 AND z > 1.96 THEN 'worse' WHEN reviews >= 5 AND z < -1.96 THEN 'better' ELSE 'none' END AS shift
FROM tested"""

AIRLINE_NEGATIVE_RANK_MONTHLY = f"""{SCORED_CTE},
monthly AS (
  SELECT CAST(date_trunc('month', {FLIGHT_TS}) AS DATE) AS month, airline, {MEASURES}
  FROM d_scored_messages GROUP BY 1, 2)
SELECT month, airline, reviews, negative, negative / reviews AS negative_share,
       CAST(rank() OVER (PARTITION BY month ORDER BY negative / reviews DESC) AS INTEGER) AS rank
FROM monthly WHERE month IS NOT NULL AND airline IS NOT NULL"""

UNTRANSLATED_LANGUAGE_REPORT = f"""{TRANSLATED_CTE}
SELECT language, count(*) AS reviews, {NOT_TRANSLATED}, {NOT_TRANSLATED.split(' AS ')[0]} / count(*) AS share
FROM d_translated_messages GROUP BY language"""

NEGATIVE_REVIEWS_FILTER = f"""{SCORED_CTE}
SELECT {SCORED_COLS}, "partition", "offset" FROM d_scored_messages WHERE sentiment_result = 'Negative'"""

AIRLINE_LIKE_FILTER = f"""{SCORED_CTE}
SELECT {SCORED_COLS}, "partition", "offset" FROM d_scored_messages WHERE airline LIKE 'Corvid_Air' ESCAPE '\\'"""

FLIGHT_DATE_PREFIX_FILTER = f"""{SCORED_CTE}
SELECT {SCORED_COLS}, "partition", "offset" FROM d_scored_messages WHERE starts_with(flight_date, '2024-03')"""

LOOKUP_NEGATIVE_REVIEWS = f"""{SCORED_CTE}
SELECT {SCORED_COLS} FROM d_scored_messages
WHERE airline LIKE 'Nimbus Airways' ESCAPE '\\' AND starts_with(flight_date, '2024-01') AND sentiment_result = 'Negative'"""

PREVIEW_STAGE_ROWS = f"""{SCORED_CTE}
SELECT {SCORED_COLS}, "partition", "offset" FROM d_scored_messages
ORDER BY col_index ASC NULLS LAST, "partition", "offset" LIMIT 10"""

SENTIMENT_LABEL = f"""{SCORED_CTE}
SELECT "partition", "offset", polarity,
       CASE WHEN polarity IS NULL OR isnan(polarity) THEN NULL WHEN polarity < 0 THEN 'Negative'
            WHEN polarity = 0 THEN 'Neutral' ELSE 'Positive' END AS label
FROM d_scored_messages"""

PROJECT_STAGE_COLUMNS = f"""{SCORED_CTE}
SELECT {", ".join(TRANSFORMED)} FROM d_scored_messages"""

EXPORT_SCORED_SNAPSHOT = f"""{SCORED_CTE}
SELECT {SCORED_COLS} FROM d_scored_messages"""

STREAM_STORE_NEGATIVE_REVIEWS = f"""{SCORED_CTE}
SELECT {SCORED_COLS} FROM d_scored_messages WHERE sentiment_result = 'Negative'"""

SERVE_TRANSLATED_REVIEWS = f"""{TRANSLATED_CTE}
SELECT {", ".join(TRANSFORMED)}, {FLIGHT_TS} AS flight_ts, substr(flight_date, 1, 7) AS flight_month FROM d_translated_messages"""

SERVE_SCORED_REVIEWS = f"""{SCORED_CTE}
SELECT {SCORED_COLS}, {FLIGHT_TS} AS flight_ts, substr(flight_date, 1, 7) AS flight_month FROM d_scored_messages"""

UPSERT_LATEST_SCORED_REVIEW = f"""{SCORED_CTE}
SELECT {", ".join(f"arg_max({c}, (\"timestamp\", \"partition\", \"offset\")) AS {c}" for c in SCORED if c != "col_index")},
       col_index, max("timestamp") AS "timestamp"
FROM d_scored_messages WHERE col_index IS NOT NULL GROUP BY col_index"""

STREAM_HOURLY_SENTIMENT_COUNTS = f"""{SCORED_CTE}
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start, airline, sentiment_result, count(*) AS records
FROM d_scored_messages GROUP BY 1, 2, 3"""

STREAM_NEGATIVE_SHARE_ALERT = f"""{SCORED_CTE},
daily AS (SELECT CAST(time_bucket(INTERVAL 1 DAY, "timestamp" AT TIME ZONE 'UTC') AS DATE) AS day, airline, {MEASURES}
          FROM d_scored_messages WHERE airline IS NOT NULL GROUP BY 1, 2)
SELECT day, airline, reviews, negative, negative / reviews AS negative_share FROM daily
WHERE reviews >= 20 AND negative / reviews > 0.5"""

UNSCORED_REVIEW_BACKLOG = f"""{BOTH_CTE}
SELECT col_index, count(*) AS records FROM d_translated_messages t
WHERE col_index IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM d_scored_messages s WHERE s.col_index = t.col_index)
GROUP BY col_index"""

REVIEW_PROCESSING_LATENCY = f"""{BOTH_CTE},
ft AS (SELECT col_index, min("timestamp") AS first_translated FROM d_translated_messages WHERE col_index IS NOT NULL GROUP BY 1),
fs AS (SELECT col_index, min("timestamp") AS first_scored FROM d_scored_messages WHERE col_index IS NOT NULL GROUP BY 1)
SELECT col_index, first_translated, first_scored,
       (epoch_us(first_scored) - epoch_us(first_translated)) / 1e6 AS latency_seconds
FROM ft JOIN fs USING (col_index)"""

_NUMERIC_INDEX = r"""CASE WHEN regexp_full_match(trim(col_index, ' '), '[+-]?[0-9]+') THEN try_cast(trim(col_index, ' ') AS BIGINT) END"""
_EXPORT_RANGE = f"""WITH n AS (SELECT *, {_NUMERIC_INDEX} AS num FROM review_export),
lo AS (SELECT quantile_disc(num, 0.5) AS first FROM n WHERE num IS NOT NULL)
SELECT {", ".join(RAW)} FROM n, lo WHERE num BETWEEN lo.first AND lo.first + 999"""

INDEX_RANGE_FILTER = _EXPORT_RANGE
REPLAY_REVIEW_RANGE = _EXPORT_RANGE
PUBLISH_REVIEW_EXPORT = f"""SELECT {", ".join(RAW)} FROM review_export"""

_TOKEN = r"""[\p{L}\p{M}\p{N}]+(?:'\p{L}+)?|[.,;:!?]"""


def _scores(cte: str, source: str) -> str:
    return f"""{cte},
t AS (SELECT row_number() OVER () AS rid, * FROM {source}),
arr AS (SELECT rid, regexp_extract_all(lower(text_translated), '{_TOKEN.replace("'", "''")}') AS a FROM t WHERE text_translated IS NOT NULL),
tok AS (SELECT rid, unnest(a) AS tok, generate_subscripts(a, 1) AS i FROM arr),
ctx AS (SELECT rid, tok, lag(tok, 1) OVER w AS p1, lag(tok, 2) OVER w AS p2 FROM tok
        WINDOW w AS (PARTITION BY rid ORDER BY i)),
ints AS (SELECT term, percent FROM shifters WHERE kind = 'intensifier'),
negs AS (SELECT term FROM shifters WHERE kind = 'negator'),
hit AS (SELECT c.rid, l.polarity_milli AS pm, l.subjectivity_milli AS sm, coalesce(i1.percent, 100) AS m,
               (n1.term IS NOT NULL) OR (i1.term IS NOT NULL AND n2.term IS NOT NULL) AS neg
        FROM ctx c JOIN lexicon l ON l.term = c.tok
        LEFT JOIN ints i1 ON i1.term = c.p1 LEFT JOIN negs n1 ON n1.term = c.p1 LEFT JOIN negs n2 ON n2.term = c.p2),
agg AS (SELECT rid, count(*) AS n,
               CAST(sum(greatest(-100000, least(100000, pm * m)) * CASE WHEN neg THEN -50 ELSE 100 END) AS BIGINT) AS sp,
               CAST(sum(least(sm * m, 100000)) AS BIGINT) AS ss
        FROM hit GROUP BY rid),
scored AS (
  SELECT t.*, CASE WHEN t.text_translated IS NULL THEN NULL WHEN agg.n IS NULL THEN 0.0 ELSE sp / (n * 10000000) END AS our_polarity,
         CASE WHEN t.text_translated IS NULL THEN NULL WHEN agg.n IS NULL THEN 0.0 ELSE ss / (n * 100000) END AS our_subjectivity
  FROM t LEFT JOIN agg USING (rid))"""


_LABEL = """CASE WHEN our_polarity IS NULL THEN NULL WHEN our_polarity < 0 THEN 'Negative'
                 WHEN our_polarity = 0 THEN 'Neutral' ELSE 'Positive' END"""

REVIEW_POLARITY = _scores(TRANSLATED_CTE, "d_translated_messages") + """
SELECT "partition", "offset", our_polarity AS polarity FROM scored"""

REVIEW_SUBJECTIVITY = _scores(TRANSLATED_CTE, "d_translated_messages") + """
SELECT "partition", "offset", our_subjectivity AS subjectivity FROM scored"""

STREAM_SCORE_REVIEWS = _scores(TRANSLATED_CTE, "d_translated_messages") + f"""
SELECT {", ".join(TRANSFORMED)}, our_polarity AS polarity, our_subjectivity AS subjectivity,
       {_LABEL} AS sentiment_result
FROM scored"""

EXTERNAL_LABEL_AGREEMENT = _scores(SCORED_CTE, "d_scored_messages") + f"""
SELECT sentiment_result AS theirs, {_LABEL} AS ours, count(*) AS records FROM scored GROUP BY 1, 2"""

TOP_NEGATIVE_TERMS_PER_AIRLINE = f"""{SCORED_CTE},
t AS (SELECT row_number() OVER () AS rid, airline, text_translated FROM d_scored_messages
      WHERE sentiment_result = 'Negative' AND airline IS NOT NULL),
words AS (SELECT DISTINCT rid, airline, unnest(regexp_extract_all(lower(text_translated), '[\\p{{L}}\\p{{M}}\\p{{N}}]+(?:''\\p{{L}}+)?')) AS term FROM t),
counts AS (SELECT airline, w.term, count(*) AS reviews FROM words w JOIN lexicon l ON l.term = w.term
           WHERE l.polarity_milli < 0 GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY airline ORDER BY reviews DESC, term ASC) AS INTEGER) AS rank FROM counts)
SELECT airline, rank, term, reviews FROM ranked WHERE rank <= 5"""

REFERENCE_SQL = {
    name.lower(): value for name, value in dict(globals()).items()
    if name.isupper() and isinstance(value, str) and not name.startswith("_")
    and name not in ("RAW", "TRANSFORMED", "SCORED", "SCORED_CTE", "TRANSLATED_CTE", "BOTH_CTE", "FLIGHT_TS",
                     "SCORED_COLS", "MEASURES", "NOT_TRANSLATED", "MEAN_POLARITY")
}
