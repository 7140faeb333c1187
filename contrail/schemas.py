"""Message stages, their wire fields and the topic record layout.

Each stage adds fields to the previous one. On the wire every field is a nullable string;
typed tables hold the two scores as doubles.
"""

from __future__ import annotations

from pyspark.sql import types as T

TEXT = "customer_review_original_language"

RAW_FIELDS = ("col_index", "departure_city", "flight_date", "airline", TEXT, "language")
TRANSFORMED_FIELDS = RAW_FIELDS + ("text_translated",)
SCORED_FIELDS = TRANSFORMED_FIELDS + ("polarity", "subjectivity", "sentiment_result")
SCORE_FIELDS = ("polarity", "subjectivity")

STAGES = {"raw": RAW_FIELDS, "transformed": TRANSFORMED_FIELDS, "scored": SCORED_FIELDS}

NOT_TRANSLATED = "Not translated"
NEGATIVE, NEUTRAL, POSITIVE = "Negative", "Neutral", "Positive"
LABELS = (NEGATIVE, NEUTRAL, POSITIVE)

# One record of a message topic, as a broker hands it out.
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def stage_fields(stage: str) -> tuple[str, ...]:
    try:
        return STAGES[stage]
    except KeyError:
        raise ValueError(f"unknown stage {stage!r}; expected one of {sorted(STAGES)}") from None


def wire_schema(stage: str) -> T.StructType:
    """All-string schema of a stage's JSON message."""
    return T.StructType([T.StructField(f, T.StringType()) for f in stage_fields(stage)])


def typed_schema(stage: str) -> T.StructType:
    """Schema of a decoded stage with scores as doubles."""
    return T.StructType([
        T.StructField(f, T.DoubleType() if f in SCORE_FIELDS else T.StringType())
        for f in stage_fields(stage)
    ])
