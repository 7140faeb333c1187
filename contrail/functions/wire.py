"""The wire format: UTF-8 JSON message values and the all-string records they carry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from contrail.schemas import SCORE_FIELDS, stage_fields, wire_schema


_NUMBER = r"(?i)^\s*([+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|infinity|inf)|nan)\s*\z"


def utf8_text(value: Column | str) -> Column:
    """Bytes as UTF-8 text; each maximal invalid subsequence becomes U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def is_utf8(value: Column | str) -> Column:
    """True when the bytes are valid UTF-8; NULL for NULL."""
    v = F.col(value) if isinstance(value, str) else value
    return F.is_valid_utf8(v.cast("string"))


def _found(text: Column, stage: str) -> Column:
    # Inside an array, text after the object is an error instead of being ignored.
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(wire_schema(stage)), {"allowSingleQuotes": "false"})


def _only(found: Column) -> Column:
    return F.when(F.size(found) == 1, F.get(found, F.lit(0)))


def parse_message(text: Column, stage: str = "raw") -> Column:
    """Struct of the stage's fields. A JSON number or object field comes back as its JSON
    text; a value that is not a JSON object gives all-NULL fields."""
    return _only(_found(text, stage))


def parsed_row(text: Column, stage: str = "raw") -> Column:
    """``parse_message`` as an array of one struct, for generators. They evaluate each use of an expression anew, so the
    parsed text is handed on as a function's argument."""
    return F.transform(F.array(_found(text, stage)), _only)


def to_double(c: Column | str) -> Column:
    """Decimal text as a double; NULL when it is not a number, NaN for 'NaN'."""
    v = F.col(c) if isinstance(c, str) else c
    return F.when(v.cast("string").rlike(_NUMBER), v.try_cast("double"))


def decimal_text(c: Column | str) -> Column:
    """A double as plain decimal text that reads back as the same double; NaN as 'NaN'.

    Spark prints the shortest exact digits, switching to E notation for small and large
    magnitudes; such values are re-rendered without an exponent when that reads back
    exactly (magnitudes below 10 with few enough digits), else keep the E form.
    """
    v = F.col(c) if isinstance(c, str) else c
    shortest = v.cast("string")
    plain = F.regexp_replace(
        F.regexp_replace(shortest.try_cast("decimal(38,37)").cast("string"), "0+$", ""),
        r"\.$", ".0")
    exact = plain.try_cast("double") == v
    return (F.when(F.isnan(v), F.lit("NaN"))
            .when((F.instr(shortest, "E") > 0) & F.coalesce(exact, F.lit(False)), plain)
            .otherwise(shortest))


def encode_message(fields: Sequence[str]) -> Column:
    """One JSON object holding the given string fields in order; NULL fields are left out."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]))


def wire_columns(stage: str) -> list[Column]:
    """The stage's fields as wire strings, scores rendered as decimal text."""
    return [decimal_text(f).alias(f) if f in SCORE_FIELDS else F.col(f).cast("string").alias(f)
            for f in stage_fields(stage)]


def result_record(fields: Sequence[str]) -> Column:
    """JSON record with keys in ascending order and explicit nulls, every value a string."""
    ordered = sorted(fields)
    return F.to_json(
        F.struct(*[decimal_text(f).alias(f) if f in SCORE_FIELDS else F.col(f).alias(f)
                   for f in ordered]),
        {"ignoreNullFields": "false"})
