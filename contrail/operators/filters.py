"""Projections, filters, lookups and previews over decoded review rows."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.schemas import NEGATIVE, stage_fields

_WHOLE_NUMBER = r"^[+-]?[0-9]+\z"


def project(df: DataFrame, stage: str) -> DataFrame:
    """Exactly the stage's columns, in the stage's order."""
    return df.select(*stage_fields(stage))


def whole_number(c: Column | str) -> Column:
    """Text with surrounding spaces ignored that reads as a 64-bit whole number, else NULL."""
    v = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(v.rlike(_WHOLE_NUMBER), v.try_cast("bigint"))


def by_airline(df: DataFrame, pattern: str) -> DataFrame:
    """Airline matches a LIKE pattern: '%' any run, '_' one character, '\\' escapes; the
    whole value must match, case-sensitively, and no wildcard is added."""
    needed = re.sub(r"\\(.?)", lambda m: m[0] if m[1] in ("%", "_", "\\") else m[1] or r"\\", pattern, flags=re.S)
    return df.where(F.col("airline").like(needed))


def by_flight_date(df: DataFrame, prefix: str) -> DataFrame:
    """flight_date text starts with the literal prefix. On a table partitioned by
    flight_month the matching partitions are pruned as well."""
    cond = F.col("flight_date").startswith(F.lit(prefix))
    if "flight_month" in df.columns and prefix:
        cond = cond & F.col("flight_month").startswith(F.lit(prefix[:7]))
    return df.where(cond)


def negatives(df: DataFrame) -> DataFrame:
    return df.where(F.col("sentiment_result") == F.lit(NEGATIVE))


def index_range(df: DataFrame, first: int, last: int) -> DataFrame:
    """Rows whose col_index reads as a whole number in [first, last]; the whole range."""
    n = whole_number("col_index")
    return df.where(n.between(F.lit(first), F.lit(last)))


def find_reviews(df: DataFrame, airline: str | None = None, flight_date: str | None = None,
                 only_negative: bool = True) -> DataFrame:
    """Scored reviews for an airline pattern and a flight-date prefix; a missing parameter
    means no filter on it. Parameters are matched as values, never spliced into SQL."""
    if airline is not None:
        df = by_airline(df, airline)
    if flight_date is not None:
        df = by_flight_date(df, flight_date)
    if only_negative:
        df = negatives(df)
    return df


def preview(df: DataFrame, n: int = 10, order: tuple[str, ...] = ("col_index", "partition", "offset")) -> DataFrame:
    """The first ``n`` rows in a fixed order (ascending, nulls last): a top-n sort."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order if c in df.columns]).limit(n)
