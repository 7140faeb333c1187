"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spare_name(df: DataFrame, stem: str) -> str:
    """A column name starting with ``stem`` that ``df`` does not have yet."""
    taken = {name.lower() for name in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the held-out fold, by the CRC-32 of its id as text; a null id does not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))
