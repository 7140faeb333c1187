"""The sentiment label, from the sign of the polarity score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.schemas import NEGATIVE, NEUTRAL, POSITIVE


def label(polarity: Column | str) -> Column:
    """Below 0 'Negative', exactly 0 (or -0.0) 'Neutral', above 0 'Positive'; NULL and NaN
    give NULL."""
    p = F.col(polarity) if isinstance(polarity, str) else polarity
    return (F.when(p.isNull() | F.isnan(p), F.lit(None).cast("string"))
            .when(p < 0, F.lit(NEGATIVE))
            .when(p == 0, F.lit(NEUTRAL))
            .otherwise(F.lit(POSITIVE)))
