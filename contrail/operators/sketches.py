"""One-pass, bounded-memory summaries: distinct counts, quantiles, heavy hitters, samples,
and an exact order statistic found with approximate brackets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Theta sketch size (log2 of nominal entries): exact below 16,384 distinct values per
# group, about 0.8% relative standard error above, at most ~256 KB per group.
THETA_LG_NOM_ENTRIES = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: Column | str, lg_nom_entries: int = THETA_LG_NOM_ENTRIES) -> Column:
    """Estimated number of distinct non-NULL strings, exact for small counts.

    The sketch skips empty strings, so values are fed with a one-character prefix (an
    injective change) to count the empty string like any other value.
    """
    v = F.col(c) if isinstance(c, str) else c
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("#"), v.cast("string")), lg_nom_entries))


def approx_quantiles(c: Column | str, probabilities: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Array of values of the column whose ranks are within 1/accuracy of each probability."""
    v = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(v, list(probabilities), accuracy)


def frequent_items(df: DataFrame, item: str, support: float, k: int = 1000,
                   max_items_tracked: int = 100_000) -> DataFrame:
    """Items whose estimated share of all rows is at least ``support``, with estimated
    counts, from one frequent-items sketch per partition merged into one."""
    summary = df.agg(F.expr(f"approx_top_k({item}, {k}, {max_items_tracked})").alias("_top"),
                     F.count(F.lit(1)).alias("_n"))
    items = summary.select("_n", F.explode("_top").alias("_t"))
    return (items.where(F.col("_t.item").isNotNull() & (F.col("_t.count") >= F.col("_n") * F.lit(support)))
            .select(F.col("_t.item").alias(item), F.col("_t.count").cast("long").alias("estimated_records")))


def stratified_sample(df: DataFrame, column: str, rates: Mapping[str, float], seed: int = 7,
                      key: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Each row kept independently with its stratum's rate; other strata never sampled.

    A row's draw is a seeded hash of its record key mapped to [0, 1), so the sample is
    the same for a seed whatever the partitioning, row order or task retries.
    """
    if not rates:
        return df.where(F.lit(False))
    draw = F.pmod(F.xxhash64(*[F.col(k) for k in key], F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    rate = F.lit(None).cast("double")
    for stratum, r in sorted(rates.items()):
        rate = F.when(F.col(column) == F.lit(stratum), F.lit(float(r))).otherwise(rate)
    return df.where(F.coalesce(draw < rate, F.lit(False)))


def lower_median(df: DataFrame, column: str, accuracy: int = QUANTILE_ACCURACY) -> int | None:
    """The lower median of the non-NULL values of a numeric column, exactly."""
    n = df.where(F.col(column).isNotNull()).count()
    if n == 0:
        return None
    return kth_smallest(df, column, (n + 1) // 2, accuracy)


def kth_smallest(df: DataFrame, column: str, k: int, accuracy: int = QUANTILE_ACCURACY):
    """The k-th smallest non-NULL value (1-based), exactly, in a few distributed passes.

    An approximate quantile gives a candidate and a bracket of ranks around it; two
    conditional counts confirm the candidate, or the search narrows to the bracket and
    repeats on the (much smaller) window. No values are collected beyond three numbers.
    """
    x = F.col(column)
    values = df.where(x.isNotNull()).select(x.alias("_v"))
    v = F.col("_v")
    lo = hi = None
    below = 0
    for _ in range(64):
        window = values
        if lo is not None:
            window = window.where(v > F.lit(lo))
        if hi is not None:
            window = window.where(v < F.lit(hi))
        m = window.count()
        target = k - below
        if m == 0 or target < 1 or target > m:
            raise RuntimeError("order statistic search lost its bracket")
        q = target / m
        eps = 2.0 / accuracy
        qs = [max(0.0, q - eps), q, min(1.0, q + eps)]
        low_c, cand, high_c = window.agg(F.percentile_approx(v, qs, accuracy)).first()[0]
        lt, le = window.agg(F.count_if(v < F.lit(cand)), F.count_if(v <= F.lit(cand))).first()
        if lt < target <= le:
            return cand
        if le < target:
            # the answer is above cand: it lies in (cand, high_c] unless the bracket missed
            lo, below = cand, below + le
            bracket_hi = window.agg(F.count_if(v <= F.lit(high_c))).first()[0]
            if bracket_hi >= target and high_c > cand:
                hi = high_c + 1 if isinstance(high_c, int) else None
        else:
            hi = cand
            bracket_lo = window.agg(F.count_if(v < F.lit(low_c))).first()[0]
            if bracket_lo < target and low_c < cand:
                lo_new = low_c - 1 if isinstance(low_c, int) else None
                if lo_new is not None:
                    extra = window.agg(F.count_if(v <= F.lit(lo_new))).first()[0]
                    lo, below = lo_new, below + extra
    raise RuntimeError("order statistic search did not converge")
