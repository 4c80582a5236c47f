"""Exact order statistics of a numeric column without gathering it in one place.

``percentile`` keeps every distinct value of a group in one task, which does
not scale to billions of continuous values. Here the range holding the wanted
rank is narrowed with histogram passes (one small aggregate of at most
``buckets`` rows each) until the few values left fit on the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096
COLLECT_LIMIT = 50_000
MAX_ROUNDS = 64


def kth_smallest(df: DataFrame, column: str, k: int, n: int | None = None) -> float | None:
    """The value of 0-based rank ``k`` among the non-null values of ``column``."""
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    total = stats["n"] if n is None else n
    if total == 0 or k < 0 or k >= total:
        return None
    lo, hi = stats["lo"], stats["hi"]
    below = 0  # values strictly below lo
    count = total  # values in [lo, hi]
    for _ in range(MAX_ROUNDS):
        if lo == hi:
            return lo
        window = values.where((F.col("v") >= lo) & (F.col("v") <= hi))
        if count <= COLLECT_LIMIT:
            kept = sorted(r["v"] for r in window.collect())
            return kept[k - below]
        width = (hi - lo) / BUCKETS
        if not width > 0 or not math.isfinite(width):
            kept = sorted(r["v"] for r in window.collect())
            return kept[k - below]
        bucket = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(BUCKETS - 1))
        histogram = window.groupBy(bucket.alias("b")).agg(
            F.count(F.lit(1)).alias("c"), F.min("v").alias("lo"), F.max("v").alias("hi")
        )
        buckets = {r["b"]: r for r in histogram.collect()}
        seen = below
        chosen = None
        for b in sorted(buckets):
            c = buckets[b]["c"]
            if seen + c > k:
                chosen = buckets[b]
                break
            seen += c
        below = seen
        count = chosen["c"]
        lo, hi = chosen["lo"], chosen["hi"]
    kept = sorted(r["v"] for r in values.where((F.col("v") >= lo) & (F.col("v") <= hi)).collect())
    return kept[k - below]


def exact_quantile(df: DataFrame, column: str, q: float) -> float | None:
    """The q quantile at position q x (n - 1), linearly interpolated."""
    n = df.where(F.col(column).isNotNull()).count()
    if n == 0:
        return None
    pos = q * (n - 1)
    k0 = int(math.floor(pos))
    frac = pos - k0
    x0 = kth_smallest(df, column, k0, n)
    if frac == 0 or k0 + 1 >= n:
        return x0
    # Rank k0 + 1 is x0 again when more than k0 + 1 values are <= x0, else the
    # next larger value: one aggregate instead of a second search.
    v = F.col(column).cast("double")
    around = df.where(v.isNotNull()).agg(
        F.count_if(v <= F.lit(x0)).alias("at_most"), F.min(F.when(v > F.lit(x0), v)).alias("above")
    ).first()
    x1 = x0 if around["at_most"] >= k0 + 2 else around["above"]
    return x0 + frac * (x1 - x0)
