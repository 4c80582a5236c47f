"""Join helpers for dimension lookups.

Dimensions are small, but "small" is checked, not assumed: a side is
broadcast only after counting it under a row bound. Beyond the bound the
join is left to Spark's sort-merge strategy (and AQE's runtime re-planning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) shipped to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (a global aggregate) to every row.

    The one-row side is broadcast and joined on a constant key, so the big
    side streams through a hash join without a shuffle.
    """
    key = "__scalar_key"
    return (
        df.withColumn(key, F.lit(1))
        .join(F.broadcast(scalars.withColumn(key, F.lit(1))), key, "inner")
        .drop(key)
    )
