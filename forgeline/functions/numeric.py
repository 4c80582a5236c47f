"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column | str, scale: int, precision: int = 10) -> Column:
    """Round a double to ``scale`` places, halves away from zero, as decimal.

    The value is rounded from its shortest decimal text (1.005 gives 1.01, as
    a person reading the export would expect), not from its binary value.
    Values that do not fit ``decimal(precision, scale)`` give null.
    """
    col = F.col(c) if isinstance(c, str) else c
    exact = col.cast("string").try_cast("decimal(38,18)")
    return F.round(exact, scale).try_cast(f"decimal({precision},{scale})")
