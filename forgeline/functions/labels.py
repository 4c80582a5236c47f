"""Derived labels: operator attributes, report entities, anomaly types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def derive_shift(operator_id: Column | str) -> Column:
    """Standard shift rule: multiples of 3 work Night, other even ids Evening, else Day."""
    op = _col(operator_id)
    return (
        F.when(op.isNull(), F.lit(None).cast("string"))
        .when(op % 3 == 0, F.lit("Night"))
        .when(op % 2 == 0, F.lit("Evening"))
        .otherwise(F.lit("Day"))
    )


def derive_experience(operator_id: Column | str) -> Column:
    """Standard experience rule: Senior from 140, Mid from 120, else Junior."""
    op = _col(operator_id)
    return (
        F.when(op.isNull(), F.lit(None).cast("string"))
        .when(op >= 140, F.lit("Senior"))
        .when(op >= 120, F.lit("Mid"))
        .otherwise(F.lit("Junior"))
    )


def entity_label(prefix: str, key: Column | str) -> Column:
    """``<prefix><key>`` with the key as a plain decimal integer (``line_3``)."""
    return F.concat(F.lit(prefix), _col(key).cast("bigint").cast("string"))


def anomaly_label(zscore_flag: Column | str, forest_flag: Column | str) -> Column:
    """Which detector fired: both, zscore, isolation_forest or none."""
    z = F.coalesce(_col(zscore_flag), F.lit(False))
    f = F.coalesce(_col(forest_flag), F.lit(False))
    return (
        F.when(z & f, F.lit("both"))
        .when(z, F.lit("zscore"))
        .when(f, F.lit("isolation_forest"))
        .otherwise(F.lit("none"))
    )
