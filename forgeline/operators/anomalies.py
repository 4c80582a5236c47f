"""Torque z-scores and feature standardisation.

Global moments are one aggregate whose few scalars come back to the driver
and enter the projection as literals, so a frame that is read several times
(the forest reads its features three times) does not recompute them.
Per-group moments are a grouped aggregate (one row per group) joined back.
Constant inputs are detected with min = max, never by a floating-point
deviation that happens to be tiny.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgeline.functions.labels import anomaly_label
from forgeline.operators.joins import bounded_broadcast

FEATURES = {
    "torque_value": "torque_scaled",
    "temperature_celsius": "temperature_scaled",
    "cycle_time_seconds": "cycle_time_scaled",
    "downtime_minutes": "downtime_scaled",
}


def _x(c: str) -> Column:
    return F.col(c).cast("double")


def _moments(prefix: str, c: str) -> list[Column]:
    return [
        F.avg(_x(c)).alias(f"{prefix}_mean"),
        F.stddev_pop(_x(c)).alias(f"{prefix}_sd"),
        (F.min(_x(c)) == F.max(_x(c))).alias(f"{prefix}_flat"),
    ]


def _zscore(c: str, prefix: str) -> Column:
    return F.when(~F.col(f"{prefix}_flat"), (_x(c) - F.col(f"{prefix}_mean")) / F.col(f"{prefix}_sd"))


def _scaled(c: str, mean, sd, flat) -> Column:
    """(x - mean) / sd from driver-side scalars; null when the column is constant or empty."""
    if flat is None or flat or mean is None or sd is None:
        return F.lit(None).cast("double")
    return (_x(c) - F.lit(float(mean))) / F.lit(float(sd))


def feature_moments(view: DataFrame) -> dict[str, tuple]:
    """(mean, population deviation, constant?) of every detection feature, in one aggregate."""
    aggs = []
    for i, c in enumerate(FEATURES):
        aggs += _moments(f"__f{i}", c)
    m = view.agg(*aggs).first()
    return {c: (m[f"__f{i}_mean"], m[f"__f{i}_sd"], m[f"__f{i}_flat"]) for i, c in enumerate(FEATURES)}


def zscore_columns(
    view: DataFrame, threshold: float = 3.0, group: str | None = None, moments: dict | None = None
) -> DataFrame:
    """Add ``torque_zscore`` (null when torque is constant) and ``zscore_anomaly``.

    With ``group`` the moments are taken within each group instead of over
    all rows. ``moments`` (from ``feature_moments``) saves the global aggregate.
    """
    flag = F.coalesce(F.abs(F.col("torque_zscore")) > F.lit(threshold), F.lit(False))
    if group is None:
        if moments is None:
            m = view.agg(*_moments("__tq", "torque_value")).first()
            mean, sd, flat = m["__tq_mean"], m["__tq_sd"], m["__tq_flat"]
        else:
            mean, sd, flat = moments["torque_value"]
        z = _scaled("torque_value", mean, sd, flat)
        return view.withColumn("torque_zscore", z).withColumn("zscore_anomaly", flag)
    per_group = view.groupBy(group).agg(*_moments("__tq", "torque_value"))
    scored = view.join(bounded_broadcast(per_group), group, "left")
    z = _zscore("torque_value", "__tq")
    return scored.withColumn("torque_zscore", z).withColumn("zscore_anomaly", flag).drop(
        "__tq_mean", "__tq_sd", "__tq_flat"
    )


def standardized_columns(view: DataFrame, moments: dict | None = None) -> DataFrame:
    """Add the four scaled features: (x - mean) / population deviation, 0.0 when constant."""
    m = moments or feature_moments(view)
    scaled = {name: F.coalesce(_scaled(c, *m[c]), F.lit(0.0)) for c, name in FEATURES.items()}
    return view.withColumns(scaled)


def label_anomalies(scored: DataFrame) -> DataFrame:
    """Add ``anomaly_type`` from the two detector flags."""
    return scored.withColumn("anomaly_type", anomaly_label("zscore_anomaly", "iforest_anomaly"))
