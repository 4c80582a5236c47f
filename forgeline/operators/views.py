"""The joined views the quality checks, detection and dashboard read.

All joins are inner equi-joins of the fact table to small dimensions; the
dimensions are broadcast after a size check, so the fact side is scanned once
and never shuffled. Views are unordered; ordering is applied on output only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgeline.operators.joins import bounded_broadcast

QUALITY_VIEW_COLUMNS = (
    "production_id",
    "engine_id",
    "machine_id",
    "assembly_line",
    "machine_description",
    "operator_id",
    "date_id",
    "torque_value",
    "temperature_celsius",
    "cycle_time_seconds",
    "defect_flag",
    "downtime_minutes",
)

ANOMALY_VIEW_COLUMNS = (
    "production_id",
    "engine_id",
    "machine_id",
    "assembly_line",
    "machine_description",
    "operator_id",
    "date_id",
    "full_date",
    "torque_value",
    "temperature_celsius",
    "cycle_time_seconds",
    "defect_flag",
    "downtime_minutes",
)

DASHBOARD_VIEW_COLUMNS = tuple(c for c in ANOMALY_VIEW_COLUMNS if c != "date_id")


def quality_view(facts: DataFrame, machines: DataFrame) -> DataFrame:
    """Each fact with its machine's line and description (facts without a machine drop out)."""
    dim = bounded_broadcast(machines.select("machine_id", "assembly_line", "machine_description"))
    return facts.join(dim, "machine_id", "inner").select(*QUALITY_VIEW_COLUMNS)


def anomaly_view(facts: DataFrame, machines: DataFrame, dates: DataFrame) -> DataFrame:
    """``quality_view`` plus the fact's ``full_date`` (facts of unstored days drop out)."""
    day = bounded_broadcast(dates.select("date_id", "full_date"))
    return quality_view(facts, machines).join(day, "date_id", "inner").select(*ANOMALY_VIEW_COLUMNS)


def dashboard_view(facts: DataFrame, machines: DataFrame, dates: DataFrame) -> DataFrame:
    """``anomaly_view`` without ``date_id``."""
    return anomaly_view(facts, machines, dates).select(*DASHBOARD_VIEW_COLUMNS)


def chronological(df: DataFrame) -> DataFrame:
    """Order detail rows by day, then production id."""
    return df.orderBy("full_date", "production_id")
