"""The three joined views, ordered as their readers expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgeline.operators.views import chronological
from forgeline.plans.common import anomaly_view_of, dashboard_view_of, quality_view_of


def quality_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts joined to their machine (unordered)."""
    return quality_view_of(spark, data_dir)


def anomaly_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts joined to machine and day, ordered by day then production id."""
    return chronological(anomaly_view_of(spark, data_dir))


def dashboard_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """``anomaly_view`` without ``date_id``, in the same order."""
    return chronological(dashboard_view_of(spark, data_dir))
