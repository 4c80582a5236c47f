"""Shared wiring: stored tables and the joined views over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgeline.operators import views
from forgeline.session import prepare_session
from forgeline.sources.stored import StoredTables


def stored(spark: SparkSession, data_dir: str) -> StoredTables:
    prepare_session(spark)
    return StoredTables.from_landing_layout(spark, data_dir)


def quality_view_of(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stored(spark, data_dir)
    return views.quality_view(s.facts(), s.machines())


def anomaly_view_of(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stored(spark, data_dir)
    return views.anomaly_view(s.facts(), s.machines(), s.dates())


def dashboard_view_of(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stored(spark, data_dir)
    return views.dashboard_view(s.facts(), s.machines(), s.dates())
