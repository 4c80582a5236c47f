"""Reports on the landing rows themselves: lateness, resends, shift windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgeline.operators import cleaning
from forgeline.operators import landing as ops
from forgeline.session import prepare_session
from forgeline.sources.raw import read_gateway_csv
from forgeline.sources.stored import landing_rows


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return cleaning.production_cleaning(cleaning.parse_raw(landing_rows(spark, data_dir)))


def import_landing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of the gateways' CSV files below ``path``, whatever order each file's columns have."""
    prepare_session(spark)
    return cleaning.parse_raw(read_gateway_csv(spark, path))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: rows, timed rows, rows over a day late and the worst delay."""
    prepare_session(spark)
    return ops.late_arrivals(landing_rows(spark, data_dir)).orderBy("batch_file")


def resend_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows delivered more than once, within a file or by a later resend."""
    prepare_session(spark)
    return ops.resend_duplicates(landing_rows(spark, data_dir))


def shift_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned completion times moved into the 06:00-22:00 production window."""
    return ops.shift_alignment(_cleaned(spark, data_dir))


def shift_window_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, defects and downtime per work day and shift window of the new batch."""
    return ops.shift_window_throughput(_cleaned(spark, data_dir)).orderBy("work_date", "shift_window")
