"""Reports on landing files themselves: lateness, duplicates, shift windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeline.functions.calendar import align_to_shift
from forgeline.functions.parsing import parse_utc_timestamp
from forgeline.schemas import RAW_COLUMNS

SECONDS_PER_HOUR = 3600.0


def late_arrivals(raw: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per landing file: rows, rows with a readable time, rows received more
    than ``late_after_hours`` after completion, and the worst delay in hours."""
    ts = parse_utc_timestamp("timestamp")
    delay_hours = (
        (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("__ts"))) / F.lit(SECONDS_PER_HOUR * 1e6)
    )
    return (
        raw.select("batch_file", "received_at", ts.alias("__ts"))
        .withColumn("__delay", F.when(F.col("__ts").isNotNull(), delay_hours))
        .groupBy("batch_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("__ts").alias("timed_rows"),
            F.count_if(F.col("__delay") > F.lit(late_after_hours)).alias("late_rows"),
            F.max("__delay").alias("max_lateness_hours"),
        )
    )


def resend_duplicates(raw: DataFrame) -> DataFrame:
    """Groups of raw rows equal in all nine data texts (nulls equal) delivered more than once.

    The grouping is a partial-then-final aggregate, so a row repeated many
    times costs one small partial per task, never a pile of rows in one task.
    """
    return (
        raw.groupBy(*RAW_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("batch_file").alias("files"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("copies") > 1)
    )


def shift_alignment(cleaned: DataFrame) -> DataFrame:
    """Each cleaned row's completion time moved into the 06:00-22:00 window."""
    return cleaned.select("batch_file", "engine_id", "timestamp", align_to_shift("timestamp").alias("aligned_at"))


def shift_window_throughput(cleaned: DataFrame, evening_from_hour: int = 14) -> DataFrame:
    """Units, defects and downtime per work day and shift window after alignment."""
    aligned = align_to_shift("timestamp")
    return (
        cleaned.select(
            F.to_date(aligned).alias("work_date"),
            F.when(F.hour(aligned) < evening_from_hour, F.lit("Day")).otherwise(F.lit("Evening")).alias("shift_window"),
            "defect_flag",
            "downtime_minutes",
        )
        .groupBy("work_date", "shift_window")
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.count_if(F.col("defect_flag")).alias("defects"),
            F.sum(F.col("downtime_minutes").cast("double")).alias("downtime_minutes"),
        )
    )
