"""Parsing and cleaning of raw landing rows.

The rules, in order:
  1. remove rows whose torque is null or outside [0, 1000] (judged unrounded);
  2. drop rows missing a critical field (engine id, line, operator,
     temperature, cycle time, defect flag, timestamp);
  3. a missing downtime becomes 0.
Nothing is deduplicated: exact repeats and re-sent rows stay. Every rule is a
narrow projection or filter, so cleaning is one scan with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgeline.functions.calendar import date_key
from forgeline.functions.parsing import (
    CLEAN_TEXT_PARSERS,
    clean_text,
    is_uuid,
)
from forgeline.operators.layout import keep_rows, spread_for_cpu
from forgeline.schemas import RAW_COLUMNS
from forgeline.sources.raw import require_columns

TORQUE_MIN = 0.0
TORQUE_MAX = 1000.0

# Fields whose absence drops a row, in the order reasons are reported.
CRITICAL_COLUMNS = (
    "engine_id",
    "assembly_line",
    "operator_id",
    "temperature_celsius",
    "cycle_time_seconds",
    "defect_flag",
    "timestamp",
)

PARSED_COLUMNS = (
    "batch_file",
    "received_at",
    "engine_id",
    "assembly_line",
    "operator_id",
    "torque_value",
    "temperature_celsius",
    "cycle_time_seconds",
    "defect_flag",
    "downtime_minutes",
    "timestamp",
)

RAW_TEXT_PREFIX = "raw_"


CLEAN_PREFIX = "__clean_"


def _lineage_columns(raw: DataFrame) -> list[Column]:
    batch = F.col("batch_file") if "batch_file" in raw.columns else F.lit(None).cast("string")
    received = F.col("received_at").cast("timestamp") if "received_at" in raw.columns else F.lit(None).cast("timestamp")
    return [batch.alias("batch_file"), received.alias("received_at")]


def parse_raw(raw: DataFrame, keep_raw_text: bool = False) -> DataFrame:
    """Typed values of every raw row, null wherever a value is missing or unreadable.

    Columns are bound by name (extra columns ignored); a missing required
    column fails naming all of them. With ``keep_raw_text`` the nine original
    texts are kept as ``raw_<column>`` for quarantine.
    """
    require_columns(raw)
    texts = with_clean_texts(raw)
    cols = ["batch_file", "received_at"] + [
        CLEAN_TEXT_PARSERS[c](F.col(CLEAN_PREFIX + c)).alias(c) for c in RAW_COLUMNS
    ]
    if keep_raw_text:
        cols += [RAW_TEXT_PREFIX + c for c in RAW_COLUMNS]
    return texts.select(*cols)


def with_clean_texts(raw: DataFrame) -> DataFrame:
    """Lineage columns, raw texts and cleaned texts (trimmed, null when missing).

    Cleaning each text once in its own projection keeps the parsing
    expressions small enough for whole-stage code generation.
    """
    return spread_for_cpu(raw).select(
        *_lineage_columns(raw),
        *[F.col(c).cast("string").alias(RAW_TEXT_PREFIX + c) for c in RAW_COLUMNS],
        *[clean_text(F.col(c).cast("string")).alias(CLEAN_PREFIX + c) for c in RAW_COLUMNS],
    )


def torque_in_range(c: Column | str = "torque_value") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.between(TORQUE_MIN, TORQUE_MAX), F.lit(False))


def cleaning_reason(parsed: DataFrame) -> Column:
    """Why a parsed row is refused by cleaning, or null when it is kept."""
    reason = F.when(~torque_in_range(), F.lit("torque_out_of_range"))
    for c in CRITICAL_COLUMNS:
        reason = reason.when(F.col(c).isNull(), F.lit(f"missing_{c}"))
    return reason


def with_cleaning_reason(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("reason", cleaning_reason(parsed))


def cleaned_values(df: DataFrame) -> DataFrame:
    """Kept-row values: downtime defaulted to 0 and the UTC day key added."""
    return df.withColumn(
        "downtime_minutes", F.coalesce(F.col("downtime_minutes"), F.lit(0.0))
    ).withColumn("date_id", date_key("timestamp"))


def production_cleaning(parsed: DataFrame) -> DataFrame:
    """Rows fit for loading, with ``date_id``; repeats stay."""
    kept = keep_rows(with_cleaning_reason(parsed), F.col("reason").isNull())
    return cleaned_values(kept).select(*PARSED_COLUMNS, "date_id")


def cleaning_audit(parsed: DataFrame) -> DataFrame:
    """Per landing file: rows read, removed by the range rule, dropped for a
    missing field, and kept. rows_read = removed + dropped + kept."""
    reason = cleaning_reason(parsed)
    return (
        parsed.select("batch_file", reason.alias("reason"))
        .groupBy("batch_file")
        .agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("reason") == "torque_out_of_range").alias("removed_by_range"),
            F.count_if(F.col("reason").startswith("missing_")).alias("dropped_missing"),
            F.count_if(F.col("reason").isNull()).alias("rows_kept"),
        )
    )


def parse_failure_rates(raw: DataFrame) -> DataFrame:
    """Per data column: share of values missing and share present but unreadable."""
    require_columns(raw)
    texts = with_clean_texts(raw)

    def readable(c: str) -> Column:
        t = F.col(CLEAN_PREFIX + c)
        if c == "engine_id":
            return is_uuid(t)
        return CLEAN_TEXT_PARSERS[c](t).isNotNull()

    flags = texts.select(
        *[F.col(CLEAN_PREFIX + c).isNull().alias(f"__m_{c}") for c in RAW_COLUMNS],
        *[(F.col(CLEAN_PREFIX + c).isNotNull() & ~readable(c)).alias(f"__u_{c}") for c in RAW_COLUMNS],
    )
    counts = flags.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(f"__m_{c}").alias(f"__m_{c}") for c in RAW_COLUMNS],
        *[F.count_if(f"__u_{c}").alias(f"__u_{c}") for c in RAW_COLUMNS],
    )
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                (F.lit(100.0) * F.col(f"__m_{c}") / F.col("__rows")).alias("missing_pct"),
                (F.lit(100.0) * F.col(f"__u_{c}") / F.col("__rows")).alias("unreadable_pct"),
            )
            for c in RAW_COLUMNS
        ]
    )
    return counts.where(F.col("__rows") > 0).select(F.inline(pairs))
