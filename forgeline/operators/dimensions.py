"""Dimension upserts: insert new keys, keep stored rows as they are.

New keys come from a grouped distinct of the accepted rows (partial
aggregation per task), so the dimension builders only ever see one row per
day, line or operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgeline.functions.calendar import iso_week
from forgeline.functions.labels import derive_experience, derive_shift
from forgeline.operators.joins import bounded_broadcast
from forgeline.schemas import DATE_SCHEMA, MACHINE_SCHEMA, OPERATOR_SCHEMA


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def date_rows(date_ids: DataFrame) -> DataFrame:
    """Date dimension rows for distinct ``date_id`` (yyyyMMdd) values."""
    full = F.to_date(F.col("date_id").cast("string"), "yyyyMMdd")
    return _typed(
        date_ids.select(
            "date_id",
            full.alias("full_date"),
            F.dayofmonth(full).alias("day"),
            F.month(full).alias("month"),
            F.year(full).alias("year"),
            iso_week(full).alias("week_number"),
        ),
        DATE_SCHEMA,
    )


def new_dates(accepted: DataFrame, stored_dates: DataFrame) -> DataFrame:
    """Rows for UTC production days of ``accepted`` the stored dimension lacks."""
    days = accepted.where(F.col("date_id").isNotNull()).select("date_id").distinct()
    missing = days.join(bounded_broadcast(stored_dates.select("date_id")), "date_id", "left_anti")
    return date_rows(missing)


def new_machines(accepted: DataFrame, stored_machines: DataFrame) -> DataFrame:
    """Machines for lines no stored machine has: ids after the stored maximum,
    in ascending line order; description ``Assembly Line <n>``.

    The lines are a grouped distinct (a handful of rows); numbering them
    with a window over that short list is cheap.
    """
    lines = accepted.where(F.col("assembly_line").isNotNull()).select("assembly_line").distinct()
    missing = lines.join(bounded_broadcast(stored_machines.select("assembly_line")), "assembly_line", "left_anti")
    top = stored_machines.agg(F.coalesce(F.max("machine_id"), F.lit(0)).alias("__top"))
    numbered = missing.withColumn("__k", F.lit(1)).join(F.broadcast(top.withColumn("__k", F.lit(1))), "__k")
    rank = F.row_number().over(Window.orderBy("assembly_line"))
    return _typed(
        numbered.select(
            (F.col("__top") + rank).alias("machine_id"),
            "assembly_line",
            F.concat(F.lit("Assembly Line "), F.col("assembly_line").cast("string")).alias("machine_description"),
        ),
        MACHINE_SCHEMA,
    )


def operator_rows(operator_ids: DataFrame) -> DataFrame:
    """Operator rows with the standard derived shift and experience."""
    return _typed(
        operator_ids.select(
            "operator_id",
            derive_shift("operator_id").alias("shift"),
            derive_experience("operator_id").alias("experience_level"),
        ),
        OPERATOR_SCHEMA,
    )


def seen_operators(accepted: DataFrame) -> DataFrame:
    return accepted.where(F.col("operator_id").isNotNull()).select("operator_id").distinct()


def new_operators(accepted: DataFrame, stored_operators: DataFrame) -> DataFrame:
    """Operators of ``accepted`` the roster lacks (insert if absent)."""
    missing = seen_operators(accepted).join(
        bounded_broadcast(stored_operators.select("operator_id")), "operator_id", "left_anti"
    )
    return operator_rows(missing)


def refreshed_operators(accepted: DataFrame, stored_operators: DataFrame) -> DataFrame:
    """The whole operator dimension after an updating load: operators seen get
    freshly derived values; the others keep their stored row."""
    seen = operator_rows(seen_operators(accepted))
    untouched = stored_operators.join(seen.select("operator_id"), "operator_id", "left_anti")
    return _typed(untouched, OPERATOR_SCHEMA).unionByName(seen)


def line_to_machine(machines: DataFrame) -> DataFrame:
    """One machine per line (the lowest id if a line was stored twice)."""
    return machines.groupBy("assembly_line").agg(F.min("machine_id").alias("machine_id"))
