"""Dashboard queries over the joined view: filters, KPIs, charts, top-N.

Every query is a grouped or global aggregate, planned by Spark as a partial
(map-side) aggregate followed by a small final aggregate, so hot keys (one
line or one machine holding most rows) never concentrate raw rows in a task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgeline.operators.joins import attach_scalars

DateLike = dt.date | str | None

HISTOGRAM_BINS = 20


def apply_filters(
    view: DataFrame,
    start_date: DateLike = None,
    end_date: DateLike = None,
    assembly_line: int | None = None,
) -> DataFrame:
    """Inclusive date range on ``full_date`` and an optional line (None or -1: all)."""
    out = view
    if start_date is not None:
        out = out.where(F.col("full_date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        out = out.where(F.col("full_date") <= F.lit(end_date).cast("date"))
    if assembly_line is not None and assembly_line != -1:
        out = out.where(F.col("assembly_line") == F.lit(assembly_line))
    return out


def facts_in_days(facts: DataFrame, start_date: DateLike = None, end_date: DateLike = None) -> DataFrame:
    """Facts whose ``date_id`` (yyyyMMdd) lies in the inclusive day range.

    The day key is the calendar day of the fact, so this is the date filter
    of ``apply_filters`` expressed on the fact table itself: it reaches the
    fact scan, where Parquet statistics skip files and row groups of other
    days (loads write facts in time order, so files cover few days).
    """
    out = facts
    if start_date is not None:
        out = out.where(F.col("date_id") >= F.date_format(F.lit(start_date).cast("date"), "yyyyMMdd").cast("int"))
    if end_date is not None:
        out = out.where(F.col("date_id") <= F.date_format(F.lit(end_date).cast("date"), "yyyyMMdd").cast("int"))
    return out


def _as_double(name: str) -> Column:
    return F.col(name).cast("double")


def kpi_columns() -> list[Column]:
    """Units (rows), defect % (null flags as not defective), mean cycle time, exact downtime sum."""
    return [
        F.count(F.lit(1)).alias("total_units"),
        (F.lit(100.0) * F.count_if(F.col("defect_flag")) / F.count(F.lit(1))).alias("defect_rate_pct"),
        F.avg(_as_double("cycle_time_seconds")).alias("avg_cycle_time"),
        F.sum("downtime_minutes").cast("decimal(20,2)").alias("total_downtime"),
    ]


def production_kpis(filtered: DataFrame) -> DataFrame:
    """Units built (rows), defect %, mean cycle time and total downtime; no row when empty."""
    return filtered.agg(*kpi_columns()).where(F.col("total_units") > 0)


def kpis_by_line(filtered: DataFrame) -> DataFrame:
    """``production_kpis`` for every assembly line with rows."""
    return filtered.where(F.col("assembly_line").isNotNull()).groupBy("assembly_line").agg(*kpi_columns())


def daily_torque_trend(filtered: DataFrame) -> DataFrame:
    """Mean stored torque per production day (days without rows are absent)."""
    return (
        filtered.where(F.col("full_date").isNotNull())
        .groupBy("full_date")
        .agg(F.avg(_as_double("torque_value")).alias("avg_torque"))
    )


def defect_share_by_line(filtered: DataFrame) -> DataFrame:
    """100 x mean defect flag per line; null flags leave the denominator."""
    return (
        filtered.where(F.col("assembly_line").isNotNull())
        .groupBy("assembly_line")
        .agg((F.avg(F.col("defect_flag").cast("double")) * 100.0).alias("defect_rate_pct"))
    )


def cycle_time_histogram(filtered: DataFrame, bins: int = HISTOGRAM_BINS, extent: DataFrame | None = None) -> DataFrame:
    """Equal-width bins between the minimum and maximum cycle time.

    Bin k covers [lo + k*width, lo + (k+1)*width); the maximum falls in the
    last bin. Constant data is widened by 0.5 on each side. Every bin appears,
    empty ones with count 0; no rows when there is no value. ``extent`` (one row: the
    smallest value ``mn``, the largest ``mx`` and their number ``n``) saves a scan.
    """
    values = filtered.select(_as_double("cycle_time_seconds").alias("x")).where(F.col("x").isNotNull())
    raw = extent if extent is not None else values.agg(F.min("x").alias("mn"), F.max("x").alias("mx"), F.count(F.lit(1)).alias("n"))
    bounds = raw.where(F.col("n") > 0).select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).select(
        "lo",
        "hi",
        ((F.col("hi") - F.col("lo")) / bins).alias("width"),
        (F.lit(float(bins)) / (F.col("hi") - F.col("lo"))).alias("norm"),
    )

    def edge(k: Column) -> Column:
        return F.when(k >= bins, F.col("hi")).otherwise(F.col("lo") + k * F.col("width"))

    guess = F.floor((F.col("x") - F.col("lo")) * F.col("norm")).cast("int")
    first = F.when(guess >= bins, bins - 1).otherwise(guess)
    scored = attach_scalars(values, bounds).withColumn("k0", first)
    lowered = F.when(F.col("x") < edge(F.col("k0")), F.col("k0") - 1).otherwise(F.col("k0"))
    scored = scored.withColumn("k1", lowered)
    raised = F.when(
        (F.col("x") >= edge(F.col("k1") + 1)) & (F.col("k1") != bins - 1), F.col("k1") + 1
    ).otherwise(F.col("k1"))
    counts = scored.select(raised.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))

    grid = attach_scalars(
        values.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")), bounds
    ).select(
        "bin",
        edge(F.col("bin")).alias("bin_start"),
        edge(F.col("bin") + 1).alias("bin_end"),
    )
    return grid.join(F.broadcast(counts), "bin", "left").select(
        "bin", "bin_start", "bin_end", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def filter_domain(view: DataFrame) -> DataFrame:
    """Earliest and latest day and the sorted distinct lines; no row when empty."""
    return (
        view.agg(
            F.min("full_date").alias("min_date"),
            F.max("full_date").alias("max_date"),
            F.sort_array(F.collect_set("assembly_line")).alias("lines"),
            F.count(F.lit(1)).alias("n"),
        )
        .where(F.col("n") > 0)
        .drop("n")
    )


def top_downtime_machines(filtered: DataFrame, top_n: int = 5) -> DataFrame:
    """Top N machines by total downtime; ties by lower id; null descriptions left out."""
    totals = (
        filtered.where(F.col("machine_id").isNotNull() & F.col("machine_description").isNotNull())
        .groupBy("machine_id", "machine_description")
        .agg(F.sum("downtime_minutes").cast("decimal(20,2)").alias("downtime_minutes"))
    )
    top = totals.orderBy(F.col("downtime_minutes").desc(), F.col("machine_id").asc()).limit(top_n)
    # The ranking window runs over at most top_n rows.
    rank = F.row_number().over(Window.orderBy(F.col("downtime_minutes").desc(), F.col("machine_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "machine_id", "machine_description", "downtime_minutes")


def daily_line_summary(view: DataFrame) -> DataFrame:
    """Units, defects, defect rate, mean cycle time and downtime per day and line."""
    return (
        view.groupBy("full_date", "assembly_line")
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.count_if(F.col("defect_flag")).alias("defects"),
            F.avg(_as_double("cycle_time_seconds")).alias("avg_cycle_time"),
            F.sum("downtime_minutes").cast("decimal(20,2)").alias("total_downtime"),
        )
        .select(
            "full_date",
            "assembly_line",
            "units",
            "defects",
            (F.lit(100.0) * F.col("defects") / F.col("units")).alias("defect_rate_pct"),
            "avg_cycle_time",
            "total_downtime",
        )
    )


def weekly_line_kpis(view_with_weeks: DataFrame) -> DataFrame:
    """Units, defects, defect rate and downtime per stored (year, ISO week) and line."""
    return (
        view_with_weeks.groupBy("year", "week_number", "assembly_line")
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.count_if(F.col("defect_flag")).alias("defects"),
            F.sum("downtime_minutes").cast("decimal(20,2)").alias("total_downtime"),
        )
        .select(
            "year",
            "week_number",
            "assembly_line",
            "units",
            "defects",
            (F.lit(100.0) * F.col("defects") / F.col("units")).alias("defect_rate_pct"),
            "total_downtime",
        )
    )


def rolling_defect_rate(view: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day defect rate per line, for each day the line produced.

    Rows are first reduced to one per (line, day); the range window then runs
    over those daily totals only, so its input is bounded by lines x days.
    """
    daily = (
        view.where(F.col("assembly_line").isNotNull() & F.col("full_date").isNotNull())
        .groupBy("assembly_line", "full_date")
        .agg(F.count(F.lit(1)).alias("units"), F.count_if(F.col("defect_flag")).alias("defects"))
        .withColumn("day_number", F.datediff(F.col("full_date"), F.lit("1970-01-01").cast("date")))
    )
    trailing = Window.partitionBy("assembly_line").orderBy("day_number").rangeBetween(-(days - 1), 0)
    return daily.select(
        "assembly_line",
        "full_date",
        F.sum("units").over(trailing).cast("bigint").alias("units_7d"),
        F.sum("defects").over(trailing).cast("bigint").alias("defects_7d"),
    ).withColumn("defect_rate_7d_pct", F.lit(100.0) * F.col("defects_7d") / F.col("units_7d"))
