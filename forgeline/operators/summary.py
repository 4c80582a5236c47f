"""Reports and dashboard figures from one small summary of the facts.

``unit_summary`` reads the facts once and keeps a row per machine and day. All figures that add up
over units follow from it, whatever day range or line is chosen. Sums are decimal, so a mean over
the summary is exactly the mean over the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgeline.operators import dashboard, quality
from forgeline.operators.joins import bounded_broadcast
from forgeline.operators.views import QUALITY_VIEW_COLUMNS
from forgeline.schemas import FACT_COLUMNS


def unit_summary(facts: DataFrame) -> DataFrame:
    """One row per ``machine_id`` and ``date_id`` with counts, sums and extremes of its facts."""
    return facts.groupBy("machine_id", "date_id").agg(
        F.count("*").alias("units"),
        F.count_if("defect_flag").alias("defects"),
        F.count("defect_flag").alias("judged"),
        F.sum("torque_value").alias("torque"),
        F.count("torque_value").alias("torques"),
        F.sum("cycle_time_seconds").alias("cycle_time"),
        F.count("cycle_time_seconds").alias("cycle_times"),
        F.min("cycle_time_seconds").alias("shortest"),
        F.max("cycle_time_seconds").alias("longest"),
        F.sum("downtime_minutes").alias("downtime"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in FACT_COLUMNS],
    )


def _mean(total: str, count: str) -> Column:
    exact = F.sum(total).cast("decimal(20,2)") / F.sum(count).cast("decimal(20,0)")
    return F.when(F.sum(count) > 0, exact).cast("double")


def _percent(part: str, whole: str) -> Column:
    return F.when(F.sum(whole) > 0, F.lit(100.0) * F.sum(part) / F.sum(whole))


def _missing_percentages(by_machine: DataFrame) -> DataFrame:
    def missing(column: str) -> Column:
        return F.sum(f"null_{column}" if column in FACT_COLUMNS else F.when(F.col(column).isNull(), F.col("units")).otherwise(0))

    sums = by_machine.agg(F.sum("units").alias("all"), *[missing(c).alias(f"missing_{c}") for c in QUALITY_VIEW_COLUMNS])
    shares = [F.struct(F.lit(c).alias("column"), (F.lit(100.0) * F.col(f"missing_{c}") / F.col("all")).alias("missing_pct")) for c in QUALITY_VIEW_COLUMNS]
    return sums.where("all > 0").select(F.inline(F.array(*shares)))


def quality_report_rows(summary: DataFrame, machines: DataFrame, threshold: float = 3.0) -> DataFrame:
    """The rows and sort keys of ``quality.quality_report_rows``, from a stored ``unit_summary``."""
    by_machine = summary.join(bounded_broadcast(machines), "machine_id")
    lines = by_machine.where("assembly_line IS NOT NULL").groupBy("assembly_line")
    defects = lines.agg(_percent("defects", "units").alias("defect_rate_pct"), F.sum("units").alias("count"))
    torque = by_machine.groupBy("machine_id").agg(_mean("torque", "torques").alias("avg_torque"), F.sum("units").alias("count"))
    drift = quality.group_drift(torque.select("machine_id", "avg_torque"), "machine_id", threshold)
    return quality.quality_report_rows(_missing_percentages(by_machine), defects, torque, drift)


def dashboard_panels(
    summary: DataFrame, view: DataFrame, machines: DataFrame, dates: DataFrame, filters: dict, top_n: int = 5
) -> dict[str, DataFrame]:
    """Every panel of the dashboard by name, for the ``filters`` that ``dashboard.apply_filters`` takes.

    ``summary`` is a stored ``unit_summary``. Only the histogram reads facts, from ``view``, which
    holds the same filters already.
    """
    days = bounded_broadcast(dates.select("date_id", "full_date"))
    whole = summary.join(bounded_broadcast(machines), "machine_id").join(days, "date_id")
    chosen = dashboard.apply_filters(whole, **filters)
    kpis = chosen.agg(
        F.sum("units").alias("total_units"),
        _percent("defects", "units").alias("defect_rate_pct"),
        _mean("cycle_time", "cycle_times").alias("avg_cycle_time"),
        F.sum("downtime").cast("decimal(20,2)").alias("total_downtime"),
    )
    extent = chosen.agg(
        F.min("shortest").cast("double").alias("mn"), F.max("longest").cast("double").alias("mx"), F.sum("cycle_times").alias("n")
    )
    return {
        "filter_domain": dashboard.filter_domain(whole),
        "production_kpis": kpis.where("total_units > 0"),
        "daily_torque_trend": chosen.groupBy("full_date").agg(_mean("torque", "torques").alias("avg_torque")).orderBy("full_date"),
        "defect_share_by_line": chosen.where("assembly_line IS NOT NULL").groupBy("assembly_line")
        .agg(_percent("defects", "judged").alias("defect_rate_pct")).orderBy("assembly_line"),
        "cycle_time_histogram": dashboard.cycle_time_histogram(view, extent=extent).orderBy("bin"),
        "top_downtime_machines": dashboard.top_downtime_machines(chosen.withColumnRenamed("downtime", "downtime_minutes"), top_n),
    }
