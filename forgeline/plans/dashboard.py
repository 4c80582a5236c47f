"""Dashboard queries: each reads the dashboard view, applies the filters and
returns one chart's or table's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.operators import dashboard as ops
from forgeline.operators import views
from forgeline.operators.dashboard import DateLike
from forgeline.operators.joins import bounded_broadcast
from forgeline.operators.summary import dashboard_panels, unit_summary
from forgeline.plans.common import dashboard_view_of, quality_view_of, stored
from forgeline.sources.scratch import materialize
from forgeline.sources.stored import StoredTables


def _filtered(spark, data_dir, start_date, end_date, assembly_line) -> DataFrame:
    s = stored(spark, data_dir)
    facts = ops.facts_in_days(s.facts(), start_date, end_date)
    view = views.dashboard_view(facts, s.machines(), s.dates())
    return ops.apply_filters(view, start_date, end_date, assembly_line)


def production_kpis(
    spark: SparkSession,
    data_dir: str,
    start_date: DateLike = None,
    end_date: DateLike = None,
    assembly_line: int | None = None,
) -> DataFrame:
    """Units built, defect rate, mean cycle time and total downtime for the filters."""
    return ops.production_kpis(_filtered(spark, data_dir, start_date, end_date, assembly_line))


def kpis_by_line(
    spark: SparkSession, data_dir: str, start_date: DateLike = None, end_date: DateLike = None
) -> DataFrame:
    """The headline figures per assembly line over a date range."""
    return ops.kpis_by_line(_filtered(spark, data_dir, start_date, end_date, None)).orderBy("assembly_line")


def daily_torque_trend(
    spark: SparkSession,
    data_dir: str,
    start_date: DateLike = None,
    end_date: DateLike = None,
    assembly_line: int | None = None,
) -> DataFrame:
    """Mean torque per production day, by date."""
    filtered = _filtered(spark, data_dir, start_date, end_date, assembly_line)
    return ops.daily_torque_trend(filtered).orderBy("full_date")


def defect_share_by_line(
    spark: SparkSession,
    data_dir: str,
    start_date: DateLike = None,
    end_date: DateLike = None,
    assembly_line: int | None = None,
) -> DataFrame:
    """Defect percentage per assembly line (null flags leave the denominator)."""
    filtered = _filtered(spark, data_dir, start_date, end_date, assembly_line)
    return ops.defect_share_by_line(filtered).orderBy("assembly_line")


def cycle_time_histogram(
    spark: SparkSession,
    data_dir: str,
    start_date: DateLike = None,
    end_date: DateLike = None,
    assembly_line: int | None = None,
    bins: int = ops.HISTOGRAM_BINS,
) -> DataFrame:
    """Twenty equal-width cycle-time bins between the filtered minimum and maximum."""
    filtered = _filtered(spark, data_dir, start_date, end_date, assembly_line)
    return ops.cycle_time_histogram(filtered, bins).orderBy("bin")


def filter_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest production day and the lines present, unfiltered."""
    return ops.filter_domain(dashboard_view_of(spark, data_dir))


def top_downtime_machines(
    spark: SparkSession,
    data_dir: str,
    start_date: DateLike = None,
    end_date: DateLike = None,
    assembly_line: int | None = None,
    top_n: int = 5,
) -> DataFrame:
    """The top N machines by total downtime for the filters."""
    filtered = _filtered(spark, data_dir, start_date, end_date, assembly_line)
    return ops.top_downtime_machines(filtered, top_n)


def daily_line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and line: units, defects, defect rate, mean cycle time, downtime."""
    return ops.daily_line_summary(dashboard_view_of(spark, data_dir)).orderBy("full_date", "assembly_line")


def weekly_line_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, defect rate and downtime per stored calendar year, ISO week and line."""
    s = stored(spark, data_dir)
    facts = quality_view_of(spark, data_dir)
    weeks = bounded_broadcast(s.dates().select("date_id", "year", "week_number"))
    joined = facts.join(weeks, "date_id", "inner")
    return ops.weekly_line_kpis(joined).orderBy("year", "week_number", "assembly_line")


def rolling_7day_defect_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day defect rate per line for each day the line produced."""
    return ops.rolling_defect_rate(dashboard_view_of(spark, data_dir), 7).orderBy("assembly_line", "full_date")


def dashboard_refresh(
    tables: StoredTables,
    start_date: DateLike = None,
    end_date: DateLike = None,
    assembly_line: int | None = None,
    top_n: int = 5,
) -> dict[str, DataFrame]:
    """The whole dashboard: KPIs, trend, line defects, histogram and top downtime, by panel name.

    The facts are read twice: for a summary per machine and day, stored and read by all panels, and
    for the histogram's bins.
    """
    filters = {"start_date": start_date, "end_date": end_date, "assembly_line": assembly_line}
    facts, machines, dates = tables.facts(), tables.machines(), tables.dates()
    view = views.dashboard_view(ops.facts_in_days(facts, start_date, end_date), machines, dates)
    summary = materialize(unit_summary(facts), "unit-summary")
    return dashboard_panels(summary, ops.apply_filters(view, **filters), machines, dates, filters, top_n)


def dashboard_refresh_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard job over the exported tables, as one long table."""
    return panels_as_rows(dashboard_refresh(stored(spark, data_dir)))


def panels_as_rows(panels: dict[str, DataFrame]) -> DataFrame:
    """Every panel of ``dashboard_refresh`` in one long table: (panel, item, metric, value)."""

    def melt(name: str, df: DataFrame, item: str, metrics: list[str]) -> DataFrame:
        stacked = F.inline(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        )
        return df.select(F.lit(name).alias("panel"), F.col(item).cast("string").alias("item"), stacked)

    parts = [
        melt("production_kpis", panels["production_kpis"].withColumn("item", F.lit("all")), "item",
             ["total_units", "defect_rate_pct", "avg_cycle_time", "total_downtime"]),
        melt("daily_torque_trend", panels["daily_torque_trend"], "full_date", ["avg_torque"]),
        melt("defect_share_by_line", panels["defect_share_by_line"], "assembly_line", ["defect_rate_pct"]),
        melt("cycle_time_histogram", panels["cycle_time_histogram"], "bin", ["bin_start", "bin_end", "count"]),
        melt("top_downtime_machines", panels["top_downtime_machines"], "machine_id", ["rank", "downtime_minutes"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
