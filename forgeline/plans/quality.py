"""Data-quality queries and the quality job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgeline.functions.formatting import report_value_text
from forgeline.operators import quality as ops
from forgeline.operators.summary import quality_report_rows, unit_summary
from forgeline.plans.common import quality_view_of, stored
from forgeline.session import new_run_dir
from forgeline.sources.files import write_single_csv
from forgeline.sources.scratch import materialize
from forgeline.sources.stored import StoredTables, landing_rows


def missing_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values per column of the raw landing rows (tokens count as missing)."""
    return ops.ranked_missingness(ops.missing_percentages(landing_rows(spark, data_dir), token_aware=True))


def defect_rate_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect rate and volume per assembly line over the stored facts."""
    out = ops.defect_rate_by_line(quality_view_of(spark, data_dir))
    return out.orderBy(F.col("defect_rate_pct").desc(), F.col("assembly_line").asc())


def avg_torque_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stored torque and volume per machine."""
    out = ops.avg_torque_by_machine(quality_view_of(spark, data_dir))
    return out.orderBy(F.col("avg_torque").desc(), F.col("machine_id").asc())


def torque_drift(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Machines whose mean torque stands far from the other machines' means."""
    out = ops.torque_drift(quality_view_of(spark, data_dir), "machine_id", threshold)
    return ops.drift_ranking(out, "machine_id")


def torque_drift_by_operator(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """The drift check with operators as the groups."""
    out = ops.torque_drift(quality_view_of(spark, data_dir), "operator_id", threshold)
    return ops.drift_ranking(out, "operator_id")


def torque_change_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each machine's mean torque changed most, and by how much."""
    return ops.torque_change_day(quality_view_of(spark, data_dir)).orderBy("machine_id")


def daily_torque_drift(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """The drift check with production days as the groups."""
    out = ops.torque_drift(quality_view_of(spark, data_dir), "date_id", threshold)
    return ops.drift_ranking(out, "date_id")


def report_rows(tables: StoredTables, threshold: float = 3.0) -> DataFrame:
    """The report's rows with their sort keys; the facts are read once, for a stored summary."""
    summary = materialize(unit_summary(tables.facts()), "unit-summary")
    return quality_report_rows(summary, tables.machines(), threshold)


def quality_report(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Long-form report: missingness, line defect rate and volume, machine torque,
    volume and drift, as (scope, entity, metric, value)."""
    rows = report_rows(stored(spark, data_dir), threshold)
    return rows.orderBy(*ops.REPORT_ORDER).select("scope", "entity", "metric", "value")


def write_report(rows: DataFrame, path: str) -> DataFrame:
    """Write ``report_rows`` as one headered CSV at ``path``, replacing any earlier one.

    The report has a few rows per column, line and machine, so numbering it
    with one ordered window and writing it through one task is cheap.
    Returns the written rows with their 1-based ``position`` in the file.
    """
    numbered = rows.select(
        F.row_number().over(Window.orderBy(*ops.REPORT_ORDER)).cast("int").alias("position"),
        "scope",
        "entity",
        "metric",
        report_value_text("metric", "value").alias("value"),
    )
    # Materialise once: the same rows are written and returned.
    written = materialize(numbered, "quality-report")
    write_single_csv(written.orderBy("position").drop("position"), path)
    return written.orderBy("position")


def data_quality_job(
    spark: SparkSession, data_dir: str, output_path: str | None = None, threshold: float = 3.0
) -> DataFrame:
    """Compute the report over the exported tables and write it as one CSV file; return the written rows."""
    target = output_path or os.path.join(new_run_dir(spark, "quality-report"), "quality_report.csv")
    return write_report(report_rows(stored(spark, data_dir), threshold), target)
