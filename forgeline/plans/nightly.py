"""The daily run: load, detect anomalies, report data quality and refresh the dashboard.

The stages run in this order, and a failure ends the run. All stages after the load look at the one
state of the warehouse that the load left, even if other loads follow meanwhile.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.operators.quality import REPORT_ORDER
from forgeline.plans.anomalies import run_detection
from forgeline.plans.dashboard import dashboard_refresh, panels_as_rows
from forgeline.plans.load import fresh_warehouse, run_batch_load
from forgeline.plans.quality import report_rows, write_report
from forgeline.session import new_run_dir, prepare_session
from forgeline.sources.files import write_single_csv
from forgeline.sources.scratch import materialize
from forgeline.sources.stored import landing_rows
from forgeline.sources.warehouse import Warehouse


def run_nightly(warehouse: Warehouse, raw: DataFrame, output_dir: str) -> DataFrame:
    """Load ``raw`` and refresh everything that depends on the warehouse.

    Refused rows go to the quarantine and anomalies to the log, both in the warehouse. Below
    ``output_dir`` the run replaces three CSV files: ``daily_anomaly_counts``, ``quality_report`` and
    ``dashboard``. Without anything to load, the later stages run on the stored facts. Returns the
    quality report as ``scope``, ``entity``, ``metric`` and ``value``.
    """
    prepare_session(warehouse.spark)
    run_batch_load(warehouse, raw)
    tables = warehouse.stored()
    found = run_detection(warehouse, tables=tables).groupBy("full_date").agg(F.count("*").alias("anomaly_count"))
    write_single_csv(found.orderBy("full_date"), os.path.join(output_dir, "daily_anomaly_counts.csv"))
    report = materialize(report_rows(tables), "quality-report")
    write_report(report, os.path.join(output_dir, "quality_report.csv"))
    panels = materialize(panels_as_rows(dashboard_refresh(tables)), "dashboard")
    write_single_csv(panels.orderBy("panel", "item", "metric"), os.path.join(output_dir, "dashboard.csv"))
    return report.orderBy(*REPORT_ORDER).select("scope", "entity", "metric", "value")


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run on a fresh warehouse started from the export, its anomaly log included."""
    return run_nightly(fresh_warehouse(spark, data_dir, with_log=True), landing_rows(spark, data_dir), new_run_dir(spark, "nightly"))
