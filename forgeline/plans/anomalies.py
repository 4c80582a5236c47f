"""Anomaly detection queries and the detection job.

All read the anomaly view (facts with a machine and a stored day).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgeline.functions.numeric import round_half_away
from forgeline.operators.anomalies import standardized_columns, zscore_columns
from forgeline.operators.detection import (
    DetectionSettings,
    fit_and_score,
    fitted_forest_nodes,
    load_model,
    save_model,
    score_units,
    screen_units,
)
from forgeline.operators.ids import assign_serial_ids
from forgeline.operators.joins import bounded_broadcast
from forgeline.operators.views import ANOMALY_VIEW_COLUMNS
from forgeline.plans.common import anomaly_view_of, stored
from forgeline.plans.load import new_fact_rows
from forgeline.schemas import ANOMALY_SCHEMA
from forgeline.session import new_run_dir
from forgeline.sources.scratch import scratch_scope
from forgeline.sources.stored import StoredTables
from forgeline.sources.warehouse import Warehouse

DETECTED_COLUMNS = [c for c in ANOMALY_VIEW_COLUMNS if c != "machine_description"] + [
    "torque_zscore",
    "iforest_score",
    "zscore_anomaly",
    "iforest_anomaly",
    "anomaly_type",
]


def zscore_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Torque z-score of every unit against all units, flagged beyond the threshold."""
    scored = zscore_columns(anomaly_view_of(spark, data_dir), threshold)
    return scored.select("production_id", "torque_zscore", "zscore_anomaly")


def grouped_zscore_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Torque z-score of every unit against its own machine's units."""
    scored = zscore_columns(anomaly_view_of(spark, data_dir), threshold, group="machine_id")
    return scored.select("production_id", "machine_id", "torque_zscore", "zscore_anomaly")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four detection features centred and scaled (0.0 when constant)."""
    scaled = standardized_columns(anomaly_view_of(spark, data_dir))
    return scaled.select(
        "production_id", "torque_scaled", "temperature_scaled", "cycle_time_scaled", "downtime_scaled"
    )


def isolation_forest_fit(spark: SparkSession, data_dir: str, trees: int = 200, seed: int = 42) -> DataFrame:
    """The fitted forest's node table: one row per node of each tree."""
    settings = DetectionSettings(trees=trees, seed=seed)
    return fitted_forest_nodes(anomaly_view_of(spark, data_dir), settings).orderBy("tree_id", "node_id")


def isolation_forest_scores(
    spark: SparkSession, data_dir: str, contamination: float = 0.05, seed: int = 42
) -> DataFrame:
    """Isolation score minus the (1 - contamination) quantile, and the flag."""
    settings = DetectionSettings(contamination=contamination, seed=seed)
    return score_units(anomaly_view_of(spark, data_dir), settings).select(
        "production_id", "iforest_score", "iforest_anomaly"
    )


def _detected(spark: SparkSession, data_dir: str, settings: DetectionSettings) -> DataFrame:
    scored = score_units(anomaly_view_of(spark, data_dir), settings)
    return scored.where(F.col("anomaly_type") != "none").select(*DETECTED_COLUMNS)


def detect_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Units flagged by either detector, labelled by which fired."""
    return _detected(spark, data_dir, DetectionSettings(zscore_threshold=threshold)).orderBy(
        "full_date", "production_id"
    )


def daily_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies of one detection run per production day."""
    rows = _detected(spark, data_dir, DetectionSettings())
    return rows.groupBy("full_date").agg(F.count(F.lit(1)).alias("anomaly_count")).orderBy("full_date")


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units flagged by the z-score, by the forest, and by either."""
    scored = score_units(anomaly_view_of(spark, data_dir))
    return scored.agg(
        F.count_if(F.col("zscore_anomaly")).alias("zscore_count"),
        F.count_if(F.col("iforest_anomaly")).alias("iforest_count"),
        F.count_if(F.col("anomaly_type") != "none").alias("total_count"),
    )


def anomaly_rate_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each operator's units a detection run flagged, with roster attributes."""
    scored = score_units(anomaly_view_of(spark, data_dir))
    per_operator = scored.groupBy("operator_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(F.col("anomaly_type") != "none").alias("anomalies"),
        F.count_if(F.col("zscore_anomaly")).alias("zscore_anomalies"),
    )
    roster = bounded_broadcast(stored(spark, data_dir).operators())
    return (
        per_operator.join(roster, "operator_id", "left")
        .select(
            "operator_id",
            "shift",
            "experience_level",
            "units",
            "anomalies",
            (F.lit(100.0) * F.col("anomalies") / F.col("units")).alias("anomaly_rate_pct"),
            "zscore_anomalies",
        )
        .orderBy("operator_id")
    )


def new_unit_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the units of the new landing rows by a model fitted on the stored units, saved and read back."""
    path = new_run_dir(spark, "detection-model")
    with scratch_scope(spark):
        model, _ = fit_and_score(anomaly_view_of(spark, data_dir))
        save_model(spark, model, path)
    return screen_units(new_fact_rows(spark, data_dir), load_model(spark, path)).select(
        "production_id", "engine_id", "torque_zscore", "zscore_anomaly", "iforest_score", "iforest_anomaly", "anomaly_type"
    )


def run_detection(
    warehouse: Warehouse,
    settings: DetectionSettings = DetectionSettings(),
    run_started: dt.datetime | None = None,
    tables: StoredTables | None = None,
) -> DataFrame:
    """Detect anomalies over the warehouse and append them to its anomaly log.

    Ids continue after the log's largest id in (full_date, production_id)
    order; ``detected_at`` is the run's start (local wall clock). The log is
    created when absent; no anomalies means nothing is written or created.
    ``tables`` is the state of the warehouse to look at, by default the newest.
    Returns the appended rows.
    """
    with scratch_scope(warehouse.spark):
        return _detect_and_log(warehouse, settings, run_started or dt.datetime.now(), tables or warehouse.stored())


def _detect_and_log(warehouse: Warehouse, settings: DetectionSettings, started: dt.datetime, tables: StoredTables) -> DataFrame:
    from forgeline.operators.views import anomaly_view

    spark = warehouse.spark
    view = anomaly_view(tables.facts(), tables.machines(), tables.dates())
    detected = score_units(view, settings).where(F.col("anomaly_type") != "none").select(*DETECTED_COLUMNS)
    if detected.isEmpty():
        return spark.createDataFrame([], ANOMALY_SCHEMA)
    top = warehouse.read("production_anomalies").agg(F.max("anomaly_id")).first()[0] if warehouse.exists(
        "production_anomalies"
    ) else None
    numbered = assign_serial_ids(
        detected, [F.col("full_date").asc(), F.col("production_id").asc()], "anomaly_id", int(top or 0)
    )
    rows = numbered.withColumn("torque_zscore", round_half_away("torque_zscore", 4, precision=12)).withColumn(
        "iforest_score", round_half_away("iforest_score", 6, precision=12)
    ).withColumn("detected_at", F.lit(started.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz"))
    typed = rows.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in ANOMALY_SCHEMA.fields])
    path = warehouse.write_segment("production_anomalies", typed)
    warehouse.commit(appends={"production_anomalies": [path]}, planned_on=tables)
    return spark.read.schema(ANOMALY_SCHEMA).parquet(path)


def anomaly_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection over a fresh warehouse started from the export; return the logged rows."""
    from forgeline.plans.load import fresh_warehouse

    return run_detection(fresh_warehouse(spark, data_dir)).orderBy("anomaly_id")


def anomaly_log_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detection run and unit: its log rows in that run, and how many earlier runs and runs in all logged it.

    Shows units that are flagged again and again. Windows hold one row per run of one unit.
    """
    logged = spark.read.parquet(f"{data_dir}/logged_anomalies.parquet").groupBy("detected_at", "production_id").agg(
        F.count("*").alias("anomalies")
    )
    unit = Window.partitionBy("production_id")
    return logged.select(
        F.col("detected_at").cast("timestamp_ntz").alias("detected_at"),
        "production_id",
        "anomalies",
        (F.row_number().over(unit.orderBy("detected_at")) - 1).cast("long").alias("earlier_runs"),
        F.count("*").over(unit).alias("total_runs"),
    )


def orphan_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged production ids that no stored fact has, with the number of log rows that carry each."""
    logged = spark.read.parquet(f"{data_dir}/logged_anomalies.parquet").groupBy("production_id").agg(F.count("*").alias("anomalies"))
    return logged.join(spark.read.parquet(f"{data_dir}/production_facts.parquet").select("production_id"), "production_id", "left_anti")
