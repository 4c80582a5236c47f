"""Schemas of the raw landing rows, the star schema and derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine data columns every raw landing row must carry, in export order.
RAW_COLUMNS = (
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

# The four measures stored at two decimal places.
MEASURES = ("torque_value", "temperature_celsius", "cycle_time_seconds", "downtime_minutes")

MEASURE_TYPE = T.DecimalType(10, 2)

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
    + [T.StructField("batch_file", T.StringType()), T.StructField("received_at", T.TimestampType())]
)

DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_id", T.IntegerType()),
        T.StructField("full_date", T.DateType()),
        T.StructField("day", T.ShortType()),
        T.StructField("month", T.ShortType()),
        T.StructField("year", T.ShortType()),
        T.StructField("week_number", T.ShortType()),
    ]
)

MACHINE_SCHEMA = T.StructType(
    [
        T.StructField("machine_id", T.IntegerType()),
        T.StructField("assembly_line", T.ShortType()),
        T.StructField("machine_description", T.StringType()),
    ]
)

OPERATOR_SCHEMA = T.StructType(
    [
        T.StructField("operator_id", T.IntegerType()),
        T.StructField("shift", T.StringType()),
        T.StructField("experience_level", T.StringType()),
    ]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("production_id", T.LongType()),
        T.StructField("engine_id", T.StringType()),
        T.StructField("machine_id", T.IntegerType()),
        T.StructField("operator_id", T.IntegerType()),
        T.StructField("date_id", T.IntegerType()),
        T.StructField("torque_value", MEASURE_TYPE),
        T.StructField("temperature_celsius", MEASURE_TYPE),
        T.StructField("cycle_time_seconds", MEASURE_TYPE),
        T.StructField("defect_flag", T.BooleanType()),
        T.StructField("downtime_minutes", MEASURE_TYPE),
    ]
)

FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)

ANOMALY_SCHEMA = T.StructType(
    [
        T.StructField("anomaly_id", T.LongType()),
        T.StructField("production_id", T.LongType()),
        T.StructField("engine_id", T.StringType()),
        T.StructField("machine_id", T.IntegerType()),
        T.StructField("assembly_line", T.ShortType()),
        T.StructField("operator_id", T.IntegerType()),
        T.StructField("date_id", T.IntegerType()),
        T.StructField("full_date", T.DateType()),
        T.StructField("torque_value", MEASURE_TYPE),
        T.StructField("temperature_celsius", MEASURE_TYPE),
        T.StructField("cycle_time_seconds", MEASURE_TYPE),
        T.StructField("defect_flag", T.BooleanType()),
        T.StructField("downtime_minutes", MEASURE_TYPE),
        T.StructField("torque_zscore", T.DecimalType(12, 4)),
        T.StructField("iforest_score", T.DecimalType(12, 6)),
        T.StructField("zscore_anomaly", T.BooleanType()),
        T.StructField("iforest_anomaly", T.BooleanType()),
        T.StructField("anomaly_type", T.StringType()),
        T.StructField("detected_at", T.TimestampNTZType()),
    ]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("scope", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

# Warehouse tables by their stored names.
WAREHOUSE_SCHEMAS = {
    "dim_date": DATE_SCHEMA,
    "dim_machine": MACHINE_SCHEMA,
    "dim_operator": OPERATOR_SCHEMA,
    "fact_production": FACT_SCHEMA,
    "production_anomalies": ANOMALY_SCHEMA,
}

QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("batch_file", T.StringType()), T.StructField("received_at", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
    + [T.StructField("reason", T.StringType())]
)

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_file", T.StringType()),
        T.StructField("sequence", T.LongType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("facts", T.LongType()),
    ]
)
