"""Following single engines through landing rows, facts and the anomaly log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeline.functions.parsing import is_uuid, normalize_engine_id


def engine_trace(staged: DataFrame, new_facts: DataFrame, stored_facts: DataFrame, log: DataFrame) -> DataFrame:
    """One row per engine: what arrived, what was refused, where and by whom it was built, and what was found.

    ``staged`` holds parsed landing rows with the ``reason`` they were refused for, if any. Rows whose
    engine id is no UUID are left out. The four inputs meet in one aggregate, so an engine repeated many
    times adds one partial row per task. The sets are bounded by the machines and operators there are.
    """
    fact_columns = ["defect_flag", "date_id", "machine_id", "operator_id"]
    counted = [
        staged.select("engine_id", F.lit("raw").alias("kind"), F.col("reason").isNotNull().alias("refused")),
        new_facts.select("engine_id", F.lit("new").alias("kind"), *fact_columns),
        stored_facts.select("engine_id", F.lit("stored").alias("kind"), *fact_columns),
        log.select("engine_id", F.lit("anomaly").alias("kind")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counted)
    return (
        rows.where(is_uuid("engine_id"))
        .groupBy(normalize_engine_id("engine_id").alias("engine_id"))
        .agg(
            F.count_if(F.col("kind") == "raw").alias("raw_rows"),
            F.count_if("refused").alias("rejected_rows"),
            F.count_if(F.col("kind") == "stored").alias("stored_facts"),
            F.count_if(F.col("kind") == "new").alias("new_facts"),
            F.count_if(F.col("kind") == "anomaly").alias("anomalies"),
            F.bool_or("defect_flag").alias("defective"),
            F.min("date_id").alias("first_date_id"),
            F.max("date_id").alias("last_date_id"),
            F.sort_array(F.collect_set("machine_id")).alias("machine_ids"),
            F.sort_array(F.collect_set("operator_id")).alias("operator_ids"),
        )
    )
