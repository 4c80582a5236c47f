"""Repairs of a warehouse that received rows twice.

Both repairs find equal rows the same way: only rows whose hash occurs more than once are compared
in full, so few rows move. Each repair publishes its tables together and can be run again; it then
finds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.operators.joins import bounded_broadcast
from forgeline.plans.load import fresh_warehouse
from forgeline.schemas import ANOMALY_SCHEMA, FACT_SCHEMA
from forgeline.sources.scratch import materialize, scratch_scope
from forgeline.sources.warehouse import Warehouse

# Rows taken out of the anomaly log, with the reason.
REMOVED_ANOMALIES = "removed_anomalies"


def equal_rows(rows: DataFrame, key: str) -> DataFrame:
    """``key`` and ``kept`` of each row that equals one with a smaller key in every other column.

    ``kept`` is the smallest key among the equal rows. Nulls are equal to each other, and letter case
    in ``engine_id`` doesn't matter.
    """
    others = [c for c in rows.columns if c != key]
    rows = rows.withColumn("engine_id", F.lower("engine_id"))
    hashed = rows.select(key, F.xxhash64(*others).alias("hash"))
    often = bounded_broadcast(hashed.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"))
    suspects = materialize(rows.withColumn("hash", F.xxhash64(*others)).join(often, "hash", "left_semi"), "suspects")
    groups = suspects.groupBy("hash", *others).agg(F.min(key).alias("kept"), F.count("*").alias("n")).where("n > 1").alias("g")
    # A group is one row here, so of a large set of equal rows only the other side is large.
    same = reduce(lambda a, b: a & b, [F.col(f"s.{c}").eqNullSafe(F.col(f"g.{c}")) for c in ("hash", *others)])
    return suspects.alias("s").join(groups, same).select(f"s.{key}", "kept").where(F.col(key) != F.col("kept"))


def remove_repeated_facts(warehouse: Warehouse) -> DataFrame:
    """Keep one of each set of identical facts, and point the anomaly log to it.

    The fact with the smallest id stays. Log rows of a removed fact name the kept one from then on and
    otherwise stay as they are. Facts and log are published together. Returns a row per removed fact:
    ``production_id``, ``kept_production_id`` and ``relinked_anomalies``, its number of log rows.
    """
    with scratch_scope(warehouse.spark):
        tables = warehouse.stored()
        removed = materialize(equal_rows(tables.facts(), "production_id"), "repeated-facts")
        log = tables.anomalies()
        named = log.groupBy("production_id").agg(F.count("*").alias("relinked_anomalies"))
        report = removed.join(named, "production_id", "left").select(
            "production_id", F.col("kept").alias("kept_production_id"), F.coalesce("relinked_anomalies", F.lit(0)).alias("relinked_anomalies")
        )
        written = warehouse.write_segment("removed_facts", report)
        if not removed.isEmpty():
            few = bounded_broadcast(removed)
            relinked = log.join(few, "production_id", "left").withColumn("production_id", F.coalesce("kept", "production_id"))
            warehouse.commit(planned_on=tables, replaces={
                "fact_production": [warehouse.write_segment("fact_production", tables.facts().join(few, "production_id", "left_anti").select(*FACT_SCHEMA.names))],
                "production_anomalies": [warehouse.write_segment("production_anomalies", relinked.select(*ANOMALY_SCHEMA.names))],
            })
        return warehouse.spark.read.schema(report.schema).parquet(written)


def repair_anomaly_log(warehouse: Warehouse) -> DataFrame:
    """Take out log rows that have no stored fact, and rows that one detection run inserted twice.

    Of equal rows the one with the smallest ``anomaly_id`` stays. The removed rows are kept with their
    ``reason`` (``no_fact`` or ``repeated``) in a table of their own, published together with the log.
    Returns a row per removed row: its ids and run, the reason, and the equal row that stays.
    """
    with scratch_scope(warehouse.spark):
        tables = warehouse.stored()
        log = tables.anomalies()
        facts = tables.facts().select("production_id").distinct().withColumn("stored", F.lit(True))
        checked = materialize(log.join(facts, "production_id", "left").select(*ANOMALY_SCHEMA.names, "stored"), "log-rows")
        repeated = equal_rows(checked.where("stored").drop("stored"), "anomaly_id")
        removed = checked.where("stored IS NULL").select("anomaly_id", F.lit("no_fact").alias("reason"), F.lit(None).cast("long").alias("kept_anomaly_id"))
        removed = materialize(removed.unionByName(repeated.select("anomaly_id", F.lit("repeated").alias("reason"), F.col("kept").alias("kept_anomaly_id"))), "removed")
        few = bounded_broadcast(removed)
        rows = checked.drop("stored").join(few, "anomaly_id").select(*ANOMALY_SCHEMA.names, "reason", "kept_anomaly_id")
        written = warehouse.write_segment(REMOVED_ANOMALIES, rows)
        if not removed.isEmpty():
            kept = log.join(few, "anomaly_id", "left_anti").select(*ANOMALY_SCHEMA.names)
            warehouse.commit(
                planned_on=tables,
                appends={REMOVED_ANOMALIES: [written]},
                replaces={"production_anomalies": [warehouse.write_segment("production_anomalies", kept)]},
            )
        taken_out = warehouse.spark.read.schema(rows.schema).parquet(written)
        return taken_out.select("anomaly_id", "production_id", "detected_at", "reason", "kept_anomaly_id")


def repeated_fact_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated facts from a fresh warehouse started from the export, its anomaly log included."""
    return remove_repeated_facts(fresh_warehouse(spark, data_dir, with_log=True))


def anomaly_log_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the log of a fresh warehouse started from the export; return the rows taken out."""
    return repair_anomaly_log(fresh_warehouse(spark, data_dir, with_log=True))
