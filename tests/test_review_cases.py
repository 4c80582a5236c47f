"""Hand-worked cases for loads, drift, time zones and warehouse commits."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from forgeline.functions.parsing import STORED_UUID_PATTERN, TIMESTAMP_PATTERN
from forgeline.operators import quality
from forgeline.plans.anomalies import orphan_anomalies
from forgeline.plans.incremental import run_incremental_load
from forgeline.plans.load import backfill_dimensions, run_batch_load
from forgeline.schemas import FACT_SCHEMA, RAW_SCHEMA
from forgeline.sources.warehouse import CommitConflict, Warehouse


def test_equal_means_never_drift(spark):
    rows = [(machine, "500.10") for machine in range(12) for _ in range(3 + 7 * machine)]
    view = spark.createDataFrame(rows, "machine_id int, torque string").select("machine_id", F.col("torque").cast("decimal(10,2)").alias("torque_value"))
    assert {(r.zscore, r.is_drift) for r in quality.torque_drift(view).collect()} == {(0.0, False)}


def test_offset_needs_a_time_and_stored_ids_have_no_braces(spark):
    engine = "0a1b2c3d-0000-4000-8000-00000000000A"
    row = spark.range(1).select(
        F.lit("2026-01-01+09:00").rlike(TIMESTAMP_PATTERN), F.lit("2026-01-01T10:00:00+09:00").rlike(TIMESTAMP_PATTERN),
        F.lit("2026-01-01").rlike(TIMESTAMP_PATTERN), F.lit(engine).rlike(STORED_UUID_PATTERN), F.lit(f"{{{engine}}}").rlike(STORED_UUID_PATTERN),
    ).first()
    assert tuple(row) == (False, True, True, True, False)


def test_second_of_two_loads_planned_together_conflicts(spark, scratch_dir):
    root = os.path.join(scratch_dir, "warehouse")
    Warehouse(spark, root).reset()
    first, second = Warehouse(spark, root), Warehouse(spark, root)
    seen_first, seen_second = first.stored(), second.stored()
    first.commit(appends={"dim_operator": ["a"]}, planned_on=seen_first)
    with pytest.raises(CommitConflict):
        second.commit(appends={"dim_operator": ["b"]}, planned_on=seen_second)
    assert Warehouse(spark, root).segments("dim_operator") == ["a"]


def test_abandoned_plan_does_not_block_later_commits(spark, scratch_dir):
    root = os.path.join(scratch_dir, "warehouse")
    Warehouse(spark, root).reset()
    warehouse = Warehouse(spark, root)
    warehouse.stored()
    Warehouse(spark, root).commit(appends={"dim_operator": ["a"]})
    warehouse.commit(appends={"dim_operator": ["b"]})
    assert warehouse.segments("dim_operator") == ["a", "b"]


def test_unfinished_manifest_leaves_the_version_readable(spark, scratch_dir):
    root = os.path.join(scratch_dir, "warehouse")
    warehouse = Warehouse(spark, root)
    version = warehouse.reset()
    with open(os.path.join(root, "_versions", "half.draft"), "w") as draft:
        draft.write('{"tab')
    assert warehouse.version() == version and warehouse.exists("dim_date")


def test_missing_tables_are_named(spark, scratch_dir):
    with pytest.raises(ValueError, match="dim_date.*fact_production"):
        Warehouse(spark, os.path.join(scratch_dir, "mistyped")).require_tables(("fact_production", "dim_date"))


def test_load_into_a_mistyped_path_fails_and_writes_nothing(spark, scratch_dir):
    raw = spark.createDataFrame([], RAW_SCHEMA)
    for load in (run_batch_load, run_incremental_load):
        with pytest.raises(ValueError, match="dim_date.*dim_machine.*dim_operator.*fact_production"):
            load(Warehouse(spark, os.path.join(scratch_dir, "mistyped")), raw)
    assert not os.path.exists(os.path.join(scratch_dir, "mistyped"))


def test_backfill_adds_missing_days_and_operators_once(spark, scratch_dir):
    warehouse = Warehouse(spark, os.path.join(scratch_dir, "warehouse"))
    warehouse.reset()
    facts = spark.createDataFrame([(1, 7, 20260105), (2, 7, 20261341), (3, 8, 20260105)], "production_id long, operator_id int, date_id int")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA if f.name not in facts.columns]
    warehouse.commit(appends={"fact_production": [warehouse.write_segment("fact_production", facts.select("*", *missing))]})
    added = {(r.dimension, r.id): (r.full_date, r.week_number, r.fact_rows) for r in backfill_dimensions(warehouse).collect()}
    assert added == {("date", 20260105): (dt.date(2026, 1, 5), 2, 2), ("operator", 7): (None, None, 2), ("operator", 8): (None, None, 1)}
    assert warehouse.read("dim_date").count() == 1 and warehouse.read("dim_operator").count() == 2
    assert backfill_dimensions(warehouse).count() == 0


def test_logged_anomalies_without_a_fact(spark, scratch_dir):
    spark.createDataFrame([(1,), (2,), (2,), (3,)], "production_id long").write.parquet(f"{scratch_dir}/logged_anomalies.parquet")
    spark.createDataFrame([(1,), (4,)], "production_id long").write.parquet(f"{scratch_dir}/production_facts.parquet")
    assert sorted(map(tuple, orphan_anomalies(spark, scratch_dir).collect())) == [(2, 2), (3, 1)]


def test_detection_time_is_the_wall_clock(spark):
    started = dt.datetime(2026, 3, 1, 9, 0, 0, 5)
    text = started.replace(tzinfo=None).isoformat(sep=" ")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert spark.range(1).select(F.lit(text).cast("timestamp_ntz")).first()[0] == started
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
