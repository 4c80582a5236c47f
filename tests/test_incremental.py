"""Incremental, streaming and database loads on small landing files built here.

All rows are made up for the test.
"""

import os

import pytest
from pyspark.sql import functions as F

from forgeline.plans.incremental import DAILY_TOTALS, appended_facts, run_incremental_load
from forgeline.plans.load import run_batch_load
from forgeline.schemas import RAW_COLUMNS
from forgeline.sources.stored import landing_rows
from forgeline.sources.warehouse import LOAD_LOG, QUARANTINE, Warehouse
from forgeline.streaming.ingest import _load_micro_batch, daily_totals, ingested_facts, quarantined_rows, start_fact_ingest

HEADER = ",".join(RAW_COLUMNS)


def _row(i, line=1, day="2026-01-01", torque="500"):
    return f"00000000-0000-4000-8000-{i:012d},{line},100,{torque},90,300,False,0,{day} 08:00:00"


FILES = {
    "a.csv": [_row(1), _row(2, day="2026-01-02")],
    "b.csv": [_row(3, line=2), _row(4, torque="2000")],
    "c.csv": [_row(5, line=9), _row(6)],
    "d.csv": [_row(7, day="2025-12-31"), _row(8, line=3)],
}


@pytest.fixture()
def landing(scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    for i, (name, rows) in enumerate(sorted(FILES.items())):
        path = os.path.join(folder, name)
        with open(path, "w") as fh:
            fh.write(HEADER + "\n" + "\n".join(rows) + "\n")
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    return folder


def _raw(spark, folder):
    return (
        spark.read.option("header", True)
        .csv(folder)
        .select(*RAW_COLUMNS, F.col("_metadata.file_path").alias("batch_file"), F.col("_metadata.file_modification_time").alias("received_at"))
    )


def _fresh(spark, scratch_dir, name="wh"):
    wh = Warehouse(spark, os.path.join(scratch_dir, name))
    wh.reset()
    return wh


def _facts(wh):
    cols = ["engine_id", "machine_id", "operator_id", "date_id", "torque_value", "defect_flag", "downtime_minutes"]
    return sorted(tuple(r) for r in wh.read("fact_production").select(*cols).collect())


def test_incremental_matches_one_shot_and_resumes(spark, landing, scratch_dir):
    one = _fresh(spark, scratch_dir, "one")
    run_batch_load(one, _raw(spark, landing))
    inc = _fresh(spark, scratch_dir, "inc")
    assert run_incremental_load(inc, _raw(spark, landing), files_per_load=1, max_loads=2) == 2
    assert run_incremental_load(inc, _raw(spark, landing), files_per_load=1) == 2
    assert run_incremental_load(inc, _raw(spark, landing), files_per_load=1) == 0
    assert _facts(inc) == _facts(one)
    log = inc.read(LOAD_LOG, None).orderBy("sequence").collect()
    assert [os.path.basename(r["batch_file"]) for r in log] == ["a.csv", "b.csv", "c.csv", "d.csv"]
    assert [r["accepted"] for r in log] == [True, True, False, True]
    facts = inc.read("fact_production").collect()
    ids = {r["engine_id"][-1]: r["production_id"] for r in facts}
    assert ids["1"] < ids["3"] < ids["7"]
    assert len({r["production_id"] for r in facts}) == len(facts)


def test_stop_before_commit_leaves_nothing_visible(spark, landing, scratch_dir):
    wh = _fresh(spark, scratch_dir)
    version = wh.version()
    wh.write_segment("fact_production", spark.createDataFrame([], wh.read("fact_production").schema))
    assert wh.version() == version
    run_incremental_load(wh, _raw(spark, landing))
    assert wh.read("fact_production").count() == 5


def test_stream_loads_each_file_once_and_restarts(spark, landing, scratch_dir):
    wh = _fresh(spark, scratch_dir, "stream")
    ckpt = os.path.join(scratch_dir, "ckpt")
    q = start_fact_ingest(spark, landing, wh.root, ckpt, file_format="csv", files_per_trigger=1)
    q.awaitTermination()
    assert q.exception() is None
    first = ingested_facts(spark, wh.root, 0).count()
    assert first == 5
    q = start_fact_ingest(spark, landing, wh.root, ckpt, file_format="csv", files_per_trigger=1)
    q.awaitTermination()
    assert ingested_facts(spark, wh.root, 0).count() == first
    totals = {r["date_id"]: r["units"] for r in daily_totals(spark, wh.root).collect()}
    assert totals == {20260101: 3, 20260102: 1, 20251231: 1}
    reasons = sorted(r["reason"] for r in quarantined_rows(spark, wh.root).collect())
    assert reasons == ["batch_rejected", "batch_rejected", "torque_out_of_range"]


def test_replayed_micro_batch_writes_nothing(spark, landing, scratch_dir):
    wh = _fresh(spark, scratch_dir, "replay")
    batch = _raw(spark, landing)
    load = _load_micro_batch(wh.root)
    load(batch, 0)
    version = wh.version()
    load(batch, 0)
    assert wh.version() == version
    assert wh.read(QUARANTINE, None).count() == 3


def test_daily_totals_follow_late_rows(spark, landing, scratch_dir):
    wh = _fresh(spark, scratch_dir, "late")
    run_incremental_load(wh, _raw(spark, landing), files_per_load=1)
    totals = {r["date_id"]: (r["units"], float(r["total_downtime"])) for r in wh.read(DAILY_TOTALS, daily_totals(spark, wh.root).schema).collect()}
    assert totals[20251231] == (1, 0.0)


def test_incremental_on_landing_table(spark, small_dir, scratch_dir):
    from forgeline.plans.load import new_fact_rows

    wh = Warehouse.from_export(spark, os.path.join(scratch_dir, "export"), small_dir)
    top = wh.read("fact_production").agg(F.max("production_id")).first()[0]
    run_incremental_load(wh, landing_rows(spark, small_dir), files_per_load=400)
    got = appended_facts(wh, top).drop("production_id").collect()
    want = new_fact_rows(spark, small_dir).drop("production_id").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_landing_rows_are_read_as_often_for_many_groups(spark, landing, scratch_dir):
    reads = spark.sparkContext.accumulator(0)

    def counted(frames):
        reads.add(1)
        yield from frames

    raw = _raw(spark, landing).coalesce(1)
    raw = raw.mapInPandas(counted, raw.schema)
    seen = []
    for files_per_load in (1, 4):
        before = reads.value
        run_incremental_load(_fresh(spark, scratch_dir, f"by-{files_per_load}"), raw, files_per_load=files_per_load)
        seen.append(reads.value - before)
    assert seen == [2, 2]


def test_many_small_files_load_at_once(spark, scratch_dir):
    values = dict(zip(RAW_COLUMNS, _row(1).split(",")))
    rows = spark.range(1200).select(
        *[F.lit(values[c]).alias(c) for c in RAW_COLUMNS],
        F.concat(F.lit("file-"), "id").alias("batch_file"),
        F.timestamp_seconds(F.col("id") + 1_700_000_000).alias("received_at"),
    )
    wh = _fresh(spark, scratch_dir, "small-files")
    assert run_incremental_load(wh, rows) == 1
    log = wh.read(LOAD_LOG, None).orderBy("sequence").collect()
    assert [(r["batch_file"], r["sequence"], r["facts"]) for r in log] == [(f"file-{i}", i + 1, 1) for i in range(1200)]


def test_compaction_keeps_rows_and_ids(spark, landing, scratch_dir):
    wh = _fresh(spark, scratch_dir, "compact")
    run_incremental_load(wh, _raw(spark, landing), files_per_load=1)
    before = sorted(map(tuple, wh.read("fact_production").collect()))
    assert len(wh.segments("fact_production")) == 3
    wh.compact("fact_production", files=1)
    assert len(wh.segments("fact_production")) == 1
    assert sorted(map(tuple, wh.read("fact_production").collect())) == before
