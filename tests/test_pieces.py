"""Batches that arrive in pieces. All rows are made up for the test."""

import datetime as dt

import pytest

from forgeline.schemas import RAW_COLUMNS, RAW_SCHEMA
from forgeline.sources.warehouse import QUARANTINE, Warehouse
from forgeline.streaming.ingest import _load_micro_batch, quarantined_rows
from forgeline.streaming.pieces import WAITING, _take_piece, batch_states, start_piecewise_ingest


def rows(spark, *units):
    """Landing rows given as (batch, unit number, assembly line)."""
    values = [
        (f"00000000-0000-4000-8000-{i:012d}", line, "100", "500", "90", "300", "False", "0", "2026-01-01 08:00:00", batch, dt.datetime(2026, 1, 2, 0, i))
        for batch, i, line in units
    ]
    return spark.createDataFrame(values, RAW_SCHEMA)


@pytest.fixture()
def store(spark, scratch_dir):
    warehouse = Warehouse(spark, f"{scratch_dir}/warehouse")
    warehouse.reset()
    announced = [("a", 3), ("b", 2), ("c", 2), ("d", 1), ("e", 5)]
    spark.createDataFrame(announced, "batch_file string, announced_rows long").write.parquet(f"{scratch_dir}/announced")
    return warehouse, f"{scratch_dir}/announced"


UNITS = [("a", 1, "1"), ("a", 2, "2"), ("a", 2, "2"), ("b", 3, "1"), ("b", 4, "9"), ("c", 5, "1"), ("d", 6, "x"), ("unknown", 7, "1")]
STATES = {
    ("a", 3, 3, "loaded", 3), ("b", 2, 2, "refused", 0), ("c", 2, 1, "incomplete", 0), ("d", 1, 1, "loaded", 0),
    ("e", 5, 0, "incomplete", 0), ("unknown", None, 1, "incomplete", 0),
}


@pytest.mark.parametrize("pieces", [[[0, 3, 5], [1, 4, 7], [2, 6]], [[7, 6, 5, 4, 3, 2, 1, 0]]])
def test_result_does_not_depend_on_the_pieces(spark, store, pieces):
    warehouse, announced = store
    take = _take_piece(warehouse.root, announced, "s")
    for number, piece in enumerate(pieces):
        take(rows(spark, *[UNITS[i] for i in piece]), number)
        # As after a stop between the load and the stream's own checkpoint.
        take(rows(spark, *[UNITS[i] for i in piece]), number)
    assert {tuple(r) for r in batch_states(warehouse, announced).collect()} == STATES
    assert sorted(r.engine_id[-1] for r in warehouse.read("fact_production").collect()) == ["1", "2", "2"]
    assert {r.batch_file for r in warehouse.read(WAITING, RAW_SCHEMA).collect()} == {"c", "unknown"}


def test_stream_restarts_and_keeps_waiting_rows(spark, store, scratch_dir):
    warehouse, announced = store
    landing, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/checkpoint"
    for piece in (UNITS[:2], UNITS[2:]):
        rows(spark, *piece).coalesce(1).write.mode("append").parquet(landing)
        query = start_piecewise_ingest(spark, landing, announced, warehouse.root, checkpoint, files_per_trigger=1)
        query.awaitTermination()
    assert {tuple(r) for r in batch_states(warehouse, announced).collect()} == STATES
    with pytest.raises(ValueError, match="another checkpoint"):
        start_piecewise_ingest(spark, landing, announced, warehouse.root, f"{scratch_dir}/other")


def test_rows_after_their_batch_was_loaded_are_quarantined(spark, store):
    warehouse, _ = store
    load = _load_micro_batch(warehouse.root)
    load(rows(spark, UNITS[0]), 0)
    load(rows(spark, UNITS[1], UNITS[5]), 1)
    assert warehouse.read("fact_production").count() == 2
    late = quarantined_rows(spark, warehouse.root).collect()
    assert [(r.batch_file, r.engine_id[-1], r.reason) for r in late] == [("a", "2", "batch_already_loaded")]
    assert set(RAW_COLUMNS) < set(warehouse.read(QUARANTINE, None).columns)


def test_later_loads_know_the_largest_id_without_reading_the_facts(spark, store, monkeypatch):
    warehouse, _ = store
    load = _load_micro_batch(warehouse.root)
    load(rows(spark, UNITS[0], UNITS[1]), 0)
    tables = warehouse.stored()
    monkeypatch.setattr(tables, "_read", None)
    assert tables.largest_production_id() == 2
    # Facts written by other means have no known id, so they are read.
    extra = warehouse.read("fact_production").selectExpr("production_id + 5 AS production_id", "* EXCEPT (production_id)")
    warehouse.commit(appends={"fact_production": [warehouse.write_segment("fact_production", extra)]})
    load(rows(spark, UNITS[5]), 1)
    assert sorted(r.production_id for r in warehouse.read("fact_production").collect()) == [1, 2, 6, 7, 8]
