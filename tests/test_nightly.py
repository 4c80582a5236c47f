"""The daily run, and the reports and dashboard it shares with single queries."""

import csv
import math
import os

import pytest

from forgeline.plans import dashboard
from forgeline.plans.common import stored
from forgeline.plans.load import fresh_warehouse
from forgeline.plans.nightly import run_nightly
from forgeline.sources.stored import EXPORTED_LOG, EXPORTED_NAMES, landing_rows
from tests.oracle import assert_matches, normalized, sql_text

FILTERS = [{}, {"start_date": "2026-01-05", "end_date": "2026-01-20", "assembly_line": 2}, {"start_date": "2030-01-01"}]


def same(a, b):
    return len(a) == len(b) and all(math.isclose(x, y) if isinstance(x, float) else x == y for x, y in zip(a, b))


@pytest.mark.parametrize("filters", FILTERS)
def test_dashboard_agrees_with_single_queries(spark, medium_dir, odd_dir, filters):
    for folder in (medium_dir, odd_dir):
        panels = dashboard.dashboard_refresh(stored(spark, folder), **filters)
        for name, panel in panels.items():
            single = getattr(dashboard, name)(spark, folder, **(filters if name != "filter_domain" else {}))
            assert panel.columns == single.columns
            found, expected = (normalized(df.collect(), places=12) for df in (panel, single))
            assert len(found) == len(expected)
            for a, b in zip(found, expected):
                assert same(a, b), name


def export(warehouse, raw, folder):
    """The warehouse's tables in the layout of an export."""
    os.makedirs(folder)
    raw.toPandas().to_parquet(f"{folder}/build_records.parquet")
    for table, name in {**EXPORTED_NAMES, "production_anomalies": EXPORTED_LOG}.items():
        warehouse.read(table).toPandas().to_parquet(f"{folder}/{name}.parquet")


def test_all_stages_share_the_state_that_the_load_leaves(spark, small_dir, scratch_dir):
    warehouse = fresh_warehouse(spark, small_dir, with_log=True)
    log, facts = (warehouse.read(t).count() for t in ("production_anomalies", "fact_production"))
    top = warehouse.read("production_anomalies").agg({"anomaly_id": "max"}).first()[0]
    report = run_nightly(warehouse, landing_rows(spark, small_dir), f"{scratch_dir}/out")
    after = f"{scratch_dir}/after"
    export(warehouse, landing_rows(spark, small_dir), after)
    assert warehouse.read("fact_production").count() > facts
    assert_matches(report, after, sql_text("quality_report"))
    new = warehouse.read("production_anomalies").where(f"anomaly_id > {top}")
    assert new.count() and warehouse.read("production_anomalies").count() == log + new.count()
    with open(f"{scratch_dir}/out/daily_anomaly_counts.csv", newline="") as fh:
        assert sum(int(r["anomaly_count"]) for r in csv.DictReader(fh)) == new.count()
    assert sorted(f for f in os.listdir(f"{scratch_dir}/out") if f.endswith(".csv")) == ["daily_anomaly_counts.csv", "dashboard.csv", "quality_report.csv"]


def test_a_failed_load_ends_the_run(spark, small_dir, scratch_dir):
    warehouse = fresh_warehouse(spark, small_dir, with_log=True)
    version = warehouse.version()
    with pytest.raises(ValueError, match="torque_value"):
        run_nightly(warehouse, landing_rows(spark, small_dir).drop("torque_value"), f"{scratch_dir}/out")
    assert warehouse.version() == version and not os.path.exists(f"{scratch_dir}/out")


def test_later_stages_run_without_anything_to_load(spark, small_dir, scratch_dir):
    report = run_nightly(fresh_warehouse(spark, small_dir, with_log=True), landing_rows(spark, small_dir).limit(0), f"{scratch_dir}/out")
    assert_matches(report, small_dir, sql_text("quality_report"))
