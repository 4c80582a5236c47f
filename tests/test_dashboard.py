import datetime as dt

import pytest

from forgeline.operators import dashboard as ops
from forgeline.plans import dashboard, views

ORACLE_QUERIES = [
    "production_kpis",
    "kpis_by_line",
    "daily_torque_trend",
    "defect_share_by_line",
    "cycle_time_histogram",
    "filter_domain",
    "top_downtime_machines",
    "daily_line_summary",
    "weekly_line_kpis",
    "rolling_7day_defect_rate",
]


def test_anomaly_view_is_chronological(spark, small_dir):
    rows = views.anomaly_view(spark, small_dir).select("full_date", "production_id").collect()
    assert rows == sorted(rows)


def test_kpis_empty_when_start_after_end(spark, small_dir):
    df = dashboard.production_kpis(spark, small_dir, start_date="2026-02-01", end_date="2026-01-01")
    assert df.count() == 0
    assert df.columns == ["total_units", "defect_rate_pct", "avg_cycle_time", "total_downtime"]


def test_kpis_by_line_sum_to_total(spark, small_dir):
    total = dashboard.production_kpis(spark, small_dir, start_date="2026-01-01").first()["total_units"]
    per_line = dashboard.kpis_by_line(spark, small_dir, start_date="2026-01-01").collect()
    assert sum(r["total_units"] for r in per_line) == total


def test_line_filter_minus_one_means_all(spark, small_dir):
    a = dashboard.production_kpis(spark, small_dir, assembly_line=-1).first()
    b = dashboard.production_kpis(spark, small_dir).first()
    assert a == b
    one = dashboard.production_kpis(spark, small_dir, assembly_line=2).first()
    assert one["total_units"] < b["total_units"]


def _histogram(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "cycle_time_seconds double")
    return ops.cycle_time_histogram(df).orderBy("bin").collect()


def _numpy_like_bins(values, bins=20):
    import numpy as np

    counts, edges = np.histogram(np.array(values, dtype=float), bins=bins)
    return list(counts), list(edges)


def test_histogram_matches_numpy_on_edges(spark):
    values = [round(0.10 + i * 0.01, 2) for i in range(101)]
    rows = _histogram(spark, values)
    counts, edges = _numpy_like_bins(values)
    assert [r["count"] for r in rows] == counts
    assert [r["bin_start"] for r in rows] == pytest.approx(edges[:-1])
    assert rows[-1]["bin_end"] == pytest.approx(edges[-1])


def test_histogram_constant_values(spark):
    rows = _histogram(spark, [7.0] * 5)
    assert rows[0]["bin_start"] == 6.5 and rows[-1]["bin_end"] == 7.5
    assert [r["bin"] for r in rows if r["count"]] == [10]
    assert rows[10]["count"] == 5


def test_histogram_empty(spark):
    df = spark.createDataFrame([(None,)], "cycle_time_seconds double")
    assert ops.cycle_time_histogram(df).count() == 0


def test_top_downtime_ties_keep_lower_id(spark):
    rows = [(1, "a", 5.0), (2, "b", 5.0), (3, "c", 1.0), (4, None, 99.0)]
    df = spark.createDataFrame(rows, "machine_id int, machine_description string, downtime_minutes double")
    df = df.selectExpr("machine_id", "machine_description", "cast(downtime_minutes as decimal(10,2)) as downtime_minutes")
    out = ops.top_downtime_machines(df, 1).collect()
    assert [(r["rank"], r["machine_id"]) for r in out] == [(1, 1)]


def test_rolling_window_never_borrows_outside_days(spark):
    rows = [(1, dt.date(2026, 1, 1), True), (1, dt.date(2026, 1, 8), False), (1, dt.date(2026, 1, 7), False)]
    df = spark.createDataFrame(rows, "assembly_line smallint, full_date date, defect_flag boolean")
    out = {r["full_date"]: r for r in ops.rolling_defect_rate(df).collect()}
    assert out[dt.date(2026, 1, 7)]["units_7d"] == 2
    assert out[dt.date(2026, 1, 8)]["units_7d"] == 2
    assert out[dt.date(2026, 1, 8)]["defects_7d"] == 0
