"""A ten-row landing file worked through every stage, plus edge cases.

The rows are made up for the test; expected values follow from the rules.
"""

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from forgeline.operators import cleaning, dashboard, quality
from forgeline.operators.views import dashboard_view, quality_view
from forgeline.plans.load import LoadRejected, run_batch_load
from forgeline.sources.raw import read_gateway_csv
from forgeline.sources.warehouse import QUARANTINE, Warehouse

HEADER = "engine_id,assembly_line,operator_id,torque_value,temperature_celsius,cycle_time_seconds,defect_flag,downtime_minutes,timestamp"

# Made-up landing rows: five clean, three out of torque range (one missing), two incomplete.
GOLDEN = """00000000-0000-4000-8000-000000000001,1,100,500,90,300,False,0,2026-01-01 06:05:00
00000000-0000-4000-8000-000000000002,1,120,510,91,310,True,,2026-01-01 07:00:00
00000000-0000-4000-8000-000000000003,2,140,1000,92,320,False,30,2026-01-02 08:00:00
00000000-0000-4000-8000-000000000004,2,139,0,88,280,False,10,2026-01-05 09:00:00
00000000-0000-4000-8000-000000000005,4,119,490.005,89,290,True,5.5,2027-01-01 10:00:00
00000000-0000-4000-8000-000000000006,1,100,-0.01,90,300,False,0,2026-01-01 11:00:00
00000000-0000-4000-8000-000000000007,1,100,1000.004,90,300,False,0,2026-01-01 12:00:00
00000000-0000-4000-8000-000000000008,3,100,,90,300,False,0,2026-01-01 13:00:00
00000000-0000-4000-8000-000000000009,3,100,500,,300,False,0,2026-01-01 14:00:00
00000000-0000-4000-8000-000000000010,5,100,500,90,300,False,0,not-a-time
"""


def write_csv(folder, name, body, header=HEADER):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(header + "\n" + body)
    return path


@pytest.fixture()
def golden(spark, scratch_dir):
    path = write_csv(scratch_dir, "golden.csv", GOLDEN)
    return read_gateway_csv(spark, path)


@pytest.fixture()
def empty_warehouse(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "warehouse"))
    wh.reset()
    return wh


def test_cleaning_audit(golden):
    audit = cleaning.cleaning_audit(cleaning.parse_raw(golden)).first()
    assert (audit["rows_read"], audit["removed_by_range"], audit["dropped_missing"], audit["rows_kept"]) == (10, 3, 2, 5)


def test_golden_load(spark, golden, empty_warehouse):
    wh = empty_warehouse
    facts = run_batch_load(wh, golden).orderBy("production_id").collect()
    assert [r["production_id"] for r in facts] == [1, 2, 3, 4, 5]
    by_engine = {r["engine_id"][-2:]: r for r in facts}
    assert by_engine["02"]["downtime_minutes"] == decimal.Decimal("0.00")
    assert by_engine["05"]["torque_value"] == decimal.Decimal("490.01")

    dates = {(r["date_id"], r["week_number"], r["year"]) for r in wh.read("dim_date").collect()}
    assert dates == {(20260101, 1, 2026), (20260102, 1, 2026), (20260105, 2, 2026), (20270101, 53, 2027)}
    machines = {(r["machine_id"], r["assembly_line"]) for r in wh.read("dim_machine").collect()}
    assert machines == {(1, 1), (2, 2), (3, 4)}
    operators = {tuple(r) for r in wh.read("dim_operator").collect()}
    assert operators == {
        (100, "Evening", "Junior"),
        (119, "Day", "Junior"),
        (120, "Night", "Mid"),
        (139, "Day", "Mid"),
        (140, "Evening", "Senior"),
    }
    reasons = sorted(r["reason"] for r in wh.read(QUARANTINE, None).collect())
    assert reasons == ["missing_temperature_celsius", "missing_timestamp"] + ["torque_out_of_range"] * 3

    s = wh.stored()
    view = dashboard_view(s.facts(), s.machines(), s.dates())
    kpi = dashboard.production_kpis(view).first()
    assert kpi["total_units"] == 5
    assert kpi["defect_rate_pct"] == pytest.approx(40.0)
    assert kpi["avg_cycle_time"] == pytest.approx(300.0)
    assert kpi["total_downtime"] == decimal.Decimal("45.50")

    hist = dashboard.cycle_time_histogram(view).orderBy("bin").collect()
    assert hist[0]["bin_start"] == 280.0 and hist[0]["bin_end"] == pytest.approx(282.0)
    assert [r["bin"] for r in hist if r["count"]] == [0, 5, 10, 15, 19]

    top = [(r["machine_id"], float(r["downtime_minutes"])) for r in dashboard.top_downtime_machines(view).collect()]
    assert top == [(2, 40.0), (3, 5.5), (1, 0.0)]

    qv = quality_view(s.facts(), s.machines())
    rates = {r["assembly_line"]: (r["defect_rate_pct"], r["count"]) for r in quality.defect_rate_by_line(qv).collect()}
    assert rates == {4: (100.0, 1), 1: (50.0, 2), 2: (0.0, 2)}
    torque = {r["machine_id"]: r["avg_torque"] for r in quality.avg_torque_by_machine(qv).collect()}
    assert torque == pytest.approx({1: 505.0, 2: 500.0, 3: 490.01})
    drift = {r["machine_id"]: (round(r["zscore"], 4), r["is_drift"]) for r in quality.torque_drift(qv).collect()}
    assert drift == {3: (-1.3362, False), 1: (1.0693, False), 2: (0.2669, False)}

    report = quality.quality_report(
        quality.missing_percentages(qv, token_aware=False),
        quality.defect_rate_by_line(qv),
        quality.avg_torque_by_machine(qv),
        quality.torque_drift(qv),
    )
    assert report.count() == 30


def test_raw_missingness(golden):
    miss = {r["column"]: r["missing_pct"] for r in quality.missing_percentages(golden).collect()}
    assert miss["torque_value"] == miss["temperature_celsius"] == miss["downtime_minutes"] == 10.0
    assert miss["engine_id"] == miss["timestamp"] == 0.0


def test_second_batch_keeps_machine_ids_by_line(spark, golden, empty_warehouse, scratch_dir):
    run_batch_load(empty_warehouse, golden)
    later = write_csv(
        scratch_dir,
        "later.csv",
        "00000000-0000-4000-8000-000000000011,3,101,500,90,300,False,0,2026-01-06 08:00:00\n"
        "00000000-0000-4000-8000-000000000012,4,101,500,90,300,False,0,2026-01-06 09:00:00\n",
    )
    facts = run_batch_load(empty_warehouse, read_gateway_csv(spark, later)).collect()
    machines = {r["assembly_line"]: r["machine_id"] for r in empty_warehouse.read("dim_machine").collect()}
    assert machines[4] == 3 and machines[3] == 4
    assert {r["machine_id"] for r in facts} == {3, 4}
    assert sorted(r["production_id"] for r in facts) == [6, 7]


def test_rerun_appends_again_and_keeps_dimensions(spark, golden, empty_warehouse):
    run_batch_load(empty_warehouse, golden)
    dims = {t: sorted(map(tuple, empty_warehouse.read(t).collect())) for t in ("dim_date", "dim_machine", "dim_operator")}
    run_batch_load(empty_warehouse, golden)
    ids = sorted(r["production_id"] for r in empty_warehouse.read("fact_production").collect())
    assert ids == list(range(1, 11))
    assert dims == {t: sorted(map(tuple, empty_warehouse.read(t).collect())) for t in dims}


def test_operator_refresh_replaces_only_seen_operators(spark, empty_warehouse, scratch_dir):
    wh = empty_warehouse
    roster = spark.createDataFrame([(100, "night ", "Mid"), (101, "Day", "Junior")], "operator_id int, shift string, experience_level string")
    path = wh.write_segment("dim_operator", roster)
    wh.commit(replaces={"dim_operator": [path]})
    batch = write_csv(scratch_dir, "op.csv", "00000000-0000-4000-8000-000000000001,1,100,500,90,300,False,0,2026-01-01 06:05:00\n")
    run_batch_load(wh, read_gateway_csv(spark, batch))
    assert sorted(map(tuple, wh.read("dim_operator").collect())) == [(100, "night ", "Mid"), (101, "Day", "Junior")]
    run_batch_load(wh, read_gateway_csv(spark, batch), refresh_operators=True)
    assert sorted(map(tuple, wh.read("dim_operator").collect())) == [(100, "Evening", "Junior"), (101, "Day", "Junior")]


def test_bad_file_is_refused_whole(spark, golden, empty_warehouse, scratch_dir):
    bad = write_csv(
        scratch_dir,
        "bad.csv",
        "00000000-0000-4000-8000-000000000021,6,101,500,90,300,False,0,2026-01-06 08:00:00\n"
        "00000000-0000-4000-8000-000000000022,2,101,500,90,300,False,0,2026-01-06 09:00:00\n",
    )
    raw = read_gateway_csv(spark, os.path.join(scratch_dir, "*.csv"))
    facts = run_batch_load(empty_warehouse, raw)
    assert facts.count() == 5
    q = empty_warehouse.read(QUARANTINE, None)
    refused = q.where(F.col("batch_file").endswith("bad.csv")).select("reason").distinct().collect()
    assert [r["reason"] for r in refused] == ["batch_rejected"]
    assert 20260106 not in {r["date_id"] for r in empty_warehouse.read("dim_date").collect()}


def test_missing_column_fails_before_writing(spark, empty_warehouse, scratch_dir):
    path = write_csv(scratch_dir, "short.csv", "x,1,100\n", header="engine_id,assembly_line,operator_id")
    before = empty_warehouse.version()
    with pytest.raises(ValueError, match="cycle_time_seconds"):
        run_batch_load(empty_warehouse, read_gateway_csv(spark, path))
    assert empty_warehouse.version() == before


def test_extra_and_shuffled_columns_bind_by_name(spark, scratch_dir):
    header = "timestamp,extra,defect_flag,downtime_minutes,cycle_time_seconds,temperature_celsius,torque_value,operator_id,assembly_line,engine_id"
    body = "2026-01-01 06:05:00,zz,False,0,300,90,500,100,3.0,00000000-0000-4000-8000-000000000001\n"
    row = cleaning.parse_raw(read_gateway_csv(spark, write_csv(scratch_dir, "s.csv", body, header))).first()
    assert row["assembly_line"] == 3 and row["operator_id"] == 100 and row["torque_value"] == 500.0


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2026-01-01T23:30:00-02:00", dt.datetime(2026, 1, 2, 1, 30)),
        ("2026-01-01 06:05:00.123456789", dt.datetime(2026, 1, 1, 6, 5, 0, 123456)),
        ("2026-01-01T06:05:00Z", dt.datetime(2026, 1, 1, 6, 5)),
        ("06:05:00", None),
        ("2026-02-30 01:00:00", None),
        ("31/03/2026 10:00", None),
        ("NaT", None),
    ],
)
def test_timestamps(spark, text, expected):
    from forgeline.functions.parsing import parse_utc_timestamp

    got = spark.createDataFrame([(text,)], "t string").select(parse_utc_timestamp("t").alias("ts")).first()["ts"]
    assert got == expected


@pytest.mark.parametrize(
    "text, expected",
    [("True", True), ("FALSE", False), ("1.0", True), ("no", False), ("maybe", None), ("2", True), ("0.0", False), (" y ", True), ("Y?", None)],
)
def test_flags(spark, text, expected):
    from forgeline.functions.parsing import parse_flag

    assert spark.createDataFrame([(text,)], "t string").select(parse_flag("t").alias("f")).first()["f"] is expected


@pytest.mark.parametrize(
    "text, expected",
    [(" 3.0 ", 3), ("3.9", 3), ("-1", -1), ("L3", None), ("three", None), ("NA", None), ("1e10", None), ("", None)],
)
def test_integers(spark, text, expected):
    from forgeline.functions.parsing import parse_int

    assert spark.createDataFrame([(text,)], "t string").select(parse_int("t").alias("i")).first()["i"] == expected


def test_shift_alignment_edges(spark):
    from forgeline.functions.calendar import align_to_shift

    times = [
        (dt.datetime(2026, 1, 1, 5, 59, 59), dt.datetime(2026, 1, 1, 6, 0)),
        (dt.datetime(2026, 1, 1, 6, 0, 0), dt.datetime(2026, 1, 1, 6, 0)),
        (dt.datetime(2026, 1, 1, 21, 59, 59), dt.datetime(2026, 1, 1, 21, 59, 59)),
        (dt.datetime(2026, 1, 1, 22, 0, 0), dt.datetime(2026, 1, 2, 6, 0)),
    ]
    df = spark.createDataFrame([(a,) for a, _ in times], "ts timestamp")
    got = [r["a"] for r in df.select(align_to_shift("ts").alias("a")).collect()]
    assert got == [b for _, b in times]


def test_reset_empties_every_table(spark, golden, empty_warehouse):
    run_batch_load(empty_warehouse, golden)
    empty_warehouse.reset()
    for t in ("dim_date", "dim_machine", "dim_operator", "fact_production", "production_anomalies"):
        assert empty_warehouse.read(t).count() == 0
    facts = run_batch_load(empty_warehouse, golden)
    assert sorted(r["production_id"] for r in facts.collect()) == [1, 2, 3, 4, 5]
    assert sorted(r["machine_id"] for r in empty_warehouse.read("dim_machine").collect()) == [1, 2, 3]


def test_null_fact_fails_the_load(spark):
    from forgeline.operators.validation import failing_checks, fact_null_range_check
    from forgeline.schemas import FACT_SCHEMA

    row = (1, None, 1, 100, 20260101, decimal.Decimal("1500.00"), decimal.Decimal("1"), decimal.Decimal("1"), False, decimal.Decimal("0"))
    df = spark.createDataFrame([row], FACT_SCHEMA)
    assert sorted(failing_checks(fact_null_range_check(df))) == ["null_engine_id", "torque_range"]
    assert issubclass(LoadRejected, ValueError)
