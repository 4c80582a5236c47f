import csv
from decimal import Decimal

import pytest

from forgeline.operators import quality as ops
from forgeline.plans import quality

QUALITY_QUERIES = [
    "missing_percentages",
    "defect_rate_by_line",
    "avg_torque_by_machine",
    "torque_drift",
    "torque_drift_by_operator",
    "daily_torque_drift",
    "torque_change_day",
    "quality_report",
]


def test_drift_cannot_fire_with_five_groups_but_can_with_eleven(spark):
    five = spark.createDataFrame([(i, 500.0) for i in range(4)] + [(4, 900.0)], "g int, avg_torque double")
    out = ops.group_drift(five, "g", 2.0).collect()
    assert max(abs(r["zscore"]) for r in out) == pytest.approx(2.0)
    assert not any(r["is_drift"] for r in out)
    eleven = spark.createDataFrame([(i, 500.0) for i in range(10)] + [(10, 900.0)], "g int, avg_torque double")
    out = {r["g"]: r for r in ops.group_drift(eleven, "g", 3.0).collect()}
    assert out[10]["zscore"] == pytest.approx(3.1623, abs=1e-4)
    assert out[10]["is_drift"]


def test_drift_of_equal_means_is_zero(spark):
    same = spark.createDataFrame([(i, 500.1) for i in range(5)], "g int, avg_torque double")
    assert all(r["zscore"] == 0.0 and not r["is_drift"] for r in ops.group_drift(same, "g").collect())


def test_data_quality_job_writes_one_csv(spark, medium_dir, scratch_dir):
    target = f"{scratch_dir}/report/quality_report.csv"
    out = quality.data_quality_job(spark, medium_dir, output_path=target).collect()
    with open(target, newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["scope", "entity", "metric", "value"]
    assert [tuple(r) for r in rows[1:]] == [(r["scope"], r["entity"], r["metric"], r["value"]) for r in out]
    assert [r["position"] for r in out] == list(range(1, len(out) + 1))
    texts = {r["metric"]: r["value"] for r in out}
    assert "." not in texts["record_count"]
    assert texts["is_drift"] in ("True", "False")
    assert all("." in r["value"] for r in out if r["metric"] in ("missing_pct", "avg_torque", "zscore"))
    # A second run replaces the file rather than appending to it.
    quality.data_quality_job(spark, medium_dir, output_path=target)
    with open(target, newline="") as fh:
        assert len(list(csv.reader(fh))) == len(rows)


def test_change_day_of_made_up_machines(spark):
    """Made-up torques: a clear step, a tie, equal values and a single day."""
    def units(machine, *days):
        return [(machine, 20260101 + i, Decimal(t)) for i, torques in enumerate(days) for t in torques]

    rows = units(1, [500, 501], [500], [510, 511], [510]) + units(2, [1], [2], [1]) + units(3, [7], [7, 7], [7]) + units(4, [5, 9])
    schema = "machine_id int, date_id int, torque_value decimal(10,2)"
    found = {r.machine_id: r for r in ops.torque_change_day(spark.createDataFrame(rows, schema)).collect()}
    raised = spark.createDataFrame([(m, d, t + Decimal("33.37")) for m, d, t in rows], schema)
    assert {m: r.change_date_id for m, r in found.items()} == {1: 20260103, 2: 20260102, 3: 20260102}
    assert (found[1].units_before, found[1].units_after, found[3].explained_pct) == (3, 3, 0.0)
    assert found[1].explained_pct == pytest.approx(100 * (1 - (4 / 3) / (4 / 3 + 150)))
    assert {r.machine_id: (r.change_date_id, r.explained_pct) for r in ops.torque_change_day(raised).collect()} == {
        m: (r.change_date_id, r.explained_pct) for m, r in found.items()
    }
