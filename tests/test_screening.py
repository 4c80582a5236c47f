"""Judging new units by a saved model. All units are made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgeline.operators.detection import fit_and_score, load_model, save_model, screen_units
from forgeline.operators.forest import fit_isolation_forest
from forgeline.plans.anomalies import new_unit_screening, zscore_anomalies
from forgeline.plans.load import new_fact_rows

UNITS = "production_id long, torque_value double, temperature_celsius double, cycle_time_seconds double, downtime_minutes double"
VERDICT = ["production_id", "torque_zscore", "zscore_anomaly", "iforest_score", "iforest_anomaly", "anomaly_type"]


def units(spark, rows, start=0):
    return spark.createDataFrame([(start + i, *map(float, r)) for i, r in enumerate(rows)], UNITS)


def verdicts(df):
    return {r[0]: tuple(r[1:]) for r in df.select(*VERDICT).collect()}


@pytest.fixture(scope="module")
def stored():
    return np.random.default_rng(7).normal([500, 90, 300, 5], [5, 2, 10, 1], (700, 4))


def test_model_read_back_gives_equal_scores(spark, stored, scratch_dir):
    model, scored = fit_and_score(units(spark, stored))
    save_model(spark, model, f"{scratch_dir}/model")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        save_model(spark, model, f"{scratch_dir}/model")
    again = load_model(spark, f"{scratch_dir}/model")
    assert verdicts(screen_units(units(spark, stored), again)) == verdicts(scored)


def test_a_unit_is_judged_alone(spark, stored):
    model, scored = fit_and_score(units(spark, stored))
    new = [*stored[:3], [900, 150, 900, 60], stored[0]]
    together, expected = verdicts(screen_units(units(spark, new), model)), verdicts(scored)
    assert [together[i] for i in (0, 1, 2, 4)] == [expected[i] for i in (0, 1, 2, 0)]
    assert verdicts(screen_units(units(spark, new[3:4], 3), model))[3] == together[3]
    assert together[3][4] == "both" and together[3][2] > max(v[2] for v in list(expected.values()))


def test_equal_torques_and_no_stored_units(spark, stored, scratch_dir):
    flat = stored.copy()
    flat[:, 0] = 500
    model, _ = fit_and_score(units(spark, flat))
    found = verdicts(screen_units(units(spark, [[900, 90, 300, 5]]), model))[0]
    assert found[:2] == (None, False) and found[4] in ("none", "isolation_forest")
    model, scored = fit_and_score(units(spark, flat).limit(0))
    assert scored.count() == 0
    save_model(spark, model, f"{scratch_dir}/model")
    assert verdicts(screen_units(units(spark, flat[:1]), load_model(spark, f"{scratch_dir}/model"))) == {0: (None, False, None, False, "none")}


@pytest.mark.parametrize("rows", [100, 256, 3000])
def test_trees_draw_samples_of_their_own(spark, stored, rows):
    values = np.random.default_rng(1).normal(size=(rows, 4))
    features = units(spark, values)
    nodes, size = fit_isolation_forest(features, "production_id", features.columns[1:], trees=40)
    roots = nodes.where("depth = 0").orderBy("tree_id").collect()
    assert size == min(256, rows) and [r["tree_id"] for r in roots] == list(range(40)) and {r["size"] for r in roots} == {size}
    # Other rows in each sample give other cuts at the root.
    assert len({r["threshold"] for r in roots}) == 40


def test_screening_covers_every_new_unit(spark, small_dir):
    found = new_unit_screening(spark, small_dir).toPandas()
    facts = new_fact_rows(spark, small_dir).select("production_id", F.col("torque_value").cast("double")).toPandas()
    assert sorted(found["production_id"]) == sorted(facts["production_id"])
    # The z-score is the stored units' own, carried on to the new torques.
    known = zscore_anomalies(spark, small_dir).join(spark.read.parquet(f"{small_dir}/production_facts.parquet"), "production_id")
    known = known.select(F.col("torque_value").cast("double"), "torque_zscore").toPandas()
    slope, start = np.polyfit(known["torque_value"], known["torque_zscore"], 1)
    joined = found.merge(facts, on="production_id")
    assert np.allclose(joined["torque_zscore"], slope * joined["torque_value"] + start)
    assert (joined["zscore_anomaly"] == (joined["torque_zscore"].abs() > 3)).all()

