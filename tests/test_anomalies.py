import numpy as np
import pytest
from pyspark.sql import functions as F

from forgeline.operators.anomalies import zscore_columns
from forgeline.operators.detection import DetectionSettings, score_units
from forgeline.operators.forest import IsolationForest, average_path_length, grow_tree
from forgeline.operators.quantiles import exact_quantile, kth_smallest
from forgeline.plans import anomalies
from forgeline.sources.warehouse import Warehouse
from tests.oracle import assert_matches, sql_text

ORACLE = ["zscore_anomalies", "grouped_zscore_anomalies", "standardize_features", "anomaly_log_history"]


@pytest.mark.parametrize("name", ORACLE)
def test_anomaly_queries_match_sql(spark, medium_dir, name):
    assert_matches(getattr(anomalies, name)(spark, medium_dir), medium_dir, sql_text(name))


def test_zscores_have_unit_moments(spark, medium_dir):
    row = anomalies.zscore_anomalies(spark, medium_dir).agg(
        F.avg("torque_zscore").alias("m"), F.stddev_pop("torque_zscore").alias("s")
    ).first()
    assert abs(row["m"]) < 1e-9 and abs(row["s"] - 1) < 1e-9


def test_constant_torque_gives_null_scores(spark):
    df = spark.createDataFrame([(i, 500.1) for i in range(5)], "production_id long, torque_value double")
    rows = zscore_columns(df).collect()
    assert all(r["torque_zscore"] is None and r["zscore_anomaly"] is False for r in rows)


def test_average_path_length_values():
    assert average_path_length(np.array([1, 2]))[0] == 0.0
    assert average_path_length(np.array([2]))[0] == 1.0
    assert average_path_length(np.array([256]))[0] == pytest.approx(10.2448, abs=1e-4)


def test_tree_isolates_every_distinct_point():
    rng = np.random.default_rng(0)
    pts = rng.normal(size=(64, 4))
    nodes = grow_tree(pts, rng, max_depth=64)
    leaves = [n for n in nodes if n[2] < 0]
    assert sum(n[6] for n in leaves) == 64
    assert all(n[6] == 1 for n in leaves)


def _clustered(spark, n=1000, outliers=5, seed=7):
    rng = np.random.default_rng(seed)
    base = rng.normal(loc=[500, 90, 300, 5], scale=[5, 2, 10, 1], size=(n, 4))
    far = np.array([[800, 140, 900, 60]] * outliers) + rng.normal(scale=1.0, size=(outliers, 4))
    rows = [(i, *map(float, r)) for i, r in enumerate(np.vstack([base, far]))]
    return spark.createDataFrame(
        rows, "production_id long, torque_value double, temperature_celsius double, cycle_time_seconds double, downtime_minutes double"
    )


def test_forest_ranks_planted_outliers_first_and_flags_five_percent(spark):
    df = _clustered(spark)
    scored = score_units(df).select("production_id", "iforest_score", "iforest_anomaly").toPandas()
    top = scored.sort_values("iforest_score", ascending=False).head(5)["production_id"].tolist()
    assert sorted(top) == [1000, 1001, 1002, 1003, 1004]
    flagged = int(scored["iforest_anomaly"].sum())
    n = len(scored)
    assert flagged == int((scored["iforest_score"] > 0).sum())
    assert flagged <= int(np.ceil(0.05 * n))
    assert flagged >= int(0.04 * n)


def test_forest_is_independent_of_partitioning(spark):
    df = _clustered(spark, n=600)
    a = score_units(df.repartition(1)).select("production_id", "iforest_score").toPandas().sort_values("production_id")
    b = score_units(df.repartition(7)).select("production_id", "iforest_score").toPandas().sort_values("production_id")
    assert np.allclose(a["iforest_score"].to_numpy(), b["iforest_score"].to_numpy())


def test_forest_seed_changes_scores(spark):
    df = _clustered(spark, n=300)
    a = score_units(df, DetectionSettings(seed=1)).select("production_id", "iforest_score").toPandas()
    b = score_units(df, DetectionSettings(seed=2)).select("production_id", "iforest_score").toPandas()
    assert not np.allclose(a.sort_values("production_id")["iforest_score"], b.sort_values("production_id")["iforest_score"])


def test_exact_quantile_matches_numpy(spark):
    rng = np.random.default_rng(3)
    values = rng.gamma(2.0, size=120_000)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    for q in (0.0, 0.5, 0.95, 0.999, 1.0):
        assert exact_quantile(df, "v", q) == pytest.approx(float(np.quantile(values, q)), rel=1e-12)
    assert kth_smallest(df, "v", 7) == pytest.approx(float(np.sort(values)[7]))


def test_exact_quantile_with_heavy_ties(spark):
    values = [1.0] * 60_000 + [2.0] * 10 + [3.0] * 60_000
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert exact_quantile(df, "v", 0.5) == float(np.quantile(values, 0.5))


def test_exact_quantile_interpolates_across_and_within_ties(spark):
    for values in ([1.0] * 5 + [2.0] * 5, [1.0] * 6 + [2.0] * 4, [0.5, 0.5, 3.0, 7.0, 7.0, 7.0, 9.0]):
        df = spark.createDataFrame([(v,) for v in values], "v double")
        for q in (0.3, 0.45, 0.5, 0.55, 0.95):
            assert exact_quantile(df, "v", q) == pytest.approx(float(np.quantile(values, q)), rel=1e-12)


def test_detect_anomalies_keeps_every_zscore_flag(spark, small_dir):
    det = anomalies.detect_anomalies(spark, small_dir).toPandas()
    z = anomalies.zscore_anomalies(spark, small_dir).toPandas()
    flagged = set(z.loc[z["zscore_anomaly"], "production_id"])
    assert flagged <= set(det["production_id"])
    assert (det["anomaly_type"] != "none").all()
    summary = anomalies.anomaly_summary(spark, small_dir).first()
    assert summary["total_count"] == len(det)
    assert max(summary["zscore_count"], summary["iforest_count"]) <= summary["total_count"]
    counts = anomalies.daily_anomaly_counts(spark, small_dir).toPandas()
    assert counts["anomaly_count"].sum() == len(det)


def test_detection_job_appends_with_continuing_ids(spark, small_dir, scratch_dir):
    wh = Warehouse.from_export(spark, f"{scratch_dir}/wh", small_dir)
    first = anomalies.run_detection(wh).toPandas()
    second = anomalies.run_detection(wh).toPandas()
    assert list(first["anomaly_id"]) == list(range(1, len(first) + 1))
    assert second["anomaly_id"].min() == len(first) + 1
    assert first["detected_at"].nunique() == 1
    ordered = first.sort_values("anomaly_id")
    assert list(zip(ordered["full_date"], ordered["production_id"])) == sorted(zip(first["full_date"], first["production_id"]))
    assert wh.read("production_anomalies").count() == len(first) + len(second)


def test_forest_scores_match_direct_numpy(spark):
    rng = np.random.default_rng(1)
    pts = rng.normal(size=(256, 4))
    nodes = grow_tree(pts, rng, max_depth=8)
    import pandas as pd

    table = pd.DataFrame(nodes, columns=["node_id", "depth", "feature", "threshold", "left", "right", "size"])
    table.insert(0, "tree_id", 0)
    forest = IsolationForest.from_nodes(table, 256)
    x = rng.normal(size=(50, 4))
    expected = []
    for row in x:
        n = 0
        while nodes[n][2] >= 0:
            n = nodes[n][4] if row[nodes[n][2]] < nodes[n][3] else nodes[n][5]
        expected.append(nodes[n][1] + average_path_length(np.array([nodes[n][6]]))[0])
    want = np.power(2.0, -np.array(expected) / average_path_length(np.array([256]))[0])
    assert np.allclose(forest.scores(x), want)


def test_leaves_of_uneven_trees_keep_their_path_lengths():
    import pandas as pd

    # A leaf right below the root, one below that, and a tree that is a single leaf.
    nodes = [(0, 0, 0, 1, 0.5, 1, 2, 4), (0, 1, 1, -1, 0.0, -1, -1, 1), (0, 2, 1, 0, 2.0, 3, 4, 3),
             (0, 3, 2, -1, 0.0, -1, -1, 1), (0, 4, 2, -1, 0.0, -1, -1, 2), (1, 0, 0, -1, 0.0, -1, -1, 4)]
    table = pd.DataFrame(nodes, columns=["tree_id", "node_id", "depth", "feature", "threshold", "left", "right", "size"])
    forest = IsolationForest.from_nodes(table, 4)
    one, two, four = 1.0, 2.0, average_path_length(np.array([4]))[0]
    levels, lengths = forest._complete()
    assert len(levels) == 2
    assert lengths.tolist() == [[one, one, two, two + 1.0], [four] * 4]
    x = np.array([[9.0, 0.0], [1.0, 1.0], [2.0, 1.0], [np.nan, np.nan]])
    mean = np.array([one + four, two + four, 3.0 + four, 3.0 + four]) / 2
    assert np.array_equal(forest.scores(x), np.power(2.0, -mean / four))
