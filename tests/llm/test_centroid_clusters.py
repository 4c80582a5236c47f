import hashlib

import numpy as np

from forgeline.llm.centroid_clusters import cluster_vectors, vector_clusters

SCHEMA = "vec_id long, embedding array<double>, label int, id string, cluster int, distance string"


def brute_force(ids, matrix, clusters, rounds):
    cells = np.floor(256 * matrix).astype(int)
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())[:clusters]
    centroids = cells[first].copy()

    def distances():
        return ((cells[:, None, :] - centroids[None]) ** 2).sum(axis=2)

    for _ in range(rounds):
        cluster = distances().argmin(axis=1)
        for c in set(cluster):
            centroids[c] = cells[cluster == c].sum(axis=0) // (cluster == c).sum()
    return distances().argmin(axis=1), distances().min(axis=1), centroids


def frame(spark, ids, matrix):
    return spark.createDataFrame([(int(i), v.tolist(), None, "x", 1, "y") for i, v in zip(ids, matrix)], SCHEMA)


def test_clusters_match_brute_force_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    # Few different values give many equal distances; a third of all rows are copies of one vector.
    matrix = np.concatenate([rng.integers(-2, 3, (200, 70)) / 256, np.tile(rng.standard_normal(70), (100, 1))])
    ids = rng.permutation(300)
    odd = [(900, None), (901, [float("nan")] * 70), (902, [None] * 70), (903, [1.0]), (904, [float("inf")] * 70), (905, []), (None, [0.0] * 70)]
    rows = frame(spark, ids, matrix).unionByName(spark.createDataFrame([(i, v, 1, None, None, None) for i, v in odd], SCHEMA)).repartition(5)
    found, centroids = cluster_vectors(rows, "vec_id", "embedding", clusters=12, rounds=3)
    cluster, distance, expected = brute_force(ids, matrix, 12, 3)
    assert {tuple(r) for r in found.collect()} == set(zip(ids.tolist(), cluster.tolist(), distance.tolist()))
    assert centroids.tolist() == expected.tolist()


def test_few_repeated_and_no_vectors(spark):
    rows = frame(spark, [5, 5, 7], np.array([[0.5, 1.0], [0.5, 1.0], [9.0, 9.0]]))
    found, centroids = cluster_vectors(rows, "vec_id", "embedding")
    assert sorted((r.id, r.distance) for r in found.collect()) == [(5, 0), (5, 0), (7, 0)] and len(centroids) == 3
    found, centroids = cluster_vectors(rows.where("vec_id < 0"), "vec_id", "embedding")
    assert found.count() == 0 and centroids.size == 0


def test_large_components_stay_exact(spark):
    matrix = np.array([[400_000.0, 0.0], [400_001.0, 0.0], [-400_000.0, 3.0]])
    found, _ = cluster_vectors(frame(spark, [1, 2, 3], matrix), "vec_id", "embedding", clusters=2, rounds=0)
    cluster, distance, _ = brute_force([1, 2, 3], matrix, 2, 0)
    assert {tuple(r) for r in found.collect()} == set(zip([1, 2, 3], cluster.tolist(), distance.tolist()))


def test_query_adds_inertia_and_digest(spark, small_dir):
    rows = vector_clusters(spark, small_dir).toPandas()
    assert rows["inertia"].eq(rows["distance"].sum()).all() and len(rows) == rows["vec_id"].nunique()
    assert rows["cluster_inertia"].eq(rows.groupby("cluster")["distance"].transform("sum")).all()
    assert rows.groupby("cluster")["centroid_sha256"].nunique().eq(1).all()
