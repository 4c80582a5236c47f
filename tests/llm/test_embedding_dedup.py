import numpy as np

from forgeline.llm.embedding_dedup import leaf_edges, linked_vectors, recall, trees_needed

SCHEMA = "vec_id long, embedding array<float>, label string, n_links int"


def brute_force(ids, matrix):
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    component = ids.copy()
    while True:
        lower = np.minimum(component, np.where(near, component, 1 << 60).min(axis=1))
        if (lower == component).all():
            return {int(i): (int(n), int(c)) for i, n, c in zip(ids, near.sum(axis=1), component)}
        component = lower


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((30, 32))
    rows = [rng.standard_normal((400, 32)), centres[0] + 0.15 * rng.standard_normal((300, 32))]
    rows += [c + 0.25 * rng.standard_normal((n, 32)) for n, c in zip(rng.integers(2, 12, 29), centres[1:])]
    matrix = np.concatenate(rows).astype(np.float32)
    ids = rng.permutation(len(matrix)) * 3
    odd = [(9001, None), (9002, [0.0] * 32), (9004, [float("nan")] * 32), (9005, [None] * 32), (9007, [float("inf")] * 32), (9008, []), (9010, [1.0, 2.0])]
    frame = spark.createDataFrame([(int(i), v.tolist(), None, 1) for i, v in zip(ids, matrix)] + [(i, v, "x", None) for i, v in odd], SCHEMA)
    expected = brute_force(ids, matrix.astype(float)) | {i: (0, i) for i, _ in odd}
    found = {r.id: (r.n_links, r.component_id) for r in linked_vectors(frame).collect()}
    assert set(found) == set(expected)
    total = sum(n for n, _ in expected.values())
    assert 0.98 * total <= sum(n for n, _ in found.values()) <= total
    assert np.mean([found[i] == expected[i] for i in expected]) > 0.95


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(1, [1.0, 0.0], None, None)] * 2 + [(2, [1.0, 0.1], None, None), (None, [1.0, 0.0], None, None)]
    found = linked_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(["(1, 1, 1, True)"] * 2 + ["(2, 1, 1, False)", "(None, 0, None, True)"])
    assert linked_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_dense_groups_link_with_each_other(spark):
    rng = np.random.default_rng(8)
    centre, other = np.linalg.qr(rng.standard_normal((32, 2)))[0].T
    near = 0.93 * centre + (1 - 0.93**2) ** 0.5 * other
    matrix = np.concatenate([np.tile(centre, (200, 1)), centre + 0.002 * rng.standard_normal((300, 32)), near + 0.002 * rng.standard_normal((300, 32))])
    rows = [(i, v.tolist(), None, None) for i, v in enumerate(matrix)]
    found = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string, n_links int")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(799, 0)}


def test_leaf_lists_lead_out_of_a_full_group():
    rng = np.random.default_rng(9)
    matrix = np.concatenate([np.eye(8)[:1] + 0.001 * rng.standard_normal((40, 8)), [0.85 * np.eye(8)[0] + (1 - 0.85**2) ** 0.5 * np.eye(8)[1]]])
    edges = leaf_edges(np.arange(41), matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    assert (edges["b"] == 40).any() and (edges["cosine"] >= 0.9).sum() == 39


def test_recall_sees_lost_pairs_beside_a_large_group(spark):
    rng = np.random.default_rng(10)
    pairs = np.repeat(rng.standard_normal((20, 64)), 2, axis=0)
    matrix = np.concatenate([rng.standard_normal(64) + 0.01 * rng.standard_normal((400, 64)), pairs + 0.01 * rng.standard_normal((40, 64))])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    units = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "id long, unit array<double>")
    # Only the large group has been found.
    labels = spark.createDataFrame([(i, 0) for i in range(400)], "node long, label long")
    assert recall(labels, units) < 0.1
    assert trees_needed(12) > trees_needed(6) > 8
