import numpy as np
import pytest

from forgeline.llm.vector_codes import assign_parts, compress_vectors, net_moves, vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, id string, error int"


def brute_force(ids, matrix, parts, entries, rounds):
    cells = np.floor(256 * matrix).astype(int).reshape(len(matrix), parts, -1)
    books = cells[np.argsort(ids)[:entries]].transpose(1, 0, 2).copy()

    def distances():
        return ((cells[:, :, None, :] - books[None]) ** 2).sum(axis=3)

    for _ in range(rounds):
        codes = distances().argmin(axis=2)
        for part in range(parts):
            for entry in set(codes[:, part]):
                members = codes[:, part] == entry
                books[part, entry] = cells[members, part].sum(axis=0) // members.sum()
    return distances().argmin(axis=2), distances().min(axis=2).sum(axis=1), books


def frame(spark, ids, matrix):
    return spark.createDataFrame([(int(i), v.tolist(), int(i) % 3 or None, "x", 1) for i, v in zip(ids, matrix)], SCHEMA)


def test_codes_match_brute_force_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    matrix = np.concatenate([rng.integers(-2, 3, (150, 24)) / 256, rng.standard_normal((150, 24)), np.tile(rng.standard_normal(24), (150, 1))])
    ids = rng.permutation(450)
    odd = [(900, None), (901, [float("nan")] * 24), (902, [None] * 24), (903, [1.0]), (904, [float("inf")] * 24), (None, [0.0] * 24)]
    rows = frame(spark, ids, matrix).unionByName(spark.createDataFrame([(i, v, 1, None, None) for i, v in odd], SCHEMA)).repartition(5)
    coded, books = compress_vectors(rows, "vec_id", "embedding", "label", parts=6, entries=20, rounds=3)
    codes, error, expected = brute_force(ids, matrix, 6, 20, 3)
    found = {r.id: (list(r.codes), r.error, r.grouping) for r in coded.collect()}
    assert found == {int(i): (c.tolist(), e, str(i % 3) if i % 3 else None) for i, c, e in zip(ids, codes, error)}
    assert books.tolist() == expected.tolist()


def test_bounds_save_comparisons_and_change_nothing():
    rng = np.random.default_rng(3)
    centres = rng.integers(-5000, 5000, (2, 16, 4))
    cells = np.stack([centres[p, rng.integers(0, 16, 3000)] for p in range(2)], axis=1) + rng.integers(-300, 300, (3000, 2, 4))
    codes, stamps, bounds = np.zeros((3000, 2), np.uint8), np.zeros((3000, 2), np.uint8), np.full((3000, 2), -np.inf)
    history, scans = [centres], []
    for _ in range(5):
        distance, scanned = assign_parts(cells, codes, bounds, stamps, history)
        exact = ((cells[:, :, None, :] - history[-1][None]) ** 2).sum(axis=3)
        assert (codes == exact.argmin(axis=2)).all() and (distance == exact.min(axis=2)).all()
        scans.append(scanned)
        # Entries swing about: the sum of their moves grows, the net move doesn't.
        history.append(centres + (len(history) % 2) * 40)
    assert scans[0] == 6000 and max(scans[1:]) < 600
    assert net_moves(history[:3])[0].max() == 0 < net_moves(history[:3])[1].max()


def test_few_repeated_and_no_vectors(spark):
    rows = frame(spark, [5, 5, 7], np.array([[0.5, 1.0], [0.5, 1.0], [9.0, 9.0]]))
    coded, books = compress_vectors(rows, "vec_id", "embedding", parts=2)
    assert sorted((r.id, list(r.codes), r.error) for r in coded.collect()) == [(5, [0, 0], 0), (5, [0, 0], 0), (7, [2, 2], 0)]
    coded, _ = compress_vectors(rows.where("vec_id < 0"), "vec_id", "embedding")
    assert coded.count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(rows, "vec_id", "embedding", parts=3)


def test_query_adds_errors_of_equal_labels(spark, odd_dir):
    rows = vector_codes(spark, odd_dir).toPandas()
    labels = spark.read.parquet(f"{odd_dir}/embeddings.parquet").select("vec_id", "label").toPandas().fillna(-1).set_index("vec_id")["label"]
    assert rows["label_error"].eq(rows.groupby(rows["vec_id"].map(labels))["error"].transform("sum")).all()
    assert rows["code"].str.fullmatch("([0-3][0-9a-f]){16}").all() and rows["codebooks_sha256"].nunique() == 1
