import random

import numpy as np

from forgeline.llm.toxicity import document_toxicity, fit_toxicity_model, score_toxicity, text_segments


def test_segments_match_a_plain_scan():
    rng = np.random.default_rng(2)
    for _ in range(200):
        first = np.concatenate([[0], np.cumsum(rng.integers(0, 9, 6))])
        scores = rng.integers(-3, 4, first[-1]).astype(float)
        text, start, end, score = text_segments(scores, first)
        for t in range(6):
            own = scores[first[t] : first[t + 1]]
            best = max([0.0] + [own[i:j].sum() for i in range(len(own)) for j in range(i + 1, len(own) + 1)])
            found = score[text == t]
            assert np.isclose(max(found, default=0.0), best)
        for s, e, x in zip(start, end, score):
            assert np.isclose(scores[s:e].sum(), x)


def plain_segments(scores, start, end):
    """The best segment, and those of what is left on both sides."""
    best = max(((scores[i:j].sum(), i, j) for i in range(start, end) for j in range(i + 1, end + 1)), default=(0.0, 0, 0))
    if best[0] <= 0:
        return []
    return plain_segments(scores, start, best[1]) + [best[1:]] + plain_segments(scores, best[2], end)


def test_all_segments_are_found():
    rng = np.random.default_rng(3)
    for _ in range(100):
        first = np.concatenate([[0], np.cumsum(rng.integers(0, 25, 4))])
        scores = rng.standard_normal(first[-1])
        text, start, end, score = text_segments(scores, first)
        expected = [(t, i, j) for t in range(4) for i, j in plain_segments(scores, first[t], first[t + 1])]
        assert list(zip(text, start, end)) == expected
        assert np.allclose(score, [scores[i:j].sum() for _, i, j in expected])
    # A second passage that starts before the walk has fallen back from the first.
    scores = np.concatenate([np.full(10, 6.0), np.full(80, -0.5), np.full(5, 6.0)])
    assert text_segments(scores, np.array([0, 95]))[3].tolist() == [60.0, 30.0]


def test_held_out_documents(spark, medium_dir):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{medium_dir}/labels.parquet").collect()}
    found = document_toxicity(spark, medium_dir).collect()
    assert len(found) == spark.read.parquet(f"{medium_dir}/documents.parquet").count()
    judged = [r for r in found if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(r.predicted == labels[r.doc_id] for r in judged) >= 0.9 * len(judged)


def test_passages_and_odd_rows(spark):
    # Invented insults, made up for the test.
    rng = random.Random(1)
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(rng.choices(words, k=60) + ["vexo", "grumb", "vexo"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(600)]
    model = fit_toxicity_model(spark.createDataFrame(rows, "id long, text string, toxic int"))
    odd = [(1, None, 0), (2, "", 0), (3, " ".join(words[:50] + ["vexo", "grumb", "vexo"] + words[50:99]), 0), (None, "w1 w2", 0), (4, "w1 " * 90_000, 0)]
    found = {r.id: r for r in score_toxicity(spark.createDataFrame(odd, "doc_id long, text string, score int"), model).collect()}
    assert found[3].score > 0.5 and (found[3].passages[0].first_word, found[3].passages[0].end_word) == (50, 53)
    assert all(found[i].score < 0.5 and not found[i].passages for i in (1, 2, None, 4))
    empty = spark.createDataFrame([], "id long, text string, toxic int")
    assert score_toxicity(empty, fit_toxicity_model(empty), "id").count() == 0
