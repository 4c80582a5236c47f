import hashlib
import random
from collections import Counter

from forgeline.llm.substring_dedup import COVER, PERIOD, document_passages_removed, remove_repeated_passages

SCHEMA = "doc_id long, text string, places int, row_key string"


def brute_force(texts):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    results = []
    for words in split:
        keep = [True] * len(words)
        for i in range(len(words) - 34):
            if seen[tuple(words[i : i + 35])] > 1:
                keep[i : i + 35] = [False] * 35
        kept = b" ".join(w for w, k in zip(words, keep) if k)
        results.append((len(words), keep.count(False), hashlib.sha256(kept).hexdigest()))
    return results


def test_cover_reaches_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_removal_matches_brute_force(spark):
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passages = [words(n) for n in (34, 35, 36, 60, 200)]
    texts = [None, "", " \t", "a " * 34, "a " * 36, "b " * 35, "x y " * 40_000]
    for i in range(250):
        text = words(rng.randrange(80))
        for passage in rng.sample(passages, rng.randrange(3)) + [passages[3]] * (i % 3 == 0):
            text += passage + words(rng.randrange(5))
        texts.append(" \n"[i % 2].join(text))
    texts += [texts[20], texts[20]]
    rows = [(i, t, None, "clash") for i, t in enumerate(texts)]
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    assert sorted((r.id, r.n_words, r.n_removed, r.kept_sha256) for r in found) == [(i, *r) for i, r in enumerate(brute_force(texts))]
    assert all(hashlib.sha256(r.kept_text.encode()).hexdigest() == r.kept_sha256 for r in found)


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(map(str, range(50)))
    rows = [(1, text, None, None), (1, text, None, None), (1, "other", None, None), (None, "c d", None, None)]
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.id), r.n_words, r.n_removed) for r in found) == [("1", 1, 0), ("1", 50, 50), ("1", 50, 50), ("None", 2, 0)]
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_query_matches_brute_force_on_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text").collect()
    expected = {d.doc_id: r for d, r in zip(docs, brute_force([d.text for d in docs]))}
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in document_passages_removed(spark, medium_dir).collect()}
    assert found == expected
