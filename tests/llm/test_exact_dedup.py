import hashlib
import random
from collections import defaultdict

from forgeline.llm.exact_dedup import document_copies, drop_copies, group_copies

SCHEMA = "doc_id long, text string, row string, digest int, salt int"


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    return groups


def test_groups_match_brute_force(spark):
    rng = random.Random(4)
    texts = ["same text"] * 120 + [None, "", " ", "same text ", "Same text", "é", "é", "x" * 200_000, "x" * 200_000]
    texts += [f"text {rng.randrange(60)}" for _ in range(150)]
    rows = [(i, t, "clash", i % 3, None) for i, t in enumerate(texts)]
    groups = brute_force(rows)
    found = group_copies(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert len(found) == len(rows)
    for r in found:
        ids = groups[r.row.text or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), r.row.doc_id == max(ids))
        assert bytes(r.digest) == hashlib.sha256((r.row.text or "").encode()).digest()


def test_one_of_each_repeated_row_stays(spark):
    rows = [(1, "a", None, None, 9)] * 5 + [(None, "a", None, None, 9), (None, None, None, None, None), (2, "b", "r", 1, 1)]
    kept = drop_copies(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "row", "digest", "salt"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({rows[0], rows[6], rows[7]}, key=str)


def test_empty_table(spark):
    assert drop_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_query_covers_all_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text").collect()
    groups = brute_force(docs)
    found = {r.doc_id: r for r in document_copies(spark, medium_dir).collect()}
    assert len(found) == len(docs)
    for d in docs:
        ids = groups[d.text or ""]
        r = found[d.doc_id]
        assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), d.doc_id == max(ids))
        assert r.text_sha256 == hashlib.sha256((d.text or "").encode()).hexdigest()
