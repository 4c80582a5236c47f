import re
from collections import defaultdict

import pytest

from forgeline.llm.mixing import document_mix, mix, mixed_documents

SCHEMA = "doc_id long, text string, source string, size long"


def expected_targets(sizes):
    """Share out by weight, cap, and share the excess again until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, free, target = 1.5 * sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        over = [s for s in free if level * weight[s] > 2 * sizes[s]]
        if not over:
            return target | {s: level * weight[s] for s in free}
        for s in over:
            target[s] = 2 * sizes[s]
            left -= target[s]
            free.remove(s)
    return target


def check(found, texts_and_sources):
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for doc_id, (text, source) in texts_and_sources.items():
        n = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        r = found[doc_id]
        assert r.size == n and r.taken in (0, n, 2 * n)
        sizes[source] += n
        taken[source] += r.taken
        largest[source] = max(largest[source], n)
    targets = expected_targets(sizes)
    for doc_id, (_, source) in texts_and_sources.items():
        assert found[doc_id].source_size == sizes[source]
        assert found[doc_id].target == pytest.approx(targets[source])
    for source in sizes:
        assert abs(taken[source] - targets[source]) <= largest[source] / 2 + 1e-6


def test_sources_reach_their_targets(spark, medium_dir):
    docs = {r.doc_id: (r.text, r.source) for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    first = document_mix(spark, medium_dir).collect()
    assert len(first) == len(docs)
    check({r.doc_id: r for r in first}, docs)
    assert sorted(first) == sorted(document_mix(spark, medium_dir).repartition(3).collect())


def test_odd_rows_and_a_hot_source(spark):
    rows = [(i, "a b c d  e\x0bf" * (i % 5), "hot", None) for i in range(400)]
    rows += [(1000 + i, "w " * i, ["", None, "b", "B", "é"][i % 5], 1) for i in range(60)]
    rows += [(2000, None, None, 1), (2001, "", "empty", 1)]
    found = mix(spark.createDataFrame(rows, SCHEMA).repartition(4))
    found = {r.doc_id: r for r in found.selectExpr("row.doc_id", "size", "source_size", "target", "size * repeats AS taken").collect()}
    check(found, {r[0]: (r[1], r[2]) for r in rows})


def test_better_documents_are_taken_more_often(spark):
    rows = [(i, "a b c", "big", i % 2) for i in range(4000)] + [(9000 + i, "a b c", "ac"[i % 2], 0) for i in range(8000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    taken = mix(docs, quality=docs["size"] * 9 + 1).where("row.source = 'big'").groupBy("row.size").sum("repeats").collect()
    taken = {r[0]: r[1] for r in taken}
    assert taken[1] > 1.3 * taken[0] > 0


def test_mix_repeats_rows_with_all_columns(spark):
    rows = [(1, "a b", "s", 5), (1, "a b", "s", 5), (None, "c d", "s", None)]
    mixed = mixed_documents(spark.createDataFrame(rows, SCHEMA))
    assert mixed.columns == ["doc_id", "text", "source", "size"]
    assert 4 <= mixed.count() <= 5
    assert mixed_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_mixed_documents_prefer_good_ones(spark):
    rows = [(i, "a b c", "big", 0) for i in range(4000)] + [(9000 + i, "a b c", "ac"[i % 2], 0) for i in range(8000)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(4000)], "doc_id long, quality int")
    mixed = mixed_documents(spark.createDataFrame(rows, SCHEMA), labels)
    assert mixed.columns == ["doc_id", "text", "source", "size"]
    taken = {r[0]: r[1] for r in mixed.where("source = 'big'").groupBy((mixed["doc_id"] % 2).alias("good")).count().collect()}
    assert taken[1] > 1.3 * taken[0] > 0


def test_mixed_documents_follow_the_mix(spark, medium_dir):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{name}.parquet") for name in ("documents", "labels"))
    # Names that the operator uses itself.
    docs = docs.selectExpr("*", "1 AS label", "'x' AS quality_weight", "2 AS words", "3 AS place", "4 AS last", "5 AS row")
    mixed = mixed_documents(docs, labels)
    assert mixed.columns == docs.columns
    expected = {r.doc_id: r.taken // r.size for r in document_mix(spark, medium_dir).collect() if r.taken}
    assert {r.doc_id: r["count"] for r in mixed.where("text RLIKE '[^ \t-\r]'").groupBy("doc_id").count().collect()} == expected
