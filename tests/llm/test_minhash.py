import random

import numpy as np
import pandas as pd

from forgeline.llm.components import connected_components
from forgeline.llm.minhash import (
    SIGNATURE_LONGS,
    block_pairs,
    document_near_duplicates,
    drop_near_duplicates,
    lowest_estimate,
    near_duplicates,
)

SCHEMA = "doc_id long, text string, node long, kept string"


def shingles(text):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in (b.decode() for b in (text or "").encode().split())]
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force(rows):
    """Component ids by comparing every pair of different sets."""
    by_set = {}
    for doc_id, text, *_ in rows:
        by_set.setdefault(frozenset(shingles(text)), []).append(doc_id)
    sets = [s for s in by_set if s]
    parent = {s: s for s in sets}

    def root(s):
        while parent[s] is not s:
            s = parent[s]
        return s

    for i, a in enumerate(sets):
        for b in sets[:i]:
            if 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b)):
                common = len(a & b)
                if 100 * common >= 75 * (len(a) + len(b) - common):
                    parent[root(a)] = root(b)
    smallest = {}
    for s in sets:
        smallest[root(s)] = min(smallest.get(root(s), 1 << 60), *by_set[s])
    return {d: smallest[root(s)] if s else d for s, ids in by_set.items() for d in ids}


def near_copy(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_match_brute_force(spark):
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(3000)}"
    texts = [None, "", " \t\n", "One two", "one TWO", "one two three", "x " * 50_000, "É a b c d e", "é a b c d e"]
    base = [word() for _ in range(200)]
    texts += [near_copy(rng, base, rng.randrange(1, 6)) for _ in range(150)]  # copies of one text, many not linked directly
    for _ in range(40):
        other = [word() for _ in range(rng.randrange(5, 300))]
        texts += [near_copy(rng, other, c) for c in range(rng.randrange(4))]
    rows = [(3 * i + 1, t, None, "clash") for i, t in enumerate(rng.sample(texts, len(texts)))]
    expected = brute_force(rows)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.id: r.component_id for r in found} == expected
    sizes = {i: len(shingles(t)) for i, t, *_ in rows}
    assert all(r.n_shingles == sizes[r.id] and r.kept == (r.id == r.component_id) for r in found)


def test_filter_keeps_columns_null_ids_and_repeats(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(5, text, 1, "a"), (5, text, 1, "a"), (7, text + " more", 2, None), (None, text, None, None), (8, None, None, None)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "node", "kept"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[1], rows[3], rows[4]], key=str)
    assert drop_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_long_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(0, 60)]
    star = [(1000, 1000 + i) for i in range(1, 300)] + [(5000, 5000)]
    found = {r.node: r.label for r in connected_components(spark.createDataFrame(path + star, "a long, b long")).collect()}
    assert len({found[i] for i in range(61)}) == 1 and len({found[i] for i in range(1000, 1300)}) == 1
    assert found[0] != found[1000] and found[5000] == 5000


def test_query_matches_brute_force_on_documents(spark, small_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    found = {r.doc_id: r.component_id for r in document_near_duplicates(spark, small_dir).collect()}
    assert found == brute_force(docs)


def test_short_texts_at_the_threshold_are_linked(spark):
    rows = []
    for i in range(1000):
        words = [f"w{i}x{j}" for j in range(12)]
        n = 7 if i % 2 else 10
        longer = n + 1 if i % 2 else n + 2  # 3 of 4 shingles in common, or 6 of 8
        rows += [(2 * i, " ".join(words[:n]), None, None), (2 * i + 1, " ".join(words[:longer]), None, None)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.id for r in found if r.component_id != r.id // 2 * 2] == []


def test_blocks_find_each_open_pair_once():
    rng = np.random.default_rng(12)
    n, percent = 60, 75
    original = rng.integers(-(1 << 62), 1 << 62, SIGNATURE_LONGS)
    # Flipped bits make the estimates of some pairs fall below the cut.
    signatures = np.stack([original ^ (rng.integers(0, 1 << 62, SIGNATURE_LONGS) & rng.integers(0, 1 << 62, SIGNATURE_LONGS) & rng.integers(0, 1 << 62, SIGNATURE_LONGS)) * (i % 3) for i in range(n)])
    bands = rng.integers(0, 6, (n, 32))
    bands[:, 4] = 99
    label, size = rng.integers(0, 40, n), rng.integers(60, 100, n)
    part = pd.DataFrame({"band": 4, "bands": list(bands), "signature": list(signatures), "label": label, "n_shingles": size})
    expected = set()
    for j in range(n):
        for i in range(j):
            apart = sum((int(a) ^ int(b)) >> k & 3 != 0 for a, b in zip(signatures[i], signatures[j]) for k in range(0, 64, 2)) / 1024
            near = (1 - apart - 0.25) / 0.75 >= lowest_estimate(percent)
            alike = 4 * min(size[i], size[j]) >= 3 * max(size[i], size[j])
            if near and alike and label[i] != label[j] and not (bands[i, :4] == bands[j, :4]).any():
                expected.add((i, j))
    assert 50 < len(expected) < n * (n - 1) / 4
    assert sorted(map(tuple, block_pairs(part, part, True, percent).tolist())) == sorted(expected)
    halves = {(i, j + 30) for i, j in block_pairs(part[:30], part[30:], False, percent).tolist()}
    assert halves == {(i, j) for i, j in expected if i < 30 <= j}
