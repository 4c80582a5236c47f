"""Near-duplicate vectors by NN-descent.

Equal vectors count as one. Random projection trees deal the vectors into leaves, whose
vectors are all compared. Links inside a leaf are kept as far as needed to join its
groups, and each vector's neighbour list holds its nearest others outside its own group,
so a large group can't fill the lists of its members. Then lists grow through neighbours
of neighbours: vectors of different groups that share a neighbour are compared, until a
round joins no more groups. At last the vectors of each group are compared in blocks,
which counts all links. A sample of vectors is compared with all others; until hardly any
of their links lead out of their group, more trees follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.llm.components import connected_components
from forgeline.llm.tables import read_table
from forgeline.sources.scratch import materialize

THRESHOLD = 0.9
# Neighbours from this similarity on lead to others, as vectors linked to one vector can be this far apart.
BRIDGE = 0.8
LEAF, BLOCK = 256, 1024
LIST = 16
# Members of one group that a vector's list shows in a round.
PER_GROUP = 4
AUDITED, RECALL = 1000, 0.99
# The chance that a pair at the threshold shares no leaf.
MISSED = 0.002
# Vectors of one component that a task compares with as many others.
COUNTED = 4096


def unit_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and double-precision ``unit`` vector of the rows that can have links."""
    v = F.col("v")
    largest = F.array_max(F.transform(v, F.abs))
    scaled = F.transform(v, lambda x: x / F.col("largest"))
    norm = F.sqrt(F.aggregate(F.col("scaled"), F.lit(0.0), lambda s, x: s + x * x))
    return (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        .where(F.col("id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
        .withColumn("largest", largest).where("largest > 0").withColumn("scaled", scaled)
        .withColumn("norm", norm).select("id", F.transform("scaled", lambda x: x / F.col("norm")).alias("unit"))
    )


def distinct_vectors(members: DataFrame) -> DataFrame:
    """One row per different ``unit`` of ``members``: the smallest ``id``, ``key``, ``unit`` and the number of ``copies``."""
    return members.groupBy("key").agg(F.min("id").alias("id"), F.first("unit").alias("unit"), F.count("*").alias("copies"))


def trees_needed(depth: int) -> int:
    """So many trees that a pair at the threshold shares a leaf of one, but for a chance of ``MISSED``."""
    together = (1 - np.arccos(THRESHOLD) / np.pi) ** depth
    return 1 if together == 1 else int(np.ceil(np.log(MISSED) / np.log1p(-together)))


def joining_links(near: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and column of just enough links in ``near`` to join what it joins, and each row's group."""
    group = np.where(near.any(axis=1), -1, np.arange(len(near)))
    a, b = [], []
    for first in np.flatnonzero(group < 0):
        if group[first] >= 0:
            continue
        group[first] = first
        reached = [first]
        while reached:
            x = reached.pop()
            new = np.flatnonzero(near[x] & (group < 0))
            group[new] = first
            a += [x] * len(new)
            b += new.tolist()
            reached += new.tolist()
    return np.array(a, np.int64), np.array(b, np.int64), group


def leaf_edges(ids: np.ndarray, matrix: np.ndarray) -> pd.DataFrame:
    """Links that join the groups of a leaf, and each vector's nearest others outside its group: ``a`` < ``b`` with ``cosine``."""
    cosine = matrix @ matrix.T
    np.fill_diagonal(cosine, -2)
    a, b, group = joining_links(cosine >= THRESHOLD)
    outside = np.where(group[:, None] == group, -2, cosine)
    if len(ids) > LIST:
        outside[outside < np.partition(outside, -LIST, axis=1)[:, -LIST, None]] = -2
    x, y = np.nonzero(outside >= BRIDGE)
    a, b = np.concatenate([a, x]), np.concatenate([b, y])
    return pd.DataFrame({"a": np.minimum(ids[a], ids[b]), "b": np.maximum(ids[a], ids[b]), "cosine": cosine[a, b]})


def _leaf_neighbours(units: DataFrame, trees: range, depth: int) -> DataFrame:
    """The edges of ``leaf_edges`` in every leaf of every tree."""

    def dealt(*carried: str) -> DataFrame:
        def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for size, some in frame.groupby(frame["unit"].map(len)):
                    matrix = np.stack(some["unit"])
                    for tree in trees:
                        planes = np.random.default_rng([tree, size]).standard_normal((size, depth))
                        leaf = ((matrix @ planes > 0) @ (1 << np.arange(depth, dtype=np.int64))).astype(np.int64)
                        yield pd.DataFrame({"tree": tree, "leaf": leaf * 65_536 + size % 65_536} | {c: some[c].to_numpy() for c in carried})

        types = {"id": "long", "unit": "array<double>"}
        return units.select("id", "unit").mapInPandas(deal, ", ".join(["tree int", "leaf long", *[f"{c} {types[c]}" for c in carried]]))

    # A leaf that many similar vectors fill is split at random, in every tree another way.
    parts = F.ceil(F.count("*") / BLOCK).alias("parts")
    large = materialize(dealt().groupBy("tree", "leaf").agg(parts).where("parts > 1"), "large-leaves")
    part = F.pmod(F.xxhash64("id", "tree"), F.coalesce("parts", F.lit(1)))
    return dealt("id", "unit").join(F.broadcast(large), ["tree", "leaf"], "left").groupBy("tree", "leaf", part.alias("part")).applyInPandas(
        lambda frame: leaf_edges(frame["id"].to_numpy(), np.stack(frame["unit"])), "a long, b long, cosine double"
    )


def _with_cosine(pairs: DataFrame, units: DataFrame) -> DataFrame:
    """``cosine`` of the pairs ``a``, ``b``, where it reaches ``BRIDGE``."""

    @F.pandas_udf("double")
    def cosine(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([float(p @ q) if len(p) == len(q) else -1.0 for p, q in zip(x, y)], dtype=float)

    left, right = units.select(F.col("id").alias("a"), F.col("unit").alias("x")), units.select(F.col("id").alias("b"), F.col("unit").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", cosine("x", "y").alias("cosine")).where(F.col("cosine") >= BRIDGE)


def _descend(edges: DataFrame, units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compare neighbours of neighbours until a round joins no more groups; returns all edges and the groups' labels."""
    rounds = 0
    while True:
        labels = materialize(connected_components(edges.where(F.col("cosine") >= THRESHOLD).select("a", "b")), "vector-groups")
        ends = edges.select(F.col("a").alias("via"), F.col("b").alias("end")).unionByName(edges.select(F.col("b").alias("via"), F.col("a").alias("end")))
        # Each round looks at other members of a neighbouring group, and at another part of a long list.
        draw = F.xxhash64("end", "via", F.lit(rounds))
        shown = materialize(
            ends.join(labels, F.col("end") == F.col("node"), "left").withColumn("label", F.coalesce("label", "end"))
            .groupBy("via", "label", F.pmod(draw, F.lit(PER_GROUP)).alias("slot")).agg(F.min_by("end", draw).alias("end")), "neighbour-lists",
        )
        lengths = shown.groupBy("via").agg(F.count("*").alias("length"), F.count_distinct("label").alias("groups")).where("groups > 1")
        chance = F.pmod(F.xxhash64("via", "end", F.lit(rounds)), F.lit(1 << 30)) / float(1 << 30)
        some = materialize(shown.join(lengths, "via").where(chance * F.col("length") < LIST).select("via", "end", "label"), "neighbour-lists")
        left, right = (some.select("via", F.col("end").alias(x), F.col("label").alias(f"label_{x}")) for x in "ab")
        pairs = left.join(right, "via").where("a < b AND label_a <> label_b").select("a", "b").distinct()
        found = materialize(_with_cosine(pairs.join(edges, ["a", "b"], "left_anti"), units), "neighbours")
        edges, rounds = edges.unionByName(found), rounds + 1
        if found.where(F.col("cosine") >= THRESHOLD).isEmpty():
            return edges, labels


def count_links(labels: DataFrame, units: DataFrame) -> DataFrame:
    """How many others of its component each vector links with, copies included: ``node`` and ``n_links``.

    Members of a component are compared with each other in blocks of ``COUNTED`` vectors. Tasks
    return a count per vector and pair of blocks, never the pairs of vectors. Small components
    share a task. A vector's own copies aren't counted.
    """
    parts = F.ceil(F.col("size") / COUNTED)
    sized = labels.join(labels.groupBy("label").agg(F.count("*").alias("size")), "label").withColumn("parts", parts)
    tasks = -(-max(1, labels.count()) // COUNTED)
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    blocks = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.struct(F.least("part", other).alias("p"), F.greatest("part", other).alias("q")))
    home = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("label"), F.lit(tasks))).otherwise(F.col("label"))
    met = (
        sized.withColumn("part", part).withColumn("home", home).withColumn("block", F.explode(blocks))
        .join(units.withColumnRenamed("id", "node"), "node")
        .select("node", "label", "part", "parts", "home", "block.p", "block.q", F.size("unit").alias("width"), "unit", "copies")
    )

    def count(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        p, q = key[2], key[3]
        first, second = frame[frame["part"] == p], frame[frame["part"] == q]
        rows, columns = np.zeros(len(first), np.int64), np.zeros(len(second), np.int64)
        if len(first) and len(second):
            right, right_label = np.stack(second["unit"]), second["label"].to_numpy()
            for i in range(0, len(first), 512):
                some = first.iloc[i : i + 512]
                near = (np.stack(some["unit"]) @ right.T >= THRESHOLD) & (some["label"].to_numpy()[:, None] == right_label)
                if p == q:
                    near[np.arange(len(some)), np.arange(i, i + len(some))] = False
                rows[i : i + 512] = near @ second["copies"].to_numpy()
                columns += some["copies"].to_numpy() @ near
        counts = pd.DataFrame({"node": first["node"], "n": rows})
        return counts if p == q else pd.concat([counts, pd.DataFrame({"node": second["node"], "n": columns})])

    counted = met.groupBy("parts", "home", "p", "q", "width").applyInPandas(count, "node long, n long")
    return counted.groupBy("node").agg(F.sum("n").alias("n_links"))


def recall(labels: DataFrame, units: DataFrame) -> float:
    """Share of links whose ends share a label, from comparing up to ``AUDITED`` random vectors with all.

    Shares are averaged over the vectors that have links, once evenly and once by the inverse of
    their number of links, so that neither large nor small groups hide what the others lack. The
    lower average counts.
    """
    labelled = materialize(
        units.join(labels, F.col("id") == F.col("node"), "left").select("id", "unit", F.coalesce("label", "id").alias("label")), "audit"
    )
    sample = labelled.orderBy(F.xxhash64("id", F.lit("audit"))).limit(AUDITED).toPandas()
    by_width = {width: (some["id"].to_numpy(), some["label"].to_numpy(), np.stack(some["unit"])) for width, some in sample.groupby(sample["unit"].map(len))}

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for width, some in frame.groupby(frame["unit"].map(len)):
                if width in by_width:
                    ids, own, matrix = by_width[width]
                    # Rounding differs between products of matrices, so links right at the threshold don't count.
                    near = (matrix @ np.stack(some["unit"]).T >= THRESHOLD + 1e-9) & (ids[:, None] != some["id"].to_numpy())
                    joined = near & (own[:, None] == some["label"].to_numpy())
                    yield pd.DataFrame({"id": ids, "links": near.sum(axis=1), "joined": joined.sum(axis=1)})

    counts = labelled.mapInPandas(compare, "id long, links long, joined long").groupBy("id").agg(F.sum("links").alias("links"), F.sum("joined").alias("joined"))
    found = counts.where("links > 0").toPandas()
    if found.empty:
        return 1.0
    share = found["joined"] / found["links"]
    return float(min(share.mean(), np.average(share, weights=1 / found["links"])))


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of ``THRESHOLD`` or more.

    Returns ``id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    id that links lead to, itself included) and ``kept`` for every input row.

    Vectors that are null, empty or zero, or hold a null or a non-finite number, link with
    nothing; so do vectors of different length, and rows without an id (which are kept). Rows
    repeated with one id are one vector. An empty table gives an empty result.
    """
    key = F.struct(F.xxhash64("unit").alias("x"), F.xxhash64(F.lit("key"), "unit").alias("y"))
    members = materialize(unit_vectors(vectors, id_col, vector_col).dropDuplicates(["id"]).withColumn("key", key), "unit-vectors")
    units = materialize(distinct_vectors(members), "distinct-vectors")
    depth = max(0, int(np.ceil(np.log2(max(1, units.count()) / LEAF))))
    trees, edges = range(trees_needed(depth)), None
    while True:
        start = _leaf_neighbours(units, trees, depth)
        start = start if edges is None else start.unionByName(edges)
        edges, labels = _descend(materialize(start.groupBy("a", "b").agg(F.max("cosine").alias("cosine")), "neighbours"), units)
        if recall(labels, units) >= RECALL:
            break
        trees = range(trees.stop, 2 * trees.stop)
    groups = (
        units.select("key", F.col("id").alias("node"), "copies").join(count_links(labels, units), "node", "left").join(labels, "node", "left")
        .select("key", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("label", "node").alias("component_id"))
    )
    found = materialize(members.select("id", "key").join(groups, "key").select(F.col("id").alias("node"), "n_links", "component_id"), "vector-links")
    return (
        vectors.select(F.col(id_col).cast("long").alias("id")).join(found, F.col("id") == F.col("node"), "left")
        .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
    )


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links and the group of near duplicates of every embedding."""
    return linked_vectors(read_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")
