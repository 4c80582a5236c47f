"""A distributed isolation forest (Liu, Ting and Zhou, ICDM 2008).

Fitting: every tree puts all rows in a random order of its own, a hash of the seed,
the tree and the row's key, and takes the first ``sample_size``. The same rule holds
at every table size, and a row can be in several trees. Tasks pass on only rows that
come early in some tree's order, so the samples stay small whatever the table's size.
The trees grow in parallel, one ``applyInPandas`` group each. All random draws come
from (seed, tree), so the forest does not depend on partitioning.

Scoring: the fitted forest (at most trees x (2 x sample_size - 1) nodes) is
broadcast and every row is scored once through Arrow batches by walking all
rows of a batch down one tree after another in NumPy, one level at a time. Only the features
go to Python.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EULER_GAMMA = 0.5772156649015329
DEFAULT_TREES = 200
DEFAULT_SAMPLE = 256

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
    ]
)


def average_path_length(m):
    """c(m): mean path length of an unsuccessful search in a binary search tree of m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[m == 2] = 1.0
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    return out


def grow_tree(points: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one isolation tree; returns (node_id, depth, feature, threshold, left, right, size)."""
    nodes: list[list] = []
    stack = [(np.arange(len(points)), 0, 0)]
    nodes.append(None)
    while stack:
        idx, depth, node_id = stack.pop()
        x = points[idx]
        size = len(idx)
        if size <= 1 or depth >= max_depth:
            nodes[node_id] = [node_id, depth, -1, 0.0, -1, -1, size]
            continue
        lo, hi = x.min(axis=0), x.max(axis=0)
        varying = np.flatnonzero(hi > lo)
        if varying.size == 0:
            nodes[node_id] = [node_id, depth, -1, 0.0, -1, -1, size]
            continue
        feature = int(varying[rng.integers(varying.size)])
        threshold = float(rng.uniform(lo[feature], hi[feature]))
        if threshold <= lo[feature]:
            threshold = float(np.nextafter(lo[feature], hi[feature]))
        go_left = x[:, feature] < threshold
        left_id, right_id = len(nodes), len(nodes) + 1
        nodes.extend([None, None])
        nodes[node_id] = [node_id, depth, feature, threshold, left_id, right_id, size]
        stack.append((idx[~go_left], depth + 1, right_id))
        stack.append((idx[go_left], depth + 1, left_id))
    return [tuple(n) for n in nodes]


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit number for each of ``x`` (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _early_rows(seed: int, trees: int, share: float, key: str, feature_cols: list[str]):
    """Rows among the first ``share`` of all in a tree's order, with their place in it (``draw``)."""
    limit = np.uint64(int(min(share, 1.0) * (2**63 - 1)))

    def draw(frames):
        salts = _mixed(np.arange(1, trees + 1, dtype=np.uint64) + _mixed(np.array([seed], dtype=np.uint64)))
        for pdf in frames:
            order = _mixed(pdf[key].to_numpy(np.int64).astype(np.uint64)[:, None] ^ salts) >> np.uint64(1)
            row, tree = np.nonzero(order <= limit)
            drawn = pdf.iloc[row].reset_index(drop=True)
            yield drawn.assign(tree_id=tree.astype(np.int32), draw=order[row, tree].astype(np.int64))[["tree_id", "draw", key, *feature_cols]]

    return draw


def _grow_group(seed: int, sample_size: int, key: str, feature_cols: list[str]):
    max_depth = int(math.ceil(math.log2(sample_size))) if sample_size > 1 else 0

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree_id"].iloc[0])
        rng = np.random.default_rng(np.random.SeedSequence([seed, tree]))
        sample = pdf.sort_values(["draw", key, *feature_cols]).head(sample_size)
        rows = grow_tree(sample[feature_cols].to_numpy(dtype=float), rng, max_depth)
        out = pd.DataFrame(rows, columns=["node_id", "depth", "feature", "threshold", "left", "right", "size"])
        out.insert(0, "tree_id", tree)
        return out.astype({"tree_id": "int32", "node_id": "int32", "depth": "int32", "feature": "int32",
                           "left": "int32", "right": "int32", "size": "int32"})

    return grow


@dataclass
class IsolationForest:
    """A fitted forest as flat NumPy arrays, indexed [tree, node]."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    depth: np.ndarray
    size: np.ndarray
    sample_size: int

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, sample_size: int) -> "IsolationForest":
        trees = int(nodes["tree_id"].max()) + 1 if len(nodes) else 0
        width = int(nodes["node_id"].max()) + 1 if len(nodes) else 1
        shape = (trees, width)
        feature = np.full(shape, -1, dtype=np.int32)
        threshold = np.zeros(shape)
        left = np.full(shape, -1, dtype=np.int32)
        right = np.full(shape, -1, dtype=np.int32)
        depth = np.zeros(shape, dtype=np.int32)
        size = np.zeros(shape, dtype=np.int32)
        t, n = nodes["tree_id"].to_numpy(), nodes["node_id"].to_numpy()
        feature[t, n] = nodes["feature"].to_numpy()
        threshold[t, n] = nodes["threshold"].to_numpy()
        left[t, n] = nodes["left"].to_numpy()
        right[t, n] = nodes["right"].to_numpy()
        depth[t, n] = nodes["depth"].to_numpy()
        size[t, n] = nodes["size"].to_numpy()
        return cls(feature, threshold, left, right, depth, size, sample_size)

    def nodes(self) -> list[tuple]:
        """The rows of the node table that the forest was built from."""
        tree, node = np.nonzero(self.size)
        columns = (self.depth, self.feature, self.threshold, self.left, self.right, self.size)
        return list(zip(tree.tolist(), node.tolist(), *[c[tree, node].tolist() for c in columns]))

    def scores(self, x: np.ndarray, chunk: int = 10_000) -> np.ndarray:
        """Isolation score 2^(-mean path length / c(sample size)) of each row of ``x``.

        Rows go in chunks so the working arrays stay in cache.
        """
        rows = x.shape[0]
        norm = float(average_path_length(np.array([self.sample_size]))[0])
        if rows == 0 or self.feature.shape[0] == 0:
            return np.zeros(rows)
        if norm <= 0:
            return np.full(rows, 0.5)
        cells = np.asarray(x, dtype=float)
        mean_path = np.concatenate([self._mean_path(cells[i : i + chunk]) for i in range(0, rows, chunk)])
        return np.power(2.0, -mean_path / norm)

    def _complete(self):
        """Every tree as a complete binary one: the features and thresholds of each level, then path lengths.

        The children of a level's node i are nodes 2i and 2i + 1 of the next level. Below a leaf, all
        nodes stand for that leaf, so any comparison leads to its path length.
        """
        if not hasattr(self, "_complete_cache"):
            tree = np.arange(self.feature.shape[0])[:, None]
            node = np.zeros_like(tree)
            levels = []
            for _ in range(int(self.depth.max())):
                feature = self.feature[tree, node]
                inner = feature >= 0
                levels.append((np.where(inner, feature, 0).astype(np.intp), self.threshold[tree, node]))
                children = [np.where(inner, child[tree, node], node) for child in (self.left, self.right)]
                node = np.stack(children, axis=2).reshape(len(tree), -1)
            self._complete_cache = levels, (self.depth + average_path_length(self.size))[tree, node]
        return self._complete_cache

    def _mean_path(self, x: np.ndarray) -> np.ndarray:
        levels, path_len = self._complete()
        rows = len(x)
        cells = x.ravel(order="F")
        row = np.arange(rows)
        # Added tree by tree, so that a row's score doesn't depend on the rows beside it.
        total = np.zeros(rows)
        for tree, lengths in enumerate(path_len):
            node = np.zeros(rows, dtype=np.intp)
            for feature, threshold in levels:
                cell = (feature[tree] * rows).take(node)
                cell += row
                go_right = ~(cells.take(cell) < threshold[tree].take(node))
                node += node
                node += go_right
            total += lengths.take(node)
        return total / len(path_len)


def fit_isolation_forest(
    features: DataFrame,
    key: str,
    feature_cols: list[str],
    trees: int = DEFAULT_TREES,
    sample_size: int = DEFAULT_SAMPLE,
    seed: int = 42,
) -> tuple[DataFrame, int]:
    """Grow ``trees`` isolation trees; returns (node table, sample size used).

    The node table has at most trees x (2 x sample size - 1) rows.
    """
    spark = features.sparkSession
    n = features.count()
    psi = int(min(sample_size, n))
    if psi < 1:
        return spark.createDataFrame([], NODE_SCHEMA), 0
    # About psi rows of a tree's order come this early; ten standard deviations more make sure of psi.
    share = (psi + 10 * math.sqrt(psi) + 10) / n
    types = ", ".join(["tree_id int", "draw long", f"`{key}` long", *[f"`{c}` double" for c in feature_cols]])
    samples = features.select(F.col(key).cast("long").alias(key), *feature_cols).mapInPandas(
        _early_rows(seed, trees, share, key, feature_cols), types
    )
    # The samples are small, so adaptive execution would merge them into one
    # task; an explicit partition count keeps the trees growing in parallel.
    parallel = max(1, min(trees, spark.sparkContext.defaultParallelism))
    nodes = (
        samples.repartition(parallel, "tree_id")
        .groupBy("tree_id")
        .applyInPandas(_grow_group(seed, psi, key, feature_cols), NODE_SCHEMA)
    )
    return nodes, psi


def collect_forest(nodes: DataFrame, sample_size: int) -> IsolationForest:
    """Bring the fitted forest (a bounded node table) to the driver as arrays."""
    pdf = nodes.toPandas()
    return IsolationForest.from_nodes(pdf, sample_size)


def score_rows(
    rows: DataFrame, forest: IsolationForest, feature_cols: list[str], score_col: str = "iforest_raw"
) -> DataFrame:
    """Append the isolation score of every row, computed in Arrow batches."""
    from forgeline.operators.layout import spread_for_cpu

    shared = rows.sparkSession.sparkContext.broadcast(forest)

    @F.pandas_udf("double")
    def score(*features: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(np.column_stack([f.to_numpy(dtype=float) for f in features])))

    return spread_for_cpu(rows).withColumn(score_col, score(*feature_cols))


# Worker code travels by value, so executors need not install this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
