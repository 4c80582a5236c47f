"""Connected components of a link table, by local union-find and contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeline.sources.scratch import materialize

# Links that one task joins at a time.
LINKS_PER_TASK = 1_000_000


def _local_roots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over one task's links: every node with the smallest node it reaches."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for frame in frames:
        for a, b in zip(frame["a"].tolist(), frame["b"].tolist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    for i in range(0, len(nodes), 100_000):
        some = nodes[i : i + 100_000]
        yield pd.DataFrame({"node": some, "root": [root(x) for x in some]})


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (long columns ``a`` and ``b``) with its component.

    Returns ``node`` and ``label``; two nodes share a label exactly if a path of links
    joins them, and the label is the component's smallest node. Each task joins a
    million links in memory. A node that tasks gave different roots links those roots
    in the next, much smaller pass, until no such node is left. ``links`` is read twice,
    so pass a stored table.
    """
    passes = []
    while not passes or not links.isEmpty():
        tasks = -(-max(1, links.count()) // LINKS_PER_TASK)
        roots = links.repartition(tasks).mapInPandas(_local_roots, "node long, root long")
        merged = materialize(
            roots.groupBy("node").agg(F.min("root").alias("label"), F.collect_set("root").alias("roots"))
            .select("node", "label", F.when(F.size("roots") > 1, F.col("roots")).alias("roots")), "roots",
        )
        passes.append(merged.select("node", "label"))
        links = merged.select(F.col("label").alias("a"), F.explode("roots").alias("b")).where("a <> b")
    labels = passes.pop()
    while passes:
        onward = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = passes.pop().join(onward, "label", "left").select("node", F.coalesce("next", "label").alias("label"))
    return labels
