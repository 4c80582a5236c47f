"""k-means on whole numbers, with the components of the vectors dealt to shards.

A shard holds some columns of all vectors and the same columns of the centroids. In a
round, each of its tasks adds up squared differences over its columns only. These partial
distances are added by vector, which gives exact distances and the nearest centroid. The
clusters go back to the shards, and each shard moves its own slice of the centroids. So a
task's memory doesn't grow with the width of the vectors, and all sums are exact, whatever
the order in which tasks finish.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.llm.tables import read_table
from forgeline.llm.vectors import finite_vectors, squared_distances, whole_numbers
from forgeline.sources.scratch import materialize

# Components in a shard, vectors that a task handles at once, and such chunks in a partition.
SHARD, CHUNK, CHUNKS = 32, 4096, 32


def _chunks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut a task's vectors into chunks, and each chunk into one row per shard."""
    task, number = TaskContext.get().partitionId(), 0
    for frame in frames:
        for start in range(0, len(frame), CHUNK):
            some = frame.iloc[start : start + CHUNK]
            cells, number = whole_numbers(some["vector"]), number + 1
            slices = [cells[:, i : i + SHARD] for i in range(0, cells.shape[1], SHARD)]
            yield pd.DataFrame({
                "chunk": (task << 32) + number, "shard": range(len(slices)), "ids": some["id"].to_numpy().tobytes(),
                "cells": [s.astype(np.int32).tobytes() for s in slices],
            })


def _smallest_type(distances: np.ndarray) -> np.ndarray:
    return distances.astype(np.min_scalar_type(int(distances.max(initial=0))))


def _nearest(shards: RDD, slices: list[np.ndarray], partitions: int) -> RDD:
    """Per chunk: each vector's nearest centroid (the first of equally near ones) and its squared distance."""
    partial = shards.map(lambda part: (part[0][1], _smallest_type(squared_distances(part[1], slices[part[0][0]]))))
    summed = partial.reduceByKey(lambda a, b: _smallest_type(a.astype(np.int64) + b), partitions)
    return summed.mapValues(lambda d: (d.argmin(axis=1), d.min(axis=1).astype(np.int64)))


def _moved(shards: RDD, nearest: RDD, slices: list[np.ndarray], partitions: int) -> list[np.ndarray]:
    """Every shard's slice of the centroids after moving to the means of their vectors, rounded down."""
    clusters = len(slices[0])

    def totals(pair: tuple) -> tuple[np.ndarray, np.ndarray]:
        cells, cluster = pair
        members = (np.arange(clusters)[:, None] == cluster).astype(float)
        # Exact, as a chunk's totals stay far below 2^53.
        return (members @ cells).astype(np.int64), members.sum(axis=1).astype(np.int64)

    numbers = range(len(slices))
    to_shards = nearest.flatMap(lambda item: [((shard, item[0]), item[1][0]) for shard in numbers])
    sums = shards.join(to_shards, partitions).map(lambda item: (item[0][0], totals(item[1])))
    means = sums.reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1])).map(
        lambda item: (item[0], np.where(item[1][1][:, None] > 0, item[1][0] // np.maximum(item[1][1], 1)[:, None], slices[item[0]]))
    )
    return [slice_ for _, slice_ in sorted(means.collect(), key=lambda item: item[0])]


def cluster_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, width: int | None = None, clusters: int = 40, rounds: int = 5, seed: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to one of ``clusters`` centroids found in ``rounds`` rounds of k-means.

    Returns ``id``, ``cluster`` and ``distance`` (squared) per vector, and the centroids. All
    arithmetic is on components times 256, rounded down. Centroids start as the vectors whose
    SHA-256 of ``seed:id`` is smallest, in that order; one without vectors stays where it is.

    Vectors that are null, of another width or hold a null or a non-finite component are left out,
    as are rows without an id. Repeated rows count each time. With fewer vectors than ``clusters``
    there is a centroid per vector; an empty table gives an empty result and no centroids.
    """
    rows = finite_vectors(vectors, id_col, vector_col, width)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(digest, "vector").limit(clusters).toPandas()
    spark = vectors.sparkSession
    if first.empty:
        return spark.createDataFrame([], "id long, cluster int, distance long"), np.zeros((0, 0), np.int64)
    start = whole_numbers(first["vector"])
    slices = [start[:, i : i + SHARD] for i in range(0, start.shape[1], SHARD)]

    stored = materialize(rows.mapInPandas(_chunks, "chunk long, shard int, ids binary, cells binary"), "vector-shards")
    partitions = max(spark.sparkContext.defaultParallelism, -(-stored.count() // CHUNKS))
    widths = [s.shape[1] for s in slices]
    shards = stored.select("chunk", "shard", "cells").rdd.map(
        lambda r: ((r[1], r[0]), np.frombuffer(r[2], np.int32).reshape(-1, widths[r[1]]).astype(np.int64))
    ).partitionBy(partitions)
    for _ in range(rounds):
        slices = _moved(shards, _nearest(shards, slices, partitions), slices, partitions)

    ids = stored.where("shard = 0").select("chunk", "ids").rdd.map(lambda r: (r[0], np.frombuffer(r[1], np.int64)))
    found = ids.join(_nearest(shards, slices, partitions), partitions).map(
        lambda item: tuple(bytes(a.astype(np.int64).tobytes()) for a in (item[1][0], *item[1][1]))
    )

    def unpacked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for packed in frame.itertuples(index=False):
                id_, cluster, distance = (np.frombuffer(p, np.int64) for p in packed)
                yield pd.DataFrame({"id": id_, "cluster": cluster, "distance": distance})

    packed = spark.createDataFrame(found, "id binary, cluster binary, distance binary")
    return materialize(packed.mapInPandas(unpacked, "id long, cluster int, distance long"), "clusters"), np.hstack(slices)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 64-component embedding's cluster and squared distance, with the inertia of the cluster and of all.

    ``centroid_sha256`` identifies the final centroid: the digest of its whole-number components.
    """
    assigned, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", width=64)
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    # One row per centroid.
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = assigned.agg(F.sum("distance").alias("inertia"))
    about = inertia.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster").crossJoin(total)
    return assigned.withColumnRenamed("id", "vec_id").join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
