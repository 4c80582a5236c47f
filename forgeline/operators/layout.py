"""Row layout helpers: spreading CPU-heavy work and filtering computed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores unless its rows already lie in enough partitions.

    Raw text parsing costs far more CPU than reading. A Parquet file is cut into partitions by
    size, but each of its row groups goes to one of them whole and the others stay empty. So
    rows are counted, which reads no column. Well spread input is returned unchanged (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    counts = df.groupBy(F.spark_partition_id().alias("part")).count()
    largest, rows = counts.agg(F.max("count"), F.sum("count")).first()
    return df.repartition(cores) if rows and largest * cores > 2 * rows + cores else df


def keep_rows(df: DataFrame, keep: Column) -> DataFrame:
    """Rows of ``df`` where ``keep`` is true, computing ``df``'s columns once.

    A plain filter on computed columns is moved below the projection that
    computes them, so every expression runs twice: once to decide, once to
    output. Expanding each row into zero or one copies of itself keeps the
    decision above the projection; rows with a null ``keep`` are dropped.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.when(keep, F.array(row)).otherwise(F.array())))
