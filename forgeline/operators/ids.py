"""Serial ids in a global order, without a single-task window.

A window ``row_number()`` without a partition runs in one task, and
``monotonically_increasing_id`` alone depends on partitioning. Instead the
rows are range-partitioned and sorted by the full order (Spark samples the
key to balance ranges, so a hot day or batch is split across tasks), the
sorted rows are checkpointed so that retried tasks see the same layout,
and each row's id is its partition's offset (a running sum over the
per-partition counts, one row per partition) plus its rank inside it.

Rows equal in every ordering column (re-sent copies of one record) would
all fall into one range. With ``split_ties`` the sort ends with a tie-break
on each row's position in its input, so such a run is spread over several
ranges too. Positions are only stable when ``df`` is read from stored files
through narrow steps (no shuffle), so a retried task sees the same values;
callers whose order is already unique leave it off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgeline.sources.scratch import materialize

ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def sort_into_ranges(df: DataFrame, order: list[Column], split_ties: bool = False) -> DataFrame:
    """``df`` range-partitioned and sorted by ``order``, with each row's
    partition (``__part``) and position tag (``__mono``) attached."""
    if split_ties:
        df = df.withColumn("__tie", F.monotonically_increasing_id())
        order = [*order, F.col("__tie").asc()]
    return (
        df.orderBy(*order)
        .drop("__tie")
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__mono", F.monotonically_increasing_id())
    )


def assign_serial_ids(
    df: DataFrame, order: list[Column], id_col: str, start_after: int | Column = 0, split_ties: bool = False
) -> DataFrame:
    """Add ``id_col`` = start_after + 1, 2, ... following ``order``.

    Rows equal in every ordering column take consecutive ids in any order.
    """
    sorted_rows = materialize(sort_into_ranges(df, order, split_ties), "serial-ids")
    counts = sorted_rows.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: the running sum is over the partition list only.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    start = start_after if isinstance(start_after, Column) else F.lit(int(start_after))
    rank = F.col("__mono") - F.shiftleft(F.col("__part").cast("bigint"), ROW_BITS)
    return (
        sorted_rows.join(F.broadcast(offsets), "__part", "inner")
        .withColumn(id_col, (start + F.col("__offset") + rank + F.lit(1)).cast("bigint"))
        .drop("__part", "__mono", "__offset")
    )
