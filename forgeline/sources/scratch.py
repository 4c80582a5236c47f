"""Materialising intermediate results in the shared scratch folder.

A stage that several later steps read (or that must not be recomputed
differently after an executor loss, such as a sorted layout that ids are
derived from) is written once as Parquet below ``spark.checkpoint.dir`` and
read back. Unlike an RDD checkpoint this computes the stage once, and later
readers get column pruning and filter pushdown on the written copy.

Jobs whose results no longer depend on their intermediate stages (a load
returns rows read from the warehouse) run inside ``scratch_scope`` so that
the folders they made are removed when they finish; a long-running stream
would otherwise accumulate one set per micro-batch.
"""

from __future__ import annotations

import contextlib
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from forgeline.session import new_run_dir

# The folders made in the innermost scope. Each thread has its own, as a stream's batches run beside other jobs.
_MADE: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextlib.contextmanager
def _shuffles_removed(spark: SparkSession):
    """Let Spark delete the shuffle files of each write when it ends, as nothing reads them after the result is stored."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def store(df: DataFrame, label: str, *partition_columns: str) -> str:
    """Write ``df`` to a fresh folder in the shared scratch area; return its path."""
    path = new_run_dir(df.sparkSession, label)
    with _shuffles_removed(df.sparkSession):
        df.write.partitionBy(*partition_columns).parquet(path)
    made = _MADE.get()
    if made is not None:
        made.append(path)
    return path


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` to a fresh folder in the shared scratch area and read it back."""
    return df.sparkSession.read.schema(df.schema).parquet(store(df, label))


@contextlib.contextmanager
def scratch_scope(spark: SparkSession):
    """Remove the folders ``materialize`` creates inside the block when it ends."""
    made: list[str] = []
    outer = _MADE.set(made)
    try:
        yield made
    finally:
        _MADE.reset(outer)
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            jpath = jvm.org.apache.hadoop.fs.Path(path)
            jpath.getFileSystem(conf).delete(jpath, True)
