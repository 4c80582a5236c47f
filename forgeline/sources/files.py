"""Writing single-file exports through the Hadoop file system API.

Spark writes a folder of part files; a report meant for people is one file.
The report is written to a fresh folder next to the target, then its single
part file is renamed onto the target path, replacing any earlier report.
Works on any Hadoop-compatible store (HDFS, object stores, local disks).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath, jvm


def write_single_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` (already small and ordered) as one headered CSV at ``path``.

    Any earlier file at ``path`` is replaced. Returns ``path``.
    """
    spark = df.sparkSession
    staging = f"{path}.{uuid.uuid4().hex}.staging"
    df.coalesce(1).write.mode("overwrite").option("header", True).option("quoteAll", False).csv(staging)
    fs, target, jvm = _fs_and_path(spark, path)
    staged = [s.getPath() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staging))
              if s.getPath().getName().startswith("part-")]
    if len(staged) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(staged)}")
    if fs.exists(target):
        fs.delete(target, False)
    parent = target.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(staged[0], target):
        raise RuntimeError(f"could not move report to {path}")
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
    return path
