import os
import re

from pyspark.sql import functions as F

from forgeline.operators.cleaning import parse_raw, with_cleaning_reason
from forgeline.operators.layout import spread_for_cpu
from forgeline.schemas import RAW_COLUMNS


def rows_per_partition(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_a_single_row_group_is_spread(spark, scratch_dir):
    path = os.path.join(scratch_dir, "rows")
    spark.range(40_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text")).coalesce(1).write.parquet(path)
    rows = spark.read.parquet(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        # The file is cut into many partitions, but one of them gets all rows.
        assert rows.rdd.getNumPartitions() >= 4 and rows_per_partition(rows) == [40_000]
        assert max(rows_per_partition(spread_for_cpu(spark.read.parquet(path)))) <= 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert spread_for_cpu(spark.range(1000, numPartitions=8)).rdd.getNumPartitions() == 8


def test_generated_code_of_the_parse_is_small_enough_to_be_compiled(spark, capfd):
    raw = spark.range(10).select(*[F.col("id").cast("string").alias(c) for c in RAW_COLUMNS])
    with_cleaning_reason(parse_raw(raw, keep_raw_text=True)).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capfd.readouterr().out)]
    # The JVM only interprets methods of more than 8,000 bytes.
    assert sizes and max(sizes) <= 8000
