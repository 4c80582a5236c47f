"""Reading corpus tables, and joins that survive hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of anything but the ASCII white space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns every text operator reads, as ``id`` and ``text``; other columns stay behind."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))


def salt_of(column: Column, salts: int) -> Column:
    """A salt from 0 to ``salts - 1`` that depends on the value alone, so that retried tasks agree."""
    return F.pmod(F.xxhash64(column, F.lit("salt")), F.lit(salts)).cast("int")
