"""Exact deduplication of texts that holds when one text fills much of the corpus.

Copies are combined in three steps, each of which shrinks its input before it is
shuffled: every task first merges the copies it holds, then copies of one digest
and salt are merged, and last the winners of the salts. Digests only decide which
rows meet; each merge groups by the full text as well, so two texts that share a
digest stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.llm.tables import read_table, salt_of
from forgeline.sources.scratch import materialize

SALTS = 256


def _full_text(column: Column) -> Column:
    return F.coalesce(column.cast("string"), F.lit(""))


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 carry: list[str] | None = None, salts: int = SALTS) -> DataFrame:
    """Group the rows of ``docs`` whose texts are equal without any change.

    Returns one row per input row: ``row`` (a struct of the columns in ``carry``, all
    by default), ``digest`` (SHA-256 of the text), ``keep_id`` (the largest id of its
    group), ``group_size`` and ``kept``, which is true for exactly one row of a group.

    A null text counts as the empty text. A null id is smaller than any other. Rows
    repeated with the same id and text are copies of each other, and one of them is
    kept. An empty table gives an empty result. Other columns may have any names.
    """
    carry = docs.columns if carry is None else carry
    carried = text_col in carry
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in carry]).alias("row"),
        docs[f"`{id_col}`"].alias("id"),
        *([] if carried else [_full_text(docs[f"`{text_col}`"]).alias("copy_text")]),
        F.unhex(F.sha2(_full_text(docs[f"`{text_col}`"]), 256)).alias("digest"),
        salt_of(_full_text(docs[f"`{id_col}`"]), salts).alias("salt"),
    )
    text = _full_text(F.col("row").getField(text_col)) if carried else F.col("copy_text")

    counts = rows.groupBy("digest", "salt").agg(F.count("*").alias("n"))
    repeated = (
        counts.groupBy("digest").agg(F.sum("n").alias("n"), F.collect_list("salt").alias("salts"))
        .where("n > 1").select("digest", F.explode("salts").alias("salt"), F.lit(True).alias("repeated"))
    )
    # Written once: three later steps read it, and its row keys must not change when a task is retried.
    stored = materialize(
        rows.join(repeated, ["digest", "salt"], "left").select(
            "row", "id", "digest", "salt", F.coalesce("repeated", F.lit(False)).alias("repeated"),
            *([] if carried else [F.when(F.col("repeated"), F.col("copy_text")).alias("copy_text")]),
            F.monotonically_increasing_id().alias("row_key"),
        ), "text-copies",
    )
    copies = stored.where("repeated").withColumn("copy_text", text)
    by_salt = copies.groupBy("digest", "salt", "copy_text").agg(
        F.max(F.struct("id", "row_key")).alias("winner"), F.count("*").alias("n")
    )
    groups = by_salt.groupBy("digest", "copy_text").agg(
        F.max("winner").alias("winner"), F.sum("n").alias("group_size"), F.collect_list("salt").alias("salts")
    )
    decided = copies.join(
        groups.select("digest", "copy_text", "winner", "group_size", F.explode("salts").alias("salt")),
        ["digest", "salt", "copy_text"],
    ).select("row", "digest", F.col("winner.id").alias("keep_id"), "group_size",
             (F.col("row_key") == F.col("winner.row_key")).alias("kept"))
    single = stored.where("NOT repeated").select(
        "row", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    return single.unionByName(decided)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, that with the largest id; all columns stay."""
    return group_copies(docs, id_col, text_col).where("kept").select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each document's text, and how many documents share it."""
    return group_copies(read_table(spark, data_dir, "documents"), carry=["doc_id"]).select(
        "row.doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
