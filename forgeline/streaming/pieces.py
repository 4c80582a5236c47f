"""Loading batches whose rows arrive in several pieces.

Announcements say how many rows each batch has. Rows of a batch wait in the warehouse until all
have arrived; then the batch is loaded or refused as a whole. What a micro-batch changes, the rows
still waiting included, is published as one warehouse version with the micro-batch's number. So a
stop loses nothing, and a micro-batch that is replayed changes nothing. A batch that never becomes
complete stays in ``batch_states`` under its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from forgeline.operators.joins import bounded_broadcast
from forgeline.plans.incremental import load_group, pending_files
from forgeline.plans.load import REQUIRED_TABLES
from forgeline.schemas import LOAD_LOG_SCHEMA, RAW_SCHEMA
from forgeline.session import prepare_session
from forgeline.sources.raw import bind_by_header
from forgeline.sources.scratch import materialize, scratch_scope
from forgeline.sources.warehouse import LOAD_LOG, Warehouse
from forgeline.streaming.ingest import is_replay, landing_stream

# Rows of incomplete batches, and how many rows of each batch every micro-batch brought.
WAITING = "waiting_rows"
ARRIVALS = "arrivals"

ARRIVAL_SCHEMA = T.StructType([T.StructField("batch_file", T.StringType()), T.StructField("arrived_rows", T.LongType())])


def _arrived(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("batch_file").agg(F.sum("arrived_rows").alias("arrived_rows"))


def _announced(spark: SparkSession, announcements_path: str) -> DataFrame:
    """``batch_file`` and ``announced_rows``; of several announcements of a batch the largest counts."""
    return spark.read.parquet(announcements_path).groupBy("batch_file").agg(F.max("announced_rows").alias("announced_rows"))


def _take_piece(warehouse_root: str, announcements_path: str, stream: str):
    def take(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        wh = Warehouse(spark, warehouse_root)
        if is_replay(wh, stream, batch_id):
            return
        with scratch_scope(spark):
            piece = materialize((bind_by_header(batch) if "cells" in batch.columns else batch).select(*RAW_SCHEMA.names), "piece")
            counts = materialize(piece.groupBy("batch_file").agg(F.count("*").alias("arrived_rows")), "arrivals")
            waiting = wh.read(WAITING, RAW_SCHEMA).unionByName(piece)
            arrived = _arrived(wh.read(ARRIVALS, ARRIVAL_SCHEMA).unionByName(counts))
            complete = (
                arrived.join(_announced(spark, announcements_path), "batch_file").where("arrived_rows >= announced_rows")
                .join(wh.read(LOAD_LOG, LOAD_LOG_SCHEMA), "batch_file", "left_anti").select("batch_file")
            )
            ready = bounded_broadcast(materialize(complete, "complete-batches"))
            changes = {
                "appends": {ARRIVALS: [wh.write_segment(ARRIVALS, counts)]},
                "replaces": {WAITING: [wh.write_segment(WAITING, waiting.join(ready, "batch_file", "left_anti").select(*RAW_SCHEMA.names))]},
                "counters": {stream: batch_id},
            }
            rows = materialize(waiting.join(ready, "batch_file", "left_semi").select(*RAW_SCHEMA.names), "complete-rows")
            if rows.isEmpty():
                wh.commit(**changes)
            else:
                load_group(wh, rows, materialize(pending_files(wh, rows), "pending-files"), **changes)

    return take


def start_piecewise_ingest(
    spark: SparkSession,
    landing_path: str,
    announcements_path: str,
    warehouse_root: str,
    checkpoint_path: str,
    file_format: str = "parquet",
    files_per_trigger: int = 8,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading batches that may be spread over several landing files and micro-batches.

    ``announcements_path`` holds a Parquet table of ``batch_file`` and ``announced_rows``, read anew in
    every micro-batch; a batch waits until it is announced. Rows beyond the number announced load with
    their batch if they arrive by then, else they keep waiting. The checkpoint belongs to the warehouse:
    another one would count all rows again, so it is refused.
    """
    prepare_session(spark)
    warehouse = Warehouse(spark, warehouse_root)
    warehouse.require_tables(REQUIRED_TABLES)
    if warehouse.exists(ARRIVALS) and checkpoint_path not in warehouse.manifest()["counters"]:
        raise ValueError(f"The warehouse at {warehouse_root} was filled from another checkpoint than {checkpoint_path}")
    writer = (
        landing_stream(spark, landing_path, file_format, files_per_trigger)
        .writeStream.foreachBatch(_take_piece(warehouse_root, announcements_path, checkpoint_path))
        .option("checkpointLocation", checkpoint_path)
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def batch_states(warehouse: Warehouse, announcements_path: str) -> DataFrame:
    """Each batch announced or arrived: its rows announced and arrived, ``status`` and facts written.

    ``status`` is ``loaded``, ``refused`` or, with rows still missing or no announcement, ``incomplete``.
    """
    log = warehouse.read(LOAD_LOG, LOAD_LOG_SCHEMA).select("batch_file", "accepted", "facts")
    status = F.when(F.col("accepted"), "loaded").when(~F.col("accepted"), "refused").otherwise("incomplete")
    return (
        _announced(warehouse.spark, announcements_path)
        .join(_arrived(warehouse.read(ARRIVALS, ARRIVAL_SCHEMA)), "batch_file", "full")
        .join(log, "batch_file", "left")
        .select("batch_file", "announced_rows", F.coalesce("arrived_rows", F.lit(0)).alias("arrived_rows"), status.alias("status"),
                F.coalesce("facts", F.lit(0)).alias("fact_rows"))
    )
