"""Continuous loading of landing files with Structured Streaming.

The stream reads the landing folder file by file (a file's rows always
arrive in the same micro-batch, so a bad file can be refused whole). Each
micro-batch is handed to ``load_group``, which publishes its dimension rows,
facts, quarantined rows, daily totals and load-log entries as one warehouse
version, together with the micro-batch's number. So a micro-batch that is
replayed after a failure writes nothing twice; the stream's checkpoint keeps
the source offsets. Rows that arrive after their file was loaded are quarantined
(``forgeline.streaming.pieces`` loads batches that come in several pieces). Late rows are loaded like any other: there is no
watermark, and daily totals are merged into the day each row belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgeline.operators.joins import bounded_broadcast
from forgeline.plans.incremental import DAILY_TOTALS, DAILY_TOTALS_SCHEMA, appended_facts, load_group, pending_files
from forgeline.schemas import FACT_SCHEMA, LOAD_LOG_SCHEMA, QUARANTINE_SCHEMA, RAW_SCHEMA
from forgeline.session import prepare_session
from forgeline.sources.raw import bind_by_header, positional_cells
from forgeline.sources.scratch import materialize, scratch_scope
from forgeline.sources.warehouse import LOAD_LOG, QUARANTINE, Warehouse


def landing_stream(
    spark: SparkSession, landing_path: str, file_format: str = "parquet", files_per_trigger: int = 8
) -> DataFrame:
    """Raw landing rows as a stream, oldest files first.

    Parquet landing files carry ``batch_file`` and ``received_at``. Gateway
    CSV files carry only the nine data columns, in any order; their records are
    bound to columns in each micro-batch, which holds whole files.
    """
    # By default the file source drops files over a week older than the newest one; a late file must still load.
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_trigger).option("latestFirst", False).option("maxFileAge", "36500d")
    )
    if file_format == "csv":
        return positional_cells(reader, landing_path)
    return reader.schema(RAW_SCHEMA).parquet(landing_path)


def _late_pieces(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Rows of landing files that were loaded before, ready for the quarantine."""
    logged = bounded_broadcast(warehouse.read(LOAD_LOG, LOAD_LOG_SCHEMA).select("batch_file"))
    late = raw.join(logged, "batch_file", "left_semi").withColumn("reason", F.lit("batch_already_loaded"))
    return late.select(*QUARANTINE_SCHEMA.names)


def _load_micro_batch(warehouse_root: str, stream: str = "landing"):
    def load(batch: DataFrame, batch_id: int) -> None:
        wh = Warehouse(batch.sparkSession, warehouse_root)
        if is_replay(wh, stream, batch_id):
            return
        with scratch_scope(batch.sparkSession):
            if "cells" in batch.columns:
                batch = bind_by_header(batch)
            files = materialize(pending_files(wh, batch), "pending-files")
            late = materialize(_late_pieces(wh, batch), "late-pieces")
            appends = {} if late.isEmpty() else {QUARANTINE: [wh.write_segment(QUARANTINE, late)]}
            if files.isEmpty():
                wh.commit(appends=appends, counters={stream: batch_id})
            else:
                load_group(wh, batch, files, appends=appends, counters={stream: batch_id})

    return load


def is_replay(warehouse: Warehouse, stream: str, batch_id: int) -> bool:
    """Whether ``warehouse`` already holds this micro-batch of ``stream``."""
    return batch_id <= warehouse.manifest()["counters"].get(stream, -1)


def start_fact_ingest(
    spark: SparkSession,
    landing_path: str,
    warehouse_root: str,
    checkpoint_path: str,
    file_format: str = "parquet",
    files_per_trigger: int = 8,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading landing files into the warehouse at ``warehouse_root``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps watching the folder.
    """
    prepare_session(spark)
    stream = landing_stream(spark, landing_path, file_format, files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(_load_micro_batch(warehouse_root, checkpoint_path))
        .option("checkpointLocation", checkpoint_path)
        .queryName(f"fact-ingest-{abs(hash(warehouse_root)) % 10_000_000}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_facts(spark: SparkSession, warehouse_root: str, above: int) -> DataFrame:
    """Facts the stream appended (ids above the stored maximum it started from)."""
    return appended_facts(Warehouse(spark, warehouse_root), above).select(*[f.name for f in FACT_SCHEMA.fields])


def daily_totals(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Daily units, defects and downtime of the streamed facts, as kept current."""
    wh = Warehouse(spark, warehouse_root)
    schema = spark.createDataFrame([], DAILY_TOTALS_SCHEMA).schema
    return wh.read(DAILY_TOTALS, schema)


def quarantined_rows(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Raw rows the stream refused, with their reasons."""
    return Warehouse(spark, warehouse_root).read(QUARANTINE, QUARANTINE_SCHEMA)
