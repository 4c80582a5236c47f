"""Loading landing files one batch after another, exactly once.

Each landing file is one batch. Files are taken in order of their earliest
``received_at``, then name, and loaded in groups: every group is planned
like ``run_batch_load`` (files that break a constraint are refused whole),
its facts take ids in file order after the current maximum, and the group's
dimension rows, facts, quarantined rows, daily totals and load-log entries
are published together as one warehouse version. A stop at any point leaves
either the whole group or none of it; a restart skips the logged files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.operators import validation
from forgeline.operators.ids import assign_serial_ids
from forgeline.operators.joins import bounded_broadcast
from forgeline.operators.load import plan_batch_load
from forgeline.plans.load import REQUIRED_TABLES, LoadRejected, fresh_warehouse
from forgeline.schemas import FACT_SCHEMA, LOAD_LOG_SCHEMA
from forgeline.sources.raw import require_columns
from forgeline.sources.scratch import materialize, scratch_scope, store
from forgeline.sources.stored import landing_rows
from forgeline.sources.warehouse import LOAD_LOG, QUARANTINE, Warehouse

DAILY_TOTALS = "daily_totals"

# Rows that a load takes, in whole files: every load costs some seconds, however few rows it has.
ROWS_PER_LOAD = 5_000_000

DAILY_TOTALS_SCHEMA = "date_id int, units bigint, defects bigint, total_downtime decimal(20,2)"


def pending_files(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Landing files not yet in the load log, with their load sequence.

    One row per file (a grouped aggregate of the raw rows) with its number of
    rows, ordered by earliest received_at then name; sequence numbers continue the log's.
    """
    files = raw.groupBy("batch_file").agg(F.min("received_at").alias("first_received_at"), F.count("*").alias("rows"))
    if warehouse.exists(LOAD_LOG):
        log = warehouse.read(LOAD_LOG, LOAD_LOG_SCHEMA)
        files = files.join(log.select("batch_file"), "batch_file", "left_anti")
        last = log.agg(F.max("sequence")).first()[0] or 0
    else:
        last = 0
    order = [F.col("first_received_at").asc_nulls_last(), F.col("batch_file").asc()]
    return assign_serial_ids(files, order, "sequence", int(last))


def _merge_daily_totals(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Daily units, defects and downtime after adding ``facts`` (one row per day)."""
    delta = facts.groupBy("date_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(F.col("defect_flag")).alias("defects"),
        F.sum("downtime_minutes").alias("total_downtime"),
    )
    spark = warehouse.spark
    current = warehouse.read(DAILY_TOTALS, spark.createDataFrame([], DAILY_TOTALS_SCHEMA).schema) if warehouse.exists(
        DAILY_TOTALS
    ) else spark.createDataFrame([], DAILY_TOTALS_SCHEMA)
    return (
        current.unionByName(delta.select("date_id", "units", "defects", "total_downtime"))
        .groupBy("date_id")
        .agg(
            F.sum("units").cast("bigint").alias("units"),
            F.sum("defects").cast("bigint").alias("defects"),
            F.sum("total_downtime").cast("decimal(20,2)").alias("total_downtime"),
        )
    )


def load_group(
    warehouse: Warehouse,
    raw: DataFrame,
    files: DataFrame,
    keep_daily_totals: bool = True,
    appends: dict[str, list[str]] | None = None,
    replaces: dict[str, list[str]] | None = None,
    counters: dict[str, int] | None = None,
) -> int:
    """Load the landing files listed in ``files`` (batch_file, sequence) as one
    atomic warehouse version. Returns the number of facts appended.

    ``appends``, ``replaces`` and ``counters`` are published with the load.
    """
    chosen = bounded_broadcast(files.select("batch_file", F.col("sequence").alias("__batch_rank")))
    rows = raw.join(chosen.select("batch_file"), "batch_file", "left_semi")
    plan = plan_batch_load(rows, warehouse.stored(), batch_ranks=chosen)
    # Nobody sees the segment before the commit.
    fact_path = warehouse.write_segment("fact_production", plan.facts)
    facts = warehouse.spark.read.schema(FACT_SCHEMA).parquet(fact_path)
    failing = validation.failing_checks(validation.fact_null_range_check(facts))
    if failing:
        raise LoadRejected(f"fact checks failed: {failing}")
    load_id = uuid.uuid4().hex
    appends = {table: list(paths) for table, paths in (appends or {}).items()}
    replaces = dict(replaces or {})
    if not plan.new_dates.isEmpty():
        appends["dim_date"] = [warehouse.write_segment("dim_date", plan.new_dates)]
    if not plan.new_machines.isEmpty():
        appends["dim_machine"] = [warehouse.write_segment("dim_machine", plan.new_machines)]
    if not plan.new_operators.isEmpty():
        appends["dim_operator"] = [warehouse.write_segment("dim_operator", plan.new_operators)]
    fact_count = facts.count()
    if fact_count:
        appends["fact_production"] = [fact_path]
        if keep_daily_totals:
            replaces[DAILY_TOTALS] = [warehouse.write_segment(DAILY_TOTALS, _merge_daily_totals(warehouse, facts))]
    if not plan.quarantine.isEmpty():
        appends.setdefault(QUARANTINE, []).append(warehouse.write_segment(QUARANTINE, plan.quarantine))
    refused = plan.rejections.select("batch_file").distinct().withColumn("__refused", F.lit(True))
    per_file = plan.accepted.groupBy("batch_file").agg(F.count(F.lit(1)).alias("facts"))
    log = (
        files.join(bounded_broadcast(refused), "batch_file", "left")
        .join(per_file, "batch_file", "left")
        .select(
            "batch_file",
            F.col("sequence").cast("bigint").alias("sequence"),
            F.lit(load_id).alias("load_id"),
            F.col("__refused").isNull().alias("accepted"),
            F.coalesce(F.col("facts"), F.lit(0)).cast("bigint").alias("facts"),
        )
    )
    appends[LOAD_LOG] = [warehouse.write_segment(LOAD_LOG, log, name=f"load-{load_id}")]
    # New ids follow the largest one without gaps.
    largest_ids = {path: plan.max_production_id for path in plan.stored.paths["fact_production"]} | plan.stored.largest_ids
    largest_ids[fact_path] = plan.max_production_id + fact_count
    warehouse.commit(appends=appends, replaces=replaces, counters=counters, planned_on=plan.stored, largest_ids=largest_ids)
    return fact_count


def run_incremental_load(
    warehouse: Warehouse,
    raw: DataFrame,
    files_per_load: int | None = None,
    max_loads: int | None = None,
) -> int:
    """Load every landing file not yet logged, ``files_per_load`` files at a time.

    Without ``files_per_load``, a load takes as many files as hold about ``ROWS_PER_LOAD`` rows,
    so that the number of loads follows the rows and not the number of files.

    ``max_loads`` stops after that many groups (a planned stop); calling again
    resumes. Returns the number of groups loaded.
    """
    require_columns(raw)
    warehouse.require_tables(REQUIRED_TABLES)
    spark = warehouse.spark
    with scratch_scope(spark):
        pending = materialize(pending_files(warehouse, raw), "pending-files")
        first, last, rows = pending.agg(F.min("sequence"), F.max("sequence"), F.sum("rows")).first()
        if first is None:
            return 0
        files_per_load = files_per_load or max(1, ROWS_PER_LOAD * (last - first + 1) // rows)
        groups = (last - first) // files_per_load + 1
        groups = groups if max_loads is None else min(groups, max_loads)
        pending = pending.withColumn("load_group", F.floor((F.col("sequence") - first) / files_per_load)).where(F.col("load_group") < groups)
        staged = _stage_groups(raw, pending)
        for number in range(groups):
            with scratch_scope(spark):
                group = spark.read.schema(raw.schema).parquet(f"{staged}/load_group={number}")
                load_group(warehouse, group, pending.where(F.col("load_group") == number).drop("load_group"))
        return groups


def _stage_groups(raw: DataFrame, pending: DataFrame) -> str:
    """Store the rows of the ``pending`` files once, in a folder per load group, so that no group reads all rows."""
    numbered = raw.join(bounded_broadcast(pending.select("batch_file", "load_group")), "batch_file").select(*raw.columns, "load_group")
    # Gives a group few files, and a large group several tasks.
    return store(numbered.hint("rebalance", "load_group"), "load-groups", "load_group")


def appended_facts(warehouse: Warehouse, above: int) -> DataFrame:
    """Facts of the warehouse with ids above ``above`` (those the loads added)."""
    return warehouse.read("fact_production", FACT_SCHEMA).where(F.col("production_id") > above)


def incremental_batch_load(spark: SparkSession, data_dir: str, files_per_load: int | None = None) -> DataFrame:
    """Load the landing files batch after batch into a fresh warehouse; return the appended facts."""
    wh = fresh_warehouse(spark, data_dir)
    top = wh.read("fact_production").agg(F.max("production_id")).first()[0] or 0
    run_incremental_load(wh, landing_rows(spark, data_dir), files_per_load=files_per_load)
    return appended_facts(wh, top)


def load_log_report(spark: SparkSession, data_dir: str, files_per_load: int | None = None) -> DataFrame:
    """After an incremental load of the landing rows: one row per landing file
    with its load sequence, whether it was accepted and how many facts it gave."""
    wh = fresh_warehouse(spark, data_dir)
    run_incremental_load(wh, landing_rows(spark, data_dir), files_per_load=files_per_load)
    return wh.read(LOAD_LOG, LOAD_LOG_SCHEMA).select("batch_file", "sequence", "accepted", "facts").orderBy("sequence")
