"""The load job and the queries around it.

``run_batch_load`` validates everything before the first write, writes the
new dimension rows, then the facts, then the quarantine, and publishes them
together as one warehouse version. The registered queries run against a
fresh warehouse that starts from the exported tables in ``data_dir``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.operators import cleaning, dimensions, tracing, validation
from forgeline.operators.dashboard import kpi_columns
from forgeline.operators.joins import bounded_broadcast
from forgeline.operators.load import LoadPlan, fact_values, plan_batch_load, stage_rows
from forgeline.plans.common import stored
from forgeline.schemas import FACT_SCHEMA, QUARANTINE_SCHEMA, WAREHOUSE_SCHEMAS
from forgeline.session import new_run_dir, prepare_session
from forgeline.sources.raw import raw_column_check as _raw_column_check
from forgeline.sources.raw import require_columns
from forgeline.sources.scratch import materialize, scratch_scope
from forgeline.sources.stored import EXPORTED_LOG, landing_rows
from forgeline.sources.warehouse import QUARANTINE, Warehouse


# A load fails if the warehouse lacks one of these; a table without rows is present.
REQUIRED_TABLES = ("dim_date", "dim_machine", "dim_operator", "fact_production")


class LoadRejected(ValueError):
    """Validation failed; nothing was written."""


def _non_empty(df: DataFrame) -> bool:
    return not df.isEmpty()


def write_load(warehouse: Warehouse, plan: LoadPlan, refresh_operators: bool = False) -> DataFrame:
    """Write a planned load and publish it as one new warehouse version.

    Dimensions are written before facts, and nothing becomes visible until
    the final commit. Returns the appended facts as stored.
    """
    checks = validation.fact_null_range_check(plan.facts)
    failing = validation.failing_checks(checks)
    if failing:
        raise LoadRejected(f"fact checks failed: {failing}")

    appends: dict[str, list[str]] = {}
    replaces: dict[str, list[str]] = {}
    if _non_empty(plan.new_dates):
        appends["dim_date"] = [warehouse.write_segment("dim_date", plan.new_dates)]
    if _non_empty(plan.new_machines):
        appends["dim_machine"] = [warehouse.write_segment("dim_machine", plan.new_machines)]
    if refresh_operators:
        if _non_empty(plan.operators_after):
            replaces["dim_operator"] = [warehouse.write_segment("dim_operator", plan.operators_after)]
    elif _non_empty(plan.new_operators):
        appends["dim_operator"] = [warehouse.write_segment("dim_operator", plan.new_operators)]
    fact_path = None
    if _non_empty(plan.facts):
        fact_path = warehouse.write_segment("fact_production", plan.facts)
        appends["fact_production"] = [fact_path]
    if _non_empty(plan.quarantine):
        appends[QUARANTINE] = [warehouse.write_segment(QUARANTINE, plan.quarantine)]
    if appends or replaces:
        warehouse.commit(appends=appends, replaces=replaces, planned_on=plan.stored)
    spark = warehouse.spark
    if fact_path is None:
        return spark.createDataFrame([], FACT_SCHEMA)
    return spark.read.schema(FACT_SCHEMA).parquet(fact_path)


def run_batch_load(
    warehouse: Warehouse,
    raw: DataFrame,
    refresh_operators: bool = False,
    line_range: tuple[int, int] = validation.LINE_RANGE,
) -> DataFrame:
    """Validate, clean and load ``raw`` into ``warehouse``; return the appended facts.

    A missing required column or warehouse table fails before anything is written; landing files
    breaking a constraint are refused whole and their rows quarantined.
    """
    require_columns(raw)
    warehouse.require_tables(REQUIRED_TABLES)
    with scratch_scope(warehouse.spark):
        plan = plan_batch_load(raw, warehouse.stored(), refresh_operators, line_range)
        return write_load(warehouse, plan, refresh_operators)


def fresh_warehouse(spark: SparkSession, data_dir: str, with_log: bool = False) -> Warehouse:
    """A new warehouse in the shared scratch folder, starting from the export in ``data_dir``."""
    prepare_session(spark)
    return Warehouse.from_export(spark, new_run_dir(spark, "warehouse"), data_dir, with_log)


def _loaded(spark: SparkSession, data_dir: str, refresh_operators: bool = False) -> Warehouse:
    wh = fresh_warehouse(spark, data_dir)
    run_batch_load(wh, landing_rows(spark, data_dir), refresh_operators=refresh_operators)
    return wh


def new_fact_values(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The facts that loading the landing rows adds, without ids, which would cost a sort of them all.

    Also returns the parsed landing rows with their refusal reasons, and the machines after the load.
    """
    machines = stored(spark, data_dir).machines()
    staged, _ = stage_rows(landing_rows(spark, data_dir))
    accepted = cleaning.cleaned_values(staged.where(F.col("reason").isNull()))
    lines = materialize(accepted.select("assembly_line").distinct(), "load-lines")
    machines_after = machines.unionByName(dimensions.new_machines(lines, machines))
    return fact_values(accepted, machines_after), staged, machines_after


def _plan(spark: SparkSession, data_dir: str) -> LoadPlan:
    return plan_batch_load(landing_rows(spark, data_dir), stored(spark, data_dir))


# -- registered queries ------------------------------------------------------------


def raw_value_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row as typed values, null wherever missing or unreadable."""
    prepare_session(spark)
    return cleaning.parse_raw(landing_rows(spark, data_dir))


def raw_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required raw columns missing from the landing rows (empty when complete)."""
    return _raw_column_check(landing_rows(spark, data_dir), spark)


def production_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows fit for loading, with their UTC day key."""
    prepare_session(spark)
    return cleaning.production_cleaning(cleaning.parse_raw(landing_rows(spark, data_dir)))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: rows read, removed by range, dropped for missing fields, kept."""
    prepare_session(spark)
    return cleaning.cleaning_audit(cleaning.parse_raw(landing_rows(spark, data_dir))).orderBy("batch_file")


def parse_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: share missing and share present but unreadable."""
    prepare_session(spark)
    return cleaning.parse_failure_rates(landing_rows(spark, data_dir))


def batch_load_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files refused whole, one row per broken rule with its count."""
    prepare_session(spark)
    cleaned = cleaning.production_cleaning(cleaning.parse_raw(landing_rows(spark, data_dir)))
    return validation.batch_load_rejections(cleaned).orderBy("batch_file", "rule")


def new_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact rows a load of the landing rows appends (planned, not written)."""
    return _plan(spark, data_dir).facts


def batch_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole load into a fresh warehouse and return the appended facts."""
    wh = fresh_warehouse(spark, data_dir)
    return run_batch_load(wh, landing_rows(spark, data_dir))


def date_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date dimension after a load: stored days plus new production days."""
    return _loaded(spark, data_dir).read("dim_date").orderBy("date_id")


def machine_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The machine dimension after a load: stored machines plus new lines."""
    return _loaded(spark, data_dir).read("dim_machine").orderBy("machine_id")


def operator_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operator dimension after an insert-if-absent load."""
    return _loaded(spark, data_dir).read("dim_operator").orderBy("operator_id")


def operator_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operator dimension after a load with updating switched on."""
    return _loaded(spark, data_dir, refresh_operators=True).read("dim_operator").orderBy("operator_id")


def rejected_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that yield no fact, with the first reason, from the load's quarantine table."""
    return _loaded(spark, data_dir).read(QUARANTINE, QUARANTINE_SCHEMA)


def fact_null_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per fact column and the torque range count, on the stored facts."""
    return validation.fact_null_range_check(stored(spark, data_dir).facts())


def warehouse_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaches of every declared constraint of the stored tables."""
    s = stored(spark, data_dir)
    return validation.constraint_violations(s.facts(), s.dates(), s.machines(), s.operators()).orderBy(
        "table_name", "rule"
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored facts whose machine, operator or day has no dimension row."""
    s = stored(spark, data_dir)
    return validation.orphan_references(s.facts(), s.dates(), s.machines(), s.operators()).orderBy(
        "reference", "missing_value"
    )


def backfill_dimensions(warehouse: Warehouse) -> DataFrame:
    """Add the day and operator rows that stored facts refer to but the dimensions lack.

    Facts without such rows are missing from anomaly detection and the dashboard. A ``date_id``
    that is no calendar day gets no row, and stored rows stay as they are. Returns the added
    rows, with the number of facts that carry each id. Both dimensions are published together.
    """
    tables = warehouse.stored()
    keys = materialize(tables.facts().groupBy("date_id", "operator_id").agg(F.count("*").alias("n")), "fact-keys")
    text = F.col("date_id").cast("string")
    real_day = (F.length(text) == 8) & F.try_to_timestamp(text, F.lit("yyyyMMdd")).isNotNull()
    added = {
        "dim_date": materialize(dimensions.new_dates(keys.where(real_day), tables.dates()), "new-dates"),
        "dim_operator": materialize(dimensions.new_operators(keys, tables.operators()), "new-operators"),
    }
    appends = {table: [warehouse.write_segment(table, rows)] for table, rows in added.items() if _non_empty(rows)}
    if appends:
        warehouse.commit(appends=appends, planned_on=tables)

    def with_counts(table: str, key: str) -> DataFrame:
        counts = keys.groupBy(key).agg(F.sum("n").alias("fact_rows"))
        return added[table].join(counts, key).withColumnRenamed(key, "id").withColumn("dimension", F.lit(table.removeprefix("dim_")))

    both = with_counts("dim_date", "date_id").unionByName(with_counts("dim_operator", "operator_id"), allowMissingColumns=True)
    return both.select("dimension", "id", "full_date", "day", "month", "year", "week_number", "shift", "experience_level", "fact_rows")


def missing_dimension_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the dimensions of a fresh warehouse started from the export; return the added rows."""
    return backfill_dimensions(fresh_warehouse(spark, data_dir))


def repeated_engine_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engines held more than once once the new batch is loaded, with their sources.

    Facts are reduced per engine with a partial aggregate; an engine repeated
    many times adds one partial row per task.
    """
    s = stored(spark, data_dir)
    new_facts, _, _ = new_fact_values(spark, data_dir)
    measure_cols = ["machine_id", "operator_id", "date_id", "torque_value", "temperature_celsius",
                    "cycle_time_seconds", "defect_flag", "downtime_minutes"]
    both = s.facts().select(
        F.lower(F.regexp_replace("engine_id", r"^\{|\}$", "")).alias("engine_id"), *measure_cols,
        F.lit(1).alias("__stored"),
    ).unionByName(new_facts.select("engine_id", *measure_cols, F.lit(0).alias("__stored")))
    return (
        both.groupBy("engine_id")
        .agg(
            F.sum("__stored").cast("bigint").alias("stored_facts"),
            F.sum(1 - F.col("__stored")).cast("bigint").alias("new_facts"),
            F.count_distinct(F.struct(*measure_cols)).alias("distinct_measurements"),
            F.count(F.lit(1)).alias("__n"),
        )
        .where(F.col("__n") > 1)
        .drop("__n")
        .orderBy("engine_id")
    )


def engine_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every engine's landing rows, facts (stored, and new once the landing rows are loaded) and logged anomalies."""
    new_facts, staged, _ = new_fact_values(spark, data_dir)
    log = spark.read.parquet(f"{data_dir}/{EXPORTED_LOG}.parquet")
    return tracing.engine_trace(staged, new_facts, stored(spark, data_dir).facts(), log).orderBy("engine_id")


def post_load_line_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line KPIs over stored plus new facts, lines from the machine dimension after the load."""
    s = stored(spark, data_dir)
    new_facts, _, machines_after = new_fact_values(spark, data_dir)
    facts = s.facts().drop("production_id").unionByName(new_facts.drop("timestamp", "batch_file"))
    lines = bounded_broadcast(machines_after.select("machine_id", "assembly_line"))
    return (
        facts.join(lines, "machine_id", "inner")
        .where(F.col("assembly_line").isNotNull())
        .groupBy("assembly_line")
        .agg(*kpi_columns())
        .orderBy("assembly_line")
    )


def warehouse_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate a warehouse (started from the export) empty; row count per table."""
    wh = fresh_warehouse(spark, data_dir)
    wh.reset()
    counts = [
        wh.read(t).select(F.lit(t).alias("table_name"), F.lit(1).alias("__one"))
        for t in WAREHOUSE_SCHEMAS
    ]
    names = spark.createDataFrame([(t,) for t in WAREHOUSE_SCHEMAS], "table_name string")
    found = reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    return names.join(found, "table_name", "left").select(
        "table_name", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")
    )


def warehouse_db_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the exported star into a relational database, load the landing rows
    into it over JDBC, and return the appended facts read back from it.

    The database is an embedded Derby database in the shared scratch folder,
    opened inside this Spark process (no server, no port); point
    ``JdbcWarehouse`` at a database server for a real deployment.
    """
    from forgeline.sources.jdbc import JdbcWarehouse, copy_tables, load_into_database

    prepare_session(spark)
    path = new_run_dir(spark, "derby")
    db = JdbcWarehouse(spark, f"jdbc:derby:{path};create=true", driver="org.apache.derby.iapi.jdbc.AutoloadedDriver")
    copy_tables(stored(spark, data_dir), db)
    return load_into_database(db, landing_rows(spark, data_dir))
