"""Planning a batch load: from raw landing rows to the rows each table gains.

``plan_batch_load`` is pure (it writes only checkpoints): it parses and
cleans the raw rows, refuses whole landing files that break a warehouse
constraint, derives the new dimension rows and numbers the new facts after
the stored maximum. ``forgeline.plans.load`` writes the result.

Every raw row ends in exactly one place: a new fact, or the quarantine with
the first reason it was refused.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgeline.functions.numeric import round_half_away
from forgeline.functions.parsing import normalize_engine_id
from forgeline.operators import cleaning, dimensions, validation
from forgeline.operators.ids import assign_serial_ids
from forgeline.operators.joins import bounded_broadcast
from forgeline.schemas import FACT_SCHEMA, MEASURES, RAW_COLUMNS
from forgeline.sources.scratch import materialize
from forgeline.sources.stored import StoredTables

QUARANTINE_COLUMNS = ("batch_file", "received_at", *RAW_COLUMNS, "reason")


@dataclass
class LoadPlan:
    """Lazy frames describing one load; nothing has been written yet."""

    staged: DataFrame  # every raw row with parsed values, raw texts and its refusal reason
    rejections: DataFrame  # (batch_file, rule, violations)
    accepted: DataFrame  # cleaned rows of accepted files, with date_id
    new_dates: DataFrame
    new_machines: DataFrame
    new_operators: DataFrame
    operators_after: DataFrame
    facts: DataFrame  # the fact rows the load appends, numbered
    quarantine: DataFrame  # refused raw rows with their reason
    max_production_id: int
    stored: StoredTables  # what the load was planned on


def fact_order(batch_rank: str | None = None) -> list[Column]:
    """Order in which new facts take ids (optionally by batch sequence first)."""
    keys = [
        F.col("timestamp").asc(),
        F.col("engine_id").asc(),
        F.col("machine_id").asc(),
        F.col("operator_id").asc(),
        F.col("torque_value").asc(),
        F.col("temperature_celsius").asc(),
        F.col("cycle_time_seconds").asc(),
        F.col("defect_flag").asc(),
        F.col("downtime_minutes").asc(),
    ]
    return ([F.col(batch_rank).asc()] if batch_rank else []) + keys


def stage_rows(raw: DataFrame, line_range: tuple[int, int] = validation.LINE_RANGE) -> tuple[DataFrame, DataFrame]:
    """Parse every raw row and give it its refusal reason (null when it loads).

    The parsed rows are checkpointed once (the costly text parsing runs a
    single time and retried tasks re-read it); rejections and the final
    reasons are derived from that copy. Returns (staged rows, rejections).
    """
    parsed = materialize(cleaning.with_cleaning_reason(cleaning.parse_raw(raw, keep_raw_text=True)), "parsed")
    cleaned = cleaning.cleaned_values(parsed.where(F.col("reason").isNull()))
    # One row per refused file and rule: small, and read three times below.
    rejections = materialize(validation.batch_load_rejections(cleaned, line_range), "rejections")
    refused_files = bounded_broadcast(
        rejections.select(F.col("batch_file").alias("__file")).distinct().withColumn("__refused", F.lit(True))
    )
    staged = (
        # Rows without a file form one batch, which is refused whole too.
        parsed.join(refused_files, F.col("batch_file").eqNullSafe(F.col("__file")), "left")
        .withColumn(
            "reason",
            F.when(F.col("reason").isNull() & F.col("__refused"), F.lit("batch_rejected")).otherwise(F.col("reason")),
        )
        .drop("__refused", "__file")
    )
    return staged, rejections


def fact_values(accepted: DataFrame, machines_after: DataFrame) -> DataFrame:
    """Fact columns (without ids) of accepted rows, keys from the dimensions."""
    by_line = bounded_broadcast(dimensions.line_to_machine(machines_after))
    rounded = {m: round_half_away(F.col(m), 2).alias(m) for m in MEASURES}
    return accepted.join(by_line, "assembly_line", "inner").select(
        "timestamp",
        "batch_file",
        *(["__batch_rank"] if "__batch_rank" in accepted.columns else []),
        normalize_engine_id("engine_id").alias("engine_id"),
        F.col("machine_id").cast("int").alias("machine_id"),
        F.col("operator_id").cast("int").alias("operator_id"),
        F.col("date_id").cast("int").alias("date_id"),
        rounded["torque_value"],
        rounded["temperature_celsius"],
        rounded["cycle_time_seconds"],
        F.col("defect_flag"),
        rounded["downtime_minutes"],
    )


def number_facts(values: DataFrame, max_production_id: int, batch_rank: str | None = None) -> DataFrame:
    # Facts come from the stored parse through narrow steps, and re-sent
    # copies of one record tie on every ordering column: split such runs.
    numbered = assign_serial_ids(
        values, fact_order(batch_rank), "production_id", max_production_id, split_ties=True
    )
    return numbered.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields])


def plan_batch_load(
    raw: DataFrame,
    stored: StoredTables,
    refresh_operators: bool = False,
    line_range: tuple[int, int] = validation.LINE_RANGE,
    batch_ranks: DataFrame | None = None,
) -> LoadPlan:
    """Plan loading ``raw`` into the warehouse described by ``stored``.

    ``batch_ranks`` (batch_file, __batch_rank) makes files take ids in that
    sequence, as if they were loaded one after another.
    """
    staged, rejections = stage_rows(raw, line_range)
    accepted = cleaning.cleaned_values(staged.where(F.col("reason").isNull()))
    if batch_ranks is not None:
        accepted = accepted.join(bounded_broadcast(batch_ranks), "batch_file", "left")

    stored_machines = stored.machines()
    stored_operators = stored.operators()
    # One pass collects every (day, line, operator) combination; the three
    # dimension upserts then read that small table instead of the rows.
    keys = materialize(accepted.select("date_id", "assembly_line", "operator_id").distinct(), "load-keys")
    new_dates = dimensions.new_dates(keys, stored.dates())
    new_machines = dimensions.new_machines(keys, stored_machines)
    if refresh_operators:
        operators_after = dimensions.refreshed_operators(keys, stored_operators)
        new_operators = operators_after.join(stored_operators.select("operator_id"), "operator_id", "left_anti")
    else:
        new_operators = dimensions.new_operators(keys, stored_operators)
        operators_after = stored_operators.unionByName(new_operators)

    max_id = stored.largest_production_id()
    machines_after = stored_machines.unionByName(new_machines)
    facts = number_facts(
        fact_values(accepted, machines_after), max_id, "__batch_rank" if batch_ranks is not None else None
    )
    quarantine = staged.where(F.col("reason").isNotNull()).select(
        "batch_file",
        "received_at",
        *[F.col(cleaning.RAW_TEXT_PREFIX + c).alias(c) for c in RAW_COLUMNS],
        "reason",
    )
    return LoadPlan(
        staged=staged,
        rejections=rejections,
        accepted=accepted,
        new_dates=new_dates,
        new_machines=new_machines,
        new_operators=new_operators,
        operators_after=operators_after,
        facts=facts,
        quarantine=quarantine,
        max_production_id=max_id,
        stored=stored,
    )
