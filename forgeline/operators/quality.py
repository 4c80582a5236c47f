"""Data-quality metrics: missingness, defect rate, mean torque, drift, report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgeline.functions.labels import entity_label
from forgeline.functions.parsing import is_missing_text
from forgeline.operators.joins import attach_scalars


def missing_percentages(df: DataFrame, token_aware: bool = True) -> DataFrame:
    """Share of missing values per column, 0 to 100, highest first.

    A value is missing when null; with ``token_aware``, text columns also
    count values that trim to empty or to a missing token. One global
    aggregate computes every column in a single pass. No rows when empty.
    """
    def missing(field: T.StructField) -> Column:
        if token_aware and isinstance(field.dataType, T.StringType):
            return is_missing_text(field.name)
        return F.col(field.name).isNull()

    fields = df.schema.fields
    sums = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(missing(f)).alias(f"__m{i}") for i, f in enumerate(fields)],
    )
    pairs = F.array(
        *[
            F.struct(F.lit(f.name).alias("column"), (F.lit(100.0) * F.col(f"__m{i}") / F.col("__rows")).alias("missing_pct"))
            for i, f in enumerate(fields)
        ]
    )
    return sums.where(F.col("__rows") > 0).select(F.inline(pairs))


def ranked_missingness(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("missing_pct").desc(), F.col("column").asc())


def defect_rate_by_line(view: DataFrame) -> DataFrame:
    """Defect % and volume per line; a null flag counts as not defective."""
    return (
        view.where(F.col("assembly_line").isNotNull())
        .groupBy("assembly_line")
        .agg(F.count_if(F.col("defect_flag")).alias("__defects"), F.count(F.lit(1)).alias("count"))
        .select(
            "assembly_line",
            (F.lit(100.0) * F.col("__defects") / F.col("count")).alias("defect_rate_pct"),
            "count",
        )
    )


def mean_torque() -> Column:
    """The mean torque, summed and divided in decimals, so that equal means are equal numbers."""
    total = F.sum(F.col("torque_value").cast("decimal(10,2)"))
    return (total / F.count("torque_value").cast("decimal(20,0)")).cast("double")


def avg_torque_by_machine(view: DataFrame) -> DataFrame:
    """Mean stored torque (as double) and volume per machine."""
    return (
        view.where(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(mean_torque().alias("avg_torque"), F.count(F.lit(1)).alias("count"))
    )


def group_drift(group_means: DataFrame, key: str, threshold: float = 3.0) -> DataFrame:
    """z-score of each group's mean among the unweighted group means.

    ``group_means`` has one row per group with ``avg_torque``. mu and sigma
    are the mean and population deviation of those means; when all means are
    equal every z-score is 0.0. A group drifts when abs(z) > threshold.
    The global moments are one small aggregate attached by broadcast.
    """
    moments = group_means.agg(
        F.avg("avg_torque").alias("__mu"),
        F.stddev_pop("avg_torque").alias("__sigma"),
        (F.min("avg_torque") == F.max("avg_torque")).alias("__flat"),
    )
    z = F.when(F.col("__flat"), F.lit(0.0)).otherwise((F.col("avg_torque") - F.col("__mu")) / F.col("__sigma"))
    return attach_scalars(group_means, moments).select(
        key,
        "avg_torque",
        z.alias("zscore"),
    ).withColumn("is_drift", F.coalesce(F.abs(F.col("zscore")) > F.lit(threshold), F.lit(False)))


def torque_drift(view: DataFrame, key: str = "machine_id", threshold: float = 3.0) -> DataFrame:
    """Drift of each ``key`` group's mean torque; time plays no part."""
    means = (
        view.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(mean_torque().alias("avg_torque"))
    )
    return group_drift(means, key, threshold)


def torque_change_day(view: DataFrame) -> DataFrame:
    """The day on which each machine's torque changed most, and how much of its variation that explains.

    A split into the units before a day and those from that day on is judged by the squared differences
    from the mean of each part; the smallest sum wins, the earliest day on a tie. ``explained_pct`` is the
    share of all squared differences that goes away, 0 if all torques are equal. Machines with units on a
    single day have no row.

    With n units and torque sum s before the day, and m units and sum t from it on, the best split has the
    largest (s m - t n)^2 / (n m). The bracket is computed in whole hundredths, so adding an amount to all
    torques changes nothing. Units are reduced to one row per machine and day first.
    """
    cents = (F.col("torque_value") * 100).cast("bigint")
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    days = view.where("machine_id IS NOT NULL AND date_id IS NOT NULL AND torque_value IS NOT NULL").groupBy("machine_id", "date_id").agg(
        F.count(F.lit(1)).alias("units"), F.sum(cents).alias("total"), F.sum((cents * cents).cast("decimal(20,0)")).alias("squares")
    )
    machine = Window.partitionBy("machine_id")
    earlier = machine.orderBy("date_id").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        days.select(
            "machine_id",
            "date_id",
            F.sum("units").over(earlier).alias("n"),
            F.sum("total").over(earlier).alias("s"),
            F.sum("units").over(machine).alias("all_units"),
            F.sum("total").over(machine).alias("all_total"),
            F.sum("squares").over(machine).cast("decimal(24,0)").alias("all_squares"),
        )
        .where("n IS NOT NULL")
        .withColumn("m", F.col("all_units") - F.col("n"))
        .withColumn("t", F.col("all_total") - F.col("s"))
        .withColumn("shift", (exact("s") * exact("m") - exact("t") * exact("n")).cast("double"))
        .withColumn("gain", F.col("shift") * F.col("shift") / (F.col("n").cast("double") * F.col("m")))
    )
    best = splits.groupBy("machine_id").agg(F.max_by(F.struct(*splits.columns[1:]), F.struct("gain", -F.col("date_id"))).alias("best"))
    spread = (
        F.col("all_squares") * F.col("all_units").cast("decimal(13,0)") - exact("all_total") * exact("all_total")
    ).cast("double")
    return best.select("machine_id", "best.*").select(
        "machine_id",
        F.col("date_id").alias("change_date_id"),
        F.col("n").alias("units_before"),
        F.col("m").alias("units_after"),
        (F.col("s") / F.col("n") / 100).alias("avg_torque_before"),
        (F.col("t") / F.col("m") / 100).alias("avg_torque_after"),
        F.when(spread > 0, F.least(100 * F.col("gain") / spread, F.lit(100.0))).otherwise(0.0).alias("explained_pct"),
    )


def drift_ranking(df: DataFrame, key: str) -> DataFrame:
    return df.orderBy(F.abs(F.col("zscore")).desc(), F.col(key).asc())


def _report_block(
    df: DataFrame,
    block_no: int,
    sort_value: Column,
    tie_number: Column,
    tie_text: Column,
    rows: list[tuple[str, Column, str, Column]],
) -> DataFrame:
    """Melt one metric frame into report rows with explicit sort keys."""
    parts = F.array(
        *[
            F.struct(
                F.lit(scope).alias("scope"),
                entity.alias("entity"),
                F.lit(metric).alias("metric"),
                value.cast("double").alias("value"),
                F.lit(slot).alias("__slot"),
            )
            for slot, (scope, entity, metric, value) in enumerate(rows)
        ]
    )
    return df.select(
        F.lit(block_no).alias("__block"),
        sort_value.cast("double").alias("__sort"),
        tie_number.cast("bigint").alias("__tie_number"),
        tie_text.cast("string").alias("__tie_text"),
        F.inline(parts),
    )


REPORT_ORDER = ["__block", "__sort", "__tie_number", "__tie_text", "__slot"]


def quality_report_rows(
    missing: DataFrame, defect_rates: DataFrame, avg_torque: DataFrame, drift: DataFrame
) -> DataFrame:
    """Report rows (scope, entity, metric, value) plus their sort keys.

    Blocks: missingness, line defect rate and volume, machine torque and
    volume, machine drift (z-score, then the flag as 1.0 or 0.0). Within a
    block entities follow their source ranking (metric descending, ties by
    key) and an entity's two rows sit together. The inputs are per-group
    results, so the report has a few rows per column, line and machine.
    """
    none_number = F.lit(None).cast("bigint")
    none_text = F.lit(None).cast("string")
    line = entity_label("line_", "assembly_line")
    machine = entity_label("machine_", "machine_id")
    blocks = [
        _report_block(
            missing, 0, -F.col("missing_pct"), none_number, F.col("column"),
            [("column_missingness", F.col("column"), "missing_pct", F.col("missing_pct"))],
        ),
        _report_block(
            defect_rates, 1, -F.col("defect_rate_pct"), F.col("assembly_line"), none_text,
            [
                ("assembly_line_defect_rate", line, "defect_rate_pct", F.col("defect_rate_pct")),
                ("assembly_line_volume", line, "record_count", F.col("count")),
            ],
        ),
        _report_block(
            avg_torque, 2, -F.col("avg_torque"), F.col("machine_id"), none_text,
            [
                ("machine_avg_torque", machine, "avg_torque", F.col("avg_torque")),
                ("machine_volume", machine, "record_count", F.col("count")),
            ],
        ),
        _report_block(
            drift, 3, -F.abs(F.col("zscore")), F.col("machine_id"), none_text,
            [
                ("machine_torque_drift", machine, "zscore", F.col("zscore")),
                ("machine_torque_drift", machine, "is_drift", F.col("is_drift").cast("double")),
            ],
        ),
    ]
    return reduce(DataFrame.unionByName, blocks)


def quality_report(
    missing: DataFrame, defect_rates: DataFrame, avg_torque: DataFrame, drift: DataFrame
) -> DataFrame:
    """The long-form report (scope, entity, metric, value), in report order."""
    rows = quality_report_rows(missing, defect_rates, avg_torque, drift)
    return rows.orderBy(*REPORT_ORDER).select("scope", "entity", "metric", "value")
