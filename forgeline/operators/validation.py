"""Warehouse constraints as validation queries.

Parquet tables carry no CHECK, NOT NULL, key or foreign-key constraints, so
each declared constraint becomes a counting query. Every check is one
aggregate (or an anti-join for foreign keys) that returns counts, never rows,
to the caller.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgeline.functions.numeric import round_half_away
from forgeline.functions.parsing import STORED_UUID_PATTERN, UUID_PATTERN
from forgeline.schemas import FACT_COLUMNS, MEASURES

DECIMAL_LIMIT = 100_000_000  # decimal(10,2) holds values below 10^8
LINE_RANGE = (1, 5)
TEXT_LIMIT = 20


def decimal_overflow(c: Column | str) -> Column:
    """True when a value rounded to two places has absolute value 10^8 or more."""
    x = F.col(c) if isinstance(c, str) else c
    rounded = round_half_away(x, 2, precision=38)
    return F.coalesce((F.abs(x) >= 1e9) | (F.abs(rounded) >= DECIMAL_LIMIT), F.lit(False))


def batch_violation_columns(line_range: tuple[int, int] = LINE_RANGE) -> dict[str, Column]:
    """Per-row constraint breaches of a cleaned row, by rule name."""
    lo, hi = line_range
    return {
        "line_range": ~F.coalesce(F.col("assembly_line").between(lo, hi), F.lit(False)),
        "engine_id_format": ~F.coalesce(F.col("engine_id").rlike(UUID_PATTERN), F.lit(False)),
        "decimal_range": reduce(lambda a, b: a | b, [decimal_overflow(m) for m in MEASURES]),
    }


def batch_load_rejections(cleaned: DataFrame, line_range: tuple[int, int] = LINE_RANGE) -> DataFrame:
    """One row per (landing file, broken rule) with the count of breaking rows.

    A partial aggregate per task, then a final one per file: a file holding a
    large share of all rows adds one partial row per task, not its rows.
    """
    rules = batch_violation_columns(line_range)
    counts = cleaned.groupBy("batch_file").agg(*[F.count_if(v).alias(name) for name, v in rules.items()])
    pairs = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("violations")) for name in rules])
    return (
        counts.select("batch_file", F.inline(pairs))
        .where(F.col("violations") > 0)
        .select("batch_file", "rule", F.col("violations").cast("bigint").alias("violations"))
    )


def fact_null_range_check(facts: DataFrame) -> DataFrame:
    """Null count per fact column plus the count of torque outside [0, 1000]."""
    checks = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in FACT_COLUMNS]
    checks.append(F.count_if(~F.col("torque_value").between(0, 1000)).alias("torque_range"))
    names = [f"null_{c}" for c in FACT_COLUMNS] + ["torque_range"]
    row = facts.agg(*checks)
    pairs = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("violations")) for n in names])
    return row.select(F.inline(pairs))


def failing_checks(check_rows: DataFrame) -> list[str]:
    """Names of checks with violations (a handful of rows reach the driver)."""
    return [r["check_name"] for r in check_rows.where(F.col("violations") > 0).collect()]


def _duplicate_or_null_key(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is null or occurs more than once, as a count."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("__n") > 1), F.col("__n"))), F.lit(0)).alias("violations")
    )


def _count_rule(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    row = df.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()])
    pairs = F.array(
        *[F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("rule"), F.col(name).cast("bigint").alias("violations")) for name in rules]
    )
    return row.select(F.inline(pairs))


def constraint_violations(
    facts: DataFrame, dates: DataFrame, machines: DataFrame, operators: DataFrame, line_range: tuple[int, int] = LINE_RANGE
) -> DataFrame:
    """(table_name, rule, violations) for every declared constraint of the stored tables."""
    lo, hi = line_range

    def any_null(df: DataFrame, cols) -> Column:
        return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])

    def too_long(c: str) -> Column:
        return F.coalesce(F.length(c) > TEXT_LIMIT, F.lit(False))

    def out_of(c: str, a: int, b: int) -> Column:
        return F.coalesce(~F.col(c).between(a, b), F.lit(False))

    def key_rule(df: DataFrame, table: str, key: str) -> DataFrame:
        return _duplicate_or_null_key(df, key).select(
            F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"), F.col("violations").cast("bigint")
        )

    fact_rules = _count_rule(
        facts,
        "production_facts",
        {
            "not_null": any_null(facts, FACT_COLUMNS),
            "uuid_format": F.col("engine_id").isNotNull() & ~F.coalesce(F.col("engine_id").rlike(STORED_UUID_PATTERN), F.lit(False)),
            "decimal_range": reduce(lambda a, b: a | b, [F.coalesce(F.abs(F.col(m)) >= DECIMAL_LIMIT, F.lit(False)) for m in MEASURES]),
        },
    )
    date_rules = _count_rule(
        dates,
        "calendar_days",
        {
            "not_null": any_null(dates, dates.columns),
            "day_range": out_of("day", 1, 31),
            "month_range": out_of("month", 1, 12),
            "week_range": out_of("week_number", 1, 53),
        },
    )
    machine_rules = _count_rule(
        machines,
        "machine_registry",
        {
            "not_null": any_null(machines, ["machine_id", "assembly_line"]),
            "line_range": out_of("assembly_line", lo, hi),
        },
    )
    operator_rules = _count_rule(
        operators,
        "operator_roster",
        {
            "not_null": any_null(operators, operators.columns),
            "text_length": too_long("shift") | too_long("experience_level"),
        },
    )
    parts = [
        key_rule(facts, "production_facts", "production_id"),
        key_rule(dates, "calendar_days", "date_id"),
        key_rule(machines, "machine_registry", "machine_id"),
        key_rule(operators, "operator_roster", "operator_id"),
        fact_rules,
        date_rules,
        machine_rules,
        operator_rules,
    ]
    return reduce(DataFrame.unionByName, parts)


def orphan_references(facts: DataFrame, dates: DataFrame, machines: DataFrame, operators: DataFrame) -> DataFrame:
    """Per foreign key and missing value: how many facts reference no dimension row.

    Facts are first reduced to (key value, count) pairs, then anti-joined to
    the dimension keys, so the anti-join runs over distinct key values only.
    """
    def orphans(key: str, dim: DataFrame) -> DataFrame:
        values = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("fact_rows"))
        return values.join(dim.select(key).distinct(), key, "left_anti").select(
            F.lit(key).alias("reference"), F.col(key).cast("int").alias("missing_value"), "fact_rows"
        )

    return reduce(
        DataFrame.unionByName,
        [orphans("machine_id", machines), orphans("operator_id", operators), orphans("date_id", dates)],
    )

