"""Parsing of raw gateway text into typed values.

Gateways export every field as text. Missing values come as tokens, numbers
may be padded or junk, flags take many spellings and timestamps carry mixed
layouts. Every parser returns null for anything it cannot read, so a single
bad cell never aborts a load; the cleaning rules decide what happens next.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "no value", matched exactly (case as listed) after trimming.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "null",
    "NULL",
    "NaN",
    "nan",
    "-nan",
    "-NaN",
    "None",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A plain decimal or scientific number, optionally signed.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# 32 hexadecimal digits in groups 8-4-4-4-12, optionally wrapped in braces.
UUID_PATTERN = r"^(\{[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})$"

# The same digits as the warehouse stores them, without braces.
STORED_UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"

# yyyy-MM-dd, optionally a space or T and HH:mm:ss with a fraction and a Z or
# +HH:MM / -HH:MM offset. A date alone has no offset.
TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)

# Boolean words accepted for the defect flag, compared in lower case.
TRUE_WORDS = ("true", "t", "yes", "y")
FALSE_WORDS = ("false", "f", "no", "n")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters removed from both ends of every text.
WHITE_SPACE = " \t\n\r\f\u000b"


def trimmed(c: Column | str) -> Column:
    """Text with surrounding white space removed."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_missing_text(c: Column | str) -> Column:
    """True when the text is null, or trims to empty or a missing token."""
    t = trimmed(c)
    return _col(c).isNull() | t.isin(*MISSING_TOKENS)


def clean_text(c: Column | str) -> Column:
    """Trimmed text, or null when the value counts as missing."""
    return F.when(~is_missing_text(c), trimmed(c))


def number_from_clean(t: Column) -> Column:
    """``parse_double`` for text that is already trimmed and null when missing."""
    value = t.try_cast("double")
    # Infinities and NaN, which Spark takes for the largest number, fail the comparison.
    return F.when((F.abs(value) < F.lit(float("inf"))) & t.rlike(NUMBER_PATTERN), value)


def flag_from_clean(t: Column) -> Column:
    """``parse_flag`` for text that is already trimmed and null when missing."""
    word = F.lower(t)
    number = number_from_clean(t)
    return (
        F.when(word.isin(*TRUE_WORDS), F.lit(True))
        .when(word.isin(*FALSE_WORDS), F.lit(False))
        .when(number.isNotNull(), number != 0)
    )


def timestamp_from_clean(t: Column) -> Column:
    """``parse_utc_timestamp`` for text that is already trimmed and null when missing."""
    has_offset = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    full = F.when(F.length(t) == 10, F.concat(t, F.lit(" 00:00:00Z"))).when(has_offset, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(TIMESTAMP_PATTERN), full.try_cast("timestamp"))


def parse_double(c: Column | str) -> Column:
    """A decimal or scientific number as double; junk and infinities give null."""
    return number_from_clean(clean_text(c))


def parse_int(c: Column | str) -> Column:
    """A number truncated toward zero to int; junk or out of range gives null."""
    return parse_double(c).try_cast("int")


def parse_flag(c: Column | str) -> Column:
    """Boolean words in any case, or a number (true when non-zero); else null."""
    return flag_from_clean(clean_text(c))


def parse_utc_timestamp(c: Column | str) -> Column:
    """A UTC instant from ``yyyy-MM-dd[( |T)HH:mm:ss[.f*]][Z|+HH:MM|-HH:MM]``.

    No offset means UTC. Fraction digits beyond microseconds are truncated.
    Dates that do not exist (2026-02-30) and any other layout give null.
    """
    return timestamp_from_clean(clean_text(c))


# Parser of each raw data column, applied to its cleaned text.
CLEAN_TEXT_PARSERS = {
    "engine_id": lambda t: t,
    "assembly_line": lambda t: number_from_clean(t).try_cast("int"),
    "operator_id": lambda t: number_from_clean(t).try_cast("int"),
    "torque_value": number_from_clean,
    "temperature_celsius": number_from_clean,
    "cycle_time_seconds": number_from_clean,
    "defect_flag": flag_from_clean,
    "downtime_minutes": number_from_clean,
    "timestamp": timestamp_from_clean,
}


def is_uuid(c: Column | str) -> Column:
    """True when the text is a UUID (any case, optional braces)."""
    return F.coalesce(_col(c).rlike(UUID_PATTERN), F.lit(False))


def normalize_engine_id(c: Column | str) -> Column:
    """Engine id as stored: lower case with braces removed."""
    return F.lower(F.regexp_replace(_col(c), r"^\{|\}$", ""))
