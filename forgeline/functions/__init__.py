"""Column expressions used across the library.

Every function here returns a ``pyspark.sql.Column`` built from built-in
Spark functions, so it stays inside whole-stage code generation.
"""

from forgeline.functions.parsing import (
    MISSING_TOKENS,
    clean_text,
    is_missing_text,
    is_uuid,
    normalize_engine_id,
    parse_double,
    parse_flag,
    parse_int,
    parse_utc_timestamp,
)
from forgeline.functions.calendar import (
    align_to_shift,
    date_key,
    iso_week,
)
from forgeline.functions.labels import (
    anomaly_label,
    derive_experience,
    derive_shift,
    entity_label,
)
from forgeline.functions.numeric import round_half_away

__all__ = [
    "MISSING_TOKENS",
    "align_to_shift",
    "anomaly_label",
    "clean_text",
    "date_key",
    "derive_experience",
    "derive_shift",
    "entity_label",
    "is_missing_text",
    "is_uuid",
    "iso_week",
    "normalize_engine_id",
    "parse_double",
    "parse_flag",
    "parse_int",
    "parse_utc_timestamp",
    "round_half_away",
]
