"""Column expressions shared by the jobs: text fields, event time, bitmap offsets.

Every helper returns a ``pyspark.sql.Column`` built from built-in functions, so it
stays inside whole-stage code generation (higher-order functions excepted).
"""

from clickpulse.functions.text import (
    CONTROL_AND_SPACE,
    field,
    java_trim,
    strict_int,
    strict_long,
)
from clickpulse.functions.time import (
    epoch_ms,
    floor_div,
    tumbling_end_ms,
    utc_date,
    utc_text,
)
from clickpulse.functions.hashing import bit_offset

__all__ = [
    "CONTROL_AND_SPACE",
    "bit_offset",
    "epoch_ms",
    "field",
    "floor_div",
    "java_trim",
    "strict_int",
    "strict_long",
    "tumbling_end_ms",
    "utc_date",
    "utc_text",
]
