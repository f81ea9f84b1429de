"""Column expressions used by the cleaning, mart and warehouse operators.

Every function here returns a Spark ``Column`` built from built-in functions,
so it stays inside whole-stage code generation.
"""

from haulmart.functions.dates import (
    excel_serial_to_date,
    nanos_to_timestamp,
    parse_date_text,
    parse_timestamp_text,
    strip_whitespace,
)
from haulmart.functions.keys import key_text, null_safe_equal
from haulmart.functions.text import normalize_text

__all__ = [
    "excel_serial_to_date",
    "key_text",
    "nanos_to_timestamp",
    "normalize_text",
    "null_safe_equal",
    "parse_date_text",
    "parse_timestamp_text",
    "strip_whitespace",
]
