"""Column expressions shared by the operators. All are native Spark expressions."""

from lanewatch.functions.nulls import is_missing, is_missing_text, null_tokens, present_number
from lanewatch.functions.rounding import round_half_even_exact, round_scaled_half_even
from lanewatch.functions.dates import parse_timestamp
from lanewatch.functions.casting import (
    checked_decimal, lenient_decimal, lenient_double, lenient_integer, strict_integer, cut_text,
)

__all__ = [
    "is_missing", "is_missing_text", "null_tokens", "present_number",
    "round_half_even_exact", "round_scaled_half_even", "parse_timestamp",
    "checked_decimal", "lenient_decimal", "lenient_double", "lenient_integer",
    "strict_integer", "cut_text",
]
