"""Column expressions shared by the operators."""

from .formatting import double_text, half_up_1dp, hours_minutes
from .parsing import after_last, clean_double, instrument_time, nan_to_null, trimmed_double, trimmed_int

__all__ = [
    "after_last", "clean_double", "double_text", "half_up_1dp", "hours_minutes",
    "instrument_time", "nan_to_null", "trimmed_double", "trimmed_int",
]
