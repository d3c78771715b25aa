"""Parsing of the instrument's text fields into typed columns.

Everything here stays a JVM expression (no Python per row) and never raises on dirty
input: unparsable values become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time format the instrument writes in its project database, always UTC.
INSTRUMENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instrument_time(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a UTC timestamp; anything else is NULL."""
    return F.try_to_timestamp(_col(c), F.lit(INSTRUMENT_TIME_FORMAT))


def nan_to_null(c) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)


def trimmed_double(c) -> Column:
    """Trimmed text cast to double; non-numeric text, comma decimals and NaN give NULL."""
    value = F.trim(_col(c)).try_cast("double")
    return F.when(~F.isnan(value), value)


def clean_double(c) -> Column:
    """A double column with NaN turned into NULL."""
    return nan_to_null(c)


def trimmed_int(c) -> Column:
    """Trimmed text cast to int; anything else NULL."""
    return F.trim(_col(c)).try_cast("int")


def after_last(c, sep: str) -> Column:
    """Text after the last ``sep``; the whole text when ``sep`` does not occur."""
    return F.substring_index(_col(c), sep, -1)
